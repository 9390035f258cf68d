"""Small synthetic test corpora and helpers for collecting results."""

import random
import re

from pyspark.sql import DataFrame

DOCUMENT_SCHEMA = "doc_id long, text string"

# Null and blank texts, assorted whitespace, non-Latin scripts, a long word and a long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    " Two  WORDS\n",
    "no\u00a0break \x1c control\x00 ÉCOLE école İ",
    "日本語のテキスト 😀 😀😀 \ufeff",
    "z" * 3000,
    " ".join(f"w{n % 977}" for n in range(5000)),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def random_text(
    rng: random.Random, num_words: int, vocabulary: int = 5000, prefix: str = "w"
) -> str:
    return " ".join(f"{prefix}{rng.randrange(vocabulary)}" for _ in range(num_words))


def with_edge_case_rows(texts: list[str]) -> list[tuple]:
    """Return (id, text) rows, adding edge-case texts, a duplicate row, and duplicate and null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (1, texts[2]), (None, texts[0]), (None, None), (-5, "one")]


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
