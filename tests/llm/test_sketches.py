import random

import pytest
from pyspark.sql.functions import col

from dockledger.llm import sketches
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    random_text,
    records,
    split_words,
)


def shingles(text: str | None) -> set[tuple]:
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


@pytest.fixture
def compare(table):
    def compare_pairs(*pairs, **kwargs) -> list[dict]:
        df = table("a string, b string", *pairs).coalesce(1)
        for name in "ab":
            df = sketches.with_sketch(df, name, name, **kwargs)
        a, b = col("a"), col("b")
        result_cols = {
            "inside": sketches.containment(a, b),
            "alike": sketches.jaccard_similarity(a, b),
            "merged": sketches.merge(a, b),
            "text": sketches.format_sketch(a),
        }
        return records(df.withColumns(result_cols))

    return compare_pairs


def test_unsampled_sketch_has_one_hash_per_shingle(compare):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e b a c d e",
        "x " * 50,
        "abcdefgh12345678 a a a a 12345678abcdefgh a a a a",
    ]
    rows = compare(*zip(texts, reversed(texts)), fraction=1)
    assert [len(row["a"]["hashes"]) for row in rows] == [
        len(shingles(text)) for text in texts
    ]
    assert [row["a"] for row in rows] == [row["b"] for row in reversed(rows)]


def test_sketch_keeps_exactly_the_hashes_below_threshold(compare):
    text = random_text(random.Random(1), 3000)
    (unsampled,), (sampled,) = compare((text, ""), fraction=1), compare((text, ""))
    assert sampled["a"]["hashes"] == [h for h in unsampled["a"]["hashes"] if h < 2**60]
    assert len(sampled["a"]["hashes"]) == pytest.approx(3000 / 8, rel=0.15)


def test_estimates_containment_for_texts_of_very_different_lengths(compare):
    rng = random.Random(2)
    page = random_text(rng, 600)
    other = random_text(rng, 600)
    book = f"{random_text(rng, 30_000)} {page} {random_text(rng, 30_000)}"
    contained, partial, disjoint = compare(
        (page, book), (f"{page} {other}", book), (other, book)
    )
    assert (contained["inside"], disjoint["inside"]) == (1, 0)
    assert partial["inside"] == pytest.approx(0.5, abs=0.12)
    assert contained["alike"] == pytest.approx(0.01, abs=0.004)


def test_merged_sketches_equal_sketch_of_full_text(compare, table):
    words = random_text(random.Random(3), 1000).split()
    parts = " ".join(words[:504]), " ".join(words[500:])
    halves, full = compare(parts, (" ".join(words), None))
    assert halves["merged"] == full["a"] == full["merged"]
    sketches_df = sketches.with_sketch(
        table(DOCUMENT_SCHEMA, *((1, part) for part in parts * 2))
    )
    merged = records(sketches.merge_sketches_by_group(sketches_df, ["doc_id"]))
    assert sorted(row["hash"] for row in merged) == full["a"]["hashes"]


def test_distinguishes_short_texts_with_no_sampled_hashes(compare):
    rows = compare(("Hi", "hi"), ("hi", "ho"), (None, " "), ("", "hi"), fraction=1e-9)
    assert (
        [row["inside"] for row in rows]
        == [row["alike"] for row in rows]
        == [1, 0, 1, 0]
    )
    assert rows[0]["text"] == rows[1]["text"] != rows[2]["text"] == ":"


def containment_ratios(table, pairs, **kwargs) -> list[float]:
    df = table("a string, b string", *pairs).coalesce(1)
    containment_df = sketches.with_containment(df, "a", ["b"], **kwargs)
    return [row["in_b"] for row in records(containment_df)]


def test_containment_is_exact_for_texts_with_no_sampled_hashes(table):
    words = random_text(random.Random(4), 60).split()
    texts = [
        " ".join(words[start : start + size])
        for start in (0, 3, 30)
        for size in (5, 12, 25)
    ]
    texts += ["x " * 500 + "y", "X X X X X"]
    pairs = [(query, target) for query in texts for target in [*texts, None]]
    expected = [len(shingles(a) & shingles(b)) / len(shingles(a)) for a, b in pairs]
    assert containment_ratios(table, pairs, fraction=1e-9) == expected


@pytest.mark.parametrize("fraction", [1e-9, 1])
def test_text_shorter_than_shingle_uses_phrase_match(table, fraction):
    target = "one two three four five six"
    pairs = [
        ("Two three", target),
        ("six", target),
        ("three two", target),
        ("", target),
        (None, " "),
    ]
    assert containment_ratios(table, pairs, fraction=fraction) == [1, 1, 0, 0, 1]


def test_containment_uses_sketches_for_texts_with_sampled_hashes(table, compare):
    rng = random.Random(5)
    page = random_text(rng, 600)
    other = random_text(rng, 600)
    pairs = [(f"{page} {other}", page), (page, other), (page, None)]
    assert containment_ratios(table, pairs) == [
        row["inside"] for row in compare(*pairs)
    ]
