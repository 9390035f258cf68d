"""All keys, passwords, names and hosts in this file are fake test data."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from dockledger.llm.credentials import find_secrets, redact_secrets
from dockledger.llm.queries import secret_findings
from dockledger.operators.stacking import create_literal_df
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, sorted_rows, records

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
OPAQUE_TOKEN = "Zx9Qw8Er7Ty6Ui5Op4As3Df2"
HEX_TOKEN = "0123456789abcdef" * 2

LINKED_CREDENTIAL_CASES = {
    OPAQUE_TOKEN: [],
    "user: alice": [],
    "pin=1234 and pw=hunter": [],
    f"see https://docs.example.com/ {OPAQUE_TOKEN}": [],
    "user=alice host=db.example.com": [],
    f"{FAKE_ACCESS_KEY}\n{OPAQUE_TOKEN}": [
        ("access", FAKE_ACCESS_KEY),
        ("opaque", OPAQUE_TOKEN),
    ],
    f"{FAKE_ACCESS_KEY}\n \n{OPAQUE_TOKEN}": [("access", FAKE_ACCESS_KEY)],
    f"{FAKE_ACCESS_KEY}\n[other]\n{OPAQUE_TOKEN}": [("access", FAKE_ACCESS_KEY)],
    f"{OPAQUE_TOKEN}{'😀' * 200}{FAKE_ACCESS_KEY}": [
        ("opaque", OPAQUE_TOKEN),
        ("access", FAKE_ACCESS_KEY),
    ],
    f"{OPAQUE_TOKEN}{'😀' * 201}{FAKE_ACCESS_KEY}": [("access", FAKE_ACCESS_KEY)],
    "Login     : 'bob', PW = abc": [("account", "bob"), ("phrase", "abc")],
    "Server=db.example.com:1433;Pwd=a!b": [
        ("host", "db.example.com:1433"),
        ("phrase", "a!b"),
    ],
    "user=eve password=longenough": [("account", "eve"), ("assign", "longenough")],
    "db://ann:s3c@example.org/x": [
        ("url_user", "ann"),
        ("url_password", "s3c"),
        ("url_host", "example.org"),
    ],
    f'token = "{HEX_TOKEN}"': [("assign", HEX_TOKEN), ("hex", HEX_TOKEN)],
}
STRONG_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
TEXT_FRAGMENTS = [
    "token",
    "API_KEY",
    "ſecret",
    "Passwd",
    "=",
    ":",
    " ",
    "     ",
    '"',
    "abc",
    "abcdef",
]
TEXT_FRAGMENTS += [
    "😀",
    "\ufeff",
    "\n\n",
    FAKE_ACCESS_KEY,
    FAKE_ACCESS_KEY[:19],
    HEX_TOKEN,
    HEX_TOKEN[:23],
    "user=",
    "token=",
    OPAQUE_TOKEN,
]


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(1500)
    ]
    texts = [
        *LINKED_CREDENTIAL_CASES,
        *LINKED_CREDENTIAL_CASES,
        *EDGE_CASE_TEXTS,
        *random_texts,
        f"é {FAKE_ACCESS_KEY} pw=abc " * 2000,
    ]
    df = create_literal_df(
        spark, ((i % 5 or None, text) for i, text in enumerate(texts)), DOCUMENT_SCHEMA
    )
    return df.withColumns({"row": lit(1), "findings": lit("old"), "first": lit(2)})


@pytest.fixture(scope="module")
def scanned(documents) -> list[dict]:
    return records(find_secrets(documents))


@pytest.mark.parametrize(
    "text", LINKED_CREDENTIAL_CASES, ids=range(len(LINKED_CREDENTIAL_CASES))
)
def test_weak_matches_require_nearby_complementary_match(scanned, text):
    findings = next(row["findings"] for row in scanned if row["text"] == text)
    assert [
        (f["kind"], text[f["start"] : f["end"]]) for f in findings
    ] == LINKED_CREDENTIAL_CASES[text]


def test_strong_findings_match_reference_regexes(scanned, documents):
    assert len(scanned) == documents.count()
    for row in scanned:
        expected = [
            (kind, *match.span(group))
            for kind, (pattern, group, min_length) in STRONG_PATTERNS.items()
            for match in re.finditer(pattern, row["text"] or "")
            if len(match[group]) >= min_length
        ]
        actual = [
            tuple(finding.values())
            for finding in row["findings"]
            if finding["kind"] in STRONG_PATTERNS
        ]
        assert actual == sorted(expected, key=lambda finding: finding[1]), row["text"]


def test_redacts_only_detected_spans(scanned, documents):
    def reference_redact(text: str | None, findings: list[dict]) -> str | None:
        masked_offsets = {
            offset for f in findings for offset in range(f["start"], f["end"])
        }
        output_chars = (
            (i, c) for i, c in enumerate(text or "") if not {i - 1, i} <= masked_offsets
        )
        return text and "".join(
            "<x>" if offset in masked_offsets else character
            for offset, character in output_chars
        )

    expected = [
        (row["doc_id"], reference_redact(row["text"], row["findings"]), 1, "old", 2)
        for row in scanned
    ]
    assert sorted_rows(redact_secrets(documents, "<x>").collect()) == sorted_rows(
        expected
    )


def test_report_lists_full_match_spans(spark, scanned, tmp_path):
    texts = [row["text"] for row in scanned] + [
        f"😀 {HEX_TOKEN}api_key = '{HEX_TOKEN}'"
    ]
    create_literal_df(spark, enumerate(texts), DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = sorted(secret_findings(spark, str(tmp_path)).collect())
    for text, row in zip(texts, report, strict=True):
        matches = sorted(
            (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
            for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
                STRONG_PATTERNS.items()
            )
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        spans = [span for *_, span in matches]
        assert [
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in STRONG_PATTERNS
        ] == spans
        assert row.base_sha256 == sha256(",".join(spans).encode()).hexdigest()
        for kind in STRONG_PATTERNS:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
