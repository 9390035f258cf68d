import csv
import json
import random
from datetime import datetime

import pytest

from dockledger.schemas import RAW_RECEIPT, RECEIPT_FILE, SOURCE_FILE
from dockledger.sources import receipt_files
from dockledger.sources.extracts import read_extract
from tests import worked_example
from tests.compare import sorted_rows

# Synthetic edge-case strings.
ONE_LINE_TEXTS = [
    " a ",
    '"',
    'a"b',
    '"a"',
    "a,b",
    "a\\",
    'a\\"b',
    "#a",
    "\t",
    " ",
    "Öl ₹",
    "007",
]
TEXTS = [*ONE_LINE_TEXTS, "a\nb", "a\r\nb", "a\rb", "\n", "null", "x" * 9000]
MULTI_BLOCK_TEXT = 'left,right\n\n"a","b"\n' * 200


def write_csv(path, texts, line_end="\n", encoding="utf-8") -> str:
    with path.open("w", newline="", encoding=encoding) as file:
        rows = [("left", "right"), ("", ""), *((text, text) for text in texts)]
        csv.writer(file, lineterminator=line_end).writerows(rows)
    return str(path)


def expected_csv_rows(texts, source_file: str) -> list[tuple]:
    return [
        (None, None, source_file),
        *sorted((text, text, source_file) for text in texts),
    ]


def task_count(df) -> int:
    return df.selectExpr("spark_partition_id()").distinct().count()


@pytest.fixture
def small_blocks(configure):
    """Force Spark to split the small test files into multiple partitions."""
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(params=["one block", "many blocks"])
def any_blocks(request):
    if request.param == "many blocks":
        request.getfixturevalue("small_blocks")


def receipts(count: int, **overrides) -> list[dict]:
    records = (
        worked_example.receipt(f"R{n}", None, "Öl", "P", n, n) | overrides
        for n in range(count)
    )
    return [{}, *records, {"po_ref": {}}, {}]


# Synthetic JSON file contents.
VALID_JSON_CASES = {
    " [ ]\n": [],
    '[{"qty": 1, "qty": 2}]': [(None, None, None, None, 2)],
    "[{}]": [(None, None, None, None, None)],
    '[{"qty": null, "po_ref": null, "Qty": "x", "extra": [{}]}]': [(None,) * 5],
    '[{"qty": -9223372036854775808, "po_ref": {}}]': [
        (None, None, None, (None, None), -(2**63))
    ],
    r'[{"po_ref": {"line": 2, "number": " P\tü"}, "receipt_id": "\"],"}]': [
        ('"],', None, None, (" P\tü", 2), None)
    ],
}
INVALID_JSON_BODIES = [
    *(None, "", " ", "null", "export failed", '"[]"', '{"qty": 1}', "[", '[{"qty": 1}'),
    *(
        '[{"qty": 1},]',
        "[] []",
        "[]]",
        "[],1",
        "[],1]",
        "[{'qty': 1}]",
        "[null]",
        "[[]]",
        "[1]",
    ),
    *(
        '[{"qty": "1"}]',
        '[{"qty": 1.0}]',
        '[{"qty": true}]',
        '[{"qty": 9223372036854775808}]',
    ),
    *('[{"receipt_id": 1}]', '[{"receipt_ts": []}]', '[{"qty": 1}, {"warehouse": {}}]'),
    *('[{"po_ref": "P/1"}]', '[{"po_ref": []}]', '[{"po_ref": {"number": 1}}]'),
    *(
        '[{"po_ref": {"line": "1"}}]',
        '[{"po_ref": ""}]',
        '[""]',
        '""',
        '[{"qty": 1e2}]',
        "[],[]",
    ),
    *(
        '[{"extra": NaN}]',
        '[{"extra": tru}]',
        r'[{"extra": "\x"}]',
        r'[{"warehouse": "\x"}]',
    ),
    *(
        '[{"warehouse": "a\tb"}]',
        '[{"qty": 01}]',
        '[]], "more": [[]',
        "[] // nothing today",
    ),
]


def test_ingestion_is_idempotent_and_loads_or_rejects_entire_files(lake, table):
    bodies = [*VALID_JSON_CASES, *INVALID_JSON_BODIES]
    files_df = table(
        RECEIPT_FILE.toDDL(), *((repr(b), datetime(2026, 1, 1), b) for b in bodies)
    )
    for _ in range(2):
        receipt_files.ingest_receipt_files(lake, files_df)
    records_df = lake["bronze_goods_receipts"].select(
        "_source_file", *RAW_RECEIPT.names
    )
    assert sorted_rows(records_df) == sorted(
        (repr(b), *row) for b in VALID_JSON_CASES for row in VALID_JSON_CASES[b]
    )
    rejected_df = lake[receipt_files.REJECTED_FILES].select("file_name")
    assert sorted_rows(rejected_df) == sorted(
        (repr(body),) for body in INVALID_JSON_BODIES
    )
    assert lake[receipt_files.FILE_LOG].count() == len(bodies)


def matches_type(value: object, expected_type: type | dict) -> bool:
    """Return whether a parsed JSON value is null or matches a type or dict of field types."""
    if isinstance(expected_type, dict) and isinstance(value, dict):
        return all(
            matches_type(value.get(name), field_type)
            for name, field_type in expected_type.items()
        )
    return value is None or type(value) is expected_type


def reference_record_count(body: str) -> int | None:
    try:
        records = json.loads(body)
    except ValueError:
        return None
    schema = dict.fromkeys(["receipt_id", "receipt_ts", "warehouse"], str)
    schema |= {"po_ref": {"number": str, "line": int}, "qty": int}
    is_valid = type(records) is list and all(
        r is not None and matches_type(r, schema) for r in records
    )
    return len(records) if is_valid else None


def test_fuzzed_json_validation_matches_reference_parser(table):
    # Generate synthetic corruption by randomly mutating a valid file.
    rng = random.Random(2)
    valid_json = json.dumps(receipts(2, extra=[1.5, {"a": True}, None]))
    tokens = ["", "", "null", '"x"', "[]", "{}", *"[]{}:,\"\\ \n-.e07'"]
    bodies = set()
    for _ in range(6000):
        start = rng.randrange(len(valid_json) + 1)
        bodies.add(
            valid_json[:start]
            + rng.choice(tokens)
            + valid_json[start + rng.choice([0, 1, 1, 4]) :]
        )
    files_df = table(RECEIPT_FILE.toDDL(), *((body, None, body) for body in bodies))
    parsed_df = receipt_files.parse_receipt_files(files_df).selectExpr(
        "file_name", "array_size(records)"
    )
    assert dict(sorted_rows(parsed_df)) == {
        body: reference_record_count(body) for body in bodies
    }


def test_loads_file_when_total_qty_overflows(lake, table):
    body = json.dumps([{"qty": 2**63 - 1}] * 2)
    files_df = table(RECEIPT_FILE.toDDL(), ("huge.json", datetime(2026, 1, 1), body))
    assert receipt_files.ingest_receipt_files(lake, files_df).count() == 2
    assert sorted_rows(lake[receipt_files.FILE_LOG].select("records", "total_qty")) == [
        (2, None)
    ]


def test_zero_byte_file_is_logged_as_rejected(spark, lake, tmp_path_factory):
    landing_dir = tmp_path_factory.mktemp("inbox")
    (landing_dir / "full 1.json").write_text("[{}]")
    (landing_dir / "void 100%.json").write_text("")
    receipt_files.ingest_receipt_files(
        lake, receipt_files.read_receipt_folder(spark, str(landing_dir))
    )
    log_df = lake[receipt_files.FILE_LOG].select("file_name", "status")
    assert sorted_rows(log_df) == [
        ("full 1.json", "loaded"),
        ("void 100%.json", "rejected"),
    ]


def test_read_extract_raises_on_missing_column(spark, messy_extracts, tmp_path):
    issues_df = read_extract(spark, messy_extracts, "stock_issues")
    issues_df.withColumnRenamed("issued_qty", "qty").write.parquet(
        f"{tmp_path}/stock_issues.parquet"
    )
    with pytest.raises(ValueError, match="lacks .'issued_qty'"):
        read_extract(spark, str(tmp_path), "stock_issues")
