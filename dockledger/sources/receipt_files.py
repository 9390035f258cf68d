"""Incremental receipt file ingestion. Each file is loaded or rejected in full, exactly once.

Spark's JSON reader would coerce numbers to strings, or keep the leading records of a truncated
file. Parsing each value as a variant preserves its JSON type so that it can be validated.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, localtimestamp
from pyspark.sql.types import StructType

from dockledger.operators.joins import skew_join
from dockledger.operators.stacking import union_by_name
from dockledger.schemas import INGESTED_AT, RAW_RECEIPT, SOURCE_FILE
from dockledger.session import run_concurrently
from dockledger.sources.files import file_name, input_file
from dockledger.sources.json_files import with_records
from dockledger.sources.lake import Lake
from dockledger.sources.listing import find_empty_files
from dockledger.sources.scratch import materialize, short_lived_scratch

BRONZE_RECEIPTS = "bronze_goods_receipts"
FILE_LOG = "receipt_file_log"
REJECTED_FILES = "rejected_receipt_files"

# Expected JSON type of each field, as reported by schema_of_variant. Nulls are reported as VOID.
VALUE_TYPES = {
    "receipt_id": "STRING",
    "receipt_ts": "STRING",
    "warehouse": "STRING",
    "po_ref.number": "STRING",
    "po_ref.line": "BIGINT",
    "qty": "BIGINT",
}

_UNTYPED_RECORD = """receipt_id variant, receipt_ts variant, warehouse variant,
    po_ref struct<number: variant, line: variant>, qty variant"""


def ingest_receipt_files(
    lake: Lake, files: DataFrame, ingested_at: datetime | None = None
) -> DataFrame:
    """Ingest the files not yet in the lake's file log, and return their bronze records.

    ``files`` has ``file_name``, ``landed_at`` and ``body``. Records keep their ``_position`` unless
    the table comes from a full load, which has no such column. The caller must commit.
    """
    if FILE_LOG in lake:
        files = skew_join(
            files, lake[FILE_LOG].select("file_name"), ["file_name"], "left_anti"
        )
    with short_lived_scratch(lake.spark):
        parsed_df = materialize(parse_receipt_files(files))
        rejected_df = parsed_df.filter("records IS NULL").select(
            "file_name", "landed_at"
        )
        records_df = explode_file_records(parsed_df, ingested_at or datetime.now(UTC))
        if BRONZE_RECEIPTS in lake:
            records_df = records_df.select(*lake.describe(BRONZE_RECEIPTS).schema.names)
        appended_df, *_ = run_concurrently(
            lake.spark,
            lambda: lake.append(BRONZE_RECEIPTS, records_df),
            lambda: lake.append(FILE_LOG, build_file_log(parsed_df)),
            lambda: lake.append(REJECTED_FILES, rejected_df),
        )
    return appended_df


def clear_file_log(lake: Lake) -> None:
    """Clear the file log and the rejected files table.

    Required when bronze is replaced, or the log would block files from being re-ingested.
    """
    lake.drop(FILE_LOG)
    lake.drop(REJECTED_FILES)


def parse_receipt_files(files: DataFrame) -> DataFrame:
    """Parse each file's ``body`` into a ``records`` array, or null if the file is malformed."""
    has_valid_types = " AND ".join(
        f"coalesce(schema_of_variant(record.{field}) IN ('{expected_type}', 'VOID'), true)"
        for field, expected_type in VALUE_TYPES.items()
    )
    cast_expr = f"CAST(records AS array<{RAW_RECEIPT.simpleString()}>)"
    records_expr = f"if(forall(records, record -> {has_valid_types}), {cast_expr}, NULL) AS records"
    parsed_df = with_records(files, "body", StructType.fromDDL(_UNTYPED_RECORD))
    return parsed_df.selectExpr("file_name", "landed_at", records_expr)


def explode_file_records(parsed_df: DataFrame, ingested_at: datetime) -> DataFrame:
    """Explode parsed files into bronze rows, each with its 1-based ``_position`` in the file."""
    return (
        parsed_df.selectExpr("file_name", "posexplode(records) AS (index, record)")
        .selectExpr("record.*", "index + 1 AS _position", f"file_name AS {SOURCE_FILE}")
        .withColumn(INGESTED_AT, lit(ingested_at))
    )


def build_file_log(parsed_df: DataFrame) -> DataFrame:
    """Build a log row for each parsed file with its status, record count and total quantity.

    A total that overflows BIGINT becomes null instead of failing the load.
    """
    total_qty_expr = """aggregate(array_compact(records.qty), NULL::DECIMAL(38, 0),
        (total, qty) -> coalesce(total, 0) + qty)"""
    return parsed_df.selectExpr(
        "file_name",
        "landed_at",
        "if(records IS NULL, 'rejected', 'loaded') AS status",
        "coalesce(array_size(records), 0L) AS records",
        f"try_cast({total_qty_expr} AS BIGINT) AS total_qty",
    )


def read_receipt_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder as one row per file, including empty files."""
    non_empty_files = as_receipt_files(spark.read.text(folder, wholetext=True))
    return union_by_name([non_empty_files, find_empty_receipt_files(spark, folder)])


def find_empty_receipt_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find zero-byte files, which Spark's readers skip. ``landed_at`` is the detection time."""
    return find_empty_files(spark.read.load(folder, "binaryFile")).select(
        file_name("file").alias("file_name"),
        localtimestamp().alias("landed_at"),
        lit("").alias("body"),
    )


def as_receipt_files(text_df: DataFrame) -> DataFrame:
    """Convert files read with ``wholetext`` to the schema that `ingest_receipt_files` expects."""
    return text_df.select(
        input_file("file_name").alias("file_name"),
        expr("CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ) AS landed_at"),
        col("value").alias("body"),
    )
