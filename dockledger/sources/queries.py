"""Ingestion jobs on a folder of raw extracts."""

from pyspark.sql import DataFrame, SparkSession

from dockledger.sources.extracts import read_extract
from dockledger.sources.lake import create_scratch_lake
from dockledger.sources.receipt_files import ingest_receipt_files


def json_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load raw receipt files into bronze, quarantine malformed files, and return the records."""
    lake = create_scratch_lake(spark)
    ingest_receipt_files(lake, read_extract(spark, folder, "receipt_files"))
    lake.commit()
    return lake["bronze_goods_receipts"].selectExpr(
        "_source_file AS source_file",
        "_position AS position",
        "receipt_id",
        "receipt_ts",
        "warehouse",
        "po_ref.number AS po_ref_number",
        "po_ref.line AS po_ref_line",
        "qty",
    )
