"""End-to-end jobs that read a folder of raw extracts and write to scratch storage."""

from collections import ChainMap
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from dockledger.model.star import RECEIPT_TABLES, Model
from dockledger.operators.stacking import (
    union_by_name,
    union_with_labels,
    table_row_counts,
)
from dockledger.plans.build import (
    CLUSTERING,
    SILVER_AND_GOLD,
    build_in_scratch,
    build_tables,
)
from dockledger.plans.publish import validate_and_publish, get_published_load
from dockledger.plans.sql_models import run_sql_models
from dockledger.schemas import GOLD, LAYERS
from dockledger.session import run_concurrently
from dockledger.sources import catalog
from dockledger.sources.extracts import BronzeExtracts, read_extracts
from dockledger.sources.lake import Lake, create_scratch_lake
from dockledger.sources.receipt_files import ingest_receipt_files
from dockledger.sources.scratch import materialize, create_scratch_folder

ISSUE_MODELS = ("silver_stock_issues", "issue_totals", "warehouse_issue_totals")


def silver_gold_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the seven silver and six gold tables, and return their row counts."""
    lake = build_in_scratch(spark, folder)
    counts = {
        layer: table_row_counts(lake.select(LAYERS[layer]))
        for layer in ("silver", "gold")
    }
    return union_with_labels(counts, "layer").select("table_name", "layer", "row_count")


def sql_materialize(spark: SparkSession, folder: str) -> DataFrame:
    """Run the bundled SQL models that aggregate stock issues, and return the final table."""
    lake = create_scratch_lake(spark)
    schema = "issue_models"
    raw_issues = catalog.quoted("parquet", f"{folder}/stock_issues.parquet")
    catalog.create_schema(lake, schema)
    catalog.create_view(
        spark, schema, "bronze_stock_issues", f"SELECT * FROM {raw_issues}"
    )
    run_sql_models(
        lake, schema, f"file:{Path(__file__).resolve().parent / schema}", ISSUE_MODELS
    )
    return catalog.read_table(spark, schema, ISSUE_MODELS[-1])
