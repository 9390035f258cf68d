"""Incremental jobs that run on a folder of raw extracts.

Each job builds its initial tables in a scratch lake, then applies the updates from the folder.
"""

from pyspark.sql import DataFrame, SparkSession

from dockledger.incremental import items
from dockledger.model.dimensions import ORDER_DIMENSIONS, STOCK_DIMENSIONS
from dockledger.model.star import Model
from dockledger.operators.joins import filter_by_keys, skew_join
from dockledger.plans.build import build_in_scratch
from dockledger.schemas import ORDER_KEY
from dockledger.sources.extracts import read_extract, read_extracts
from dockledger.sources.lake import create_scratch_lake

INCREMENTAL_SOURCES = ("po_updates", "receipt_files")
RECEIPT_STATE = ()


def dim_item_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the item dimension after merging updates, preserving existing surrogate keys."""
    lake = build_in_scratch(spark, folder, ["dim_item"])
    before_df = lake["dim_item"]
    items.merge_items(lake, read_extract(spark, folder, "item_updates"))
    lake.commit()
    return items.classify_item_changes(before_df, lake["dim_item"])
