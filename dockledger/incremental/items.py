"""Item dimension upserts that preserve surrogate keys so existing fact rows stay valid."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from dockledger.model.dimensions import ITEM
from dockledger.model.silver import clean_items
from dockledger.operators.copies import ascending_nulls_last, first_per_key
from dockledger.operators.joins import skew_join
from dockledger.operators.ordering import with_row_numbers
from dockledger.operators.stacking import union_by_name
from dockledger.sources.lake import Lake

ATTRIBUTE_COLUMNS = [name for name in ITEM.columns if name not in (ITEM.key, ITEM.code)]


def merge_items(lake: Lake, updates_df: DataFrame) -> DataFrame:
    """Upsert the latest record per item (SCD Type 1), assigning new codes the next surrogate keys.

    Returns the upserted dimension rows. Also updates the silver master table if it exists.
    """
    existing_df = lake[ITEM.table]
    cleaned_df = clean_items(updates_df.filter("item_code IS NOT NULL"), "extracted_at")
    latest_df = first_per_key(
        cleaned_df,
        [ITEM.code],
        [desc("extracted_at"), *ascending_nulls_last(*ATTRIBUTE_COLUMNS)],
    )
    updated_df = skew_join(
        existing_df.select(ITEM.key, ITEM.code), latest_df, [ITEM.code]
    )
    new_items_df = skew_join(
        latest_df, existing_df.select(ITEM.code).distinct(), [ITEM.code], "left_anti"
    )
    max_key = existing_df.selectExpr("coalesce(max(item_key), 0)").scalar()
    inserted_df = with_row_numbers(
        new_items_df, ascending_nulls_last(ITEM.code), ITEM.key
    )
    inserted_df = inserted_df.withColumn(ITEM.key, max_key + col(ITEM.key))
    merged_df = union_by_name([updated_df, inserted_df]).select(*ITEM.columns)
    merged_df = lake.upsert(ITEM.table, merged_df, [ITEM.key])
    if ITEM.master in lake:
        lake.upsert(ITEM.master, merged_df.drop(ITEM.key), [ITEM.code])
    return merged_df


def classify_item_changes(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the merged dimension rows with their ``previous_cost`` and ``change`` type."""
    attributes_sql = f"struct({', '.join(ATTRIBUTE_COLUMNS)})"
    previous_df = before_df.selectExpr(ITEM.key, f"{attributes_sql} AS previous")
    return skew_join(after_df, previous_df, [ITEM.key], "left").selectExpr(
        *ITEM.columns,
        "previous.unit_cost AS previous_cost",
        f"""CASE WHEN previous IS NULL THEN 'inserted'
            WHEN previous <=> {attributes_sql} THEN 'kept' ELSE 'updated' END AS change""",
    )
