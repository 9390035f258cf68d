"""Data quality checks and audits that run on a lake or directly on a folder of raw extracts."""

import warnings
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dockledger.model.dimensions import ITEM, SUPPLIER, WAREHOUSE
from dockledger.model.star import RECEIPT_TABLES, Model
from dockledger.operators.stacking import union_with_labels
from dockledger.plans.build import build_tables
from dockledger.quality import audits, profiles
from dockledger.schemas import INGESTED_AT, ORDER_KEY
from dockledger.session import run_concurrently
from dockledger.sources.extracts import FULL_EXTRACTS, read_extract
from dockledger.sources.lake import Lake, create_scratch_lake

_GATE_INPUTS = (
    *("bronze_goods_receipts", "silver_purchase_orders", WAREHOUSE.master),
    *(dimension.table for dimension in (ITEM, SUPPLIER, WAREHOUSE)),
)


def orphan_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines referenced by receipts but missing from the order extract."""
    model = Model.open(spark, folder)
    return audits.find_orphan_references(
        model["bronze_goods_receipts"], model["silver_purchase_orders"]
    )


def unknown_code_audit(
    spark: SparkSession, folder: str, **updates: DataFrame
) -> DataFrame:
    """Return item, supplier and warehouse codes that would cause fact rows to be dropped.

    When auditing a lake, also pass ``po_updates``; otherwise it is skipped with a warning.
    """
    masters = _get_master_tables(Model.open(spark, folder))
    names = ("purchase_orders", "po_updates", "stock_issues", "goods_receipts")
    return audits.find_unknown_codes(
        _load_raw_tables(spark, folder, names, updates), masters
    )


def order_line_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the count and value of order lines dropped or duplicated in the fact table."""
    model = Model.open(spark, folder)
    return audits.reconcile_order_lines(
        model["silver_purchase_orders"], _get_master_tables(model)
    )


def repeated_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate master codes, order lines and receipt IDs, and flag conflicting records."""
    model = Model.open(spark, folder)
    receipts = audits.normalize_receipts(model["bronze_goods_receipts"])
    keyed_tables = {
        "item_master": (model[ITEM.master], [ITEM.code]),
        "supplier_master": (model[SUPPLIER.master], [SUPPLIER.code]),
        "warehouse_master": (model[WAREHOUSE.master], [WAREHOUSE.code]),
        "purchase_orders": (model["silver_purchase_orders"], ORDER_KEY),
        "goods_receipts": (receipts, ["receipt_id"]),
    }
    duplicates = {
        name: audits.find_duplicate_keys(df, key_cols).withColumnRenamed(
            key_cols[0], "key_text"
        )
        for name, (df, key_cols) in keyed_tables.items()
    }
    return union_with_labels(duplicates, "source_table").select(
        "source_table", "key_text", "po_line", "copies", "versions", "conflicting"
    )


def malformed_value_audit(
    spark: SparkSession, folder: str, **updates: DataFrame
) -> DataFrame:
    """Return all malformed numbers and dates in the CSV extracts that would fail a load.

    When auditing a lake, also pass ``po_updates`` and ``item_updates``; any that are omitted are
    skipped with a warning.
    """
    names = (
        "purchase_orders",
        "po_updates",
        "stock_issues",
        "item_master",
        "item_updates",
    )
    return audits.find_malformed_values(_load_raw_tables(spark, folder, names, updates))


def landing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, padding and distinct values for every column of the six full extracts."""
    return profiles.profile_columns(
        spark, _load_raw_tables(spark, folder, FULL_EXTRACTS.values(), {})
    )


def receipt_file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each receipt file's record count by outcome."""
    model = Model.open(spark, folder)
    bronze_receipts = model["bronze_goods_receipts"]
    orders = model["silver_purchase_orders"]
    return audits.reconcile_receipt_files(bronze_receipts, orders)


def _load_raw_tables(
    spark: SparkSession,
    folder: str,
    names: Collection[str],
    updates: Mapping[str, DataFrame],
) -> dict[str, DataFrame]:
    """Load the named extracts. A lake stores full extracts in bronze; updates must be passed in."""
    lake = Lake(spark, folder)
    if not lake:
        return {
            name: updates.get(name) or read_extract(spark, folder, name)
            for name in names
        }
    bronze_tables = {
        name: table for table, name in FULL_EXTRACTS.items() if name in names
    }
    extracts = {
        name: lake[table].drop(INGESTED_AT) for name, table in bronze_tables.items()
    }
    extracts |= {name: df for name, df in updates.items() if name in names}
    missing = [name for name in names if name not in extracts]
    if missing:
        warnings.warn(
            f"Not examined, since a lake does not keep them: {missing}", stacklevel=3
        )
    return extracts


def _get_master_tables(model: Model) -> dict[str, DataFrame]:
    dimensions = {"supplier": SUPPLIER, "item": ITEM, "warehouse": WAREHOUSE}
    return {kind: model[dimension.master] for kind, dimension in dimensions.items()}
