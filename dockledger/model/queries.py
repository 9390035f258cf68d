"""Queries for the silver and gold tables, computed from raw extracts or read from a built lake."""

from pyspark.sql import DataFrame, SparkSession

from dockledger.model import inventory
from dockledger.model.star import Model
from dockledger.sources.lake import create_scratch_lake


def silver_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item master with conformed codes, trimmed text and typed costs."""
    return Model.open(spark, data_dir)["silver_items"]


def silver_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplier master with conformed codes and trimmed text."""
    return Model.open(spark, data_dir)["silver_suppliers"]


def silver_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse master with conformed codes and trimmed text."""
    return Model.open(spark, data_dir)["silver_warehouses"]


def silver_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order lines with conformed codes and typed dates, quantities and prices."""
    return Model.open(spark, data_dir)["silver_purchase_orders"]


def silver_stock_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed stock issues that have a positive quantity."""
    return Model.open(spark, data_dir)["silver_stock_issues"]


def silver_goods_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record per receipt, if it has a positive quantity and a known order line."""
    return Model.open(spark, data_dir)["silver_goods_receipts"]


def silver_receipts_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine table: raw rejected receipts, each with one reason."""
    table = "silver_receipts_quarantine"
    lake = create_scratch_lake(spark)
    lake.replace(table, Model.open(spark, data_dir)[table])
    lake.commit()
    return lake[table]


def dim_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item dimension, with consecutive surrogate keys in code order."""
    return Model.open(spark, data_dir)["dim_item"]


def dim_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the supplier dimension, with consecutive surrogate keys in code order."""
    return Model.open(spark, data_dir)["dim_supplier"]


def dim_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse dimension, with consecutive surrogate keys in code order."""
    return Model.open(spark, data_dir)["dim_warehouse"]


def receipt_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's total and on-time received quantity and its receipt date range."""
    return Model.open(spark, data_dir).receipt_rollup()


def fact_po_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line's values, lead time, and on-time, in-full and OTIF flags."""
    return Model.open(spark, data_dir)["fact_po_line"]


def movement_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union receipts and issues into one ledger of stock movements."""
    model = Model.open(spark, data_dir)
    matches = model.receipt_matches("item_code", "unit_price")
    return inventory.build_movement_ledger(matches, model["silver_stock_issues"])


def monthly_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly quantities in and out by natural key, including codes not in master data."""
    return inventory.aggregate_monthly_movements(
        Model.open(spark, data_dir).movements()
    )


def fact_inventory_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return movements and closing stock per item, warehouse and month with activity."""
    return Model.open(spark, data_dir)["fact_inventory_monthly"]
