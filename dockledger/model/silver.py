"""Clean the five CSV extracts and cast them to their silver types.

Duplicate rows and keys are preserved: they are source data errors for the quality gate to
report. A malformed number or date fails the job instead of being cast to null.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import trim

from dockledger.functions.text import TYPED_COLUMNS, conform_code
from dockledger.schemas import get_column_names

# Cleaning rules by column name, shared by all tables. Other columns are trimmed, preserving case.
CLEANING_RULES: Mapping[str, Callable[[str], Column]] = {
    "item_code": conform_code,
    "supplier_code": conform_code,
    "warehouse_code": conform_code,
    "uom": conform_code,
    **{name: column_type.parse for name, column_type in TYPED_COLUMNS.items()},
}


def _clean(raw: DataFrame, table: str, *passthrough_cols: str) -> DataFrame:
    cleaned = (
        CLEANING_RULES.get(name, trim)(name).alias(name)
        for name in get_column_names(table)
    )
    return raw.select(*cleaned, *passthrough_cols)


def clean_items(raw: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Clean and cast the item master, keeping ``passthrough_cols`` unchanged."""
    return _clean(raw, "silver_items", *passthrough_cols)


def clean_suppliers(raw: DataFrame) -> DataFrame:
    """Conform codes and trim text in the supplier master."""
    return _clean(raw, "silver_suppliers")


def clean_warehouses(raw: DataFrame) -> DataFrame:
    """Conform codes and trim text in the warehouse master."""
    return _clean(raw, "silver_warehouses")


def clean_orders(raw: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Clean and cast order lines, keeping ``passthrough_cols`` unchanged."""
    return _clean(raw, "silver_purchase_orders", *passthrough_cols)


def clean_issues(raw: DataFrame) -> DataFrame:
    """Clean and cast stock issues, dropping rows without a positive quantity."""
    return _clean(raw, "silver_stock_issues").filter("issued_qty > 0")
