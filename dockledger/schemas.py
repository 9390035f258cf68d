"""Names, columns and types of every table, from the raw extracts to the star schema."""

from collections.abc import Mapping

from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ORDER_KEY = ("po_number", "po_line")
STOCK_CODES = ("item_code", "warehouse_code")
STOCK_KEYS = ("item_key", "warehouse_key")

INGESTED_AT = "_ingested_at"
SOURCE_FILE = "_source_file"

# State for incremental updates is stored separately from the silver and gold tables: the
# current version of each amended order line, and the receipt totals for each line.
AMENDMENTS = "order_amendments"
ROLLUP = "receipt_rollup"


def string_fields(*names: str) -> list[StructField]:
    """Return a nullable string field for each name."""
    return [StructField(name, StringType()) for name in names]


# Source system schemas, with columns in file order.
RAW_ITEM = StructType(
    string_fields("item_code", "category", "item_name", "unit_cost", "uom")
)
RAW_SUPPLIER = StructType(string_fields("supplier_code", "supplier_name", "country"))
RAW_WAREHOUSE = StructType(string_fields("warehouse_code", "warehouse_name", "region"))
RAW_ORDER = StructType(
    string_fields(*ORDER_KEY, "supplier_code", *STOCK_CODES)
    + string_fields("order_date", "ordered_qty", "promised_date", "unit_price")
)
RAW_ISSUE = StructType(string_fields("issue_date", *STOCK_CODES, "issued_qty"))
RAW_RECEIPT = StructType(
    [
        *string_fields("receipt_id", "receipt_ts", "warehouse"),
        StructField(
            "po_ref", StructType(string_fields("number")).add("line", LongType())
        ),
        StructField("qty", LongType()),
    ]
)
RAW_ORDER_UPDATE = StructType(
    [*RAW_ORDER, StructField("extracted_at", TimestampNTZType())]
)
RAW_ITEM_UPDATE = StructType(
    [*RAW_ITEM, StructField("extracted_at", TimestampNTZType())]
)
RECEIPT_FILE = StructType(
    [
        *string_fields("file_name"),
        StructField("landed_at", TimestampNTZType()),
        *string_fields("body"),
    ]
)

BRONZE: Mapping[str, StructType] = {
    "bronze_items": RAW_ITEM,
    "bronze_suppliers": RAW_SUPPLIER,
    "bronze_warehouses": RAW_WAREHOUSE,
    "bronze_purchase_orders": RAW_ORDER,
    "bronze_stock_issues": RAW_ISSUE,
    "bronze_goods_receipts": RAW_RECEIPT,
}

SILVER: Mapping[str, Mapping[str, str]] = {
    "silver_items": {
        "item_code": "string",
        "item_name": "string",
        "category": "string",
        "uom": "string",
        "unit_cost": "decimal(12,2)",
    },
    "silver_suppliers": {
        "supplier_code": "string",
        "supplier_name": "string",
        "country": "string",
    },
    "silver_warehouses": {
        "warehouse_code": "string",
        "warehouse_name": "string",
        "region": "string",
    },
    "silver_purchase_orders": {
        "po_number": "string",
        "po_line": "int",
        "supplier_code": "string",
        "item_code": "string",
        "warehouse_code": "string",
        "order_date": "date",
        "promised_date": "date",
        "ordered_qty": "int",
        "unit_price": "decimal(12,2)",
    },
    "silver_goods_receipts": {
        "receipt_id": "string",
        "receipt_ts": "timestamp_ntz",
        "receipt_date": "date",
        "warehouse_code": "string",
        "po_number": "string",
        "po_line": "int",
        "received_qty": "int",
    },
    "silver_receipts_quarantine": {
        "receipt_id": "string",
        "receipt_ts": "string",
        "po_number": "string",
        "qty": "bigint",
        "reason": "string",
    },
    "silver_stock_issues": {
        "issue_date": "date",
        "item_code": "string",
        "warehouse_code": "string",
        "issued_qty": "int",
    },
}

GOLD: Mapping[str, Mapping[str, str]] = {
    "dim_date": {
        "date": "date",
        "date_key": "int",
        "year": "int",
        "month": "int",
        "month_name": "string",
        "year_month": "int",
        "quarter": "int",
        "fiscal_year": "int",
    },
    "dim_item": {"item_key": "bigint", **SILVER["silver_items"]},
    "dim_supplier": {"supplier_key": "bigint", **SILVER["silver_suppliers"]},
    "dim_warehouse": {"warehouse_key": "bigint", **SILVER["silver_warehouses"]},
    "fact_po_line": {
        "po_number": "string",
        "po_line": "int",
        "supplier_key": "bigint",
        "item_key": "bigint",
        "warehouse_key": "bigint",
        "order_date": "date",
        "promised_date": "date",
        "ordered_qty": "int",
        "unit_price": "decimal(12,2)",
        "first_receipt_date": "date",
        "last_receipt_date": "date",
        "order_value": "decimal(18,2)",
        "received_qty": "bigint",
        "received_value": "decimal(18,2)",
        "lead_time_days": "int",
        "is_on_time": "int",
        "is_in_full": "int",
        "is_otif": "int",
        "order_date_key": "int",
    },
    "fact_inventory_monthly": {
        "item_key": "bigint",
        "warehouse_key": "bigint",
        "year_month": "int",
        "qty_in": "bigint",
        "qty_out": "bigint",
        "closing_qty": "bigint",
        "closing_value": "decimal(18,2)",
    },
}

LAYERS: Mapping[str, tuple[str, ...]] = {
    "bronze": tuple(BRONZE),
    "silver": tuple(SILVER),
    "gold": tuple(GOLD),
}


def get_column_names(table: str) -> list[str]:
    """Return the column names of a silver or gold table, in order."""
    return list({**SILVER, **GOLD}[table])


def get_schema_ddl(table: str) -> str:
    """Return a stored table's schema as a DDL string, including any lineage columns."""
    if table in BRONZE:
        return f"{BRONZE[table].toDDL()}, {SOURCE_FILE} string, {INGESTED_AT} timestamp"
    return ", ".join(
        f"{name} {data_type}" for name, data_type in {**SILVER, **GOLD}[table].items()
    )


def leaf_columns(schema: StructType) -> list[str]:
    """Return the dotted paths of all non-struct fields, including nested ones."""
    leaves = []
    for field in schema:
        if isinstance(field.dataType, StructType):
            leaves += [f"{field.name}.{leaf}" for leaf in leaf_columns(field.dataType)]
        else:
            leaves.append(field.name)
    return leaves
