"""Readers for raw Parquet extracts stored at ``<folder>/<name>.parquet``."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dockledger import schemas
from dockledger.sources.listing import read_footer_schema

EXTRACTS = {
    "item_master": schemas.RAW_ITEM,
    "supplier_master": schemas.RAW_SUPPLIER,
    "warehouse_master": schemas.RAW_WAREHOUSE,
    "purchase_orders": schemas.RAW_ORDER,
    "stock_issues": schemas.RAW_ISSUE,
    "goods_receipts": StructType(
        [*schemas.RAW_RECEIPT, *schemas.string_fields("source_file")]
    ),
    "po_updates": schemas.RAW_ORDER_UPDATE,
    "item_updates": schemas.RAW_ITEM_UPDATE,
    "receipt_files": schemas.RECEIPT_FILE,
}

# Maps each bronze table to the full extract it is loaded from.
FULL_EXTRACTS = {
    "bronze_items": "item_master",
    "bronze_suppliers": "supplier_master",
    "bronze_warehouses": "warehouse_master",
    "bronze_purchase_orders": "purchase_orders",
    "bronze_stock_issues": "stock_issues",
    "bronze_goods_receipts": "goods_receipts",
}


def read_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an extract with its declared schema.

    Raises ``ValueError`` on missing columns, which Spark would otherwise read as nulls.
    """
    path = f"{folder}/{name}.parquet"
    df = spark.read.schema(EXTRACTS[name]).parquet(path)
    file_cols = {
        column.lower() for column in schemas.leaf_columns(read_footer_schema(df))
    }
    missing_cols = [
        column for column in schemas.leaf_columns(df.schema) if column not in file_cols
    ]
    if missing_cols:
        raise ValueError(f"{path} lacks {missing_cols}")
    return df


def read_extracts(
    spark: SparkSession, folder: str, *names: str
) -> dict[str, DataFrame]:
    """Read the given extracts into a dict keyed by name."""
    return {name: read_extract(spark, folder, name) for name in names}


class BronzeExtracts(Mapping[str, DataFrame]):
    """Lazy mapping of bronze table names to full extracts. Only those accessed need to exist."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            df = read_extract(self._spark, self._folder, FULL_EXTRACTS[table])
            self._opened[table] = df.withColumnRenamed(
                "source_file", schemas.SOURCE_FILE
            )
        return self._opened[table]

    def __contains__(self, table: object) -> bool:
        return table in FULL_EXTRACTS

    def __iter__(self) -> Iterator[str]:
        return iter(FULL_EXTRACTS)

    def __len__(self) -> int:
        return len(FULL_EXTRACTS)
