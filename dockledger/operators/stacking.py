"""Helpers to union DataFrames and to create small DataFrames from literal rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Apply `union_by_name`, prepending ``label_col`` with the name of each row's source."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table, including empty tables."""
    counts = {
        name: df.selectExpr("count(*) AS row_count") for name, df in tables.items()
    }
    return union_with_labels(counts, "table_name")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame, such as a run report, that does not need a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
