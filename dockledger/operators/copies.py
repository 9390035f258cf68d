"""Deduplicate and replicate rows without sending all rows of a hot key to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    xxhash64,
)

from dockledger.operators.hot_keys import (
    hash_bucket,
    find_hot_buckets,
    should_check_skew,
    total_salt_count,
)
from dockledger.operators.stacking import union_by_name

# Maximum number of copies of a single row that one task generates.
DUPLICATES_PER_TASK = 100_000


def ascending_nulls_last(*columns: str) -> list[Column]:
    """Return the project-wide tie-break order: ascending, strings by code point, nulls last."""
    return [asc_nulls_last(column) for column in columns]


def first_per_key(
    df: DataFrame, key: Sequence[Column | str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key by ``order_by``, treating null as a regular key value.

    Spark also applies the limit before the shuffle, so a hot key shuffles one row per partition.
    """
    ranked = df.withColumn("_position", _position(key, order_by))
    return ranked.filter("_position = 1").drop("_position")


def flag_first_per_key(
    df: DataFrame,
    key: Sequence[Column | str],
    order_by: Sequence[Column],
    flag_col: str,
) -> DataFrame:
    """Add ``flag_col``, which is true only for the first row per key by ``order_by``.

    Rows of a hot key are salted by their values and source partition, then ranked within each
    salt. Only the first row per salt takes part in the final ranking for the key.
    """

    def is_first(*salt_cols: Column | str) -> Column:
        return _position([*key, *salt_cols], order_by) == 1

    hot_buckets = (
        list(find_hot_buckets(df, key).first().lots) if should_check_skew(df) else []
    )
    if not hot_buckets:
        return df.withColumn(flag_col, is_first())
    is_hot = hash_bucket(df, key).isin(hot_buckets)
    salt = pmod(xxhash64(spark_partition_id(), *df.columns), lit(total_salt_count(df)))
    hot_df = (
        df.filter(is_hot)
        .withColumn("_lot", salt)
        .withColumn("_finalist", is_first("_lot"))
    )
    non_hot_df = df.filter(~is_hot).withColumn("_finalist", lit(True))
    return (
        union_by_name([hot_df, non_hot_df])
        .withColumn(
            flag_col, col("_finalist") & is_first(expr("if(_finalist, -1, _lot)"))
        )
        .drop("_lot", "_finalist")
    )


def repeat_rows(
    df: DataFrame, count_col: str, per_task: int = DUPLICATES_PER_TASK
) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Counts must be positive.

    Rows with a count above ``per_task`` are split into chunks, which are repartitioned across the
    cluster before being exploded. Other rows are not shuffled. ``df`` is read twice.
    """
    chunks = (
        df.filter(f"`{count_col}` > {per_task}")
        .selectExpr(
            "*", f"explode(sequence(0, `{count_col}` - 1, {per_task})) AS _made"
        )
        .withColumn(count_col, expr(f"least(`{count_col}` - _made, {per_task})"))
        .drop("_made")
        .repartition(df.sparkSession.sparkContext.defaultParallelism)
    )
    return (
        df.filter(f"`{count_col}` <= {per_task}")
        .unionByName(chunks)
        .selectExpr(
            "*", f"explode(array_repeat(true, CAST(`{count_col}` AS INT))) AS _copy"
        )
        .drop(count_col, "_copy")
    )


def _position(key: Sequence[Column | str], order_by: Sequence[Column]) -> Column:
    """Return the row number within each key.

    Spark's prefix sort is fast only when the first eight bytes differ, which is not true of IDs
    such as ``RCV-00001234``. Prepending a hash halves the sort time on unordered input.
    """
    return row_number().over(
        Window.partitionBy(xxhash64(*key), *key).orderBy(*order_by)
    )
