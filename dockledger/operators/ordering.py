"""Global row numbers, running totals and ranks without a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, get, spark_partition_id

from dockledger.functions.numbers import number_array
from dockledger.operators.copies import ascending_nulls_last
from dockledger.operators.joins import skew_join
from dockledger.sources.scratch import checkpoint

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_POSITION_MASK = 2**33 - 1


def with_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column],
    output_col: str,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers from 1, ordered by ``order_by``.

    For each column ``x`` in ``totals``, which must not contain nulls, also add ``running_x``, the
    cumulative sum including the current row, and ``total_x``, the sum over all rows.

    Rows are range-partitioned and sorted, and each partition is offset by those before it. Spark
    samples the range bounds, so partitions are checkpointed before computing offsets: a retried
    task cannot move a row to another partition. One summary row per partition is collected.
    """
    sorted_df = checkpoint(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(
            *order_by, "_origin"
        )  # lets a large group of ties span partitions
        .sortWithinPartitions(*order_by)
        .drop("_origin")
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"(monotonically_increasing_id() & {_POSITION_MASK}) + 1 AS _position",
        )
    )
    agg_exprs = [
        F.max("_position").alias("_position"),
        *(F.sum(x).alias(x) for x in totals),
    ]
    summaries = sorted_df.groupBy("_range").agg(*agg_exprs)
    by_partition = {summary["_range"]: summary for summary in summaries.collect()}

    def get_offset_and_total(column: str) -> tuple[Column, Column]:
        partition_ids = range(max(by_partition, default=0) + 1)
        subtotals = (
            by_partition[i][column] if i in by_partition else 0 for i in partition_ids
        )
        data_type = summaries.schema[column].dataType.simpleString()
        offsets = number_array(accumulate(subtotals, initial=0), data_type)
        return get(offsets, "_range"), element_at(offsets, -1)

    new_cols = {output_col: get_offset_and_total("_position")[0] + col("_position")}
    running_window = Window.partitionBy("_range").orderBy("_position")
    for column in totals:
        offset, new_cols[f"total_{column}"] = get_offset_and_total(column)
        new_cols[f"running_{column}"] = offset + F.sum(column).over(running_window)
    return sorted_df.withColumns(new_cols).drop("_range", "_position")


def dense_rank(
    df: DataFrame, value_col: str, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, the ascending dense rank of ``value_col`` within ``group_cols``.

    Only distinct values are numbered, in one sequence across all groups, so groups can be of any
    size. ``df`` is read more than once; materialize it first if it is expensive to compute.
    """
    key = [*group_cols, value_col]
    ranks = with_row_numbers(
        df.select(*key).distinct(), ascending_nulls_last(*key), output_col
    )
    if group_cols:
        group_starts = ranks.groupBy(*group_cols).agg(F.min(output_col).alias("_first"))
        ranks = skew_join(ranks, group_starts, group_cols, nulls_match=True)
        ranks = ranks.select(
            *key, (col(output_col) - col("_first") + 1).alias(output_col)
        )
    return skew_join(df, ranks, key, nulls_match=True)
