"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx

from dockledger.operators.joins import filter_by_keys, skew_join
from dockledger.sources.scratch import materialize

# Groups with more values than this are clipped first to avoid a full sort.
LARGE_GROUP_THRESHOLD = 100_000

# Percentiles that bracket the median even at the sketch's maximum rank error.
_MEDIAN_BOUND_PERCENTILES = [0.4995, 0.5005]
_SKETCH_ACCURACY = 10_000


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return the non-null ``value_count`` and ``median`` per group; decimals stay exact.

    Values are aggregated into a histogram first, so each group's task sorts one row per distinct
    value. The sort can spill to disk, whereas the built-in aggregate keeps all values in memory.
    """
    values = df.select(*group_cols, value_col).filter(col(value_col).isNotNull())
    group_window = Window.partitionBy(*group_cols)
    histogram = (
        _clip_large_groups(values, group_cols, value_col)
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("_rows"))
        .withColumns(
            {
                "_so_far": F.sum("_rows").over(group_window.orderBy(value_col)),
                "_all": F.sum("_rows").over(group_window),
            }
        )
    )
    lower = f"min(`{value_col}`) FILTER (WHERE 2 * _so_far >= _all)"
    upper = f"min(`{value_col}`) FILTER (WHERE 2 * _so_far > _all)"
    return histogram.groupBy(*group_cols).agg(
        F.max("_all").alias("value_count"), expr(f"({lower} + {upper}) / 2 AS median")
    )


def _clip_large_groups(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Clip the values of large groups to approximate percentile bounds around the median.

    This preserves the median and leaves about 0.1% of the distinct values.
    """
    large_groups = materialize(
        df.groupBy(*group_cols).count().filter(col("count") > LARGE_GROUP_THRESHOLD)
    )
    if large_groups.isEmpty():
        return df
    percentiles = percentile_approx(
        value_col, _MEDIAN_BOUND_PERCENTILES, _SKETCH_ACCURACY
    ).alias("_bounds")
    bounds = (
        filter_by_keys(df, large_groups, group_cols, nulls_match=True)
        .groupBy(*group_cols)
        .agg(percentiles)
    )
    joined = skew_join(df, materialize(bounds), group_cols, "left", nulls_match=True)
    return joined.withColumn(
        value_col, expr(f"least(greatest(`{value_col}`, _bounds[0]), _bounds[1])")
    )
