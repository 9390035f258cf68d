"""Attribute OTIF misses to suppliers and warehouses.

A line's expected miss rate is the overall rate times a supplier factor times a warehouse factor.
The two sets of factors are fitted alternately and smoothed towards 1 with a pseudocount of one
miss. The fit only needs totals per supplier and warehouse, so the order lines are scanned once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit

from dockledger.functions.numbers import number_array
from dockledger.model.order_lines import delivered
from dockledger.operators.joins import skew_join
from dockledger.operators.stacking import create_literal_df, union_with_labels
from dockledger.sources.scratch import checkpoint, materialize

# Up to this many warehouses, inline their factors in the query to avoid reshuffling suppliers.
MAX_INLINE_WAREHOUSES = 2_000


def fit_miss_factors(
    lines: DataFrame, iterations: int = 20, max_inline: int = MAX_INLINE_WAREHOUSES
) -> DataFrame:
    """Fit a miss ``factor`` for each supplier and warehouse from order lines with both codes.

    A factor above 1 means more misses than the other dimension's factors explain.
    """
    cells = materialize(
        delivered(lines)
        .groupBy(expr("supplier_code AS supplier"), expr("warehouse_code AS warehouse"))
        .agg(expr("count(*) AS lines"), expr("count_if(is_otif = 0) AS misses"))
    )
    rate, warehouse_count = cells.selectExpr(
        "coalesce(sum(misses) / sum(lines), 0D)", "count(DISTINCT warehouse)"
    ).first()
    fit = _fit_inline if 0 < warehouse_count <= max_inline else _fit_with_joins
    suppliers = _refit_factors(
        cells, rate, "supplier", fit(cells, rate, iterations - 1)
    )
    factors = {
        "supplier": suppliers,
        "warehouse": _refit_factors(cells, rate, "warehouse", suppliers),
    }
    return union_with_labels(
        {kind: df.withColumnRenamed(kind, "code") for kind, df in factors.items()},
        "kind",
    )


def _miss_factor(
    misses: Column | int, exposure: Column | float, rate: float
) -> Column | float:
    """Return the smoothed ratio of observed to expected misses, for columns or scalars."""
    return (misses + 1) / (1 + exposure * rate)


def _refit_factors(
    cells: DataFrame, rate: float, dimension: str, other_factors: DataFrame
) -> DataFrame:
    """Refit one ``dimension`` (supplier or warehouse), holding the other's factors fixed."""
    join_key = "warehouse" if dimension == "supplier" else "supplier"
    return (
        skew_join(cells, other_factors.select(join_key, "factor"), [join_key])
        .groupBy(dimension)
        .agg(
            expr("sum(lines) AS delivered_lines"),
            expr("sum(misses) AS misses"),
            _miss_factor(F.sum("misses"), expr("sum(lines * factor)"), rate).alias(
                "factor"
            ),
        )
    )


def _fit_with_joins(cells: DataFrame, rate: float, iterations: int) -> DataFrame:
    """Fit warehouse factors with iterative joins. Supports any number of warehouses."""
    warehouses = cells.selectExpr("warehouse", "1D AS factor").distinct()
    for _ in range(iterations):
        suppliers = _refit_factors(cells, rate, "supplier", warehouses)
        warehouses = materialize(_refit_factors(cells, rate, "warehouse", suppliers))
    return warehouses


def _fit_inline(cells: DataFrame, rate: float, iterations: int) -> DataFrame:
    """Fit the same factors as `_fit_with_joins` by inlining them, for small warehouse counts.

    Each iteration scans the suppliers once and collects one exposure per warehouse.
    """
    codes, misses = zip(*cells.groupBy("warehouse").agg(F.sum("misses")).collect())
    warehouse_index = array_position(lit(list(codes)), col("warehouse")).cast("int") - 1
    suppliers = checkpoint(
        cells.withColumn("slot", warehouse_index)
        .groupBy("supplier")
        .agg(
            expr("sum(misses) AS misses"),
            expr("collect_list(struct(slot, lines)) AS sites"),
        )
    )
    exposure_sql = (
        "aggregate(sites, 0D, (total, site) -> total + site.lines * factors[site.slot])"
    )
    supplier_factor = _miss_factor(col("misses"), expr(exposure_sql), rate)
    factors = [1.0] * len(codes)
    for _ in range(iterations):
        exposures = dict(
            suppliers.withColumn("factors", number_array(factors, "double"))
            .withColumn("factor", supplier_factor)
            .selectExpr("factor", "inline(sites)")
            .groupBy("slot")
            .agg(expr("sum(lines * factor)"))
            .collect()
        )
        factors = [
            _miss_factor(count, exposures[i], rate) for i, count in enumerate(misses)
        ]
    return create_literal_df(
        cells.sparkSession, zip(codes, factors), "warehouse string, factor double"
    )
