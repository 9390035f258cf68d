"""Monthly demand forecasting per item, based on stock issues.

Demand for most items is too intermittent to fit a per-item model. The forecast is instead a
weighted blend of four simple estimates. All items share one set of weights, selected by
backtesting on the last months before the forecast starts.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from dockledger.functions.dates import month_key, month_number_to_key, month_number

ESTIMATE_COLUMNS = ("yearly_mean", "yearly_median", "recent_mean", "year_earlier")

# Grid search candidates: all weight combinations in steps of 0.25 that sum to 1.
BLEND_WEIGHT_GRID = [
    tuple(count / 4 for count in step_counts)
    for step_counts in product(range(4, -1, -1), repeat=len(ESTIMATE_COLUMNS))
    if sum(step_counts) == 4
]


def aggregate_monthly_demand(issues_df: DataFrame) -> DataFrame:
    """Return each item's ``first_month`` and monthly ``qty`` map, using `month_number` indexes."""
    return (
        issues_df.groupBy(
            "item_code", month_number(month_key("issue_date")).alias("month")
        )
        .agg(F.sum("issued_qty").alias("qty"))
        .dropna()
        .groupBy("item_code")
        .agg(
            expr("min(month) AS first_month"),
            expr("map_from_entries(collect_list(struct(month, qty))) AS qty"),
        )
    )


def forecast_demand(
    demand_df: DataFrame, last_known_month: int, horizon: int = 3
) -> DataFrame:
    """Return ``forecast_qty`` for ``horizon`` months after ``last_known_month`` (``yyyymm``).

    Only items with history are included. Later months from `aggregate_monthly_demand` are used
    only for ``actual_qty``. ``last_qty`` is the demand in the last known month.
    """
    origin = month_number(lit(last_known_month))
    weights = _select_blend_weights(
        _compute_estimates(demand_df, origin - horizon, horizon)
    )
    return _compute_estimates(demand_df, origin, horizon).select(
        "item_code",
        month_number_to_key(origin + col("ahead")).alias("year_month"),
        "actual_qty",
        expr(_build_blend_sql(weights)).alias("forecast_qty"),
        "last_qty",
    )


def evaluate_forecast(forecast_df: DataFrame) -> DataFrame:
    """Return the total absolute error for the model and a naive last-known-month baseline."""
    return forecast_df.selectExpr(
        "count(*) AS held_out_rows",
        "sum(abs(forecast_qty - actual_qty)) AS model_error",
        "sum(abs(last_qty - actual_qty))::DOUBLE AS baseline_error",
    )


def _compute_estimates(demand_df: DataFrame, origin: Column, horizon: int) -> DataFrame:
    """Compute estimates for each month after ``origin``. Item history starts at ``first_month``."""

    def build_history_sql(start: str, end: str) -> str:
        months_sql = (
            f"filter(sequence({start}, {end}), m -> m BETWEEN first_month AND origin)"
        )
        return f"transform({months_sql}, m -> coalesce(qty[m], 0))"

    def build_mean_sql(array_sql: str) -> str:
        return f"try_divide(aggregate({array_sql}, 0L, (total, x) -> total + x), size({array_sql}))"

    return (
        demand_df.withColumn("origin", origin)
        .filter("first_month <= origin")
        .selectExpr(
            "*",
            f"sort_array({build_history_sql('origin - 11', 'origin')}) AS year",
            f"{build_history_sql('origin - 2', 'origin')} AS quarter",
            f"explode(sequence(1, {horizon})) AS ahead",
        )
        .selectExpr(
            "*",
            f"{build_history_sql('origin + ahead - 13', 'origin + ahead - 11')} AS season",
        )
        .selectExpr(
            "item_code",
            "ahead",
            "coalesce(qty[origin + ahead], 0) AS actual_qty",
            "coalesce(qty[origin], 0) AS last_qty",
            f"{build_mean_sql('year')} AS yearly_mean",
            "(year[(size(year) - 1) DIV 2] + year[size(year) DIV 2]) / 2 AS yearly_median",
            f"{build_mean_sql('quarter')} AS recent_mean",
            f"coalesce({build_mean_sql('season')}, {build_mean_sql('year')}) AS year_earlier",
        )
    )


def _select_blend_weights(backtest_df: DataFrame) -> tuple[float, ...]:
    """Return the weights with the lowest total absolute error in the backtest.

    An empty backtest selects the first candidate, which uses only the yearly mean.
    """
    errors = backtest_df.selectExpr(
        *(
            f"coalesce(sum(abs({_build_blend_sql(weights)} - actual_qty)), 0)"
            for weights in BLEND_WEIGHT_GRID
        )
    ).first()
    return BLEND_WEIGHT_GRID[
        min(range(len(BLEND_WEIGHT_GRID)), key=lambda index: errors[index])
    ]


def _build_blend_sql(weights: tuple[float, ...]) -> str:
    return " + ".join(
        f"{weight}D * {name}"
        for weight, name in zip(weights, ESTIMATE_COLUMNS)
        if weight
    )
