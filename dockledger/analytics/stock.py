"""Stock analytics: negative balances, turnover, ABC classification and reorder points."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, desc, expr, lit, when

from dockledger.functions.dates import days_between
from dockledger.functions.numbers import MONEY_TOTAL, ratio
from dockledger.model.inventory import (
    aggregate_daily_movements,
    filter_balances_in_range,
)
from dockledger.operators.joins import skew_join
from dockledger.operators.ordering import with_row_numbers
from dockledger.schemas import STOCK_CODES, STOCK_KEYS


def find_negative_stock_periods(movements: DataFrame) -> DataFrame:
    """Find periods of consecutive days with negative book stock, per item and warehouse."""
    daily_window = Window.partitionBy(*STOCK_CODES).orderBy("movement_date")
    return (
        aggregate_daily_movements(movements)
        .withColumn("balance", expr("sum(qty_in - qty_out)").over(daily_window))
        .withColumn("opening", expr("balance - qty_in + qty_out"))
        .filter("balance < 0 OR opening < 0")
        .withColumn("spell", expr("count_if(opening >= 0)").over(daily_window))
        .groupBy(*STOCK_CODES, "spell")
        .agg(
            expr("min(movement_date) AS start_date"),
            expr("min(movement_date) FILTER (WHERE balance >= 0) AS recovered_date"),
            expr("min(struct(balance, movement_date)) AS lowest"),
        )
        .selectExpr(
            *STOCK_CODES,
            "start_date",
            "recovered_date",
            "datediff(recovered_date, start_date) AS spell_days",
            "lowest.balance AS lowest_qty",
            "lowest.movement_date AS lowest_date",
        )
    )


def compute_turnover(monthly_balances: DataFrame, year: int) -> DataFrame:
    """Compute annual stock turns, days of cover and dead stock from `Model.stock_months` with keys.

    Each balance is weighted by the number of month ends it spans within the year.
    """
    first_month = year * 100 + 1
    last_month = year * 100 + 12
    return (
        filter_balances_in_range(monthly_balances, first_month, last_month)
        .groupBy(*STOCK_KEYS)
        .agg(
            expr(f"sum(if(year_month >= {first_month}, qty_out, 0)) AS qty_issued"),
            expr("sum(closing_qty * (held_to - held_from + 1)) / 12 AS avg_stock_qty"),
            expr("max_by(closing_qty, held_to) AS closing_qty"),
        )
        .selectExpr(
            "*",
            "if(avg_stock_qty > 0, qty_issued / avg_stock_qty, NULL) AS turns",
            "if(closing_qty > 0, try_divide(365 * closing_qty, qty_issued), NULL) AS days_of_cover",
            "closing_qty > 0 AND qty_issued = 0 AS is_dead_stock",
        )
    )


def assign_abc_classes(
    issues: DataFrame,
    items: DataFrame,
    a_share: Decimal = Decimal("0.80"),
    ab_share: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Rank ``dim_item`` rows by consumption value and assign ABC classes.

    An item's class depends on the cumulative share of the items ranked above it.
    """
    issue_totals = issues.groupBy("item_code").agg(
        F.sum("issued_qty").alias("issued_qty")
    )
    item_values = skew_join(items, issue_totals, ["item_code"]).selectExpr(
        "item_key",
        "item_code",
        "issued_qty",
        f"(issued_qty * unit_cost)::{MONEY_TOTAL} AS value",
    )
    sort_order = [desc("value"), asc("item_key")]
    preceding_sql = "(running_value - value)::DECIMAL(34, 2)"
    total_sql = "total_value::DECIMAL(34, 2)"
    return with_row_numbers(
        item_values.filter("value > 0"), sort_order, "value_rank", ["value"]
    ).select(
        "item_key",
        "item_code",
        "issued_qty",
        expr("value AS consumption_value"),
        "value_rank",
        ratio("running_value", "total_value").alias("cumulative_share"),
        expr(
            f"""CASE WHEN {preceding_sql} < {a_share} * {total_sql} THEN 'A'
                WHEN {preceding_sql} < {ab_share} * {total_sql} THEN 'B' ELSE 'C' END AS abc_class"""
        ),
    )


def compute_reorder_points(
    movements: DataFrame,
    lines: DataFrame,
    as_of: date,
    demand_days: int = 90,
    safety_factor: float = 1.65,
) -> DataFrame:
    """Compute reorder points per item and warehouse, and flag stock below them.

    The reorder point is recent daily demand times the observed lead time, plus safety stock.
    ``lines`` is `Model.order_lines` with ``item_code``. The default ``safety_factor`` gives a
    cycle service level of about 95%.
    """
    age_days = days_between("movement_date", lit(as_of))
    demand = (
        aggregate_daily_movements(movements)
        .filter(age_days >= 0)
        .withColumn(
            "recent", when(age_days < demand_days, col("qty_out").cast("decimal(18,0)"))
        )
        .groupBy(*STOCK_CODES)
        .agg(
            expr("sum(qty_in - qty_out) AS on_hand"),
            expr("sum(recent) AS total"),
            expr("sum(recent * recent) AS squares"),
        )
        .filter("total > 0")
    )
    lead_times = (
        lines.filter("lead_time_days >= 0")
        .groupBy("item_code")
        .agg(avg("lead_time_days").alias("lead_days"))
    )
    mean_sql = f"total::DOUBLE / {demand_days}"
    # Derive the standard deviation from exact sums so that days with no rows count as zero demand.
    stddev_sql = f"sqrt({demand_days} * squares - total * total) / {demand_days}"
    return (
        skew_join(demand, lead_times, ["item_code"])
        .selectExpr(
            *STOCK_CODES,
            "on_hand",
            f"{mean_sql} AS daily_demand",
            "lead_days",
            f"{mean_sql} * lead_days + {safety_factor} * {stddev_sql} * sqrt(lead_days)"
            " AS reorder_point",
        )
        .withColumn("needs_order", expr("on_hand < reorder_point"))
    )
