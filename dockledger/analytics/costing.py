"""Stock valuation and ageing based on actual receipts, using FIFO or moving average cost.

Movements are pre-aggregated by day, so the history of each item and warehouse is bounded by the
number of days rather than the number of movements.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, least, lit

from dockledger.functions.dates import days_between, month_key
from dockledger.functions.numbers import MONEY_TOTAL
from dockledger.model.inventory import (
    monthly_window,
    aggregate_daily_movements,
    aggregate_movements,
    filter_complete_movements,
)
from dockledger.operators.joins import large_join
from dockledger.operators.running import Running, with_running
from dockledger.operators.stacking import union_by_name
from dockledger.schemas import STOCK_CODES
from dockledger.sources.scratch import materialize


def compute_fifo_ageing(movements: DataFrame, as_of: date) -> DataFrame:
    """Compute stock on hand by age band, assuming FIFO consumption."""
    stock_window = Window.partitionBy(*STOCK_CODES)
    unissued_qty = F.sum("qty_in").over(stock_window.orderBy("movement_date")) - F.sum(
        "qty_out"
    ).over(stock_window)
    age_band_sql = """CASE
        WHEN age <= 30 THEN '0-30'
        WHEN age <= 90 THEN '31-90'
        WHEN age <= 180 THEN '91-180'
        WHEN age <= 365 THEN '181-365'
        ELSE 'over_365' END AS age_band"""
    return (
        aggregate_daily_movements(movements)
        .withColumn("age", days_between("movement_date", lit(as_of)))
        .filter("age >= 0")
        .withColumn("remaining", least("qty_in", unissued_qty))
        .filter("remaining > 0")
        .groupBy(*STOCK_CODES, expr(age_band_sql))
        .agg(
            F.sum("remaining").alias("remaining_qty"),
            F.min("movement_date").alias("oldest_date"),
        )
    )


def compute_fifo_issue_cost(movements: DataFrame) -> DataFrame:
    """Compute monthly FIFO issue cost, matching the n-th unit issued to the n-th unit received.

    Inbound ``movements`` must include ``unit_price``. Each lot and each month's issues map to a
    cumulative quantity range. Their overlap is the quantity consumed from that lot in that month.
    """
    # Issue order within a month does not affect the cost, so aggregate issues to one row per month.
    bucket_date = expr("if(qty_out > 0, trunc(movement_date, 'MM'), movement_date)")
    bucketed = filter_complete_movements(movements).withColumn(
        "movement_date", bucket_date
    )
    bucketed = materialize(
        aggregate_movements(bucketed, *STOCK_CODES, "movement_date", "unit_price")
    )
    issue_ranges = _cumulative_issue_ranges(bucketed.filter("qty_out > 0"))
    grouped_ranges = issue_ranges.groupBy(*STOCK_CODES).agg(
        expr("collect_list(struct(year_month, issued_from, issued_to)) AS months")
    )
    overlapping_months_sql = (
        "filter(months, m -> m.issued_from < lot_to AND m.issued_to > lot_from)"
    )
    allocations = (
        large_join(
            _cumulative_lot_ranges(bucketed.filter("qty_in > 0")),
            grouped_ranges,
            STOCK_CODES,
        )
        .selectExpr("*", f"inline({overlapping_months_sql})")
        .withColumn(
            "units", expr("least(lot_to, issued_to) - greatest(lot_from, issued_from)")
        )
        .select(*STOCK_CODES, "year_month", "units", "unit_price")
    )
    return (
        union_by_name([issue_ranges, allocations])
        .groupBy(*STOCK_CODES, "year_month")
        .agg(
            expr("sum(qty_out) AS issued_qty"),
            expr("sum(qty_out) - coalesce(sum(units), 0) AS uncovered_qty"),
            expr(
                "coalesce(sum(units) FILTER (WHERE unit_price IS NULL), 0) AS unpriced_qty"
            ),
            expr(f"coalesce(sum(units * unit_price), 0)::{MONEY_TOTAL} AS issue_cost"),
        )
    )


def compute_moving_average_cost(movements: DataFrame) -> DataFrame:
    """Value month-end stock at a perpetual moving average of purchase prices.

    Inbound ``movements`` must include ``unit_price``. Each day with priced receipts updates the
    cost to ``kept * cost + added``. Both coefficients derive from a windowed running balance, so
    only their composition needs an ordered fold: first within each month, then across months.
    """
    stock_window = Window.partitionBy(*STOCK_CODES)
    daily_window = stock_window.orderBy("movement_date")
    daily_balances = (
        filter_complete_movements(movements)
        .groupBy(*STOCK_CODES, "movement_date")
        .agg(
            expr("sum(qty_in - qty_out) AS net"),
            expr("sum(if(unit_price IS NULL, 0, qty_in)) AS priced"),
            expr("sum(qty_in * unit_price)::DOUBLE AS paid"),
        )
        .withColumns(
            {
                "balance": F.sum("net").over(daily_window),
                "priced_so_far": F.sum("priced").over(daily_window),
            }
        )
        # Negative or never-priced opening stock gets zero weight in the average.
        .withColumn(
            "held", expr("if(priced_so_far > priced, greatest(balance - net, 0), 0)")
        )
    )
    step_sql = "struct(movement_date, held / (held + priced) AS kept, paid / (held + priced) AS added)"
    monthly_balances = daily_balances.groupBy(
        *STOCK_CODES, month_key("movement_date").alias("year_month")
    ).agg(
        expr("max_by(balance, movement_date) AS closing_qty"),
        expr(f"array_sort(collect_list(if(priced > 0, {step_sql}, NULL))) AS steps"),
    )
    composed_steps_sql = """aggregate(steps, struct(1D AS kept, 0D AS added), (chain, step) -> struct(
        step.kept * chain.kept AS kept, step.kept * chain.added + step.added AS added))"""
    cumulative_steps = collect_list("step").over(stock_window.orderBy("year_month"))
    return (
        monthly_balances.withColumn(
            "step", expr(f"if(size(steps) > 0, {composed_steps_sql}, NULL)")
        )
        .withColumn("steps", cumulative_steps)
        .selectExpr(
            *STOCK_CODES,
            "year_month",
            "closing_qty",
            f"if(size(steps) > 0, {composed_steps_sql}.added, NULL) AS average_cost",
        )
        .withColumn("closing_value", expr("closing_qty * average_cost"))
    )


def _cumulative_issue_ranges(issues: DataFrame) -> DataFrame:
    """Return each month's ``qty_out`` with its cumulative range ``(issued_from, issued_to]``."""
    return (
        issues.select(
            *STOCK_CODES, month_key("movement_date").alias("year_month"), "qty_out"
        )
        .withColumn("issued_to", F.sum("qty_out").over(monthly_window(STOCK_CODES)))
        .withColumn("issued_from", expr("issued_to - qty_out"))
    )


def _cumulative_lot_ranges(lots: DataFrame) -> DataFrame:
    """Add the cumulative range ``(lot_from, lot_to]`` to each lot (a day's receipts at one price).

    Within a day, lots are ordered by ascending price with nulls last.
    """
    lots = lots.withColumn(
        "turn", expr("struct(movement_date, unit_price IS NULL, unit_price)")
    )
    month = month_key("movement_date")
    return (
        with_running(
            lots, STOCK_CODES, "turn", month, lot_from=Running("sum", "qty_in")
        )
        .fillna(0, ["lot_from"])
        .withColumn("lot_to", expr("lot_from + qty_in"))
    )
