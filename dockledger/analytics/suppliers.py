"""Supplier OTIF analytics: miss reasons, rolling performance and review priority.

``lines`` is always `Model.order_lines` with ``supplier_code``.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc, expr, lag, unix_date

from dockledger.functions.numbers import money_total, ratio
from dockledger.model.order_lines import delivered
from dockledger.operators.ordering import with_row_numbers


def summarise_miss_reasons(lines: DataFrame) -> DataFrame:
    """Summarise each supplier's delivered lines by ``outcome``: OTIF or the miss reason."""
    outcome_sql = """CASE
        WHEN is_otif = 1 THEN 'otif'
        WHEN promised_date IS NULL OR ordered_qty IS NULL THEN 'no_terms'
        WHEN is_on_time = 1 AND is_in_full = 1 THEN 'late_balance'
        WHEN is_on_time = 1 THEN 'short'
        WHEN is_in_full = 1 THEN 'late'
        ELSE 'late_and_short' END AS outcome"""
    supplier_line_count = F.sum("po_lines").over(Window.partitionBy("supplier_code"))
    return (
        delivered(lines)
        .groupBy("supplier_code", expr(outcome_sql))
        .agg(
            count("*").alias("po_lines"),
            money_total("order_value").alias("order_value"),
        )
        .withColumn("line_share", ratio("po_lines", supplier_line_count))
    )


def compute_review_uplift(lines: DataFrame) -> DataFrame:
    """Compute the overall OTIF percentage points lost to each supplier's date and quantity misses.

    ``priority`` ranks suppliers by date misses. ``otif_pct_after`` is the overall OTIF percentage
    after eliminating the date misses of this supplier and all those ranked above it.
    """
    supplier_stats = (
        delivered(lines)
        .groupBy("supplier_code")
        .agg(
            expr("count(*) AS lines"),
            expr("sum(is_otif) AS otif"),
            expr("count_if(is_in_full = 1 AND is_otif = 0) AS date_misses"),
            expr("count_if(is_on_time = 1 AND is_in_full = 0) AS quantity_misses"),
        )
    )
    sort_order = [desc("date_misses"), asc("supplier_code")]
    return with_row_numbers(
        supplier_stats, sort_order, "priority", ["lines", "otif", "date_misses"]
    ).selectExpr(
        "supplier_code",
        "priority",
        "date_misses",
        "quantity_misses",
        "100 * date_misses / total_lines AS date_uplift_pts",
        "100 * quantity_misses / total_lines AS quantity_uplift_pts",
        "100 * (total_otif + running_date_misses) / total_lines AS otif_pct_after",
    )


def compute_rolling_otif(
    lines: DataFrame,
    window_days: int = 90,
    min_lines: int = 10,
    review_threshold: Decimal = Decimal("0.45"),
) -> DataFrame:
    """Compute OTIF over the trailing ``window_days`` and a review flag per supplier and order date.

    The window runs over daily totals, so each supplier has at most one row per day at any volume.
    """
    supplier_window = Window.partitionBy("supplier_code").orderBy("day")
    trailing_window = supplier_window.rangeBetween(1 - window_days, 0)
    needs_review_sql = f"window_lines >= {min_lines} AND window_otif < {review_threshold} * window_lines"
    return (
        delivered(lines)
        .filter("order_date IS NOT NULL")
        .groupBy("supplier_code", "order_date")
        .agg(expr("count(*) AS lines"), expr("sum(is_otif) AS otif"))
        .withColumn("day", unix_date("order_date"))
        .withColumns(
            {
                f"window_{name}": F.sum(name).over(trailing_window)
                for name in ("lines", "otif")
            }
        )
        .withColumn("otif_rate", ratio("window_otif", "window_lines"))
        .withColumn("needs_review", expr(needs_review_sql))
        .withColumn(
            "was_flagged", lag("needs_review", default=False).over(supplier_window)
        )
        .withColumn("newly_flagged", expr("needs_review AND NOT was_flagged"))
        .drop("lines", "otif", "day", "was_flagged")
    )
