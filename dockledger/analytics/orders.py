"""Purchase-order analytics: open backlog, order fulfilment and misrouted receipts."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    greatest,
    lead,
    lit,
    sequence,
)

from dockledger.functions.dates import (
    days_between,
    month_key,
    month_number_to_key,
    month_number,
)
from dockledger.functions.numbers import money_total, ratio
from dockledger.operators.joins import large_join
from dockledger.schemas import ORDER_KEY


def compute_open_backlog(lines: DataFrame, as_of: date) -> DataFrame:
    """Compute outstanding quantity and value by supplier, warehouse and overdue age band."""
    age_band_sql = """CASE
        WHEN overdue IS NULL THEN 'no_promise'
        WHEN overdue <= 0 THEN 'not_due'
        WHEN overdue <= 30 THEN '1-30'
        WHEN overdue <= 90 THEN '31-90'
        ELSE 'over_90' END AS age_band"""
    return (
        lines.filter("ordered_qty > received_qty")
        .withColumn("overdue", days_between("promised_date", lit(as_of)))
        .groupBy("supplier_code", "warehouse_code", expr(age_band_sql))
        .agg(
            expr("count(*) AS open_lines"),
            expr("count_if(received_qty = 0) AS untouched_lines"),
            expr("sum(ordered_qty - received_qty) AS open_qty"),
            money_total(expr("(ordered_qty - received_qty) * unit_price")).alias(
                "open_value"
            ),
        )
    )


def compute_on_order_by_month(
    orders: DataFrame, receipts: DataFrame, first_month: int, last_month: int
) -> DataFrame:
    """Compute month-end snapshots of open order lines per warehouse over a ``yyyymm`` range.

    A line's received quantity is constant between months with receipts. Only intervals with an
    outstanding quantity are exploded into months, and the exploded rows are never shuffled.
    """
    start_month = month_number(lit(first_month))
    end_month = month_number(lit(last_month))
    line_window = Window.partitionBy(*ORDER_KEY).orderBy("since")
    receipt_intervals = (
        receipts.withColumn("month", month_number(month_key("receipt_date")))
        .filter(col("month") <= end_month)
        .withColumn("start", start_month)
        # Add a zero-quantity row to cover the interval before a line's first receipt.
        .selectExpr(
            *ORDER_KEY,
            "stack(2, start, 0, greatest(month, start), received_qty) AS (since, qty)",
        )
        .groupBy(*ORDER_KEY, "since")
        .agg(F.sum("qty").alias("qty"))
        .withColumns(
            {
                "received": F.sum("qty").over(line_window),
                "until": lead("since").over(line_window) - 1,
            }
        )
    )
    valid_orders = orders.filter("order_date IS NOT NULL AND ordered_qty > 0")
    month_end_sql = "last_day(make_date((month DIV 12)::INT, month % 12 + 1, 1))"
    return (
        large_join(valid_orders, receipt_intervals, ORDER_KEY, "left")
        .withColumns(
            {
                "owed": expr("ordered_qty - coalesce(received, 0)"),
                "since": greatest(
                    "since", month_number(month_key("order_date")), start_month
                ),
                "until": coalesce("until", end_month),
            }
        )
        .filter("owed > 0 AND since <= until")
        .withColumn("month", explode(sequence("since", "until")))
        .groupBy(
            month_number_to_key(col("month")).alias("year_month"), "warehouse_code"
        )
        .agg(
            expr("count(*) AS open_lines"),
            expr(f"count_if(promised_date < {month_end_sql}) AS overdue_lines"),
            expr("sum(owed) AS open_qty"),
            money_total(expr("owed * unit_price")).alias("open_value"),
        )
    )


def compute_order_fulfilment(lines: DataFrame) -> DataFrame:
    """Compute each order's fill rate, cycle time in days and whether every line was OTIF.

    Over-delivery on one line does not offset a shortage on another.
    """
    qty_filter_sql = "FILTER (WHERE ordered_qty > 0)"
    otif_count_sql = "count_if(is_otif = 1 AND first_receipt_date IS NOT NULL)"
    return (
        lines.filter("po_number IS NOT NULL")
        .groupBy("po_number")
        .agg(
            expr("count(*) AS po_lines"),
            expr("count(first_receipt_date) AS delivered_lines"),
            expr(f"{otif_count_sql} AS otif_lines"),
            expr(f"{otif_count_sql} = count(*) AS is_perfect"),
            expr(
                f"sum(least(received_qty, ordered_qty)) {qty_filter_sql} / sum(ordered_qty) {qty_filter_sql}"
                " AS fill_rate"
            ),
            expr(
                "if(min(is_in_full) = 1, datediff(max(last_receipt_date), min(order_date)), NULL)"
                " AS cycle_days"
            ),
        )
    )


def find_misrouted_receipts(matches: DataFrame) -> DataFrame:
    """Summarise receipts delivered to the wrong warehouse, by ordered and receiving warehouse.

    ``matches`` contains receipts joined with their ``ordered_warehouse`` and ``unit_price``.
    """
    is_misrouted_sql = "ordered_warehouse <> received_warehouse"
    total_received_qty = F.sum("received_qty").over(
        Window.partitionBy("ordered_warehouse")
    )
    return (
        matches.withColumnRenamed("warehouse_code", "received_warehouse")
        .filter("ordered_warehouse IS NOT NULL AND received_warehouse IS NOT NULL")
        # Correctly routed receipts only feed the totals, so null their keys to reduce the shuffle.
        .withColumns(
            {key: expr(f"if({is_misrouted_sql}, {key}, NULL)") for key in ORDER_KEY}
        )
        .groupBy("ordered_warehouse", "received_warehouse")
        .agg(
            expr("sum(pairs) AS receipts"),
            count_distinct(*ORDER_KEY).alias("po_lines"),
            expr("sum(pairs * received_qty) AS received_qty"),
            money_total(expr("pairs * received_qty * unit_price")).alias(
                "received_value"
            ),
        )
        .withColumn("qty_share", ratio("received_qty", total_received_qty))
        .filter(is_misrouted_sql)
    )
