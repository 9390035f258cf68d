"""Order line measures: quantities, values, lead time and delivery performance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dockledger.functions.dates import date_key, days_between
from dockledger.functions.numbers import money
from dockledger.operators.joins import large_join
from dockledger.schemas import ORDER_KEY


def aggregate_receipts(matches: DataFrame) -> DataFrame:
    """Aggregate receipts per order line. ``matches`` must include ``promised_date``."""
    return matches.groupBy(*ORDER_KEY).agg(
        expr("sum(pairs * received_qty) AS received_qty"),
        expr(
            "sum(if(receipt_date <= promised_date, pairs * received_qty, 0))"
            " AS received_by_promise_qty"
        ),
        expr("min(receipt_date) AS first_receipt_date"),
        expr("max(receipt_date) AS last_receipt_date"),
    )


def merge_rollups(rollups: DataFrame) -> DataFrame:
    """Merge partial aggregates of disjoint receipt sets into totals per order line."""
    return rollups.groupBy(*ORDER_KEY).agg(
        expr("sum(received_qty) AS received_qty"),
        expr("sum(received_by_promise_qty) AS received_by_promise_qty"),
        expr("min(first_receipt_date) AS first_receipt_date"),
        expr("max(last_receipt_date) AS last_receipt_date"),
    )


def compute_line_measures(orders: DataFrame, rollup: DataFrame) -> DataFrame:
    """Add the ``fact_po_line`` measures to every order row."""
    lines = large_join(orders, rollup, ORDER_KEY, "left")
    lines = lines.fillna(0, ["received_qty", "received_by_promise_qty"])
    return with_dates(with_delivery_flags(with_values(lines)))


def with_dates(lines: DataFrame) -> DataFrame:
    """Add the lead time in days from order to first receipt, and the order date key."""
    return lines.withColumns(
        {
            "lead_time_days": days_between("order_date", "first_receipt_date"),
            "order_date_key": date_key("order_date"),
        }
    )


def with_values(lines: DataFrame) -> DataFrame:
    """Add the ordered and received values at the order price. Over-delivery is not capped."""
    return lines.withColumns(
        {
            "order_value": money("ordered_qty", "unit_price"),
            "received_value": money("received_qty", "unit_price"),
        }
    )


def with_delivery_flags(lines: DataFrame) -> DataFrame:
    """Add the on-time, in-full and OTIF flags as 1 or 0, never null, so they can be summed.

    OTIF is stricter than the other two combined: an early partial delivery with a late remainder
    is on time and in full, but the full quantity was not received by the promised date.
    """
    conditions = {
        "is_on_time": "first_receipt_date <= promised_date",
        "is_in_full": "received_qty >= ordered_qty",
        "is_otif": "received_by_promise_qty >= ordered_qty",
    }
    return lines.withColumns(
        {flag: expr(f"if({cond}, 1, 0)") for flag, cond in conditions.items()}
    )


def delivered(lines: DataFrame) -> DataFrame:
    """Keep order lines with at least one dated receipt."""
    return lines.filter("first_receipt_date IS NOT NULL")
