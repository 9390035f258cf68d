"""Current stock on hand and month-end inventory balances."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, sequence

from dockledger.functions.dates import month_number_to_key
from dockledger.functions.numbers import money_total
from dockledger.model.dimensions import Calendar
from dockledger.model.inventory import get_current_balances, filter_balances_in_range
from dockledger.model.star import Model
from dockledger.schemas import STOCK_CODES, STOCK_KEYS


def get_stock_on_hand(model: Model) -> DataFrame:
    """Return the latest balance for each item and warehouse, regardless of its age."""
    monthly_balances = model.stock_months(*STOCK_KEYS, *STOCK_CODES)
    return get_current_balances(monthly_balances).drop("qty_in", "qty_out")


def carry_forward_balances(
    monthly_balances: DataFrame, group_cols: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Compute closing stock per calendar month and group, including idle item-warehouse pairs.

    ``monthly_balances`` comes from `Model.stock_months`. Balances with the same validity period are
    aggregated before being exploded into months, which avoids generating a row per pair per month.
    """
    period_totals = monthly_balances.groupBy(
        *group_cols, "year_month", "next_month"
    ).agg(
        expr("count(*) AS pairs"),
        expr("sum(closing_qty) AS closing_qty"),
        expr("sum(closing_value) AS closing_value"),
    )
    return (
        filter_balances_in_range(period_totals, *calendar.month_range)
        .withColumnRenamed("year_month", "moved_in")
        .withColumn("held_in", explode(sequence("held_from", "held_to")))
        .withColumn("year_month", month_number_to_key(col("held_in")))
        .groupBy("year_month", *group_cols)
        .agg(
            expr("sum(pairs) AS stocked_pairs"),
            expr("sum(if(moved_in = year_month, 0, pairs)) AS idle_pairs"),
            expr("sum(closing_qty) AS closing_qty"),
            money_total("closing_value").alias("closing_value"),
        )
    )
