"""Stock movements and the monthly balances derived from them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import asc_nulls_first, col, expr, greatest, lead, least, lit

from dockledger.functions.dates import month_key, month_number
from dockledger.operators.copies import repeat_rows
from dockledger.operators.stacking import union_by_name
from dockledger.schemas import STOCK_CODES


def get_inbound_movements(matches: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Convert receipts joined with their ``item_code`` to movements into the receiving warehouse."""
    return matches.selectExpr(
        *STOCK_CODES,
        "receipt_date AS movement_date",
        "pairs * received_qty AS qty_in",
        "0 AS qty_out",
        *passthrough_cols,
    )


def get_outbound_movements(issues: DataFrame) -> DataFrame:
    """Convert silver stock issues to outbound movements."""
    return issues.selectExpr(
        *STOCK_CODES,
        "issue_date AS movement_date",
        "0 AS qty_in",
        "issued_qty AS qty_out",
    )


def build_movement_ledger(matches: DataFrame, issues: DataFrame) -> DataFrame:
    """Return one row per movement. ``matches`` must include ``item_code`` and ``unit_price``."""
    exploded = repeat_rows(matches, "pairs").withColumn("pairs", lit(1))
    return union_by_name(
        [get_inbound_movements(exploded, "unit_price"), get_outbound_movements(issues)]
    ).select(
        *STOCK_CODES,
        "movement_date",
        month_key("movement_date").alias("year_month"),
        "qty_in",
        "qty_out",
        "unit_price",
    )


def aggregate_movements(movements: DataFrame, *group_cols: str) -> DataFrame:
    """Sum ``qty_in`` and ``qty_out`` per group."""
    totals = expr("sum(qty_in) AS qty_in"), expr("sum(qty_out) AS qty_out")
    return movements.groupBy(*group_cols).agg(*totals)


def aggregate_monthly_movements(movements: DataFrame) -> DataFrame:
    """Sum movements per item, warehouse and month. Undated movements get a null month."""
    with_month = movements.withColumn("year_month", month_key("movement_date"))
    return aggregate_movements(with_month, *STOCK_CODES, "year_month")


def filter_complete_movements(movements: DataFrame) -> DataFrame:
    """Keep movements with a non-null item, warehouse and date."""
    predicates = (f"{name} IS NOT NULL" for name in (*STOCK_CODES, "movement_date"))
    return movements.filter(" AND ".join(predicates))


def aggregate_daily_movements(movements: DataFrame) -> DataFrame:
    """Sum movements per item, warehouse and day, excluding rows where any of these is null.

    Even a hot item-warehouse key has at most one row per day, so its history fits in one task.
    """
    return filter_complete_movements(
        aggregate_movements(movements, *STOCK_CODES, "movement_date")
    )


def with_closing_qty(monthly: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add the running balance per item and warehouse, which starts at zero and may be negative."""
    return monthly.withColumn(
        "closing_qty", expr("sum(qty_in - qty_out)").over(monthly_window(key_cols))
    )


def with_next_month(monthly: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Add ``next_month``, the exclusive end of each balance's validity; null if still current."""
    return monthly.withColumn(
        "next_month", lead("year_month").over(monthly_window(key_cols))
    )


def get_current_balances(monthly: DataFrame) -> DataFrame:
    """Return the latest row per item and warehouse, regardless of age. Requires ``next_month``."""
    return monthly.filter("next_month IS NULL").drop("next_month")


def filter_balances_in_range(
    monthly: DataFrame, first_month: int, last_month: int
) -> DataFrame:
    """Keep rows whose balance is valid at any month end in a ``yyyymm`` range.

    Adds ``held_from`` and ``held_to``, the first and last such month as a `month_number`.
    """
    first = month_number(lit(first_month))
    last = month_number(lit(last_month))
    validity_cols = {
        "held_from": greatest(month_number(col("year_month")), first),
        "held_to": least(month_number(col("next_month")) - 1, last),
    }
    return monthly.withColumns(validity_cols).filter("held_from <= held_to")


def monthly_window(key_cols: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by the item-warehouse key and ordered by month, nulls first."""
    return Window.partitionBy(*key_cols).orderBy(asc_nulls_first("year_month"))
