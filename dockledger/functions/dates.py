"""Date arithmetic, fiscal years and integer date keys."""

from pyspark.sql import Column
from pyspark.sql.functions import add_months, datediff, dayofmonth, floor, month, year

FISCAL_START_MONTH = 4


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return datediff(end, start)


def month_key(date_col: Column | str) -> Column:
    """Convert a date to a ``yyyymm`` integer key."""
    return year(date_col) * 100 + month(date_col)


def date_key(date_col: Column | str) -> Column:
    """Convert a date to a ``yyyymmdd`` integer key."""
    return month_key(date_col) * 100 + dayofmonth(date_col)


def fiscal_year(
    date_col: Column | str, start_month: int = FISCAL_START_MONTH
) -> Column:
    """Return a date's fiscal year, identified by the calendar year in which it ends."""
    return year(add_months(date_col, (13 - start_month) % 12))


def month_number(year_month: Column) -> Column:
    """Convert a ``yyyymm`` key to a sequential month index for month arithmetic."""
    return (floor(year_month / 100) * 12 + year_month % 100 - 1).cast("int")


def month_number_to_key(month_index: Column) -> Column:
    """Convert a `month_number` index back to a ``yyyymm`` key."""
    return (floor(month_index / 12) * 100 + month_index % 12 + 1).cast("int")
