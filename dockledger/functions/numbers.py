"""Decimal arithmetic for monetary amounts, and unrounded or exactly rounded ratios."""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, split, try_divide, when

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def money(quantity: Column | str, price: Column | str) -> Column:
    """Return ``quantity * price`` as an exact decimal amount."""
    return (_to_column(quantity) * _to_column(price)).cast(MONEY)


def money_total(amount: Column | str) -> Column:
    """Aggregate non-null amounts into an exact decimal sum."""
    return F.sum(amount).cast(MONEY_TOTAL)


def minor_units(amount: Column) -> Column:
    """Convert a monetary amount to integer minor units (hundredths)."""
    return (amount * 100).cast("decimal(38,0)")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient, or null if the denominator is zero or null."""
    return try_divide(_to_column(numerator).cast("double"), denominator)


def rounded_quotient(numerator: Column, denominator: Column, scale: int) -> Column:
    """Divide two integers to ``scale`` decimal places, rounding ties away from zero.

    Avoids floating-point arithmetic, which would put 100 * 23 / 80 just below 28.75. Returns
    null unless the denominator is positive.
    """
    doubled_numerator = F.abs(numerator).cast("decimal(38,0)") * (2 * 10**scale)
    unscaled = call_function(
        "div", doubled_numerator + denominator, when(denominator > 0, denominator * 2)
    )
    return when(numerator < 0, -unscaled).otherwise(unscaled) * lit(
        Decimal(1).scaleb(-scale)
    )


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` (0 to 100), rounded to one decimal place."""
    return rounded_quotient(part * 100, total, 1).cast("decimal(5,1)")


def number_array(values: Iterable[int | float | Decimal], data_type: str) -> Column:
    """Build a constant array from one string literal to avoid ``lit``'s JVM call per element."""
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{data_type}>")
