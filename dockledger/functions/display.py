"""Locale-independent number formatting and month name sorting for reports."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    format_number,
    lit,
    month,
    replace,
    to_date,
    when,
)

from dockledger.functions.numbers import rounded_quotient


@dataclass(frozen=True)
class NumberFormat:
    """Number format options: decimal places, digit grouping, prefix, suffix, sign and multiplier."""

    places: int = 0
    grouped: bool = False
    prefix: str = ""
    suffix: str = ""
    plus: str = ""
    factor: int = 1

    def render(self, amount: Column, denominator: Column | None = None) -> Column:
        """Format ``amount``, or the exact ratio of integers ``amount / denominator``, as a string.

        Ties round away from zero, values that round to zero have no sign, and nulls are preserved.
        """
        scaled = amount * self.factor
        if denominator is None:
            rounded = F.round(scaled, self.places)
        else:
            rounded = rounded_quotient(scaled, denominator, self.places)
        digits = format_number(F.abs(rounded), self.places)
        if not self.grouped:
            digits = replace(digits, lit(","))
        sign = when(rounded < 0, "-").when(rounded > 0, self.plus).otherwise("")
        return concat(sign, lit(self.prefix), digits, lit(self.suffix))


WHOLE_NUMBER = NumberFormat(grouped=True)  # 12,345
RUPEES = NumberFormat(grouped=True, prefix="₹ ")  # ₹ 12,345
PERCENTAGE = NumberFormat(places=1, suffix="%", factor=100)  # 64.2%
ONE_DECIMAL = NumberFormat(places=1)  # 9.0
SIGNED_ONE_DECIMAL = NumberFormat(places=1, plus="+")  # +1.5
PLAIN = NumberFormat()  # 12345


def month_sort_key(month_name: Column | str) -> Column:
    """Return a sort key that puts abbreviated month names in calendar order."""
    return month(to_date(month_name, "MMM"))
