"""Code normalization and strict parsing of numeric and date strings."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr, trim, upper


def conform_code(code: Column | str) -> Column:
    """Normalize a code for comparison by trimming spaces and converting to upper case."""
    return upper(trim(code))


@dataclass(frozen=True)
class TextType:
    """A strict parser for typed values that arrive as strings, possibly padded with spaces.

    A plain cast is too permissive (it accepts ``2024`` as a date) and whether it fails depends on
    the session's ANSI mode, so a value must both match ``pattern`` and cast to ``data_type``.
    """

    pattern: str
    data_type: str

    def parse_or_null(self, col_name: str) -> Column:
        """Parse the column, returning null for malformed values."""
        return expr(self._lenient(col_name))

    def is_malformed(self, col_name: str) -> Column:
        """Return true for values that cannot be parsed. Nulls are not considered malformed."""
        return expr(f"`{col_name}` IS NOT NULL AND {self._lenient(col_name)} IS NULL")

    def parse(self, col_name: str) -> Column:
        """Parse the column. A malformed value fails the job, reporting the column and value."""
        error_sql = (
            f"raise_error(concat('Malformed {col_name}: \"', `{col_name}`, '\"'))"
        )
        return expr(
            f"if(`{col_name}` IS NULL, NULL, coalesce({self._lenient(col_name)}, {error_sql}))"
        )

    def _lenient(self, col_name: str) -> str:
        matches_pattern = rf"`{col_name}` RLIKE r'\A *{self.pattern} *\z'"
        return (
            f"if({matches_pattern}, try_cast(`{col_name}` AS {self.data_type}), NULL)"
        )


INTEGER = TextType(r"[+-]?\d+", "int")
PRICE = TextType(r"[+-]?\d+(?:\.\d+)?", "decimal(12,2)")
DATE = TextType(r"(?!0000)\d\d\d\d-\d\d-\d\d", "date")
TIME = TextType(DATE.pattern + r"(?:[T ].*)?", "timestamp_ntz")

# Parsers for the non-string columns in the CSV extracts.
TYPED_COLUMNS = {
    "po_line": INTEGER,
    "ordered_qty": INTEGER,
    "issued_qty": INTEGER,
    "order_date": DATE,
    "promised_date": DATE,
    "issue_date": DATE,
    "unit_price": PRICE,
    "unit_cost": PRICE,
}
