"""The supplier, item, warehouse and date dimensions."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    lit,
    month,
    monthname,
    quarter,
    sequence,
    year,
)

from dockledger.functions.dates import (
    FISCAL_START_MONTH,
    date_key,
    fiscal_year,
    month_key,
)
from dockledger.operators.copies import ascending_nulls_last
from dockledger.operators.ordering import with_row_numbers
from dockledger.schemas import get_column_names


@dataclass(frozen=True)
class Dimension:
    """A dimension table, its silver master table, and its surrogate and natural key columns."""

    table: str
    master: str
    key: str
    code: str

    @property
    def columns(self) -> list[str]:
        return get_column_names(self.table)

    def build(self, master: DataFrame) -> DataFrame:
        """Assign surrogate keys from 1 in natural key order, breaking ties by the other columns.

        A new natural key shifts later surrogate keys, so facts and dimensions are published together.
        """
        sort_order = ascending_nulls_last(*get_column_names(self.master))
        return with_row_numbers(master, sort_order, self.key).select(*self.columns)


SUPPLIER = Dimension(
    "dim_supplier", "silver_suppliers", "supplier_key", "supplier_code"
)
ITEM = Dimension("dim_item", "silver_items", "item_key", "item_code")
WAREHOUSE = Dimension(
    "dim_warehouse", "silver_warehouses", "warehouse_key", "warehouse_code"
)

ORDER_DIMENSIONS = (SUPPLIER, ITEM, WAREHOUSE)
STOCK_DIMENSIONS = (ITEM, WAREHOUSE)


@dataclass(frozen=True)
class Calendar:
    """The inclusive reporting date range and the start month of the fiscal year."""

    start: date = date(2024, 1, 1)
    end: date = date(2026, 3, 31)
    fiscal_start_month: int = FISCAL_START_MONTH

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(
                f"The calendar ends on {self.end}, before it starts on {self.start}"
            )

    @classmethod
    def of(cls, dim_date: DataFrame) -> "Calendar":
        """Reconstruct the calendar from a stored ``dim_date``."""
        fiscal_start = "coalesce(min(month) FILTER (WHERE fiscal_year > year), 1)"
        return cls(*dim_date.selectExpr("min(date)", "max(date)", fiscal_start).first())

    @property
    def month_range(self) -> tuple[int, int]:
        """The first and last month as ``yyyymm``."""
        return (
            self.start.year * 100 + self.start.month,
            self.end.year * 100 + self.end.month,
        )

    def covers(self, day: Column) -> Column:
        """Return whether ``day`` is within the calendar's date range."""
        return day.between(lit(self.start), lit(self.end))

    def attributes(self, day: Column) -> dict[str, Column]:
        """Return the ``dim_date`` column expressions for ``day``."""
        return {
            "date": day,
            "date_key": date_key(day),
            "year": year(day),
            "month": month(day),
            "month_name": monthname(day),
            "year_month": month_key(day),
            "quarter": quarter(day),
            "fiscal_year": fiscal_year(day, self.fiscal_start_month),
        }

    def days(self, spark: SparkSession) -> DataFrame:
        """Build ``dim_date`` with one row per day."""
        offsets = spark.range((self.end - self.start).days + 1, numPartitions=1)
        day = date_add(lit(self.start), col("id").cast("int"))
        return offsets.withColumns(self.attributes(day)).drop("id")

    def months(self, spark: SparkSession) -> DataFrame:
        """Return the first day of each month, with its 1-based chronological ``position``."""
        count = (
            (self.end.year - self.start.year) * 12
            + self.end.month
            - self.start.month
            + 1
        )
        months = spark.range(count, numPartitions=1).selectExpr(
            "CAST(id + 1 AS INT) AS position"
        )
        day = add_months(lit(self.start.replace(day=1)), col("position") - 1)
        return months.withColumns(self.attributes(day))

    def fiscal_years(self) -> Column:
        """Return an array of the fiscal years that overlap the calendar."""
        bounds = (
            fiscal_year(lit(day), self.fiscal_start_month)
            for day in (self.start, self.end)
        )
        return sequence(*bounds)
