"""Purchase price variance and price outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from dockledger.functions.dates import month_key
from dockledger.functions.numbers import MONEY_TOTAL, money_total, ratio
from dockledger.operators.joins import skew_join
from dockledger.operators.medians import exact_medians
from dockledger.schemas import ORDER_KEY


def compute_price_variance(lines: DataFrame) -> DataFrame:
    """Compute purchase price variance on received goods by supplier, category and month.

    ``lines`` must include ``supplier_code``, ``category`` and ``unit_cost``. A positive
    ``variance`` means the order price exceeded standard cost.
    """
    return (
        lines.filter(
            "received_qty > 0 AND unit_price IS NOT NULL AND unit_cost IS NOT NULL"
        )
        .groupBy(
            "supplier_code", "category", month_key("order_date").alias("year_month")
        )
        .agg(
            count("*").alias("po_lines"),
            money_total("received_value").alias("received_value"),
            money_total(expr("received_qty * unit_cost")).alias("standard_value"),
        )
        .withColumn(
            "variance", expr("received_value - standard_value").cast(MONEY_TOTAL)
        )
        .withColumn("variance_rate", ratio("variance", "standard_value"))
    )


def find_price_outliers(
    orders: DataFrame, factor: int = 3, min_lines: int = 5
) -> DataFrame:
    """Find order lines priced more than ``factor`` times above or below their item's median."""
    priced_lines = orders.filter("item_code IS NOT NULL AND unit_price > 0")
    medians = exact_medians(priced_lines, ["item_code"], "unit_price").filter(
        f"value_count >= {min_lines}"
    )
    return (
        skew_join(priced_lines, medians, ["item_code"])
        .filter(f"unit_price > {factor} * median OR {factor} * unit_price < median")
        .select(
            *ORDER_KEY,
            "supplier_code",
            "item_code",
            "unit_price",
            expr("value_count AS item_lines"),
            expr("median::DOUBLE AS median_price"),
            ratio("unit_price", "median").alias("price_ratio"),
        )
    )
