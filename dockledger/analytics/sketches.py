"""Fast aggregations using per-task sketches that can be merged without the source rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from dockledger.functions.dates import month_key
from dockledger.functions.numbers import money
from dockledger.operators.joins import skew_join

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2**14 registers give a HyperLogLog sketch a standard error of about 0.8%.
SKETCH_BITS = 14


def estimate_order_value_quantiles(
    orders: DataFrame, items: DataFrame, accuracy: int = 5_000
) -> DataFrame:
    """Estimate line value quantiles per category, with relative rank error ``1 / accuracy``."""
    estimates = percentile_approx("value", list(QUANTILES.values()), accuracy)
    return (
        skew_join(orders, items.select("item_code", "category"), ["item_code"])
        .select("category", money("ordered_qty", "unit_price").alias("value"))
        .groupBy("category")
        .agg(
            count("value").alias("po_lines"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
        .filter("po_lines > 0")
    )


def build_item_sketches(issues: DataFrame) -> DataFrame:
    """Count issues and build a HyperLogLog sketch of issued items per warehouse and month."""
    return (
        issues.dropna(subset=["item_code", "warehouse_code", "issue_date"])
        .groupBy("warehouse_code", month_key("issue_date").alias("year_month"))
        .agg(
            count("*").alias("issue_count"),
            hll_sketch_agg(xxhash64("item_code"), SKETCH_BITS).alias("items"),
        )
    )


def active_items(sketches: DataFrame) -> DataFrame:
    """Estimate distinct items at each warehouse and month ``grain`` from `build_item_sketches`."""
    grains_sql = "array('warehouse_month', 'warehouse', 'month', 'all')"
    return (
        sketches.cube("warehouse_code", "year_month")
        .agg(
            expr(f"{grains_sql}[grouping_id()::INT] AS grain"),
            F.sum("issue_count").alias("issue_count"),
            hll_sketch_estimate(hll_union_agg("items")).alias("active_items"),
        )
        .select("grain", "warehouse_code", "year_month", "issue_count", "active_items")
    )


def find_frequent_order_numbers(
    bronze_receipts: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Find order numbers referenced by at least ``min_share`` of the receipt records.

    A frequent-items sketch yields a few hundred candidates with no false negatives. A second pass
    computes exact counts for those candidates, so neither pass shuffles the other order numbers.
    """
    po_numbers = bronze_receipts.selectExpr("trim(po_ref.number) AS po_number").dropna()
    candidates = po_numbers.freqItems(["po_number"], support=min_share / 2).first()[0]
    counts = po_numbers.groupBy(
        when(col("po_number").isin(candidates), col("po_number")).alias("po_number")
    ).agg(count("*").alias("records"))
    return (
        counts.selectExpr(
            "collect_list(struct(*)) AS counted", "sum(records) AS total_records"
        )
        .selectExpr("inline(counted)", "total_records")
        .filter(f"po_number IS NOT NULL AND records >= {min_share} * total_records")
    )
