"""Analytics queries that run on a built lake or directly on a folder of raw extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dockledger.analytics import (
    attribution,
    costing,
    orders,
    prices,
    sketches,
    sourcing,
    stock,
    suppliers,
)
from dockledger.model.star import Model
from dockledger.schemas import STOCK_KEYS
from dockledger.sources.lake import create_scratch_lake

REPORT_DATE = date(2025, 12, 31)


def otif_miss_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each supplier's OTIF misses by reason: late, short, both, or late balance."""
    return suppliers.summarise_miss_reasons(
        Model.open(spark, folder).order_lines("supplier_code")
    )


def supplier_review_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the overall OTIF uplift from eliminating each supplier's date or quantity misses."""
    return suppliers.compute_review_uplift(
        Model.open(spark, folder).order_lines("supplier_code")
    )


def rolling_supplier_otif(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each supplier's rolling 90-day OTIF rate and flag those that need a review."""
    return suppliers.compute_rolling_otif(
        Model.open(spark, folder).order_lines("supplier_code")
    )


def otif_miss_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Fit OTIF miss factors for suppliers and warehouses, each adjusted for the other."""
    lines = Model.open(spark, folder).order_lines("supplier_code", "warehouse_code")
    return attribution.fit_miss_factors(lines)


def open_order_backlog(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the open order backlog by supplier, warehouse and days overdue."""
    lines = Model.open(spark, folder).order_lines("supplier_code", "warehouse_code")
    return orders.compute_open_backlog(lines, as_of)


def on_order_by_month(
    spark: SparkSession,
    folder: str,
    first_month: int = 202401,
    last_month: int = 202512,
) -> DataFrame:
    """Compute month-end snapshots of each warehouse's open purchase commitment."""
    model = Model.open(spark, folder)
    purchase_orders = model["silver_purchase_orders"]
    receipts = model["silver_goods_receipts"]
    return orders.compute_on_order_by_month(
        purchase_orders, receipts, first_month, last_month
    )


def whole_order_otif(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each purchase order's fill rate and whether all its lines were on time in full."""
    return orders.compute_order_fulfilment(Model.open(spark, folder).order_lines())


def misrouted_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise goods received at a different warehouse from the one on the order."""
    model = Model.open(spark, folder)
    matches = model.receipt_matches("warehouse_code AS ordered_warehouse", "unit_price")
    return orders.find_misrouted_receipts(matches)


def purchase_price_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare order prices with standard cost by supplier, category and month."""
    model = Model.open(spark, folder)
    return prices.compute_price_variance(
        model.order_lines("supplier_code", "category", "unit_cost")
    )


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find order lines priced far enough from their item's median to suggest data entry errors."""
    return prices.find_price_outliers(
        Model.open(spark, folder)["silver_purchase_orders"]
    )


def sourcing_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute supplier concentration and the top supplier's OTIF rate for each item."""
    lines = Model.open(spark, folder).order_lines("item_code", "supplier_code")
    return sourcing.compute_supplier_concentration(lines)


def sourcing_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster suppliers by shared items into markets that can be tendered separately."""
    return sourcing.cluster_suppliers(
        Model.open(spark, folder)["silver_purchase_orders"]
    )


def negative_stock_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods of negative book stock, which indicate missing or late receipts."""
    return stock.find_negative_stock_periods(Model.open(spark, folder).movements())


def inventory_turnover(
    spark: SparkSession, folder: str, year: int = REPORT_DATE.year
) -> DataFrame:
    """Compute annual stock turns, days of cover and dead stock per item and warehouse."""
    return stock.compute_turnover(
        Model.open(spark, folder).stock_months(*STOCK_KEYS), year
    )


def item_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify items as A, B or C by their share of total consumption value."""
    model = Model.open(spark, folder)
    return stock.assign_abc_classes(model["silver_stock_issues"], model["dim_item"])


def reorder_alerts(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Flag items whose stock at a warehouse is below the reorder point."""
    model = Model.open(spark, folder).matched_once()
    return stock.compute_reorder_points(
        model.movements(), model.order_lines("item_code"), as_of
    )


def fifo_stock_ageing(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute stock on hand by receipt age, assuming FIFO consumption."""
    return costing.compute_fifo_ageing(Model.open(spark, folder).movements(), as_of)


def fifo_issue_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the FIFO cost of each month's issues from purchase prices."""
    return costing.compute_fifo_issue_cost(
        Model.open(spark, folder).movements("unit_price")
    )


def moving_average_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Value month-end stock at a perpetual moving average of purchase prices."""
    return costing.compute_moving_average_cost(
        Model.open(spark, folder).movements("unit_price")
    )


def approx_order_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of order-line value per item category."""
    model = Model.open(spark, folder)
    return sketches.estimate_order_value_quantiles(
        model["silver_purchase_orders"], model["silver_items"]
    )


def approx_active_items(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch of the items issued per warehouse and month, and roll the sketches up."""
    lake = create_scratch_lake(spark)
    issues = Model.open(spark, folder)["silver_stock_issues"]
    lake.replace("issued_item_sketches", sketches.build_item_sketches(issues))
    lake.commit()
    return sketches.active_items(lake["issued_item_sketches"])


def approx_hot_order_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter order numbers in receipts, such as blanket orders and placeholders."""
    return sketches.find_frequent_order_numbers(
        Model.open(spark, folder)["bronze_goods_receipts"]
    )
