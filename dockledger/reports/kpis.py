"""Summary KPIs for a load."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, percentile

from dockledger.functions.numbers import MONEY_TOTAL, money_total, percent
from dockledger.model.star import Model
from dockledger.operators.stacking import (
    union_by_name,
    union_with_labels,
    table_row_counts,
)
from dockledger.reports.suppliers import get_worst_suppliers
from dockledger.session import run_concurrently
from dockledger.sources.scratch import materialize

RATES = {
    "otif_pct": "is_otif",
    "on_time_pct": "is_on_time",
    "in_full_pct": "is_in_full",
}


def compute_delivery_rates(order_lines: DataFrame) -> DataFrame:
    """Return the OTIF, on-time and in-full percentages and exact median lead time in one row.

    Only delivered lines are included.
    """
    return _compute_rates(_aggregate_deliveries(order_lines))


def compute_closing_stock_total(monthly_stock: DataFrame) -> DataFrame:
    """Return the total closing stock value and the input row count (``months``) in one row.

    The total uses the latest balance of each item at each warehouse.
    """
    stock_df = monthly_stock.withColumn(
        "latest", expr("if(next_month IS NULL, closing_value, NULL)")
    )
    total = money_total("latest").alias("closing_stock_value")
    return stock_df.agg(total, count("*").alias("months"))


def summarize_quarantine(quarantine: DataFrame) -> DataFrame:
    """Count quarantined ``receipts`` by ``reason``."""
    return quarantine.groupBy("reason").agg(count("*").alias("receipts"))


def kpi_summary(model: Model, num_worst_suppliers: int = 3) -> DataFrame:
    """Return all KPIs as rows of ``metric``, ``label`` and ``value``.

    Each fact table feeds several KPIs, so it is pre-aggregated in a single pass.
    """
    model = model.assessed_once()
    deliveries, stock = run_concurrently(
        model.spark,
        lambda: materialize(
            _aggregate_deliveries(model.order_lines("supplier_code"), "supplier_code")
        ),
        lambda: materialize(compute_closing_stock_total(model.stock_months())),
    )
    row_counts = [
        table_row_counts(
            model.select(["bronze_goods_receipts", "silver_goods_receipts"])
        ),
        deliveries.selectExpr(
            "'fact_po_line' AS table_name", "coalesce(sum(lines), 0) AS row_count"
        ),
        stock.selectExpr(
            "'fact_inventory_monthly' AS table_name", "months AS row_count"
        ),
    ]
    otif = (
        deliveries.filter("is_delivered")
        .groupBy("supplier_code")
        .agg(_rate("otif_pct"))
    )
    labelled_metrics = {
        "worst_suppliers_otif": get_worst_suppliers(otif, num_worst_suppliers).select(
            "supplier_code", "otif_pct"
        ),
        "quarantined_receipts": summarize_quarantine(
            model["silver_receipts_quarantine"]
        ),
        "rows": union_by_name(row_counts),
    }
    overall_metrics = [
        _unpivot_metrics(_compute_rates(deliveries)),
        _unpivot_metrics(stock.drop("months")),
    ]
    return union_by_name([*overall_metrics, _union_labelled_metrics(labelled_metrics)])


def build_kpi_document(summary: DataFrame) -> dict:
    """Collect the dozen or so rows of `kpi_summary` into a nested dict for ``json.dumps``."""
    document: dict = {
        "worst_suppliers_otif": [],
        "quarantined_receipts": {},
        "rows": {},
    }
    for metric, label, value in summary.orderBy("metric", "value", "label").collect():
        if metric == "worst_suppliers_otif":
            document[metric].append([label, float(value)])
        elif metric in ("quarantined_receipts", "rows"):
            document[metric][label] = int(value)
        else:
            document[metric] = None if value is None else float(value)
    return document


def _aggregate_deliveries(order_lines: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``lines`` and each delivery outcome by group, delivery status and lead time."""
    is_delivered = isnotnull("first_receipt_date").alias("is_delivered")
    outcome_counts = (F.sum(flag).alias(flag) for flag in RATES.values())
    grouped = order_lines.groupBy(*group_cols, is_delivered, "lead_time_days")
    return grouped.agg(count("*").alias("lines"), *outcome_counts)


def _rate(name: str) -> Column:
    return percent(F.sum(RATES[name]), F.sum("lines")).alias(name)


def _compute_rates(deliveries: DataFrame) -> DataFrame:
    median = percentile("lead_time_days", 0.5, col("lines")).alias(
        "median_lead_time_days"
    )
    return deliveries.filter("is_delivered").agg(*map(_rate, RATES), median)


def _unpivot_metrics(metrics_df: DataFrame) -> DataFrame:
    value_cols = [
        col(name).cast(MONEY_TOTAL).alias(name) for name in metrics_df.columns
    ]
    unpivoted_df = metrics_df.unpivot([], value_cols, "metric", "value")
    return unpivoted_df.selectExpr("metric", "'all' AS label", "value")


def _union_labelled_metrics(metrics: Mapping[str, DataFrame]) -> DataFrame:
    typed_metrics = {
        metric: df.toDF("label", "value").selectExpr(
            "label", f"value::{MONEY_TOTAL} AS value"
        )
        for metric, df in metrics.items()
    }
    return union_with_labels(typed_metrics, "metric")
