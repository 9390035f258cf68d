"""Reports that run on a built lake or directly on a folder of raw extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from dockledger.model.star import Model
from dockledger.operators.stacking import union_with_labels
from dockledger.plans.build import build_in_scratch
from dockledger.reports import kpis, stock, suppliers, views
from dockledger.reports.measures import evaluate_measures, sort_for_display
from dockledger.sources.catalog import read_table
from dockledger.sources.lake import Lake

YEAR_ON_YEAR = ("otif_rate", "otif_rate_py", "otif_change_pts")

# Views over scratch tables use a separate schema so that they never overwrite published views.
SCRATCH_SCHEMA = f"{views.REPORT_SCHEMA}_scratch"


def supplier_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Query the reporting view of each supplier's delivery rates, lead time and order value."""
    return _query_report_view(spark, folder, "supplier_scorecard")


def stock_position(spark: SparkSession, folder: str) -> DataFrame:
    """Query the reporting view of current stock by warehouse and item category."""
    return _query_report_view(spark, folder, "stock_position")


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return delivery rates, median lead time, worst suppliers, stock value, rejects and row counts."""
    return kpis.kpi_summary(Model.open(spark, folder))


def delivery_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return overall OTIF, on-time and in-full percentages and the median lead time in one row."""
    return kpis.compute_delivery_rates(Model.open(spark, folder).order_lines())


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count quarantined receipts by rejection reason."""
    quarantine = Model.open(spark, folder)["silver_receipts_quarantine"]
    return kpis.summarize_quarantine(quarantine).orderBy("reason")


def measure_query(
    spark: SparkSession, folder: str, country: str = "Veldara", fiscal_year: int = 2026
) -> DataFrame:
    """Return order and stock measures by category and region.

    The country and fiscal year filters apply only to orders.
    """
    measures = [
        "po_lines",
        "delivered_lines",
        "order_value",
        "otif_rate",
        "otif_rate_py",
    ]
    measures += [
        "qty_received",
        "qty_issued",
        "closing_stock_qty",
        "closing_stock_value",
    ]
    filters = {"country": country, "fiscal_year": fiscal_year}
    return evaluate_measures(
        Model.open(spark, folder), measures, ["category", "region"], filters
    )


def delivery_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return volume, value and delivery rates by country, category and fiscal year, with subtotals."""
    measures = ["po_lines", "delivered_lines", "order_value", "received_value"]
    measures += ["otif_rate", "on_time_rate", "in_full_rate", "avg_lead_time_days"]
    group_cols = ["country", "category", "fiscal_year"]
    return evaluate_measures(
        Model.open(spark, folder), measures, group_cols, subtotals=True
    )


def inventory_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Return stock movements and latest closing stock by warehouse and category, with subtotals."""
    measures = ["qty_received", "qty_issued", "last_month"]
    measures += ["closing_stock_qty", "closing_stock_value"]
    group_cols = ["warehouse_code", "category"]
    return evaluate_measures(
        Model.open(spark, folder), measures, group_cols, subtotals=True
    )


def otif_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each calendar month's OTIF rate with the same month of the prior year."""
    model = Model.open(spark, folder)
    rates = evaluate_measures(model, ["delivered_lines", *YEAR_ON_YEAR], ["year_month"])
    return (
        model.calendar.months(spark)
        .join(rates, "year_month", "left")
        .fillna(0, ["delivered_lines"])
        .select("position", "year", "month_name", "delivered_lines", *YEAR_ON_YEAR)
    )


def otif_by_month_of_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return delivery seasonality across all years, ordered from January to December."""
    group_cols = ["month_name"]
    measures = ["delivered_lines", "otif_rate", "avg_lead_time_days"]
    rates = evaluate_measures(
        Model.open(spark, folder), measures, group_cols, {"date": isnotnull}
    )
    return sort_for_display(rates, group_cols)


def supplier_otif_change(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each supplier's yearly OTIF rate with the same period of the prior year."""
    rates = evaluate_measures(
        Model.open(spark, folder), YEAR_ON_YEAR, ["supplier_code", "year"]
    )
    return rates.filter(
        "year IS NOT NULL AND coalesce(otif_rate, otif_rate_py) IS NOT NULL"
    )


def supplier_otif_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all suppliers by OTIF within each fiscal year, worst first."""
    return suppliers.rank_suppliers_by_year(Model.open(spark, folder))


def supplier_rank_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Rank suppliers by OTIF within each item category, worst first, for category buyers."""
    measures = ["delivered_lines", "otif_rate", "otif_rank"]
    return evaluate_measures(
        Model.open(spark, folder), measures, ["category", "supplier_code"]
    )


def best_and_worst_suppliers(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """Return the top and bottom ``k`` suppliers by OTIF."""
    otif = suppliers.compute_supplier_otif(
        Model.open(spark, folder).order_lines("supplier_code")
    )
    rankings = {
        "worst": suppliers.get_worst_suppliers(otif, k),
        "best": suppliers.get_best_suppliers(otif, k),
    }
    return union_with_labels(rankings, "side")


def lead_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact median and tail lead times per supplier and overall."""
    lines = Model.open(spark, folder).order_lines("supplier_code")
    return suppliers.compute_lead_time_percentiles(lines)


def formatted_scorecard(
    spark: SparkSession, folder: str, year: int = 2025
) -> DataFrame:
    """Return one year's order measures by supplier country, formatted for display."""
    model = Model.open(spark, folder)
    measures = [
        "po_lines",
        "order_value",
        "otif_rate",
        "avg_lead_time_days",
        "otif_change_pts",
    ]
    scorecard = evaluate_measures(
        model, measures, ["country"], {"year": year}, formatted=True
    )
    return scorecard.filter("po_lines <> '0'")


def stock_on_hand(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current balance and value of each item at each warehouse."""
    return stock.get_stock_on_hand(Model.open(spark, folder))


def closing_stock_carry_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Return month-end stock by warehouse and category, including items with no movement."""
    model = Model.open(spark, folder)
    group_cols = ["warehouse_code", "category"]
    return stock.carry_forward_balances(
        model.stock_months(*group_cols), group_cols, model.calendar
    )


def closing_stock_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare closing stock with carried-forward stock, by category and overall.

    Closing stock covers only the latest month with movement, so the difference is the idle stock
    that the semi-additive measures exclude.
    """
    measures = ["closing_stock_qty", "closing_stock_value"]
    measures += ["carried_stock_qty", "carried_stock_value"]
    return evaluate_measures(
        Model.open(spark, folder), measures, ["category"], subtotals=True
    )


def _query_report_view(spark: SparkSession, folder: str, view: str) -> DataFrame:
    lake = Lake(spark, folder) or build_in_scratch(
        spark, folder, views.get_view_dependencies(view)
    )
    views.create_report_views(lake, SCRATCH_SCHEMA, [view])
    return read_table(spark, SCRATCH_SCHEMA, view)
