"""Reporting views, defined in Spark SQL so that they can be stored in a catalog."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from dockledger.model.star import Model
from dockledger.schemas import GOLD
from dockledger.sources import catalog
from dockledger.sources.lake import Lake

SUPPLIER_SCORECARD = """
WITH deliveries AS (
    SELECT supplier_key, count(*) AS lines, sum(is_otif) AS otif, sum(is_on_time) AS on_time,
           sum(is_in_full) AS in_full, sum(lead_time_days) AS days, count(lead_time_days) AS timed,
           sum(order_value) AS ordered
    FROM {fact_po_line}
    WHERE first_receipt_date IS NOT NULL
    GROUP BY supplier_key
)
SELECT supplier_code, supplier_name, country, sum(lines) AS po_lines,
       (100.0 * sum(otif) / sum(lines))::DECIMAL(5, 1) AS otif_pct,
       (100.0 * sum(on_time) / sum(lines))::DECIMAL(5, 1) AS on_time_pct,
       (100.0 * sum(in_full) / sum(lines))::DECIMAL(5, 1) AS in_full_pct,
       (sum(days) DIV nullif(sum(timed), 0))::INT AS avg_lead_time_days,
       sum(ordered)::DECIMAL(28, 2) AS order_value
FROM deliveries JOIN {dim_supplier} USING (supplier_key)
GROUP BY supplier_code, supplier_name, country
"""

STOCK_POSITION = """
WITH balances AS (
    SELECT item_key, warehouse_key, max_by(closing_qty, coalesce(year_month, 0)) AS units,
           max_by(closing_value, coalesce(year_month, 0)) AS worth
    FROM {fact_inventory_monthly}
    GROUP BY item_key, warehouse_key
)
SELECT warehouse_name, category, sum(units) AS closing_qty,
       sum(worth)::DECIMAL(28, 2) AS closing_value
FROM balances JOIN {dim_item} USING (item_key) JOIN {dim_warehouse} USING (warehouse_key)
GROUP BY warehouse_name, category
"""

VIEWS = {"supplier_scorecard": SUPPLIER_SCORECARD, "stock_position": STOCK_POSITION}
REPORT_SCHEMA = "rpt"


def get_view_dependencies(view: str) -> list[str]:
    """Return the names of the gold tables that a view reads."""
    return [name for name in GOLD if f"{{{name}}}" in VIEWS[view]]


def evaluate_view(model: Model, view: str) -> DataFrame:
    """Run a view's query directly against the model, bypassing the catalog."""
    return model.spark.sql(
        VIEWS[view], **{name: model[name] for name in get_view_dependencies(view)}
    )


def create_report_views(
    lake: Lake, schema: str = REPORT_SCHEMA, views: Iterable[str] = tuple(VIEWS)
) -> None:
    """Create the views over the lake's gold tables. Later commits refresh them automatically."""
    catalog.create_schema(lake, schema)
    for view in views:
        catalog.create_tracked_view(lake, schema, view, VIEWS[view])
