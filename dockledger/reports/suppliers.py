"""Supplier rankings and lead-time distributions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr

from dockledger.functions.numbers import percent
from dockledger.model.dimensions import SUPPLIER
from dockledger.model.order_lines import delivered
from dockledger.model.star import Model
from dockledger.operators.joins import skew_join
from dockledger.reports.measures import evaluate_measures, rank_by_otif


def compute_supplier_otif(order_lines: DataFrame) -> DataFrame:
    """Compute ``delivered_lines`` and the rounded ``otif_pct`` for each ``supplier_code``."""
    line_count = count("*")
    return (
        delivered(order_lines)
        .groupBy("supplier_code")
        .agg(
            line_count.alias("delivered_lines"),
            percent(F.sum("is_otif"), line_count).alias("otif_pct"),
        )
    )


def get_worst_suppliers(otif_df: DataFrame, k: int = 3) -> DataFrame:
    """Return the bottom ``k`` rows of `compute_supplier_otif` with their ``position``.

    Ties are broken by ascending supplier code.
    """
    return _top_k_suppliers(otif_df, "otif_pct", k)


def get_best_suppliers(otif_df: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` rows of `compute_supplier_otif` with their ``position``.

    Ties are broken by ascending supplier code.
    """
    return _top_k_suppliers(otif_df, "-otif_pct", k)


def _top_k_suppliers(otif_df: DataFrame, sort_expr: str, k: int) -> DataFrame:
    return (
        otif_df.orderBy(expr(sort_expr), "supplier_code")
        .limit(k)
        .selectExpr(
            f"array_sort(collect_list(struct({sort_expr} AS score, *))) AS podium"
        )
        .selectExpr("posexplode(podium) AS (index, supplier)")
        .selectExpr("index + 1 AS position", "supplier.*")
        .drop("score")
    )


def rank_suppliers_by_year(model: Model) -> DataFrame:
    """Rank suppliers by OTIF in each fiscal year, worst first, including those with no orders."""
    key_cols = ["fiscal_year", "supplier_code"]
    supplier_codes = (
        model.members(SUPPLIER, ()).select("supplier_code").dropna().distinct()
    )
    supplier_years = supplier_codes.withColumn(
        "fiscal_year", explode(model.calendar.fiscal_years())
    )
    otif_rates = skew_join(
        supplier_years,
        evaluate_measures(model, ["delivered_lines", "otif_rate"], key_cols),
        key_cols,
        "left",
    )
    return rank_by_otif(otif_rates, col("otif_rate"), ["fiscal_year"]).selectExpr(
        *key_cols,
        "coalesce(delivered_lines, 0) AS delivered_lines",
        "otif_rate",
        "supplier_rank::INT AS otif_rank",
    )


def compute_lead_time_percentiles(order_lines: DataFrame) -> DataFrame:
    """Compute exact lead-time percentiles per ``supplier_code``, plus an overall row (null code).

    Lead times are whole days, so pre-aggregating to a count per value leaves few rows to sort.
    """
    return (
        order_lines.filter("lead_time_days IS NOT NULL")
        .groupBy("supplier_code", "lead_time_days")
        .agg(expr("count(*) AS lines"))
        .rollup("supplier_code")
        .agg(
            expr("sum(lines) AS po_lines"),
            expr("min(lead_time_days) AS min_days"),
            expr("percentile(lead_time_days, 0.5, lines) AS median_days"),
            expr("percentile(lead_time_days, 0.9, lines) AS p90_days"),
            expr("max(lead_time_days) AS max_days"),
        )
        .filter("po_lines > 0")
    )
