"""Sourcing analytics: supplier concentration and clusters of competing suppliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from dockledger.functions.numbers import money_total, ratio
from dockledger.operators.components import connected_components
from dockledger.operators.joins import skew_join
from dockledger.sources.scratch import materialize


def compute_supplier_concentration(lines: DataFrame) -> DataFrame:
    """Compute each item's Herfindahl-Hirschman index and its top supplier's share and OTIF rate."""
    supplier_stats = (
        lines.filter("order_value > 0")
        .groupBy("item_code", "supplier_code")
        .agg(
            expr("sum(order_value) AS paid"),
            expr(
                "avg(is_otif) FILTER (WHERE first_receipt_date IS NOT NULL) AS otif_rate"
            ),
        )
    )
    item_stats = supplier_stats.groupBy("item_code").agg(
        money_total("paid").alias("spend"),
        expr("count(*) AS supplier_count"),
        expr("min(struct(-paid, supplier_code, paid, otif_rate)) AS top"),
        expr("sum(pow(paid, 2)) AS squares"),
    )
    return item_stats.select(
        "item_code",
        "spend",
        "supplier_count",
        expr("top.supplier_code AS top_supplier"),
        ratio("top.paid", "spend").alias("top_share"),
        expr("squares / pow(spend, 2) AS concentration"),
        expr("top.otif_rate AS top_otif_rate"),
    )


def cluster_suppliers(orders: DataFrame) -> DataFrame:
    """Cluster suppliers linked directly or transitively by shared items.

    The cluster id is its lowest supplier code. Each item's suppliers are linked to one anchor
    supplier, which yields the same connected components as linking every pair.
    """
    supplier_items = orders.select("supplier_code", "item_code").dropna().distinct()
    anchors = supplier_items.groupBy("item_code").agg(
        F.min("supplier_code").alias("anchor")
    )
    edges = materialize(
        skew_join(supplier_items, anchors, ["item_code"])
        .groupBy("supplier_code", "anchor")
        .agg(expr("count_if(supplier_code = anchor) AS anchored_items"))
    )
    components = connected_components(edges.select("supplier_code", "anchor"))
    suppliers = edges.groupBy("supplier_code").agg(
        F.sum("anchored_items").alias("items")
    )
    members = skew_join(
        suppliers,
        components.withColumnRenamed("node", "supplier_code"),
        ["supplier_code"],
        "left",
    ).selectExpr(
        "supplier_code", "coalesce(root, supplier_code) AS cluster_id", "items"
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_suppliers"), F.sum("items").alias("cluster_items")
    )
    return skew_join(members.drop("items"), cluster_sizes, ["cluster_id"])
