"""Anomaly scoring for accepted receipts, to catch errors that rule-based validation misses.

A receipt's quantity, timing and warehouse are each assigned to a bucket, such as "about eight
times the order" or "two to four weeks late". Each score is the bucket's negative log probability,
in bits, given other receipts for the same supplier and item: 10 bits means about one receipt in a
thousand. Small peer groups are smoothed toward the global bucket frequencies. Because only bucket
counts are used, one outlier cannot mask another by inflating a standard deviation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from dockledger.model.receipts import match_deduplicated_receipts
from dockledger.operators.copies import ascending_nulls_last, first_per_key
from dockledger.operators.joins import large_join, skew_join
from dockledger.schemas import ORDER_KEY
from dockledger.sources.scratch import materialize

ORDER_COLUMNS = (
    "supplier_code",
    "item_code",
    "warehouse_code AS ordered_warehouse",
    "order_date",
    "promised_date",
    "ordered_qty",
)
PEER_GROUP_KEYS = ("supplier_code", "item_code")

# Pseudo-count and minimum relative weight of the global prior. Without the minimum, a blanket
# order would dominate its peer group and make the item's normal receipts look anomalous.
PRIOR_RECEIPTS = 20
MIN_PRIOR_WEIGHT = 0.1

_DAYS_LATE = "datediff(receipt_date, promised_date)"

# A bucket is null, and scores 0, when the order has no reference value to compare against.
BUCKET_EXPRESSIONS = {
    "quantity": "if(ordered_qty > 0, rint(log2(received_qty / ordered_qty))::INT, NULL)",
    "timing": f"""CASE
        WHEN receipt_date IS NULL THEN 'undated'
        WHEN receipt_date < order_date THEN 'before the order'
        ELSE (sign({_DAYS_LATE}) * floor(log2(1 + abs({_DAYS_LATE}) / 4)))::INT::STRING END""",
    "warehouse": """CASE
        WHEN warehouse_code IS NULL THEN 'missing'
        WHEN warehouse_code = ordered_warehouse THEN 'as ordered'
        WHEN warehouse_code <> ordered_warehouse THEN 'elsewhere' END""",
}


def score_receipts(bronze_receipts_df: DataFrame, orders_df: DataFrame) -> DataFrame:
    """Return deduplicated accepted receipts with feature scores, their sum and ``main_reason``."""
    lines_df = first_per_key(
        orders_df, ORDER_KEY, ascending_nulls_last(*orders_df.columns)
    )
    lines_df = lines_df.selectExpr(*ORDER_KEY, *ORDER_COLUMNS, "1 AS pairs")
    receipts_df = materialize(
        match_deduplicated_receipts(bronze_receipts_df, lines_df).selectExpr(
            "receipt_id",
            *ORDER_KEY,
            *PEER_GROUP_KEYS,
            "warehouse_code",
            "receipt_date",
            "received_qty",
            *(
                f"{bucket_sql} AS {feature}"
                for feature, bucket_sql in BUCKET_EXPRESSIONS.items()
            ),
        )
    )
    pattern_keys = [*PEER_GROUP_KEYS, *BUCKET_EXPRESSIONS]
    pattern_counts_df = materialize(
        receipts_df.groupBy(*pattern_keys).agg(count("*").alias("alike"))
    )
    score_structs = ", ".join(
        f"struct({feature}_score AS score, '{feature}' AS name)"
        for feature in BUCKET_EXPRESSIONS
    )
    return (
        large_join(
            receipts_df,
            _score_patterns(pattern_counts_df),
            pattern_keys,
            nulls_match=True,
        )
        .drop(*BUCKET_EXPRESSIONS)
        .selectExpr(
            "*",
            " + ".join(f"{feature}_score" for feature in BUCKET_EXPRESSIONS)
            + " AS anomaly_score",
            f"greatest({score_structs}).name AS main_reason",
        )
    )


def _score_patterns(pattern_counts_df: DataFrame) -> DataFrame:
    """Score each bucket combination within its supplier and item peer group.

    Buckets have low cardinality, so window partitions stay small regardless of receipt volume.
    """

    def count_peers(*extra_keys: str) -> Column:
        return (
            F.sum("alike").over(Window.partitionBy(*PEER_GROUP_KEYS, *extra_keys)) - 1
        )

    total_count = pattern_counts_df.agg(F.sum("alike")).scalar()
    scored_df = pattern_counts_df.withColumn("peers", count_peers())
    for feature in BUCKET_EXPRESSIONS:
        bucket_counts_df = pattern_counts_df.groupBy(feature).agg(
            F.sum("alike").alias("total")
        )
        frequencies_df = bucket_counts_df.select(
            feature, (col("total") / total_count).alias(f"{feature}_share")
        )
        scored_df = scored_df.withColumn(f"{feature}_peers", count_peers(feature))
        scored_df = skew_join(scored_df, frequencies_df, [feature], "left")
    prior_count = f"greatest({PRIOR_RECEIPTS}, peers * {MIN_PRIOR_WEIGHT / (1 - MIN_PRIOR_WEIGHT)}D)"
    score_exprs = (
        f"coalesce(log2((peers + {prior_count}) / ({feature}_peers + {prior_count} * {feature}_share)), 0)"
        f" AS {feature}_score"
        for feature in BUCKET_EXPRESSIONS
    )
    return scored_df.selectExpr(*PEER_GROUP_KEYS, *BUCKET_EXPRESSIONS, *score_exprs)
