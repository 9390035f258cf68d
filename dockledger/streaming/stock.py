"""Streaming aggregates of stock balances and warehouse receiving volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from dockledger.model.inventory import get_inbound_movements, get_outbound_movements
from dockledger.model.receipts import aggregate_order_terms
from dockledger.model.silver import clean_issues
from dockledger.operators.sizes import shuffle_partitions
from dockledger.operators.stacking import union_by_name
from dockledger.schemas import ORDER_KEY, STOCK_CODES
from dockledger.sources.lake import Lake
from dockledger.sources.scratch import materialize
from dockledger.streaming.sink import upsert_into

BALANCES = "live_stock_balances"
WEEKLY_INTAKE = "weekly_intake"

# Salt the order lines with the largest ordered quantities to spread each across multiple tasks.
MAX_SALTED_LINES = 1000
SALTS_PER_LINE = 64


def track_balances(
    lake: Lake,
    receipts: DataFrame,
    raw_issues: DataFrame,
    orders: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain balances per item and warehouse from streams of silver receipts and raw issues.

    Balances are held in Spark's state store, so a micro-batch does not read the stored ones.
    """
    movements = union_by_name(
        [
            get_inbound_movements(_with_items(receipts, orders)),
            get_outbound_movements(clean_issues(raw_issues)),
        ]
    )
    balances = (
        movements.dropna(subset=list(STOCK_CODES))
        .groupBy(*STOCK_CODES)
        .agg(
            expr("sum(qty_in) AS qty_in"),
            expr("sum(qty_out) AS qty_out"),
            expr("sum(qty_in - qty_out) AS on_hand"),
            expr("max(movement_date) AS last_movement_date"),
        )
    )
    return upsert_into(lake, BALANCES, balances, STOCK_CODES, every)


def track_weekly_intake(
    lake: Lake, receipts: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain receipt aggregates per warehouse over sliding seven-day windows.

    The state is one row per warehouse and day, small enough to keep every window open.
    """
    weekly_intake = (
        receipts.groupBy("warehouse_code", window("receipt_ts", "7 days", "1 day"))
        .agg(
            count("*").alias("receipts"),
            F.sum("received_qty").alias("received_qty"),
            F.max("received_qty").alias("largest_qty"),
        )
        .selectExpr(
            "warehouse_code",
            "window.start::DATE AS window_start",
            "receipts",
            "received_qty",
            "largest_qty",
        )
    )
    return upsert_into(
        lake, WEEKLY_INTAKE, weekly_intake, ["warehouse_code", "window_start"], every
    )


def _with_items(receipts: DataFrame, orders: DataFrame) -> DataFrame:
    """Join a stream of receipts to their order lines to add ``item_code``.

    Spark does not split skewed partitions in streaming queries, so the join key is salted for the
    largest order lines. The order side is partitioned by the join key and cached for the life of
    the session, so only the micro-batch needs to be shuffled.
    """
    line_quantities = orders.groupBy(*ORDER_KEY).agg(F.max("ordered_qty").alias("size"))
    hot_keys = line_quantities.orderBy(desc("size"), *ORDER_KEY).limit(MAX_SALTED_LINES)
    hot_keys = broadcast(materialize(hot_keys))
    num_salts = expr(f"if(size IS NULL, 1, {SALTS_PER_LINE})")
    join_keys = [*ORDER_KEY, "lot"]
    salted_lines = (
        aggregate_order_terms(orders, "item_code")
        .join(hot_keys, list(ORDER_KEY), "left")
        .withColumn("lot", explode(sequence(lit(0), num_salts - 1)))
        .select(*join_keys, "item_code", col("order_rows").alias("pairs"))
        .repartition(shuffle_partitions(orders), *join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    flagged_receipts = receipts.join(hot_keys, list(ORDER_KEY), "left")
    return flagged_receipts.withColumn(
        "lot", pmod(F.hash(*receipts.columns), num_salts)
    ).join(salted_lines, join_keys)
