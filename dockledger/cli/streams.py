"""CLI commands that start or resume streaming jobs. Concurrent jobs must use separate lakes."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from dockledger.cli.common import (
    LAKE_ARG,
    argument,
    command,
    open_existing_lake,
    folder,
)
from dockledger.sources.lake import Lake
from dockledger.streaming import feeds, orders, receipts, stock

TRIGGER_ARGS = (
    argument(
        "--every",
        "keep looking at this interval, such as '1 minute', instead of ending",
    ),
    argument(
        "--files-per-batch", "the most files in one batch", type=int, default=10_000
    ),
)
ORDERS_LAKE_ARG = folder(
    "--orders-lake", "a built lake, whose order lines are read at the start"
)
RAW_RECEIPTS_ARG = folder(
    "--raw-receipts", "Parquet files with the columns of bronze_goods_receipts"
)
RAW_ORDERS_ARG = folder(
    "--raw-orders", "Parquet files with the columns of bronze_purchase_orders"
)
RAW_ISSUES_ARG = folder(
    "--raw-issues", "Parquet files with the columns of bronze_stock_issues"
)
RECEIPTS_ARG = folder(
    "--receipts", "Parquet files with the columns of silver_goods_receipts"
)


@command(
    LAKE_ARG,
    folder("--receipt-files", "where the JSON arrays land"),
    argument(
        "--apply", "keep a built lake's receipts and facts in step", action="store_true"
    ),
    *TRIGGER_ARGS,
)
def watch(spark: SparkSession, options: Namespace) -> None:
    """Ingest receipt files into bronze as they arrive."""
    receipts.watch_folder(
        Lake(spark, options.lake),
        options.receipt_files,
        options.files_per_batch,
        refresh=options.apply,
        every=options.every,
    ).awaitTermination()


@command(LAKE_ARG, RAW_RECEIPTS_ARG, ORDERS_LAKE_ARG, *TRIGGER_ARGS)
def track_verdicts(spark: SparkSession, options: Namespace) -> None:
    """Track the validation status of each receipt ID and quarantine invalid receipts."""
    lake = Lake(spark, options.lake)
    orders_df = _read_purchase_orders(spark, options)
    raw_receipts_df = _read_stream(
        spark, options, options.raw_receipts, "bronze_goods_receipts"
    )
    receipts.validate_receipts(
        lake, raw_receipts_df, orders_df, options.every
    ).awaitTermination()


@command(LAKE_ARG, RECEIPTS_ARG, ORDERS_LAKE_ARG, *TRIGGER_ARGS)
def track_lines(spark: SparkSession, options: Namespace) -> None:
    """Track the received quantity and OTIF status of each order line."""
    lake = Lake(spark, options.lake)
    orders_df = _read_purchase_orders(spark, options)
    valid_receipts_df = _read_stream(
        spark, options, options.receipts, "silver_goods_receipts"
    )
    orders.track_line_status(
        lake, valid_receipts_df, orders_df, options.every
    ).awaitTermination()


@command(LAKE_ARG, RAW_ORDERS_ARG, RAW_RECEIPTS_ARG, *TRIGGER_ARGS)
def track_matches(spark: SparkSession, options: Namespace) -> None:
    """Match receipts to order lines, regardless of arrival order."""
    lake = Lake(spark, options.lake)
    raw_orders_df = _read_stream(
        spark, options, options.raw_orders, "bronze_purchase_orders"
    )
    raw_receipts_df = _read_stream(
        spark, options, options.raw_receipts, "bronze_goods_receipts"
    )
    orders.match_orders_and_receipts(
        lake, raw_orders_df, raw_receipts_df, options.every
    ).awaitTermination()


@command(LAKE_ARG, RECEIPTS_ARG, RAW_ISSUES_ARG, ORDERS_LAKE_ARG, *TRIGGER_ARGS)
def track_stock(spark: SparkSession, options: Namespace) -> None:
    """Maintain a running stock balance per item and warehouse."""
    lake = Lake(spark, options.lake)
    orders_df = _read_purchase_orders(spark, options)
    valid_receipts_df = _read_stream(
        spark, options, options.receipts, "silver_goods_receipts"
    )
    issues_df = _read_stream(spark, options, options.raw_issues, "bronze_stock_issues")
    stock.track_balances(
        lake, valid_receipts_df, issues_df, orders_df, options.every
    ).awaitTermination()


@command(LAKE_ARG, RECEIPTS_ARG, *TRIGGER_ARGS)
def track_intake(spark: SparkSession, options: Namespace) -> None:
    """Aggregate streaming receipts per warehouse over a seven-day sliding window."""
    valid_receipts_df = _read_stream(
        spark, options, options.receipts, "silver_goods_receipts"
    )
    stock.track_weekly_intake(
        Lake(spark, options.lake), valid_receipts_df, options.every
    ).awaitTermination()


def _read_stream(
    spark: SparkSession, options: Namespace, source: str, table: str
) -> DataFrame:
    return feeds.read_table_stream(spark, source, table, options.files_per_batch)


def _read_purchase_orders(spark: SparkSession, options: Namespace) -> DataFrame:
    return open_existing_lake(spark, options.orders_lake)["silver_purchase_orders"]
