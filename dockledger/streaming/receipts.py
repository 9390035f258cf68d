"""Streaming ingestion and validation of goods receipts."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, current_timestamp, expr, lit, trim, xxhash64
from pyspark.sql.streaming import StreamingQuery

from dockledger.incremental.facts import apply_deliveries
from dockledger.model import receipts
from dockledger.operators.copies import repeat_rows
from dockledger.operators.joins import lookup_by_keys, filter_by_keys, skew_join
from dockledger.operators.sieves import prefilter_rows
from dockledger.operators.stacking import union_by_name
from dockledger.schemas import ORDER_KEY, SOURCE_FILE
from dockledger.session import run_concurrently
from dockledger.sources.lake import Lake
from dockledger.sources.receipt_files import (
    as_receipt_files,
    find_empty_receipt_files,
    ingest_receipt_files,
)
from dockledger.sources.scratch import materialize
from dockledger.streaming.feeds import create_file_stream_reader
from dockledger.streaming.sink import stream_into

RECEIPT_STATUS_TABLE = "receipt_verdicts"
LIVE_QUARANTINE = "live_receipt_quarantine"


def ingest_files(
    lake: Lake, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Load a stream of receipt files into bronze, logging each and quarantining malformed ones."""
    return stream_into(lake, "receipt_ingest", files, ingest_receipt_files, every=every)


def watch_folder(
    lake: Lake,
    folder: str,
    files_per_batch: int,
    *,
    refresh: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest files that land in ``folder``, including zero-byte files. See `ingest_files`.

    With ``refresh``, each commit also updates the silver receipts and facts of a built lake.
    """

    def process_batch(current_lake: Lake, batch: DataFrame) -> None:
        files = union_by_name(
            [batch, find_empty_receipt_files(batch.sparkSession, folder)]
        )
        if refresh:
            apply_deliveries(current_lake, receipt_files=files)
        else:
            ingest_receipt_files(current_lake, files)

    text_stream = create_file_stream_reader(lake.spark, files_per_batch).text(
        folder, wholetext=True
    )
    return stream_into(
        lake,
        "receipt_ingest",
        as_receipt_files(text_stream),
        process_batch,
        every=every,
    )


def validate_receipts(
    lake: Lake, bronze: DataFrame, orders: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Validate a stream of raw receipts, storing one status per id and every rejected record.

    Deduplication keeps the same record as a batch load would. If that record arrives late, it
    supersedes the stored one, which is quarantined as a duplicate. Spark's state store holds each
    id's count and top-ranked record. Incoming records are also passed to the sink unaggregated.
    """
    # The batch timestamp breaks the tie between a re-sent record and the identical one in state.
    sortable_record = receipts.build_sortable_record(
        bronze, tie_break=current_timestamp()
    )
    records = receipts.flatten_receipts(bronze).select(
        "receipt_id", sortable_record.alias("record")
    )
    # Ids share a common prefix, so leading the grouping key with a hash makes sorting much faster.
    aggregates = (
        records.groupBy(xxhash64("receipt_id").alias("hash"), "receipt_id")
        .agg(count("*").alias("copies"), F.min("record").alias("record"))
        .drop("hash")
    )
    combined = union_by_name([aggregates, records])
    process_batch = partial(_write_validation_results, orders)
    return stream_into(
        lake,
        "receipt_validation",
        combined,
        process_batch,
        output_mode="update",
        every=every,
        large_state=True,
    )


def get_receipt_statuses(lake: Lake) -> DataFrame:
    """Return each receipt id's ``status``, number of ``copies`` and top-ranked record."""
    return lake[RECEIPT_STATUS_TABLE].selectExpr(
        "receipt_id",
        "verdict AS status",
        "copies",
        f"{SOURCE_FILE} AS source_file",
        *ORDER_KEY,
        "qty",
    )


def _write_validation_results(orders: DataFrame, lake: Lake, batch: DataFrame) -> None:
    """Upsert a micro-batch's receipt statuses and quarantine its rejected records.

    ``batch`` holds one aggregate row per id, with its top-ranked ``record`` and ``copies``, plus
    one row per incoming record, with null ``copies``.
    """
    batch, existing_statuses = materialize(batch), lake.get(RECEIPT_STATUS_TABLE)
    top_records = _opened(
        batch.filter("copies IS NOT NULL"), "copies", "true AS is_first"
    )
    order_lines = receipts.aggregate_order_terms(
        lookup_by_keys(orders, top_records, ORDER_KEY)
    )
    validated = receipts.with_validation_status(
        top_records, order_lines, top_records
    ).drop("order_rows")
    statuses, duplicates = run_concurrently(
        lake.spark,
        lambda: lake.upsert(RECEIPT_STATUS_TABLE, validated, ["receipt_id"]),
        lambda: _find_new_duplicates(batch, existing_statuses),
    )
    duplicate_flags = {"is_first": lit(False), "verdict": lit(receipts.DUPLICATE)}
    rejected = [
        duplicates.withColumns(duplicate_flags),
        receipts.filter_rejected_receipts(statuses).drop("copies"),
    ]
    lake.delete(
        LIVE_QUARANTINE, statuses.filter("copies > 1").select("receipt_id", "is_first")
    )
    lake.append(LIVE_QUARANTINE, union_by_name(rejected))


def _find_new_duplicates(
    batch: DataFrame, existing_statuses: DataFrame | None
) -> DataFrame:
    """Return the batch's duplicates and the records it supersedes in ``existing_statuses``.

    Only superseded records require reading the stored table, and they are rare when files arrive
    in order.
    """
    duplicated_ids = materialize(
        batch.filter("copies > 1").withColumnRenamed("record", "first")
    )
    records = prefilter_rows(
        batch.filter("copies IS NULL").drop("copies"), duplicated_ids, ["receipt_id"]
    )
    incoming_counts = materialize(
        skew_join(records, duplicated_ids, ["receipt_id"], nulls_match=True)
        .groupBy(
            "receipt_id", "record", "copies", expr("record = first").alias("decides")
        )
        .agg(count("*").alias("sent"))
    )
    duplicate_counts = _opened(incoming_counts, "sent - int(decides) AS spare")
    duplicates = repeat_rows(duplicate_counts.filter("spare > 0"), "spare")
    by_receipt = incoming_counts.groupBy("receipt_id", "copies")
    by_receipt = by_receipt.agg(
        expr("any(decides) AND sum(sent) < copies AS overtaken")
    )
    if (
        existing_statuses is None
        or (superseded_ids := materialize(by_receipt.filter("overtaken"))).isEmpty()
    ):
        return duplicates
    superseded = filter_by_keys(
        existing_statuses, superseded_ids, ["receipt_id"], nulls_match=True
    )
    return union_by_name([duplicates, superseded.select(*duplicates.columns)])


def _opened(df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Flatten the ``record`` struct from `build_sortable_record`, adding SQL ``extra_exprs``."""
    field_names = df.schema["record"].dataType.names
    field_exprs = (
        f"record.{name} AS {name}"
        for name in field_names
        if not name.startswith("rank_")
    )
    flattened = df.selectExpr("receipt_id", *field_exprs, *extra_exprs)
    return flattened.withColumn("po_number", trim("raw_po_number"))
