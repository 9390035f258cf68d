"""Deduplicate goods receipts and validate them against the order lines.

Records with the same trimmed id are duplicates, and only the first can be accepted, even if it is
invalid and a later one is valid. A receipt fans out to every order row with its join key, which is
how the quality gate detects a duplicate order line. Order rows are counted before the join, so the
fan-out is stored as a count and only exploded when a table needs the individual rows.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    spark_partition_id,
    struct,
    trim,
    when,
)

from dockledger.functions.text import TIME, conform_code
from dockledger.operators.copies import (
    ascending_nulls_last,
    first_per_key,
    flag_first_per_key,
    repeat_rows,
)
from dockledger.operators.hot_keys import should_check_skew
from dockledger.operators.joins import large_join, salted_join
from dockledger.operators.sieves import key_hash, might_contain, prefilter_rows
from dockledger.operators.stacking import union_by_name
from dockledger.schemas import INGESTED_AT, ORDER_KEY, SOURCE_FILE
from dockledger.session import run_concurrently
from dockledger.sources.scratch import materialize

ACCEPTED = "accepted"
DUPLICATE = "duplicate_receipt_id"
NON_POSITIVE = "non_positive_qty"
UNKNOWN_LINE = "unknown_po_line"
OTHER = "other"

_PAYLOAD = (
    "raw_receipt_id",
    "receipt_ts",
    "warehouse",
    "raw_po_number",
    "po_line",
    "qty",
)
_STATUS_SQL = f"""CASE
    WHEN NOT is_first THEN '{DUPLICATE}'
    WHEN qty <= 0 THEN '{NON_POSITIVE}'
    WHEN order_rows IS NULL THEN '{UNKNOWN_LINE}'
    WHEN qty IS NULL THEN '{OTHER}'
    ELSE '{ACCEPTED}' END"""


def flatten_receipts(bronze: DataFrame) -> DataFrame:
    """Flatten ``po_ref`` in bronze receipts and add trimmed ids alongside the ``raw_`` ones."""
    return _with_trimmed_ids(_flatten_po_ref(bronze))


def deduplicate_receipts(bronze: DataFrame) -> DataFrame:
    """Flatten receipts and keep the first record for each receipt id."""
    raw = _flatten_po_ref(bronze)
    return _with_trimmed_ids(
        first_per_key(raw, [trim("raw_receipt_id")], dedup_order(raw))
    )


def assess_receipts(bronze: DataFrame, orders: DataFrame) -> DataFrame:
    """Flatten and validate every bronze record, adding its ``verdict`` and ``order_rows`` count."""
    return _validate_suspect_records(bronze, orders, _validate_all_records)


def split_receipts(
    bronze: DataFrame, orders: DataFrame, *, quarantine_null_qty: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted and quarantined receipts from one materialized validation result."""
    validated = materialize_validation(assess_receipts(bronze, orders))
    rejected = quarantined_receipts(validated, include_null_qty=quarantine_null_qty)
    return select_accepted_receipts(validated), rejected


def materialize_validation(validated: DataFrame) -> DataFrame:
    """Materialize validated records for reuse, truncating their lineage."""
    return _with_trimmed_ids(
        materialize(validated.select(*_PAYLOAD, "order_rows", "verdict"))
    )


def assess_first_copies(bronze: DataFrame, orders: DataFrame) -> DataFrame:
    """Validate like `assess_receipts`, but drop duplicates, which saves a shuffle."""
    return _validate_suspect_records(bronze, orders, _validate_deduplicated_records)


def with_validation_status(
    records: DataFrame, lines: DataFrame, unranked: DataFrame
) -> DataFrame:
    """Validate flattened records that have an ``is_first`` flag against `aggregate_order_terms`.

    ``unranked`` holds the records before that flag was added, where hot keys are cheaper to detect.
    """
    # Include the partition id in the salt: after ranking, exact duplicates differ in nothing else.
    salt_cols = ["receipt_ts", "qty", spark_partition_id()]
    joined = salted_join(
        records, lines, ORDER_KEY, "left", spread_by=salt_cols, census=unranked
    )
    return joined.withColumn("verdict", expr(_STATUS_SQL))


def select_accepted_receipts(validated: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the accepted records as ``silver_goods_receipts`` rows."""
    accepted = validated.filter(col("verdict") == ACCEPTED)
    typed = cast_receipts(
        accepted, "order_rows", *passthrough_cols, kept_if="order_rows"
    )
    return repeat_rows(typed, "order_rows")


def filter_rejected_receipts(validated: DataFrame) -> DataFrame:
    """Return the records that failed validation."""
    return validated.filter(col("verdict") != ACCEPTED)


def quarantined_receipts(
    validated: DataFrame, *, include_null_qty: bool = False
) -> DataFrame:
    """Return the rejected records with their raw values and one ``reason`` each.

    By default, a first occurrence with a known line but a null quantity is neither accepted nor
    quarantined, so the quality gate fails the load. ``include_null_qty`` quarantines it as ``other``.
    """
    excluded_statuses = [ACCEPTED] if include_null_qty else [ACCEPTED, OTHER]
    rejected = validated.filter(~col("verdict").isin(excluded_statuses)).selectExpr(
        "raw_receipt_id AS receipt_id",
        "receipt_ts",
        "raw_po_number AS po_number",
        "qty",
        "verdict AS reason",
        "coalesce(order_rows, 1) AS order_rows",
    )
    return repeat_rows(rejected, "order_rows")


def aggregate_order_terms(orders: DataFrame, *term_exprs: str) -> DataFrame:
    """Count ``order_rows`` per non-null order key and ``term_exprs`` (SQL select expressions)."""
    lines = orders.selectExpr(*ORDER_KEY, *term_exprs)
    lines = lines.filter("po_number IS NOT NULL AND po_line IS NOT NULL")
    return lines.groupBy(*lines.columns).agg(count("*").alias("order_rows"))


def match_receipts(
    receipts: DataFrame, orders: DataFrame, *term_exprs: str
) -> DataFrame:
    """Join silver receipts to their order lines, adding the ``term_exprs`` columns.

    ``pairs`` is the number of (receipt row, order row) pairs that each output row represents.
    """
    lines = aggregate_order_terms(orders, *term_exprs)
    salt_cols = ["receipt_date", "received_qty", spark_partition_id()]
    joined = salted_join(receipts, lines, ORDER_KEY, spread_by=salt_cols)
    return joined.withColumnRenamed("order_rows", "pairs")


def match_raw_receipts(
    bronze: DataFrame, orders: DataFrame, *term_exprs: str
) -> DataFrame:
    """Compute `match_receipts` directly from bronze, using one join to both validate and match."""
    # Fan-out applies twice: silver repeats a receipt per order row, and each repeat joins them all.
    lines = _with_line_row_counts(aggregate_order_terms(orders, *term_exprs), orders)
    lines = lines.withColumn("pairs", expr("order_rows * line_rows"))
    return match_deduplicated_receipts(bronze, lines.drop("order_rows", "line_rows"))


def match_deduplicated_receipts(bronze: DataFrame, lines: DataFrame) -> DataFrame:
    """Return typed, accepted receipts joined with ``pairs`` and the other columns of ``lines``."""
    deduped = deduplicate_receipts(bronze).filter("qty > 0")
    unranked = flatten_receipts(bronze)
    joined = salted_join(
        deduped, lines, ORDER_KEY, spread_by=["raw_receipt_id"], census=unranked
    )
    return cast_receipts(joined, *lines.drop(*ORDER_KEY).columns, kept_if="pairs")


def cast_receipts(
    records: DataFrame, *passthrough_cols: str, kept_if: str
) -> DataFrame:
    """Cast flattened records with a positive quantity to the silver schema.

    Only accepted records may fail the job. The strict casts therefore depend on ``kept_if``, a
    positive count column added by a join, so the optimizer cannot push them down below that join,
    where they would also run on orphan records.
    """
    is_matched = expr(f"{kept_if} > 0")
    qty_sql = (
        "coalesce(try_cast(qty AS INT), raise_error(concat('Malformed qty: ', qty)))"
    )
    return records.withColumn(
        "receipt_ts", when(is_matched, TIME.parse("receipt_ts"))
    ).select(
        "receipt_id",
        "receipt_ts",
        expr("CAST(receipt_ts AS DATE) AS receipt_date"),
        conform_code("warehouse").alias("warehouse_code"),
        "po_number",
        expr("try_cast(po_line AS INT) AS po_line"),
        when(is_matched, expr(f"if(qty > 0, {qty_sql}, NULL)")).alias("received_qty"),
        *passthrough_cols,
    )


def dedup_order(records: DataFrame) -> list[Column]:
    """Return the sort order for deduplication: ingestion time if present, file, then raw values."""
    ingestion_order = (
        [asc_nulls_first(INGESTED_AT)] if INGESTED_AT in records.columns else []
    )
    return [*ingestion_order, *ascending_nulls_last(SOURCE_FILE, *_PAYLOAD)]


def build_sortable_record(records: DataFrame, tie_break: Column) -> Column:
    """Pack a flattened record's raw values into a struct that sorts in `dedup_order`.

    Fields prefixed with ``rank_`` are used only for sorting.
    """
    ingestion_cols = [INGESTED_AT] if INGESTED_AT in records.columns else []
    fields = []
    for name in (*ingestion_cols, SOURCE_FILE, *_PAYLOAD):
        null_rank = isnotnull(name) if name == INGESTED_AT else isnull(name)
        fields += [null_rank.alias(f"rank_{name}"), col(name)]
    return struct(*fields, tie_break.alias("rank_of_equals"))


def _validate_suspect_records(
    bronze: DataFrame,
    orders: DataFrame,
    validate: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Return the same rows as ``validate(bronze, orders)``, shuffling only suspect records.

    A key-only pass finds duplicate ids and lines that do not have exactly one order row. All other
    records are unique and match one order row, so they are validated map-side.
    """
    if not should_check_skew(bronze):
        return validate(bronze, orders)
    key_cols = ["_id", "_number", "_line"]
    key_exprs = (trim("receipt_id"), trim("po_ref.number"), col("po_ref.line"))
    keyed = bronze.withColumns(dict(zip(key_cols, key_exprs)))
    duplicate_ids = (
        keyed.groupBy(key_hash(keyed, key_cols[:1])).count().filter("count > 1")
    )
    receipt_keys = flatten_receipts(bronze).selectExpr(*ORDER_KEY, "0 AS order_rows")
    order_keys = orders.selectExpr(*ORDER_KEY, "1 AS order_rows").dropna()
    lines = (
        union_by_name([receipt_keys, order_keys])
        .groupBy(*ORDER_KEY)
        .agg(F.sum("order_rows").alias("order_rows"))
    )
    duplicate_id_hashes, suspect_line_hashes = run_concurrently(
        bronze.sparkSession,
        lambda: materialize(duplicate_ids.select("hash")),
        lambda: materialize(
            lines.filter("order_rows <> 1").select(key_hash(lines, ORDER_KEY))
        ),
    )
    is_suspect = might_contain(
        keyed, key_cols[:1], duplicate_id_hashes
    ) | might_contain(keyed, key_cols[1:], suspect_line_hashes)
    suspect = materialize(keyed.filter(is_suspect).drop(*key_cols))
    non_suspect = (
        flatten_receipts(keyed.filter(~is_suspect))
        .selectExpr("*", "true AS is_first", "1L AS order_rows")
        .withColumn("verdict", expr(_STATUS_SQL))
    )
    return union_by_name(
        [
            validate(
                suspect, prefilter_rows(orders, flatten_receipts(suspect), ORDER_KEY)
            ),
            non_suspect,
        ]
    )


def _validate_all_records(bronze: DataFrame, orders: DataFrame) -> DataFrame:
    raw = _flatten_po_ref(bronze)
    flagged = flag_first_per_key(
        raw, [trim("raw_receipt_id")], dedup_order(raw), "is_first"
    )
    # The trimmed receipt id is added last, to keep it out of the join's shuffle.
    records = flagged.withColumn("po_number", trim("raw_po_number"))
    validated = with_validation_status(
        records, aggregate_order_terms(orders), flatten_receipts(bronze)
    )
    return _with_trimmed_ids(validated.drop("po_number"))


def _validate_deduplicated_records(bronze: DataFrame, orders: DataFrame) -> DataFrame:
    deduped = deduplicate_receipts(bronze).withColumn("is_first", lit(True))
    return with_validation_status(
        deduped, aggregate_order_terms(orders), flatten_receipts(bronze)
    )


def _with_line_row_counts(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``line_rows``, the total row count per order key, to `aggregate_order_terms` output.

    Distinct promised dates per key are bounded by the number of calendar days, so a window is safe
    for those. Item and price cardinality is unbounded, so they need an aggregate and a join.
    """
    if set(lines.columns) <= {*ORDER_KEY, "order_rows", "promised_date"}:
        total = F.sum("order_rows").over(Window.partitionBy(*ORDER_KEY))
        return lines.withColumn("line_rows", total)
    duplicate_lines = (
        aggregate_order_terms(orders)
        .filter("order_rows > 1")
        .toDF(*ORDER_KEY, "line_rows")
    )
    return large_join(lines, duplicate_lines, ORDER_KEY, "left").fillna(
        1, ["line_rows"]
    )


def _flatten_po_ref(bronze: DataFrame) -> DataFrame:
    return bronze.selectExpr(
        "receipt_id AS raw_receipt_id",
        "receipt_ts",
        "warehouse",
        "po_ref.number AS raw_po_number",
        "po_ref.line AS po_line",
        "qty",
        *(name for name in (INGESTED_AT, SOURCE_FILE) if name in bronze.columns),
    )


def _with_trimmed_ids(raw: DataFrame) -> DataFrame:
    return raw.selectExpr(
        "trim(raw_receipt_id) AS receipt_id", "trim(raw_po_number) AS po_number", "*"
    )
