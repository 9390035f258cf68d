"""Audits of the raw extracts that report issues to the source owner without failing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, when

from dockledger.functions.dates import month_key
from dockledger.functions.numbers import money, money_total
from dockledger.functions.text import TIME, TYPED_COLUMNS, conform_code
from dockledger.model import receipts
from dockledger.operators.joins import large_join, salted_join, skew_join
from dockledger.operators.stacking import union_by_name, union_with_labels
from dockledger.schemas import ORDER_KEY, SOURCE_FILE

# Maps each raw code column to the kind of master table it references.
CODE_KINDS = {
    "item_code": "item",
    "supplier_code": "supplier",
    "warehouse_code": "warehouse",
    "warehouse": "warehouse",
}


def find_orphan_references(bronze_receipts: DataFrame, orders: DataFrame) -> DataFrame:
    """Return receipts' order line references missing from ``orders``, with the likely ``cause``."""
    receipts_df = receipts.flatten_receipts(bronze_receipts)
    lines_df = receipts.aggregate_order_terms(orders)
    orphans = (
        salted_join(
            receipts_df,
            lines_df,
            ORDER_KEY,
            "left_anti",
            spread_by=["receipt_id", SOURCE_FILE],
        )
        .groupBy(*ORDER_KEY)
        .agg(
            count("*").alias("records"),
            count_distinct("receipt_id").alias("receipt_ids"),
            F.sum("qty").alias("qty"),
            F.min(SOURCE_FILE).alias("first_file"),
            F.max(SOURCE_FILE).alias("last_file"),
        )
    )
    po_numbers = (
        orders.select("po_number").distinct().withColumn("order_known", lit(True))
    )
    cause_sql = """CASE
        WHEN po_number IS NULL THEN 'no_reference'
        WHEN order_known THEN 'unknown_line'
        ELSE 'unknown_order' END AS cause"""
    return large_join(orphans, po_numbers, ["po_number"], "left").selectExpr(
        *ORDER_KEY, cause_sql, *orphans.drop(*ORDER_KEY).columns
    )


def find_unknown_codes(
    transactions: Mapping[str, DataFrame], masters: Mapping[str, DataFrame]
) -> DataFrame:
    """Return codes in raw ``transactions`` that are null or missing from their master table.

    ``masters`` maps each code kind to its silver master table.
    """

    def unpivot_codes(df: DataFrame) -> DataFrame:
        code_cols = [
            col(name).alias(CODE_KINDS[name])
            for name in df.columns
            if name in CODE_KINDS
        ]
        return df.select(*code_cols).unpivot([], None, "code_kind", "spelling")

    raw_code_counts = (
        union_with_labels(
            {name: unpivot_codes(df) for name, df in transactions.items()},
            "source_table",
        )
        .groupBy("source_table", "code_kind", "spelling")
        .agg(count("*").alias("uses"))
        .withColumn("code", conform_code("spelling"))
    )
    known_codes = {
        kind: master.selectExpr(f"{kind}_code AS code")
        for kind, master in masters.items()
    }
    known_codes = union_with_labels(known_codes, "code_kind").distinct()
    return (
        skew_join(raw_code_counts, known_codes, ["code_kind", "code"], "left_anti")
        .groupBy("source_table", "code_kind", "code")
        .agg(F.sum("uses").alias("row_count"), count("spelling").alias("spellings"))
    )


def reconcile_order_lines(
    orders: DataFrame, masters: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconcile silver order rows with fact rows, grouped by code match status in ``masters``.

    A code is ``known``, ``repeated``, ``unknown`` or ``missing``. The quality gate checks only the
    net row count difference, where dropped lines and join fan-out can cancel out.
    """
    status_cols = []
    for kind, master in masters.items():
        code_col = f"{kind}_code"
        count_col = f"{kind}_copies"
        code_counts = master.groupBy(code_col).agg(count("*").alias(count_col))
        orders = skew_join(orders, code_counts, [code_col], "left")
        status_cols.append(expr(f"""CASE
                WHEN {code_col} IS NULL THEN 'missing'
                WHEN {count_col} IS NULL THEN 'unknown'
                WHEN {count_col} > 1 THEN 'repeated'
                ELSE 'known' END AS {kind}_standing"""))
    fan_out = expr(" * ".join(f"coalesce({kind}_copies, 0)" for kind in masters))
    order_value = money("ordered_qty", "unit_price")
    return orders.groupBy(*status_cols).agg(
        count("*").alias("order_rows"),
        F.sum(fan_out).alias("fact_rows"),
        money_total(order_value).alias("order_value"),
        money_total(fan_out * order_value).alias("fact_order_value"),
    )


def find_duplicate_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their total (``copies``) and distinct (``versions``) row counts.

    Rows with a null in any key column are ignored.
    """
    return (
        df.dropna(subset=list(key_cols))
        .groupBy(*df.columns)
        .agg(count("*").alias("copies"))
        .groupBy(*key_cols)
        .agg(F.sum("copies").alias("copies"), count("*").alias("versions"))
        .filter("copies > 1")
        .withColumn("conflicting", expr("versions > 1"))
    )


def normalize_receipts(bronze_receipts: DataFrame) -> DataFrame:
    """Normalize receipts so that formatting differences in resent records are not conflicts."""
    return receipts.flatten_receipts(bronze_receipts).select(
        "receipt_id",
        "receipt_ts",
        conform_code("warehouse").alias("warehouse"),
        *ORDER_KEY,
        "qty",
    )


def find_malformed_values(extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Return each malformed number or date that would fail a load, with its ``row_count``."""

    def unpivot_malformed(df: DataFrame) -> DataFrame:
        malformed_cols = [
            when(column_type.is_malformed(name), col(name)).alias(name)
            for name, column_type in TYPED_COLUMNS.items()
            if name in df.columns
        ]
        return df.select(*malformed_cols).unpivot([], None, "column_name", "raw_value")

    return (
        union_with_labels(
            {name: unpivot_malformed(df) for name, df in extracts.items()},
            "source_table",
        )
        .filter("raw_value IS NOT NULL")
        .groupBy("source_table", "column_name", "raw_value")
        .agg(count("*").alias("row_count"))
    )


def reconcile_receipt_files(bronze_receipts: DataFrame, orders: DataFrame) -> DataFrame:
    """Count each file's records by outcome, plus accepted records dated before the file's month.

    Only the first occurrence of each receipt is validated; all other records count as duplicates.
    """
    file_month = rf"try_cast(replace(regexp_substr({SOURCE_FILE}, r'\d\d\d\d-\d\d'), '-') AS INT)"
    is_late = month_key(TIME.parse_or_null("receipt_ts")) < expr(file_month)
    deduplicated_df = receipts.assess_first_copies(bronze_receipts, orders)
    outcomes = {
        "accepted": receipts.ACCEPTED,
        "non_positive_qty": receipts.NON_POSITIVE,
        "unknown_po_line": receipts.UNKNOWN_LINE,
        "unaccounted": receipts.OTHER,
    }
    accepted_count, *other_counts = (
        expr(f"count_if(verdict = '{verdict}') AS {name}")
        for name, verdict in outcomes.items()
    )
    raw_df = bronze_receipts.select(SOURCE_FILE)
    return (
        union_by_name(
            [
                deduplicated_df.select(SOURCE_FILE, "verdict", is_late.alias("late")),
                raw_df,
            ]
        )
        .groupBy(col(SOURCE_FILE).alias("source_file"))
        .agg(
            expr("count_if(verdict IS NULL) AS records"),
            accepted_count,
            expr("count_if(verdict IS NULL) - count(verdict) AS duplicate_receipt_id"),
            *other_counts,
            expr(
                f"count_if(verdict = '{receipts.ACCEPTED}' AND late) AS late_accepted"
            ),
        )
    )
