"""Exact profiling of raw tables, and schema drift detection between declared and stored columns."""

from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from dockledger.functions.text import conform_code
from dockledger.operators.sizes import shuffle_partitions, source_bytes
from dockledger.operators.stacking import (
    create_literal_df,
    union_by_name,
    union_with_labels,
)
from dockledger.schemas import INGESTED_AT, SOURCE_FILE, leaf_columns

# Each task counts values in chunks of about this size, regardless of its total input size.
LOT_BYTES = 32 * 2**20

# Compressed source bytes per task when aggregating the partial counts.
BYTES_PER_TASK = 4 * 2**20
MAX_TASKS = 100_000


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows, distinct rows and null values, excluding lineage columns."""

    def profile_table(rows: DataFrame) -> DataFrame:
        data_cols = rows.drop(INGESTED_AT, SOURCE_FILE).columns
        null_count_sql = " + ".join(f"int(`{name}` IS NULL)" for name in data_cols)
        return (
            rows.groupBy(*data_cols)
            .agg(count("*").alias("_copies"))
            .selectExpr(
                "coalesce(sum(_copies), 0) AS row_count",
                "count(*) AS distinct_rows",
                f"coalesce(sum(_copies * ({null_count_sql})), 0) AS null_values",
            )
        )

    return union_with_labels(
        {name: profile_table(df) for name, df in tables.items()}, "table_name"
    )


def profile_columns(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column for nulls, padding, and distinct raw and conformed values.

    Each table is scanned once. Counts are aggregated by raw value and then by conformed value, so
    exact distinct counts never shuffle a whole column to one task. The number of partitions scales
    with the input size to keep tasks small.
    """
    group_cols = ["source_table", "column_name"]
    leaf_cols = {name: leaf_columns(df.schema) for name, df in tables.items()}
    partial_counts = union_with_labels(
        {name: _value_counts(df, leaf_cols[name]) for name, df in tables.items()},
        "source_table",
    )
    conformed_stats = (
        partial_counts.repartition(
            _estimate_task_count(partial_counts), "column_name", conform_code("value")
        )
        .withColumn("conformed", conform_code("value"))
        .groupBy(*group_cols, "conformed", "value")
        .agg(F.sum("cells").alias("cells"))
        .groupBy(*group_cols, "conformed")
        .agg(
            expr("sum(cells) AS cells"),
            expr("sum(if(value <> trim(value), cells, 0)) AS padded"),
            expr("count(value) AS spellings"),
            expr("max(length(value)) AS longest"),
        )
    )
    # Zero-count rows keep the columns of empty tables in the result without affecting totals.
    zero_counts = create_literal_df(
        spark,
        ((name, col_name, 0, 0, 0) for name in tables for col_name in leaf_cols[name]),
        "source_table string, column_name string, cells long, padded long, spellings long",
    )
    return (
        union_by_name([conformed_stats, zero_counts])
        .groupBy(*group_cols)
        .agg(
            expr("sum(cells) AS row_count"),
            expr("sum(if(conformed IS NULL, cells, 0)) AS null_count"),
            expr("sum(padded) AS padded_count"),
            expr("sum(spellings) AS distinct_raw"),
            expr("count(conformed) AS distinct_conformed"),
            expr("max(longest) AS max_length"),
        )
    )


def detect_schema_drift(
    spark: SparkSession,
    declared: Mapping[str, Iterable[str]],
    stored: Mapping[str, DataFrame],
) -> DataFrame:
    """Compare the column names that a reporting model declares with those of the stored tables.

    A column's ``status`` is ``ok``, ``missing`` (only declared) or ``undeclared`` (only stored).
    """
    findings = []
    for table in sorted({*declared, *stored}):
        expected = set(declared.get(table, ()))
        actual = set(stored[table].columns if table in stored else ())
        for name in sorted(expected | actual):
            status = (
                "missing"
                if name not in actual
                else "ok" if name in expected else "undeclared"
            )
            findings.append((table, name, status, expected == actual))
    schema = (
        "table_name string, column_name string, status string, table_matches boolean"
    )
    return create_literal_df(spark, findings, schema)


def _value_counts(rows: DataFrame, leaf_cols: list[str]) -> DataFrame:
    """Return partial counts (``cells``) by ``column_name`` and ``value`` for each input chunk."""
    chunk_bytes = LOT_BYTES

    def count_chunk_values(chunk: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for col_name, array in zip(leaf_cols, pa.Table.from_batches(chunk).columns):
            values, counts = array.value_counts().flatten()
            names = pa.repeat(pa.scalar(col_name, values.type), len(values))
            yield pa.record_batch(
                {"column_name": names, "value": values, "cells": counts}
            )

    def count_partition_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, buffered_bytes = [], 0
        for batch in batches:
            chunk.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= chunk_bytes:
                yield from count_chunk_values(chunk)
                chunk, buffered_bytes = [], 0
        if chunk:
            yield from count_chunk_values(chunk)

    columns = (
        col(name).cast("string").alias(f"_{i}") for i, name in enumerate(leaf_cols)
    )
    return rows.select(*columns).mapInArrow(
        count_partition_values, "column_name string, value string, cells long"
    )


def _estimate_task_count(rows: DataFrame) -> int:
    """Estimate the task count from the source size, with the shuffle partition count as a minimum.

    Spark reports an unknown source size as ``Long.MaxValue``, in which case the minimum is used.
    """
    size_bytes = source_bytes(rows)
    num_tasks = (
        min(size_bytes // BYTES_PER_TASK, MAX_TASKS) if size_bytes < 2**63 - 1 else 0
    )
    return max(num_tasks, shuffle_partitions(rows))
