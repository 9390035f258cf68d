"""Helpers for assigning row ids, attaching result columns, and selecting folds and samples."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    desc,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    transform,
    xxhash64,
)

from dockledger.sources.scratch import materialize


def wrap_with_row_id(rows: DataFrame, **derived: Column) -> DataFrame:
    """Wrap each row in the struct ``given``, adding a unique ``row`` id and ``derived`` columns.

    Input ids may be null or duplicated, so results are joined back on this surrogate key. It is
    materialized to stay stable across task retries. The struct prevents column name collisions.
    """
    columns = (column.alias(name) for name, column in derived.items())
    wrapped = rows.select(struct("*").alias("given"), *columns)
    return materialize(wrapped.withColumn("row", monotonically_increasing_id()))


def unwrap_rows(rows: DataFrame, **results: Column) -> DataFrame:
    """Restore the columns wrapped by `wrap_with_row_id`; ``results`` extend or replace them."""
    columns = {
        name.lower(): col("given")[name].alias(name)
        for name in _original_column_names(rows)
    }
    return rows.select(
        *(columns | {name: c.alias(name) for name, c in results.items()}).values()
    )


def _original_column_names(rows: DataFrame) -> list[str]:
    return rows.schema["given"].dataType.names


def content_hash() -> Column:
    """Hash all columns for use as a deterministic tiebreaker."""
    return xxhash64(struct("*").cast("string"))


def in_fold(key: str, n_folds: int, fold: int) -> Column:
    """Check whether ``key``, cast to string, hashes to ``fold`` by CRC-32. False for null keys."""
    return (crc32(col(key).cast("string")) % n_folds).eqNullSafe(fold)


def sample_by_hash(rows: DataFrame, max_rows: int, hash_col: Column) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` rows, ordered by ``hash_col``."""
    sampled = rows.filter(pmod(hash_col, lit(max(rows.count(), 1))) < max_rows)
    return sampled.orderBy(hash_col).limit(max_rows)


def top_k_by_count(counts: DataFrame, key: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``n``, breaking ties by ``key``.

    A plain top-k sends ``k`` rows from every partition to a single task. A log2 histogram of the
    counts gives a lower bound that filters out nearly all of those rows before the shuffle.
    """
    min_count, n_candidates = 0, 0
    for bit_length, n_rows in sorted(
        counts.groupBy(length(F.bin("n"))).count().collect(), reverse=True
    ):
        if n_candidates < k:
            min_count = 2 ** (bit_length - 1)
            n_candidates = n_candidates + n_rows
    return counts.filter(col("n") >= min_count).orderBy(desc("n"), key).limit(k)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used per array element."""
    return transform(array(value), func)[0]
