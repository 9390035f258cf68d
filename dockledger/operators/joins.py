"""Equi-joins that handle key skew.

- `skew_join` joins to a dimension or a small change set, and lets Spark split skewed partitions.
- `large_join` does the same when both sides grow with the data.
- `salted_join` also salts hot keys explicitly, for joins that are known to be skewed.
"""

import zlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from dockledger.operators.fusion import break_codegen_fusion
from dockledger.operators.hot_keys import (
    hash_bucket,
    find_hot_buckets,
    should_check_skew,
)
from dockledger.operators.sieves import prefilter_rows


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on ``keys``; ``how`` is inner, left, left_semi or left_anti.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A plain join adjacent to an
    aggregate on the same keys meets neither condition, so one task gets the entire hot key. Also
    joining on a hash of the keys forces dedicated shuffles, so the split always applies.

    No join hint is set: Spark broadcasts a side only if it is small enough. In non-inner joins only
    ``left`` can be split, so ``right`` should have few rows per key.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"Unsupported join type: {how}")
    key_types = _hash_input_types(left, keys)
    if key_types != _hash_input_types(right, keys):
        raise TypeError(f"The two sides hold {list(keys)} in different types")
    right_keys = [f"_other_{key}" for key in keys]
    eq_op = "<=>" if nulls_match else "="
    seed = zlib.crc32(
        repr((how, left.columns, right.columns)).encode()
    )  # differs between joins
    conditions = [
        f"{_hash_sql(seed, keys, key_types)} = {_hash_sql(seed, right_keys, key_types)}"
    ]
    conditions += [
        f"`{key}` {eq_op} `{right_key}`" for key, right_key in zip(keys, right_keys)
    ]
    renamed = right.withColumnsRenamed(dict(zip(keys, right_keys)))
    return left.join(renamed, expr(" AND ".join(conditions)), how).drop(*right_keys)


def large_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Apply `skew_join` to two sides that grow with the data, such as order lines and their totals.

    Spark chooses the join strategy from runtime sizes. A codegen boundary separates the join from
    downstream operators.
    """
    return break_codegen_fusion(
        skew_join(left, right, keys, how, nulls_match=nulls_match)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[Column | str],
    census: DataFrame | None = None,
) -> DataFrame:
    """Apply `large_join`, salting the hot keys of ``left`` to distribute them across tasks.

    Spark splits partitions by compressed size, which underestimates hot keys, so this counts rows
    instead. Rows of a hot key are salted by their ``spread_by`` values, and matching ``right`` rows
    are replicated for each salt. The counts affect only performance, so if ``left`` is expensive to
    compute they can come from ``census``, a cheaper table with a similar key distribution.
    """
    census = left if census is None else census
    if not should_check_skew(census):
        return large_join(left, right, keys, how)
    key = [
        col(name).cast(dtype)
        for name, dtype in zip(keys, _hash_input_types(left, keys))
    ]
    num_salts = coalesce(
        find_hot_buckets(census, key).scalar()[hash_bucket(census, key)], lit(1)
    )
    salted_left = left.withColumn("_lot", pmod(xxhash64(*spread_by), num_salts))
    replicated_right = right.withColumn(
        "_lot", explode(sequence(lit(0), num_salts - 1))
    )
    return large_join(salted_left, replicated_right, [*keys, "_lot"], how).drop("_lot")


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows of ``df`` whose keys occur in ``keys_df``.

    Use this to reduce a large table to the rows affected by a small change set. The table is
    scanned, but few non-matching rows are shuffled, even if there are too many keys to broadcast.
    """
    distinct_keys = keys_df.select(*keys).distinct()
    return skew_join(
        prefilter_rows(df, keys_df, keys),
        distinct_keys,
        keys,
        "left_semi",
        nulls_match=nulls_match,
    )


def lookup_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply `filter_by_keys` to a stored table, pruning the scan to the first key's range."""
    return filter_by_keys(_filter_to_key_range(df, keys_df, keys[0]), keys_df, keys)


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the `lookup_by_keys` rows without joining, for use ahead of a join."""
    return prefilter_rows(_filter_to_key_range(df, keys_df, keys[0]), keys_df, keys)


def _filter_to_key_range(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    min_key, max_key = map(lit, keys_df.agg(F.min(key), F.max(key)).first())
    return df.filter(col(key).between(min_key, max_key))


def _hash_input_types(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the key types, widening integers to bigint so that equal values hash equally."""
    types = [df.schema[key].dataType for key in keys]
    return [
        "bigint" if isinstance(dtype, IntegralType) else dtype.simpleString()
        for dtype in types
    ]


def _hash_sql(seed: int, columns: Sequence[str], types: Sequence[str]) -> str:
    casts = ", ".join(
        f"CAST(`{column}` AS {dtype})" for column, dtype in zip(columns, types)
    )
    return f"xxhash64({seed}, {casts})"
