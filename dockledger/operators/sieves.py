"""Prefilter a large table by join key at scan time, using a single-hash Bloom filter.

Each key sets one bit in a bitmap of bounded size. A row whose bit is unset cannot match and is
dropped before the shuffle. The remaining rows still go through the exact join, so false positives
add work but never change the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    get,
    getbit,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from dockledger.operators.hot_keys import should_check_skew
from dockledger.operators.sizes import source_bytes

# The bitmap has one 64-bit word per BYTES_PER_WORD bytes of source files, capped at 8 MB.
BYTES_PER_WORD = 256
MAX_WORDS = 2**20


def should_prefilter(rows: DataFrame, keys_df: DataFrame) -> bool:
    """Return whether ``rows`` is large and shuffling it costs more than rereading ``keys_df``."""
    return should_check_skew(rows) and source_bytes(keys_df) < source_bytes(rows)


def prefilter_rows(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the ``rows`` whose keys occur in ``keys_df``, without shuffling them."""
    if not should_prefilter(rows, keys_df):
        return rows
    return rows.filter(
        might_contain(rows, keys, keys_df.select(key_hash(keys_df, keys)))
    )


def might_contain(rows: DataFrame, keys: Sequence[str], hashes: DataFrame) -> Column:
    """Test whether a row's `key_hash` may be in the single-column ``hashes``; never null."""
    num_words = min(source_bytes(rows) // BYTES_PER_WORD + 1, MAX_WORDS)

    def locate_bit(hash_value: Column) -> tuple[Column, Column]:
        word_index = pmod(shiftright(hash_value, 6), lit(num_words)).cast("int")
        return word_index.alias("word"), hash_value.bitwiseAND(63).cast("int").alias(
            "bit"
        )

    bitmap = (
        hashes.toDF("hash")
        .select(*locate_bit(col("hash")))
        .selectExpr("word", "shiftleft(1L, bit) AS bits")
        .union(rows.sparkSession.range(0, num_words, 1, 1).selectExpr("int(id)", "0L"))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .selectExpr("sort_array(collect_list(struct(word, bits))).bits")
    )
    word_index, bit_index = locate_bit(key_hash(rows, keys))
    return getbit(get(bitmap.scalar(), word_index), bit_index).eqNullSafe(1)


def key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Return a hash of ``keys``, including nulls, that is independent of integer width."""
    integer_keys = {
        key for key in keys if isinstance(rows.schema[key].dataType, IntegralType)
    }
    key_cols = (
        col(key).cast("bigint") if key in integer_keys else col(key) for key in keys
    )
    return xxhash64(*key_cols).alias("hash")
