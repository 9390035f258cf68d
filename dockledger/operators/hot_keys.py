"""Finding the keys that are too frequent for one task, by counting rows per hash bucket.

A *lot* is a share of the rows small enough that several fit in a shuffle partition, so that lots
even out. A bucket is hot if it fills more than one. There are many more buckets than lots, so few
ordinary keys share a bucket with a hot one, yet few enough that the counts cost next to nothing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from dockledger.operators.sizes import shuffle_partitions, source_bytes

SALTS_PER_PARTITION = 8
MAX_SALTS = 4096
BUCKETS_PER_SALT = 32

# With fewer bytes of source files, one task is done with a hot key sooner than it can be found.
MIN_COUNTED_BYTES = 8 * 2**20


def should_check_skew(rows: DataFrame) -> bool:
    """Whether ``rows`` is large enough for a hot key to matter."""
    return source_bytes(rows) >= MIN_COUNTED_BYTES


def hash_bucket(rows: DataFrame, key: Sequence[Column | str]) -> Column:
    """The bucket of a row's ``key``, which is the same in all tables of the session of ``rows``."""
    return pmod(xxhash64(*key), lit(BUCKETS_PER_SALT * total_salt_count(rows)))


def find_hot_buckets(rows: DataFrame, key: Sequence[Column | str]) -> DataFrame:
    """One row with one map, from each hot bucket to the number of lots that it fills."""
    return (
        rows.groupBy(hash_bucket(rows, key).alias("bucket"))
        .count()
        .selectExpr(
            "map_from_entries(collect_list(struct(bucket, count))) AS counts",
            f"sum(count) / {total_salt_count(rows)} AS lot_size",
        )
        .selectExpr(
            "map_filter(counts, (_, count) -> count > lot_size) AS counts", "lot_size"
        )
        .selectExpr(
            "transform_values(counts, (_, count) -> ceil(count / lot_size)) AS lots"
        )
    )


def total_salt_count(rows: DataFrame) -> int:
    """The number of lots that all of ``rows`` would fill."""
    return min(SALTS_PER_PARTITION * shuffle_partitions(rows), MAX_SALTS)
