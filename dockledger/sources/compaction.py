"""Compact a table's small files into fewer, larger files."""

import math
from collections.abc import Sequence

from pyspark.sql.functions import xxhash64

from dockledger.sources.lake import Lake

TARGET_FILE_BYTES = 256 * 2**20


def file_sizes(lake: Lake, name: str) -> list[int]:
    """Return the size in bytes of each of a table's data files."""
    files = lake.spark.read.load(
        lake.folders(name), "binaryFile", recursiveFileLookup=True
    )
    return files.select("length").toArrow()["length"].to_pylist()


def compact_table(
    lake: Lake,
    name: str,
    target_bytes: int = TARGET_FILE_BYTES,
    sort_by: Sequence[str] = (),
) -> None:
    """Rewrite a table into files of about ``target_bytes``, without increasing the file count.

    Appends and upserts are merged in. With ``sort_by``, files are range-partitioned on those
    columns to enable data skipping. Readers continue to use the old files until the commit.
    """
    sizes = file_sizes(lake, name)
    num_partitions = max(1, min(len(sizes), math.ceil(sum(sizes) / target_bytes)))
    if num_partitions == len(sizes) and len(lake.folders(name)) == 1:
        return
    df = lake[name]
    if sort_by:
        # Salt with a row hash so that a heavily skewed value can span several files.
        df = df.repartitionByRange(num_partitions, *sort_by, xxhash64(*df.columns))
        df = df.sortWithinPartitions(*sort_by)
    else:
        df = df.repartition(num_partitions)
    lake.replace(name, df)
    lake.commit()
