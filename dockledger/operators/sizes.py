"""Size information from the query plan and session config, available without running a job."""

from pyspark.sql import DataFrame


def source_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the files or other sources that ``df`` reads."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the session of ``df``."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
