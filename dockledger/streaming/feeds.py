"""Streaming file sources for landing folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from dockledger.schemas import get_schema_ddl


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files in ``folder`` using the schema of a bronze or silver ``table``."""
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(get_schema_ddl(table))
        .parquet(folder)
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader that picks up every new file, regardless of its age."""
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
