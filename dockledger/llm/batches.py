"""Apply NumPy and Arrow functions to a DataFrame in batches of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays use tens of times the size of a text batch, outside the JVM heap.
BATCH_BYTES = 2 * 2**20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Map each partition's batches to any number of column lists matching ``schema``."""
    _limit_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(run, spark_schema)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Sequence], schema: str
) -> DataFrame:
    """Map each batch to one list of columns matching ``schema``."""
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_column_batches(
    df: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    input_col: Column | str,
    return_type: str,
    *,
    apart: bool = False,
) -> Column:
    """Return a column for ``df`` that applies ``func`` to ``input_col`` as a scalar Arrow UDF.

    Adjacent UDFs share one Python worker. If one consumes the other's output, Spark evaluates the
    first twice, unless ``apart`` is set to mark it as nondeterministic.
    """
    _limit_batch_size(df.sparkSession)

    def run(values: pa.Array) -> pa.Array:
        return func(values)

    udf = arrow_udf(run, return_type)
    return (udf.asNondeterministic() if apart else udf)(input_col)


def _limit_batch_size(spark: SparkSession) -> None:
    """Lower the Arrow batch size unless the user has set it. Spark's default suits short rows."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
