"""Prevent whole-stage codegen from fusing two expensive operators."""

from pyspark.sql import DataFrame

_MAX_PARTITIONS = 2**30


def break_codegen_fusion(df: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary, leaving rows and partitions unchanged.

    Spark compiles adjacent operators into one Java method. A method that both parses text and loops
    over join matches is too complex for the JIT compiler and can take three times as long as the
    separate steps. A no-op coalesce ends the method without a shuffle and allows filter pushdown.
    """
    return df.coalesce(_MAX_PARTITIONS)
