"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from dockledger.sources.files import TemporaryFolder, write_parquet

_scoped_scratch_folder: ContextVar[str | None] = ContextVar(
    "short-lived scratch folder", default=None
)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the folder set in ``spark.checkpoint.dir``. Only a local session may omit it."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="dockledger-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that lasts until the application exits."""
    return str(TemporaryFolder(spark, get_checkpoint_folder(spark)))


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the output of `materialize` when the block ends, instead of when Spark exits."""
    with closing(TemporaryFolder(spark, get_checkpoint_folder(spark))) as folder:
        token = _scoped_scratch_folder.set(str(folder))
        try:
            yield
        finally:
            _scoped_scratch_folder.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch Parquet and read it back, so reusing it does not recompute it.

    This also gives Spark accurate size statistics, so it broadcasts the result only if it is small.
    """
    path = f"{_scoped_scratch_folder.get() or create_scratch_folder(df.sparkSession)}/{uuid4().hex}"
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, preserving its partitioning and sort order."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()
