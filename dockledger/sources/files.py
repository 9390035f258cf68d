"""File listing and small text file I/O on any Hadoop-compatible file system."""

from contextlib import closing
from typing import Literal
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, substring_index, url_decode, when


class Location:
    """A file or folder on HDFS, object storage or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        path = self._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isDirectory()

    def matches(self) -> list[str]:
        """Expand this path as a glob and return the matching files and folders."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path) or ()
        ]

    def read_text(self) -> str:
        """Read the full contents of a small UTF-8 file."""
        if not self.exists():
            raise FileNotFoundError(str(self))
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def read_head(self, size: int) -> bytes:
        """Read the first ``size`` bytes of the file."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readNBytes(size))

    def create_folder(self) -> None:
        """Create this folder and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Move this file or folder to ``target``, which must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def create_text(self, text: str) -> None:
        """Atomically create this file containing ``text``. It must not already exist."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode("utf-8"))
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(str(self))


class TemporaryFolder(Location):
    """A new, uniquely named folder under ``parent``, deleted on close or when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/dockledger-{uuid4().hex}")
        self.create_folder()
        self._system.deleteOnExit(self._path)

    def close(self) -> None:
        """Recursively delete the temporary folder."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


def write_parquet(df: DataFrame, folder: str) -> None:
    """Write Parquet to a new folder. Zstandard compresses IDs and dates much better than Snappy."""
    df.write.option("compression", "zstd").parquet(folder)


def input_file(metadata_field: Literal["file_name", "file_path"]) -> Column:
    """Return the name or path of each row's source file."""
    return url_decode_path(col("_metadata")[metadata_field])


def url_decode_path(path: Column) -> Column:
    """Decode a URL-encoded path reported by Spark."""
    decoded = url_decode(replace(path, lit("+"), lit("%2B")))
    return when(path.contains("%"), decoded).otherwise(path)


def file_name(path: Column | str) -> Column:
    """Extract the file name from a path."""
    return substring_index(path, "/", -1)
