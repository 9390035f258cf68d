"""Detect missing files, empty files and missing columns using Spark's file listing."""

import json

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace
from pyspark.sql.types import StructType

from dockledger.sources.files import url_decode_path

_MAX_REPORTED_FILES = 20


def scan_input_files(
    spark: SparkSession, path: str, file_format: str, **options: object
) -> DataFrame:
    """Load a file, folder or glob, raising ``FileNotFoundError`` if no files match."""
    try:
        df = spark.read.load(path, file_format, **options)
        if _count_input_files(df):
            return df
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    raise FileNotFoundError(f"No landing file at {path}")


def require_non_empty_files(df: DataFrame, num_files_read: int) -> None:
    """Raise on empty input files. Spark silently skips them, but they mean a transfer failed."""
    if num_files_read < _count_input_files(df):
        empty_files = sorted(
            row.file for row in find_empty_files(df).take(_MAX_REPORTED_FILES)
        )
        raise ValueError(f"Empty landing files: {empty_files}")


def find_empty_files(df: DataFrame) -> DataFrame:
    """Return the paths of the input files of ``df`` that yield no rows, in a ``file`` column."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    # Keep the paths in the JVM. Fetching them into Python would take one Py4J call per file.
    listed_files = spark._jsparkSession.createDataset(
        jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles()),
        jvm.org.apache.spark.sql.Encoders.STRING(),
    )
    non_empty_files = df.select(
        _normalize_file_uri(col("_metadata.file_path"))
    ).distinct()
    return (
        DataFrame(listed_files.toDF(), spark)
        .select(_normalize_file_uri(col("value")))
        .subtract(non_empty_files)
    )


def read_footer_schema(df: DataFrame) -> StructType:
    """Read the schema from the first input file's Parquet footer, avoiding an inference job."""
    spark = df.sparkSession
    files = df._jdf.inputFiles()
    if not len(files):
        return df.schema
    apache = spark._jvm.org.apache
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = apache.hadoop.fs.Path(spark._jvm.java.net.URI(files[0]))
    footer = apache.parquet.hadoop.ParquetFileReader.readFooter(
        hadoop_conf, path
    ).getFileMetaData()
    converter = (
        apache.spark.sql.execution.datasources.parquet.ParquetToSparkSchemaConverter
    )
    schema = converter(spark._jsparkSession.sessionState().conf()).convert(
        footer.getSchema()
    )
    return StructType.fromJson(json.loads(schema.json()))


def _count_input_files(df: DataFrame) -> int:
    return len(df._jdf.inputFiles())


def _normalize_file_uri(uri: Column) -> Column:
    return url_decode_path(replace(uri, lit(":///"), lit(":/"))).alias("file")
