"""Readers for the input tables, each stored in the data directory as a ``<name>.parquet`` file or directory."""

from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from aftercast.schemas import INPUT_SCHEMAS
from aftercast.session import create_empty_df
from aftercast.sources.filesystem import HadoopPath

BATCH_BYTES = 64 * 2**30

# By default, a file stream ignores a new file whose modification time is over a week older than the latest file's.
UNLIMITED_FILE_AGE = "36500d"


def _path(data_dir: str, name: str) -> str:
    if not data_dir:
        raise ValueError(f"this job reads the table {name}, so it needs a data folder")
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the paths of an input table's Parquet files."""
    return [unquote(uri) for uri in read_table(spark, data_dir, name).inputFiles()]


def read_table_files(
    spark: SparkSession, data_dir: str, name: str, paths: Collection[str]
) -> DataFrame:
    """Read only the given files of an input table."""
    schema = INPUT_SCHEMAS[name]
    return (
        spark.read.schema(schema).option("basePath", data_dir).parquet(*paths)
        if paths
        else create_empty_df(spark, schema)
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream, processing any backlog in micro-batches of ``BATCH_BYTES``."""
    path = _path(data_dir, name)
    if HadoopPath(spark, path).is_file():
        # A file stream accepts a directory or a glob pattern, but not a plain file path.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    return reader.options(
        maxBytesPerTrigger=BATCH_BYTES, maxFileAge=UNLIMITED_FILE_AGE
    ).parquet(path)
