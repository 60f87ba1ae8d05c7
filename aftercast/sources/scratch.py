"""Scratch storage in the cluster's shared checkpoint directory, where results survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from aftercast.session import is_local
from aftercast.sources.filesystem import HadoopPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty directory that is deleted on application exit, and return its path."""
    folder = f"{_get_scratch_root(spark)}/aftercast-{uuid.uuid4().hex}"
    HadoopPath(spark, folder).make_temporary_folder()
    return folder


def resolve_warehouse_folder(spark: SparkSession, warehouse: str | None) -> str:
    """Return the directory for a job's tables: ``warehouse`` to persist them across runs, or a new scratch directory."""
    return warehouse.rstrip("/") if warehouse else create_scratch_folder(spark)


def resolve_table_path(
    spark: SparkSession, warehouse: str | None, table_name: str
) -> str:
    """Return the path of a table in ``warehouse``, or in a new scratch directory if no warehouse is given."""
    return f"{resolve_warehouse_folder(spark, warehouse)}/{table_name}"


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, to truncate lineage and give later joins accurate size statistics."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
