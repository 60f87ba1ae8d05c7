"""The landing zone, which holds one file per captured response.

Jobs read it as rows of ``file_path`` (relative to the landing root), ``landed_at`` and ``body``, whether the
source is a directory or the ``landing_files`` table, which compacts many small files.

Spark's file sources skip empty files and names that start with a dot or an underscore. Here those are failed or
misnamed captures that must be accounted for. A landing directory is therefore listed once, on the executors, and
file bodies are read only for the rows that remain after a job's filters.
"""

import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import arrow_udf, col, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aftercast.functions.paths import is_in_folder
from aftercast.schemas import BOOLEAN, STRING, TIMESTAMP, struct_of
from aftercast.session import get_input_bytes, create_local_df
from aftercast.sources.filesystem import HadoopPath
from aftercast.sources.inputs import read_table, stream_table
from aftercast.sources.scratch import materialise

# Append to a directory pattern to list it recursively.
RECURSIVE_GLOB_SUFFIX = "/**"

LANDED_DAY_COLUMN = "landed_day"

# A response is at most about 70 KB, so each load task parses and holds at most about 140 MB of JSON.
FILES_PER_TASK = 2000

# Spark assigns each scan task at least this many bytes of Parquet, regardless of the uncompressed size.
_SMALLEST_SPLIT_BYTES = 4 * 2**20

_LISTING_SCHEMA = struct_of(file_path=STRING, landed_at=TIMESTAMP)
_TEMP_FILE_PREFIX = ".aftercast-draft-"
_BODY_BATCH_SIZE = 64


@dataclass(frozen=True)
class Feed:
    """The landing directory, parser and table layout for one type of response.

    ``parse`` adds each file's parsed ``rows`` and, if the file is invalid, its ``reason`` and ``faults``.
    The table is partitioned by a column of the parsed rows or, by default, by the file's UTC landing date, which a
    bad payload cannot affect.
    """

    provider: str
    folder: str
    parse: Callable[[DataFrame], DataFrame]
    schema: StructType
    partition: str = LANDED_DAY_COLUMN
    cluster_by: Sequence[str] = ()

    def is_pending(self) -> Column:
        """Return whether a file is directly in the feed's directory, rather than in done/, invalid/ or elsewhere."""
        return is_in_folder(col("file_path"), self.folder)

    def pending(self, files: DataFrame) -> DataFrame:
        """Filter to the feed's pending files and add the ``provider`` column."""
        return files.where(self.is_pending()).withColumn("provider", lit(self.provider))

    def read(self, files: DataFrame) -> DataFrame:
        """Parse the feed's pending files into table rows without writing anything."""
        return self.parse(self.pending(files)).select("file_path", inline("rows"))


def _to_arrow_uri(spark: SparkSession, folder: str) -> str:
    return re.sub("^s3a:", "s3:", HadoopPath(spark, folder).qualified()).removeprefix(
        "file:"
    )


def _find_matching_folders(
    spark: SparkSession, root: str, patterns: Sequence[str]
) -> Iterator[tuple[str, bool]]:
    """Yield each matching directory, relative to ``root``, and whether to list it recursively."""
    prefix = HadoopPath(spark, root).qualified().rstrip("/") + "/"
    for pattern in dict.fromkeys(patterns):
        for match in HadoopPath(
            spark, prefix + pattern.removesuffix(RECURSIVE_GLOB_SUFFIX)
        ).matches():
            if not HadoopPath(spark, match).is_file():
                yield match[len(prefix) :], pattern.endswith(RECURSIVE_GLOB_SUFFIX)


def _list_files(spark: SparkSession, root: str, patterns: Sequence[str]) -> DataFrame:
    uri = _to_arrow_uri(spark, root)
    schema = to_arrow_schema(_LISTING_SCHEMA)
    temp_prefix = _TEMP_FILE_PREFIX

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = arrow_fs.FileSystem.from_uri(uri)
        for folder_row in (row for batch in batches for row in batch.to_pylist()):
            selector = arrow_fs.FileSelector(
                f"{base_path}/{folder_row['folder']}", recursive=folder_row["recursive"]
            )
            rows = [
                {
                    "file_path": entry.path[len(base_path) :].lstrip("/"),
                    "landed_at": entry.mtime,
                }
                for entry in fs.get_file_info(selector)
                if entry.is_file and not entry.base_name.startswith(temp_prefix)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    folders = create_local_df(
        spark,
        _find_matching_folders(spark, root, patterns),
        struct_of(folder=STRING, recursive=BOOLEAN),
    )
    return folders.mapInArrow(list_folders, _LISTING_SCHEMA)


def compute_num_parse_tasks(spark: SparkSession, num_files: int) -> int:
    """Return a task count that balances work across cores, with at most about ``FILES_PER_TASK`` files per task."""
    num_cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        min(num_files, num_cores * math.ceil(num_files / (num_cores * FILES_PER_TASK))),
    )


def with_bodies(
    listing_df: DataFrame, landing_dir: str | None, num_tasks: int | None = None
) -> DataFrame:
    """Add the ``body`` of each listed file in ``landing_dir``; rows from ``landing_files`` already have one.

    If ``num_tasks`` is given, the files are repartitioned evenly across that many tasks, for either source.
    """
    if landing_dir is None:
        return (
            listing_df.repartition(num_tasks, "file_path") if num_tasks else listing_df
        )
    spark = listing_df.sparkSession
    uri = _to_arrow_uri(spark, landing_dir)
    batch_size = _BODY_BATCH_SIZE

    def read_files(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fs, base_path = arrow_fs.FileSystem.from_uri(uri)

        def read_file(path: str) -> bytes:
            with fs.open_input_stream(
                f"{base_path}/{path}", compression=None
            ) as source:
                return source.readall()

        for paths in batches:
            for start in range(0, len(paths), batch_size):
                yield pa.array(
                    map(read_file, paths[start : start + batch_size].to_pylist()),
                    pa.binary(),
                )

    # Paths are much smaller than the files they refer to, so set the partition count rather than leaving it to AQE.
    num_tasks = num_tasks or max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    body = arrow_udf(read_files, "binary")("file_path").cast("string")
    return listing_df.repartition(num_tasks, "file_path").withColumn("body", body)


def _repartition_if_small(files: DataFrame, data_dir: str) -> DataFrame:
    """Repartition the ``landing_files`` rows if the table is so small on disk that its scan would leave most cores idle.

    JSON compresses about 20x in Parquet, so even a small file can be expensive to parse. A large table is not shuffled.
    """
    spark = files.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = get_input_bytes(read_table(spark, data_dir, "landing_files"))
    return (
        files.repartition(num_cores, "file_path")
        if 2 * size_bytes <= num_cores * _SMALLEST_SPLIT_BYTES
        else files
    )


def list_landed(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None,
    *feeds: Feed,
    folders: Sequence[str] = (),
) -> DataFrame:
    """List the landed files without opening them, from ``landing_dir`` if given, otherwise from ``landing_files``.

    In ``landing_dir``, only the directories of ``feeds`` and any extra ``folders`` are listed, or all if neither is given.
    """
    if landing_dir is None:
        return read_table(spark, data_dir, "landing_files")
    if not HadoopPath(spark, landing_dir).matches():
        raise FileNotFoundError(f"there is no landing folder {landing_dir}")
    patterns = [*(feed.folder for feed in feeds), *folders] or [RECURSIVE_GLOB_SUFFIX]
    return materialise(_list_files(spark, landing_dir, patterns))


def read_landed(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None,
    *feeds: Feed,
    folders: Sequence[str] = (),
) -> DataFrame:
    """Read the files returned by ``list_landed``, including their bodies."""
    listing_df = list_landed(spark, data_dir, landing_dir, *feeds, folders=folders)
    return (
        _repartition_if_small(listing_df, data_dir)
        if landing_dir is None
        else with_bodies(listing_df, landing_dir)
    )


def stream_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``landing_files`` table as a stream."""
    return stream_table(spark, data_dir, "landing_files")


def land_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``body`` to ``folder`` under its ``file_name``, from the executors.

    Each write is atomic and files that already have the same content are skipped, so tasks are safe to retry.
    """
    HadoopPath(files.sparkSession, folder).make_folder()
    uri = _to_arrow_uri(files.sparkSession, folder)
    temp_prefix = _TEMP_FILE_PREFIX

    def write_partition(rows: Iterable[Row]) -> None:
        fs, base_path = arrow_fs.FileSystem.from_uri(uri)
        for file_name, body in rows:
            # URL-encode the name so that a slash in the data cannot cause path traversal.
            target_path = f"{base_path}/{quote(file_name, safe='')}"
            if fs.get_file_info(target_path).is_file:
                with fs.open_input_stream(target_path, compression=None) as source:
                    if source.readall() == body:
                        continue
            temp_path = f"{base_path}/{temp_prefix}{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path, compression=None) as sink:
                sink.write(body)
            fs.move(temp_path, target_path)

    files.select("file_name", col("body").cast("binary")).foreachPartition(
        write_partition
    )
