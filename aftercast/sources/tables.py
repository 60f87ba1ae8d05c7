"""Parquet tables with atomic, idempotent appends and merges, so that jobs are safe to rerun.

A table is an ordinary partitioned Parquet directory whose last partition column is the write ID. A write
is committed once its marker file exists::

    <table>/<partition>=<value>/write=00000007-3fa1c9d2/part-*.parquet
    <table>/_finished/00000007-3fa1c9d2.<batch>

Spark's own partition overwrite deletes the old files before moving the new ones in, so a job that fails
in between loses data. Here nothing is overwritten or deleted: a failed job leaves the table unchanged,
readers never see a partial write, and a replayed batch is detected by its ID. A table supports only
one writer at a time.
"""

import logging
import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import ArrayType, StructType

from aftercast.operators.repeats import find_new_rows
from aftercast.schemas import STRING, fields_of, struct_of
from aftercast.session import create_empty_df
from aftercast.sources.filesystem import HadoopPath

_log = logging.getLogger(__name__)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Readers decode thousands of rows of a row group at once, which could take gigabytes for rows with large arrays.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 8 * 2**20}


def generate_batch_id() -> str:
    """Generate a unique batch ID."""
    return uuid.uuid4().hex


def _list_committed_writes(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each committed write ID to its batch ID, oldest first."""
    markers = HadoopPath(spark, f"{path}/_finished/*").matches()
    return dict(marker.rsplit("/", 1)[1].split(".") for marker in markers)


def get_next_run_id(spark: SparkSession, *final_table_paths: str) -> str:
    """Return the batch ID for a job that writes these tables last; it is stable until all of them have committed it."""
    return f"run{1 + min(len(_list_committed_writes(spark, path)) for path in final_table_paths):08d}"


def get_pending_runs(
    source_runs: Sequence[str], processed_runs: Sequence[str]
) -> list[str]:
    """Return the source table's runs that are newer than the latest run processed by a downstream table."""
    last_processed = max(processed_runs, default="")
    return [run for run in source_runs if run > last_processed]


def _parse_write_id(folder: str) -> str:
    return folder.rsplit("=", 1)[1]


def _parse_partition_value(folder: str) -> str:
    return folder.split("/")[-2].split("=")[-1]


@dataclass(frozen=True)
class _BaseTable:
    """Location and layout of a table.

    ``partition`` is a date or numeric partition column, and ``parent`` is a coarser partition column one
    directory level above it. With ``gather``, rows are rebalanced by partition before writing to avoid small
    files; Spark splits a large partition across several tasks. ``cluster_by`` range-partitions and sorts
    the output by the given columns, so that filters can skip files.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str | None = None
    gather: bool = True
    cluster_by: Sequence[str] = ()
    parent: str | None = None

    def batches(self) -> list[str]:
        """Return the IDs of the committed batches, oldest first."""
        return list(_list_committed_writes(self.spark, self.path).values())

    def partitions(self, batches: Collection[str] | None = None) -> list[str]:
        """Return the stored partition values as strings, optionally only those written by ``batches``."""
        return sorted(set(map(_parse_partition_value, self._folders(batches=batches))))

    def touched_by(self, rows: DataFrame) -> list[str]:
        """Return the partitions to read when merging ``rows``. The collected result is small: at most a list of days."""
        if self.partition is None or not self.batches():
            return []
        partitions_df = rows.select(self.partition).distinct()
        partition_str = coalesce(
            col(self.partition).cast("string"), lit(_NULL_PARTITION)
        )
        return [value for (value,) in partitions_df.select(partition_str).collect()]

    def _folders(
        self,
        partitions: Collection | None = None,
        batches: Collection[str] | None = None,
    ) -> list[str]:
        """Return the data directories of committed writes, oldest first.

        Only the requested partitions are listed, and a single batch's directories are looked up by write ID.
        """
        glob_parts = [f"{self.parent}=*"] if self.parent else []
        if self.partition:
            partition_glob = (
                "*"
                if partitions is None
                else "{" + ",".join(map(str, partitions)) + "}"
            )
            glob_parts.append(f"{self.partition}={partition_glob}")
        committed_writes = _list_committed_writes(self.spark, self.path)
        batch_ids = set(committed_writes.values() if batches is None else batches)
        write_ids = {
            write_id
            for write_id, batch in committed_writes.items()
            if batch in batch_ids
        }
        glob_parts.append(f"write={min(write_ids) if len(write_ids) == 1 else '*'}")
        matched_folders = (
            HadoopPath(self.spark, "/".join([self.path, *glob_parts])).matches()
            if write_ids
            else []
        )
        return sorted(
            (
                folder
                for folder in matched_folders
                if _parse_write_id(folder) in write_ids
            ),
            key=_parse_write_id,
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(
            struct_of(**fields_of(self.schema), write=STRING)
        ).option("basePath", self.path)
        return reader.parquet(*folders).selectExpr(*self.schema.names)

    def _write(self, rows: DataFrame, batch: str) -> str:
        if not re.fullmatch(r"[\w-]+", batch):
            raise ValueError(
                f"a batch name takes letters, digits, - and _ only: {batch!r}"
            )
        last_sequence_number = int(
            max(_list_committed_writes(self.spark, self.path), default="0").split("-")[
                0
            ]
        )
        write_id = f"{last_sequence_number + 1:08d}-{uuid.uuid4().hex[:8]}"
        rows = rows.to(self.schema)
        partition_cols = [name for name in (self.parent, self.partition) if name]
        if self.cluster_by:
            rows = rows.repartitionByRange(
                *partition_cols, *self.cluster_by
            ).sortWithinPartitions(*partition_cols, *self.cluster_by)
        elif self.partition and self.gather:
            rows = rows.hint("rebalance", self.partition)
        options = (
            _SMALL_ROW_GROUP_OPTIONS
            if any(isinstance(field.dataType, ArrayType) for field in self.schema)
            else {}
        )
        if self.partition:
            writer = rows.withColumn("write", lit(write_id)).write.options(**options)
            writer.parquet(self.path, "append", [*partition_cols, "write"])
        else:
            rows.write.options(**options).parquet(f"{self.path}/write={write_id}")
        return write_id

    def _finish(self, write_id: str, batch: str) -> None:
        HadoopPath(
            self.spark, f"{self.path}/_finished/{write_id}.{batch}"
        ).make_marker()
        _log.info("%s: finished batch %s", self.path, batch)


class AppendTable(_BaseTable):
    """An append-only table: the union of all its committed batches."""

    def read(
        self,
        batches: Collection[str] | None = None,
        partitions: Collection | None = None,
    ) -> DataFrame:
        """Read the table, optionally only the given batches or partitions."""
        return self._scan(self._folders(partitions, batches))

    def append(self, rows: DataFrame, batch: str) -> None:
        """Append ``rows``, unless ``batch`` is already committed."""
        if batch not in self.batches():
            self._finish(self._write(rows, batch), batch)

    def append_unseen(
        self, rows: DataFrame, batch: str, keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Append the rows that are not in any earlier batch and return them, even when the batch is replayed.

        Rows are compared on all columns, or on ``keys``, which must then be unique and non-null in ``rows``.
        Only the partitions present in ``rows`` are scanned, no matter how late a duplicate arrives.
        """
        if batch not in self.batches():
            rows = rows.to(self.schema)
            existing_df = self.read(partitions=self.touched_by(rows))
            self.append(
                (
                    rows.join(existing_df, list(keys), "left_anti")
                    if keys
                    else find_new_rows(rows, existing_df)
                ),
                batch,
            )
        return self.read([batch])


class Table(_BaseTable):
    """A table in which the latest committed write of each partition supersedes earlier ones."""

    @classmethod
    def like(
        cls,
        rows: DataFrame,
        path: str,
        partition: str | None = None,
        rebalance: bool = True,
    ) -> "Table":
        """Return a table at ``path`` with the schema of ``rows``, made nullable."""
        return cls(
            rows.sparkSession, path, rows.schema.toNullable(), partition, rebalance
        )

    def read(
        self,
        partitions: Collection | None = None,
        batches: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally only from ``partitions``, or as if only ``batches`` had been written."""
        return self._scan(self._newest(self._folders(partitions, batches)))

    def replace(
        self,
        rows: DataFrame,
        batch: str | None = None,
        covering: Collection = (),
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Replace the partitions present in ``rows``, unless ``batch`` is already committed.

        Partitions listed in ``covering`` are replaced even if that leaves them empty. ``check`` validates
        the written rows before the commit; if it raises, the existing data stays in place.
        """
        batch = batch or generate_batch_id()
        if batch in self.batches():
            return
        write_id = self._write(rows, batch)
        for folder in self._newest(self._folders(covering)) if covering else ():
            HadoopPath(
                self.spark, f"{folder.rsplit('/', 1)[0]}/write={write_id}"
            ).make_folder()
        if check:
            partition_glob = "*/" * (bool(self.parent) + bool(self.partition))
            check(
                self._scan(
                    HadoopPath(
                        self.spark, f"{self.path}/{partition_glob}write={write_id}"
                    ).matches()
                )
            )
        self._finish(write_id, batch)

    def rebuild(
        self,
        rows: DataFrame,
        batch: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Replace the entire table with ``rows``, leaving no stale partitions."""
        self.replace(rows, batch, self.partitions() if self.partition else (), check)

    def merge(
        self,
        updates_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch: str | None = None,
    ) -> None:
        """Upsert ``updates_df``. ``combine`` reduces the affected partitions' existing and new rows to one per key."""
        if batch not in self.batches():
            existing_df = self.read(self.touched_by(updates_df))
            self.replace(
                combine(existing_df.unionByName(updates_df.to(self.schema))), batch
            )

    def superseded(self) -> list[str]:
        """Return the data directories replaced by newer writes, for a retention policy to expire."""
        folders = self._folders()
        return sorted(set(folders) - set(self._newest(folders)))

    @staticmethod
    def _newest(folders: Sequence[str]) -> list[str]:
        return list(
            {_parse_partition_value(folder): folder for folder in folders}.values()
        )


def store(rows: DataFrame, path: str, batch: str | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``rows`` and read it back, skipping the write if ``batch`` is committed."""
    table = Table.like(rows, path)
    table.replace(rows, batch)
    return table.read()


def load_model_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a fitted model's table. Unlike other table reads, this raises if the table has never been written."""
    table = Table(spark, path, schema)
    if not table.batches():
        raise FileNotFoundError(f"no model has been saved at {path}")
    return table.read()
