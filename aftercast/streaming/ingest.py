"""Streaming ingestion of landing files, narrow-format kma rows and metno polls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    lit,
    max_by,
    struct,
    unix_micros,
)

from aftercast.functions.columns import alias_columns, sum_columns
from aftercast.functions.times import utc_day
from aftercast.operators.rows import union_all
from aftercast.plans.ingest.capture import get_first_poll_per_version
from aftercast.plans.ingest.ledger import RAW_FEEDS
from aftercast.plans.ingest.loading import FeedLoader
from aftercast.plans.raw.wide import WideTable
from aftercast.schemas import BOOLEAN, DATE, LONG, STRING, TIMESTAMP, struct_of
from aftercast.session import cached, run_concurrently
from aftercast.sources.inputs import stream_table
from aftercast.sources.scratch import resolve_warehouse_folder
from aftercast.sources.tables import AppendTable, Table
from aftercast.streaming.runner import run_stream

POLL_LOG_SCHEMA = struct_of(
    point_key=STRING, polled_at=TIMESTAMP, is_failure=BOOLEAN, polled_day=DATE
)
VERSIONS_SCHEMA = struct_of(
    point_key=STRING,
    modified_at=TIMESTAMP,
    polled_at=TIMESTAMP,
    body=STRING,
    modified_day=DATE,
)
POINTS_SCHEMA = struct_of(
    point_key=STRING,
    polls=LONG,
    versions=LONG,
    failed_polls=LONG,
    newest_modified=TIMESTAMP,
    newest_first_polled=TIMESTAMP,
)


class VersionTracker:
    """Tracks metno polls. ``versions`` holds deduplicated forecast versions and ``points`` holds per-point aggregates."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.versions = AppendTable(
            spark, f"{warehouse}/metno_versions", VERSIONS_SCHEMA, "modified_day"
        )
        self.points = Table(spark, f"{warehouse}/metno_points", POINTS_SCHEMA)
        self._marks = AppendTable(
            spark, f"{warehouse}/metno_poll_marks", POLL_LOG_SCHEMA, "polled_day"
        )

    def apply(self, polls_df: DataFrame, batch: str) -> None:
        """Count the batch's new polls, failures and versions, and update each point's latest version."""
        with cached(polls_df):
            # Log one row per poll plus a separate row if it failed, since the failure may arrive in a later batch.
            failure_flags = array_distinct(array(lit(False), col("http_status") >= 400))
            poll_log_df = polls_df.withColumn(
                "is_failure", explode(failure_flags)
            ).withColumn("polled_day", utc_day("polled_at"))
            versions_df = get_first_poll_per_version(polls_df).withColumn(
                "modified_day", utc_day("modified_at")
            )
            new_poll_log_df, new_versions_df = run_concurrently(
                self.points.spark,
                lambda: self._marks.append_unseen(poll_log_df, batch),
                lambda: self.versions.append_unseen(
                    versions_df, batch, ["point_key", "modified_at"]
                ),
            )
            failure_count = col("is_failure").cast("bigint")
            update_dfs = [
                new_poll_log_df.select(
                    "point_key",
                    *alias_columns(polls=1 - failure_count, failed_polls=failure_count),
                ),
                new_versions_df.select("point_key", lit(1).alias("versions")),
                versions_df.select(
                    "point_key",
                    *alias_columns(
                        newest_modified="modified_at", newest_first_polled="polled_at"
                    ),
                ),
            ]
            self.points.merge(union_all(update_dfs).fillna(0), self._sum_up, batch)

    @staticmethod
    def _sum_up(df: DataFrame) -> DataFrame:
        ordering_key = struct("newest_modified", -unix_micros("newest_first_polled"))
        return df.groupBy("point_key").agg(
            *sum_columns("polls", "versions", "failed_polls"),
            *alias_columns(
                newest_modified=F.max("newest_modified"),
                newest_first_polled=max_by("newest_first_polled", ordering_key),
            ),
        )


def stream_landing_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream kma, nws and owm landing files into their raw tables or quarantine, and return the ingestion ledger."""
    loader = FeedLoader(spark, resolve_warehouse_folder(spark, warehouse), RAW_FEEDS)
    loader.follow(data_dir, landing, every)
    return loader.ledger.entries().select(
        "file_path", "provider", "reason", "rows_loaded"
    )


def stream_kma_wide(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream raw kma rows into the wide table and return its contents."""
    warehouse_dir = resolve_warehouse_folder(spark, warehouse)
    wide_table = WideTable(spark, warehouse_dir)
    run_stream(
        stream_table(spark, data_dir, "raw_kma"),
        wide_table.merge,
        f"{warehouse_dir}/checkpoints/wide_kma",
        every,
    )
    return wide_table.read().drop("origin")


def stream_metno_versions(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream metno polls and return each point's poll count, failure count and latest forecast version."""
    warehouse_dir = resolve_warehouse_folder(spark, warehouse)
    tracker = VersionTracker(spark, warehouse_dir)
    run_stream(
        stream_table(spark, data_dir, "metno_polls"),
        tracker.apply,
        f"{warehouse_dir}/checkpoints/metno_points",
        every,
    )
    return tracker.points.read()
