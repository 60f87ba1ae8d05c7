"""Change data capture for hourly metno polls: land only the responses that contain a newer forecast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, greatest, octet_length, struct

from aftercast.functions.columns import max_columns, evaluate_once, all_not_null
from aftercast.functions.paths import MINUTE_TIMESTAMP_FORMAT, file_name
from aftercast.functions.times import UTC, format_local_time, utc_day
from aftercast.operators.rows import max_row_per_key
from aftercast.operators.series import with_preceding_max
from aftercast.schemas import LONG, STRING, TIMESTAMP, struct_of
from aftercast.sources import metno
from aftercast.sources.inputs import read_table
from aftercast.sources.landing import land_files
from aftercast.sources.scratch import resolve_warehouse_folder
from aftercast.sources.tables import AppendTable, Table, generate_batch_id

CAPTURES_SCHEMA = struct_of(
    point_key=STRING,
    modified_at=TIMESTAMP,
    polled_at=TIMESTAMP,
    file_path=STRING,
    body_bytes=LONG,
    body=STRING,
)
LATEST_VERSIONS_SCHEMA = struct_of(point_key=STRING, modified_at=TIMESTAMP)


def get_first_poll_per_version(polls: DataFrame) -> DataFrame:
    """Return the earliest poll for each point and version (``modified_at``), breaking ties by longest body."""
    first_poll = F.min(struct("polled_at", -octet_length("body"), "body"))
    return (
        polls.withColumn("modified_at", evaluate_once(metno.poll_version()))
        .filter(all_not_null("modified_at"))
        .groupBy("point_key", "modified_at")
        .agg(first_poll.alias("first"))
        .select("point_key", "modified_at", "first.polled_at", "first.body")
    )


def filter_changed_responses(polls: DataFrame, latest_versions: DataFrame) -> DataFrame:
    """Keep the responses that are newer than both the point's stored version and all its earlier responses."""
    known_versions = latest_versions.withColumnRenamed("modified_at", "known_version")
    high_watermark = greatest("earlier_max", "known_version")
    path = format_string(
        f"{metno.FORECASTS.folder}/metno_hr_fc_%s_%s.json",
        "point_key",
        format_local_time("polled_at", MINUTE_TIMESTAMP_FORMAT, UTC),
    )
    # Sort versions with the same poll time oldest first, so that a newer one does not filter out an older one.
    order_cols = ["polled_at", "modified_at"]
    return (
        with_preceding_max(
            get_first_poll_per_version(polls),
            ["point_key"],
            order_cols,
            utc_day("polled_at"),
            "modified_at",
        )
        .join(known_versions, "point_key", "left")
        .filter(high_watermark.isNull() | (col("modified_at") > high_watermark))
        .withColumns({"file_path": path, "body_bytes": octet_length("body")})
        .to(CAPTURES_SCHEMA)
    )


def capture_changes(polls: DataFrame, landing_root: str, warehouse: str) -> DataFrame:
    """Write changed responses to the landing area, upsert each point's latest version, and return all captures.

    The version upsert runs last and commits the batch, so an interrupted run can safely be retried.
    """
    spark = polls.sparkSession
    batch_id = generate_batch_id()
    captures_table = AppendTable(spark, f"{warehouse}/metno_captures", CAPTURES_SCHEMA)
    versions_table = Table(
        spark, f"{warehouse}/metno_newest_versions", LATEST_VERSIONS_SCHEMA
    )
    captures_table.append(
        filter_changed_responses(polls, versions_table.read()), batch_id
    )
    new_captures = captures_table.read([batch_id])
    # File names have minute precision. If two versions share a name, the newer one wins, in this run or a later one.
    files = max_row_per_key(new_captures, ["file_path"], ["modified_at", "body"])
    land_files(
        files.withColumn("file_name", file_name(col("file_path"))),
        f"{landing_root}/{metno.FORECASTS.folder}",
    )
    versions_table.merge(
        new_captures,
        lambda df: df.groupBy("point_key").agg(*max_columns("modified_at")),
        batch_id,
    )
    return captures_table.read(versions_table.batches()).drop("body")


def metno_changed_capture(
    spark: SparkSession,
    data_dir: str,
    *,
    landing: str | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Capture the metno polls that contain a newer forecast and return them with their landed file paths."""
    warehouse_dir = resolve_warehouse_folder(spark, warehouse)
    return capture_changes(
        read_table(spark, data_dir, "metno_polls"),
        landing or f"{warehouse_dir}/landing",
        warehouse_dir,
    )
