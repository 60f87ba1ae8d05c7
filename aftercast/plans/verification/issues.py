"""Analysis of issued forecasts, independent of observations: as-of views, revisions and coverage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    signum,
    xxhash64,
)

from aftercast.functions.columns import (
    max_columns,
    alias_columns,
    all_not_null,
    sum_columns,
)
from aftercast.functions.times import lead_hours, utc_day
from aftercast.operators.rows import max_row_per_key, union_all
from aftercast.sources.inputs import read_table
from aftercast.sources.scratch import resolve_table_path
from aftercast.sources.tables import store

SERIES_KEY = ["service_id", "place_id", "target_start", "target_finish"]

# 2^14 HyperLogLog registers give a standard error of 0.8 percent in about 8 KB.
_SKETCH_BITS = 14
_SKETCH_KEYS = {
    "places": ["place_id"],
    "issues": ["place_id", "issued_at"],
    "targets": ["place_id", "target_start", "target_finish"],
}


def get_forecasts_as_of(forecasts: DataFrame, notice_hours: int = 24) -> DataFrame:
    """Return the latest forecast row issued at least ``notice_hours`` ahead, per service, place and target."""
    value_cols = ["temp_c", "precipitation_mm", "precipitation_prob", "wind_speed_ms"]
    issue_count = count_distinct("issued_at").alias("issues")
    eligible_forecasts = forecasts.filter(lead_hours() >= notice_hours)
    latest = max_row_per_key(
        eligible_forecasts,
        SERIES_KEY,
        ["issued_at", *value_cols, "zone_id"],
        issue_count,
    )
    return latest.select(
        *SERIES_KEY,
        "issued_at",
        lead_hours().alias("lead_hours"),
        "issues",
        "zone_id",
        *value_cols
    )


def compute_revision_stats(forecasts: DataFrame) -> DataFrame:
    """Compute the size of temperature revisions between issues and the reversal count, per service and place.

    Each series is aggregated to one value per issue time before sorting, which bounds the window partition size:
    even one issue per second for a week produces only about 600,000 rows.
    """
    series_window = Window.partitionBy(*reversed(SERIES_KEY)).orderBy("issued_at")
    change = col("change")
    previous_change = col("previous_change")
    return (
        forecasts.filter(
            all_not_null("temp_c") & (col("issued_at") <= col("target_start"))
        )
        .groupBy(*SERIES_KEY, "issued_at")
        .agg(*max_columns("temp_c"))
        .withColumn("change", col("temp_c") - lag("temp_c").over(series_window))
        .withColumn(
            "previous_change",
            lag("temp_c").over(series_window) - lag("temp_c", 2).over(series_window),
        )
        .filter(change.isNotNull())
        .groupBy("service_id", "place_id")
        .agg(
            *alias_columns(
                series=count_if(previous_change.isNull()),
                revisions=count("*"),
                reversals=count_if(signum(change) * signum(previous_change) < 0),
                mean_abs_revision=avg(F.abs(change)),
                max_abs_revision=F.max(F.abs(change)),
            )
        )
    )


def build_daily_sketches(forecasts: DataFrame) -> DataFrame:
    """Build the row count and mergeable HLL sketches of places, issues and targets, per service and issue day."""
    sketches = {
        name: hll_sketch_agg(xxhash64(*columns), _SKETCH_BITS)
        for name, columns in _SKETCH_KEYS.items()
    }
    grouped = forecasts.filter(all_not_null("issued_at")).groupBy(
        "service_id", utc_day("issued_at").alias("issue_day")
    )
    return grouped.agg(*alias_columns(row_count=count("*"), **sketches))


def estimate_coverage(sketches: DataFrame, *group_cols: str) -> DataFrame:
    """Merge daily sketches by ``group_cols`` and estimate their distinct counts."""
    estimates = {
        name: hll_sketch_estimate(hll_union_agg(name)) for name in _SKETCH_KEYS
    }
    return sketches.groupBy(*group_cols).agg(
        *sum_columns("row_count"), *alias_columns(**estimates)
    )


def day_ahead_as_of(
    spark: SparkSession, data_dir: str, *, notice_hours: int = 24
) -> DataFrame:
    """Return each service's forecast as of ``notice_hours`` before each target, regardless of its issue schedule."""
    return get_forecasts_as_of(read_table(spark, data_dir, "forecasts"), notice_hours)


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return temperature forecast revision statistics per service and place."""
    return compute_revision_stats(read_table(spark, data_dir, "forecasts"))


def coverage_distinct(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Store daily sketches and estimate each service's distinct places, issues and targets, per day and overall."""
    path = resolve_table_path(spark, warehouse, "coverage_sketches")
    sketches = store(
        build_daily_sketches(read_table(spark, data_dir, "forecasts")), path
    )
    return union_all(
        estimate_coverage(sketches, "service_id", *day_cols)
        for day_cols in (["issue_day"], [])
    )
