"""Ground truth for forecast verification: zone means, plus data quality and latency checks on observations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    unix_micros,
    when,
)

from aftercast.functions.columns import alias_columns, all_not_null, sum_columns
from aftercast.functions.times import HOUR, truncate_timestamp, utc_day
from aftercast.functions.values import round_for_comparison
from aftercast.operators.averaging import MeasureAverager
from aftercast.operators.joins import skew_safe_join, with_shuffle_hint
from aftercast.operators.repeats import deduplicate_rows
from aftercast.plans.verification.pairs import deduplicate_reports
from aftercast.schemas import MEASURES
from aftercast.sources.inputs import read_table

_ZONE_HOUR_KEY = ["zone_id", "hour_start"]


def _with_hour_start(reports: DataFrame) -> DataFrame:
    return reports.withColumn("hour_start", truncate_timestamp("observed_at", HOUR))


def compute_hourly_means(observations: DataFrame) -> DataFrame:
    """Compute the mean of each measure per zone and hour, with report and station counts."""
    reports = _with_hour_start(deduplicate_reports(observations, MEASURES))
    averager = MeasureAverager(MEASURES)
    partial_aggs = averager.tally(reports, *_ZONE_HOUR_KEY)
    means = averager.means(
        partial_aggs.groupBy(*_ZONE_HOUR_KEY, *averager.labels).agg(
            *sum_columns(*averager.totals)
        )
    )
    station_counts = (
        _with_hour_start(observations.filter(all_not_null("zone_id")))
        .groupBy(*_ZONE_HOUR_KEY)
        .agg(count_distinct("station_id").alias("stations"))
    )
    return (
        means.join(with_shuffle_hint(station_counts), _ZONE_HOUR_KEY)
        .withColumn("wind_dir_deg", round_for_comparison("wind_dir_deg") % 360)
        .select(*_ZONE_HOUR_KEY, "reports", "stations", *MEASURES)
    )


def _compute_zone_medians(station_hours: DataFrame) -> DataFrame:
    """Compute the station count (``stations``) and exact median (``zone_median``) per zone and hour.

    Stations are pre-aggregated by value, so each window partition sorts only the distinct means of a zone-hour.
    Its size is bounded by the number of stations in the zone, regardless of how often they report.
    """
    ordered_window = Window.partitionBy(*_ZONE_HOUR_KEY).orderBy("station_temp_c")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        station_hours.groupBy(*_ZONE_HOUR_KEY, "station_temp_c")
        .count()
        .withColumns(
            {
                "up_to": F.sum("count").over(ordered_window),
                "stations": F.sum("count").over(full_window),
            }
        )
        .filter("stations BETWEEN 2 * (up_to - count) AND 2 * up_to")
        .groupBy(*_ZONE_HOUR_KEY, "stations")
        .agg(avg("station_temp_c").alias("zone_median"))
    )


def find_outlier_stations(
    reports: DataFrame, limit_c: float = 3.0, min_stations: int = 3
) -> DataFrame:
    """Return the station-hours whose mean temperature deviates from the zone median by more than ``limit_c``.

    ``reports`` must be deduplicated and have a non-null station, zone and temperature.
    """
    station_hours = (
        _with_hour_start(reports)
        .groupBy(*_ZONE_HOUR_KEY, "station_id")
        .agg(avg("temp_c").alias("station_temp_c"))
    )
    medians = _compute_zone_medians(station_hours).filter(
        col("stations") >= min_stations
    )
    return (
        skew_safe_join(station_hours, medians, _ZONE_HOUR_KEY)
        .withColumn("deviation", col("station_temp_c") - col("zone_median"))
        .filter(round_for_comparison(F.abs("deviation")) > limit_c)
        .select(
            *_ZONE_HOUR_KEY,
            "station_id",
            "stations",
            "station_temp_c",
            "zone_median",
            "deviation",
        )
    )


def find_stuck_sensor_periods(observations: DataFrame, min_hours: int = 6) -> DataFrame:
    """Find runs of at least ``min_hours`` reporting hours in which a station's temperature stayed constant.

    Hours without a report neither count toward a run nor end it. Reports are pre-aggregated by hour, so each
    station's window partition is bounded by the number of hours in the data.
    """
    station_window = Window.partitionBy("station_id").orderBy("hour_start")
    constant_temp = when(F.min("temp_c") == F.max("temp_c"), F.min("temp_c"))
    return (
        _with_hour_start(observations.filter(all_not_null("station_id", "temp_c")))
        .groupBy("station_id", "hour_start")
        .agg(
            *alias_columns(
                temp_c=constant_temp,
                first_seen=F.min("observed_at"),
                last_seen=F.max("observed_at"),
            )
        )
        .withColumn(
            "changed", ~lag("temp_c").over(station_window).eqNullSafe(col("temp_c"))
        )
        .withColumn("run", count_if("changed").over(station_window))
        .filter(all_not_null("temp_c"))
        .groupBy("station_id", "run", "temp_c")
        .agg(
            *alias_columns(
                first_seen=F.min("first_seen"),
                last_seen=F.max("last_seen"),
                report_hours=count("*"),
            )
        )
        .filter(col("report_hours") >= min_hours)
        .drop("run")
    )


def compute_arrival_delays(observations: DataFrame) -> DataFrame:
    """Compute the fraction of distinct reports received within 1, 6 and 24 hours, per network and observed day."""
    delay_micros = unix_micros("received_at") - unix_micros("observed_at")
    arrival_fractions = {
        f"within_{hours}_hr": avg((delay_micros <= hours * HOUR).cast("double"))
        for hours in (1, 6, 24)
    }
    return (
        deduplicate_rows(observations, ["service_id", "observed_at", "received_at"])
        .groupBy("service_id", utc_day("observed_at").alias("observed_day"))
        .agg(
            *alias_columns(
                reports=count("*"),
                **arrival_fractions,
                complete_at=F.max("received_at"),
            )
        )
    )


def zone_hourly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean observation per zone and hour for all nine measures."""
    return compute_hourly_means(read_table(spark, data_dir, "observations"))


def station_buddy_check(
    spark: SparkSession, data_dir: str, *, limit_c: float = 3.0
) -> DataFrame:
    """Return station temperatures that are outliers within their zone."""
    required_cols = ["station_id", "temp_c"]
    return find_outlier_stations(
        deduplicate_reports(
            read_table(spark, data_dir, "observations"), required_cols, required_cols
        ),
        limit_c,
    )


def stuck_thermometers(
    spark: SparkSession, data_dir: str, *, min_hours: int = 6
) -> DataFrame:
    """Find stations stuck at one temperature, which the buddy check cannot detect in zones with one or two stations."""
    return find_stuck_sensor_periods(
        read_table(spark, data_dir, "observations"), min_hours
    )


def observation_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's report latency, which determines how long a day's scores remain provisional."""
    return compute_arrival_delays(read_table(spark, data_dir, "observations"))
