"""Verification of OWM point forecasts without zones, against the nearest station or the point's own readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    first,
    try_add,
)

from aftercast.functions.columns import alias_columns, all_not_null, explode_fields
from aftercast.functions.times import HOUR, from_epoch, add_duration, utc_day
from aftercast.functions.weather import kelvin_to_celsius
from aftercast.operators.joins import skew_safe_join
from aftercast.operators.nearest import find_nearest_sites
from aftercast.operators.repeats import deduplicate_rows
from aftercast.plans.standard.places import station_positions
from aftercast.plans.verification.pairs import join_observed_means
from aftercast.sources.inputs import read_table, read_tables
from aftercast.sources.scratch import materialise

POINT_KEY = ["lat", "lon"]


def extract_hourly_forecasts(raw_owm: DataFrame, *fields: str) -> DataFrame:
    """Extract the point, timestamps and ``fields`` of distinct hourly forecasts issued no later than their start."""
    start = from_epoch(col("dt"))
    time_cols = alias_columns(
        issued_at=from_epoch(col("current_dt")),
        target_start=start,
        target_finish=add_duration(start, HOUR),
    )
    return (
        raw_owm.filter(all_not_null(*POINT_KEY))
        .select(*POINT_KEY, "current_dt", explode_fields("hourly", "dt", *fields))
        .select(*POINT_KEY, *time_cols, *fields)
        .filter(col("issued_at") <= col("target_start"))
        .distinct()
    )


def compute_nearest_station_errors(
    raw_owm: DataFrame, observations: DataFrame, radius_km: float = 50.0
) -> DataFrame:
    """Compute each OWM point's temperature errors against its nearest station within ``radius_km``, if any."""
    points = raw_owm.select(*POINT_KEY).filter(all_not_null(*POINT_KEY)).distinct()
    nearest_stations = materialise(
        find_nearest_sites(
            points, station_positions(observations), "station_id", radius_km
        )
    )
    forecasts = (
        extract_hourly_forecasts(raw_owm, "temp")
        .filter(all_not_null("temp"))
        .join(nearest_stations.drop("distance_km"), POINT_KEY)
    )
    matched_observations = observations.filter(all_not_null("temp_c")).join(
        nearest_stations, "station_id", "left_semi"
    )
    reports = deduplicate_rows(
        matched_observations, ["station_id", "observed_at", "temp_c"]
    )
    error = kelvin_to_celsius(col("temp")) - col("obs_temp_c")
    scores = (
        join_observed_means(forecasts, reports, ["temp_c"], keys=["station_id"])
        .groupBy(*POINT_KEY)
        .agg(*alias_columns(errors=count("*"), bias=avg(error), mae=avg(F.abs(error))))
    )
    return (
        points.join(nearest_stations, POINT_KEY, "left")
        .join(scores, POINT_KEY, "left")
        .fillna({"errors": 0})
    )


def compute_daily_extreme_errors(raw_owm: DataFrame) -> DataFrame:
    """Compute the errors of the forecast low and high per point, local day and number of days ahead."""

    def to_local_day(epoch_col: str) -> Column:
        return utc_day(from_epoch(try_add(epoch_col, "timezone_offset")))

    responses = raw_owm.filter(
        all_not_null(*POINT_KEY, "current_dt", "timezone_offset")
    )
    temp_kelvin = col("current_temp")
    observed_extremes = (
        responses.filter(temp_kelvin.isNotNull())
        .groupBy(*POINT_KEY, to_local_day("current_dt").alias("local_day"))
        .agg(
            *alias_columns(
                readings=count_distinct("current_dt"),
                lowest=F.min(temp_kelvin),
                highest=F.max(temp_kelvin),
            )
        )
    )
    day_cols = alias_columns(
        local_day=to_local_day("dt"),
        days_ahead=datediff(to_local_day("dt"), to_local_day("current_dt")),
    )
    forecasts = (
        responses.select(
            *POINT_KEY,
            "current_dt",
            "timezone_offset",
            explode_fields("daily", "dt", "temp")
        )
        .select(
            *POINT_KEY,
            "current_dt",
            *day_cols,
            *alias_columns(low="temp.min", high="temp.max")
        )
        .filter(all_not_null("low", "high") & (col("days_ahead") >= 0))
        .distinct()
    )
    return (
        skew_safe_join(forecasts, observed_extremes, [*POINT_KEY, "local_day"])
        .groupBy(*POINT_KEY, "local_day", "days_ahead")
        .agg(
            *alias_columns(
                forecast_count=count("*"),
                readings=first("readings"),
                observed_min_c=kelvin_to_celsius(first("lowest")),
                observed_max_c=kelvin_to_celsius(first("highest")),
                min_mae=avg(F.abs(col("low") - col("lowest"))),
                max_mae=avg(F.abs(col("high") - col("highest"))),
            )
        )
    )


def nearest_station_verification(
    spark: SparkSession, data_dir: str, *, radius_km: float = 50.0
) -> DataFrame:
    """Verify OWM hourly temperatures against the nearest station instead of a zone mean."""
    return compute_nearest_station_errors(
        *read_tables(spark, data_dir, "raw_owm", "observations"), radius_km
    )


def daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify OWM daily lows and highs against the extremes OWM measured at the same point that day."""
    return compute_daily_extreme_errors(read_table(spark, data_dir, "raw_owm"))
