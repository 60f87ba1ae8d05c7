"""Forecasts paired with the observed means for their zone and interval; the basis of all scores.

Forecasts are never joined to individual observations. Observations are pre-aggregated to one row per distinct
target interval, which many forecasts share, and then equi-joined on zone and interval.
This spreads a hot zone across all its intervals, and adaptive query execution can split a skewed interval.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, when

from aftercast.functions.columns import alias_columns, all_not_null
from aftercast.functions.times import lead_hours, target_day, utc_day
from aftercast.operators.averaging import MeasureAverager
from aftercast.operators.intervals import sum_over_intervals
from aftercast.operators.joins import skew_safe_join
from aftercast.operators.repeats import deduplicate_rows
from aftercast.operators.rows import repartition_for_sort
from aftercast.schemas import (
    DATE,
    FORECASTS,
    LONG,
    MEASURE_FIELDS,
    MEASURES,
    fields_of,
    struct_of,
)
from aftercast.sources.inputs import read_tables
from aftercast.sources.scratch import resolve_table_path
from aftercast.sources.tables import Table

TARGET_KEY = ["target_start", "target_finish"]
INTERVAL_KEY = ["zone_id", *TARGET_KEY]
FORECAST_KEY = ["zone_id", "service_id", "place_id", "issued_at", *TARGET_KEY]

PAIRS_SCHEMA = struct_of(
    **fields_of(FORECASTS),
    forecast_before_hr=LONG,
    reports=LONG,
    **{f"obs_{name}": data_type for name, data_type in MEASURE_FIELDS.items()},
    target_day=DATE,
)


def filter_verifiable(forecasts: DataFrame) -> DataFrame:
    """Keep forecasts that have a zone and were issued no later than the start of a non-empty target interval."""
    return forecasts.filter(
        "zone_id IS NOT NULL AND issued_at <= target_start AND target_start < target_finish"
    )


def deduplicate_forecasts(forecasts: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Drop forecasts that are identical in all columns, then select the forecast key and ``measures``."""
    return deduplicate_rows(forecasts, [*FORECAST_KEY, *measures])


def deduplicate_reports(
    observations: DataFrame, columns: Sequence[str], needed: Sequence[str] = ()
) -> DataFrame:
    """Drop exact duplicates and reports with a null zone or ``needed`` column; select zone, time and ``columns``."""
    return deduplicate_rows(
        observations.filter(all_not_null("zone_id", *needed)),
        ["zone_id", "observed_at", *columns],
    )


def select_temperature_reports(observations: DataFrame) -> DataFrame:
    """Select zone, time and temperature from the distinct reports with a non-null zone and temperature."""
    return deduplicate_reports(observations, ["temp_c"], needed=["temp_c"])


def compute_observed_means(
    reports: DataFrame,
    intervals: DataFrame,
    measures: Sequence[str],
    keys: Sequence[str] = ("zone_id",),
) -> DataFrame:
    """Compute the report count and ``obs_<measure>`` means for each of the distinct ``intervals`` that has reports."""
    averager = MeasureAverager(measures)
    partial_aggs = averager.tally(reports, *keys, "observed_at")
    return averager.means(
        sum_over_intervals(
            partial_aggs, intervals, keys, averager.totals, averager.labels
        ),
        "obs_",
    )


def join_observed_means(
    forecasts: DataFrame,
    reports: DataFrame,
    measures: Sequence[str],
    keys: Sequence[str] = ("zone_id",),
    adjacent: bool = False,
) -> DataFrame:
    """Inner join forecasts to the observed means for their interval, without deduplicating the forecasts.

    With ``adjacent``, rows for the same interval are contiguous; see ``skew_safe_join``.
    """
    join_keys = [*keys, *TARGET_KEY]
    means = compute_observed_means(
        reports, forecasts.select(*join_keys).distinct(), measures, keys
    )
    return skew_safe_join(forecasts, means, join_keys, adjacent=adjacent)


def pair_forecasts(
    forecasts: DataFrame,
    observations: DataFrame,
    measures: Sequence[str],
    needed: Sequence[str] = (),
) -> DataFrame:
    """Pair distinct verifiable forecasts with observed means, skipping rows on either side with nulls in ``needed``."""
    valid_forecasts = filter_verifiable(forecasts).filter(
        all_not_null("zone_id", *needed)
    )
    reports = deduplicate_reports(observations, measures, needed)
    return join_observed_means(
        deduplicate_forecasts(valid_forecasts, measures), reports, measures
    )


def build_full_pairs(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    """Build forecast-observation pairs for all nine measures, with lead time and target day."""
    lead_time = lead_hours().alias("forecast_before_hr")
    return pair_forecasts(forecasts, observations, MEASURES).select(
        "*", lead_time, target_day()
    )


def build_pairs_by_day(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    """Build the same rows as ``build_full_pairs``, with each partition holding a range of target days or part of one.

    Forecasts are deduplicated after the repartition has co-located the duplicates, which saves a full shuffle.
    """
    pairs = join_observed_means(
        filter_verifiable(forecasts),
        deduplicate_reports(observations, MEASURES),
        MEASURES,
        adjacent=True,
    )
    observed_cols = ["reports", *(f"obs_{name}" for name in MEASURES)]
    sort_cols = ["target_day", *dict.fromkeys([*INTERVAL_KEY, *FORECAST_KEY])]
    repartitioned = repartition_for_sort(
        pairs.select(*forecasts.columns, *observed_cols, target_day()),
        sort_cols,
        forecasts.count(),
    )
    return deduplicate_rows(
        repartitioned, [*sort_cols, *MEASURES], observed_cols
    ).withColumn("forecast_before_hr", lead_hours())


def get_pairs_table(spark: SparkSession, warehouse: str | None) -> Table:
    """Return the full pairs table, partitioned by target day so a date range can be scored without rejoining."""
    return Table(
        spark,
        resolve_table_path(spark, warehouse, "forecast_obs_pairs"),
        PAIRS_SCHEMA,
        "target_day",
        gather=False,
    )


def compute_temperature_errors(
    forecasts: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return the pairs that have both temperatures, adding ``error`` (forecast minus observed)."""
    pairs = pair_forecasts(forecasts, observations, ["temp_c"], needed=["temp_c"])
    return pairs.withColumn("error", col("temp_c") - col("obs_temp_c"))


def build_rain_cases(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    """Label verifiable precipitation probability forecasts with ``wet``: 1 if precipitation was observed, else 0."""
    valid_forecasts = filter_verifiable(forecasts).filter(
        col("precipitation_prob").between(0, 1)
    )
    distinct_forecasts = deduplicate_forecasts(valid_forecasts, ["precipitation_prob"])
    # Duplicates cannot change whether any report had precipitation, so the reports need no deduplication.
    rain_reports = observations.filter(all_not_null("zone_id", "precipitation_mm"))
    rain_reports = rain_reports.withColumn(
        "wetness", (col("precipitation_mm") > 0).cast("double")
    )
    return join_observed_means(
        distinct_forecasts, rain_reports, ["wetness"]
    ).withColumn("wet", (col("obs_wetness") > 0).cast("bigint"))


def read_history(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the forecasts and observations tables from ``data_dir``."""
    return read_tables(spark, data_dir, "forecasts", "observations")


def read_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read forecasts and observations from ``data_dir`` and compute the temperature errors."""
    return compute_temperature_errors(*read_history(spark, data_dir))


def compute_verification_coverage(
    forecasts: DataFrame, observations: DataFrame
) -> DataFrame:
    """Count distinct forecasts per service, target day and verification status."""
    issued_at = col("issued_at")
    target_start = col("target_start")
    status = (
        when(issued_at.isNull(), "no_issue_time")
        .when(isnull("zone_id"), "no_zone")
        .when(col("target_finish") <= target_start, "empty_interval")
        .when(issued_at > target_start, "issued_late")
        .when(isnull("reports"), "unobserved")
        .otherwise("verified")
    )
    observed_intervals = compute_observed_means(
        observations, filter_verifiable(forecasts).select(*INTERVAL_KEY).distinct(), []
    )
    day_total = F.sum("forecast_count").over(
        Window.partitionBy("service_id", "target_day")
    )
    return (
        skew_safe_join(
            deduplicate_forecasts(forecasts, []),
            observed_intervals,
            INTERVAL_KEY,
            "left",
        )
        .groupBy(
            "service_id",
            *alias_columns(target_day=utc_day(target_start), status=status),
        )
        .agg(
            *alias_columns(forecast_count=count("*"), places=count_distinct("place_id"))
        )
        .withColumn("share", col("forecast_count") / day_total)
    )


def forecast_obs_pairs(
    spark: SparkSession, data_dir: str, *, warehouse: str | None = None
) -> DataFrame:
    """Rebuild the pairs table and return one row per verified forecast with its observed means."""
    table = get_pairs_table(spark, warehouse)
    measures = ["temp_c", "precipitation_mm", "wind_speed_ms"]
    table.rebuild(build_pairs_by_day(*read_history(spark, data_dir)))
    value_cols = [
        *measures,
        "precipitation_prob",
        *[f"obs_{measure}" for measure in measures],
    ]
    return table.read().select(
        *FORECAST_KEY, "forecast_before_hr", "reports", *value_cols
    )


def verification_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count forecasts by status: verified, or the first reason they could not be verified."""
    return compute_verification_coverage(*read_history(spark, data_dir))
