"""Pipeline that screens station reports and scores forecasts against the cleaned ground truth.

    reports -> apply corrections -> quarantine outliers -> score against all reports and against clean reports

Each stage is written under a run ID, so restarting an interrupted run skips its completed stages.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last, isnull, lit, row_number, when

from aftercast.functions.columns import alias_columns, all_not_null
from aftercast.functions.times import HOUR, truncate_timestamp, utc_day
from aftercast.operators.joins import skew_safe_join
from aftercast.operators.rows import max_row_per_key, repartition_for_sort, union_all
from aftercast.plans.scores.totals import aggregate_error_totals, mae
from aftercast.plans.verification.ground_truth import find_outlier_stations
from aftercast.plans.verification.pairs import read_history, compute_temperature_errors
from aftercast.schemas import DATE, OBSERVATIONS_SCHEMA, STRING, fields_of, struct_of
from aftercast.session import run_concurrently
from aftercast.sources.scratch import materialise, resolve_warehouse_folder
from aftercast.sources.tables import Table, get_next_run_id, store

CLEAN_REPORTS_SCHEMA = struct_of(**fields_of(OBSERVATIONS_SCHEMA), observed_day=DATE)
QUARANTINED_REPORTS_SCHEMA = struct_of(**fields_of(CLEAN_REPORTS_SCHEMA), reason=STRING)

_PRECEDENCE_COLUMNS = ["received_at", "temp_c", "zone_id"]
_STATION_HOUR_KEY = ["station_id", "zone_id", "hour_start"]
_SCORE_KEY = ["service_id", "zone_id"]


def _find_outliers(observations: DataFrame, limit_c: float) -> DataFrame:
    """Find outlier station-hours among the latest version of each report, using only the required columns."""
    latest_reports = max_row_per_key(
        observations.filter(all_not_null("station_id")),
        ["station_id", "observed_at"],
        _PRECEDENCE_COLUMNS,
    )
    candidates = materialise(latest_reports.filter(all_not_null("zone_id", "temp_c")))
    return materialise(
        find_outlier_stations(candidates, limit_c).select(
            *_STATION_HOUR_KEY, "deviation"
        )
    )


def screen_reports(observations: DataFrame, limit_c: float) -> DataFrame:
    """Return each distinct report with its quarantine ``reason``, which is null for clean reports.

    Each partition holds a range of days or part of one day. Duplicates and corrections are resolved within those
    partitions, so the result can be written partitioned by day without another shuffle.
    """
    # The remaining columns are deterministic tie-breakers. Reports without a station are salted with a row hash.
    sort_order = [
        desc_nulls_last(name)
        for name in dict.fromkeys([*_PRECEDENCE_COLUMNS, *OBSERVATIONS_SCHEMA.names])
    ]
    salt = when(isnull("station_id"), F.hash(*OBSERVATIONS_SCHEMA.names))
    dedup_keys = ["observed_day", "station_id", "observed_at", "spread"]
    rank = row_number().over(Window.partitionBy(*dedup_keys).orderBy(*sort_order))
    reason = (
        when(isnull("station_id"), "no_station")
        .when(rank > 1, "superseded")
        .when(isnull("zone_id"), "no_zone")
        .when(isnull("temp_c"), "no_temperature")
        .when(all_not_null("deviation"), "outlier")
    )
    with_hour = observations.withColumn(
        "hour_start", truncate_timestamp("observed_at", HOUR)
    )
    with_deviation = skew_safe_join(
        with_hour, _find_outliers(observations, limit_c), _STATION_HOUR_KEY, "left"
    ).drop("hour_start")
    with_keys = with_deviation.withColumns(
        {"observed_day": utc_day("observed_at"), "spread": salt}
    )
    reports = repartition_for_sort(
        with_keys, dedup_keys, observations.count()
    ).distinct()
    return reports.select(
        *OBSERVATIONS_SCHEMA.names, "observed_day", reason.alias("reason")
    )


def compute_screening_impact(
    forecasts: DataFrame, observations: DataFrame, clean_observations: DataFrame
) -> DataFrame:
    """Compare temperature errors per service and zone against all ``observations`` and against ``clean_observations``.

    Both are aggregated in one job before the join, so that they reuse the forecast shuffles.
    """
    variant_totals = (
        aggregate_error_totals(
            compute_temperature_errors(forecasts, ground_truth), *_SCORE_KEY
        ).withColumn("is_screened", lit(is_screened))
        for ground_truth, is_screened in (
            (observations, False),
            (clean_observations, True),
        )
    )
    totals = materialise(union_all(variant_totals))
    unscreened = totals.filter("NOT is_screened")
    screened = totals.filter("is_screened")
    screened = screened.select(
        *_SCORE_KEY, *alias_columns(clean_errors="errors", clean_mae=mae())
    )
    return (
        unscreened.select(*_SCORE_KEY, "errors", mae())
        .join(screened, _SCORE_KEY, "left")
        .fillna({"clean_errors": 0})
    )


def screened_observations_to_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    limit_c: float = 3.0,
) -> DataFrame:
    """Measure how applying corrections and quarantining outlier stations changes each service's score per zone."""
    warehouse_dir = resolve_warehouse_folder(spark, warehouse)
    forecasts, observations = read_history(spark, data_dir)
    clean_table = Table(
        spark,
        f"{warehouse_dir}/clean_observations",
        CLEAN_REPORTS_SCHEMA,
        "observed_day",
        gather=False,
    )
    quarantine_table = Table(
        spark,
        f"{warehouse_dir}/set_aside_observations",
        QUARANTINED_REPORTS_SCHEMA,
        "observed_day",
    )
    run_id = get_next_run_id(spark, f"{warehouse_dir}/screened_quality")
    if run_id not in clean_table.batches() or run_id not in quarantine_table.batches():
        reports = materialise(screen_reports(observations, limit_c))
        run_concurrently(
            spark,
            lambda: clean_table.rebuild(reports.filter("reason IS NULL"), run_id),
            lambda: quarantine_table.rebuild(
                reports.filter("reason IS NOT NULL"), run_id
            ),
        )
    return store(
        compute_screening_impact(forecasts, observations, clean_table.read()),
        f"{warehouse_dir}/screened_quality",
        run_id,
    )
