"""Temperature forecast comparisons: against a persistence baseline, between services, and as an ensemble.

Each service is reduced to one value per case before being collected into an array, so array size is
bounded by the number of services, regardless of how many forecasts a case has.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    sqrt,
    stack,
    struct,
    transform,
    try_divide,
    when,
)

from aftercast.functions.columns import array_sum, alias_columns, all_not_null, squared
from aftercast.functions.times import (
    DAY,
    elapsed_units,
    lead_day,
    add_duration,
    target_day,
)
from aftercast.operators.joins import skew_safe_join
from aftercast.operators.pairwise import compute_pairwise_totals
from aftercast.operators.rows import max_row_per_key
from aftercast.plans.scores.totals import aggregate_error_totals, mae
from aftercast.plans.verification.pairs import (
    INTERVAL_KEY,
    TARGET_KEY,
    deduplicate_forecasts,
    compute_observed_means,
    read_errors,
    read_history,
    select_temperature_reports,
    filter_verifiable,
)

_CASE_KEY = [*TARGET_KEY, "place_id", "zone_id"]


def compute_persistence_skill(
    forecasts: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compute skill per service and lead day against a baseline repeating the same hours of the last observed day."""
    day_offset = elapsed_units("target_finish", "issued_at", DAY) * DAY
    past_bounds = {
        "past_start": add_duration("target_start", day_offset),
        "past_finish": add_duration("target_finish", day_offset),
    }
    valid_forecasts = filter_verifiable(forecasts).filter(all_not_null("temp_c"))
    stacked_bounds = stack(lit(2), *TARGET_KEY, *past_bounds.values()).alias(
        *TARGET_KEY
    )
    intervals = valid_forecasts.select("zone_id", stacked_bounds).distinct()
    means = compute_observed_means(
        select_temperature_reports(observations), intervals, ["temp_c"]
    )
    means = means.select(*INTERVAL_KEY, "obs_temp_c")
    pairs = skew_safe_join(
        deduplicate_forecasts(valid_forecasts, ["temp_c"]), means, INTERVAL_KEY
    ).withColumns(past_bounds)
    with_baseline = skew_safe_join(
        pairs,
        means.toDF("zone_id", *past_bounds, "past_temp_c"),
        ["zone_id", *past_bounds],
    )

    def mean_abs_error(forecast_col: str) -> Column:
        return avg(F.abs(col(forecast_col) - col("obs_temp_c")))

    baseline_mae = col("persistence_mae")
    return (
        with_baseline.groupBy("service_id", lead_day())
        .agg(
            *alias_columns(
                errors=count("*"),
                mae=mean_abs_error("temp_c"),
                persistence_mae=mean_abs_error("past_temp_c"),
            )
        )
        .withColumn(
            "skill", when(baseline_mae >= 1e-9, 1 - try_divide("mae", baseline_mae))
        )
    )


def compare_services_pairwise(errors: DataFrame) -> DataFrame:
    """Compare the MAE of each pair of services on the places, intervals and lead days that both forecast."""
    case_totals = aggregate_error_totals(errors, *_CASE_KEY, lead_day(), "service_id")
    cases = case_totals.groupBy(*_CASE_KEY, "lead_day").agg(
        collect_list(struct("service_id", mae())).alias("members")
    )
    pair_totals = compute_pairwise_totals(
        cases.select("members"),
        wins_a=lambda a, b, _: (a.mae - b.mae).round(6) < 0,
        wins_b=lambda a, b, _: (a.mae - b.mae).round(6) > 0,
        misses_a=lambda a, b, _: a.mae,
        misses_b=lambda a, b, _: b.mae,
    )
    case_count, wins_a, wins_b = (
        col(name).cast("bigint") for name in ("cases", "wins_a", "wins_b")
    )
    return pair_totals.filter("service < partner").select(
        *alias_columns(
            service_a="service",
            service_b="partner",
            cases=case_count,
            wins_a=wins_a,
            wins_b=wins_b,
            ties=case_count - wins_a - wins_b,
            mae_a=col("misses_a") / case_count,
            mae_b=col("misses_b") / case_count,
        )
    )


def build_ensembles(forecasts: DataFrame) -> DataFrame:
    """Collect each service's latest temperature per zone, place and interval with at least two services.

    ``members`` holds (temp_c, service_id) structs in ascending order, and ``consensus`` is the ensemble mean.
    """
    valid_forecasts = filter_verifiable(forecasts).filter(all_not_null("temp_c"))
    return (
        max_row_per_key(
            valid_forecasts, [*_CASE_KEY, "service_id"], ["issued_at", "temp_c"]
        )
        .groupBy(*_CASE_KEY)
        .agg(sort_array(collect_list(struct("temp_c", "service_id"))).alias("members"))
        .filter(F.size("members") >= 2)
        .withColumn("consensus", array_sum(col("members.temp_c")) / F.size("members"))
    )


def build_verified_ensembles(
    forecasts: DataFrame, observations: DataFrame
) -> DataFrame:
    """Join ensembles to their observed temperature, ``obs_temp_c``, dropping those without one."""
    intervals = filter_verifiable(forecasts).select(*INTERVAL_KEY).distinct()
    means = compute_observed_means(
        select_temperature_reports(observations), intervals, ["temp_c"]
    )
    return skew_safe_join(build_ensembles(forecasts), means, INTERVAL_KEY)


def compute_ensemble_scores(ensembles: DataFrame) -> DataFrame:
    """Compute ensemble size, consensus MAE, spread and continuous ranked probability score (CRPS) per zone and day."""
    members = col("members.temp_c")
    size = F.size("members")
    consensus = col("consensus")
    observed = col("obs_temp_c")
    member_mae = (
        array_sum(transform(members, lambda value: F.abs(value - observed))) / size
    )
    variance = (
        array_sum(transform(members, lambda value: squared(value - consensus))) / size
    )
    # Members are sorted, so the sum of pairwise absolute differences reduces to a rank-weighted sum.
    half_mean_abs_diff = array_sum(
        transform(members, lambda value, rank: (2 * rank - size + 1) * value)
    ) / squared(size)
    return ensembles.groupBy("zone_id", target_day()).agg(
        *alias_columns(
            cases=count("*"),
            mean_members=avg(size),
            consensus_mae=avg(F.abs(consensus - observed)),
            mean_spread=avg(sqrt(variance)),
            crps=avg(member_mae - half_mean_abs_diff),
        )
    )


def skill_vs_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each service against a persistence baseline: the last temperature observed at the same time of day."""
    return compute_persistence_skill(*read_history(spark, data_dir))


def service_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of services using only the cases they have in common."""
    return compare_services_pairwise(read_errors(spark, data_dir))


def ensemble_crps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all services' temperature forecasts as a single ensemble distribution."""
    return compute_ensemble_scores(
        build_verified_ensembles(*read_history(spark, data_dir))
    )
