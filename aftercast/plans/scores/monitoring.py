"""Temperature error monitoring: rolling trends, lead time horizons, tail errors and confidence intervals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    percentile_approx,
    row_number,
    unix_date,
    when,
)

from aftercast.functions.columns import alias_columns, sum_columns
from aftercast.functions.times import (
    floor_to_multiple,
    lead_day,
    lead_hours,
    target_day,
)
from aftercast.functions.values import round_for_comparison
from aftercast.operators.bootstrap import bootstrap_ratio_interval
from aftercast.plans.scores.totals import aggregate_error_totals, mae
from aftercast.plans.verification.pairs import read_errors
from aftercast.sources.inputs import read_table
from aftercast.sources.scratch import materialise

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def compute_rolling_weekly_errors(
    errors: DataFrame, margin_c: float = 0.25
) -> DataFrame:
    """Compute MAE over the trailing seven days and the seven days before those, per service, zone and day."""
    day_window = Window.partitionBy("service_id", "zone_id").orderBy(
        unix_date("target_day")
    )
    week_window = day_window.rangeBetween(-6, 0)
    prior_week_window = day_window.rangeBetween(-13, -7)
    metrics = alias_columns(
        day_errors="errors",
        day_mae=mae(),
        week_errors=F.sum("errors").over(week_window),
        week_mae=F.sum("abs_error_sum").over(week_window)
        / F.sum("errors").over(week_window),
        prior_week_mae=F.sum("abs_error_sum").over(prior_week_window)
        / F.sum("errors").over(prior_week_window),
    )
    return (
        aggregate_error_totals(errors, "service_id", "zone_id", target_day())
        .select("service_id", "zone_id", "target_day", *metrics)
        .withColumn(
            "worse",
            round_for_comparison(col("week_mae") - col("prior_week_mae")) > margin_c,
        )
    )


def compute_lead_horizons(
    errors: DataFrame, limit_c: float = 2.0, band_hours: int = 6, min_errors: int = 10
) -> DataFrame:
    """Find the lead time up to which no lead band's MAE exceeds ``limit_c``, per service and zone."""
    group_keys = ["service_id", "zone_id"]
    band = col("band")
    first_failing = col("first_failing_hr")
    failing_band = when(round_for_comparison("mae") > limit_c, band)
    trusted_until = when(
        first_failing.isNull() | (band < first_failing), band + band_hours
    ).otherwise(0)
    return (
        aggregate_error_totals(
            errors,
            *group_keys,
            floor_to_multiple(lead_hours(), band_hours).alias("band")
        )
        .filter(col("errors") >= min_errors)
        .withColumn("mae", mae())
        .withColumn(
            "first_failing_hr",
            F.min(failing_band).over(Window.partitionBy(*group_keys)),
        )
        .groupBy(*group_keys)
        .agg(
            *alias_columns(
                bands=F.count("*"),
                first_failing_hr=F.min(first_failing),
                failing_mae=F.max(when(band == first_failing, col("mae"))),
                trusted_until_hr=F.max(trusted_until),
            )
        )
    )


def find_largest_errors(
    errors: DataFrame, zones: DataFrame, count: int = 20
) -> DataFrame:
    """Return each service's ``count`` largest errors. Each task keeps only its local top rows before the shuffle."""
    forecast_key = ["place_id", "issued_at", "target_start", "target_finish"]
    rank_window = Window.partitionBy("service_id").orderBy(
        desc("size"), *forecast_key, "zone_id", "temp_c"
    )
    error_cols = alias_columns(temp_error="error", readings="temp_c_count")
    return (
        errors.withColumn("size", round_for_comparison(F.abs("error")))
        .withColumn("miss_rank", row_number().over(rank_window))
        .filter(col("miss_rank") <= count)
        .join(zones.select("zone_id", "country"), "zone_id", "left")
        .select(
            "service_id",
            "miss_rank",
            "zone_id",
            *forecast_key,
            "temp_c",
            "obs_temp_c",
            *error_cols,
            "country"
        )
    )


def compute_absolute_error_quantiles(errors: DataFrame) -> DataFrame:
    """Approximate the median, 90th and 99th percentiles of absolute error using bounded-size sketches."""
    abs_error = F.abs("error")
    quantiles = percentile_approx(abs_error, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return errors.groupBy("service_id", lead_day()).agg(
        *alias_columns(
            errors=F.count("*"),
            p50=quantiles[0],
            p90=quantiles[1],
            p99=quantiles[2],
            max_abs_error=F.max(abs_error),
        )
    )


def bootstrap_mae_intervals(errors: DataFrame, min_blocks: int = 30) -> DataFrame:
    """Compute each service's MAE with a 95% confidence interval, using a block bootstrap over zone-days."""
    blocks = materialise(
        aggregate_error_totals(errors, "service_id", "zone_id", target_day())
    )
    service_totals = blocks.groupBy("service_id").agg(
        F.count("*").alias("blocks"), *sum_columns("errors", "abs_error_sum")
    )
    intervals = bootstrap_ratio_interval(
        blocks, "service_id", ["zone_id", "target_day"], "abs_error_sum", "errors"
    )
    bounds = {
        name: when(col("blocks") >= min_blocks, col(name))
        for name in ("ci_low", "ci_high")
    }
    return service_totals.join(intervals, "service_id").select(
        "service_id", "blocks", "errors", mae(), *alias_columns(**bounds)
    )


def quality_rolling_week(
    spark: SparkSession, data_dir: str, *, margin_c: float = 0.25
) -> DataFrame:
    """Flag week-over-week increases in temperature error per service and zone."""
    return compute_rolling_weekly_errors(read_errors(spark, data_dir), margin_c)


def trusted_lead_horizon(
    spark: SparkSession, data_dir: str, *, limit_c: float = 2.0
) -> DataFrame:
    """Report how many hours ahead each service's temperature MAE stays within ``limit_c`` in each zone."""
    return compute_lead_horizons(read_errors(spark, data_dir), limit_c)


def worst_misses(spark: SparkSession, data_dir: str, *, count: int = 20) -> DataFrame:
    """Return each service's largest temperature errors, with place and time."""
    return find_largest_errors(
        read_errors(spark, data_dir), read_table(spark, data_dir, "zones"), count
    )


def error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the median and tail quantiles of absolute temperature error per service and lead day."""
    return compute_absolute_error_quantiles(read_errors(spark, data_dir))


def mae_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a confidence interval for each service's temperature MAE, allowing for correlated nearby errors."""
    return bootstrap_mae_intervals(read_errors(spark, data_dir))
