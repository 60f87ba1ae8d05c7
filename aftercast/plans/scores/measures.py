"""Metrics for each type of measure: numeric amounts, wind vectors and categorical descriptions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    hypot,
    inline,
    lit,
    sqrt,
    struct,
)

from aftercast.functions.columns import alias_columns, all_not_null
from aftercast.functions.times import lead_day
from aftercast.functions.values import normalised
from aftercast.functions.weather import wind_components
from aftercast.plans.verification.pairs import (
    deduplicate_forecasts,
    deduplicate_reports,
    pair_forecasts,
    read_history,
    filter_verifiable,
    join_observed_means,
)
from aftercast.schemas import AMOUNT_MEASURES


def compute_amount_errors(pairs: DataFrame) -> DataFrame:
    """Compute error statistics per service, measure and lead day, unpivoting only after aggregation."""

    def aggregate_error_stats(measure: str) -> Column:
        error = col(measure) - col(f"obs_{measure}")
        return struct(
            *alias_columns(
                measure=lit(measure),
                lead_day="lead_day",
                errors=count(error),
                bias=avg(error),
                mae=avg(F.abs(error)),
                rmse=sqrt(avg(error * error)),
                max_abs_error=F.max(F.abs(error)),
            )
        )

    return (
        pairs.withColumn("lead_day", lead_day())
        .groupBy("service_id", "lead_day")
        .agg(array(*map(aggregate_error_stats, AMOUNT_MEASURES)).alias("statistics"))
        .select("service_id", inline("statistics"))
        .filter(col("errors") > 0)
    )


def compute_wind_errors(forecasts: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute errors of the eastward (u) and northward (v) wind components per service and lead day."""
    wind_cols = ["wind_speed_ms", "wind_dir_deg"]
    components = dict(zip("uv", wind_components(*map(col, wind_cols))))
    wind_forecasts = deduplicate_forecasts(
        filter_verifiable(forecasts).filter(all_not_null(*wind_cols)), wind_cols
    ).withColumns(components)
    wind_reports = deduplicate_reports(
        observations, wind_cols, needed=wind_cols
    ).withColumns(components)
    u_error = col("u") - col("obs_u")
    v_error = col("v") - col("obs_v")
    return (
        join_observed_means(wind_forecasts, wind_reports, list(components))
        .groupBy("service_id", lead_day())
        .agg(
            *alias_columns(
                pairs=count("*"),
                u_bias=avg(u_error),
                v_bias=avg(v_error),
                vector_rmse=sqrt(avg(u_error * u_error + v_error * v_error)),
                mean_observed_ms=avg(hypot("obs_u", "obs_v")),
            )
        )
    )


def build_confusion_matrix(pairs: DataFrame) -> DataFrame:
    """Count pairs per service, forecast description and observed description, with row and column shares."""

    def share_of(description_col: str) -> Column:
        return col("pairs") / F.sum("pairs").over(
            Window.partitionBy("service_id", description_col)
        )

    return (
        pairs.groupBy(
            "service_id",
            *alias_columns(
                forecast_desc=normalised("main_desc"), observed_desc="obs_main_desc"
            ),
        )
        .agg(count("*").alias("pairs"))
        .withColumns(
            {
                "share_of_observed": share_of("observed_desc"),
                "share_of_forecast": share_of("forecast_desc"),
            }
        )
    )


def error_metrics_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bias, MAE, RMSE and maximum absolute error per service, measure and lead day."""
    return compute_amount_errors(
        pair_forecasts(*read_history(spark, data_dir), AMOUNT_MEASURES)
    )


def wind_vector_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score wind as a vector, which combines speed and direction and avoids the wraparound at 0/360 degrees."""
    return compute_wind_errors(*read_history(spark, data_dir))


def condition_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each service's confusion matrix of forecast versus observed weather conditions."""
    return build_confusion_matrix(
        pair_forecasts(
            *read_history(spark, data_dir), ["main_desc"], needed=["main_desc"]
        )
    )
