"""Bias correction and large-error risk models trained on historical temperature errors."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, first, floor, greatest, least, lit

from aftercast.functions.columns import alias_columns
from aftercast.functions.times import floor_to_multiple, lead_hours, target_day
from aftercast.functions.values import round_for_comparison
from aftercast.operators.additive import AdditiveModel, Term
from aftercast.operators.joins import skew_safe_join
from aftercast.operators.series import with_exponential_moving_average
from aftercast.plans.models.training import (
    DEFAULT_CUTOFF,
    select_holdout_data,
    select_training_data,
)
from aftercast.plans.scores.totals import bias, aggregate_error_totals
from aftercast.plans.verification.pairs import (
    FORECAST_KEY,
    read_errors,
    read_history,
    compute_temperature_errors,
)
from aftercast.sources.scratch import materialise, resolve_table_path

LARGE_ERROR_THRESHOLD_C = 3.0

_LEAD_BAND_HOURS = 6
_TEMPERATURE_BAND_C = 4

# A service's bias varies by zone, by temperature (over- or understated extremes) and by lead time.
_CORRECTION_TERMS = (
    Term(("service_id",)),
    Term(("service_id", "zone_id"), prior_rows=20),
    Term(("service_id", "temperature_band"), prior_rows=100),
    Term(("service_id", "lead_band"), prior_rows=100),
)

# Large errors are rare and autocorrelated, so their rate estimates need stronger priors.
_RISK_TERMS = (
    Term(("service_id",)),
    Term(("service_id", "lead_band"), prior_rows=200),
    Term(("service_id", "zone_id"), prior_rows=400),
)


def _with_features(forecasts: DataFrame) -> DataFrame:
    return forecasts.withColumns(
        {
            "lead_band": floor_to_multiple(lead_hours(), _LEAD_BAND_HOURS),
            "temperature_band": floor(col("temp_c") / _TEMPERATURE_BAND_C),
        }
    )


def is_large_error() -> Column:
    """Return whether the absolute error exceeds ``LARGE_ERROR_THRESHOLD_C`` degrees."""
    return round_for_comparison(F.abs("error")) > LARGE_ERROR_THRESHOLD_C


def fit_correction(errors: DataFrame, path: str) -> None:
    """Fit a model of the services' systematic errors and save it at ``path``."""
    AdditiveModel(errors.sparkSession, path, _CORRECTION_TERMS).fit(
        _with_features(errors), col("error")
    )


def apply_correction(forecasts: DataFrame, path: str) -> DataFrame:
    """Add ``corrected_temp_c`` from the saved model, using only each forecast's own columns."""
    predictions = AdditiveModel(
        forecasts.sparkSession, path, _CORRECTION_TERMS
    ).predict(_with_features(forecasts))
    return predictions.select(
        *forecasts.columns,
        (col("temp_c") - col("prediction")).alias("corrected_temp_c"),
    )


def fit_risk(errors: DataFrame, path: str) -> None:
    """Fit a model of the large-error rate and save it at ``path``."""
    AdditiveModel(errors.sparkSession, path, _RISK_TERMS).fit(
        _with_features(errors), is_large_error().cast("double")
    )


def apply_risk(forecasts: DataFrame, path: str) -> DataFrame:
    """Add ``risk``, the saved model's probability of a large error, using only each forecast's own columns."""
    predictions = AdditiveModel(forecasts.sparkSession, path, _RISK_TERMS).predict(
        _with_features(forecasts)
    )
    risk = least(greatest("prediction", lit(0.0)), lit(1.0))
    return predictions.select(*forecasts.columns, risk.alias("risk"))


def compute_running_corrections(errors: DataFrame, weight: float = 0.2) -> DataFrame:
    """Compute the exponential moving average of prior days' bias and the raw and corrected MAE per service, zone and day."""
    daily_key = ["service_id", "zone_id", "target_day"]
    errors = materialise(errors.select("service_id", "zone_id", target_day(), "error"))
    daily_bias = aggregate_error_totals(errors, *daily_key).select(*daily_key, bias())
    corrections = with_exponential_moving_average(
        daily_bias, ["service_id", "zone_id"], "target_day", "bias", weight
    )
    error = col("error")
    return (
        skew_safe_join(errors, corrections, daily_key)
        .groupBy(*daily_key)
        .agg(
            *alias_columns(
                errors=count("*"),
                day_bias=first("bias"),
                correction=first("decayed_mean"),
                raw_mae=avg(F.abs(error)),
                corrected_mae=avg(F.abs(error - col("decayed_mean"))),
            )
        )
    )


def temperature_correction_model(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
    train: bool = True,
) -> DataFrame:
    """Correct the forecasts issued since ``cutoff`` using a model trained on the errors known at that time.

    If ``train`` is false, the model saved in the warehouse is applied without refitting.
    """
    history = read_history(spark, data_dir)
    path = resolve_table_path(spark, warehouse, "models/temperature_correction")
    if train:
        fit_correction(
            compute_temperature_errors(*select_training_data(*history, cutoff)), path
        )
    holdout_errors = compute_temperature_errors(*select_holdout_data(*history, cutoff))
    return apply_correction(
        holdout_errors.select(*FORECAST_KEY, "temp_c", "obs_temp_c"), path
    )


def large_miss_risk(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
    train: bool = True,
) -> DataFrame:
    """Return the forecasts issued since ``cutoff`` with their predicted large-error risk and actual outcome.

    If ``train`` is false, the model saved in the warehouse is applied without refitting.
    """
    history = read_history(spark, data_dir)
    path = resolve_table_path(spark, warehouse, "models/large_miss_risk")
    if train:
        fit_risk(
            compute_temperature_errors(*select_training_data(*history, cutoff)), path
        )
    holdout_errors = compute_temperature_errors(*select_holdout_data(*history, cutoff))
    return apply_risk(
        holdout_errors.select(
            *FORECAST_KEY, "temp_c", is_large_error().alias("large_miss")
        ),
        path,
    )


def running_bias_correction(
    spark: SparkSession, data_dir: str, *, weight: float = 0.2
) -> DataFrame:
    """Backtest, day by day, correcting each service by its recent bias in each zone."""
    return compute_running_corrections(read_errors(spark, data_dir), weight)
