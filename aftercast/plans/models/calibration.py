"""Calibrate each service's forecast precipitation probability against the observed frequency."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor

from aftercast.functions.columns import alias_columns
from aftercast.operators.isotonic import fit_isotonic_regression
from aftercast.operators.joins import skew_safe_join
from aftercast.operators.rows import union_all
from aftercast.operators.series import with_preceding_max
from aftercast.plans.models.training import (
    DEFAULT_CUTOFF,
    select_holdout_data,
    select_training_data,
)
from aftercast.plans.scores.rain import count_outcomes_by_probability
from aftercast.plans.verification.pairs import (
    deduplicate_forecasts,
    build_rain_cases,
    read_history,
)
from aftercast.schemas import DOUBLE, LONG, struct_of
from aftercast.sources.scratch import resolve_table_path
from aftercast.sources.tables import Table, load_model_table

CALIBRATION_SCHEMA = struct_of(
    service_id=LONG,
    precipitation_prob=DOUBLE,
    cases=LONG,
    wet_share=DOUBLE,
    calibrated_prob=DOUBLE,
)

_CALIBRATION_KEY = ["service_id", "precipitation_prob"]
_NUM_PROBABILITY_BUCKETS = 1024


def fit_calibration(cases: DataFrame, path: str) -> DataFrame:
    """Fit a non-decreasing mapping from forecast probability to observed frequency per service, then save and return it."""
    fitted_df = fit_isotonic_regression(
        count_outcomes_by_probability(cases), *_CALIBRATION_KEY, "cases", "wet_cases"
    )
    table = Table(cases.sparkSession, path, CALIBRATION_SCHEMA)
    table.replace(
        fitted_df.select(
            "*",
            *alias_columns(
                wet_share=col("wet_cases") / col("cases"), calibrated_prob="fitted"
            ),
        )
    )
    return table.read()


def apply_calibration(forecasts: DataFrame, path: str) -> DataFrame:
    """Add ``calibrated_prob`` using the saved mapping.

    A probability not seen in training uses the calibrated value of the nearest lower one that was, falling
    back to the service's minimum. Services without a mapping keep their original probabilities.
    """
    mapping = load_model_table(forecasts.sparkSession, path, CALIBRATION_SCHEMA).select(
        *_CALIBRATION_KEY, "calibrated_prob"
    )
    service_minimums = mapping.groupBy("service_id").agg(
        F.min("calibrated_prob").alias("lowest")
    )
    probability = col("precipitation_prob")
    distinct_probs = (
        union_all(
            [
                mapping,
                forecasts.select(*_CALIBRATION_KEY).filter(probability.isNotNull()),
            ]
        )
        .groupBy(*_CALIBRATION_KEY)
        .agg(F.max("calibrated_prob").alias("own"))
    )
    filled_df = with_preceding_max(
        distinct_probs,
        ["service_id"],
        [probability],
        floor(probability * _NUM_PROBABILITY_BUCKETS),
        "own",
    )
    calibrated_prob = coalesce("own", "earlier_max", "lowest", probability).alias(
        "calibrated_prob"
    )
    lookup_df = filled_df.join(service_minimums, "service_id", "left").select(
        *_CALIBRATION_KEY, calibrated_prob
    )
    return skew_safe_join(forecasts, lookup_df, _CALIBRATION_KEY, "left").select(
        *forecasts.columns, "calibrated_prob"
    )


def rain_probability_calibration(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Fit and return each service's calibration curve, using the cases that ended by ``cutoff``."""
    cases = build_rain_cases(
        *select_training_data(*read_history(spark, data_dir), cutoff)
    )
    return fit_calibration(
        cases, resolve_table_path(spark, warehouse, "models/rain_calibration")
    )


def calibrated_rain_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
    train: bool = True,
) -> DataFrame:
    """Return the precipitation probabilities issued since ``cutoff`` with their calibrated values.

    If ``train`` is false, the mapping saved in the warehouse is applied without refitting.
    """
    history = read_history(spark, data_dir)
    path = resolve_table_path(spark, warehouse, "models/rain_calibration")
    if train:
        fit_calibration(build_rain_cases(*select_training_data(*history, cutoff)), path)
    holdout_forecasts, _ = select_holdout_data(*history, cutoff)
    valid_forecasts = holdout_forecasts.filter(col("precipitation_prob").between(0, 1))
    return apply_calibration(
        deduplicate_forecasts(valid_forecasts, ["precipitation_prob"]), path
    )
