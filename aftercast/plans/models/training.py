"""Split history into training and holdout sets at a cutoff time to prevent data leakage."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

DEFAULT_CUTOFF = datetime(2022, 1, 1, tzinfo=timezone.utc)


def select_training_data(
    forecasts: DataFrame, observations: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the forecasts whose target interval ended by ``cutoff`` and the observations that can verify them."""
    return forecasts.filter(col("target_finish") <= cutoff), observations.filter(
        col("observed_at") < cutoff
    )


def select_holdout_data(
    forecasts: DataFrame, observations: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return the forecasts issued at or after ``cutoff`` and the observations that can verify them."""
    return forecasts.filter(col("issued_at") >= cutoff), observations.filter(
        col("observed_at") >= cutoff
    )
