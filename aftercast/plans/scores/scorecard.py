"""User-defined accuracy scorecard: weighted hit rates based on a tolerance for each measure."""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from importlib import resources
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from aftercast.functions.columns import alias_columns, sum_columns
from aftercast.functions.values import round_for_comparison
from aftercast.plans.verification.pairs import pair_forecasts, read_history
from aftercast.schemas import AMOUNT_MEASURES


@dataclass(frozen=True)
class Criterion:
    """A forecast of ``measure`` is a hit if it is within ``tolerance`` of the observed mean."""

    measure: str
    tolerance: float
    weight: float

    def __post_init__(self):
        if self.measure not in AMOUNT_MEASURES:
            raise ValueError(
                f"unknown measure {self.measure!r}; choose among {', '.join(AMOUNT_MEASURES)}"
            )
        if not (0 <= self.tolerance < math.inf and 0 <= self.weight < math.inf):
            raise ValueError(
                f"tolerance and weight of {self.measure} must be finite and not negative"
            )


def read_criteria(path: str | None = None) -> list[Criterion]:
    """Read a JSON list of objects with measure, tolerance and weight from ``path``, or from the bundled default."""
    source = (
        Path(path) if path else resources.files(__package__) / "default_scorecard.json"
    )
    criteria = [
        Criterion(**entry) for entry in json.loads(source.read_text(encoding="utf-8"))
    ]
    if not criteria or len({criterion.measure for criterion in criteria}) < len(
        criteria
    ):
        raise ValueError("a definition lists at least one measure, and each only once")
    return criteria


def build_scorecard(pairs: DataFrame, criteria: Sequence[Criterion]) -> DataFrame:
    """Compute each service's hit rate for every criterion it has pairs for, plus their weighted mean as "overall"."""

    def count_hits(criterion: Criterion) -> Column:
        abs_error = F.abs(col(criterion.measure) - col(f"obs_{criterion.measure}"))
        return struct(
            *alias_columns(
                measure=lit(criterion.measure),
                weight=lit(float(criterion.weight)),
                pairs=count(abs_error),
                hits=count_if(round_for_comparison(abs_error) <= criterion.tolerance),
            )
        )

    weighted_hit_rate = try_divide(
        F.sum(col("weight") * col("hits") / col("pairs")), F.sum("weight")
    )
    score = when(grouping("measure") == 1, weighted_hit_rate).otherwise(
        F.sum("hits") / F.sum("pairs")
    )
    return (
        pairs.groupBy("service_id")
        .agg(array(*map(count_hits, criteria)).alias("counts"))
        .select("service_id", inline("counts"))
        .filter(col("pairs") > 0)
        .groupingSets(
            [["service_id", "measure"], ["service_id"]], "service_id", "measure"
        )
        .agg(*sum_columns("pairs", "hits"), score.alias("score"))
        .select(
            "service_id",
            coalesce("measure", lit("overall")).alias("metric"),
            "pairs",
            "hits",
            "score",
        )
    )


def custom_metric_scorecard(
    spark: SparkSession, data_dir: str, *, definition: str | None = None
) -> DataFrame:
    """Score each service using the tolerances and weights in the JSON file ``definition``."""
    criteria = read_criteria(definition)
    measures = [criterion.measure for criterion in criteria]
    return build_scorecard(
        pair_forecasts(*read_history(spark, data_dir), measures), criteria
    )
