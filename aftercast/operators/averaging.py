"""Average weather reports using additive partial aggregates.

Numeric measures use the arithmetic mean, directions the circular mean, and text descriptions the mode.
Reports are first converted to partial aggregates that can be merged by summing, so any grouping
(by hour, interval or micro-batch) can pre-aggregate them before the shuffle.

Each distinct description is counted in its own row, which avoids collecting a list per group.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    col,
    degrees,
    hypot,
    lit,
    posexplode,
    try_divide,
    when,
)

from aftercast.functions.columns import all_not_null
from aftercast.functions.values import normalised
from aftercast.schemas import TEXT_MEASURES

_DIRECTION_COLUMN = "wind_dir_deg"

# Below this mean resultant length, the directions cancel out and the circular mean is undefined.
_MIN_VECTOR_LENGTH = 1e-9


def _mean_direction() -> Column:
    east = f"{_DIRECTION_COLUMN}_east"
    north = f"{_DIRECTION_COLUMN}_north"
    length = try_divide(hypot(east, north), f"{_DIRECTION_COLUMN}_count")
    angle = degrees(atan2(east, north))
    # Do not wrap tiny negative angles, or floating-point error would turn 0 into 360.
    return when(
        length >= _MIN_VECTOR_LENGTH,
        when(angle < -1e-10, angle + 360).otherwise(F.abs(angle)),
    )


@dataclass(frozen=True)
class MeasureAverager:
    """Average the given ``measures``: call ``tally``, sum ``totals`` grouped by ``labels``, then call ``means``."""

    measures: Sequence[str]

    @property
    def labels(self) -> list[str]:
        """The partial aggregate columns to group by."""
        return ["text_measure", "text"] if self._texts else []

    @property
    def totals(self) -> list[str]:
        """The partial aggregate columns to sum."""
        return ["reports", *self._amounts()]

    def tally(self, reports: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Return ``passthrough_columns``, labels and totals, with one row per report plus one per description."""
        amount_exprs = [f"{expr} AS {name}" for name, expr in self._amounts().items()]
        partials = reports.selectExpr(
            *passthrough_columns, *self._texts, "1L AS reports", *amount_exprs
        )
        if not self._texts:
            return partials
        exploded_texts = posexplode(
            array(lit(""), *map(normalised, self._texts))
        ).alias(*self.labels)
        first_row_amounts = [
            f"if(text_measure = 0, {name}, NULL) AS {name}" for name in self._amounts()
        ]
        return (
            partials.select("*", exploded_texts)
            .filter(all_not_null("text"))
            .selectExpr(
                *passthrough_columns, *self.labels, "reports", *first_row_amounts
            )
        )

    def means(self, aggregates: DataFrame, prefix: str = "") -> DataFrame:
        """Return one row per group with its totals and each measure's mean, named ``prefix`` plus the measure."""
        if self._texts:
            aggregates = self._pick_commonest(aggregates)
        return aggregates.withColumns(
            {prefix + measure: self._mean(measure) for measure in self.measures}
        )

    @property
    def _texts(self) -> list[str]:
        return [measure for measure in self.measures if measure in TEXT_MEASURES]

    def _amounts(self) -> dict[str, str]:
        """Map each numeric total column to the SQL expression for one report's contribution to it."""
        amounts = {}
        for measure in (
            measure for measure in self.measures if measure not in TEXT_MEASURES
        ):
            amounts[f"{measure}_count"] = f"bigint({measure} IS NOT NULL)"
            if measure == _DIRECTION_COLUMN:
                amounts[f"{measure}_east"] = f"sin(radians({measure}))"
                amounts[f"{measure}_north"] = f"cos(radians({measure}))"
            else:
                amounts[f"{measure}_sum"] = measure
        return amounts

    def _pick_commonest(self, aggregates: DataFrame) -> DataFrame:
        keys = [
            name for name in aggregates.columns if name not in self.labels + self.totals
        ]
        total_exprs = [
            f"sum(if(text_measure = 0, {name}, NULL)) AS {name}" for name in self.totals
        ]
        mode_exprs = [
            f"min(if(text_measure = {index}, struct(-reports AS rarity, text), NULL)).text AS {measure}_commonest"
            for index, measure in enumerate(self._texts, start=1)
        ]
        return aggregates.groupBy(*keys).agg(*map(F.expr, total_exprs + mode_exprs))

    def _mean(self, measure: str) -> Column:
        if measure in TEXT_MEASURES:
            return col(f"{measure}_commonest")
        return (
            _mean_direction()
            if measure == _DIRECTION_COLUMN
            else try_divide(f"{measure}_sum", f"{measure}_count")
        )
