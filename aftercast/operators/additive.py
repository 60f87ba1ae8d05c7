"""An additive model of group effects, fitted with aggregations and applied with joins.

The prediction is the global mean plus one effect per term. Terms are fitted sequentially on the residuals
of earlier terms: each effect is the group's mean residual, shrunk towards zero for small groups. Groups
not seen in training have zero effect, so every row gets a prediction.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from aftercast.functions.columns import alias_columns
from aftercast.operators.rows import union_all
from aftercast.schemas import DOUBLE, LONG, STRING, struct_of
from aftercast.sources.scratch import materialise
from aftercast.sources.tables import Table, load_model_table

_OVERALL_TERM = "overall"


@dataclass(frozen=True)
class Term:
    """A term with one effect per combination of integer ``features``, shrunk by a pseudo-count of ``prior_rows``."""

    features: tuple[str, ...]
    prior_rows: float = 0.0

    @property
    def name(self) -> str:
        """The term's label in a saved model."""
        return " x ".join(self.features)


def _add_effects(df: DataFrame, term: Term, effects: DataFrame) -> DataFrame:
    joined = df.join(
        effects.select(*term.features, "effect"), list(term.features), "left"
    )
    return joined.withColumn(
        "prediction", col("prediction") + coalesce("effect", lit(0.0))
    ).drop("effect")


class AdditiveModel:
    """An additive model over the given terms, persisted at ``path`` as a table of effects."""

    def __init__(self, spark: SparkSession, path: str, terms: Sequence[Term]):
        self._terms = terms
        self._features = list(
            dict.fromkeys(name for term in terms for name in term.features)
        )
        self.table = Table(
            spark,
            path,
            struct_of(
                term=STRING, **dict.fromkeys(self._features, LONG), effect=DOUBLE
            ),
        )

    def fit(self, training_df: DataFrame, target: Column) -> None:
        """Fit and save the model. The training data is scanned once and pre-aggregated by feature combination."""
        aggregates = materialise(
            training_df.groupBy(*self._features).agg(
                *alias_columns(rows=count("*"), total=F.sum(target))
            )
        )
        global_mean = aggregates.agg(
            coalesce(F.sum("total") / F.sum("rows"), lit(0.0)).alias("effect")
        )
        fitted_effects = [global_mean.withColumn("term", lit(_OVERALL_TERM))]
        aggregates = aggregates.withColumn(
            "prediction", lit(global_mean.first().effect)
        )
        residual_sum = F.sum(col("total") - col("rows") * col("prediction"))
        for term in self._terms:
            effects = aggregates.groupBy(*term.features).agg(
                (residual_sum / (F.sum("rows") + term.prior_rows)).alias("effect")
            )
            fitted_effects.append(effects.withColumn("term", lit(term.name)))
            aggregates = _add_effects(aggregates, term, effects)
        self.table.replace(union_all(fitted_effects))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column using the saved model. ``df`` must contain the model's feature columns."""
        effects = load_model_table(df.sparkSession, self.table.path, self.table.schema)
        global_mean = effects.filter(col("term") == _OVERALL_TERM).first()
        df = df.withColumn("prediction", lit(global_mean.effect))
        for term in self._terms:
            df = _add_effects(df, term, effects.filter(col("term") == term.name))
        return df
