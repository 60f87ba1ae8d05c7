"""Streaming jobs that maintain the latest forecast per target and update scores as observations arrive."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull

from aftercast.functions.columns import (
    max_columns,
    alias_columns,
    all_not_null,
    sum_columns,
)
from aftercast.functions.times import target_day, utc_day
from aftercast.operators.repeats import FINGERPRINT_FIELDS, fingerprint_rows
from aftercast.operators.rows import max_row_per_key, union_all
from aftercast.plans.scores.daily import (
    DAY_SPANS,
    ZONE_DAY,
    DailyQuality,
    Scope,
    days_within,
    last_days,
    spans_reached_by,
    widest_spans,
)
from aftercast.plans.scores.totals import ERROR_TOTAL_COLUMNS, bias, mae, rmse
from aftercast.plans.verification.issues import SERIES_KEY
from aftercast.plans.verification.pairs import FORECAST_KEY, filter_verifiable
from aftercast.schemas import (
    DATE,
    DOUBLE,
    FORECASTS,
    LONG,
    STRING,
    TIMESTAMP,
    double_fields,
    struct_of,
)
from aftercast.session import cached, create_local_df, run_concurrently
from aftercast.sources.inputs import stream_table
from aftercast.sources.scratch import resolve_warehouse_folder
from aftercast.sources.tables import AppendTable, Table
from aftercast.streaming.runner import run_stream

_VALUE_FIELDS = {
    **double_fields(
        "temp_c", "precipitation_mm", "precipitation_prob", "wind_speed_ms"
    ),
    "main_desc": STRING,
}

SCORING_INPUTS_SCHEMA = struct_of(
    **{name: FORECASTS[name].dataType for name in FORECAST_KEY},
    observed_at=TIMESTAMP,
    temp_c=DOUBLE,
    **FINGERPRINT_FIELDS,
    day=DATE,
)
LATEST_FORECASTS_SCHEMA = struct_of(
    service_id=LONG,
    place_id=LONG,
    target_start=TIMESTAMP,
    target_finish=TIMESTAMP,
    issued_at=TIMESTAMP,
    first_issued_at=TIMESTAMP,
    zone_id=LONG,
    **_VALUE_FIELDS,
    target_day=DATE,
)


class LatestForecasts:
    """Maintains the latest forecast row per service, place and target, regardless of arrival order."""

    def __init__(self, spark: SparkSession, warehouse: str):
        self.table = Table(
            spark,
            f"{warehouse}/latest_forecasts",
            LATEST_FORECASTS_SCHEMA,
            "target_day",
        )
        self.quarantine = AppendTable(
            spark, f"{warehouse}/forecasts_without_issue_time", FORECASTS
        )

    def apply(self, forecasts_df: DataFrame, batch: str) -> None:
        """Upsert a micro-batch into the affected ``target_day`` partitions and quarantine rows with no issue time."""
        valid_df = forecasts_df.filter(all_not_null("issued_at")).select(
            "*", *alias_columns(first_issued_at="issued_at"), target_day()
        )
        run_concurrently(
            self.table.spark,
            lambda: self.table.merge(valid_df, self._latest, batch),
            lambda: self.quarantine.append(
                forecasts_df.filter(isnull("issued_at")), batch
            ),
        )

    def read(self) -> DataFrame:
        """Return the latest forecasts, each with the earliest issue time for its target."""
        return self.table.read().drop("target_day")

    @staticmethod
    def _latest(forecasts_df: DataFrame) -> DataFrame:
        first_issued_at = F.min("first_issued_at").alias("first_issued_at")
        return max_row_per_key(
            forecasts_df,
            [*SERIES_KEY, "target_day"],
            ["issued_at", *_VALUE_FIELDS, "zone_id"],
            first_issued_at,
        )


def union_scoring_inputs(
    forecasts_df: DataFrame, observations_df: DataFrame
) -> DataFrame:
    """Union the scoring inputs of both streams so they share a checkpoint. Only observations have ``observed_at``."""
    forecast_inputs_df = fingerprint_rows(
        filter_verifiable(forecasts_df).filter(all_not_null("temp_c")),
        [*FORECAST_KEY, "temp_c"],
    )
    observation_inputs_df = fingerprint_rows(
        observations_df.filter(all_not_null("zone_id", "temp_c")),
        ["zone_id", "observed_at", "temp_c"],
    )
    return union_all([forecast_inputs_df, observation_inputs_df]).withColumn(
        "day", utc_day(coalesce("observed_at", "target_start"))
    )


def _split_scoring_inputs(inputs_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return inputs_df.filter(all_not_null("target_start")), inputs_df.filter(
        all_not_null("observed_at")
    )


class StreamingQualityScorer:
    """Incrementally maintains daily temperature scores that match a full recomputation after every micro-batch.

    Forecasts and observations are stored partitioned by day, so they can arrive in any order and arbitrarily late.
    A zone-day is rescored when a batch contains a forecast for it or an observation within its time span.
    """

    def __init__(self, spark: SparkSession, warehouse: str):
        self.quality = DailyQuality(spark, f"{warehouse}/live_quality")
        self._spark = spark
        self._inputs = AppendTable(
            spark, f"{warehouse}/live_quality_inputs", SCORING_INPUTS_SCHEMA, "day"
        )
        self._spans = Table(
            spark, f"{warehouse}/live_quality_spans", DAY_SPANS, "target_day"
        )
        self._reach = Table(
            spark,
            f"{warehouse}/live_quality_reach",
            struct_of(target_day=DATE, last_day=DATE),
        )

    def apply(self, inputs_df: DataFrame, batch: str) -> None:
        """Append the batch's forecasts and observations, and recompute the affected scores."""
        self._inputs.append(inputs_df, batch)
        forecasts_df, observations_df = _split_scoring_inputs(
            self._inputs.read([batch])
        )
        new_spans_df = widest_spans(forecasts_df)
        merge_spans = partial(self._widen_spans, new_spans_df, batch)
        if self._inputs.batches() == [batch]:
            run_concurrently(
                self._spark,
                merge_spans,
                partial(self.quality.build, forecasts_df, observations_df, batch),
            )
            return
        merge_spans()
        batch_days = list(map(date.fromisoformat, self._inputs.partitions([batch])))
        spans_df = self._spans.read(
            [
                day
                for day, last_day in self._reach.read().collect()
                if days_within({day: last_day}, batch_days)
            ]
        )
        changed_spans_df = spans_df.join(new_spans_df, ZONE_DAY, "left_semi")
        with cached(
            changed_spans_df.unionByName(spans_reached_by(observations_df, spans_df))
        ) as affected_spans_df:
            self._revise(Scope.of(affected_spans_df), batch)

    def _widen_spans(self, spans_df: DataFrame, batch: str) -> None:
        """Upsert the spans and record the last day they cover for each target day, so reads can prune partitions."""
        last_days_df = create_local_df(
            self._spark, last_days(spans_df).items(), self._reach.schema
        )
        run_concurrently(
            self._spark,
            lambda: self._spans.merge(spans_df, widest_spans, batch),
            lambda: self._reach.merge(
                last_days_df,
                lambda df: df.groupBy("target_day").agg(*max_columns("last_day")),
                batch,
            ),
        )

    def read(self) -> DataFrame:
        """Return the scores per service and target day, aggregated across all zones."""
        totals_df = (
            self.quality.table.read()
            .groupBy("service_id", "target_day")
            .agg(*sum_columns(*ERROR_TOTAL_COLUMNS))
        )
        return totals_df.select(
            "service_id", "target_day", "errors", bias(), mae(), rmse()
        )

    def _revise(self, scope: Scope, batch: str) -> None:
        days = days_within(
            scope.last_days, map(date.fromisoformat, self._inputs.partitions())
        )
        self.quality.revise(
            *_split_scoring_inputs(self._inputs.read(partitions=days)), scope, batch
        )


def stream_latest_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream all forecasts and return the latest one per service, place and target."""
    warehouse_dir = resolve_warehouse_folder(spark, warehouse)
    latest_forecasts = LatestForecasts(spark, warehouse_dir)
    run_stream(
        stream_table(spark, data_dir, "forecasts"),
        latest_forecasts.apply,
        f"{warehouse_dir}/checkpoints/latest_issues",
        every,
    )
    return latest_forecasts.read()


def stream_daily_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream all forecasts and observations and return each service's daily temperature scores."""
    warehouse_dir = resolve_warehouse_folder(spark, warehouse)
    scorer = StreamingQualityScorer(spark, warehouse_dir)
    inputs_df = union_scoring_inputs(
        stream_table(spark, data_dir, "forecasts"),
        stream_table(spark, data_dir, "observations"),
    )
    run_stream(
        inputs_df, scorer.apply, f"{warehouse_dir}/checkpoints/live_quality", every
    )
    return scorer.read()
