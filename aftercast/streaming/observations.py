"""Streaming aggregations over station reports: sliding-window zone means and station uptime periods."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lag

from aftercast.functions.columns import alias_columns, all_not_null, sum_columns
from aftercast.functions.times import (
    HOUR,
    MINUTE,
    elapsed_units,
    first_day,
    add_duration,
    truncate_timestamp,
    utc_day,
)
from aftercast.operators.averaging import MeasureAverager
from aftercast.operators.repeats import FINGERPRINT_FIELDS, fingerprint_rows
from aftercast.operators.rows import merge_spans
from aftercast.schemas import DATE, DOUBLE, LONG, TIMESTAMP, double_fields, struct_of
from aftercast.sources.inputs import stream_table
from aftercast.sources.scratch import resolve_warehouse_folder
from aftercast.sources.tables import AppendTable, Table
from aftercast.streaming.runner import run_stream

_AVERAGING = MeasureAverager(["temp_c", "precipitation_mm", "wind_speed_ms"])
_WINDOW_FIELDS = {"zone_id": LONG, "window_start": TIMESTAMP, "window_end": TIMESTAMP}
_REPORT_FIELDS = {
    "zone_id": LONG,
    "observed_at": TIMESTAMP,
    "received_at": TIMESTAMP,
    **double_fields(*_AVERAGING.measures),
}

SEEN_REPORTS_SCHEMA = struct_of(
    **_REPORT_FIELDS, **FINGERPRINT_FIELDS, observed_day=DATE
)
WINDOW_TOTALS_SCHEMA = struct_of(
    **_WINDOW_FIELDS,
    **{name: DOUBLE if name.endswith("_sum") else LONG for name in _AVERAGING.totals},
    late_reports=LONG,
    window_day=DATE,
)
REPORT_TIMES_SCHEMA = struct_of(
    station_id=LONG, observed_at=TIMESTAMP, observed_day=DATE
)
UPTIMES_SCHEMA = struct_of(
    station_id=LONG,
    period_start=TIMESTAMP,
    period_end=TIMESTAMP,
    report_times=LONG,
    end_month=DATE,
)


class SlidingWindowMeans:
    """Maintains mean observations per zone over ``hours``-hour windows that start on the hour and slide hourly."""

    def __init__(self, spark: SparkSession, warehouse: str, hours: int = 3):
        self.table = Table(
            spark, f"{warehouse}/zone_windows", WINDOW_TOTALS_SCHEMA, "window_day"
        )
        self._seen = AppendTable(
            spark,
            f"{warehouse}/zone_window_reports",
            SEEN_REPORTS_SCHEMA,
            "observed_day",
        )
        self._hours = hours

    def apply(self, reports_df: DataFrame, batch: str) -> None:
        """Deduplicate reports and add the new ones to their window totals, no matter how late they arrive."""
        fingerprinted_df = fingerprint_rows(
            reports_df.filter(all_not_null("zone_id")), list(_REPORT_FIELDS)
        )
        new_reports_df = self._seen.append_unseen(
            fingerprinted_df.withColumn("observed_day", utc_day("observed_at")), batch
        )
        partial_totals_df = _AVERAGING.tally(
            new_reports_df, "zone_id", "observed_at", "received_at"
        )
        window_starts = array(
            *[
                add_duration(truncate_timestamp("observed_at", HOUR), -offset * HOUR)
                for offset in range(self._hours)
            ]
        )
        updates_df = (
            partial_totals_df.withColumn("window_start", explode(window_starts))
            .withColumn("window_end", add_duration("window_start", self._hours * HOUR))
            .withColumn(
                "late_reports", (col("received_at") >= col("window_end")).cast("bigint")
            )
            .withColumn("window_day", utc_day("window_start"))
        )
        self.table.merge(updates_df, self._add_up, batch)

    def read(self) -> DataFrame:
        """Return the current means and the number of reports that arrived after their window closed."""
        return _AVERAGING.means(self.table.read()).select(
            *_WINDOW_FIELDS, "reports", "late_reports", *_AVERAGING.measures
        )

    @staticmethod
    def _add_up(totals_df: DataFrame) -> DataFrame:
        return totals_df.groupBy(*_WINDOW_FIELDS, "window_day").agg(
            *sum_columns(*_AVERAGING.totals, "late_reports")
        )


class UptimeTracker:
    """Sessionizes each station's reports into uptime periods with no gap longer than ``max_gap_hours``.

    Periods are partitioned by end month. A report can only affect periods that end at most one maximum gap
    before it, or later, so earlier partitions are not rewritten.
    """

    def __init__(self, spark: SparkSession, warehouse: str, max_gap_hours: int = 3):
        self.table = Table(
            spark, f"{warehouse}/station_periods", UPTIMES_SCHEMA, "end_month"
        )
        self._seen = AppendTable(
            spark,
            f"{warehouse}/station_report_times",
            REPORT_TIMES_SCHEMA,
            "observed_day",
        )
        self._silence = max_gap_hours * HOUR

    def apply(self, reports_df: DataFrame, batch: str) -> None:
        """Extend, merge or create uptime periods from previously unseen report times."""
        dated_df = reports_df.filter(all_not_null("station_id")).withColumn(
            "observed_day", utc_day("observed_at")
        )
        new_times_df = self._seen.append_unseen(dated_df, batch)
        (first_month,) = new_times_df.agg(
            first_day(
                utc_day(add_duration(F.min("observed_at"), -self._silence)), "month"
            )
        ).first()
        if first_month is None:
            return
        affected_months = [
            month for month in self.table.partitions() if month >= str(first_month)
        ]
        # Pre-aggregate into buckets as wide as the maximum gap: times in one bucket always belong to the same period.
        spans_df = new_times_df.groupBy(
            "station_id", truncate_timestamp("observed_at", self._silence).alias("slot")
        ).agg(
            *alias_columns(
                period_start=F.min("observed_at"),
                period_end=F.max("observed_at"),
                report_times=count("*"),
            )
        )
        spans_df = spans_df.drop("slot").unionByName(
            self.table.read(affected_months).drop("end_month")
        )
        periods_df = merge_spans(
            spans_df,
            ["station_id"],
            "period_start",
            "period_end",
            self._silence,
            *sum_columns("report_times"),
        )
        periods_df = periods_df.withColumn(
            "end_month", first_day(utc_day("period_end"), "month")
        )
        self.table.replace(periods_df, batch, covering=affected_months)

    def read(self) -> DataFrame:
        """Return the uptime periods, each with the duration of the preceding outage."""
        previous_end = lag("period_end").over(
            Window.partitionBy("station_id").orderBy("period_start")
        )
        periods_df = self.table.read().drop("end_month")
        return periods_df.withColumn(
            "outage_before_minutes", elapsed_units(previous_end, "period_start", MINUTE)
        )


def stream_zone_means(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream all reports and return mean observations per zone over three-hour sliding windows."""
    warehouse_dir = resolve_warehouse_folder(spark, warehouse)
    window_means = SlidingWindowMeans(spark, warehouse_dir)
    run_stream(
        stream_table(spark, data_dir, "observations"),
        window_means.apply,
        f"{warehouse_dir}/checkpoints/zone_windows",
        every,
    )
    return window_means.read()


def stream_station_uptime(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream all reports and return each station's uptime periods and the outages between them."""
    warehouse_dir = resolve_warehouse_folder(spark, warehouse)
    tracker = UptimeTracker(spark, warehouse_dir)
    # Prune columns on the stream itself: a projection inside the batch handler is not pushed down to the scan.
    report_times_df = stream_table(spark, data_dir, "observations").select(
        "station_id", "observed_at"
    )
    run_stream(
        report_times_df, tracker.apply, f"{warehouse_dir}/checkpoints/uptime", every
    )
    return tracker.read()
