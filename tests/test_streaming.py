"""Test streaming queries with incremental, out-of-order and duplicate input, and recovery after a failure."""

import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from aftercast.plans.ingest.ledger import RAW_FEEDS, Ledger
from aftercast.plans.ingest.loading import FeedLoader
from aftercast.queries import QUERIES
from aftercast.schemas import INPUT_SCHEMAS
from aftercast.streaming.forecasts import (
    LatestForecasts,
    StreamingQualityScorer,
    union_scoring_inputs,
)
from aftercast.streaming.ingest import VersionTracker, stream_landing_ingest
from aftercast.streaming.observations import UptimeTracker
from tests.awkward import generate_edge_case_tables
from tests.building import (
    time_at,
    make_forecast,
    make_input_df,
    recording_reads,
    make_report,
    stopping_before,
    write_landing_files,
    write_tables,
)
from tests.comparing import (
    assert_matches_definition,
    assert_same_rows,
    run_sql_definition,
    collect_sorted_rows,
)

# Maps each streaming query to its input tables and the last table written in each micro-batch.
STREAMS = {
    "stream_landing_ingest": (["landing_files"], "ledger"),
    "stream_kma_wide": (["raw_kma"], "wide_kma"),
    "stream_metno_versions": (["metno_polls"], "metno_points"),
    "stream_zone_means": (["observations"], "zone_windows"),
    "stream_station_uptime": (["observations"], "station_periods"),
    "stream_latest_forecast": (["forecasts"], "latest_forecasts"),
    "stream_daily_quality": (["forecasts", "observations"], "live_quality"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_full_batch_result(spark, tmp_path, warehouse, name):
    inputs, last_table = STREAMS[name]
    tables = generate_edge_case_tables()

    def write_input_chunk(chunk_index):
        return write_tables(
            tmp_path / "data",
            {table: tables[table][chunk_index::3] for table in inputs},
        )

    write_tables(
        tmp_path / "data", {table: () for table in INPUT_SCHEMAS if table not in inputs}
    )
    QUERIES[name](spark, write_input_chunk(0), warehouse=warehouse)
    with stopping_before(last_table):
        QUERIES[name](spark, write_input_chunk(1), warehouse=warehouse)
    data_dir = write_input_chunk(2)
    assert_matches_definition(
        QUERIES[name](spark, data_dir, warehouse=warehouse), name, data_dir
    )


def test_streams_landing_directory_into_raw_tables(
    spark, tmp_path, warehouse, awkward_dir
):
    files = generate_edge_case_tables()["landing_files"]
    for file_batch in (files[::2], files[1::2]):
        landing_dir = write_landing_files(
            tmp_path / "landing",
            {file["file_path"]: file["body"] for file in file_batch},
        )
        ledger_df = stream_landing_ingest(
            spark, None, landing=landing_dir, warehouse=warehouse
        )
    assert_matches_definition(ledger_df, "stream_landing_ingest", awkward_dir)
    loader = FeedLoader(spark, warehouse, RAW_FEEDS)
    raw_row_counts = [(feed.provider, loader.rows(feed).count()) for feed in RAW_FEEDS]
    assert_same_rows(ledger_df.groupBy("provider").sum("rows_loaded"), raw_row_counts)
    assert_same_rows(
        loader.ledger.quarantine().select("file_path"),
        ledger_df.dropna().select("file_path"),
    )


def test_empty_file_arriving_mid_stream_is_recorded_in_ledger(
    spark, tmp_path, warehouse
):
    session = spark.newSession()
    ledger = Ledger(spark, warehouse)
    path_kwargs = {
        "landing": write_landing_files(tmp_path / "landing", {"first.json": "{}"}),
        "warehouse": warehouse,
    }

    def wait_for_batches(batch_count):
        deadline = time.monotonic() + 120
        while (
            len(ledger.batches()) < batch_count
            and not stream_future.done()
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(
            stream_landing_ingest, session, None, every="1 second", **path_kwargs
        )
        wait_for_batches(1)
        write_landing_files(tmp_path / "landing", {"nws/hourly/_empty.json": ""})
        wait_for_batches(2)
        for stream in session.streams.active:
            stream.stop()
    assert collect_sorted_rows(ledger.entries(), "reason") == [
        ("missing_key",),
        ("not_json",),
    ]


def test_batch_prunes_span_partitions_with_200_days_of_history(spark, warehouse):
    def make_batch_df(forecasts=(), reports=()):
        return union_scoring_inputs(
            make_input_df(spark, "forecasts", forecasts),
            make_input_df(spark, "observations", reports),
        )

    scorer = StreamingQualityScorer(spark, warehouse)
    scorer.apply(
        make_batch_df(
            [
                make_forecast(24 * day + 12, 24 * day + 36, temp_c=1.0)
                for day in range(200)
            ]
        ),
        "history",
    )
    with recording_reads("live_quality_spans") as partitions_read:
        scorer.apply(
            make_batch_df(reports=[make_report(24 * 9 + 3, temp_c=0.0)]), "next"
        )
    assert partitions_read == {"target_day=2022-01-09", "target_day=2022-01-10"}
    assert collect_sorted_rows(scorer.read(), "target_day", "mae") == [
        (time_at(24 * 8).date(), 1.0)
    ]


def test_deduplicates_versions_across_batches(spark, warehouse, awkward_dir):
    tracker = VersionTracker(spark, warehouse)
    polls = generate_edge_case_tables()["metno_polls"]
    for batch_index, batch_polls in enumerate((polls[::2], polls)):
        tracker.apply(
            make_input_df(spark, "metno_polls", batch_polls), f"batch{batch_index}"
        )
    dated_polls = (
        run_sql_definition("dated_polls", awkward_dir)
        .select(["point_key", "modified_at"])
        .drop_null()
    )
    assert_same_rows(
        tracker.versions.read().select("point_key", "modified_at"),
        set(collect_sorted_rows(dated_polls)),
    )


def test_late_report_merges_periods_across_month_boundary(spark, warehouse):
    tracker = UptimeTracker(spark, warehouse)
    tracker.apply(
        make_input_df(
            spark, "observations", [make_report(-2), make_report(4), make_report(7.01)]
        ),
        "first",
    )
    assert tracker.read().count() == 3
    tracker.apply(
        make_input_df(spark, "observations", [make_report(1), make_report(4)]), "second"
    )
    assert_same_rows(
        tracker.read(),
        [
            (1, time_at(-2), time_at(4), 3, None),
            (1, time_at(7.01), time_at(7.01), 1, 180),
        ],
    )


def test_forecast_and_reports_may_arrive_in_any_order(spark, warehouse):
    scorer = StreamingQualityScorer(spark, warehouse)

    def apply_and_collect(batch_id, forecasts=(), reports=()):
        scorer.apply(
            union_scoring_inputs(
                make_input_df(spark, "forecasts", forecasts),
                make_input_df(spark, "observations", reports),
            ),
            batch_id,
        )
        return collect_sorted_rows(scorer.read(), "errors", "bias")

    assert apply_and_collect("first", reports=[make_report(23, temp_c=1.0)]) == []
    assert apply_and_collect(
        "second", forecasts=[make_forecast(22, 28, temp_c=5.0)]
    ) == [(1, 4.0)]
    assert apply_and_collect(
        "third", reports=[make_report(27, temp_c=3.0), make_report(28, temp_c=99.0)]
    ) == [(1, 3.0)]


def test_forecasts_without_an_issue_time_are_quarantined(spark, warehouse):
    latest_forecasts = LatestForecasts(spark, warehouse)
    latest_forecasts.apply(
        make_input_df(
            spark,
            "forecasts",
            [make_forecast(0, 1), make_forecast(1, 2, issued_at=None)],
        ),
        "first",
    )
    assert collect_sorted_rows(latest_forecasts.read(), "target_start") == [
        (time_at(0),)
    ]
    assert collect_sorted_rows(latest_forecasts.quarantine.read(), "target_start") == [
        (time_at(1),)
    ]
