"""Test how many times each row is shuffled by the jobs that write large tables."""

import pytest
from pyspark.sql import DataFrameWriter

from aftercast.queries import QUERIES
from aftercast.schemas import INPUT_SCHEMAS
from tests.building import make_forecast, make_report, write_tables
from tests.comparing import assert_matches_definition

ROWS = 5000
MANY_FORECASTS = [
    make_forecast(0, 1, service_id=n % 2, place_id=n, temp_c=n / 7) for n in range(ROWS)
]


def count_shuffled_rows(node) -> int:
    """Return the number of rows shuffled by an executed physical plan. Reused exchanges are counted once."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    records_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(node.children().apply(index))
        for index in range(node.children().size())
    )


@pytest.fixture
def shuffles(spark, tmp_path, monkeypatch):
    """Return a function that checks a query against its SQL definition and measures its shuffle volume.

    The function returns the number of rows shuffled by the query's writes, in multiples of ``ROWS``.
    """
    original_write = DataFrameWriter.parquet
    shuffled_row_counts = []

    def count_and_write(writer, *args):
        writer._df.collect()
        shuffled_row_counts.append(
            count_shuffled_rows(writer._df._jdf.queryExecution().executedPlan())
        )
        original_write(writer, *args)

    def run_query(name, **tables):
        data_dir = write_tables(
            tmp_path, {**dict.fromkeys(INPUT_SCHEMAS, ()), **tables}
        )
        assert_matches_definition(QUERIES[name](spark, data_dir), name, data_dir)
        return round(sum(shuffled_row_counts) / ROWS)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    return run_query


def test_writing_pairs_shuffles_each_forecast_twice(shuffles):
    forecasts = [
        *MANY_FORECASTS,
        *MANY_FORECASTS[:50],
        {**MANY_FORECASTS[0], "sub_desc": "amended"},
    ]
    assert (
        shuffles(
            "forecast_obs_pairs",
            forecasts=forecasts,
            observations=[make_report(0, temp_c=1.0)],
        )
        == 2
    )


def test_screening_shares_forecast_shuffles_between_both_scores(shuffles):
    reports = [make_report(0, temp_c=1.0)]
    assert (
        shuffles(
            "screened_observations_to_quality",
            forecasts=MANY_FORECASTS,
            observations=reports,
        )
        == 2
    )


def test_screening_shuffles_each_full_report_twice_before_quarantining_it(shuffles):
    reports = [make_report(0, station_id=None, uv_index=n / 7) for n in range(ROWS)] + [
        make_report(0, temp_c=1.0)
    ]
    assert (
        shuffles(
            "screened_observations_to_quality",
            forecasts=MANY_FORECASTS[:2],
            observations=reports,
        )
        == 3
    )
