"""Test how a load partitions its files across tasks. All responses, valid and malformed, are synthetic."""

import pytest
from pyspark.sql.functions import spark_partition_id

from aftercast.plans.ingest.ledger import RAW_FEEDS
from aftercast.plans.ingest.loading import FeedLoader
from aftercast.queries import QUERIES
from aftercast.session import cached
from tests.building import (
    to_json_text,
    time_at,
    make_input_df,
    make_kma_item,
    make_kma_response,
    make_nws_response,
    make_owm_response,
    write_tables,
)
from tests.comparing import collect_sorted_rows

NUM_FILES = 60
RESPONSES = {
    "kma": ("kma/ultrashort/", make_kma_response(make_kma_item())),
    "nws": ("nws/hourly/", make_nws_response()),
    "owm": ("", make_owm_response()),
}


def make_response_files(provider, landed=0):
    folder, body = RESPONSES[provider]
    return [
        {
            "file_path": f"{folder}{n}.json",
            "landed_at": time_at(landed),
            "body": to_json_text(body),
        }
        for n in range(NUM_FILES)
    ]


@pytest.fixture
def shares(monkeypatch):
    """Record the file count per partition for each parsed feed, with thresholds lowered to simulate large inputs."""
    partition_sizes = []

    def count_and_cache(parsed_df):
        counts_df = parsed_df.persist().groupBy(spark_partition_id()).count()
        partition_sizes.append(
            [num_files for (num_files,) in collect_sorted_rows(counts_df, "count")]
        )
        return cached(parsed_df)

    monkeypatch.setattr("aftercast.sources.landing._SMALLEST_SPLIT_BYTES", 0)
    monkeypatch.setattr("aftercast.sources.landing.FILES_PER_TASK", 2)
    monkeypatch.setattr("aftercast.plans.ingest.loading.cached", count_and_cache)
    return partition_sizes


def test_redelivered_files_are_parsed_in_small_partitions(spark, warehouse, shares):
    loader = FeedLoader(spark, warehouse, RAW_FEEDS)
    for files in (
        [{**file, "body": ""} for file in make_response_files("kma")],
        make_response_files("kma", landed=1),
    ):
        shares.clear()
        loader.load(make_input_df(spark, "landing_files", files).coalesce(1))
    assert (
        max(num_files for partition_sizes in shares for num_files in partition_sizes)
        <= 7
    )
    assert (
        collect_sorted_rows(loader.file_states(), "attempts", "reason", "rows_stored")
        == [(2, None, 1)] * NUM_FILES
    )


def test_each_backlog_day_parses_only_its_own_feeds_in_small_partitions(
    spark, tmp_path, shares
):
    tables = {
        "raw_kma": (),
        "landing_files": make_response_files("nws")
        + make_response_files("kma", landed=24),
    }
    metrics_df = QUERIES["incremental_load_cycle"](
        spark, write_tables(tmp_path, tables)
    )
    assert collect_sorted_rows(metrics_df, "kma_rows", "nws_rows") == [
        (0, NUM_FILES),
        (NUM_FILES, 0),
    ]
    assert list(map(sum, shares)) == [NUM_FILES, NUM_FILES]
    assert max(map(max, shares)) <= 7
