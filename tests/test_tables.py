"""Test table storage: idempotent commits, failure recovery and partition-level rewrites."""

from pathlib import Path
from unittest import mock

import pytest

from aftercast.functions.columns import sum_columns
from aftercast.schemas import INT, LONG, STRING, struct_of
from aftercast.session import create_local_df
from aftercast.sources.scratch import materialise, create_scratch_folder
from aftercast.sources.tables import AppendTable, Table
from tests.building import stopping_before
from tests.comparing import assert_same_rows, collect_sorted_rows

SCHEMA = struct_of(key=STRING, amount=LONG, year=INT)


@pytest.fixture
def make(spark):
    return lambda *rows: create_local_df(spark, rows, SCHEMA)


def add_up(rows):
    return rows.groupBy("key", "year").agg(*sum_columns("amount"))


def test_unwritten_table_is_empty(spark, warehouse):
    df = Table(spark, warehouse, SCHEMA, "year").read()
    assert (df.columns, df.count()) == (SCHEMA.names, 0)


def test_batch_append_is_idempotent(spark, warehouse, make):
    table = AppendTable(spark, warehouse, SCHEMA, "year")
    for batch_id in ("first", "second", "first"):
        table.append(make((batch_id, 1, 2021), (batch_id, 2, None)), batch_id)
    assert table.batches() == ["first", "second"]
    assert table.read().count() == 4
    assert collect_sorted_rows(table.read(["second"], [2021])) == [("second", 1, 2021)]


def test_append_unseen_returns_same_rows_on_replay(spark, warehouse, make):
    table = AppendTable(spark, warehouse, SCHEMA, "year")
    table.append_unseen(make(("a", None, 2021), (None, 1, None)), "first")
    second_batch_df = make(
        ("a", None, 2021), (None, 1, None), ("b", 1, 2021), ("b", 1, 2021)
    )
    for _ in range(2):
        assert collect_sorted_rows(table.append_unseen(second_batch_df, "second")) == [
            ("b", 1, 2021)
        ]


def test_merge_rewrites_only_affected_partitions(spark, warehouse, make):
    table = Table(spark, warehouse, SCHEMA, "year")
    table.replace(make(("a", 1, 2021), ("a", 2, 2022), ("a", 3, None)))
    unaffected_files = table.read([2021]).inputFiles()
    for _ in range(2):
        table.merge(make(("a", 10, 2022), ("b", 5, None)), add_up, "changes")
    assert_same_rows(
        table.read(), [("a", 1, 2021), ("a", 12, 2022), ("a", 3, None), ("b", 5, None)]
    )
    assert table.read([2021]).inputFiles() == unaffected_files
    assert [Path(folder).parent.name[:9] for folder in table.superseded()] == [
        "year=2022",
        "year=__HI",
    ]


@pytest.mark.parametrize("partition", ["year", None])
def test_interrupted_merge_leaves_table_unchanged_and_can_be_retried(
    spark, warehouse, make, partition
):
    table = Table(spark, f"{warehouse}/amounts", SCHEMA, partition)
    table.replace(make(("a", 1, 2021)))
    with stopping_before("amounts"):
        table.merge(make(("a", 10, 2021)), add_up, "changes")
    assert collect_sorted_rows(table.read()) == [("a", 1, 2021)]
    table.merge(make(("a", 10, 2021)), add_up, "changes")
    assert collect_sorted_rows(table.read()) == [("a", 11, 2021)]


def test_replace_clears_targeted_partition_with_no_new_rows(spark, warehouse, make):
    table = Table(spark, warehouse, SCHEMA, "year")
    table.replace(make(("a", 1, 2020), ("a", 1, 2021)))
    table.replace(make(("a", 1, 2022)), covering=[2021, 2022])
    assert collect_sorted_rows(table.read(), "year") == [(2020,), (2022,)]


def test_failed_validation_keeps_previous_version(spark, warehouse, make):
    def fail_validation(written_df):
        raise ValueError(collect_sorted_rows(written_df, "key"))

    table = Table(spark, warehouse, SCHEMA, "year")
    table.replace(make(("old", 1, 2021)))
    with pytest.raises(ValueError, match=r"^\[\('new',\)\]$"):
        table.replace(make(("new", 1, 2021)), check=fail_validation)
    assert collect_sorted_rows(table.read(), "key") == [("old",)]


def test_rejects_path_traversal_in_batch_name(spark, warehouse, make):
    with pytest.raises(ValueError, match="batch name"):
        AppendTable(spark, warehouse, SCHEMA).append(make(), "../elsewhere")


def test_materialise_writes_to_shared_checkpoint_dir(spark, make):
    (file_path,) = materialise(make(("a", 1, 2021)).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session)
