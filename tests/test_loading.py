"""Test loads from a real landing directory, including reruns and interruptions. The malformed files are synthetic."""

import os
import re
from datetime import timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from aftercast.plans.ingest.audits import (
    capture_gaps,
    landing_name_catalog,
    nws_misfiled_payloads,
)
from aftercast.plans.ingest.capture import capture_changes
from aftercast.plans.ingest.ledger import Ledger, landing_file_routing, explode_faults
from aftercast.plans.ingest.loading import (
    FeedLoader,
    kma_forecast_load,
    kma_lost_item_replay,
    kma_observation_load,
    load_feeds,
)
from aftercast.plans.raw.layout import compact_raw_table, kma_target_range_read
from aftercast.schemas import INT, STRING, struct_of
from aftercast.sources import kma
from aftercast.sources.landing import read_landed
from aftercast.sources.tables import AppendTable, Table
from tests.awkward import generate_edge_case_tables
from tests.building import (
    to_json_text,
    time_at,
    epoch_at,
    make_input_df,
    make_kma_item,
    make_kma_response,
    recording_reads,
    stopping_before,
    write_landing_files,
    write_tables,
)
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows

BAD_KMA_ITEM = make_kma_item(fcstTime="2500")
KMA_FILES = {
    "kma/ultrashort/sound.json": make_kma_response(
        make_kma_item(), make_kma_item(fcstTime="0800")
    ),
    "kma/ultrashort/bad item.json": make_kma_response(
        make_kma_item("REH", "60"), BAD_KMA_ITEM, make_kma_item("SKY", "3")
    ),
    "kma/ultrashort/empty.json": "",
    "kma/ultrashort/done/earlier.json": make_kma_response(make_kma_item("VEC", "90")),
}


@pytest.fixture
def places(tmp_path, warehouse):
    return {
        "landing": write_landing_files(tmp_path / "landing", KMA_FILES),
        "warehouse": warehouse,
    }


def test_load_partitions_by_target_year_and_quarantines_invalid_files(
    spark, places, warehouse
):
    loaded_df = kma_forecast_load(spark, None, **places)
    assert collect_sorted_rows(loaded_df, "category", "fcst_year") == [
        ("REH", 2022),
        ("T1H", 2021),
        ("T1H", 2022),
    ]
    assert sorted(folder.name for folder in Path(warehouse).glob("raw_kma/f*")) == [
        "fcst_year=2021",
        "fcst_year=2022",
    ]
    assert collect_sorted_rows(
        Ledger(spark, warehouse).quarantine(), "file_path", "reason", "body"
    ) == [
        (
            "kma/ultrashort/bad item.json",
            "bad_item",
            to_json_text(KMA_FILES["kma/ultrashort/bad item.json"]),
        ),
        ("kma/ultrashort/empty.json", "not_json", ""),
    ]


def test_rerun_loads_only_new_files_regardless_of_mtime(spark, places, warehouse):
    for _ in range(2):
        assert kma_forecast_load(spark, None, **places).count() == 3
    assert len(Ledger(spark, warehouse).batches()) == 1
    write_landing_files(
        Path(places["landing"]),
        {"kma/ultrashort/late.json": make_kma_response(make_kma_item())},
    )
    os.utime(f"{places['landing']}/kma/ultrashort/late.json", (1000, 1000))
    assert kma_forecast_load(spark, None, **places).count() == 4


def make_unreadable(path: str) -> None:
    """Extend a file sparsely past the maximum row size so that reading it fails, preserving its mtime."""
    original_stat = os.stat(path)
    os.truncate(path, 2**31 + 1)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_rerun_does_not_read_already_loaded_files(spark, places):
    kma_forecast_load(spark, None, **places)
    make_unreadable(f"{places['landing']}/kma/ultrashort/sound.json")
    write_landing_files(
        Path(places["landing"]),
        {"kma/ultrashort/new.json": make_kma_response(make_kma_item())},
    )
    os.utime(f"{places['landing']}/kma/ultrashort/new.json", (1000, 1000))
    assert kma_forecast_load(spark, None, **places).count() == 4


@pytest.mark.parametrize(
    "job, rows",
    [
        (landing_file_routing, 3),
        (kma_lost_item_replay, 1),
        (nws_misfiled_payloads, 0),
        (capture_gaps, 0),
    ],
)
def test_job_does_not_read_unrelated_files(spark, places, job, rows):
    for path in ("metno/hourly/a.json", "kma/ultrashort/invalid/a.json", "done/a.json"):
        make_unreadable(
            f"{write_landing_files(Path(places['landing']), {path: ''})}/{path}"
        )
    assert len(job(spark, None, landing=places["landing"]).collect()) == rows


def test_hidden_and_special_file_names_are_included_except_drafts(spark, tmp_path):
    names = ["a.json", "_b.json", ".c.json", "d [1] *%20.json.gz", ".aftercast-draft-1"]
    landing = write_landing_files(
        tmp_path,
        {
            f"kma/ultrashort/{name}": make_kma_response(make_kma_item())
            for name in names
        },
    )
    expected = [(f"kma/ultrashort/{name}",) for name in names[:-1]]
    for job in (kma_forecast_load, landing_name_catalog):
        assert_same_rows(
            job(spark, None, landing=landing).select("file_path"), expected
        )


def test_repaired_file_is_reloaded_without_duplicates(spark, tmp_path, warehouse):
    def write_and_load(day, name, *items):
        landing = write_landing_files(
            tmp_path / "landing", {f"kma/ultrashort/{name}": make_kma_response(*items)}
        )
        os.utime(f"{landing}/kma/ultrashort/{name}", (epoch_at(24 * day),) * 2)
        loaded_df = kma_forecast_load(spark, None, landing=landing, warehouse=warehouse)
        return [
            index
            for (index,) in collect_sorted_rows(
                loaded_df.filter("file_path LIKE '%/a'"), "item_index"
            )
        ]

    ledger = Ledger(spark, warehouse)
    valid_item = make_kma_item()
    assert write_and_load(0, "a", valid_item, BAD_KMA_ITEM, valid_item, valid_item) == [
        0
    ]
    assert write_and_load(1, "a", valid_item, valid_item, BAD_KMA_ITEM, valid_item) == [
        0,
        1,
    ]
    assert collect_sorted_rows(explode_faults(ledger.quarantine()), "json_path") == [
        ("$.response.body.items.item[2]",)
    ]
    assert write_and_load(2, "a", *[valid_item] * 4) == [0, 1, 2, 3]
    assert ledger.quarantine().count() == 0
    assert (
        write_and_load(3, "a", *[valid_item] * 5)
        == write_and_load(3, "b")
        == write_and_load(3, "c")
        == [0, 1, 2, 3]
    )
    entry_df = ledger.entries().filter("file_path LIKE '%/a'")
    assert collect_sorted_rows(
        entry_df, "first_reason", "attempts", "reason", "rows_loaded"
    ) == [("bad_item", 3, None, 4)]


def test_load_after_200_days_reads_one_ledger_partition(spark, warehouse):
    files = [
        {
            "file_path": f"kma/ultrashort/{n}",
            "landed_at": time_at(24 * min(n, 199)),
            "body": "",
        }
        for n in range(202)
    ]
    loader = FeedLoader(spark, warehouse, [kma.FORECASTS])
    for num_landed in (200, 201, 202):
        with recording_reads("ledger") as partitions_read:
            loader.load(make_input_df(spark, "landing_files", files[:num_landed]))
    assert partitions_read == {f"listed_day={time_at(24 * 199).date()}"}
    assert loader.ledger.entries().count() == 202


@pytest.mark.parametrize("table", ["raw_kma", "quarantine", "ledger"])
def test_interrupted_load_recovers_without_data_loss_or_duplicates(
    spark, places, warehouse, table
):
    with stopping_before(table):
        kma_forecast_load(spark, None, **places)
    assert FeedLoader(spark, warehouse, []).rows(kma.FORECASTS).count() == 0
    assert kma_forecast_load(spark, None, **places).count() == 3
    assert Ledger(spark, warehouse).quarantine().count() == 2


def test_loading_creates_nothing_in_the_landing_area(spark, places):
    paths_before = set(Path(places["landing"]).rglob("*"))
    load_feeds(
        spark,
        None,
        places["landing"],
        places["warehouse"],
        kma.FORECASTS,
        kma.OBSERVATION_FEED,
    )
    assert set(Path(places["landing"]).rglob("*")) == paths_before


def test_missing_landing_folder_is_an_error_but_an_empty_one_is_not(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        kma_forecast_load(spark, None, landing=str(tmp_path / "misspelt"))
    assert kma_forecast_load(spark, None, landing=str(tmp_path)).count() == 0


def test_landing_folder_matches_landing_files_table(spark, tmp_path):
    bodies = {
        row["file_path"]: row["body"]
        for row in generate_edge_case_tables()["landing_files"]
    }
    assert_same_rows(
        read_landed(spark, None, write_landing_files(tmp_path, bodies)).drop(
            "landed_at"
        ),
        bodies.items(),
    )


def test_routing_records_each_file_once_and_reports_destination_conflicts(
    spark, places, warehouse
):
    write_landing_files(
        Path(places["landing"]),
        {"a.json": "oops", "kma/ultrashort/earlier.json": make_kma_response()},
    )
    for _ in range(2):
        destinations = dict(
            collect_sorted_rows(
                landing_file_routing(spark, None, **places), "file_path", "new_path"
            )
        )
        assert (
            Ledger(spark, f"{warehouse}/routing").entries().count()
            == len(destinations)
            == 5
        )
    assert destinations["a.json"] == "invalid/a.json"
    blocked_moves = Table(
        spark, f"{warehouse}/routing/blocked_moves", struct_of(file_path=STRING)
    )
    assert collect_sorted_rows(blocked_moves.read()) == [
        ("kma/ultrashort/earlier.json",)
    ]


def test_replay_recovers_lost_items_once_and_quarantines_invalid_item(
    spark, places, warehouse
):
    kma_forecast_load(spark, None, **places)
    for _ in range(2):
        assert collect_sorted_rows(
            kma_lost_item_replay(spark, None, **places), "item_index", "category"
        ) == [(2, "SKY")]
    assert kma_forecast_load(spark, None, **places).count() == 4
    quarantined_items = AppendTable(
        spark,
        f"{warehouse}/quarantined_items",
        struct_of(file_path=STRING, item_index=INT),
    )
    assert collect_sorted_rows(quarantined_items.read()) == [
        ("kma/ultrashort/bad item.json", 1)
    ]


def test_load_after_replay_writes_no_duplicates(spark, places):
    kma_lost_item_replay(spark, None, **places)
    rows = collect_sorted_rows(
        kma_forecast_load(spark, None, on_bad_item="drop_item", **places),
        "file_path",
        "item_index",
    )
    assert len(rows) == len(set(rows)) == 4


def test_later_loads_merge_kma_observations_into_existing_rows(
    spark, tmp_path, warehouse
):
    def write_and_load(name, *items):
        landing = write_landing_files(
            tmp_path / "landing",
            {f"kma/obs/60_127/{name}.json": make_kma_response(*items)},
        )
        return kma_observation_load(spark, None, landing=landing, warehouse=warehouse)

    write_and_load(
        "first", make_kma_item(obsrValue="9"), make_kma_item("REH", obsrValue="55")
    )
    with stopping_before("kma_observations"):
        write_and_load("second", make_kma_item(obsrValue="10"))
    for _ in range(2):
        observations_df = write_and_load("third", make_kma_item(obsrValue="8"))
        assert collect_sorted_rows(
            observations_df, "temp_c", "humidity_pct", "files"
        ) == [(10.0, 55.0, 3)]


def test_capture_writes_each_version_once_and_resumes_from_stored_timestamps(
    spark, tmp_path, warehouse
):
    def make_poll(hours, version):
        last_modified = time_at(version).strftime("%a, %d %b %Y %H:%M:%S GMT")
        response = {
            "http_status": 200,
            "last_modified": last_modified,
            "body": f"version {version}",
        }
        return {"point_key": "1_2", "polled_at": time_at(hours), **response}

    def run_capture(*polls):
        return capture_changes(
            make_input_df(spark, "metno_polls", polls), str(tmp_path), warehouse
        )

    run_capture(make_poll(1, 0), make_poll(2, 0), make_poll(3, 2))
    later_polls = [make_poll(3, 2), make_poll(4, 2), make_poll(5, 1), make_poll(6, 5)]
    with stopping_before("metno_newest_versions"):
        run_capture(*later_polls)
    assert collect_sorted_rows(run_capture(*later_polls), "polled_at") == [
        (time_at(1),),
        (time_at(3),),
        (time_at(6),),
    ]
    assert {
        file.name: file.read_text() for file in (tmp_path / "metno/hourly").iterdir()
    } == {
        f"metno_hr_fc_1_2_2022-01-01_{hour:02}-00.json": f"version {version}"
        for hour, version in [(1, 0), (3, 2), (6, 5)]
    }
    run_capture(make_poll(6.01, 6))
    assert (
        tmp_path / "metno/hourly/metno_hr_fc_1_2_2022-01-01_06-00.json"
    ).read_text() == "version 6"


def make_raw_kma_row(category, value, target_hour=6):
    timestamps = {"base_timestamp": time_at(5), "fcst_timestamp": time_at(target_hour)}
    return {
        "category": category,
        "fcst_value": value,
        "nx": 60,
        "ny": 127,
        **timestamps,
    }


def test_compaction_is_idempotent(spark, warehouse):
    raw_df = make_input_df(
        spark,
        "raw_kma",
        [make_raw_kma_row("T1H", "1")] * 3 + [make_raw_kma_row("T1H", " 1"), {}, {}],
    )
    compacted_df = compact_raw_table(raw_df, warehouse)
    assert collect_sorted_rows(compacted_df, "copies") == [(1,), (2,), (3,)]
    assert_same_rows(compact_raw_table(compacted_df, warehouse), compacted_df)


@pytest.mark.parametrize(
    "start, end, years, count",
    [(0, 24, "2022 2022", 2), (-2, 0, "2021 2021", 1), (-2, 1, "2021 2022", 2)],
)
def test_range_read_prunes_year_partitions(spark, tmp_path, start, end, years, count):
    data_dir = write_tables(
        tmp_path,
        {
            "raw_kma": [
                make_raw_kma_row("T1H", "1", target_hour)
                for target_hour in (-1, 0, 23, 24)
            ]
        },
    )
    start_time, end_time = (
        time_at(hours).replace(tzinfo=timezone.utc) for hours in (start, end)
    )
    result_df = kma_target_range_read(spark, data_dir, start=start_time, end=end_time)
    partition_filters = (
        get_physical_plan(result_df).split("PartitionFilters")[1].split("]")[0]
    )
    assert re.findall(r"[<>]= (\d+)", partition_filters) == years.split()
    assert result_df.count() == count
