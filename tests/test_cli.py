"""Test the command-line interface."""

from datetime import timezone

import pytest

from aftercast.cli import build_parser, main
from aftercast.queries import QUERIES
from tests.building import (
    time_at,
    make_kma_item,
    make_kma_response,
    write_landing_files,
)
from tests.comparing import collect_sorted_rows


def test_options_are_parsed_using_query_parameter_types():
    parse_args = build_parser().parse_args
    args = parse_args(["large_miss_risk", "--cutoff", "2022-01-01T06:00", "--no-train"])
    assert (args.cutoff, args.train, args.warehouse) == (
        time_at(6).replace(tzinfo=timezone.utc),
        False,
        None,
    )
    assert parse_args(["worst_misses", "--count", "5"]).count == 5
    assert parse_args(["miss_regions", "--limit-c", "0.75"]).limit_c == 0.75


def test_help_lists_every_query():
    assert set(QUERIES) <= set(build_parser().format_help().split())


def test_raises_when_required_data_dir_is_missing(spark):
    with pytest.raises(ValueError, match="needs a data folder"):
        main(["rain_brier"])


def test_loaded_files_can_be_queried_by_subsequent_command(
    spark, tmp_path, warehouse, capsys
):
    landing_dir = write_landing_files(
        tmp_path / "landing",
        {"kma/ultrashort/a.json": make_kma_response(make_kma_item("REH", "61"))},
    )
    main(["kma_forecast_load", "--landing", landing_dir, "--warehouse", warehouse])
    assert "REH" in capsys.readouterr().out
    statement = "SELECT new_path, fcst_value FROM raw_kma JOIN ledger USING (file_path)"
    main(
        [
            "sql",
            statement,
            "--warehouse",
            warehouse,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        ("kma/ultrashort/done/a.json", "61")
    ]
