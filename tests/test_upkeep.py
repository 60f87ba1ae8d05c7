"""Test jobs that persist tables between runs: parameters, reruns, late data and failure recovery."""

import json
from datetime import timezone

import pytest

from aftercast.plans.raw.layout import kma_raw_compaction, kma_target_range_read
from aftercast.plans.runs.providers import (
    kma_landing_to_quality,
    owm_landing_to_quality,
    raw_to_quality,
)
from aftercast.plans.runs.screening import (
    QUARANTINED_REPORTS_SCHEMA,
    screened_observations_to_quality,
)
from aftercast.plans.scores.scorecard import custom_metric_scorecard, read_criteria
from aftercast.plans.verification.pairs import forecast_obs_pairs
from aftercast.schemas import INPUT_SCHEMAS
from aftercast.sources.tables import Table
from tests.awkward import generate_edge_case_tables
from tests.building import (
    time_at,
    make_forecast,
    make_report,
    stopping_before,
    write_tables,
)
from tests.comparing import (
    assert_matches_definition,
    assert_same_rows,
    collect_sorted_rows,
)


@pytest.fixture
def history(tmp_path):
    """Seed a data directory with dimension tables and return a function that appends rows and returns its path."""
    dimensions = {
        name: rows
        for name, rows in generate_edge_case_tables().items()
        if name in ("zones", "services")
    }
    write_tables(tmp_path, dimensions)
    return lambda **tables: write_tables(tmp_path, tables)


def utc_time_at(hours):
    return time_at(hours).replace(tzinfo=timezone.utc)


@pytest.mark.parametrize(
    "query",
    [kma_raw_compaction, kma_target_range_read, forecast_obs_pairs],
)
def test_rebuild_drops_rows_removed_from_source(
    spark, awkward_dir, tmp_path, warehouse, query
):
    assert query(spark, awkward_dir, warehouse=warehouse).count() > 0
    assert (
        query(
            spark,
            write_tables(tmp_path, dict.fromkeys(INPUT_SCHEMAS, ())),
            warehouse=warehouse,
        ).count()
        == 0
    )


def test_screening_accounts_for_every_report(spark, history, warehouse):
    reports = [
        make_report(0, station_id=station, temp_c=temp_c)
        for station, temp_c in [(1, 0.0), (2, 50.0), (3, 9.0)]
    ]
    reports += [
        make_report(0, station_id=2, temp_c=2.0, received_at=time_at(1)),
        make_report(0, station_id=None, temp_c=4.0),
    ]
    reports += [
        make_report(0, station_id=4),
        make_report(0, station_id=5, zone_id=None, temp_c=1.0),
    ]
    data_dir = history(
        forecasts=[make_forecast(0, 1, temp_c=3.0)], observations=reports * 2
    )
    assert collect_sorted_rows(
        screened_observations_to_quality(spark, data_dir, warehouse=warehouse)
    ) == [(11, 1, 1, 10.0, 1, 2.0)]
    quarantined_df = Table(
        spark,
        f"{warehouse}/set_aside_observations",
        QUARANTINED_REPORTS_SCHEMA,
        "observed_day",
    ).read()
    expected_reasons = {
        2: "superseded",
        3: "outlier",
        None: "no_station",
        4: "no_temperature",
        5: "no_zone",
    }
    assert_same_rows(
        quarantined_df.select("station_id", "reason"), expected_reasons.items()
    )


@pytest.mark.parametrize("query", [kma_target_range_read])
def test_reuses_persisted_table_without_source_data(
    spark, awkward_dir, warehouse, query
):
    query(spark, awkward_dir, warehouse=warehouse)
    assert_matches_definition(
        query(spark, None, warehouse=warehouse, rebuild=False),
        query.__name__,
        awkward_dir,
    )


def test_scorecard_applies_user_defined_criteria(spark, history, tmp_path):
    criteria = [
        {"measure": "temp_c", "tolerance": 0.3, "weight": 3},
        {"measure": "uv_index", "tolerance": 0, "weight": 1},
    ]
    (tmp_path / "card.json").write_text(json.dumps(criteria))
    data_dir = history(
        forecasts=[make_forecast(0, 1, temp_c=0.4, uv_index=2.0)],
        observations=[make_report(0, temp_c=0.1, uv_index=1.0)],
    )
    scores_df = custom_metric_scorecard(
        spark, data_dir, definition=str(tmp_path / "card.json")
    )
    assert collect_sorted_rows(scores_df, "metric", "score") == [
        ("overall", 0.75),
        ("temp_c", 1.0),
        ("uv_index", 0.0),
    ]


@pytest.mark.parametrize(
    "fault",
    [{"measure": "mood"}, {"tolerance": -1}, {"weight": -0.1}, {"measure": "temp_c"}],
)
def test_rejects_invalid_scorecard_definition(tmp_path, fault):
    valid_criterion = {"measure": "temp_c", "tolerance": 1, "weight": 1}
    (tmp_path / "card.json").write_text(
        json.dumps(
            [valid_criterion, {**valid_criterion, "measure": "uv_index", **fault}]
        )
    )
    with pytest.raises(ValueError):
        read_criteria(str(tmp_path / "card.json"))


@pytest.mark.parametrize(
    "query, stages",
    [
        (owm_landing_to_quality, ["ledger", "owm_readings", "owm_quality"]),
        (kma_landing_to_quality, ["ledger", "kma_forecasts", "kma_quality"]),
        (raw_to_quality, ["hourly_temperatures", "places_without_zone"]),
        (screened_observations_to_quality, ["clean_observations", "screened_quality"]),
    ],
)
def test_pipeline_recovers_from_failure_at_each_stage(
    spark, awkward_dir, warehouse, query, stages
):
    for stage in stages:
        with stopping_before(stage):
            query(spark, awkward_dir, warehouse=warehouse)
    assert_matches_definition(
        query(spark, awkward_dir, warehouse=warehouse), query.__name__, awkward_dir
    )
