"""Test each report query against a small, hand-computed example. All API responses and locations are synthetic."""

import math
from concurrent.futures import ThreadPoolExecutor

import pytest

from aftercast.queries import QUERIES
from aftercast.schemas import INPUT_SCHEMAS
from tests.building import (
    to_json_text,
    time_at,
    epoch_at,
    make_forecast,
    make_kma_item,
    make_kma_response,
    make_polygon,
    make_rectangle,
    make_report,
    write_tables,
)
from tests.comparing import assert_same_rows

DAY = time_at(0).date()
EXAMPLES = {}


def register_example(query: str, expected: list[tuple], **tables) -> None:
    EXAMPLES[query] = tables, expected


def make_landing_file(path: str, body="", landed: float = 0) -> dict:
    return {"file_path": path, "landed_at": time_at(landed), "body": to_json_text(body)}


def make_raw_kma_row(
    category: str, value: str | None, issue_hour: float = 0, nx: int = 1
) -> dict:
    timestamps = {"base_timestamp": time_at(issue_hour), "fcst_timestamp": time_at(2)}
    return {"category": category, "fcst_value": value, "nx": nx, "ny": 1, **timestamps}


def make_raw_owm_row(hours: float, **columns) -> dict:
    return {
        "lat": 0.0,
        "lon": 0.0,
        "current_dt": epoch_at(hours),
        "timezone_offset": 3600,
        **columns,
    }


def make_point_geojson(lon: float, lat: float) -> str:
    return to_json_text({"type": "Point", "coordinates": [lon, lat]})


def make_forecasts_with_errors(
    *errors: float, hour: float = 0, lead: float = 6, **columns
) -> list[dict]:
    """Build one forecast per error, each for a different place, assuming an observed temperature of zero degrees."""
    return [
        make_forecast(
            hour,
            hour + 1,
            hour - lead,
            place_id=place_id,
            temp_c=float(error),
            **columns,
        )
        for place_id, error in enumerate(errors)
    ]


def make_zero_temp_reports(*hours: float, zones=(1,)) -> list[dict]:
    return [
        make_report(hour, temp_c=0.0, zone_id=zone) for hour in hours for zone in zones
    ]


def make_hourly_tables(
    forecast_col: str, observed_col: str, *value_pairs: tuple
) -> dict[str, list[dict]]:
    """Build one forecast and one observation per consecutive hour from (forecast, observed) value pairs."""
    return {
        "forecasts": [
            make_forecast(hour, hour + 1, **{forecast_col: value})
            for hour, (value, _) in enumerate(value_pairs)
        ],
        "observations": [
            make_report(hour, **{observed_col: value})
            for hour, (_, value) in enumerate(value_pairs)
        ],
    }


KMA_FILE_PATH = "kma/ultrashort/kma_usfc_60_127_2022-01-01_14-30_KST.json"
NWS_FILE_PATHS = [
    f"nws/hourly/nws_hr_fc_{cell}_2022-01-01_0{hour}-10.json"
    for cell, hour in [("1_2", 0), ("1_2", 3), ("5_6", 1)]
]

register_example(
    "landing_name_catalog",
    [
        (KMA_FILE_PATH, "pending", "kma_usfc", "60_127", time_at(5.5), 1800),
        ("done/x", "done", "unknown", None, None, None),
    ],
    landing_files=[
        make_landing_file(KMA_FILE_PATH, landed=6),
        make_landing_file("done/x"),
    ],
)
register_example(
    "capture_gaps",
    [("nws", "1_2", time_at(1), time_at(3), 2)],
    landing_files=[make_landing_file(path) for path in NWS_FILE_PATHS],
)
register_example(
    "short_payload_screen",
    [
        ("nws/hourly/a", "nws", 14, True, "503", time_at(0)),
        (KMA_FILE_PATH, "kma", 999, False, None, time_at(0)),
    ],
    landing_files=[
        make_landing_file("nws/hourly/a", {"status": 503}),
        make_landing_file(KMA_FILE_PATH, "x" * 999),
        make_landing_file("nws/hourly/b", "é" * 500),
    ],
)
register_example(
    "kma_issue_slot_audit",
    [(KMA_FILE_PATH, time_at(5), "20220101", "1400", 2, 1, 1, 60, True)],
    landing_files=[
        make_landing_file(
            KMA_FILE_PATH,
            make_kma_response(
                make_kma_item(nx="61"), make_kma_item(baseTime="1300"), totalCount=60
            ),
        )
    ],
)
register_example(
    "nws_misfiled_payloads",
    [
        (path, path[21:24], 3, 2, NWS_FILE_PATHS[0], path == NWS_FILE_PATHS[2])
        for path in NWS_FILE_PATHS
    ],
    landing_files=[
        make_landing_file(path, "x" * 1000, landed)
        for landed, path in enumerate(NWS_FILE_PATHS)
    ],
)
register_example(
    "payload_schema_drift",
    [
        ("owm", "top", "minutely", 1, 1, time_at(2)),
        ("owm", "hourly", "fog", 2, 3, time_at(1)),
    ],
    landing_files=[
        make_landing_file("a", {"minutely": 1, "hourly": [{"fog": 1}] * 2}, 2),
        make_landing_file("b", {"hourly": [{"fog": 0}]}, 1),
    ],
)
register_example(
    "landing_batch_report",
    [
        ("owm", DAY, "not_json", 2, 3, "a"),
        ("nws", DAY, "missing_key", 1, 2, "nws/hourly/a"),
    ],
    landing_files=[
        make_landing_file("b", "é"),
        make_landing_file("a", "{"),
        make_landing_file("nws/hourly/a", {}),
        make_landing_file("done/c"),
    ],
)
register_example(
    "metno_changed_capture",
    [
        (
            "1_2",
            time_at(1),
            time_at(2),
            "metno/hourly/metno_hr_fc_1_2_2022-01-01_02-00.json",
            2,
        )
    ],
    metno_polls=[
        {
            "point_key": "1_2",
            "polled_at": time_at(poll_hour),
            "http_status": 200,
            "last_modified": last_modified,
            "body": "é",
        }
        for poll_hour, last_modified in [
            (2, "Sat, 01 Jan 2022 01:00:00 GMT"),
            (3, "Sat, 01 Jan 2022 00:00:00 GMT"),
        ]
    ],
)
METNO_SIX_HOUR_RAIN = {
    "next_6_hours": {
        "details": {"precipitation_amount": 3, "probability_of_precipitation": 40}
    }
}
METNO_TIMESTEPS = [
    {"time": "2022-01-01T01:00:00Z", "data": {}},
    {"time": "2022-01-01T02:00:00Z", "data": METNO_SIX_HOUR_RAIN},
]
METNO_SERIES = {
    "meta": {"updated_at": "2022-01-01T00:30:00Z"},
    "timeseries": METNO_TIMESTEPS,
}
register_example(
    "metno_forecast_load",
    [
        (
            "metno/hourly/a",
            1,
            2.0,
            1.0,
            time_at(0.5),
            time_at(2),
            time_at(8),
            1,
            None,
            None,
            None,
            0.5,
            0.4,
            None,
        )
    ],
    landing_files=[
        make_landing_file(
            "metno/hourly/a",
            {"geometry": {"coordinates": [1, 2]}, "properties": METNO_SERIES},
        )
    ],
)
register_example(
    "owm_alert_history",
    [
        (
            0.0,
            0.0,
            None,
            "Gale",
            time_at(3),
            time_at(7),
            time_at(0),
            time_at(1),
            2,
            ("Sea", "Wind"),
            180,
        )
    ],
    raw_owm=[
        make_raw_owm_row(
            poll_hour,
            alerts=[
                {
                    "event": "Gale",
                    "start_dt": epoch_at(3),
                    "end_dt": epoch_at(end_hour),
                    "tags": [tag],
                }
            ],
        )
        for poll_hour, end_hour, tag in [(0, 9, "Wind"), (1, 7, "Sea")]
    ],
)
NWS_VALIDITY = {
    "valid_times": "2022-01-01T00:00:00+00:00/P1DT1H",
    "periods": [{"start_time": time_at(h)} for h in (24, 25)],
}
register_example(
    "nws_issue_freshness",
    [
        ("cell", time_at(0), 2, 90, None, time_at(0), time_at(25), 1),
        ("cell", time_at(6), 0, None, time_at(0), None, None, 0),
    ],
    raw_nws=[
        *(
            {
                "geometry_json": "cell",
                "update_time": time_at(0),
                "generated_at": time_at(h),
                **NWS_VALIDITY,
            }
            for h in (1, 1.5)
        ),
        {"geometry_json": "cell", "update_time": time_at(6)},
    ],
)
NWS_PERIOD_VALUES = {
    "temperature": 50,
    "temperature_unit": "F",
    "wind_speed": "5 to 15 mph",
    "wind_direction": "NNE",
}
OWM_NEXT_DAY_FORECAST = [
    {
        "dt": epoch_at(35),
        "rain": 12.0,
        "temp": {"min": 273.15, "day": 275.15, "max": 278.15},
    }
]
register_example(
    "daily_extremes",
    [(0.0, 0.0, time_at(24).date(), 1, 1, 2, 1.0, 3.0, 1.0, 2.0)],
    raw_owm=[
        make_raw_owm_row(0, daily=OWM_NEXT_DAY_FORECAST),
        make_raw_owm_row(23, current_temp=274.15),
        make_raw_owm_row(40, current_temp=276.15),
    ],
)
register_example(
    "nearest_station_verification",
    [(0.0, 0.0, 1, 6371 * math.radians(0.1), 1, -1.0, 1.0)],
    raw_owm=[make_raw_owm_row(0, hourly=[{"dt": epoch_at(1), "temp": 273.15}])],
    observations=[
        make_report(
            1,
            station_id=n,
            geography_json=make_point_geojson(0, n / 10),
            temp_c=float(n),
        )
        for n in (1, 2)
    ],
)
POLYGON_WITH_HOLE = to_json_text(
    make_polygon(make_rectangle(0, 0, 4, 4), make_rectangle(1, 1, 3, 3))
)
register_example(
    "station_buddy_check",
    [(1, time_at(0), 3, 4, 9.0, 2.0, 7.0)],
    observations=[
        make_report(0, station_id=station, temp_c=temp)
        for station, temp in enumerate([-1.0, 1.0, 3.0, 9.0])
    ],
)
register_example(
    "stuck_thermometers",
    [(1, 4.0, time_at(0), time_at(9), 6)],
    observations=[make_report(hour, temp_c=4.0) for hour in (0, 1, 2, 3, 4, 9, 11)]
    + [make_report(10, temp_c=5.0)],
)
register_example(
    "observation_latency",
    [(3, DAY, 4, 0.25, 0.5, 0.75, time_at(30))],
    observations=[
        make_report(0, service_id=3, received_at=time_at(delay))
        for delay in (1, 1, 6, 7, 30)
    ],
)
register_example(
    "day_ahead_as_of",
    [(11, 1, time_at(0), time_at(1), time_at(-24), 24, 2, 1, 2.0, None, None, None)],
    forecasts=[
        make_forecast(0, 1, -lead, temp_c=temp)
        for lead, temp in [(30, 5.0), (24, 1.0), (24, 2.0), (23, 9.0)]
    ],
)
register_example(
    "forecast_revisions",
    [(11, 1, 1, 4, 1, 1.5, 3.0)],
    forecasts=[
        make_forecast(0, 1, issue_index - 9, temp_c=temp)
        for issue_index, temp in enumerate([0.0, 3.0, 1.0, 1.0, 2.0])
    ],
)
register_example(
    "verification_coverage",
    [
        (11, DAY, status, 1, 1, 0.25)
        for status in ("verified", "unobserved", "issued_late", "no_zone")
    ],
    forecasts=[
        make_forecast(0, 1),
        make_forecast(0, 1),
        make_forecast(1, 2),
        make_forecast(0, 1, 1),
        make_forecast(0, 1, 1, zone_id=None),
    ],
    observations=[make_report(0)],
)
register_example(
    "service_head_to_head",
    [(11, 12, 3, 1, 1, 1, 2.0, 3.0)],
    forecasts=make_forecasts_with_errors(1, -2, 3, 50)
    + make_forecasts_with_errors(5, 2, -2, service_id=12),
    observations=make_zero_temp_reports(0),
)
# Ensemble members 1 and 3, observed 0: CRPS = mean absolute error (2) - 0.5 * mean pairwise member distance (1).
register_example(
    "ensemble_crps",
    [(1, DAY, 1, 2.0, 2.0, 1.0, 1.5)],
    forecasts=make_forecasts_with_errors(1, 7)
    + make_forecasts_with_errors(9, lead=8)
    + make_forecasts_with_errors(3, service_id=12),
    observations=make_zero_temp_reports(0),
)
TWO_ZONE_TABLES = {
    "forecasts": make_forecasts_with_errors(1, 2)
    + make_forecasts_with_errors(-6, zone_id=2),
    "observations": make_zero_temp_reports(0, zones=(1, 2)),
    "zones": [
        dict(
            zone_id=zone, continent="C", country="A", cities=[{"level2": "Town"}] * zone
        )
        for zone in (1, 2)
    ],
}
register_example(
    "quality_geo_rollup",
    [
        (11, "world", None, None, None, 3, 2, -1.0, 3.0),
        (11, "continent", "C", None, None, 3, 2, -1.0, 3.0),
        (11, "country", "C", "A", None, 3, 2, -1.0, 3.0),
        (11, "zone", "C", "A", 1, 2, 1, 1.5, 1.5),
        (11, "zone", "C", "A", 2, 1, 1, -6.0, 6.0),
    ],
    **TWO_ZONE_TABLES,
)
register_example(
    "quality_by_city", [("A", None, "Town", 11, 3, 2, -1.0, 3.0)], **TWO_ZONE_TABLES
)
register_example(
    "zone_leaderboard",
    [(1, 1, 12, None, 24, 1.0, 2), (1, 2, 11, None, 24, 2.0, 2)],
    forecasts=[
        row
        for service, error, count in [
            (11, 2, 24),
            (12, -1, 24),
            (13, 0, 23),
            (14, 0, 24),
        ]
        for row in make_forecasts_with_errors(*[error] * count, service_id=service)
    ],
    observations=make_zero_temp_reports(0),
    services=[{"service_id": 14, "is_closed": True}],
)
register_example(
    "error_metrics_by_measure",
    [(11, "temp_c", 1, 2, -3.0, 4.0, 5.0, 7.0)],
    forecasts=make_forecasts_with_errors(1, -7, lead=24),
    observations=make_zero_temp_reports(0),
)
register_example(
    "wind_vector_error",
    [(11, 0, 1, 4.0, -3.0, 5.0, 4.0)],
    forecasts=[make_forecast(0, 1, wind_speed_ms=3.0, wind_dir_deg=360.0)],
    observations=[
        make_report(0, wind_speed_ms=speed, wind_dir_deg=90.0) for speed in (3.0, 5.0)
    ],
)
register_example(
    "condition_confusion",
    [
        (11, "rain", "rain", 1, 1.0, 0.25),
        (11, "rain", "snow", 3, 0.75, 0.75),
        (11, "snow", "snow", 1, 0.25, 1.0),
    ],
    **make_hourly_tables(
        "main_desc",
        "main_desc",
        ("Rain", " RAIN"),
        *[("Rain", "Snow")] * 3,
        ("Snow", "Snow"),
    ),
)
WEEK_APART_TABLES = {
    "forecasts": make_forecasts_with_errors(4, 6)
    + make_forecasts_with_errors(-8, hour=168),
    "observations": make_zero_temp_reports(0, 168),
}
register_example(
    "quality_rolling_week",
    [
        (11, 1, DAY, 2, 5.0, 2, 5.0, None, None),
        (11, 1, time_at(168).date(), 1, 8.0, 1, 8.0, 5.0, True),
    ],
    **WEEK_APART_TABLES,
)
register_example(
    "running_bias_correction",
    [
        (11, 1, DAY, 2, 5.0, 0.0, 5.0, 5.0),
        (11, 1, time_at(168).date(), 1, -8.0, 1.0, 8.0, 9.0),
    ],
    **WEEK_APART_TABLES,
)
register_example(
    "trusted_lead_horizon",
    [(11, 1, 3, 12, 3.0, 6)],
    forecasts=[
        row
        for lead, error, count in [(5, 2, 10), (6, 9, 9), (12, 3, 10), (18, 0, 10)]
        for row in make_forecasts_with_errors(*[error] * count, lead=lead)
    ],
    observations=make_zero_temp_reports(0),
)
HOURLY_PRECIPITATION_FORECAST = make_hourly_tables(
    "precipitation_prob",
    "precipitation_mm",
    (0.3, 0.0),
    (0.3, 1.0),
    (0.9, 0.0),
    (1.0, 2.0),
)
register_example(
    "rain_reliability",
    [(11, 3, 2, 1, 0.3, 0.5, 0.5), (11, 9, 2, 1, 0.95, 0.5, 0.5)],
    **HOURLY_PRECIPITATION_FORECAST,
)
# Of the four (wet, dry) pairs, the wet case has the higher probability in two and ties in one: AUC = 2.5 / 4.
register_example(
    "rain_roc_area", [(11, 0, 2, 2, 0.625)], **HOURLY_PRECIPITATION_FORECAST
)
register_example(
    "rain_contingency",
    [
        (11, 0.1, 2, 0, 1, 1, 1.0, 1 / 3, 2 / 3, 1 / 3),
        (11, 1.0, 1, 1, 0, 2, 0.5, 0.0, 0.5, 1 / 3),
        (11, 4.0, 0, 0, 0, 4, None, None, None, None),
    ],
    **make_hourly_tables(
        "precipitation_mm",
        "precipitation_mm",
        (1.0, 2.0),
        (0.5, 1.0),
        (0.1, 0.0),
        (0.0, 0.0),
    ),
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a result future for each selected example. Small jobs leave most cores idle, so they run concurrently."""
    root_dir = tmp_path_factory.mktemp("examples")

    def run_example(query):
        data_dir = write_tables(
            root_dir / query, dict.fromkeys(INPUT_SCHEMAS, ()) | EXAMPLES[query][0]
        )
        return QUERIES[query](spark, data_dir).toArrow()

    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {query: pool.submit(run_example, query) for query in selected_queries}


@pytest.mark.parametrize("query", EXAMPLES)
def test_query_matches_hand_computed_result(results, query):
    assert_same_rows(results[query].result(), EXAMPLES[query][1])
