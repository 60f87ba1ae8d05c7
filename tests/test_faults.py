"""Test strict type validation and the fault details recorded in quarantine. The malformed documents are synthetic."""

import pytest

from aftercast.plans.ingest.ledger import (
    RAW_FEEDS,
    landing_fault_diagnosis,
    explode_faults,
)
from aftercast.plans.ingest.loading import FeedLoader
from tests.building import (
    to_json_text,
    time_at,
    make_kma_item,
    make_kma_response,
    make_landed_df,
    make_nws_response,
    make_owm_response,
)
from tests.comparing import (
    assert_matches_definition,
    assert_same_rows,
    collect_sorted_rows,
)

PERIOD = "$.properties.periods[0]"
ITEM = "$.response.body.items.item"
TRAILING_GARBAGE = [
    '],"closed":true} <html>',
    '],"more":[1',
    "]}",
    ",null",
    ',{"a":""}',
    "}",
    " x",
    ',"a":1',
]

# Each case is (folder, body, rejection reason, JSON type found at each invalid path).
FAULT_CASES = [
    *(
        ("", make_owm_response(temp=text), "bad_type", {"$.current.temp": "string"})
        for text in ("NaN", "Infinity", "1d")
    ),
    (
        "",
        make_owm_response(temp="0x1p3", uvi=""),
        "bad_type",
        {"$.current.temp": "string", "$.current.uvi": "string"},
    ),
    (
        "",
        to_json_text(make_owm_response(temp=777)).replace("777", "1e999"),
        "bad_type",
        {"$.current.temp": "number"},
    ),
    (
        "",
        make_owm_response(dt=12.0, sunset=2**63),
        "bad_type",
        {"$.current.dt": "number", "$.current.sunset": "number"},
    ),
    (
        "",
        make_owm_response(rain=[], weather={}),
        "bad_type",
        {"$.current.rain": "array", "$.current.weather": "object"},
    ),
    (
        "",
        {"current": {}, "hourly": [None, {"rain": {"1h": True}}]},
        "bad_type",
        {"$.hourly[1].rain.1h": "boolean"},
    ),
    (
        "",
        {**make_owm_response(), "alerts": [{"tags": ["a", 1, []]}]},
        "bad_type",
        {"$.alerts[0].tags[2]": "array"},
    ),
    (
        "",
        {"current": None, "lat": "north"},
        "missing_key",
        {"$.current": "null", "$.hourly": "absent"},
    ),
    (
        "",
        [make_owm_response()],
        "missing_key",
        {"$.current": "absent", "$.hourly": "absent"},
    ),
    ("", "null", "missing_key", {"$.current": "absent", "$.hourly": "absent"}),
    (
        "",
        make_owm_response(
            temp=" +2.5e1",
            dt="-7",
            extra={"a": "NaN"},
            weather=[{"main": '["\\', "icon": 4}],
        ),
        None,
        {},
    ),
    *(
        ("", to_json_text(make_owm_response()) + suffix, "not_json", {"$": None})
        for suffix in TRAILING_GARBAGE
    ),
    *(
        (
            "nws/hourly/",
            make_nws_response(startTime=time),
            "bad_type",
            {f"{PERIOD}.startTime": "string"},
        )
        for time in ("12:30", "2022", "2022-01-01T12:30:00", "2022-02-30T12:30:00Z")
    ),
    (
        "nws/hourly/",
        make_nws_response(startTime=5),
        "bad_type",
        {f"{PERIOD}.startTime": "number"},
    ),
    (
        "nws/hourly/",
        make_nws_response(windSpeed={"value": 3}),
        "bad_type",
        {f"{PERIOD}.windSpeed": "object"},
    ),
    (
        "nws/hourly/",
        make_nws_response(isDaytime="true"),
        "bad_type",
        {f"{PERIOD}.isDaytime": "string"},
    ),
    ("nws/hourly/", make_nws_response(windSpeed='{"value":3}', name=False), None, {}),
    (
        "nws/hourly/",
        {**make_nws_response(), "geometry": "{oops"},
        "missing_key",
        {"$.geometry": "string"},
    ),
    (
        "nws/hourly/",
        {**make_nws_response(), "geometry": "{}"},
        "missing_key",
        {"$.geometry": "string"},
    ),
    (
        "kma/ultrashort/",
        {"response": {"body": {"items": {"item": make_kma_item()}}}},
        "missing_key",
        {ITEM: "object"},
    ),
    (
        "kma/ultrashort/",
        {"response": {"body": {"items": ""}}},
        "missing_key",
        {ITEM: "absent"},
    ),
    (
        "kma/ultrashort/",
        make_kma_response(None, make_kma_item(), {}),
        "bad_item",
        {f"{ITEM}[0]": "null", f"{ITEM}[2]": "object"},
    ),
    *(
        (
            "kma/ultrashort/",
            to_json_text(make_kma_response()) + suffix,
            "not_json",
            {"$": None},
        )
        for suffix in TRAILING_GARBAGE
    ),
]


def test_invalid_values_are_rejected_and_reported_in_quarantine(spark, warehouse):
    cases = {
        f"{folder}{index}.json": case
        for index, (folder, *case) in enumerate(FAULT_CASES)
    }
    loader = FeedLoader(spark, warehouse, RAW_FEEDS)
    loader.load(
        make_landed_df(spark, {path: body for path, (body, _, _) in cases.items()})
    )
    reasons = dict(collect_sorted_rows(loader.ledger.entries(), "file_path", "reason"))
    assert reasons == {path: reason for path, (_, reason, _) in cases.items()}
    faults_df = explode_faults(loader.ledger.quarantine())
    expected = [
        (path, reason, *fault)
        for path, (_, reason, found_types) in cases.items()
        for fault in found_types.items()
    ]
    assert_same_rows(
        faults_df.select("file_path", "reason", "json_path", "found"), expected
    )
    assert set(
        collect_sorted_rows(faults_df.filter("json_path = '$.current.temp'"), "message")
    ) == {("expected: finite number",)}


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_fault_diagnosis_matches_sql_definition(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_definition(
        landing_fault_diagnosis(spark, data_dir).drop("message"),
        "located_faults",
        data_dir,
    )
