"""Generators for small input tables in which nearly every row is an edge case.

All data is synthetic, including the deliberately malformed documents. Values are sampled from short
lists so that ties, duplicate keys and exact boundary values are common.
"""

import json
from random import Random

from tests.building import (
    to_json_text,
    time_at,
    epoch_at,
    make_forecast,
    make_kma_item,
    make_kma_response,
    make_nws_response,
    make_owm_response,
    make_polygon,
    make_rectangle,
    make_report,
)

_ZONE_IDS = [1, 1, 1, 2, 3, 4, 5, 99, None]
_DESCRIPTIONS = [
    "Rain",
    " rain ",
    "RAIN",
    "Clear",
    "",
    " ",
    "Éclair",
    "éclair",
    "눈",
    None,
]
_KMA_CATEGORIES = [
    "T1H",
    "T1H",
    "RN1",
    "SKY",
    "UUU",
    "VVV",
    "REH",
    "PTY",
    "LGT",
    "VEC",
    "WSD",
    "t1h",
    "ZZZ",
    None,
]
_KMA_VALUES = [
    *["1", "3", "5", "9", "10", "-2", "+4", " 7 ", "3.7", "3.0", "1e1", ".5", "2."],
    *["", "\t8", "1d", "NaN", "1e999", "9" * 20, "강수없음", None],
]
_MALFORMED_BODIES = [
    "",
    " ",
    "not json",
    "<html></html>",
    '{"response":',
    "{} trailing",
    "{}{}",
    "{},{}",
    "{'a':1}",
]
_EMPTY_DOCUMENTS = ["{}", "[]", "[{}]", "null", "7", '"text"', '{"status":503}']
_CELLS = [
    to_json_text(make_polygon(make_rectangle(0.5, 0.5, 1.5, 1.5))),
    to_json_text(make_polygon(make_rectangle(4, 1, 4.5, 1.5))),
    to_json_text(make_polygon(make_rectangle(50, 50, 51, 51))),
    '{"type":"Polygon","coordinates":[[[0,0],',
    None,
]


def _with_duplicates(random: Random, rows: list[dict]) -> list[dict]:
    rows = rows + random.choices(rows, k=len(rows) // 5) + [rows[0]] * (len(rows) // 3)
    return random.sample(rows, len(rows))


def _generate_measures(random: Random) -> dict:
    choice = random.choice
    return {
        "precipitation_mm": choice([0.0, 0.0, 0.0, 0.0, -0.0, 0.1, 1.0, 4.0, None]),
        "main_desc": choice(_DESCRIPTIONS),
        "sub_desc": choice(_DESCRIPTIONS),
        "temp_c": choice([-1.5, 0.0, 0.1, 0.5, 2.0, 3.0, 7.3, None]),
        "wind_speed_ms": choice([0.0, 1.5, 3.0, None]),
        "wind_dir_deg": choice([0.0, 360.0, 180.0, 10.0, 350.0, 90.0, None]),
        "precipitation_prob": choice([0.0, 0.1, 0.3, 0.5, 0.7, 1.0, 1.2, -0.1, None]),
        "uv_index": choice([0.0, 2.5, None]),
        "extra_conditions": choice(['{"fog":true}', '{"FOG":true}', None, None]),
    }


def _forecasts(random: Random) -> list[dict]:
    spans = [(start, random.choice([1, 1, 3, 6, 24])) for start in range(-50, 60, 3)]
    spans += [
        (-9.5, 24),
        (0.25, 0.5),
        (1.1, 2.3),
        (2, 0),
        (5, -1),
        (-2400, 4800),
        (200, 6),
        (300, 3),
    ]
    rows = []
    for _ in range(3000):
        start, duration = random.choice(spans)
        row = make_forecast(
            start,
            start + duration,
            start - random.choice([0, 0.5, 1, 5.9, 6, 24, 47.9, 48, 100, -0.5]),
        )
        ids = {
            "service_id": random.choice([11, 11, 12, 13, 17]),
            "place_id": random.choice([1, 2]),
        }
        rows.append(
            {
                **row,
                **ids,
                "zone_id": random.choice(_ZONE_IDS),
                **_generate_measures(random),
            }
        )
    rows += [{**row, "issued_at": None} for row in rows[:40]]
    rows += [
        {**row, "main_desc": row["sub_desc"], "sub_desc": row["main_desc"]}
        for row in rows[:200]
    ]
    return _with_duplicates(random, rows)


def _observations(random: Random) -> list[dict]:
    positions = [
        [0, 0],
        [1, 1],
        [1.5, 1.5],
        [2.5, 1.6],
        [2.5, 1.6, 30],
        [4, 2],
        [10.5, 10.5],
        [179.99, 0],
        [1],
        [],
    ]
    geometries = [
        to_json_text({"type": "Point", "coordinates": position})
        for position in positions
    ]
    geometries += [
        '{ "coordinates": [3e0, 3], "type": "Point" }',
        '{"type":"Line","coordinates":[1,1]}',
        "unknown",
        None,
    ]
    rows = []
    for _ in range(1500):
        hours = random.choice(
            [*range(-50, 60, 3), *range(-4, 8), 201, 301]
        ) + random.choice([0, 0, 0.25, 0.5, 0.75])
        service = {
            "name": random.choice(["net", "réseau", None]),
            "website": random.choice(["net", None]),
            "is_closed": random.choice([True, False, None]),
            "not_changed_since": random.choice([time_at(-900), time_at(-500), None]),
        }
        metadata = {
            "station_id": random.choice([1, 1, 2, 3, 4, 5, None]),
            "zone_id": random.choice(_ZONE_IDS),
            "service_id": random.choice([21, 22, 29, None]),
            "geography_json": random.choice(geometries),
            "received_at": time_at(hours + random.choice([0, 0, 1, 3, 80])),
        }
        rows.append(
            make_report(
                hours, obs_service=service, **metadata, **_generate_measures(random)
            )
        )
    rows += [
        {**row, "obs_service": {"website": row["obs_service"]["name"]}}
        for row in rows[:100]
    ]
    rows += [
        make_report(hours, station_id=6, temp_c=2.0 + (hours == 16))
        for hours in range(0, 40, 2)
    ]
    return _with_duplicates(random, rows)


def _raw_kma(random: Random) -> list[dict]:
    values_by_column = {
        "category": _KMA_CATEGORIES,
        "fcst_value": _KMA_VALUES,
        "nx": [60, 60, 61, 500, None],
        "ny": [127, 127, 127, None],
        "base_timestamp": [time_at(-3), time_at(-0.5), time_at(5), None],
        "fcst_timestamp": [
            time_at(-1),
            time_at(0),
            time_at(0.5),
            time_at(6),
            time_at(24),
            None,
        ],
    }
    return _with_duplicates(
        random,
        [
            {name: random.choice(values) for name, values in values_by_column.items()}
            for _ in range(2500)
        ],
    )


def _raw_nws(random: Random) -> list[dict]:
    def make_period(start: int) -> dict:
        return {
            "start_time": random.choice([time_at(start)] * 5 + [None]),
            "end_time": random.choice(
                [time_at(start + 1)] * 4 + [time_at(start + 2), None]
            ),
            "temperature": random.choice([-3, 32, 50, None]),
            "temperature_unit": random.choice(["C", "F", "F", "K", None]),
            "wind_speed": random.choice(
                [
                    "11 km/h",
                    "5 to 15 mph",
                    "calm",
                    "5 knots",
                    "1.5 mph",
                    "7 mph\n",
                    None,
                ]
            ),
            "wind_direction": random.choice(["N", "NNW", "SE", "se", "", None]),
            "short_forecast": random.choice(_DESCRIPTIONS),
        }

    start_times = ["2022-01-01T00:00:00+00:00", "2021-12-31T20:00:00-05:00", "soon"]
    rows = [
        {
            "update_time": random.choice(
                [time_at(-30), time_at(-2.5), time_at(3), None]
            ),
            "generated_at": random.choice([time_at(0), time_at(4.01), None]),
            "valid_times": f"{random.choice(start_times)}/{random.choice(['PT3H', 'PT1H30M', 'P1D', '1 week'])}",
            "geometry_json": random.choice(_CELLS),
            "periods": random.choice(
                [[*map(make_period, range(-2, 8)), None]] * 4 + [[], None]
            ),
        }
        for _ in range(60)
    ]
    return _with_duplicates(random, rows)


def _raw_owm(random: Random) -> list[dict]:
    choice = random.choice

    def make_conditions(hours: float) -> dict:
        precipitation_values = [{"last_hr": 0.4}, {"last_hr": None}, None]
        return {
            "dt": choice([epoch_at(hours)] * 6 + [None]),
            "temp": choice([270.0, 273.15, 281.5, None]),
            "wind_speed": choice([2.0, 4.5, None]),
            "weather": choice(
                [
                    [
                        {
                            "main": choice(_DESCRIPTIONS),
                            "description": choice(_DESCRIPTIONS),
                        },
                        {"main": "Z"},
                    ],
                    [None],
                    [],
                    None,
                ]
            ),
            "rain": choice(precipitation_values),
            "snow": choice(precipitation_values),
            "pop": choice([0.2, None]),
        }

    def make_daily_forecast(hours: int) -> dict:
        temp = choice(
            [{"day": 280.0, "min": choice([270.0, 272.0, None]), "max": 284.0}, None]
        )
        return {
            **make_conditions(hours),
            "temp": temp,
            "rain": choice([2.4, None]),
            "snow": choice([1.2, None]),
        }

    def make_alert() -> dict:
        times = {
            "start_dt": choice([epoch_at(2), None]),
            "end_dt": choice([epoch_at(5), epoch_at(9), None]),
        }
        return {
            "event": choice(["Gale", None]),
            **times,
            "tags": choice([["Wind", "Coast"], ["Wind", None], [], None]),
        }

    rows = []
    for _ in range(80):
        lat, lon = choice(
            [
                (1.5, 2.5),
                (1.5, 2.5),
                (2.0, 4.0),
                (0.0, -179.99),
                (40.0, 40.0),
                (None, 2.5),
            ]
        )
        current = {
            f"current_{name}": value
            for name, value in make_conditions(choice([-26, -1.5, 0, 0.5, 3])).items()
        }
        array_columns = {
            "hourly": choice(
                [[*map(make_conditions, range(-1, 7)), None]] * 4 + [[], None]
            ),
            "daily": choice(
                [[*map(make_daily_forecast, (-12, 12, 36)), None]] * 4 + [None]
            ),
            "alerts": choice([[make_alert(), make_alert()], [], None]),
        }
        rows.append(
            {
                "lat": lat,
                "lon": lon,
                "timezone_offset": choice([0, 19800, -28800, None]),
                **current,
                **array_columns,
            }
        )
    return _with_duplicates(random, rows)


def _metno_polls(random: Random) -> list[dict]:
    rows = []
    for _ in range(300):
        hours = random.randrange(-30, 30, 2)
        last_modified = time_at(hours // 6 * 6 - random.choice([0, 0, 1, 12])).strftime(
            "%a, %d %b %Y %H:%M:%S GMT"
        )
        response = {
            "http_status": random.choice([200, 200, 200, 304, 400, 503]),
            "last_modified": random.choice(
                [last_modified] * 5
                + ["Fri, 32 Dec 2021 03:45:07 GMT", "yesterday", "", None]
            ),
            "body": random.choice(["{}", '{"é":1}', "", None]),
        }
        rows.append(
            {
                "point_key": random.choice(["1.5_2.5", "1.50_2.5", "-3_4"]),
                "polled_at": time_at(hours),
                **response,
            }
        )
    return _with_duplicates(random, rows)


def _generate_kma_files(random: Random) -> dict[str, object]:
    def make_item(**overrides) -> dict:
        value = random.choice([*_KMA_VALUES, 4, 12])
        return make_kma_item(
            random.choice(_KMA_CATEGORIES),
            value,
            nx=random.choice([60, 60, "60", 61, "?", None]),
            **overrides,
        )

    invalid_times = [
        {"fcstTime": "2500"},
        {"fcstDate": "20220230"},
        {"baseTime": None},
        {"baseTime": "900"},
    ]
    invalid_items = [
        *(make_item(**overrides) for overrides in invalid_times),
        {},
        None,
        5,
        "text",
        [],
    ]
    files = {}
    for index, injected_items in enumerate(
        [[]] * 4 + [[invalid_item] for invalid_item in invalid_items]
    ):
        items = [
            make_item(fcstTime=random.choice(["0800", "1400", "1500", "1600"]))
            for _ in range(30)
        ]
        items[index % 5 * 7 : index % 5 * 7] = injected_items
        body = make_kma_response(
            *items,
            make_item(extra=None),
            totalCount=random.choice([31, 60, "60", "many", None]),
        )
        file_name = (
            f"kma_usfc_60_127_2022-01-01_{14 + index // 4 * 3}-{index:02}_KST.json"
        )
        files[f"kma/ultrashort/{file_name}"] = json.dumps(
            body, indent=index % 2 or None
        )
        files[
            f"kma/ultrashort/{random.choice(['done', 'invalid', 'old'])}/{file_name}"
        ] = body
        readings = [
            make_item(baseTime=random.choice(["1400", "1500", "1600"]))
            for _ in range(12)
        ]
        observation_body = make_kma_response(
            *injected_items,
            *[{**reading, "obsrValue": reading["fcstValue"]} for reading in readings],
        )
        folder = random.choice(["60_127/", "60_127/", "61_127/", "60_127/done/", ""])
        files[f"kma/obs/{folder}kma_obs_2022-01-01_15-{index:02}_KST.json"] = (
            observation_body
        )
    files["kma/ultrashort/kma_usfc_60_127_2022-13-01_00-00_KST.json"] = (
        make_kma_response(make_item())
    )
    files["kma/ultrashort/no_items.json"] = make_kma_response()
    files["kma/ultrashort/text_for_items.json"] = {
        "response": {"header": {"resultCode": 3}, "body": {"items": ""}}
    }
    files["kma/ultrashort/one_item.json"] = {
        "response": {"body": {"items": {"item": make_kma_item()}}}
    }
    return files


def _generate_nws_files() -> dict[str, object]:
    large_response = make_nws_response(
        detailedForecast="é" * 400, dewpoint={"value": 1}
    )
    bodies = [
        *[large_response] * 4,
        *[
            make_nws_response(temperature=value)
            for value in (None, "12", 12.5, "warm", {"value": 3}, [3])
        ],
        make_nws_response(startTime="noon"),
        *[{**large_response, "geometry": value} for value in (None, [], 4, "text")],
        *[
            {**large_response, "properties": value}
            for value in (None, [], "text", {}, {"periods": {}}, {"periods": [None, 4]})
        ],
        {"properties": make_nws_response(temperature="warm")["properties"]},
    ]
    return {
        f"nws/hourly/nws_hr_fc_{hour % 3}_7_2022-01-01_{hour:02}-10.json": body
        for hour, body in enumerate(bodies)
    }


def _generate_owm_files() -> dict[str, object]:
    bodies = [
        *[make_owm_response(hours, wind_speed=hours) for hours in (0, 0, 0.5, 1, 1.5)],
        make_owm_response(2, rain=None, air_quality=None),
        {**make_owm_response(3, temp="281.5"), "minutely": [{"dt": 1}]},
        *[
            make_owm_response(2, **invalid_fields)
            for invalid_fields in (
                {"temp": "n/a"},
                {"rain": 0.3},
                {"weather": {}},
                {"dt": None},
            )
        ],
        *[
            {**make_owm_response(1), key: value}
            for key in ("current", "hourly", "daily")
            for value in (None, "x", [], {})
        ],
    ]
    return {
        f"01-01-2022_{index:02}-00-30_-1.5_{index % 2}.json": body
        for index, body in enumerate(bodies)
    }


def _generate_metno_files() -> dict[str, object]:
    def make_timestep(hours: float, **periods) -> dict:
        details = {"air_temperature": 1.5 + hours, "wind_speed": "2.5"}
        return {
            "time": f"{time_at(hours).isoformat()}Z",
            "data": {"instant": {"details": details}, **periods},
        }

    precipitation = {"precipitation_amount": 3, "probability_of_precipitation": 40}
    rain_period = {"summary": {"symbol_code": "rain"}, "details": precipitation}
    timesteps = [
        *[
            make_timestep(-1, next_1_hours=rain_period),
            make_timestep(0, next_1_hours={}, next_6_hours=rain_period),
            make_timestep(1),
            None,
            3,
        ],
        *[
            make_timestep(2, next_1_hours=None, next_6_hours=rain_period),
            {**make_timestep(3, next_1_hours=rain_period), "time": "later"},
        ],
        make_timestep(4, next_1_hours="none", next_6_hours=rain_period),
    ]
    properties = {
        "meta": {"updated_at": "2022-01-01T00:30:00+01:00"},
        "timeseries": timesteps,
    }
    bodies = [
        *[{"geometry": {"coordinates": [2.5, 1.5, 10]}, "properties": properties}] * 2,
        {"properties": properties},
        {"properties": {**properties, "meta": {}}},
        {"properties": {**properties, "timeseries": {}}},
    ]
    return {
        f"metno/hourly/metno_hr_fc_1.5_2.5_2022-01-01_{hour:02}-00.json": body
        for hour, body in enumerate(bodies)
    }


def _landing_files(random: Random) -> list[dict]:
    files = {
        **_generate_kma_files(random),
        **_generate_nws_files(),
        **_generate_owm_files(),
        **_generate_metno_files(),
    }
    for folder in (
        "",
        "done/",
        "notes/",
        "kma/ultrashort/",
        "kma/obs/60_127/",
        "nws/hourly/",
        "metno/hourly/",
    ):
        for index, body in enumerate(
            [*_MALFORMED_BODIES, *_EMPTY_DOCUMENTS, "é" * 499 + "x", "é" * 500]
        ):
            files[f"{folder}odd file {index}.json"] = body
    return [
        {
            "file_path": path,
            "landed_at": time_at(random.choice([-0.001, 0, 6.5, 30])),
            "body": to_json_text(body),
        }
        for path, body in files.items()
    ]


def _generate_dimensions() -> dict[str, list[dict]]:
    multipolygon_parts = [
        make_polygon(ring)["coordinates"]
        for ring in (make_rectangle(10, 10, 11, 11), [(6, 4), (8, 4), (7, 6)])
    ]
    geometries = [
        to_json_text(
            make_polygon(make_rectangle(0, 0, 4, 4), make_rectangle(1, 1, 2, 2))
        ),
        to_json_text(make_polygon(make_rectangle(4, 0, 6, 4)[::-1])),
        to_json_text({"type": "MultiPolygon", "coordinates": multipolygon_parts}),
        '{"type":"Polygon","coordinates":[[[0,0],[9,0],[9,9]',
        None,
    ]
    city = {"level1": "North", "level2": "Åby"}
    city_lists = [
        [city, {**city, "level3": "Harbour"}, {"level2": "Oak"}],
        [city],
        [{"level1": "South"}, None],
        [],
        None,
    ]
    regions = [
        ("East", "Aland"),
        ("East", "Aland"),
        ("East", None),
        (None, "Beland"),
        (None, None),
    ]
    service_names = {
        1: "kma",
        2: "nws",
        3: "owm",
        4: "metno",
        5: "owm",
        11: "first",
        12: None,
        13: "closed",
        21: "a",
        22: "b",
    }
    return {
        "zones": [
            {
                "zone_id": zone_id,
                "continent": continent,
                "country": country,
                "cities": cities,
                "geography_json": geometry,
            }
            for zone_id, ((continent, country), cities, geometry) in enumerate(
                zip(regions, city_lists, geometries), start=1
            )
        ],
        "zone_grids": [
            {"zone_id": 1, "nx_min": 60, "nx_max": 60, "ny_min": 120, "ny_max": 127},
            {"zone_id": 2, "nx_min": 55, "nx_max": 61, "ny_min": 127, "ny_max": 9000},
            {"zone_id": 3, "nx_min": 70, "nx_max": 50, "ny_min": 0, "ny_max": 200},
        ],
        "services": [
            {
                "service_id": service_id,
                "service_name": name,
                "website": f"https://service{service_id}.example",
                "is_closed": {12: None, 13: True}.get(service_id, False),
                "not_changed_since": {21: time_at(-500), 22: None}.get(
                    service_id, time_at(-2000)
                ),
            }
            for service_id, name in service_names.items()
        ],
    }


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for all ten input tables."""
    random = Random(seed)
    builders = [
        _forecasts,
        _observations,
        _raw_kma,
        _raw_nws,
        _raw_owm,
        _metno_polls,
        _landing_files,
    ]
    return {
        **{builder.__name__.lstrip("_"): builder(random) for builder in builders},
        **_generate_dimensions(),
    }
