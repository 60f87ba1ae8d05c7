"""Builders for small test inputs. All responses, locations and addresses are synthetic."""

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from aftercast.schemas import INPUT_SCHEMAS
from aftercast.sources.filesystem import HadoopPath
from tests.comparing import get_physical_plan

BASE_TIME = datetime(2022, 1, 1)


def time_at(hours: float) -> datetime:
    """Return the UTC timestamp ``hours`` hours after ``BASE_TIME``."""
    return BASE_TIME + timedelta(hours=hours)


def epoch_at(hours: float) -> int:
    """Return ``time_at(hours)`` in epoch seconds."""
    return int((time_at(hours) - datetime(1970, 1, 1)).total_seconds())


def _to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_SCHEMAS[table_name]))


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Create a DataFrame with the given input table's schema; columns missing from a row are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[dict]]) -> str:
    """Append one Parquet file to each of the given tables in ``data_dir``."""
    for table_name, rows in tables.items():
        (data_dir / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(table_name, rows),
            data_dir / f"{table_name}.parquet" / f"{uuid.uuid4().hex}.parquet",
        )
    return str(data_dir)


def to_json_text(body) -> str:
    """Serialize a document to JSON; strings are returned unchanged."""
    return (
        body
        if isinstance(body, str)
        else json.dumps(body, separators=(",", ":"), ensure_ascii=False)
    )


def make_landed_df(
    spark: SparkSession, bodies_by_path: Mapping[str, object]
) -> DataFrame:
    """Create a ``landing_files`` DataFrame from file paths and their bodies."""
    rows = [
        {"file_path": path, "landed_at": time_at(0), "body": to_json_text(body)}
        for path, body in bodies_by_path.items()
    ]
    return make_input_df(spark, "landing_files", rows)


def write_landing_files(landing_dir: Path, bodies_by_path: Mapping[str, object]) -> str:
    """Write files to a landing directory on disk."""
    for path, body in bodies_by_path.items():
        (landing_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / path).write_text(to_json_text(body), encoding="utf-8")
    return str(landing_dir)


def make_forecast(start: float, finish: float, issued: float = -6, **overrides) -> dict:
    """Build a forecast row for zone 1, with times given in hours after ``BASE_TIME``."""
    times = {
        "issued_at": time_at(issued),
        "target_start": time_at(start),
        "target_finish": time_at(finish),
    }
    return {"zone_id": 1, "service_id": 11, "place_id": 1, **times, **overrides}


def make_report(observed: float, **overrides) -> dict:
    """Build a station report for zone 1, received with no delay."""
    times = {"observed_at": time_at(observed), "received_at": time_at(observed)}
    return {
        "station_id": 1,
        "zone_id": 1,
        "obs_service": {"name": "net"},
        **times,
        **overrides,
    }


def make_kma_item(category: str = "T1H", value="25", **keys) -> dict:
    """Build a kma forecast item issued at 14:00 KST for 15:00 KST on 2022-01-01."""
    times = {
        "baseDate": "20220101",
        "baseTime": "1400",
        "fcstDate": "20220101",
        "fcstTime": "1500",
    }
    return {
        **times,
        "category": category,
        "fcstValue": value,
        "nx": 60,
        "ny": 127,
        **keys,
    }


def make_kma_response(*items, **body_fields) -> dict:
    """Wrap items in a kma response envelope."""
    return {
        "response": {
            "header": {"resultCode": "00"},
            "body": {**body_fields, "items": {"item": list(items)}},
        }
    }


def make_polygon(*rings) -> dict:
    """Build a GeoJSON Polygon, closing each ring with its first vertex."""
    return {
        "type": "Polygon",
        "coordinates": [
            [list(vertex) for vertex in (*ring, ring[0])] for ring in rings
        ],
    }


def make_rectangle(west: float, south: float, east: float, north: float) -> list[tuple]:
    """Return a rectangle's vertices as a counterclockwise ring."""
    return [(west, south), (east, south), (east, north), (west, north)]


def make_nws_response(**period_overrides) -> dict:
    """Build an nws GeoJSON feature with one forecast period."""
    times = {
        "startTime": "2022-01-01T14:00:00-05:00",
        "endTime": "2022-01-01T15:00:00-05:00",
    }
    weather = {
        "temperature": 3,
        "temperatureUnit": "C",
        "windSpeed": "18 km/h",
        "windDirection": "NW",
    }
    properties = {
        "updateTime": "2022-01-01T12:00:00+00:00",
        "elevation": {"unitCode": "unit:m", "value": 10.5},
        "periods": [
            {"number": 1, "isDaytime": True, **times, **weather, **period_overrides}
        ],
    }
    return {
        "type": "Feature",
        "geometry": make_polygon(make_rectangle(0.5, 0.5, 1.5, 1.5)),
        "properties": properties,
    }


def make_owm_response(hours: float = 0, **current) -> dict:
    """Build an owm response observed at the given time, with two hourly forecasts, one daily forecast and one alert."""
    return {
        "lat": 1.5,
        "lon": 2.5,
        "timezone_offset": 0,
        "current": {
            "dt": epoch_at(hours),
            "temp": 280.0 + hours,
            "rain": {"1h": 0.3},
            **current,
        },
        "hourly": [
            {
                "dt": epoch_at(hours // 1 + 1),
                "temp": 280.0,
                "pop": 0.4,
                "rain": {"1h": 0.3},
                "snow": {},
            },
            {"dt": epoch_at(hours // 1 + 2), "temp": 281.0, "wind_speed": 3},
        ],
        "daily": [
            {"dt": epoch_at(12), "rain": 2.5, "temp": {"min": 279.0, "max": 283.0}}
        ],
        "alerts": [
            {
                "event": "Gale",
                "start": epoch_at(3),
                "end": epoch_at(9),
                "tags": ["Wind"],
            }
        ],
    }


@contextmanager
def recording_reads(table: str) -> Iterator[set[str]]:
    """Record which partitions of ``table`` are read within the context."""
    original_read = DataFrameReader.parquet
    partitions = set()

    def record_and_read(reader: DataFrameReader, *paths: str) -> DataFrame:
        partitions.update(
            Path(path).parent.name for path in paths if f"/{table}/" in path
        )
        return original_read(reader, *paths)

    with mock.patch.object(DataFrameReader, "parquet", record_and_read):
        yield partitions


@contextmanager
def recording_writes() -> Iterator[list[str]]:
    """Record the physical plan of every Parquet write within the context."""
    original_write = DataFrameWriter.parquet
    plans = []

    def record_and_write(writer: DataFrameWriter, *args) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args)

    with mock.patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans


@contextmanager
def stopping_before(table: str) -> Iterator[None]:
    """Inject a failure between writing the files of ``table`` and committing them, and expect the job to raise."""
    original_make_marker = HadoopPath.make_marker

    def fail_or_make_marker(marker: HadoopPath) -> None:
        if f"/{table}/_finished/" in marker.qualified():
            raise RuntimeError("stopped for the test")
        original_make_marker(marker)

    with mock.patch.object(HadoopPath, "make_marker", fail_or_make_marker):
        with pytest.raises(Exception, match="stopped for the test"):
            yield
