"""Test parsing of the five response formats on individual documents. The malformed documents are synthetic."""

import json
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import ArrayType, StructType

from aftercast.functions.values import parse_double, parse_integer
from aftercast.schemas import DOUBLE, STRING, TIMESTAMP, struct_of
from aftercast.session import create_local_df
from aftercast.sources import kma
from tests.building import (
    to_json_text,
    time_at,
    make_kma_item,
    make_kma_response,
    make_landed_df,
)
from tests.comparing import (
    assert_same_rows,
    run_sql_definition,
    plain,
    collect_sorted_rows,
)

KMA_FILE = "kma/ultrashort/a.json"


def get_rejection_reasons(spark, feed, *bodies) -> list:
    files_df = make_landed_df(
        spark,
        {
            f"{feed.folder}/{index:02}".lstrip("/"): body
            for index, body in enumerate(bodies)
        },
    )
    return [
        reason
        for _, reason in collect_sorted_rows(
            feed.parse(feed.pending(files_df)), "file_path", "reason"
        )
    ]


def test_kma_items_are_parsed_to_long_format_rows_in_utc(spark):
    items = [
        make_kma_item(),
        make_kma_item("RN1", 7, nx="60", unknown=1),
        make_kma_item(nx="?", fcstTime="0000"),
    ]
    assert collect_sorted_rows(
        kma.FORECASTS.read(make_landed_df(spark, {KMA_FILE: make_kma_response(*items)}))
    ) == [
        (KMA_FILE, 0, "T1H", "25", 60, 127, time_at(5), time_at(6), 2022),
        (KMA_FILE, 1, "RN1", "7", 60, 127, time_at(5), time_at(6), 2022),
        (KMA_FILE, 2, "T1H", "25", None, 127, time_at(5), time_at(-9), 2021),
    ]


@pytest.mark.parametrize(
    "policy, kept",
    [("keep_prefix", [0, 1]), ("drop_item", [0, 1, 3]), ("reject_file", [])],
)
def test_bad_kma_item_invalidates_file_and_policy_controls_retained_items(
    spark, policy, kept
):
    body = make_kma_response(
        make_kma_item(), make_kma_item(), make_kma_item(fcstDate=None), make_kma_item()
    )
    feed = kma.build_forecast_feed(policy)
    assert collect_sorted_rows(
        feed.read(make_landed_df(spark, {KMA_FILE: body})), "item_index"
    ) == list(zip(kept))
    assert get_rejection_reasons(spark, feed, body) == ["bad_item"]


def test_unknown_bad_item_policy_raises():
    with pytest.raises(ValueError, match="unknown policy"):
        kma.build_forecast_feed("guess")


def test_kma_rejection_reasons(spark):
    valid_json = to_json_text(make_kma_response(make_kma_item()))
    bodies = [
        valid_json,
        make_kma_response(),
        valid_json[:-1],
        valid_json + "x",
        valid_json + valid_json,
        "",
        {"response": {"body": {"items": ""}}},
    ]
    assert get_rejection_reasons(spark, kma.FORECASTS, *bodies) == [
        None,
        None,
        *["not_json"] * 4,
        "missing_key",
    ]


def coerce_to_type(value, data_type):
    """Coerce a parsed JSON value to its declared data type in plain Python, without using Spark."""
    if value is None:
        return None
    if isinstance(data_type, StructType):
        return tuple(
            coerce_to_type(value.get(field.name), field.dataType) for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return tuple(
            coerce_to_type(element, data_type.elementType) for element in value
        )
    return {TIMESTAMP: datetime.fromisoformat, DOUBLE: float}.get(data_type, plain)(
        value
    )


def load_valid_documents(data_dir: str, provider: str) -> dict[str, dict]:
    faults = run_sql_definition("file_faults", data_dir).to_pylist()
    valid_paths = {
        file["file_path"]
        for file in faults
        if file["provider"] == provider and file["reason"] is None
    }
    files = pq.read_table(f"{data_dir}/landing_files.parquet").to_pylist()
    return {
        file["file_path"]: json.loads(file["body"])
        for file in files
        if file["file_path"] in valid_paths
    }


def test_parses_numeric_strings(spark):
    expected = [
        (" +7 ", 7, 7.0),
        ("3.0", None, 3.0),
        ("1e1", None, 10.0),
        ("9223372036854775808", None, 2.0**63),
        *[
            (text, None, None)
            for text in ("", "1d", "0x1p3", "NaN", "Infinity", "1e999", "7\n", "٣")
        ],
    ]
    df = create_local_df(spark, [row[:1] for row in expected], struct_of(text=STRING))
    assert_same_rows(
        df.select("text", parse_integer(col("text")), parse_double(col("text"))),
        expected,
    )
