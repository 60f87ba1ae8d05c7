"""Parsers for KMA responses: an envelope around an array of items, one per grid cell, time and category."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat,
    get,
    isnull,
    lit,
    nullif,
    octet_length,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from aftercast.functions.columns import alias_columns, evaluate_once
from aftercast.functions.times import KST, parse_local_time, utc_year
from aftercast.functions.values import parse_integer
from aftercast.schemas import (
    INT,
    LONG,
    RAW_KMA_SCHEMA,
    STRING,
    TIMESTAMP,
    fields_of,
    struct_of,
)
from aftercast.sources.documents import with_entries
from aftercast.sources.faults import (
    BAD_ITEM,
    MISSING_KEY,
    NOT_JSON,
    find_bad_items,
    build_syntax_fault,
    find_missing_keys,
)
from aftercast.sources.landing import Feed

# Item keys. All values are read as strings because numbers arrive both quoted and unquoted.
FORECAST_KEYS = (
    "baseDate",
    "baseTime",
    "fcstDate",
    "fcstTime",
    "category",
    "fcstValue",
    "nx",
    "ny",
)
OBSERVATION_KEYS = ("baseDate", "baseTime", "category", "obsrValue", "nx", "ny")

FORECAST_ITEM_SCHEMA = struct_of(**dict.fromkeys(FORECAST_KEYS, STRING))
OBSERVATION_ITEM_SCHEMA = struct_of(**dict.fromkeys(OBSERVATION_KEYS, STRING))

BAD_ITEM_POLICIES = ("keep_prefix", "drop_item", "reject_file")

_ITEMS_PATH = "response.body.items.item"


def envelope(item: DataType) -> StructType:
    """Return the schema of a response whose items have the given type."""
    return struct_of(
        response=struct_of(
            body=struct_of(totalCount=STRING, items=struct_of(item=ArrayType(item)))
        )
    )


def _parse_kst_timestamp(date: Column, time: Column) -> Column:
    digits = concat(date, time)
    return parse_local_time(
        when(octet_length(digits) == 12, digits), "yyyyMMddHHmm", KST
    )


def _get_envelope_reason() -> Column:
    return when(~col("is_json"), NOT_JSON).when(col("entries").isNull(), MISSING_KEY)


def _find_envelope_faults() -> Column:
    return when(~col("is_json"), build_syntax_fault()).when(
        isnull("entries"), find_missing_keys({_ITEMS_PATH: "array"})
    )


def with_items(files: DataFrame, item: DataType = FORECAST_ITEM_SCHEMA) -> DataFrame:
    """Add the parsed envelope as ``doc`` and its raw items as ``entries`` (null if there is no item array)."""
    return with_entries(
        files, envelope, lambda doc: doc["response"]["body"]["items"]["item"], item
    )


def is_timed(item: Column) -> Column:
    """Return whether a typed forecast item has valid issue and target timestamps; otherwise it is a bad item."""
    return item["base_timestamp"].isNotNull() & item["fcst_timestamp"].isNotNull()


def with_typed_items(files: DataFrame) -> DataFrame:
    """Add all forecast ``items`` as typed structs, valid or not, and ``first_bad_index`` (null if all are valid)."""

    def parse_item(entry: Column, index: Column) -> Column:
        return struct(
            *alias_columns(
                item_index=index,
                category=entry["category"],
                fcst_value=entry["fcstValue"],
                nx=parse_integer(entry["nx"]),
                ny=parse_integer(entry["ny"]),
                base_timestamp=_parse_kst_timestamp(
                    entry["baseDate"], entry["baseTime"]
                ),
                fcst_timestamp=_parse_kst_timestamp(
                    entry["fcstDate"], entry["fcstTime"]
                ),
            )
        )

    first_bad_index = (
        nullif(array_position(transform("items", is_timed), False), lit(0)) - 1
    )
    return (
        with_items(files)
        .withColumn("items", evaluate_once(transform("entries", parse_item)))
        .withColumn("first_bad_index", first_bad_index.cast("int"))
    )


def parse_forecasts(files: DataFrame, on_bad_item: str = "keep_prefix") -> DataFrame:
    """Parse forecast files. A file with a bad item is always invalid; ``on_bad_item`` decides which items are kept.

    ``keep_prefix`` keeps the items before the first bad one, ``drop_item`` keeps all valid items and
    ``reject_file`` keeps none.
    """
    first_bad_index = col("first_bad_index")
    recovered_items = {
        "keep_prefix": F.slice("items", 1, first_bad_index),
        "drop_item": F.filter("items", is_timed),
        "reject_file": lit(None),
    }[on_bad_item]
    accepted_items = when(first_bad_index.isNull(), col("items")).otherwise(
        recovered_items
    )
    rows = transform(
        accepted_items,
        lambda item: item.withField("fcst_year", utc_year(item["fcst_timestamp"])),
    )
    reason = _get_envelope_reason().when(first_bad_index.isNotNull(), BAD_ITEM)
    expected = "baseDate with baseTime and fcstDate with fcstTime, each a real yyyyMMddHHmm time"
    timestamp_faults = find_bad_items(
        _ITEMS_PATH, lambda index: is_timed(get("items", index)), expected
    )
    faults = _find_envelope_faults().when(first_bad_index.isNotNull(), timestamp_faults)
    return with_typed_items(files).select(
        *files.columns, *alias_columns(reason=reason, faults=faults, rows=rows)
    )


def parse_observations(files: DataFrame) -> DataFrame:
    """Parse observation files, skipping items without a valid timestamp or grid cell."""

    def parse_item(entry: Column) -> Column:
        return struct(
            *alias_columns(
                category=entry["category"],
                obsr_value=entry["obsrValue"],
                nx=parse_integer(entry["nx"]),
                ny=parse_integer(entry["ny"]),
                observed_at=_parse_kst_timestamp(entry["baseDate"], entry["baseTime"]),
            )
        )

    def has_cell_and_timestamp(item: Column) -> Column:
        return (
            item["nx"].isNotNull()
            & item["ny"].isNotNull()
            & item["observed_at"].isNotNull()
        )

    rows = evaluate_once(
        F.filter(transform("entries", parse_item), has_cell_and_timestamp)
    )
    parsed_df = with_items(files, OBSERVATION_ITEM_SCHEMA)
    return parsed_df.select(
        *files.columns,
        *alias_columns(
            reason=_get_envelope_reason(), faults=_find_envelope_faults(), rows=rows
        ),
    )


def build_forecast_feed(on_bad_item: str = "keep_prefix") -> Feed:
    """Build the short-range forecast feed, partitioned by the year of the target time."""
    if on_bad_item not in BAD_ITEM_POLICIES:
        raise ValueError(
            f"unknown policy {on_bad_item!r}; choose one of {', '.join(BAD_ITEM_POLICIES)}"
        )
    return Feed(
        provider="kma",
        folder="kma/ultrashort",
        parse=partial(parse_forecasts, on_bad_item=on_bad_item),
        schema=struct_of(
            file_path=STRING, item_index=INT, **fields_of(RAW_KMA_SCHEMA), fcst_year=INT
        ),
        partition="fcst_year",
    )


FORECASTS = build_forecast_feed()

OBSERVATION_FEED = Feed(
    provider="kma_obs",
    folder="kma/obs/*",
    parse=parse_observations,
    schema=struct_of(
        file_path=STRING,
        category=STRING,
        obsr_value=STRING,
        nx=LONG,
        ny=LONG,
        observed_at=TIMESTAMP,
    ),
)
