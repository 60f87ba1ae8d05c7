"""Explicit schemas for the input tables, and the building blocks shared by stored tables.

Schemas are never inferred: a file that does not match its schema raises an error or is quarantined.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()
LOCAL_TIME = TimestampNTZType()


def struct_of(**fields: DataType) -> StructType:
    """Build a struct type with nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def array_of_structs(**fields: DataType) -> ArrayType:
    """Build an array type whose elements are structs with the given fields."""
    return ArrayType(struct_of(**fields))


def fields_of(schema: StructType) -> dict[str, DataType]:
    """Return the fields of ``schema`` as a name-to-type mapping that can be unpacked into ``struct_of``."""
    return {field.name: field.dataType for field in schema}


def double_fields(*names: str) -> dict[str, DataType]:
    """Map each field name to the double type."""
    return dict.fromkeys(names, DOUBLE)


# The nine measures included in every standard forecast and observation.
MEASURE_FIELDS = {
    "precipitation_mm": DOUBLE,
    "main_desc": STRING,
    "sub_desc": STRING,
    "temp_c": DOUBLE,
    "wind_speed_ms": DOUBLE,
    "wind_dir_deg": DOUBLE,
    "precipitation_prob": DOUBLE,
    "uv_index": DOUBLE,
    "extra_conditions": STRING,
}
MEASURES = tuple(MEASURE_FIELDS)
TEXT_MEASURES = ("main_desc", "sub_desc", "extra_conditions")
AMOUNT_MEASURES = ("precipitation_mm", "temp_c", "wind_speed_ms", "uv_index")

CITIES_TYPE = array_of_structs(
    level1=STRING, level2=STRING, level3=STRING, extra_levels=STRING
)
SERVICE_FIELDS = {
    "name": STRING,
    "website": STRING,
    "is_closed": BOOLEAN,
    "not_changed_since": LOCAL_TIME,
}

LANDING_FILES_SCHEMA = struct_of(file_path=STRING, landed_at=TIMESTAMP, body=STRING)

METNO_POLLS_SCHEMA = struct_of(
    point_key=STRING,
    polled_at=TIMESTAMP,
    http_status=LONG,
    last_modified=STRING,
    body=STRING,
)

RAW_KMA_SCHEMA = struct_of(
    category=STRING,
    fcst_value=STRING,
    nx=LONG,
    ny=LONG,
    base_timestamp=TIMESTAMP,
    fcst_timestamp=TIMESTAMP,
)

NWS_PERIOD_SCHEMA = struct_of(
    number=LONG,
    name=STRING,
    start_time=TIMESTAMP,
    end_time=TIMESTAMP,
    is_daytime=BOOLEAN,
    temperature=LONG,
    temperature_unit=STRING,
    temperature_trend=STRING,
    wind_speed=STRING,
    wind_direction=STRING,
    icon=STRING,
    short_forecast=STRING,
    detailed_forecast=STRING,
)
NWS_PROPERTIES_SCHEMA = struct_of(
    update_time=TIMESTAMP,
    updated=TIMESTAMP,
    generated_at=TIMESTAMP,
    valid_times=STRING,
    forecast_generator=STRING,
    units=STRING,
    elevation=struct_of(unit_code=STRING, value=DOUBLE),
    periods=ArrayType(NWS_PERIOD_SCHEMA),
)
RAW_NWS_SCHEMA = struct_of(**fields_of(NWS_PROPERTIES_SCHEMA), geometry_json=STRING)

_OWM_CONDITION_FIELDS = {
    **double_fields(
        "pressure",
        "humidity",
        "dew_point",
        "uvi",
        "clouds",
        "wind_speed",
        "wind_deg",
        "wind_gust",
    ),
    "weather": array_of_structs(id=LONG, main=STRING, description=STRING, icon=STRING),
}
_OWM_INSTANT_FIELDS = {
    **double_fields("temp", "feels_like", "visibility"),
    **_OWM_CONDITION_FIELDS,
    "rain": struct_of(last_hr=DOUBLE),
    "snow": struct_of(last_hr=DOUBLE),
}
OWM_PLACE_SCHEMA = struct_of(
    lat=DOUBLE, lon=DOUBLE, timezone=STRING, timezone_offset=LONG
)
OWM_CURRENT_SCHEMA = struct_of(
    dt=LONG, sunrise=LONG, sunset=LONG, **_OWM_INSTANT_FIELDS
)
OWM_HOUR_SCHEMA = struct_of(dt=LONG, **_OWM_INSTANT_FIELDS, pop=DOUBLE)
OWM_DAY_SCHEMA = struct_of(
    dt=LONG,
    sunrise=LONG,
    sunset=LONG,
    moonrise=LONG,
    moonset=LONG,
    moon_phase=DOUBLE,
    temp=struct_of(**double_fields("morn", "day", "eve", "night", "min", "max")),
    feels_like=struct_of(**double_fields("morn", "day", "eve", "night")),
    **_OWM_CONDITION_FIELDS,
    **double_fields("pop", "rain", "snow"),
)
OWM_ARRAYS_SCHEMA = struct_of(
    hourly=ArrayType(OWM_HOUR_SCHEMA),
    daily=ArrayType(OWM_DAY_SCHEMA),
    alerts=array_of_structs(
        sender_name=STRING,
        event=STRING,
        start_dt=LONG,
        end_dt=LONG,
        description=STRING,
        tags=ArrayType(STRING),
    ),
)
RAW_OWM_SCHEMA = struct_of(
    **fields_of(OWM_PLACE_SCHEMA),
    **{f"current_{field.name}": field.dataType for field in OWM_CURRENT_SCHEMA},
    **fields_of(OWM_ARRAYS_SCHEMA),
)

FORECASTS = struct_of(
    zone_id=LONG,
    service_id=LONG,
    place_id=LONG,
    issued_at=TIMESTAMP,
    target_start=TIMESTAMP,
    target_finish=TIMESTAMP,
    **MEASURE_FIELDS,
)

OBSERVATIONS_SCHEMA = struct_of(
    station_id=LONG,
    zone_id=LONG,
    service_id=LONG,
    geography_json=STRING,
    obs_service=struct_of(**SERVICE_FIELDS),
    observed_at=TIMESTAMP,
    received_at=TIMESTAMP,
    **MEASURE_FIELDS,
)

ZONES_SCHEMA = struct_of(
    zone_id=LONG,
    continent=STRING,
    country=STRING,
    cities=CITIES_TYPE,
    geography_json=STRING,
)

ZONE_GRIDS_SCHEMA = struct_of(
    zone_id=LONG, nx_min=LONG, nx_max=LONG, ny_min=LONG, ny_max=LONG
)

SERVICES_SCHEMA = struct_of(
    service_id=LONG,
    service_name=STRING,
    website=STRING,
    is_closed=BOOLEAN,
    not_changed_since=LOCAL_TIME,
)

INPUT_SCHEMAS = {
    "landing_files": LANDING_FILES_SCHEMA,
    "metno_polls": METNO_POLLS_SCHEMA,
    "raw_kma": RAW_KMA_SCHEMA,
    "raw_nws": RAW_NWS_SCHEMA,
    "raw_owm": RAW_OWM_SCHEMA,
    "forecasts": FORECASTS,
    "observations": OBSERVATIONS_SCHEMA,
    "zones": ZONES_SCHEMA,
    "zone_grids": ZONE_GRIDS_SCHEMA,
    "services": SERVICES_SCHEMA,
}
