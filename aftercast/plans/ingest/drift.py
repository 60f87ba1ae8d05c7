"""Schema drift detection: find payload keys missing from the declared schemas, which a load would silently drop."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    count,
    count_distinct,
    explode,
    flatten,
    from_json,
    inline,
    json_object_keys,
    lit,
    map_keys,
    struct,
    transform,
)

from aftercast.functions.columns import alias_columns
from aftercast.operators.rows import union_all
from aftercast.plans.ingest.ledger import RAW_FEEDS
from aftercast.schemas import (
    OWM_CURRENT_SCHEMA,
    OWM_DAY_SCHEMA,
    OWM_HOUR_SCHEMA,
    STRING,
    struct_of,
)
from aftercast.sources import kma, nws, owm
from aftercast.sources.documents import ANY_ARRAY, ANY_OBJECT, with_parsed_json
from aftercast.sources.landing import read_landed


def _extract_object_keys(json_strings: Column) -> Column:
    """Return the keys of each object in an array of JSON strings, skipping elements that are not objects."""
    return array_compact(transform(json_strings, lambda text: json_object_keys(text)))


def _explode_undeclared_keys(
    parsed_files: DataFrame, **levels: tuple[Column, Sequence[str]]
) -> DataFrame:
    """Return one row per object and undeclared key. Each level is a pair of its objects' key lists and declared keys."""

    def undeclared_keys_struct(
        level: str, key_lists: Column, declared_keys: Sequence[str]
    ) -> Column:
        keys = flatten(
            transform(
                key_lists,
                lambda object_keys: array_except(object_keys, lit(list(declared_keys))),
            )
        )
        return struct(*alias_columns(level=lit(level), json_keys=keys))

    file_cols = ["provider", "file_path", "landed_at"]
    keys_by_level = parsed_files.select(
        *file_cols,
        inline(
            array(
                *[
                    undeclared_keys_struct(level, *spec)
                    for level, spec in levels.items()
                ]
            )
        )
    )
    return keys_by_level.select(
        *file_cols, "level", explode("json_keys").alias("json_key")
    )


def _find_undeclared_kma_keys(files: DataFrame) -> DataFrame:
    parsed_files = with_parsed_json(
        kma.FORECASTS.pending(files), "body", kma.envelope(STRING)
    )
    return _explode_undeclared_keys(
        parsed_files,
        item=(
            _extract_object_keys(col("doc.response.body.items.item")),
            kma.FORECAST_KEYS,
        ),
    )


def _find_undeclared_nws_keys(files: DataFrame) -> DataFrame:
    properties = col("doc.properties")
    periods = from_json(properties["periods"], ANY_ARRAY)
    return _explode_undeclared_keys(
        with_parsed_json(
            nws.FORECASTS.pending(files), "body", struct_of(properties=ANY_OBJECT)
        ),
        properties=(array(map_keys(properties)), nws.PROPERTIES.names),
        period=(
            _extract_object_keys(periods),
            nws.PROPERTIES["periods"].dataType.elementType.names,
        ),
    )


def _find_undeclared_owm_keys(files: DataFrame) -> DataFrame:
    doc = col("doc")
    return _explode_undeclared_keys(
        with_parsed_json(owm.RESPONSES.pending(files), "body", ANY_OBJECT),
        top=(array(map_keys(doc)), owm.RESPONSE.names),
        current=(_extract_object_keys(array(doc["current"])), OWM_CURRENT_SCHEMA.names),
        hourly=(
            _extract_object_keys(from_json(doc["hourly"], ANY_ARRAY)),
            OWM_HOUR_SCHEMA.names,
        ),
        daily=(
            _extract_object_keys(from_json(doc["daily"], ANY_ARRAY)),
            OWM_DAY_SCHEMA.names,
        ),
    )


def find_undeclared_keys(files: DataFrame) -> DataFrame:
    """Return each undeclared key by provider and level, with its file count, occurrence count and first landing time."""
    undeclared_keys = union_all(
        find_keys(files)
        for find_keys in (
            _find_undeclared_kma_keys,
            _find_undeclared_nws_keys,
            _find_undeclared_owm_keys,
        )
    )
    return undeclared_keys.groupBy("provider", "level", "json_key").agg(
        *alias_columns(
            files=count_distinct("file_path"),
            occurrences=count("*"),
            first_landed_at=F.min("landed_at"),
        )
    )


def payload_schema_drift(
    spark: SparkSession, data_dir: str, *, landing: str | None = None
) -> DataFrame:
    """Report the keys in pending kma, nws and owm files that have no column in the raw tables."""
    return find_undeclared_keys(read_landed(spark, data_dir, landing, *RAW_FEEDS))
