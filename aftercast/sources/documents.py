"""Strict parsing of whole JSON documents against a declared schema.

``from_json`` stops at the end of the first value and does not distinguish syntax errors from type mismatches.
The text is therefore parsed inside a wrapper, ``{"<key>": [text, {"<key>": ""}]}``, with a random sentinel key
that no document can predict: the text is complete JSON if and only if the array holds one value followed by
the sentinel. Valid documents are parsed once; only suspect ones are reparsed to diagnose the problem.
"""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    exists,
    from_json,
    get,
    isnull,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from aftercast.functions.columns import evaluate_once
from aftercast.functions.times import ISO_TIMESTAMP_FORMAT
from aftercast.schemas import DOUBLE, LONG, STRING, TIMESTAMP, fields_of, struct_of
from aftercast.sources.faults import (
    build_syntax_fault,
    find_type_mismatches,
    find_missing_keys,
)

ANY_ARRAY = ArrayType(STRING)
ANY_OBJECT = MapType(STRING, STRING)

_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
    "timeZone": "UTC",
}

_SENTINEL_KEY = f"seal_{uuid.uuid4().hex}"
_SENTINEL_JSON = f'{{"{_SENTINEL_KEY}":""}}'

# Matches a JSON string that starts like an object or array and could be mistaken for one when read as a string.
_STRINGIFIED_JSON_PATTERN = r'"(?:[{\[]|\\u00[57][bB])'


def _parse_with_sentinel(json_col: Column, schema: DataType) -> Column:
    element_type = (
        struct_of(**fields_of(schema), **{_SENTINEL_KEY: STRING})
        if isinstance(schema, StructType)
        else schema
    )
    wrapper_schema = struct_of(
        **{_SENTINEL_KEY: ArrayType(element_type)}, rejected=STRING
    )
    return from_json(
        concat(lit(f'{{"{_SENTINEL_KEY}":['), json_col, lit(f",{_SENTINEL_JSON}]}}")),
        wrapper_schema,
        _JSON_OPTIONS,
    )


def _is_fully_parsed(wrapper: Column, schema: DataType = STRING) -> Column:
    second_element = get(wrapper[_SENTINEL_KEY], 1)
    has_sentinel = (
        second_element == _SENTINEL_JSON
        if schema == STRING
        else second_element[_SENTINEL_KEY].isNotNull()
    )
    return (wrapper["rejected"].isNull() & has_sentinel).eqNullSafe(True)


def rename_fields(data_type: DataType, rename: Callable[[str], str]) -> DataType:
    """Recursively rename the fields of ``data_type``; a cast converts between the original and renamed types."""
    if isinstance(data_type, StructType):
        return struct_of(
            **{
                rename(field.name): rename_fields(field.dataType, rename)
                for field in data_type
            }
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(rename_fields(data_type.elementType, rename))
    return data_type


def _replace_types_with_string(data_type: DataType, *leaf_types: DataType) -> DataType:
    """Recursively replace ``leaf_types`` in ``data_type`` with the string type."""
    if isinstance(data_type, StructType):
        return struct_of(
            **{
                field.name: _replace_types_with_string(field.dataType, *leaf_types)
                for field in data_type
            }
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_replace_types_with_string(data_type.elementType, *leaf_types))
    return STRING if data_type in leaf_types else data_type


def _build_timestamp_cast_sql(expr: str, data_type: DataType, depth: int = 0) -> str:
    """Build SQL that strictly parses the timestamp strings in ``expr``; Spark's default also accepts "12:30"."""
    if data_type == TIMESTAMP:
        return "try_to_timestamp({}, '{}')".format(
            expr, ISO_TIMESTAMP_FORMAT.replace("'", "\\'")
        )
    if _replace_types_with_string(data_type, TIMESTAMP) == data_type:
        return expr
    if isinstance(data_type, ArrayType):
        return f"transform({expr}, item{depth} -> {_build_timestamp_cast_sql(f'item{depth}', data_type.elementType, depth + 1)})"
    field_exprs = (
        f"{_build_timestamp_cast_sql(f'{expr}.`{field.name}`', field.dataType, depth)} AS `{field.name}`"
        for field in data_type
    )
    return f"if({expr} IS NULL, NULL, struct({', '.join(field_exprs)}))"


def _build_suspect_value_sql(expr: str, data_type: DataType, depth: int = 0) -> str:
    """Build a SQL predicate that is true if a typed parse may have accepted an invalid value anywhere in ``expr``."""
    if isinstance(data_type, StructType):
        return " OR ".join(
            _build_suspect_value_sql(f"{expr}.`{field.name}`", field.dataType, depth)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        return f"exists({expr}, item{depth} -> {_build_suspect_value_sql(f'item{depth}', data_type.elementType, depth + 1)})"
    if data_type == TIMESTAMP:
        return f"({expr} IS NOT NULL AND {_build_timestamp_cast_sql(expr, data_type)} IS NULL)"
    return {
        STRING: f"left({expr}, 1) IN ('{{', '[')",
        DOUBLE: f"abs({expr}) = double('inf')",
    }.get(data_type, "false")


def with_parsed_json(df: DataFrame, json_col: str, schema: DataType) -> DataFrame:
    """Parse ``json_col`` into ``doc`` and add the flags ``is_json`` (valid syntax) and ``fits`` (matches the schema).

    If a document does not match the schema, its mismatched fields are null.
    """
    wrapper = col("frame")
    matches_schema = wrapper["rejected"].isNull()
    parses_as_string = exists(
        array(_parse_with_sentinel(col(json_col), STRING)),
        lambda reparsed: _is_fully_parsed(reparsed),
    )
    doc = get(wrapper[_SENTINEL_KEY], 0)
    doc = doc.dropFields(_SENTINEL_KEY) if isinstance(schema, StructType) else doc
    return (
        df.withColumn(
            "frame", evaluate_once(_parse_with_sentinel(col(json_col), schema))
        )
        .withColumn(
            "is_json",
            when(matches_schema, _is_fully_parsed(wrapper, schema)).otherwise(
                parses_as_string
            ),
        )
        .withColumns({"doc": when(col("is_json"), doc), "fits": matches_schema})
        .drop("frame")
    )


def with_entries(
    files: DataFrame,
    build_schema: Callable[[DataType], StructType],
    get_entries: Callable[[Column], Column],
    entry_type: DataType,
) -> DataFrame:
    """Parse bodies that contain one array, adding ``entries`` to the columns from ``with_parsed_json``.

    ``build_schema`` returns the document schema for an entry type, and ``get_entries`` extracts the array
    from a parsed document. An entry that is not an object keeps its position and has null fields.
    """
    fallback_entries = transform(
        get_entries(from_json("body", build_schema(STRING))),
        lambda entry_json: from_json(entry_json, entry_type),
    )
    entries = when(col("fits"), get_entries(col("doc"))).when(
        col("is_json"), fallback_entries
    )
    return with_parsed_json(files, "body", build_schema(entry_type)).withColumn(
        "entries", entries
    )


def with_typed_document(
    files: DataFrame, schema: StructType, required_keys: Mapping[str, str]
) -> DataFrame:
    """Parse each body into ``doc`` on an all-or-nothing basis, setting ``faults`` and ``reason`` if it is invalid.

    ``required_keys`` maps each required top-level key to its JSON type, "object" or "array". A required key that
    ``schema`` declares as a string is an object that is kept as raw JSON. Numbers may be encoded as strings.
    """
    raw_json_keys = [key for key in required_keys if schema[key].dataType == STRING]
    validation_schema = struct_of(
        **{
            name: data_type
            for name, data_type in fields_of(schema).items()
            if name not in raw_json_keys
        }
    )
    has_keys_sql = " AND ".join(
        f"doc.{key} " + ("LIKE '{%'" if key in raw_json_keys else "IS NOT NULL")
        for key in required_keys
    )
    passes_fast_check = F.expr(
        f"fits AND {has_keys_sql} AND ({_build_suspect_value_sql('doc', validation_schema)}) IS NOT TRUE"
    )
    missing_key_faults = find_missing_keys(required_keys)
    faults = (
        when(~col("is_json"), build_syntax_fault())
        .when(passes_fast_check & ~col("body").rlike(_STRINGIFIED_JSON_PATTERN), None)
        .when(size(missing_key_faults) > 0, missing_key_faults)
        .otherwise(find_type_mismatches(validation_schema))
    )
    parse_schema = _replace_types_with_string(schema, TIMESTAMP)
    coerced_doc = from_json(
        "body", _replace_types_with_string(parse_schema, LONG, DOUBLE)
    ).try_cast(parse_schema)
    valid_doc = when(
        isnull("reason"), when(col("fits"), col("doc")).otherwise(coerced_doc)
    )
    return (
        with_parsed_json(files, "body", parse_schema)
        .withColumn("doc", evaluate_once(col("doc")))
        .withColumn("faults", evaluate_once(faults))
        .withColumn("reason", get("faults", 0)["reason"])
        .withColumn("doc", evaluate_once(valid_doc))
        .selectExpr(
            *files.columns,
            "reason",
            "faults",
            f"{_build_timestamp_cast_sql('doc', schema)} AS doc",
        )
    )
