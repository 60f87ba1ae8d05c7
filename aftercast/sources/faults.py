"""Validation errors for a JSON document: each invalid field or item, with its JSON path and actual type.

A parser that reads values as text cannot distinguish the string "true" from the boolean true. Every string in the
document, including keys, is therefore prefixed with a marker, so the first character of a value identifies its JSON
type. This is much slower than a typed parse, so it is evaluated only for documents that the typed parse cannot validate.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    concat,
    create_map,
    expr,
    format_string,
    from_json,
    json_object_keys,
    left,
    lit,
    regexp_replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from aftercast.functions.times import parse_iso_timestamp
from aftercast.functions.values import parse_double, parse_integer
from aftercast.schemas import STRING, struct_of, array_of_structs

NOT_JSON = "not_json"
MISSING_KEY = "missing_key"
BAD_ITEM = "bad_item"
BAD_TYPE = "bad_type"

FAULTS_TYPE = array_of_structs(
    json_path=STRING, reason=STRING, found=STRING, message=STRING
)

_STRING_MARKER = "s"
_MARKED_BODY_SQL = (
    rf"""regexp_replace(body, r'"((?:[^"\\]++|\\.)*+)"', '"{_STRING_MARKER}$1"')"""
)
_JSON_TYPE_BY_PREFIX = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}
_EXPECTED_JSON_TYPES = {
    StructType: "object",
    ArrayType: "array",
    BooleanType: "boolean",
    StringType: "text or another scalar",
    LongType: "64-bit integer",
    DoubleType: "finite number",
    TimestampType: "ISO date and time with an offset",
}


def _infer_json_type(text: Column) -> Column:
    type_map = create_map(
        *(lit(part) for entry in _JSON_TYPE_BY_PREFIX.items() for part in entry)
    )
    return when(text.isNull(), "null").otherwise(
        coalesce(type_map[left(text, lit(1))], lit("number"))
    )


def _build_fault(path: Column, reason: str, found: Column, expected: Column) -> Column:
    message = concat(lit("expected: "), expected)
    return struct(path, lit(reason), found, message).cast(FAULTS_TYPE.elementType)


def _drop_null_faults(faults: Column) -> Column:
    return F.filter(faults, lambda fault: fault.isNotNull())


def _get_json_member(path: str) -> tuple[Column, Column]:
    """Return the text at a dot-separated key path, and whether the last key exists."""
    text = expr(_MARKED_BODY_SQL)
    for key in (_STRING_MARKER + key for key in path.split(".")):
        parent = text
        text = from_json(text, struct_of(**{key: STRING}))[key]
    return text, array_contains(json_object_keys(parent), key)


def build_syntax_fault() -> Column:
    """Return a single-element fault array for a ``body`` that is not valid JSON."""
    return array(
        _build_fault(
            lit("$"),
            NOT_JSON,
            lit(None).cast(STRING),
            lit("exactly one complete JSON value"),
        )
    )


def find_missing_keys(required_types: Mapping[str, str]) -> Column:
    """Return a fault for each dot-separated path where ``body`` has no value of the required JSON type."""
    faults = []
    for path, expected_type in required_types.items():
        text, key_exists = _get_json_member(path)
        found = when(key_exists, _infer_json_type(text)).otherwise("absent")
        faults.append(
            when(
                found != expected_type,
                _build_fault(lit(f"$.{path}"), MISSING_KEY, found, lit(expected_type)),
            )
        )
    return _drop_null_faults(array(*faults))


def find_bad_items(
    path: str, is_valid: Callable[[Column], Column], expected: str
) -> Column:
    """Return a fault for each index of the array at ``path`` for which ``is_valid`` is false."""

    def validate_item(text: Column, index: Column) -> Column:
        item_path = format_string(f"$.{path}[%d]", index)
        return when(
            ~is_valid(index),
            _build_fault(item_path, BAD_ITEM, _infer_json_type(text), lit(expected)),
        )

    return _drop_null_faults(
        transform(
            from_json(_get_json_member(path)[0], ArrayType(STRING)), validate_item
        )
    )


def _build_declared_values_sql(
    text_sql: str, path_sql: str, data_type: DataType, depth: int = 0
) -> str:
    """Build SQL that lists the path, expected type and text of a value and of its declared nested values."""
    current_sql = f"array(struct({path_sql} AS path, '{_EXPECTED_JSON_TYPES[type(data_type)]}' AS expected, {text_sql} AS text))"
    value_var = f"value{depth}"
    index_var = f"index{depth}"
    if isinstance(data_type, StructType):
        fields_ddl = ", ".join(
            f"`{_STRING_MARKER}{field.name}` string" for field in data_type
        )
        children_sql = ", ".join(
            _build_declared_values_sql(
                f"{value_var}.`{_STRING_MARKER}{field.name}`",
                f"{path_sql} || '.{field.name}'",
                field.dataType,
                depth + 1,
            )
            for field in data_type
        )
        nested_sql = f"transform(array(from_json({text_sql}, '{fields_ddl}')), {value_var} -> concat({children_sql}))"
    elif isinstance(data_type, ArrayType):
        children_sql = _build_declared_values_sql(
            value_var,
            f"{path_sql} || '[' || {index_var} || ']'",
            data_type.elementType,
            depth + 1,
        )
        nested_sql = f"transform(coalesce(from_json({text_sql}, 'array<string>'), array()), ({value_var}, {index_var}) -> {children_sql})"
    else:
        return current_sql
    return f"concat({current_sql}, flatten({nested_sql}))"


def find_type_mismatches(schema: StructType) -> Column:
    """Return a fault for each non-null value in ``body`` that cannot be parsed as its declared type."""

    def validate_type(value: Column) -> Column:
        found = _infer_json_type(value["text"])
        expected = value["expected"]
        content = regexp_replace(value["text"], f"^{_STRING_MARKER}", "")
        matches_type = (
            when(
                expected == _EXPECTED_JSON_TYPES[LongType],
                parse_integer(content).isNotNull(),
            )
            .when(
                expected == _EXPECTED_JSON_TYPES[DoubleType],
                parse_double(content).isNotNull(),
            )
            .when(
                expected == _EXPECTED_JSON_TYPES[TimestampType],
                parse_iso_timestamp(content).isNotNull(),
            )
            .when(
                expected == _EXPECTED_JSON_TYPES[StringType],
                ~found.isin("object", "array"),
            )
            .otherwise(found == expected)
        )
        return when(
            (found != "null") & ~matches_type,
            _build_fault(value["path"], BAD_TYPE, found, expected),
        )

    return _drop_null_faults(
        transform(
            expr(_build_declared_values_sql(_MARKED_BODY_SQL, "'$'", schema)),
            validate_type,
        )
    )
