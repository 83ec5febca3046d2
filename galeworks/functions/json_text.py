"""JSON parsing and serialisation. Parsing enforces syntax but tolerates missing or mistyped fields."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    rlike,
    schema_of_variant,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from galeworks.schemas import BOOLEAN, STRING, record

# Declare arrays of objects with this type, read them with any_as_text and parse each element
# separately. One mistyped element makes Spark stop parsing a typed array and the fields after it.
STRING_ARRAY = ArrayType(STRING)

_WHITESPACE_PATTERN = r"[ \t\r\n]*"
_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed",
}
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}
# Spark ignores trailing content after a JSON value, so the input is wrapped in an array ending in
# this unguessable sentinel. It is the second element only if the input is exactly one valid value.
_MARKER = f"m{uuid.uuid4().hex}"


def is_blank(text: Column | str) -> Column:
    """Return whether ``text`` is null, empty or only spaces, tabs and line breaks."""
    return coalesce(text, lit("")).rlike(rf"\A{_WHITESPACE_PATTERN}\z")


def is_json(text: Column | str) -> Column:
    """Return whether ``text`` is exactly one JSON value of any type; never null."""
    wrapped = concat(lit("["), text, lit(f',"{_MARKER}"]'))
    return get(from_json(wrapped, STRING_ARRAY, _READ_OPTIONS), 1).eqNullSafe(_MARKER)


def is_json_object(text: Column | str) -> Column:
    """Return whether ``text`` is a JSON object; never null."""
    return rlike(text, lit(rf"\A{_WHITESPACE_PATTERN}\{{")) & is_json(text)


def _to_variant_schema(data_type: DataType) -> DataType:
    """Recursively replace string types with variants, which preserve the original JSON type."""
    if isinstance(data_type, StructType):
        return record(
            **{field.name: _to_variant_schema(field.dataType) for field in data_type}
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_variant_schema(data_type.elementType))
    return VariantType() if data_type == STRING else data_type


def _variants_to_strings(value: Column, data_type: DataType) -> Column:
    """Cast from ``_to_variant_schema(data_type)`` to ``data_type``; non-string variants become null."""
    if isinstance(data_type, StructType):
        fields = (
            _variants_to_strings(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _variants_to_strings(element, data_type.elementType)
        )
    if data_type == STRING:
        return when(schema_of_variant(value) == "STRING", value.cast(STRING))
    return value


def parse_json_object(
    text: Column | str, schema: StructType, any_as_text: bool = False
) -> Column:
    """Parse ``text`` into a struct matching ``schema``, or null if it is not a JSON object.

    Missing or mistyped fields become null without affecting other fields. With ``any_as_text``,
    string fields accept any value as its JSON text. Spark marks both type mismatches and syntax
    errors as corrupt records, so only those records are parsed again to distinguish the two.
    """
    read_schema = schema if any_as_text else _to_variant_schema(schema)
    wrapper_type = ArrayType(record(read_schema, **{_MARKER: BOOLEAN}))
    wrapped = concat(lit(f'{{"{_MARKER}":['), text, lit(f',{{"{_MARKER}":true}}]}}'))

    def extract_if_valid(parsed: Column) -> Column:
        value = get(parsed[_MARKER], 0)
        sentinel = get(parsed[_MARKER], 1)
        is_valid = sentinel[_MARKER] & (parsed["flawed"].isNull() | is_json(text))
        result = (
            value.dropFields(_MARKER)
            if any_as_text
            else _variants_to_strings(value, schema)
        )
        return when(is_valid, result)

    parsed = from_json(
        wrapped, record(**{_MARKER: wrapper_type}, flawed=STRING), _READ_OPTIONS
    )
    return transform(array(parsed), extract_if_valid)[0]


def to_json_object(struct_col: Column) -> Column:
    """Serialise a struct to JSON with explicit nulls and UTC yyyy-MM-dd HH:mm:ss timestamps."""
    return to_json(struct_col, _WRITE_OPTIONS)
