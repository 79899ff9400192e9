"""JSON parsing with strict syntax validation and lenient type handling.

On its own, ``from_json`` accepts trailing content, returns partial results for truncated documents,
and nulls an entire array because of one invalid element. Ingestion needs the opposite: malformed
JSON is rejected, and a type mismatch nulls only the affected value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    from_json,
    json_array_length,
    lit,
    replace,
    size,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from pitchpace.functions.sql import let
from pitchpace.schemas import BOOLEAN, STRING, make_schema

_STRICT = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}


def parse_json(text: Column, schema: StructType | ArrayType) -> Column:
    """Parse ``text`` using ``schema``, which describes an object or an array of objects.

    Return null unless the text is exactly one JSON value of that top-level type. Missing keys,
    values of the wrong type and non-object array elements become null. Input that matches the
    schema is parsed once; only other input falls back to a second, recursive parse.
    """
    is_container = text.rlike(r"^\s*[\[{]")
    fallback = let(
        _parse_single_value(text, STRING), lambda raw: _parse_lenient(raw, schema)
    )
    return coalesce(_parse_single_value(text, schema), when(is_container, fallback))


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` in a generator expression to block predicate pushdown.

    Spark would otherwise inline an expensive expression into every filter on its result.
    """
    return explode(array(value))


def _parse_single_value(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as exactly one value of ``data_type``, returning null on any error.

    The text is wrapped in an envelope whose end marker is only reached without trailing content.
    Input that closes the envelope's array itself is caught by checking that a sentinel element can
    still be appended to the array.
    """
    envelope = from_json(
        concat(lit('{"values":['), text, lit('],"closed":true}')),
        make_schema(values=ArrayType(data_type), closed=BOOLEAN, _error=STRING),
        _STRICT,
    )
    is_single_value = json_array_length(concat(lit("["), text, lit(",0]"))) == 2

    def unwrap(parsed: Column) -> Column:
        is_valid = (
            parsed["closed"] & parsed["_error"].isNull() & (size(parsed["values"]) == 1)
        )
        return when(is_valid & is_single_value, parsed["values"][0])

    return let(envelope, unwrap)


def _parse_lenient(raw: Column, schema: StructType | ArrayType) -> Column:
    """Parse valid, compact JSON one nesting level at a time so type errors do not propagate."""
    if isinstance(schema, ArrayType):
        parsed_arrays = [
            from_json(text, ArrayType(STRING), _STRICT)
            for text in (raw, _prefix_strings_with_space(raw))
        ]
        elements = zip_with(*parsed_arrays, _null_if_json_string)
        return transform(
            elements, lambda element: _parse_lenient(element, schema.elementType)
        )
    return when(raw.startswith("{"), _parse_fields_lenient(raw, schema))


def _parse_fields_lenient(raw: Column, schema: StructType) -> Column:
    field_types = {field.name: field.dataType for field in schema}
    nested_fields = [
        name
        for name, data_type in field_types.items()
        if isinstance(data_type, StructType | ArrayType)
    ]
    top_level = from_json(
        raw, make_schema(**field_types | dict.fromkeys(nested_fields, STRING)), _STRICT
    )

    def parse_field(parsed: Column, name: str) -> Column:
        if name not in nested_fields:
            return parsed[name]
        spaced = from_json(
            _prefix_strings_with_space(raw),
            make_schema(**{f" {name}": STRING}),
            _STRICT,
        )[f" {name}"]
        return let(
            _null_if_json_string(parsed[name], spaced),
            lambda v: _parse_value_lenient(v, field_types[name]),
        )

    return let(
        top_level,
        lambda parsed: struct(*[parse_field(parsed, n).alias(n) for n in field_types]),
    )


def _parse_value_lenient(value: Column, data_type: StructType | ArrayType) -> Column:
    if isinstance(data_type, StructType):
        return when(value.isNotNull(), _parse_fields_lenient(value, data_type))
    return _parse_lenient(value, data_type)


def _prefix_strings_with_space(raw: Column) -> Column:
    """Insert a space after each double quote so every JSON string and key starts with one."""
    return replace(raw, lit('"'), lit('" '))


def _null_if_json_string(value: Column, spaced: Column) -> Column:
    """Replace a JSON string with "0": Spark unquotes it, so it could parse as an object or array."""
    return when(spaced.startswith(" "), "0").otherwise(value)
