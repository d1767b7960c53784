"""Typed extraction from JSON with schema drift.

A document is parsed once into Spark's ``variant`` type and cast to a declared schema whose leaf fields
are still variants. Each leaf is then converted separately, so a type mismatch nulls only that field,
never the whole record or document.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    btrim,
    coalesce,
    concat,
    greatest,
    json_array_length,
    lit,
    nullif,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType, VariantType

from yieldmart.functions.columns import ColumnLike, as_column, record
from yieldmart.schemas import build_schema

ANY = VariantType()

_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
# Variant precision is limited to 38 digits. Longer numbers are parsed as strings prefixed with this noncharacter.
_LONG_NUMBER_MARKER = chr(0xFDD0)
_UP_TO_LONG_NUMBER = rf'\G((?:[^"\d-]++|{_STRING}|[-+.\deE]{{1,38}}+(?![-+.\deE]))*+)({_NUMBER})(?![-+.\deE]|\s*+:)'
# Matches a JSON number, optionally quoted, either as a scalar or as the first element of an array.
_WRAPPED_NUMBER = rf'\A\[?("?){_LONG_NUMBER_MARKER}?({_NUMBER})\1(?:[,\]]|\z)'
# The parser rejects a nesting depth of 1,000, which is far deeper than any field we read.
_MAX_DEPTH = 500
# Variants are limited to 128 MiB. Input below this size cannot reach that limit.
_MAX_SAFE_BYTES = 16 * 2**20


def shape(*fields: str) -> StructType:
    """Build the schema of a JSON object, with each of the given fields typed as a variant."""
    return build_schema(**dict.fromkeys(fields, ANY))


def _quote_long_numbers(json_text: Column) -> Column:
    quoted = regexp_replace(
        json_text, _UP_TO_LONG_NUMBER, f'$1"{_LONG_NUMBER_MARKER}$2"'
    )
    return when(json_text.rlike(r"[:,\[]\s*+[-+.\deE]{39}"), quoted).otherwise(
        json_text
    )


def _truncate_deep_values(json_text: Column) -> Column:
    """Replace values nested deeper than ``_MAX_DEPTH`` with empty arrays. Return null if there are none."""
    tokens = regexp_extract_all(
        json_text, lit(rf'(?s)(?:[^"{{}}\[\]]++|{_STRING})++|.'), 0
    )

    def next_depth(acc: Column, token: Column) -> Column:
        return (
            acc.depth
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int")
        )

    def track_max_depth(acc: Column, token: Column) -> Column:
        return record(
            depth=next_depth(acc, token), deepest=greatest(acc.deepest, acc.depth)
        )

    def append_token(acc: Column, token: Column) -> Column:
        depth = next_depth(acc, token)
        output_token = (
            when(acc.depth > _MAX_DEPTH, "")
            .when(depth > _MAX_DEPTH, "[]")
            .otherwise(token)
        )
        return record(depth=depth, text=concat(acc.text, output_token))

    is_too_deep = (
        aggregate(tokens, record(depth=0, deepest=0), track_max_depth).deepest
        > _MAX_DEPTH
    )
    return when(
        is_too_deep, aggregate(tokens, record(depth=0, text=""), append_token).text
    )


def parse_variant(json_text: ColumnLike) -> Column:
    """Parse JSON for :func:`extract_typed`. Add the result with ``with_expensive_columns`` to parse it only once.

    Spark's parser ignores trailing content after the first value. To detect it, the input is wrapped in an
    array between two copies of its own hash, which match only if the input is exactly one JSON value.

    Parser limits are never treated as malformed JSON: long numbers keep their digits, values nested too
    deeply are replaced with empty arrays, and an oversized document raises an error.
    """
    json_text = as_column(json_text)
    sentinel = xxhash64(json_text).cast("string")
    wrapped = _quote_long_numbers(
        concat(lit("["), sentinel, lit(","), json_text, lit(","), sentinel, lit("]"))
    )
    is_too_large = (octet_length(json_text) > _MAX_SAFE_BYTES) & (
        json_array_length(wrapped) == 3
    )
    return coalesce(
        try_parse_json(wrapped),
        when(
            is_too_large,
            raise_error("A JSON document is too large for Spark's variant type"),
        ),
        try_parse_json(_truncate_deep_values(wrapped)),
    )


def extract_typed(parsed: ColumnLike, target_type: str, path: str = "") -> Column:
    """Extract a parsed document, or the value at ``path``, as ``target_type``.

    Returns null if the input was not complete JSON. Nested values that do not match the schema are also null.
    """
    is_complete = try_variant_get(parsed, "$[0]", "string") == try_variant_get(
        parsed, "$[2]", "string"
    )
    return when(is_complete, try_variant_get(parsed, f"$[1]{path}", target_type))


def _is_number(json_text: Column) -> Column:
    return F.ascii(json_text).between(ord("-"), ord("9"))


def _is_long_number(json_text: Column) -> Column:
    return json_text.startswith(f'"{_LONG_NUMBER_MARKER}')


def json_type(value: ColumnLike) -> Column:
    """Return the JSON type: ``absent``, ``null``, ``number``, ``string``, ``array`` or ``other``."""
    json_text = to_json(value)
    return (
        when(json_text.isNull(), "absent")
        .when(json_text == "null", "null")
        .when(_is_number(json_text) | _is_long_number(json_text), "number")
        .when(json_text.startswith('"'), "string")
        .when(json_text.startswith("["), "array")
        .otherwise("other")
    )


def as_number(value: ColumnLike) -> Column:
    """Cast a JSON number to double and anything else to null. A plain cast would coerce ``true`` to 1."""
    json_text = to_json(value)
    unquoted = btrim(json_text, lit(f'"{_LONG_NUMBER_MARKER}'))
    return (
        when(_is_number(json_text), json_text)
        .when(_is_long_number(json_text), unquoted)
        .try_cast("double")
    )


def as_measure(value: ColumnLike) -> Column:
    """Cast a JSON number or numeric string, as a scalar or first array element, to double; otherwise null."""
    json_text = to_json(value)
    unwrapped = nullif(regexp_extract(json_text, _WRAPPED_NUMBER, 2), lit(""))
    return (
        when(_is_number(json_text), json_text)
        .when(json_text != "null", unwrapped)
        .cast("double")
    )


def as_text(value: ColumnLike) -> Column:
    """Cast a JSON string or integer to string and anything else to null."""
    variant_type = schema_of_variant(value)
    text = as_column(value).try_cast("string")
    digits = regexp_substr(text, lit(rf"(?<=\A{_LONG_NUMBER_MARKER})-?\d++\z"))
    unmarked = when(text.startswith(_LONG_NUMBER_MARKER), digits).otherwise(text)
    return when(
        variant_type.isin("STRING", "BIGINT") | variant_type.like("DECIMAL(%,0)"),
        unmarked,
    )


def as_text_list(value: ColumnLike) -> Column:
    """Apply :func:`as_text` to each array element, preserving order and nulls. Return null for non-arrays."""
    return transform(as_column(value).try_cast(ArrayType(ANY)), as_text)


def as_flag(value: ColumnLike) -> Column:
    """Cast a JSON boolean to boolean and anything else to null."""
    return when(
        schema_of_variant(value) == "BOOLEAN", as_column(value).try_cast("boolean")
    )
