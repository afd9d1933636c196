"""Strict JSON parsing where an invalid field becomes null without affecting other fields."""

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    rpad,
    rtrim,
    schema_of_variant,
    size,
    substr,
    to_json,
    transform,
    when,
)

from zonecast.functions.text import PLAIN_DECIMAL
from zonecast.functions.values import finite_or_null
from zonecast.schemas import Fields, to_ddl

# Marks text inserted by this module. Producers cannot guess it, and it never appears in results.
_SENTINEL = secrets.token_hex(12)
_ENTRIES_FIELD = f"of_{_SENTINEL}"
_PARSER_OPTIONS = {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "trouble"}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_BARE_NUMBER = rf'\G((?:[^"\dNI-]++|{_STRING})*+)([\w.+-]++)'
_INVALID_INFINITY = rf'\A(?:[^"I+]++|{_STRING}|Inf|\+\d)*+[I+]'
_NUMBER_PARTS = r"\A-?(\d++)\.?(\d*+)[eE]?([+-]?\d*+)\z"


def parse_json_document(text: Column, fields: Fields) -> Column:
    """Parse JSON text into the intermediate struct expected by :func:`json_object`.

    ``from_json`` ignores content after the first value and cannot distinguish malformed JSON from
    an object missing the requested fields. The text is therefore wrapped in an array, followed by a
    sentinel, which is parsed as the second of two entries only if the text was exactly one value.
    """
    wrapped = concat(
        lit(f'{{"{_ENTRIES_FIELD}":['), text, lit(f',{{"_seal":"{_SENTINEL}"}}]}}')
    )
    entry_ddl = to_ddl({**fields, "_seal": "string"})
    return from_json(
        wrapped,
        f"{_ENTRIES_FIELD} array<struct<{entry_ddl}>>, trouble string",
        _PARSER_OPTIONS,
    )


def json_object(document: Column, text: Column) -> Column:
    """Return the fields of a parsed document, or null if its text was not exactly one JSON object.

    Unquoted NaN and Infinity are allowed. Spark's parser continues after both type and syntax errors
    in a requested field, so corrupt records are reparsed with no requested fields to check syntax.
    """
    entries = document[_ENTRIES_FIELD]
    is_single_value = (size(entries) == 2) & (get(entries, 1)["_seal"] == _SENTINEL)
    is_well_formed = (
        document["trouble"].isNull() | parse_json_document(text, {})["trouble"].isNull()
    )
    has_invalid_infinity = (text.contains("INF") | text.contains("+Inf")) & text.rlike(
        _INVALID_INFINITY
    )
    return when(
        is_single_value & is_well_formed & ~has_invalid_infinity,
        get(entries, 0).dropFields("_seal"),
    )


def json_raw_field(text: Column, name: str) -> Column:
    """Extract a field of a well-formed object as text, preserving the original number formatting.

    This reparses the object, so use it only when a number may have been reformatted.
    """
    quoted = regexp_replace(text, _NEXT_BARE_NUMBER, f'$1"<{_SENTINEL}$2{_SENTINEL}>"')
    field = from_json(quoted, to_ddl({name: "string"}))[name]
    return regexp_replace(field, f'"?<{_SENTINEL}|{_SENTINEL}>"?', "")


def json_string(value: Column) -> Column:
    """Return a variant's string value, or null if it is not a JSON string."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_number(value: Column) -> Column:
    """Cast a variant to double; return null unless it is a finite number or quoted plain decimal."""
    return finite_or_null(_unquote_decimal(value).try_cast("double"))


def json_integer(value: Column, raw_text: Column) -> Column:
    """Like :func:`json_number`, but return an exact bigint: 18.0 is valid, 3.5 and 2^63 become null.

    Variants round numbers with an exponent or too many digits, so those are parsed from ``raw_text``.
    """
    text = _unquote_decimal(value)
    integer_part = regexp_extract(text, r"\A([+-]?\d++)\.0*+\z", 1).try_cast("bigint")
    exact = transform(array(raw_text), _parse_integer)[0]
    is_double = schema_of_variant(value) == "DOUBLE"
    return coalesce(
        text.try_cast("bigint"), when(is_double, exact).otherwise(integer_part)
    )


def to_json_bytes(record: Column) -> Column:
    """Serialize a struct to a UTF-8 JSON object, including null fields."""
    return to_json(record, {"ignoreNullFields": "false"}).cast("binary")


def _parse_integer(number: Column) -> Column:
    """Parse a JSON number as a bigint; return null if it is fractional after applying the exponent."""
    integer_part, fraction, exponent = (
        regexp_extract(number, _NUMBER_PARTS, n) for n in (1, 2, 3)
    )
    digits = rtrim(concat(integer_part, fraction), lit("0"))
    decimal_pos = length(integer_part) + when(exponent == "", 0).otherwise(
        exponent.try_cast("smallint")
    )
    sign = when(number.startswith("-"), "-").otherwise("")
    scaled = concat(sign, rpad(digits, decimal_pos, "0")).try_cast("bigint")
    return (
        when(integer_part == "", None)
        .when(digits == "", 0)
        .when(length(digits) <= decimal_pos, scaled)
    )


def _unquote_decimal(value: Column) -> Column:
    """Serialize a variant to JSON, stripping the quotes if they enclose a plain decimal.

    Other strings keep their quotes and so fail every numeric cast. This is also about twice as fast
    as casting the variant directly.
    """
    text = to_json(value)
    unquoted = substr(text, lit(2), length(text) - 2)
    return when(
        text.startswith('"') & unquoted.rlike(PLAIN_DECIMAL), unquoted
    ).otherwise(text)
