"""Strict parsers and validators for API responses. Invalid input returns null or false instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    inline,
    json_array_length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DecimalType

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NUMBER_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# Limit the exponent to three digits; otherwise the cast could build a number with billions of digits.
_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d{1,3})?\z"
_LOCAL_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d)?\z"


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one standard JSON value. Never returns null.

    Spark's parsers ignore trailing content after the first value. Requiring the text to parse both
    as an object member and as the only element of an array rules out trailing content. Neither
    parse materializes the value, so memory use stays low even for large payloads.
    """
    object_json = concat(lit('{"value":'), text, lit(',"complete":true}'))
    array_json = concat(lit("["), text, lit("]"))
    is_complete = from_json(object_json, "complete boolean", _STRICT_JSON_OPTIONS)[
        "complete"
    ]
    return coalesce(is_complete & (json_array_length(array_json) == 1), lit(False))


def is_number(text: Column) -> Column:
    """Check whether ``text`` is a decimal number of any magnitude. Never returns null."""
    return coalesce(text.rlike(_NUMBER_PATTERN), lit(False))


def parse_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Parse ``text`` as ``decimal_type``, rounding to its scale with ties away from zero.

    There is no intermediate double, so 6.995 rounds to 7.00. Returns null on invalid input or overflow.
    """
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast(decimal_type))


def parse_clock_time(text: Column) -> Column:
    """Parse a local timestamp such as ``2026-05-31T14:00`` (seconds optional), returning null if invalid."""
    return when(text.rlike(_LOCAL_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def with_pushdown_barrier(**columns: Column) -> Column:
    """Wrap named ``select`` columns in a generator so each is evaluated only once per row.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which
    would reparse a payload for every reference. The generator blocks this predicate pushdown.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )
