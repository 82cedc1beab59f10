"""Validation and exact parsing of decimal strings.

Tables support two decimal types. A *numeric* is ``decimal(38,9)``. A *wide decimal* has up to 77
digits, which exceeds Spark's maximum precision, and is stored as a string. Both are validated on
their digit strings, so values are never rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    ltrim,
    rpad,
    rtrim,
    split_part,
    substring_index,
    when,
)
from pyspark.sql.types import DecimalType

NUMERIC = DecimalType(38, 9)

# Wide decimal bounds: -2**255 and 2**255 - 1, each divided by 10**38.
WIDE_SCALE = 38
WIDE_MIN = (
    "-578960446186580977117854925043439539266.34992332820282019728792003956564819968"
)
WIDE_MAX = (
    "578960446186580977117854925043439539266.34992332820282019728792003956564819967"
)

_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"


def _integer_digits(text: Column) -> Column:
    """Extract the digits before the decimal point, without the sign or leading zeros."""
    return ltrim(substring_index(text, ".", 1), lit("+-0"))


def _fraction_digits(text: Column) -> Column:
    """Extract the digits after the decimal point, without trailing zeros."""
    return rtrim(split_part(text, lit("."), lit(2)), lit("0"))


def _magnitude_exceeds(text: Column, limit: str) -> Column:
    """Check whether the absolute value of ``text`` exceeds that of ``limit``.

    With leading and trailing zeros stripped and integer parts of equal length, lexicographic
    order matches numeric order.
    """
    limit_integer, _, limit_fraction = limit.lstrip("-").partition(".")
    integer_part = _integer_digits(text)
    digits = concat(integer_part, _fraction_digits(text))
    return (length(integer_part) > len(limit_integer)) | (
        (length(integer_part) == len(limit_integer))
        & (digits > limit_integer + limit_fraction)
    )


def _status(text: Column, overflows: Column, safe_digits: int, scale: int) -> Column:
    """Classify a decimal string, with a regex fast path as most are too short to hit a limit."""
    fast_path_pattern = rf"\A[+-]?[0-9]{{1,{safe_digits}}}+(\.[0-9]{{1,{scale}}}+)?\z"
    return (
        when(text.isNull(), "missing")
        .when(text.rlike(fast_path_pattern), "ok")
        .when(~text.rlike(_DECIMAL_PATTERN), "malformed")
        .when(overflows, "overflow")
        .when(length(_fraction_digits(text)) > scale, "too_fine")
        .otherwise("ok")
    )


def _format_fixed_point(text: Column, scale: int) -> Column:
    integer_part = _integer_digits(text)
    fraction_part = _fraction_digits(text)
    is_negative = text.startswith("-") & ((integer_part != "") | (fraction_part != ""))
    return concat(
        when(is_negative, "-").otherwise(""),
        when(integer_part == "", "0").otherwise(integer_part),
        lit("."),
        rpad(fraction_part, scale, "0"),
    )


def numeric_status(text: Column) -> Column:
    """Validate a string against the numeric type.

    Returns the first matching status: ``missing``, ``malformed`` (not digits with an optional sign
    and fraction), ``overflow``, ``too_fine`` (would require rounding) or ``ok``.
    """
    max_int_digits = NUMERIC.precision - NUMERIC.scale
    return _status(
        text,
        length(_integer_digits(text)) > max_int_digits,
        max_int_digits,
        NUMERIC.scale,
    )


def to_numeric(text: Column) -> Column:
    """Cast a string to the numeric type, returning null if it cannot be represented exactly."""
    return when(numeric_status(text) == "ok", text.try_cast(NUMERIC))


def wide_decimal_status(text: Column) -> Column:
    """Validate a string against the wide decimal type. See :func:`numeric_status` for statuses."""
    overflows = when(
        text.startswith("-"), _magnitude_exceeds(text, WIDE_MIN)
    ).otherwise(_magnitude_exceeds(text, WIDE_MAX))
    return _status(text, overflows, WIDE_MAX.index(".") - 1, WIDE_SCALE)


def is_wide_decimal(text: Column) -> Column:
    """Check whether a string is a valid wide decimal."""
    return wide_decimal_status(text) == "ok"


def to_wide_decimal(text: Column) -> Column:
    """Normalize a wide decimal to its canonical string with scale 38, or null if invalid.

    Equal values produce equal strings, so the result works in equality checks and as a grouping
    or join key.
    """
    return when(is_wide_decimal(text), _format_fixed_point(text, WIDE_SCALE))
