"""Parse raw feed strings into typed values."""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_replace,
    translate,
    trim,
    try_to_timestamp,
    unix_micros,
    when,
    year,
)

from payweave.functions.times import EPOCH, MICROSECOND, timestamp_ntz_literal

# Field values that are treated as null in input CSV files.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN")

# Risk levels as defined by the risk provider.
CLEAN, SUSPICIOUS, CONFIRMED = 0, 1, 2

# Spark's casts accept far more than the feeds allow ("1d", "2025"), so validate by regex first.
_DECIMAL_PATTERN = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_INFINITY_PATTERN = r"(?i:inf|infinity)"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_OF_DAY_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def nullify_markers(text: Column, markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Replace null markers with null, leaving other values unchanged."""
    return when(~text.isin(*markers), text)


def parse_number(text: Column, allow_infinite: bool = False) -> Column:
    """Parse a decimal string as a double, ignoring surrounding spaces; null if invalid."""
    number_pattern = (
        f"(?:{_DECIMAL_PATTERN}|{_INFINITY_PATTERN})"
        if allow_infinite
        else _DECIMAL_PATTERN
    )
    return when(
        text.rlike(rf"\A *+[+-]?{number_pattern} *+\z"), text.try_cast("double")
    )


def parse_time(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd[ HH:mm:ss[.ffffff]]`` string as a timestamp; null if invalid."""
    is_well_formed = text.rlike(
        rf"\A{_DATE_PATTERN}(?: {_TIME_OF_DAY_PATTERN}(?:\.[0-9]{{1,6}})?)?\z"
    )
    return when(is_well_formed, text.try_cast("timestamp_ntz"))


def parse_time_with_format(text: Column, pattern: str) -> Column:
    """Parse a timestamp using a Spark datetime pattern with no time zone; null if invalid."""
    instant = try_to_timestamp(concat(text, lit(" Z")), lit(f"{pattern} X"))
    timestamp = timestamp_ntz_literal(EPOCH) + lit(MICROSECOND) * unix_micros(instant)
    return when(year(timestamp).between(1, 9999), timestamp)


def year_first(text: Column) -> Column:
    """Convert ``dd/MM/yyyy HH:mm:ss`` to the ``parse_time`` format; other values are unchanged."""
    day_first_pattern = (
        rf"\A([0-9]{{2}})/([0-9]{{2}})/([0-9]{{4}}) ({_TIME_OF_DAY_PATTERN})\z"
    )
    return regexp_replace(text, day_first_pattern, "$3-$2-$1 $4")


def parse_risk_flag(flag: Column) -> Column:
    """Parse a flag that is numerically 0, 1 or 2, like ``" 1"`` or ``"2.0"``; otherwise null."""
    number = parse_number(flag.cast("string"))
    return when(number.isin(CLEAN, SUSPICIOUS, CONFIRMED), number.try_cast("int"))


def repair_risk_flag(flag: Column) -> Column:
    """Parse the flag as an integer, defaulting missing and invalid values to ``CLEAN``."""
    return coalesce(parse_risk_flag(flag), lit(CLEAN))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def loose_id(identifier: Column) -> Column:
    """Normalize an id for near-match detection: trim spaces and uppercase ASCII letters."""
    return translate(trim(identifier), string.ascii_lowercase, string.ascii_uppercase)
