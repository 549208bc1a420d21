"""Split a column of RFC 4180 records into fields, and format values as CSV cells.

``from_csv`` is unsuitable for validating input files: it requires a single schema for all rows and
silently repairs malformed quoting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    format_string,
    greatest,
    isnan,
    length,
    lit,
    overlay,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    rpad,
    split,
    substring_index,
    to_date,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"

# Any 15-digit decimal round-trips through a double; 17 digits uniquely identify any double.
_SAFE_DIGITS, _MAX_DIGITS = 15, 17


def split_record(record: Column) -> Column:
    """Split a CSV record into an array of unquoted fields; null if its quoting is malformed."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    return when(~record.contains('"'), split(record, ",")).when(
        record.rlike(_RECORD_PATTERN), transform(raw_fields, _unquote)
    )


def time_cell(time: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, plus six fractional digits if nonzero."""
    text = time.cast("string")
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)


def date_cell(time: Column) -> Column:
    """Format a timestamp like ``time_cell``, but omit the time of day at midnight."""
    day = to_date(time)
    return when(time == day.cast("timestamp_ntz"), day.cast("string")).otherwise(
        time_cell(time)
    )


def boolean_cell(value: Column) -> Column:
    """Format a boolean as ``True`` or ``False``."""
    return when(value, "True").when(~value, "False")


def amount_cell(amount: Column) -> Column:
    """Format an amount as the shortest decimal string that round-trips, without an exponent.

    NaN becomes null, and infinities become ``inf`` and ``-inf``.
    """
    text = amount.cast("string")
    magnitude = F.abs(amount)
    sign = when(amount < 0, "-").otherwise("")
    return (
        when(amount.isNull() | isnan(amount), None)
        .when(magnitude == float("inf"), concat(sign, lit("inf")))
        .when(~text.contains("E") & (length(text) <= _SAFE_DIGITS), text)
        .otherwise(
            concat(
                sign,
                transform(_round_trip_representations(magnitude), _to_plain_decimal)[0],
            )
        )
    )


def _unquote(field: Column) -> Column:
    return replace(regexp_replace(field, r'\A"|"\z', ""), lit('""'), lit('"'))


def _round_trip_representations(magnitude: Column) -> Column:
    """Return the scientific-notation strings that round-trip to the value, shortest first.

    A plain cast is not enough, because it prints extra digits for some doubles before Java 19.
    """
    precisions = range(_SAFE_DIGITS - 1, _MAX_DIGITS)
    candidates = array(
        *(format_string(f"%.{precision}e", magnitude) for precision in precisions)
    )
    return F.filter(candidates, lambda text: text.try_cast("double") == magnitude)


def _to_plain_decimal(scientific: Column) -> Column:
    digits = regexp_replace(scientific, r"\.|0*e.*", "")
    point_pos = substring_index(scientific, "e", -1).cast("int") + 1
    padded = rpad(digits, greatest(length(digits), point_pos + 1), "0")
    below_one = concat(lit("0."), repeat(lit("0"), -point_pos), digits)
    return when(point_pos > 0, overlay(padded, lit("."), point_pos + 1, 0)).otherwise(
        below_one
    )
