"""Aggregate and rate definitions shared by all reports."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    count,
    floor,
    lit,
    log2,
    try_divide,
    when,
    zeroifnull,
)

# Digits of this width can be summed over 2**35 rows without overflowing a bigint.
_DIGIT_BITS = 28
# Exponents of the lowest and highest possible bit of a double, and its significand precision.
_LOWEST_BIT = -1074
_HIGHEST_BIT = 1023
_PRECISION = 53


def finite(amount: Column) -> Column:
    """Return the amount, or null if it is NaN or infinite."""
    return when(F.abs(amount) < float("inf"), amount)


def finite_positive_or_null(amount: Column) -> Column:
    """Return the amount if it is finite and positive, otherwise null."""
    return when((amount > 0) & (amount < float("inf")), amount)


def total(amount: Column) -> Column:
    """Aggregate: sum the finite amounts, including negatives; 0 if there are none."""
    return coalesce(F.sum(finite(amount)), lit(0.0))


def row_count() -> Column:
    """Aggregate: count the rows."""
    return count(lit(1))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``; null on division by zero."""
    return try_divide(numerator * 100.0, denominator)


def compute_digit_units(df: DataFrame, amount: str) -> list[float]:
    """Return the digit place values needed to represent a column of finite amounts, highest first.

    Every double is an integer multiple of 2**-1074, so it has an exact fixed-point representation.
    Typical monetary amounts need four base-2**28 digits.
    """
    exponents = df.agg(collect_set(floor(log2(F.abs(amount))))).first()[0]
    digit_positions = {
        (bit - _LOWEST_BIT) // _DIGIT_BITS
        for exponent in exponents or [0]
        for bit in range(exponent - _PRECISION, exponent + 2)
        if _LOWEST_BIT <= bit <= _HIGHEST_BIT
    }
    return [
        math.ldexp(1, _LOWEST_BIT + _DIGIT_BITS * n)
        for n in sorted(digit_positions, reverse=True)
    ]


def split_amount(amount: Column, units: Sequence[float]) -> list[Column]:
    """Split a finite amount losslessly into digits at the units from ``compute_digit_units``.

    Digits are integers and add exactly, so sums are order-independent, and adding an amount to a
    running total and later subtracting it leaves no rounding error.
    """
    return [(amount % (unit * 2**_DIGIT_BITS) / unit).cast("bigint") for unit in units]


def combine_amount_digits(digits: Sequence[Column], units: Sequence[float]) -> Column:
    """Combine summed ``split_amount`` digits back into one amount, treating nulls as 0."""
    return sum(
        (zeroifnull(digit) * unit for digit, unit in zip(digits, units)), lit(0.0)
    )
