"""Test column expressions against Python's own parsing and formatting."""

import csv
import io
import math
import random
import struct
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from payweave.functions.csv_text import amount_cell, date_cell, split_record, time_cell
from payweave.functions.measures import finite
from payweave.functions.parsing import (
    loose_id,
    parse_number,
    parse_time,
    repair_risk_flag,
    year_first,
)
from payweave.functions.times import (
    EPOCH,
    MICROSECOND,
    epoch_micros,
    period_start,
    week_start,
)
from payweave.session import settings
from tests.support import at, make_df


def evaluate(spark, column_fn, data_type, values):
    df = make_df(spark, f"place int, value {data_type}", list(enumerate(values)))
    results = df.select("place", column_fn(col("value"))).collect()
    return [result for _, result in sorted(results, key=lambda row: row.place)]


def check(spark, column_fn, data_type, cases):
    assert dict(zip(cases, evaluate(spark, column_fn, data_type, list(cases)))) == cases


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def any_mode(request, stressed):
    with settings(stressed, {"spark.sql.ansi.enabled": request.param}):
        yield stressed


def test_parse_number(any_mode):
    valid = {"1": 1.0, " -2.50 ": -2.5, "+.5": 0.5, "7.": 7.0, "1E3": 1000.0}
    invalid = [
        None,
        "",
        " ",
        ".",
        "1e",
        "1d",
        "0x1",
        "1,5",
        "1 2",
        "inf",
        "NaN",
        "\t1",
        "1\n",
        "١",
    ]
    check(any_mode, parse_number, "string", valid | dict.fromkeys(invalid))


def test_parse_time(any_mode):
    valid = ["2024-02-29", "2025-03-09 02:30:00", "2025-01-01 23:59:59.000001"]
    invalid = [
        *(
            None,
            "2025",
            "2025-1-1",
            "2025-02-29",
            "0000-01-01",
            " 2025-01-01",
            "2025-01-01\n",
        ),
        *("2025-01-01 10:00", "2025-01-01 24:00:00", "2025-01-01 10:00:60"),
        *("2025-01-01T10:00:00", "2025-01-01 10:00:00Z", "2025-01-01 10:00:00.1234567"),
    ]
    check(
        any_mode,
        parse_time,
        "string",
        {text: at(text) for text in valid} | dict.fromkeys(invalid),
    )


def test_day_first_conversion_requires_time_component(spark):
    cases = {"02/03/2025 04:05:06": "2025-03-02 04:05:06", "02/03/2025": "02/03/2025"}
    check(spark, year_first, "string", cases)


def test_risk_flags_other_than_one_or_two_default_to_zero(any_mode):
    flagged = {"1": 1, " 1": 1, "1.0": 1, "02": 2, "2e0": 2}
    unflagged = dict.fromkeys([None, "", "0", "3", "-1", "1.5", "high", "1e999"], 0)
    check(any_mode, repair_risk_flag, "string", flagged | unflagged)


def test_id_normalization_changes_only_spaces_and_ascii_letters(spark):
    check(spark, loose_id, "string", {" ac1 ": "AC1", "\tä": "\tä", None: None})


def test_non_finite_values_become_null(spark):
    values = [1.5, -2.0, math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, finite, "double", values) == [
        1.5,
        -2.0,
        None,
        None,
        None,
        None,
    ]


def test_split_record_round_trips_csv_writer_output(spark):
    rng = random.Random(1)
    records = [
        [
            "".join(rng.choices('a ,"\n\\', k=rng.randrange(5)))
            for _ in range(rng.randrange(2, 6))
        ]
        for _ in range(300)
    ]
    records += [['"' * 50_000, "x" * 200_000], ["a,b"] * 20_000]

    def serialize_record(record):
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    assert (
        evaluate(spark, split_record, "string", list(map(serialize_record, records)))
        == records
    )


def test_split_record_returns_null_for_malformed_quoting(spark):
    # These records are intentionally malformed.
    records = ['"open,b', 'a"b,c', '"a"b,c', ' "a",b', '"a" ,b', '"""', 'a,"b""']
    check(spark, split_record, "string", dict.fromkeys(records))


def test_amounts_format_as_shortest_plain_decimal(any_mode):
    rng = random.Random(2)
    amounts = [
        0.0,
        40.0,
        -12.35,
        1e7,
        12345678.9,
        2e23,
        1e22,
        1e-4,
        0.1 + 0.2,
        2.82879384806159e17,
    ]
    amounts += [rng.randrange(10**12) / 100 for _ in range(300)]
    amounts += [rng.uniform(-1, 1) * 10 ** rng.randrange(-9, 16) for _ in range(300)]
    expected = [f"{Decimal(repr(amount)):f}" for amount in amounts]
    expected = [text if "." in text else f"{text}.0" for text in expected]
    assert evaluate(any_mode, amount_cell, "double", amounts) == expected


def test_finite_doubles_round_trip_without_scientific_notation(spark):
    doubles = struct.unpack("1000d", random.Random(3).randbytes(8000))
    amounts = [amount for amount in doubles if math.isfinite(amount)]
    cells = evaluate(spark, amount_cell, "double", amounts)
    assert [float(cell) for cell in cells] == amounts
    assert not any("e" in cell.lower() for cell in cells)


def test_amount_cell_handles_non_finite_and_null_values(spark):
    values = [math.nan, math.inf, -math.inf, None]
    assert evaluate(spark, amount_cell, "double", values) == [None, "inf", "-inf", None]


def test_only_date_cell_omits_time_at_midnight(stressed):
    times = ["2025-03-09", "2025-03-09 02:30:00", "2025-01-01 00:00:00.25", None]
    common_expected = ["2025-03-09 02:30:00", "2025-01-01 00:00:00.250000", None]
    assert evaluate(stressed, time_cell, "timestamp_ntz", times) == [
        "2025-03-09 00:00:00",
        *common_expected,
    ]
    assert evaluate(stressed, date_cell, "timestamp_ntz", times) == [
        "2025-03-09",
        *common_expected,
    ]


def test_time_arithmetic_ignores_session_time_zone(stressed):
    times = [
        at("2025-03-09 02:44:59.999999"),
        at("1969-12-31 23:59:59.5"),
        datetime.max,
    ]

    def evaluate_on_times(column_fn):
        return evaluate(stressed, column_fn, "timestamp_ntz", times)

    assert evaluate_on_times(epoch_micros) == [
        (time - EPOCH) // MICROSECOND for time in times
    ]
    assert evaluate_on_times(lambda time: period_start(time, 15))[:2] == [
        at("2025-03-09 02:30"),
        at("1969-12-31 23:45"),
    ]
    assert evaluate_on_times(week_start)[0] == at("2025-03-03").date()


def test_period_must_evenly_divide_an_hour(spark):
    with pytest.raises(ValueError, match="25 minutes"):
        period_start("time", 25)
