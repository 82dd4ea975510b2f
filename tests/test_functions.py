"""Tests for column expressions."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tiercast.functions.dates import (
    Period,
    add_months,
    elapsed_days,
    timestamp_ntz_literal,
    year_month,
)
from tiercast.functions.parsing import parse_timestamp
from tiercast.functions.segments import encode_segment, format_prediction, value_segment


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def at(iso_timestamp):
    return timestamp_ntz_literal(datetime.fromisoformat(iso_timestamp))


def test_elapsed_days_counts_full_days_regardless_of_dst(evaluate):
    cases = {
        ("2018-01-01 23:00", "2018-01-02 01:00"): 0,
        ("2018-01-01 00:00:00.000001", "2018-01-03"): 1,
        ("2018-03-10 12:00", "2018-03-11 12:00"): 1,
        ("2018-03-11 02:30", "2018-03-12 02:45"): 1,
        ("2018-11-03 12:00", "2018-11-04 11:30"): 0,
    }
    assert evaluate(
        *(elapsed_days(at(start), at(end)) for start, end in cases)
    ) == list(cases.values())


def test_year_month_at_year_boundary(evaluate):
    assert evaluate(
        year_month(at("2017-12-31 23:59:59.999999")), year_month(at("2018-01-01"))
    ) == [201712, 201801]


def test_add_months_crosses_years_and_clamps_to_month_end():
    assert add_months(date(2018, 3, 1), -3) == date(2017, 12, 1)
    assert add_months(date(2018, 8, 31), 6) == date(2019, 2, 28)


def test_period_is_parsed_and_validated():
    assert Period.parse("2018-03-01/2018-06-01") == Period(
        date(2018, 3, 1), date(2018, 6, 1)
    )
    with pytest.raises(ValueError, match="start before"):
        Period.parse("2018-06-01/2018-06-01")


def test_strict_timestamp_parsing_rejects_invalid_text_but_allows_blanks(evaluate):
    assert evaluate(
        parse_timestamp(F.lit("soon")), parse_timestamp(F.lit(" "), strict=True)
    ) == [None, None]
    with pytest.raises(PySparkException, match="Unreadable time: soon"):
        evaluate(parse_timestamp(F.lit("soon"), strict=True))


def test_segment_assignment_and_encoding(evaluate):
    segments = [
        value_segment(F.lit(score).cast("int")) for score in (0, 2, 3, 4, 5, 9, None)
    ]
    assert evaluate(*segments) == [
        *["Low-Value"] * 2,
        *["Mid-Value"] * 2,
        *["High-Value"] * 2,
        None,
    ]
    assert evaluate(*map(encode_segment, segments)) == [0, 0, 1, 1, 2, 2, None]
    with pytest.raises(PySparkException, match="Unknown segment: low-value"):
        evaluate(encode_segment(F.lit("low-value")))


def test_format_prediction(evaluate):
    predictions = F.lit(2), F.lit(0.125), F.lit(None).cast("int")
    assert evaluate(*map(format_prediction, predictions)) == [
        "LTV is 2",
        "LTV is 0.12",
        None,
    ]
