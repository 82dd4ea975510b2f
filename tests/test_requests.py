"""Tests for scoring request validation, using synthetic form submissions."""

from decimal import Decimal

from tests.support import to_sorted_rows
from tiercast.operators.requests import parse_requests

SCHEMA = (
    "request_id int, recency string, frequency string, revenue string, segment string"
)
CASES = {
    ("50", "21", "2100", "2"): (50, 21, 2100, 2, None),
    (" +250\t", "\r\n-1", "0.1234567\n", "002"): (
        250,
        -1,
        Decimal("0.1234567"),
        2,
        None,
    ),
    ("9" * 18, "0", "-" + "9" * 18 + ".5", "-0"): (
        10**18 - 1,
        0,
        Decimal("-" + "9" * 18 + ".5"),
        0,
        None,
    ),
    ("7.0", "1e2", "1", "0"): (None, None, 1, 0, "recency"),
    ("0" * 19, "1", "1", "0" * 19): (None, 1, 1, None, "recency"),
    ("\xa01", "１２", "1,000", "High-Value"): (None, None, None, None, "recency"),
    ("1", None, "1.", "1"): (1, None, None, 1, "frequency"),
    ("1", "1\x0b", " ", "1"): (1, None, None, 1, "frequency"),
    ("1", "1", "0.12345678", "3"): (1, 1, None, None, "revenue"),
    ("1", "1", "1", "-1"): (1, 1, 1, None, "segment"),
}


def test_parse_requests_deduplicates_and_reports_first_invalid_field(spark):
    requests = [(request_id, *fields) for request_id, fields in enumerate(CASES)]
    parsed_df = parse_requests(spark.createDataFrame(requests * 2, SCHEMA))
    assert [row[1:] for row in to_sorted_rows(parsed_df)] == list(CASES.values())
