"""Strict parsing of strings into numbers and timestamps.

Spark's casts are too permissive for financial data (they accept exponents, bare years and time zones), so each
parser validates the format first and relies on the cast to check the range. Values that fail either check become null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?[0-9]+(?:\.[0-9]+)?"
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)?"


def parse_as(
    text: Column, pattern: str, data_type: str, trim_chars: str = " "
) -> Column:
    """Strip ``trim_chars`` and cast the result if it fully matches the regex ``pattern``; otherwise return null."""
    trimmed = F.btrim(text, F.lit(trim_chars))
    return F.when(
        F.rlike(trimmed, F.lit(rf"\A(?:{pattern})\z")), trimmed.try_cast(data_type)
    )


def has_value(text: Column) -> Column:
    """Return true unless the text is a missing-value marker used in exports: null, blank or ``NaN``."""
    return ~F.coalesce(F.trim(text), F.lit("")).isin("", "NaN")


def parse_timestamp(text: Column, strict: bool = False) -> Column:
    """Parse an ISO date with an optional time of day. With ``strict``, an unparseable value fails the job."""
    parsed = parse_as(text, TIMESTAMP_PATTERN, "timestamp_ntz")
    if not strict:
        return parsed
    parse_error = F.raise_error(F.concat(F.lit("Unreadable time: "), text))
    return F.coalesce(parsed, F.when(has_value(text), parse_error))


def normalize_file_uri(uri: Column) -> Column:
    """Percent-decode a file URI and normalize ``file:///a`` to ``file:/a`` so that equivalent paths compare equal."""
    return F.regexp_replace(
        F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B"))), r"^(\w+):///", "$1:/"
    )
