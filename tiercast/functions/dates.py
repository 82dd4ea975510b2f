"""Date and time expressions. Timestamps are TIMESTAMP_NTZ, so results do not depend on the session time zone."""

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def year_month(timestamp: Column | str) -> Column:
    """Return the month as a YYYYMM integer, such as 201806."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def elapsed_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods from ``start`` to ``end``, so 23:00 to 01:00 is 0."""
    return F.date_part(F.lit("DAY"), end - start).cast("bigint")


def add_months(day: date, months: int) -> date:
    """Add calendar months to a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, monthrange(year, month + 1)[1]))


@dataclass(frozen=True)
class Period:
    """A half-open interval ``[start, end)``, with both bounds at midnight."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"A period must start before it ends, got {self.start} to {self.end}."
            )

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Read an ISO 8601 interval such as ``2018-06-01/2018-12-01``."""
        start, _, end = text.partition("/")
        return cls(date.fromisoformat(start), date.fromisoformat(end))

    def year_months(self) -> list[int]:
        """Return the months that overlap the period as YYYYMM integers."""
        days = (
            self.start + timedelta(offset)
            for offset in range((self.end - self.start).days)
        )
        return sorted({day.year * 100 + day.month for day in days})

    def contains(self, column: str = "created") -> Column:
        """Return a filter for this period. It compares the raw column to allow Parquet predicate pushdown."""
        timestamp = F.col(column)
        return (timestamp >= timestamp_ntz_literal(self.start)) & (
            timestamp < timestamp_ntz_literal(self.end)
        )
