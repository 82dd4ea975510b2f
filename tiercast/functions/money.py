"""Money expressions. Amounts are decimals, so sums are exact and independent of row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(38,7)"


def line_revenue(quantity: str = "quantity", unit_price: str = "unit_price") -> Column:
    """Return quantity times unit price, or null if either is null."""
    return F.col(quantity) * F.col(unit_price)


def total(amount: Column | str) -> Column:
    """Sum amounts, ignoring nulls. An empty or all-null group sums to 0."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TYPE)


def capped(amount: Column, cap: Column) -> Column:
    """Return the smaller of amount and cap as a double; unlike ``least``, a null amount stays null."""
    value = amount.cast("double")
    return F.when(value > cap, cap).otherwise(value)
