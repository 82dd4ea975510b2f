"""DataFrame helpers shared by several operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.runtime import materialise


def join_skewed(
    df: DataFrame, aggregates: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join per-key aggregates to a DataFrame whose join key may be skewed.

    Adaptive query execution splits a hot key across tasks only if both sides come directly from a shuffle, which an
    aggregate on the join key does not. Materialising the aggregates first forces that shuffle.
    """
    return df.join(
        materialise(aggregates), on if isinstance(on, str) else list(on), how
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, prefixed with underscores as needed to avoid a collision with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def total_bytes(df: DataFrame, text: Column | str) -> int:
    """Return the total size of a text column in UTF-8 bytes."""
    return df.agg(F.sum(F.octet_length(text))).first()[0] or 0


def digest(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the columns, wide enough that collisions are negligible in any corpus."""
    return F.struct(
        F.xxhash64(*columns).alias("high"), F.xxhash64(F.lit(1), *columns).alias("low")
    )
