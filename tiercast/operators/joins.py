"""Broadcast and salted joins that attach group statistics to rows, for any number or size of groups."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from tiercast.runtime import materialise

BROADCAST_SETTING = "spark.tiercast.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
NUM_SALTS = 64


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast size limit in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within ``spark.tiercast.broadcastBytes``."""
    row_size_sql = " + ".join(map(_field_size_sql, df.schema))
    return df.selectExpr(f"coalesce(sum({row_size_sql}), 0)").first()[
        0
    ] <= get_broadcast_limit(df.sparkSession)


def _field_size_sql(field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return f"16 + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, ArrayType):
        return f"24 + 8 * coalesce(array_size(`{field.name}`), 0)"
    return "8"


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the size limit; otherwise leave it for a regular shuffle join."""
    return F.broadcast(df) if fits_broadcast(df) else df


def join_group_stats(
    df: DataFrame, stats: DataFrame, by: Sequence[str] = (), how: str = "left"
) -> DataFrame:
    """Join the per-group ``stats`` onto ``df``, using ``by`` as the join keys.

    Without join keys, ``stats`` is a single row and is added as literals. Otherwise it is broadcast if
    small enough. If not, the join is salted to avoid skew, such as one market holding a third of all rows.
    """
    if not by:
        row = stats.first()
        return df.withColumns(
            {
                field.name: constant(row and row[field.name], field)
                for field in stats.schema
            }
        )
    stats = materialise(stats)
    if fits_broadcast(stats):
        return df.join(F.broadcast(stats), list(by), how)
    salted_df = df.withColumn("_salt", F.pmod(F.hash(*df.columns), F.lit(NUM_SALTS)))
    replicated_stats = stats.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    return salted_df.join(replicated_stats.hint("merge"), [*by, "_salt"], how).drop(
        "_salt"
    )


def constant(value: object, field: StructField) -> Column:
    """Convert a collected value to a typed literal, passing datetimes as strings to avoid time zone conversion."""
    return F.lit(value.isoformat() if isinstance(value, datetime) else value).cast(
        field.dataType
    )
