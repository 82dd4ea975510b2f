"""Global row numbering without sorting the whole table in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiercast.functions.sql_text import sql_array
from tiercast.operators.joins import join_group_stats
from tiercast.runtime import materialise


def top_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with their row number in ``place``. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def number_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a global 1-based row number, ``place``, using a range-partitioned sort and per-partition offsets."""
    sorted_df = materialise(
        df.orderBy(*order_by).withColumns(
            {
                "_part": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    offsets, next_row_number = {}, 1
    for partition_id, min_row_id, row_count in sorted(
        sorted_df.groupBy("_part").agg(F.min("_serial"), F.count("*")).collect()
    ):
        offsets[partition_id] = next_row_number - min_row_id
        next_row_number += row_count
    offsets_sql = sql_array(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    return sorted_df.withColumn(
        "place", F.expr(f"_serial + {offsets_sql}[_part]")
    ).drop("_part", "_serial")


def rank_clusters(
    df: DataFrame, cluster_col: str, value_col: str, ascending: bool = True
) -> DataFrame:
    """Replace cluster ids with their 0-based rank by mean ``value_col``, breaking ties by the original id."""
    means = (
        df.filter(df[cluster_col].isNotNull())
        .groupBy(cluster_col)
        .agg(F.avg(value_col).alias("_mean"))
    )
    ranks = number_rows(
        means, [F.asc("_mean") if ascending else F.desc("_mean"), cluster_col]
    )
    ranked = join_group_stats(
        df, ranks.select(cluster_col, F.expr("int(place - 1) AS _rank")), [cluster_col]
    )
    return ranked.withColumn(cluster_col, F.col("_rank")).select(df.columns)
