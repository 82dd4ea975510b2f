"""Assign records to weighted shards using rendezvous hashing (Thaler and Ravishankar, 1998).

Each shard scores a record by hashing the record's key with the shard index, and the lowest-scoring shard is chosen.
Scores are independent across shards, so adding a shard or increasing its weight only moves records into that shard,
up to its share. All other records keep their assignment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiercast.llm.frames import unique_column_name
from tiercast.operators.joins import broadcast_if_small
from tiercast.runtime import materialise

_CELLS_PER_PARTITION = 16
# Cells (hash buckets) with at most this many rows are not worth splitting, however small the table.
_SMALL_CELL_THRESHOLD = 1000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Return the shard index for a key; shard i receives a share of the keys proportional to ``weights[i]``.

    Scores are exponentially distributed with the shard's weight as the rate, and the lowest is chosen (Schindelhauer
    and Schomaker, 2005). A weight of 0 disables a shard without renumbering the rest. Keys are hashed as strings, so
    widening an integer key type does not change assignments. Null is treated like any other key.
    """
    if not any(weights) or min(weights) < 0:
        raise ValueError("Weights must not be negative, and one must be above 0.")

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard), 12) + 0.5
        ) / float(1 << 52)
        return F.when(
            weight > 0, F.struct(-F.log(uniform) / weight, shard.alias("shard"))
        )

    return F.array_min(
        F.transform(F.lit([float(weight) for weight in weights]), score_shard)
    ).getField("shard")


def assign_shards(
    records: DataFrame,
    weights: Sequence[float],
    key_col: str = "doc_id",
    tell_apart_by: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (the row's position within its shard), replacing any columns with these names.

    Rows with the same key, including null, share a shard, and duplicates are preserved. Slots are contiguous from 0,
    ordered by a hash of the key and the ``tell_apart_by`` tiebreaker columns (by default, all other columns). This
    shuffles each shard deterministically and spreads hot keys across all tasks. Rows equal in all these columns get
    adjacent slots. Tiebreaker columns are read twice, so pass an empty sequence if keys are unique. Row size is
    ignored, and empty input produces empty output.

    To avoid processing a whole shard in one task, the hash range is split into cells, whose row counts determine their
    slot offsets. Cells skewed by duplicate rows beyond one task's share are split again by hash and input partition.
    """
    n_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cell_bits = max(n_partitions * _CELLS_PER_PARTITION // len(weights), 1).bit_length()
    tiebreaker_cols = (
        [f"`{name}`" for name in records.columns if name != key_col]
        if tell_apart_by is None
        else tell_apart_by
    )
    hash_cols = [F.col(name).cast("string") for name in (key_col, *tiebreaker_cols)]
    shard = rendezvous_shard(F.col(key_col), weights)
    row_hash = F.xxhash64(*hash_cols)
    cell_col = unique_column_name(records, "cell")
    offset_col = unique_column_name(records, "first_slot")
    bucketed = records.withColumn(
        cell_col,
        F.struct(
            shard.alias("shard"), F.shiftright(row_hash, 64 - cell_bits).alias("part")
        ),
    )

    def count_preceding_rows(*partition_fields: str) -> Column:
        window = Window.partitionBy(
            *(F.col(cell_col)[name] for name in partition_fields)
        ).orderBy(cell_col)
        return F.sum("count").over(window) - F.col("count")

    def assign_slots(df: DataFrame, offsets: DataFrame) -> DataFrame:
        rank = (
            F.row_number().over(
                Window.partitionBy(cell_col).orderBy(row_hash, *hash_cols)
            )
            - 1
        )
        df = df.join(broadcast_if_small(offsets.select(cell_col, offset_col)), cell_col)
        return df.withColumns(
            {"shard": F.col(cell_col).shard, "slot": F.col(offset_col) + rank}
        ).drop(cell_col, offset_col)

    cells = materialise(
        bucketed.groupBy(cell_col)
        .count()
        .withColumn(offset_col, count_preceding_rows("shard"))
    )
    n_rows, max_cell_rows = (
        value or 0 for value in cells.agg(F.sum("count"), F.max("count")).first()
    )
    skew_threshold = max(n_rows / n_partitions, _SMALL_CELL_THRESHOLD)
    if max_cell_rows <= skew_threshold:
        return assign_slots(bucketed, cells)

    # Fewer than n_partitions cells can exceed the skew threshold, which bounds the size of this broadcast.
    skewed_cells = F.broadcast(
        cells.filter(F.col("count") > skew_threshold).drop("count")
    )
    subcell = (
        F.col(cell_col)
        .withField("hash", row_hash)
        .withField("origin", F.spark_partition_id())
    )
    skewed_rows = materialise(
        bucketed.join(skewed_cells, cell_col).withColumn(cell_col, subcell)
    )
    subcells = skewed_rows.groupBy(cell_col, offset_col).count()
    subcells = materialise(
        subcells.withColumn(
            offset_col, F.col(offset_col) + count_preceding_rows("shard", "part")
        )
    )
    return assign_slots(
        bucketed, cells.filter(F.col("count") <= skew_threshold)
    ).unionByName(assign_slots(skewed_rows.drop(offset_col), subcells))


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of ``assign_shards`` to a new Parquet directory, partitioned by shard.

    Each file contains ``rows_per_file`` consecutive slots in order; the last file of a shard may contain fewer.
    """
    sorted_df = sharded_df.repartition(
        "shard", F.floor(F.col("slot") / rows_per_file)
    ).sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)
