"""Tests for rendezvous sharding: weighted distribution, rebalancing and slot assignment."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents
from tests.support import assert_same_rows, list_data_files
from tiercast.llm.sharding import assign_shards, rendezvous_shard, write_shards


def assert_contiguous_slots(assignments):
    for _, slots in assignments.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))


def test_shard_sizes_match_weights_and_rebalancing_is_minimal(spark):
    layouts = {
        "old": [1, 2, 1],
        "grown": [1, 2, 1, 1],
        "retired": [0, 2, 1],
        "heavier": [1, 2, 3],
    }
    shard_cols = {
        name: rendezvous_shard(F.col("id"), weights)
        for name, weights in layouts.items()
    }
    assignments = spark.range(40_000).withColumns(shard_cols).toPandas()
    for name, weights in layouts.items():
        fractions = [
            (assignments[name] == shard).mean() for shard in range(len(weights))
        ]
        assert fractions == pytest.approx(
            [weight / sum(weights) for weight in weights], abs=0.01
        )
    assert set(assignments.query("grown != old")["grown"]) == {3}
    assert set(assignments.query("heavier != old")["heavier"]) == {2}
    assert set(assignments.query("retired != old")["old"]) == {0}


def test_slots_are_contiguous_and_independent_of_partitioning(spark, configure):
    df = spark.range(3000).toDF("doc_id")
    assignments = assign_shards(df, [1] * 8).toArrow()
    assert_contiguous_slots(assignments.to_pandas())
    configure("spark.sql.shuffle.partitions", 3)
    assert_same_rows(assign_shards(df.repartition(5), [1] * 8), assignments)


def test_null_duplicate_and_hot_keys_each_map_to_one_shard(spark):
    rows = [
        (None, None),
        (None, ""),
        (1, "x" * 500_000),
        *[(2, "same")] * 3,
        *((7, str(n)) for n in range(200)),
    ]
    docs_df = documents(spark, rows, ["cell", "first_slot", "slot", "count"])
    assignments = assign_shards(docs_df, [1, 1, 1], tell_apart_by=["text"]).toPandas()
    assert len(assignments) == len(rows)
    assert (assignments[["cell", "first_slot", "count"]] == "extra").all(axis=None)
    assert assignments.groupby("doc_id", dropna=False)["shard"].nunique().max() == 1
    assert_contiguous_slots(assignments)
    assert assign_shards(documents(spark, []), [1]).collect() == []


def test_slot_assignment_distributes_skewed_key_across_tasks(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(9000).selectExpr("id", "if(id % 3 = 0, 0, id) AS source")
    assignments = (
        assign_shards(df, [1, 1], "source")
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert assignments["task"].value_counts().max() < 2000
    assert_contiguous_slots(assignments)


def test_slot_assignment_distributes_duplicates_and_matches_single_partition(
    spark, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(0, 9000, numPartitions=40).selectExpr(
        "if(id % 3 = 0, NULL, id) AS doc_id", "1 AS count"
    )
    assignments = (
        assign_shards(df, [1, 1]).withColumn("task", F.spark_partition_id()).toArrow()
    )
    assert assignments.to_pandas()["task"].value_counts().max() < 2000
    assert_contiguous_slots(assignments.to_pandas())
    configure("spark.sql.shuffle.partitions", 1)
    assert_same_rows(assign_shards(df, [1, 1]), assignments.drop_columns("task"))


def test_shard_files_contain_contiguous_slots(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(1000), [1, 3], "id"),
        str(tmp_path / "shards"),
        rows_per_file=100,
    )
    slots_per_file = [
        pq.ParquetFile(path).read()["slot"].to_pylist()
        for path in list_data_files(tmp_path)
    ]
    assert sum(map(len, slots_per_file)) == 1000
    assert all(
        slots[0] % 100 == 0 and slots == list(range(slots[0], slots[0] + len(slots)))
        for slots in slots_per_file
    )


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="Weights"):
        rendezvous_shard(F.col("id"), weights)
