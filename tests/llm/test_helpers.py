"""Test word hashing, packet encoding and routing, global key counts, connected components and Bloom filters."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import find_components, tokenize
from tests.support import assert_same_rows
from tiercast.llm.batches import BATCH_BYTES, map_batches
from tiercast.llm.bloom import broadcast_filter, may_contain
from tiercast.llm.components import connected_components
from tiercast.llm.packets import Route, pack_integers, unpack_integers
from tiercast.llm.totals import count_keys, map_with_totals
from tiercast.llm.words import split_words

LONG_WORDS = st.builds(
    lambda n, suffix: "a" * n + suffix, st.integers(0, 40), st.text(max_size=2)
)


@settings(deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(LONG_WORDS, max_size=6).map(" ".join)
        | st.text("aA\0 \n\x1c"),
        max_size=6,
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = split_words(pa.array([None, *texts], pa.string()).slice(1))
    expected = [word for text in texts for word in tokenize(text)]
    assert np.diff(words.bounds).tolist() == [len(tokenize(text)) for text in texts]
    assert words.take(np.arange(len(expected))).to_pylist() == expected
    hashes = words.hashes().tolist()
    assert len(set(zip(hashes, expected))) == len(set(hashes)) == len(set(expected))


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.integers(-(2**63), 2**63 - 1)] * 2), min_size=1))
def test_pack_integers_round_trip(rows):
    assert list(zip(*unpack_integers(pack_integers(*zip(*rows)), 2).tolist())) == rows


@pytest.mark.parametrize("n_ranges", [1, 2, 1024, 1025, 10**6, 2**21 + 5])
def test_packets_per_hop_do_not_exceed_fan_out(n_ranges):
    route = Route.first(n_ranges, fan_out=1024)
    span = n_ranges
    while not route.is_last():
        assert span / route.stride <= 1024
        route, span = route.next(), route.stride
    assert span <= 1024


def test_batches_respect_byte_limit(spark):
    texts_df = spark.range(0, 300, numPartitions=1).select(F.repeat(F.lit("x"), 50_000))
    sizes_df = map_batches(
        texts_df, lambda batch: pa.record_batch({"bytes": [batch.nbytes]}), "bytes long"
    )
    assert max(row.bytes for row in sizes_df.collect()) < 1.1 * BATCH_BYTES


@pytest.mark.parametrize("route", [Route.first(3), Route.first(7, fan_out=2)])
def test_attaches_global_key_count_to_each_row(spark, route):
    def get_keys_and_weights(batch):
        return batch["key"].to_numpy().view(np.uint64), batch["weight"].to_numpy()

    def attach_totals(batch, lookup_totals):
        return pa.record_batch(
            {"id": batch["id"], "total": lookup_totals(*get_keys_and_weights(batch))}
        )

    key = F.xxhash64(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 701))
    df = spark.range(0, 3000, numPartitions=5).select(
        "id", key.alias("key"), (F.col("id") % 701 % 4).alias("weight")
    )
    expected = Counter()
    for row in (rows := df.collect()):
        expected[row.key] += row.weight
    totals_df = map_with_totals(
        df, get_keys_and_weights, attach_totals, "id long, total long", route
    )
    assert_same_rows(totals_df, [(row.id, expected[row.key]) for row in rows])
    assert count_keys(df, get_keys_and_weights, route) == (
        len(+expected),
        expected.total(),
    )


def test_connected_components_converge_with_few_edges_per_task(spark):
    nodes = Random(1).sample(range(-500, 500), 700)
    path = nodes[:200]
    leaves = nodes[200:500]
    rest = nodes[500:]
    edges = [
        *zip(path, path[1:]),
        *((9000, leaf) for leaf in leaves),
        *zip(rest[::2], rest[1::2]),
        (7000, 7000),
    ]
    expected = find_components([*nodes, 9000, 7000], edges)
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a long, b long"), links_per_task=150
    )
    assert_same_rows(
        components_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = (
        spark.range(20_000)
        .select(F.xxhash64("id").alias("key"))
        .toArrow()["key"]
        .to_numpy()
    )
    bloom_filter = broadcast_filter(
        spark.range(1000).select(F.xxhash64("id").alias("key"))
    ).value
    matched_indices = may_contain(bloom_filter, keys)
    assert matched_indices[:1000].tolist() == list(range(1000))
    assert len(matched_indices) < 1010
