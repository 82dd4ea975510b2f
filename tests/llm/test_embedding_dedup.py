"""Test near-duplicate embedding detection against a brute-force pairwise comparison."""

from itertools import product

import numpy as np
import pytest

from tests.llm.support import find_components, create_df_with_conflicts
from tests.support import assert_same_rows
from tiercast.llm.cap_filters import ProductCodes, list_decode
from tiercast.llm.embedding_dedup import find_near_duplicate_vectors
from tiercast.llm.sign_sketches import (
    has_near_neighbour,
    sign_sketches,
    max_hamming_distance,
)
from tiercast.operators.joins import BROADCAST_SETTING

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_rows(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_vectors_at_cosine(rng, vectors, cosines):
    """Return a random unit vector at the given cosine similarity to each input unit vector."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def brute_force_report(vectors, labels):
    """Return the expected report for unit vectors, using their row indices as IDs."""
    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(vectors), dtype=bool)
    )
    component_ids = find_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in component_ids.items()
    ]


def test_list_decoding_finds_all_codewords_above_threshold():
    scores = np.random.default_rng(0).standard_normal((3, 20, 7))
    codewords = list(enumerate(product(range(7), repeat=3)))
    expected = [
        (row, n)
        for row in range(20)
        for n, codeword in codewords
        if scores[range(3), row, codeword].sum() >= 2.5
    ]
    assert sorted(zip(*list_decode(scores, 2.5))) == expected


@pytest.mark.parametrize(
    ("n_vectors", "dimension"), [(100, 8), (5000, 64), (10**6, 64)]
)
def test_pairs_at_threshold_share_a_filter_and_orthogonal_pairs_rarely_do(
    n_vectors, dimension
):
    rng = np.random.default_rng(1)
    codes = ProductCodes.design(n_vectors, 0.93, miss_rate=1e-3, seed=0)
    vectors = normalize_rows(rng.standard_normal((1000, dimension)))
    base_filters, near_filters, far_filters = (
        set(zip(*codes.decode(random_vectors_at_cosine(rng, vectors, cosine))))
        for cosine in (1, 0.93, 0)
    )
    assert len({row for row, _ in base_filters & near_filters}) >= 990
    assert len({row for row, _ in base_filters & far_filters}) <= 40


@pytest.mark.parametrize(
    ("cosine", "fewest", "most"), [(0.93, 2000, 2000), (0.3, 0, 20)]
)
def test_sketches_keep_pairs_at_threshold_and_drop_dissimilar_pairs(
    cosine, fewest, most
):
    rng = np.random.default_rng(4)
    vectors = normalize_rows(rng.standard_normal((1000, 64)))
    sketches = sign_sketches(
        np.stack(
            [vectors, random_vectors_at_cosine(rng, vectors, cosine)], axis=1
        ).reshape(-1, 64),
        seed=0,
    )
    assert (
        fewest
        <= has_near_neighbour(
            sketches, np.arange(0, 2001, 2), max_hamming_distance(0.93, 1e-5)
        ).sum()
        <= most
    )


@pytest.mark.parametrize(("tile_rows", "broadcast_bytes"), [(512, 1 << 20), (16, 0)])
def test_edges_and_components_match_brute_force(
    spark, configure, tile_rows, broadcast_bytes
):
    configure(BROADCAST_SETTING, broadcast_bytes)
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.standard_normal((150, 32)))
    dense_cluster = random_vectors_at_cosine(
        rng, np.tile(base_vectors[0], (150, 1)), rng.uniform(0.94, 1, 150)
    )
    near_threshold = random_vectors_at_cosine(
        rng, base_vectors[:100], np.repeat([0.93 + 1e-9, 0.93 - 1e-9], 50)
    )
    vectors = rng.permutation(
        np.concatenate(
            [
                base_vectors,
                dense_cluster,
                near_threshold,
                np.tile(dense_cluster[:3], (8, 1)),
            ]
        )
    )
    labels = rng.choice(2, len(vectors), p=[0.8, 0.2])
    vectors_df = create_df_with_conflicts(
        spark,
        zip(range(len(vectors)), (3 * vectors).tolist(), labels.tolist()),
        VECTORS_SCHEMA,
    )
    report_df = find_near_duplicate_vectors(
        vectors_df, label_col="label", miss_rate=1e-8, tile_rows=tile_rows
    )
    assert_same_rows(report_df, brute_force_report(vectors, labels))


def test_small_clusters_sharing_many_filters_keep_all_edges(spark):
    rng = np.random.default_rng(3)
    centres = np.repeat(
        normalize_rows(rng.standard_normal((600, 64))), rng.integers(2, 6, 600), axis=0
    )
    vectors = random_vectors_at_cosine(rng, centres, rng.uniform(0.97, 1, len(centres)))
    vectors_df = create_df_with_conflicts(
        spark,
        ((vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())),
        VECTORS_SCHEMA,
    )
    assert_same_rows(
        find_near_duplicate_vectors(vectors_df, miss_rate=1e-6),
        brute_force_report(vectors, np.zeros(len(vectors))),
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0, 0.0], 0),
        (None, [1.0, 2.0], 0),
    ]
    rows += [
        (30, [1.0, 2.0], 0),
        (30, [1.0, 2.0], 0),
        (31, [1e300, 2e300], 0),
        (32, [1e-300, 2e-300], 0),
    ]
    report_df = find_near_duplicate_vectors(
        create_df_with_conflicts(spark, rows, VECTORS_SCHEMA, ["id", "vector", "kept"]),
        label_col="label",
    )
    singletons = [
        (vec_id, 0, vec_id, True)
        for vec_id in (*range(len(invalid_vectors)), 20, 21, 22)
    ]
    assert_same_rows(
        report_df,
        [*singletons, (30, 2, 30, True), (31, 2, 30, False), (32, 2, 30, False)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(
            create_df_with_conflicts(spark, [], VECTORS_SCHEMA)
        ).collect()
        == []
    )
