"""Test near-duplicate document detection against a brute-force pairwise comparison."""

from itertools import combinations, permutations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    find_components,
    documents,
    replace_random_words,
    generate_text,
    sliding_windows,
    tokenize,
)
from tests.support import assert_same_rows
from tiercast.llm import near_dedup
from tiercast.llm.batches import lengths_to_bounds
from tiercast.llm.minhash import (
    InvertedIndex,
    collision_threshold,
    shingle_sets,
    compute_signatures,
)
from tiercast.llm.near_dedup import deduplicate_documents, find_near_duplicate_documents
from tiercast.operators.joins import BROADCAST_SETTING


def test_minhash_collision_rate_matches_jaccard_similarity():
    texts = [
        " ".join(f"t{pair}_{word}" for word in range(size))
        for pair in range(400)
        for size in (304, 404)
    ]
    signatures = compute_signatures(*shingle_sets(pa.array(texts), 5), 64)
    collisions = (signatures[0::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(48, abs=0.6)
    assert collisions.std() == pytest.approx((64 * 0.75 * 0.25) ** 0.5, rel=0.15)
    assert collisions.min() >= collision_threshold(0.75, 64, 1e-5) == 32


def test_skip_merge_accepts_each_colliding_pair_in_exactly_one_posting_list():
    rng = Random(0)
    rows = [sorted(rng.sample(range(14), rng.randrange(4, 11))) for _ in range(30)]
    index = InvertedIndex(np.concatenate(rows), lengths_to_bounds(list(map(len, rows))))
    pairs = permutations(range(30), 2)
    candidates = np.array(
        [
            (a, b, rank)
            for a, b in pairs
            for rank, token in enumerate(rows[a])
            if token in rows[b]
        ]
    )
    accepted = candidates[index.colliding(*candidates.T, needed=4), :2]
    assert accepted.tolist() == [
        [a, b]
        for a, b in permutations(range(30), 2)
        if len({*rows[a]} & {*rows[b]}) >= 4
    ]


@pytest.mark.parametrize("tile_rows", [256, 6])
def test_components_match_brute_force(spark, tile_rows):
    rng = Random(3)
    original = generate_text(rng, 200)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 30_000)
    numbered_words = [f"n{number}" for number in range(400)]
    texts = [
        *(replace_random_words(rng, original, rng.randrange(8)) for _ in range(120)),
        *(f"{passage} {generate_text(rng, rng.randrange(4, 30))}" for _ in range(80)),
        *(" ".join(numbered_words[start : start + 74]) for start in range(0, 200, 10)),
        *(" ".join(numbered_words[start : start + 74]) for start in (300, 311)),
        *(generate_text(rng, rng.randrange(1, 100)) for _ in range(60)),
        *EDGE_CASE_TEXTS * 2,
        long_text,
        replace_random_words(rng, long_text, 300),
        "a " * 5,
        "a " * 50,
    ]
    rng.shuffle(texts)
    shingles = [set(sliding_windows(tokenize(text), 5)) for text in texts]
    overlaps = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(range(len(texts)), 2)
    )
    edges = [
        (a, b)
        for a, b, n_shared in overlaps
        if n_shared
        and 4 * n_shared >= 3 * (len(shingles[a]) + len(shingles[b]) - n_shared)
    ]
    component_ids = find_components(range(len(texts)), edges)
    report_df = find_near_duplicate_documents(
        documents(spark, enumerate(texts), ["doc", "size", "kept"]), tile_rows=tile_rows
    )
    assert_same_rows(
        report_df,
        [
            (doc_id, len(shingles[doc_id]), root, doc_id == root, 1)
            for doc_id, root in component_ids.items()
        ],
    )


def test_candidate_count_stays_linear_for_large_duplicate_cluster_and_shared_template(
    spark, monkeypatch
):
    rng = Random(4)
    original_links = near_dedup._links
    candidate_counts = []
    original = generate_text(rng, 200)
    template = generate_text(rng, 160)
    texts = [
        replace_random_words(rng, original, rng.choice([1, 1, 9])) for _ in range(1000)
    ]
    texts += [f"{template} {generate_text(rng, 40)}" for _ in range(1000)]
    monkeypatch.setattr(
        near_dedup,
        "_links",
        lambda candidates_df, *args: candidate_counts.append(candidates_df.count())
        or original_links(candidates_df, *args),
    )
    report_pdf = find_near_duplicate_documents(
        documents(spark, enumerate(texts)), tile_rows=16
    ).toPandas()
    assert report_pdf["component_id"].value_counts().max() > 600
    assert report_pdf.query("doc_id >= 1000")["kept"].all()
    assert sum(candidate_counts) < 3 * len(texts)


def test_deduplicates_repeated_ids_and_keeps_null_ids(spark, configure):
    configure(BROADCAST_SETTING, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [
        (1, "same text"),
        (1, "same text"),
        (2, "Same  text"),
        (3, "this"),
        (3, "that"),
        (None, "same text"),
    ]
    docs_df = documents(spark, rows, ["id", "row", "kept"])
    report_df = find_near_duplicate_documents(docs_df)
    assert_same_rows(
        report_df, [(1, 1, 1, True, 2), (2, 1, 1, False, 1), (3, 1, 3, True, 2)]
    )
    deduplicated_df = deduplicate_documents(docs_df, report_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "kept"),
        [(1, "extra"), (3, "extra"), (None, "extra")],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_documents(documents(spark, [])).collect() == []
