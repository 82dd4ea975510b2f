"""Tests for substring deduplication, checked against brute-force substring counts."""

from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    find_repeated_spans,
)
from tests.support import assert_same_rows
from tiercast.llm import suffix_runs
from tiercast.llm.batches import lengths_to_bounds
from tiercast.llm.suffix_anchors import (
    anchored_suffixes,
    core_sizes,
    split_skewed_suffixes,
)
from tiercast.llm.suffix_dedup import remove_repeated_spans
from tiercast.llm.suffix_runs import (
    merge_runs,
    decode_run,
    find_repeats,
    sorted_run,
    encode_run,
)

SMALL_ALPHABET_TEXTS = st.text("ab", max_size=60).map(str.encode)


def build_suffixes(texts, min_length):
    doc_ids = np.arange(len(texts))
    return list(
        anchored_suffixes(
            b"".join(texts),
            lengths_to_bounds(list(map(len, texts))),
            doc_ids,
            0 * doc_ids,
            min_length,
        )
    )


def build_run(keys):
    return sorted_run((key, key[::2], i, -i) for i, key in enumerate(keys))


@settings(deadline=None)
@given(st.lists(st.lists(SMALL_ALPHABET_TEXTS, min_size=1, max_size=8), max_size=9))
def test_merging_front_coded_runs_returns_sorted_keys_and_common_prefix_lengths(
    partitions,
):
    merged = list(
        merge_runs([decode_run(*encode_run(build_run(keys))) for keys in partitions])
    )
    keys = sorted(key for partition in partitions for key in partition)
    assert [suffix[0] for _, suffix in merged] == keys
    assert [prefix_len for prefix_len, _ in merged] == [
        len(commonprefix(pair)) for pair in zip([b"", *keys], keys)
    ]
    assert sorted(suffix for _, suffix in merged) == sorted(
        suffix for partition in partitions for _, suffix in build_run(partition)
    )


def test_merge_skips_known_common_prefixes(monkeypatch):
    rng = Random(0)
    original_common_prefix = suffix_runs.common_prefix
    offsets = []
    runs = [
        iter(build_run(b"p" * 100 + rng.randbytes(4) for _ in range(50)))
        for _ in range(8)
    ]
    monkeypatch.setattr(
        suffix_runs,
        "common_prefix",
        lambda a, b, offset: offsets.append(offset)
        or original_common_prefix(a, b, offset),
    )
    assert len(list(merge_runs(runs))) == 400
    assert sum(offset < 100 for offset in offsets) == 7


@settings(deadline=None, max_examples=400)
@given(
    st.lists(SMALL_ALPHABET_TEXTS, max_size=8), st.integers(1, 14), st.integers(0, 4)
)
def test_anchored_suffixes_find_exact_repeats_regardless_of_skew_splits(
    texts, min_length, n_splits
):
    suffixes = build_suffixes(texts, min_length)
    sizes = core_sizes(min_length)
    skewed_cores = set()
    for _ in range(n_splits):
        cores = sorted(
            {
                key[: sizes[key[0]]]
                for key, *_ in split_skewed_suffixes(suffixes, skewed_cores, min_length)
            }
        )
        skewed_cores.update(core for core in cores[::2] if len(core) <= min_length)
    spans = find_repeats(
        sorted_run(split_skewed_suffixes(suffixes, skewed_cores, min_length)),
        min_length,
    )
    expected = (
        (doc_id, *span)
        for doc_id, doc_spans in enumerate(find_repeated_spans(texts, min_length))
        for span in doc_spans
    )
    actual, expected = (
        {(doc_id, offset) for doc_id, *span in span_rows for offset in range(*span)}
        for span_rows in (spans, expected)
    )
    assert actual == expected


def test_anchored_suffixes_are_sparse_in_prose():
    text = generate_text(Random(0), 30_000).encode()
    assert len(build_suffixes([text], 200)) < len(text) / 70


@pytest.mark.parametrize("layout", [{}, {"range_bytes": 30_000, "fan_out": 3}])
def test_span_removal_matches_brute_force_with_skew_and_edge_cases(spark, layout):
    rng = Random(2)
    line = generate_text(rng, 30)
    passage = generate_text(rng, 90)
    boundary_text = generate_text(rng, 70)
    texts = [
        f"{generate_text(rng, 50)} {rng.choice([line, passage])} {generate_text(rng, 50)}"
        for _ in range(250)
    ]
    texts += [
        f"<{boundary_text[:200]}>",
        f"[{boundary_text[:200]}]",
        f"({boundary_text[-199:]})",
        f"{{{boundary_text[-199:]}}}",
        "z" * 200,
        "y" * 201,
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "ab " * 3000,
        f"{generate_text(rng, 40_000)} {passage}",
        f"é{passage}ü",
        f"©{passage}ö",
    ]
    duplicate_row = (900, generate_text(rng, 80))
    rows = [
        *enumerate(texts),
        duplicate_row,
        duplicate_row,
        (None, passage),
        (None, generate_text(rng, 80)),
        (0, generate_text(rng, 80)),
    ]
    expected = []
    for (doc_id, text), spans in zip(
        rows, find_repeated_spans([(text or "").encode() for _, text in rows], 200)
    ):
        content, offsets = (text or "").encode(), [
            0,
            *(offset for span in spans for offset in span),
            None,
        ]
        kept_chunks = [
            content[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        ]
        kept_text = text and "".join(
            chunk.decode(errors="ignore") for chunk in kept_chunks
        )
        expected.append(
            (
                doc_id,
                "extra",
                offsets[1:-1:2],
                offsets[2:-1:2],
                b"".join(kept_chunks),
                kept_text,
            )
        )
    deduplicated_df = remove_repeated_spans(
        documents(spark, rows, ["cut", "spans", "owner", "base"]), **layout
    )
    assert_same_rows(
        deduplicated_df.select(
            "doc_id", "cut", "spans.start", "spans.end", "kept_bytes", "kept_text"
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
