"""Shingle sets, MinHash signatures, and collision counting over an inverted index of signature coordinates."""

import math

import numpy as np
import pyarrow as pa

from tiercast.llm.batches import (
    lengths_to_bounds,
    list_sums,
    list_parent_indices,
    concat_ranges,
)
from tiercast.llm.words import mix64, shingle_hashes, split_words

_SHINGLES_PER_CHUNK = 1 << 15


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct 64-bit hashes of each text's shingles, and their bounds.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(texts)
    n_words = np.diff(words.bounds)
    # Zero-pad each text so that a short one still yields a full-width shingle.
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width - 1), 0)
    counts = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    shingles = shingle_hashes(padded, width)[
        concat_ranges(lengths_to_bounds(n_words + width - 1)[:-1], counts)
    ]
    bounds = lengths_to_bounds(counts)
    for start, end in zip(bounds.tolist(), bounds[1:].tolist()):
        shingles[start:end].sort()
    is_run_start = np.ones(len(shingles) + 1, bool)
    is_run_start[1:-1] = shingles[1:] != shingles[:-1]
    is_run_start[bounds] = True
    return shingles[is_run_start[:-1]], lengths_to_bounds(
        list_sums(is_run_start[:-1], bounds)
    )


def compute_signatures(
    shingles: np.ndarray, bounds: np.ndarray, n_coordinates: int
) -> np.ndarray:
    """Return each set's MinHash signature as a row of *tokens*, each a hash of a coordinate and its minimum value.

    Sets with Jaccard similarity J have the same token at a coordinate with probability J. The tokens of empty sets
    are not meaningful.
    """
    multipliers = mix64(np.arange(1, n_coordinates + 1, dtype=np.uint64)) | np.uint64(1)
    min_hashes = np.full((len(bounds) - 1, n_coordinates), np.iinfo(np.uint64).max)
    for chunk_start in range(0, len(shingles), _SHINGLES_PER_CHUNK):
        chunk = shingles[chunk_start : chunk_start + _SHINGLES_PER_CHUNK]
        local_bounds = np.clip(bounds - chunk_start, 0, len(chunk))
        set_indices = np.flatnonzero(np.diff(local_bounds))
        minima = np.column_stack(
            [
                np.minimum.reduceat(chunk * multiplier, local_bounds[set_indices])
                for multiplier in multipliers
            ]
        )
        min_hashes[set_indices] = np.minimum(min_hashes[set_indices], minima)
    return mix64(min_hashes ^ multipliers)


def collision_threshold(similarity: float, n_coordinates: int, miss_rate: float) -> int:
    """Return the highest collision threshold with a false negative rate of at most ``miss_rate`` at ``similarity``."""
    cumulative_prob = 0.0
    for n_collisions in range(n_coordinates):
        n_mismatches = n_coordinates - n_collisions
        cumulative_prob += (
            math.comb(n_coordinates, n_collisions)
            * similarity**n_collisions
            * (1 - similarity) ** n_mismatches
        )
        if cumulative_prob > miss_rate:
            return n_collisions
    return n_coordinates


class InvertedIndex:
    """Index from tokens to the rows of a batch. Each row must list its tokens from least to most frequent."""

    def __init__(self, tokens: np.ndarray, bounds: np.ndarray) -> None:
        self.bounds = bounds
        self.list_starts = np.unique(tokens, return_inverse=True)[1] * len(bounds)
        self.postings = np.append(
            np.sort(self.list_starts + list_parent_indices(bounds)),
            np.iinfo(np.int64).max,
        )

    def colliding(
        self,
        probes: np.ndarray,
        candidates: np.ndarray,
        first_ranks: np.ndarray,
        needed: int,
    ) -> np.ndarray:
        """Flag pairs with at least ``needed`` collisions, the first at the probe's token rank given in ``first_ranks``.

        The probe's posting lists are merged by skipping (Li, Lu and Lu, 2008): the candidate is located by binary
        search rather than a scan. A pair terminates early once it reaches the threshold or has too few lists left to
        do so, so the long lists at the end are rarely read.
        """
        accepted = np.zeros(len(probes), bool)
        pairs = np.arange(len(probes))
        remaining = np.full(len(probes), needed)
        n_lists = np.diff(self.bounds)
        for rank in range(n_lists.max(initial=0)):
            lookup_keys = (
                self.list_starts[self.bounds[probes[pairs]] + rank] + candidates[pairs]
            )
            collides = (
                self.postings[np.searchsorted(self.postings, lookup_keys)]
                == lookup_keys
            )
            remaining -= collides
            is_active = ~(collides & (rank < first_ranks[pairs])) & (
                remaining < n_lists[probes[pairs]] - rank
            )
            accepted[pairs[is_active & (remaining == 0)]] = True
            is_active &= remaining > 0
            pairs = pairs[is_active]
            remaining = remaining[is_active]
        return accepted
