"""Locality-sensitive spherical-cap filters whose directions are the codewords of random product codes.

A filter matches the unit vectors whose inner product with its direction reaches a threshold, so vectors at a small
angle tend to share filters. A direction is the sum of one codeword from each of a few small random subcodes. This
yields billions of directions from a few thousand inner products, and list decoding finds all filters that match a
vector without scanning the others (Becker, Ducas, Gama and Laarhoven, 2016).

The subcodes are Gaussian, so the inner products of any unit vector are independent standard normal variables. The
correlation between those of two vectors equals their cosine similarity, regardless of the dimension or the data.
"""

import math
from typing import NamedTuple

import numpy as np

from tiercast.llm.batches import lengths_to_bounds, concat_ranges

_NUM_CODES = 24
_DIRECTIONS_PER_VECTOR = 200
_MIN_WORDS, _MAX_WORDS = 32, 2048
_TRIALS, _TRIAL_WORDS = 4000, 4
_SCORES_PER_CHUNK = 1 << 20


class ProductCodes(NamedTuple):
    """Independent codes, each with ``n_subcodes`` subcodes of ``n_words`` codewords; ``level`` is the cap threshold."""

    n_subcodes: int
    n_words: int
    level: float
    seed: int

    @classmethod
    def design(
        cls, n_vectors: int, cosine: float, miss_rate: float, seed: int
    ) -> "ProductCodes":
        """Size the codes so that unrelated vectors rarely collide and pairs at similarity ``cosine`` are rarely missed.

        The threshold is calibrated on simulated inner products of such pairs. Considering only the top few codewords
        of each subcode can only underestimate a pair's best shared score, which errs towards higher recall.
        """
        n_directions = max(n_vectors * _DIRECTIONS_PER_VECTOR, _MIN_WORDS**2)
        n_subcodes = max(math.ceil(math.log(n_directions, _MAX_WORDS)), 2)
        n_words = math.ceil(n_directions ** (1 / n_subcodes))
        rng = np.random.default_rng(seed)
        sums = np.zeros((2, _TRIALS, 1))
        for _ in range(n_subcodes):
            top_scores = np.sort(rng.standard_normal((_TRIALS, n_words), np.float32))[
                :, -_TRIAL_WORDS:
            ]
            shared = top_scores * math.sqrt((1 + cosine) / 2)
            noise = rng.standard_normal(top_scores.shape) * math.sqrt((1 - cosine) / 2)
            scores = np.stack([shared + noise, shared - noise])
            sums = (sums[..., None] + scores[..., None, :]).reshape(2, _TRIALS, -1)
        best_shared_scores = sums.min(axis=0).max(axis=1)
        return cls(
            n_subcodes,
            n_words,
            float(np.quantile(best_shared_scores, miss_rate ** (1 / _NUM_CODES))),
            seed,
        )

    def subcodes(self, code_id: int, dimension: int) -> np.ndarray:
        """Return the codewords of one code as an array of shape ``(n_subcodes, dimension, n_words)``."""
        rng = np.random.default_rng([self.seed, code_id, dimension])
        return rng.standard_normal(
            (self.n_subcodes, dimension, self.n_words), np.float32
        )

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter id of every match between the unit ``vectors`` and the filters."""
        vectors = vectors.astype(np.float32)
        chunk_size = _SCORES_PER_CHUNK // (self.n_subcodes * self.n_words)
        matches = []
        for code_id in range(_NUM_CODES):
            codewords = self.subcodes(code_id, vectors.shape[1])
            for start in range(0, len(vectors), chunk_size):
                rows, directions = list_decode(
                    vectors[start : start + chunk_size] @ codewords, self.level
                )
                matches.append((start + rows, directions * _NUM_CODES + code_id))
        rows, filter_ids = map(np.concatenate, zip(*matches))
        return rows, filter_ids


def list_decode(scores: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Return every (row, direction) pair whose scores, one codeword per subcode, sum to at least ``threshold``.

    ``scores`` is indexed by (subcode, row, codeword), and a direction id encodes its codewords as base-``n_words``
    digits. Candidates are extended one subcode at a time, and pruned once even the best codewords of the remaining
    subcodes cannot reach the threshold.
    """
    _, n_rows, n_words = scores.shape
    max_scores = scores.max(axis=2)
    initial_slack = max_scores.sum(axis=0) - threshold
    rows = np.flatnonzero(initial_slack >= 0)
    directions, slack = np.zeros(len(rows), np.int64), initial_slack[rows]
    for subcode_scores, row_max in zip(scores, max_scores):
        match_rows, codewords = np.divmod(
            np.flatnonzero(subcode_scores >= (row_max - initial_slack)[:, None]),
            n_words,
        )
        counts = np.bincount(match_rows, minlength=n_rows)
        candidates = codewords[
            concat_ranges(lengths_to_bounds(counts)[rows], counts[rows])
        ]
        rows, directions, slack = (
            np.repeat(column, counts[rows]) for column in (rows, directions, slack)
        )
        slack -= row_max[rows] - subcode_scores[rows, candidates]
        rows, directions, slack = (
            rows[slack >= 0],
            (directions * n_words + candidates)[slack >= 0],
            slack[slack >= 0],
        )
    return rows, directions
