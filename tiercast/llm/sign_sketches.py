"""Sign sketches (SimHash): 16-byte vector signatures that filter out nearly all dissimilar pairs (Charikar, 2002).

Each bit records a vector's side of a random hyperplane. Two vectors differ in a bit with probability angle / pi.
"""

import math

import numpy as np

from tiercast.llm.batches import list_parent_indices, concat_ranges
from tiercast.llm.minhash import collision_threshold

SKETCH_WORDS = 2

_BITS = 64 * SKETCH_WORDS


def sign_sketches(unit_vectors: np.ndarray, seed: int) -> np.ndarray:
    """Return a row of ``SKETCH_WORDS`` 64-bit words for each vector."""
    dimension = unit_vectors.shape[1]
    normals = np.random.default_rng([seed, dimension]).standard_normal(
        (dimension, _BITS)
    )
    return np.packbits(unit_vectors @ normals > 0, axis=1).view(np.int64)


def max_hamming_distance(cosine: float, miss_rate: float) -> int:
    """Return the smallest Hamming distance that a pair at ``cosine`` exceeds with probability at most ``miss_rate``."""
    return _BITS - collision_threshold(
        1 - math.acos(cosine) / math.pi, _BITS, miss_rate
    )


def has_near_neighbour(
    sketches: np.ndarray, bounds: np.ndarray, max_distance: int
) -> np.ndarray:
    """Flag sketches within Hamming distance ``max_distance`` of another in their group. Groups must be small."""
    rows = np.arange(len(sketches))
    n_following = bounds[1:][list_parent_indices(bounds)] - rows - 1
    pairs = np.stack(
        [np.repeat(rows, n_following), concat_ranges(rows + 1, n_following)]
    )
    distances = np.bitwise_count(
        (sketches[pairs[0]] ^ sketches[pairs[1]]).view(np.uint64)
    ).sum(axis=1)
    return np.isin(rows, pairs[:, distances <= max_distance])
