"""A size-limited Bloom filter, built by Spark and probed inside tasks, to prune unmatched rows before a join."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 16 MB. Beyond a few million keys the false positive rate rises, but there are never false negatives.
MAX_WORDS = 1 << 21

# The six-bit fields of a key at these shifts select the bits to set; its remaining bits select the word.
_BIT_INDEX_SHIFTS = (0, 6, 12, 18)
_WORD_INDEX_SHIFT = 24
_WORDS_PER_KEY = 4


def broadcast_filter(keys_df: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter from a single-column DataFrame of well-mixed 64-bit hashes."""
    key = F.col(keys_df.columns[0])
    n_words = min(1 << (_WORDS_PER_KEY * keys_df.count()).bit_length(), MAX_WORDS)
    bitmask = F.lit(0).cast("long")
    for shift in _BIT_INDEX_SHIFTS:
        bit_index = F.shiftrightunsigned(key, shift).bitwiseAND(63).cast("int")
        bitmask = bitmask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
        )
    word_index = F.shiftrightunsigned(key, _WORD_INDEX_SHIFT).bitwiseAND(n_words - 1)
    nonzero_words = (
        keys_df.groupBy(word_index.alias("word"))
        .agg(F.bit_or(bitmask).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(n_words, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return keys_df.sparkSession.sparkContext.broadcast(bitset)


def may_contain(bitset: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of the signed 64-bit ``keys`` that pass the filter."""
    key_words = bitset[keys >> _WORD_INDEX_SHIFT & len(bitset) - 1]
    candidates = np.flatnonzero(key_words >> (keys & 63) & 1)
    for shift in _BIT_INDEX_SHIFTS[1:]:
        candidates = candidates[
            key_words[candidates] >> (keys[candidates] >> shift & 63) & 1 == 1
        ]
    return candidates
