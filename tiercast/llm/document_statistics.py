"""Language-agnostic document statistics, used as features by the quality classifier."""

import string

import numpy as np
import pyarrow as pa

from tiercast.llm.batches import list_sums, list_parent_indices, run_bounds
from tiercast.llm.words import (
    WHITE_SPACE,
    byte_mask,
    hash_spans,
    spans_between,
    concat_utf8,
)

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "white_space": WHITE_SPACE,
    "punctuation": b".,;:'\"()-",
    "exclamation": b"!?",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(128, 256)),
}
_LETTERS = (
    _BYTE_CLASSES["lower_case"]
    + _BYTE_CLASSES["upper_case"]
    + _BYTE_CLASSES["non_ascii"]
)
_SENTENCE_ENDS = b'.!?"'
_SHORT_LINE_BYTES = 30
_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 20

STATISTICS = (
    "n_words",
    *(f"{byte_class}_bytes" for byte_class in _BYTE_CLASSES),
    "bytes_per_word",
    "short_words",
    "long_words",
    "capitalised_words",
    "words_not_starting_with_a_letter",
    "words_not_ending_in_a_letter",
    "words_equal_to_the_last",
    "distinct_words",
    "commonest_word",
    "words_per_line",
    "short_lines",
    "lines_ending_a_sentence",
    "distinct_lines",
)


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``STATISTICS`` per text. All but ``n_words`` are normalised by byte, word or line count.

    Each row depends only on its own text. A null or empty text gives all zeros.
    """
    data, bounds = concat_utf8(texts, b"\n")
    n_bytes = np.diff(bounds) - 1
    byte_counts = [
        list_sums(byte_mask(data, members), bounds) - (b"\n" in members)
        for members in _BYTE_CLASSES.values()
    ]
    n_words, word_counts = _count_words(data, bounds)
    n_lines, line_counts = _count_lines(data, bounds)
    count_groups = (
        (n_bytes, byte_counts),
        (n_words, word_counts),
        (n_lines, [n_words, *line_counts]),
    )
    ratios = [
        count / np.maximum(total, 1)
        for total, counts in count_groups
        for count in counts
    ]
    return np.column_stack([n_words, *ratios])


def _count_words(
    data: bytes, text_bounds: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    starts, ends = spans_between(data, WHITE_SPACE)
    bounds = np.searchsorted(starts, text_bounds)
    lengths = ends - starts
    first_bytes, last_bytes = (
        np.frombuffer(data, np.uint8)[positions].tobytes()
        for positions in (starts, ends - 1)
    )
    hashes = _prefix_with_text_index(hash_spans(data.lower(), starts, ends), bounds)
    word_features = (
        lengths,
        lengths <= _SHORT_WORD_BYTES,
        lengths > _LONG_WORD_BYTES,
        byte_mask(first_bytes, _BYTE_CLASSES["upper_case"]),
        ~byte_mask(first_bytes, _LETTERS),
        ~byte_mask(last_bytes, _LETTERS),
        np.diff(hashes, prepend=-1) == 0,
    )
    return np.diff(bounds), [
        *(list_sums(values, bounds) for values in word_features),
        *_distinct_and_max_counts(hashes, bounds),
    ]


def _count_lines(
    data: bytes, text_bounds: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    starts, ends = spans_between(data, b"\r\n")
    bounds = np.searchsorted(starts, text_bounds)
    ends_sentence = byte_mask(
        np.frombuffer(data, np.uint8)[ends - 1].tobytes(), _SENTENCE_ENDS
    )
    n_distinct, _ = _distinct_and_max_counts(
        _prefix_with_text_index(hash_spans(data, starts, ends), bounds), bounds
    )
    counts = [
        list_sums(ends - starts < _SHORT_LINE_BYTES, bounds),
        list_sums(ends_sentence, bounds),
        n_distinct,
    ]
    return np.diff(bounds), counts


def _prefix_with_text_index(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Prefix the top 40 bits of each hash with its text index, so that a single sort orders keys within each text."""
    return list_parent_indices(bounds) << 40 | (hashes >> 24).view(np.int64)


def _distinct_and_max_counts(
    keys: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of distinct keys and the count of the most frequent key for each text."""
    runs = run_bounds(np.sort(keys))
    text_runs = np.searchsorted(runs, bounds)
    max_counts = np.zeros(len(bounds) - 1, np.int64)
    np.maximum.at(max_counts, list_parent_indices(text_runs), np.diff(runs))
    return np.diff(text_runs), max_counts
