"""Tokenize batches of texts into words and word shingles, represented as arrays of offsets and 64-bit hashes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WHITE_SPACE = b" \t\n\v\f\r"
# All non-alphanumeric ASCII characters.
ASCII_NON_WORD = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and the two multipliers of the SplitMix64 generator.
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN_BYTES = 32


class Words(NamedTuple):
    """Tokenized texts: word i is ``data[starts[i]:ends[i]]``, and text t has words ``bounds[t]:bounds[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Hash every word."""
        return hash_spans(self.data, self.starts, self.ends)

    def take(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as a binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_separators.take(2 * indices).cast(pa.binary())


def concat_utf8(texts: pa.Array, terminator: bytes = b"") -> tuple[bytes, np.ndarray]:
    """Concatenate texts, each followed by ``terminator``, and return the bytes and bounds. Nulls count as empty."""
    column = texts.cast(pa.large_binary()).fill_null(b"")
    if terminator:
        column = pc.binary_join_element_wise(
            column, *(pa.scalar(part, column.type) for part in (b"", terminator))
        )
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def byte_mask(data: bytes, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask marking the bytes of ``data`` that are in ``byte_values``."""
    return np.frombuffer(
        data.translate(bytes(code in byte_values for code in range(256))), bool
    )


def spans_between(data: bytes, separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal spans that contain no separator."""
    offsets = np.flatnonzero(
        np.diff(byte_mask(data, separators), prepend=True, append=True)
    )
    return offsets[0::2].copy(), offsets[1::2].copy()


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts on the given ASCII separators and lowercase ASCII letters."""
    data, bounds = concat_utf8(texts, separators[:1])
    starts, ends = spans_between(data, separators)
    return Words(data.lower(), starts, ends, np.searchsorted(starts, bounds))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash spans of ``data``: short spans in vectorized 8-byte steps, and long spans individually with XXH3."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        lengths.astype(np.uint64) * ODD_MULTIPLIER
        + (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero((lengths > 8) & (lengths <= _LONG_SPAN_BYTES))
    for offset in range(8, _LONG_SPAN_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            + (
                uint64_view[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
        )
        pending = pending[remaining_bytes > 8]
    long_indices = np.flatnonzero(lengths > _LONG_SPAN_BYTES)
    spans = zip(starts[long_indices].tolist(), ends[long_indices].tolist())
    hashes[long_indices] = np.fromiter(
        (xxhash.xxh3_64_intdigest(data[start:end]) for start, end in spans), np.uint64
    )
    return hashes


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every complete shingle of ``width`` consecutive words."""
    n_shingles = max(len(word_hashes) - width + 1, 0)
    combined = word_hashes[:n_shingles].copy()
    for offset in range(1, width):
        combined *= ODD_MULTIPLIER
        combined += word_hashes[offset : offset + n_shingles]
    return mix64(combined)
