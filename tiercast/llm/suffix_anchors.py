"""Select a sparse set of suffixes to sort without missing any repeated substring.

A *window* is a substring of ``length`` bytes. Its *anchor* is the start of its minimizer, the short n-gram with the
lowest hash (winnowing: Schleimer, Wilkerson and Aiken, 2003). The anchor depends only on the window's bytes, so equal
windows have their anchors at the same offset, and the suffixes starting there begin with the same n-gram, their
*core*. Adjacent windows usually share an anchor: with 200-byte windows, about one suffix in 85 is selected.
"""

from collections.abc import Container, Iterator

import numpy as np

# (key, left context, owner, position). The key is one byte holding the split depth (how many times the suffix was
# split), followed by the bytes from the anchor to the end of its last window. The left context runs from the start of
# its first window to the anchor. The owner identifies the text; the position is the text's base plus the anchor offset.
Suffix = tuple[bytes, bytes, int, int]

_WINDOWS_PER_CHUNK = 1 << 16
# 2 ** 32 divided by the golden ratio.
_GRAM_MULTIPLIER = 0x9E3779B1


def gram_bytes(length: int) -> int:
    """Return the anchor n-gram size for windows of ``length`` bytes: a power of two near ``length / 6``."""
    return 1 << max(length // 6, 1).bit_length() - 1


def anchored_suffixes(
    data: bytes, bounds: np.ndarray, owners: np.ndarray, bases: np.ndarray, length: int
) -> Iterator[Suffix]:
    """Yield suffixes that together cover every window of every text exactly once."""
    last_starts = bounds[1:] - length
    for chunk_start in range(0, len(data) - length + 1, _WINDOWS_PER_CHUNK):
        anchors = chunk_start + _find_minimizers(
            data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + length - 1], length
        )
        chunk_end = chunk_start + len(anchors)
        splits = np.concatenate(
            [
                [chunk_start, chunk_end],
                chunk_start + 1 + np.flatnonzero(np.diff(anchors)),
                bounds,
                last_starts + 1,
            ]
        )
        splits = np.unique(splits[(chunk_start <= splits) & (splits <= chunk_end)])
        text_indices = np.searchsorted(bounds, splits[:-1], "right") - 1
        in_bounds = splits[:-1] <= last_starts[text_indices]
        starts = splits[:-1][in_bounds]
        ends = splits[1:][in_bounds] + length - 1
        text_indices = text_indices[in_bounds]
        anchors = anchors[starts - chunk_start]
        columns = (
            starts,
            anchors,
            ends,
            owners[text_indices],
            bases[text_indices] + anchors - bounds[text_indices],
        )
        for start, anchor, end, owner, position in zip(
            *(column.tolist() for column in columns)
        ):
            yield b"\0" + data[anchor:end], data[start:anchor], owner, position


def _find_minimizers(data: bytes, length: int) -> np.ndarray:
    """Return the position of the n-gram with the lowest hash in each window, taking the leftmost on ties."""
    hashes = np.frombuffer(data, np.uint8).astype(np.uint32)
    width = 1
    while width < gram_bytes(length):
        hashes = (
            hashes[:-width] * np.uint32(pow(_GRAM_MULTIPLIER, width, 1 << 32))
            + hashes[width:]
        )
        width *= 2
    hashes = (hashes ^ hashes >> 15) * np.uint32(_GRAM_MULTIPLIER)
    minima = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    covered = 1
    grams_per_window = length - width + 1
    while covered < grams_per_window:
        step = min(covered, grams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima & (1 << 31) - 1


def core_sizes(length: int) -> list[int]:
    """Return the length of the key prefix shared by all suffixes with an equal window, indexed by split depth."""
    max_anchor_offset = length - gram_bytes(length)
    return [
        1 + length - (max_anchor_offset >> depth)
        for depth in range(max_anchor_offset.bit_length() + 1)
    ]


def split_skewed_suffixes(
    suffixes: list[Suffix], skewed_cores: Container[bytes], length: int
) -> list[Suffix]:
    """Repeatedly split suffixes in two until none has a core in ``skewed_cores``.

    A line that occurs in a third of all texts would otherwise send all their suffixes to one range partition. Each
    split lengthens the core until it extends past the shared line, which spreads the suffixes across ranges.
    """
    result = []
    for core_size in core_sizes(length):
        split_suffixes = []
        for suffix in suffixes:
            if suffix[0][:core_size] in skewed_cores:
                split_suffixes += _split_suffix(
                    suffix, (1 + length - core_size) // 2 + 1, length
                )
            else:
                result.append(suffix)
        suffixes = split_suffixes
    return result


def _split_suffix(suffix: Suffix, shift: int, length: int) -> Iterator[Suffix]:
    """Split a suffix in two, re-anchoring the windows that start at least ``shift`` bytes before the anchor."""
    key, left, owner, position = suffix
    depth_byte, right = bytes([key[0] + 1]), key[1:]
    trimmed_left = left[max(len(left) - shift + 1, 0) :]
    if len(trimmed_left) + len(right) >= length:
        yield depth_byte + right, trimmed_left, owner, position
    if len(left) >= shift:
        yield depth_byte + (left[-shift:] + right)[:length], left[
            :-shift
        ], owner, position - shift
