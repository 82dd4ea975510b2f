"""Front coding, k-way merging and repeat detection for sorted runs of suffixes.

A run is a sequence of ``(lcp, suffix)`` sorted by key, where ``lcp`` is the length of the longest common prefix
(LCP) of the key and the previous key. The merge follows Bingmann, Sanders and Schimek, "Communication-Efficient
String Sorting" (2020).
"""

import sys
from bisect import bisect
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import zstandard

from tiercast.llm.packets import pack_integers, unpack_integers
from tiercast.llm.suffix_anchors import Suffix, gram_bytes

RunEntry = tuple[int, Suffix]
# (owner, start position, exclusive end position) of a repeated byte range.
Span = tuple[int, int, int]

_EXHAUSTED = (-1, None)
_VACANT = sys.maxsize


def common_prefix(first: bytes, second: bytes, known: int = 0) -> int:
    """Return the LCP length, skipping the first ``known`` bytes, which are assumed to be equal."""
    end = min(len(first), len(second))
    if known == end or first[known] != second[known]:
        return known
    diff_bits = int.from_bytes(first[known:end]) ^ int.from_bytes(second[known:end])
    return end - (diff_bits.bit_length() + 7) // 8


def sorted_run(suffixes: Iterable[Suffix]) -> list[RunEntry]:
    """Sort suffixes by key and compute the LCP lengths of adjacent keys."""
    suffixes = sorted(suffixes, key=lambda suffix: suffix[0])
    keys = [suffix[0] for suffix in suffixes]
    return list(zip(map(common_prefix, [b"", *keys], keys), suffixes))


def encode_run(run: Sequence[RunEntry]) -> tuple[bytes, bytes]:
    """Front-code a run by omitting each key's LCP with the previous key; return packed integers and compressed text."""
    run = [(0, run[0][1]), *run[1:]]
    numbers = [
        (lcp, len(key) - lcp, len(left), owner, position)
        for lcp, (key, left, owner, position) in run
    ]
    text = b"".join([left + key[lcp:] for lcp, (key, left, _, _) in run])
    return pack_integers(*zip(*numbers)), zstandard.compress(text, 3)


def decode_run(numbers: bytes, text: bytes) -> Iterator[RunEntry]:
    """Decode a run produced by ``encode_run``."""
    text = zstandard.decompress(text)
    key = b""
    end = 0
    for lcp, tail_length, left_length, owner, position in zip(
        *unpack_integers(numbers, 5).tolist()
    ):
        start = end
        anchor = end + left_length
        end = end + left_length + tail_length
        key = key[:lcp] + text[anchor:end]
        yield lcp, (key, text[start:anchor], owner, position)


def merge_runs(runs: Sequence[Iterator[RunEntry]]) -> Iterator[RunEntry]:
    """Merge runs with an LCP-aware loser tree, which never compares bytes already known to be equal.

    Each node stores the losing run and the LCP length between its head and the winning head. Along the path of the
    latest winner, all these lengths are relative to that winner, as is the LCP length of the next entry in its run.
    The head with the longer LCP sorts first, so bytes are compared only on a tie, starting from the end of the
    common prefix.
    """
    n_runs = len(runs)
    heads = [None] * n_runs
    losers = [0] * n_runs
    lcps = [_VACANT] * n_runs

    def advance(run_index: int) -> tuple[int, int]:
        lcp, heads[run_index] = next(runs[run_index], _EXHAUSTED)
        node = (n_runs + run_index) >> 1
        while node:
            node_lcp = lcps[node]
            if node_lcp > lcp:
                run_index, losers[node], lcp, lcps[node] = (
                    losers[node],
                    run_index,
                    node_lcp,
                    lcp,
                )
            elif node_lcp == lcp and 0 <= lcp < _VACANT:
                key = heads[run_index][0]
                other_key = heads[losers[node]][0]
                lcps[node] = pair_lcp = common_prefix(key, other_key, lcp)
                if other_key[pair_lcp : pair_lcp + 1] < key[pair_lcp : pair_lcp + 1]:
                    run_index, losers[node] = losers[node], run_index
            node >>= 1
        return run_index, lcp

    winner, lcp = 0, -1
    for run_index in range(n_runs):
        winner, lcp = advance(run_index)
    while lcp >= 0:
        yield lcp, heads[winner]
        winner, lcp = advance(winner)


def find_repeats(run: Iterable[RunEntry], length: int) -> Iterator[Span]:
    """Yield spans that cover exactly the windows shared by two or more suffixes in the run.

    Two suffixes share a window if their common prefix and the common tail of their left contexts total at least
    ``length`` bytes. Adjacent keys have the longest common prefixes but not always the longest left matches, so
    groups of adjacent suffixes are merged in descending LCP order, each kept sorted by reversed left context.
    """
    min_match = gram_bytes(length)
    stack = []
    previous = None
    for lcp, suffix in chain(run, [(0, None)]):
        right_match = lcp - 1
        if stack or right_match >= min_match:
            _, left, owner, position = previous
            group = [(left[::-1], owner, position)]
            while stack and stack[-1][0] >= right_match:
                depth, other_group = stack.pop()
                if len(other_group) > len(group):
                    group, other_group = other_group, group
                yield from _merge_into_group(group, other_group, depth, length)
            if right_match >= min_match:
                stack.append((right_match, group))
        previous = suffix


def _merge_into_group(
    group: list[tuple], smaller_group: list[tuple], right_match: int, length: int
) -> Iterator[Span]:
    """Insert suffixes sharing ``right_match`` bytes with ``group``, yielding matches with their two neighbours."""
    for member in smaller_group:
        reversed_left, owner, position = member
        if len(reversed_left) + right_match < length:
            continue
        index = bisect(group, member)
        for other_reversed_left, other_owner, other_position in group[
            max(index - 1, 0) : index + 1
        ]:
            left_match = common_prefix(reversed_left, other_reversed_left)
            if left_match + right_match >= length:
                yield owner, position - left_match, position + right_match
                yield other_owner, other_position - left_match, other_position + right_match
        group.insert(index, member)
