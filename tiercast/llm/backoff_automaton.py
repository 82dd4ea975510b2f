"""N-gram extraction and a weighted backoff automaton for scoring a block of texts.

The layout follows Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical Language Models"
(2003): a state for each known context, an arc for each known n-gram, and a failure arc to the next shorter context.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tiercast.llm.words import ODD_MULTIPLIER, mix64, split_words

_END_KEY = 0
# Unigrams use full 64-bit hashes. Higher-order n-grams are truncated to 56 bits, as they make up 90% of the shuffle.
_LONG_GRAM_BITS = np.uint64(((1 << 56) - 1) << 8)
_LANE_TOKENS = 128


class Ngrams(NamedTuple):
    """The distinct n-grams of a block, indexed from unigrams up; ``levels`` holds the offsets of each order.

    An n-gram is its ``context`` followed by its ``last`` token, and ``shorter`` is its suffix without the first token.
    For unigrams, ``context`` and ``shorter`` are -1. ``keys`` are hashes that identify n-grams across blocks, and
    ``counts`` are their frequencies in the block's training texts. ``tokens`` concatenates all texts, each terminated
    by the end token, with their offsets in ``bounds``.
    """

    tokens: np.ndarray
    bounds: np.ndarray
    levels: list[int]
    context: np.ndarray
    last: np.ndarray
    shorter: np.ndarray
    keys: np.ndarray
    counts: np.ndarray


def extract_ngrams(texts: pa.Array, is_training: np.ndarray, order: int) -> Ngrams:
    """Index and count n-grams of up to ``order`` tokens. The previous text's end token serves as the start token."""
    words = split_words(texts)
    tokens, keys = pd.factorize(np.insert(words.hashes(), words.bounds[1:], _END_KEY))
    bounds = words.bounds + np.arange(len(words.bounds))
    tokens = tokens.astype(np.int32)
    n_words = len(keys)
    train_mask = np.repeat(is_training, np.diff(bounds))
    levels, counts = [0, n_words], [np.bincount(tokens[train_mask], minlength=n_words)]
    context, last, suffix = (
        [np.full(n_words, -1)],
        [np.arange(n_words)],
        [np.full(n_words, -1)],
    )
    ngram_ending_at = tokens
    positions = np.arange(len(tokens))
    for _ in range(1, order):
        pair_ids, pairs = pd.factorize(
            ngram_ending_at[positions - 1].astype(np.int64) * n_words
            + tokens[positions]
        )
        context.append((pairs // n_words).astype(np.int32))
        last.append((pairs % n_words).astype(np.int32))
        suffix.append(np.empty(len(pairs), np.int32))
        suffix[-1][pair_ids] = ngram_ending_at[positions]
        counts.append(
            np.bincount(pair_ids[train_mask[positions]], minlength=len(pairs))
        )
        keys = np.append(
            keys,
            mix64(keys[context[-1]] * ODD_MULTIPLIER + keys[last[-1]] + 1)
            & _LONG_GRAM_BITS,
        )
        ngram_ending_at = np.empty_like(tokens)
        ngram_ending_at[positions] = levels[-1] + pair_ids
        levels.append(len(keys))
        positions = positions[tokens[positions] != tokens[-1]] + 1
    context, last, suffix, counts = (
        np.concatenate(part, dtype=np.int32) for part in (context, last, suffix, counts)
    )
    return Ngrams(tokens, bounds, levels, context, last, suffix, keys, counts)


class BackoffAutomaton:
    """The states and arcs of the corpus language model that are reachable from one block.

    State i represents n-gram i as a context, and state -1 the empty context. Arc i consumes the last token of n-gram i
    from the state of its context. Weights are log10 probabilities.
    """

    def __init__(
        self, ngrams: Ngrams, counts: np.ndarray, unigram_total: int, novelty: float
    ) -> None:
        """Smooth the corpus-wide n-gram ``counts`` as described in ``lm_scoring.score_documents``."""
        self.n_words = ngrams.levels[1]
        self.order = len(ngrams.levels) - 1
        end_token = ngrams.tokens[-1]
        context_counts = counts[: ngrams.levels[-2]]
        backoff_mass = novelty * np.sqrt(np.maximum(context_counts, 1))
        self.failure_weights = np.log10(backoff_mass / (context_counts + backoff_mass))
        self.failure_targets = ngrams.shorter

        probs = np.empty(len(counts))
        self.targets = np.arange(len(counts), dtype=np.int32)
        probs[: self.n_words] = (counts[: self.n_words] + 1) / unigram_total
        self.targets[: self.n_words][
            (counts[: self.n_words] == 0) | (self.order == 1)
        ] = -1
        for length in range(2, self.order + 1):
            level = slice(*ngrams.levels[length - 1 : length + 1])
            ctx = ngrams.context[level]
            suffix = ngrams.shorter[level]
            probs[level] = (counts[level] + backoff_mass[ctx] * probs[suffix]) / (
                context_counts[ctx] + backoff_mass[ctx]
            )
            is_state = (ngrams.last[level] != end_token) & (length < self.order)
            self.targets[level] = np.where(
                is_state, self.targets[level], self.targets[suffix]
            )

        # The empty context accepts every token; unseen tokens get the add-one smoothing floor.
        arcs = np.flatnonzero((counts > 0) | (ngrams.context < 0))
        self.arcs = pd.Index(self._labels(ngrams.context[arcs], ngrams.last[arcs]))
        self.weights, self.targets = np.log10(probs[arcs]), self.targets[arcs]

    def _labels(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return states.astype(np.int64) * self.n_words + tokens

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state, backing off until an arc matches; return the new states and the weights."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            arcs = self.arcs.get_indexer(self._labels(states[pending], tokens[pending]))
            matched = pending[arcs >= 0]
            pending = pending[arcs < 0]
            arcs = arcs[arcs >= 0]
            weights[matched] += self.weights[arcs]
            states[matched] = self.targets[arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return states, weights

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the weight of every token, in one left-to-right pass over texts terminated by end tokens.

        Tokens are split into lanes that are processed in lockstep. A state depends only on the previous ``order - 1``
        tokens, so overlapping the lanes by that many gives each the final state of the previous lane.
        """
        overlap, end_token = self.order - 1, tokens[-1]
        padded = np.pad(
            tokens, (overlap, -len(tokens) % _LANE_TOKENS), constant_values=end_token
        )
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, overlap + _LANE_TOKENS
        )[::_LANE_TOKENS]
        states = np.full(len(lanes), -1)
        weights = np.empty(lanes.shape)
        for column in range(lanes.shape[1]):
            states, weights[:, column] = self.step(states, lanes[:, column])
        return weights[:, overlap:].ravel()[: len(tokens)]
