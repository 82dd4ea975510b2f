"""Test backoff automaton scoring against the reference n-gram model."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ReferenceNgramModel,
    documents,
    generate_text,
)
from tests.support import assert_same_rows
from tiercast.llm.backoff_automaton import BackoffAutomaton, extract_ngrams
from tiercast.llm.batches import list_sums
from tiercast.llm.lm_scoring import score_documents


def build_automaton(texts, is_training, order):
    ngrams = extract_ngrams(pa.array(texts, pa.string()), np.array(is_training), order)
    unigram_counts = ngrams.counts[: ngrams.levels[1]]
    return ngrams, BackoffAutomaton(
        ngrams,
        ngrams.counts,
        unigram_counts.sum() + np.count_nonzero(unigram_counts) + 1,
        novelty=10.0,
    )


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(st.none() | st.text("ab  ", max_size=40), st.booleans()), min_size=1
    ),
    st.integers(1, 5),
)
def test_traversal_matches_reference_model(rows, order):
    texts, is_training = zip(*rows)
    ngrams, automaton = build_automaton(texts, is_training, order)
    model = ReferenceNgramModel(
        [text for text, in_training_set in rows if in_training_set], order
    )
    scores = list_sums(automaton.traverse(ngrams.tokens), ngrams.bounds)
    assert scores == pytest.approx([model.figures(text)[-1] for text in texts])


def test_probabilities_sum_to_one_in_every_state():
    ngrams, automaton = build_automaton(
        [generate_text(Random(0), 200, 20), "w1 w2", "unseen"],
        [True, True, False],
        order=3,
    )
    tokens = np.arange(ngrams.levels[1])
    for state in np.unique(automaton.targets):
        _, log_probs = automaton.step(np.full(len(tokens), state), tokens)
        assert (10**log_probs).sum() == pytest.approx(1)


def test_scoring_uses_global_counts_and_handles_edge_case_rows(spark):
    rng = Random(1)
    texts = [
        *(generate_text(rng, rng.randrange(80), 200) for _ in range(150)),
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000, 200),
    ]
    rows = [*enumerate(texts), (1, texts[1]), (1, "w1 w2"), (None, "w1 w1")]
    held_out = [doc_id is not None and doc_id % 4 == 0 for doc_id, _ in rows]
    model = ReferenceNgramModel(
        [text for (_, text), is_held_out in zip(rows, held_out) if not is_held_out],
        order=3,
    )
    scores_df = score_documents(
        documents(spark, rows, ["id", "held_out", "score", "block"]),
        F.col("doc_id") % 4 == 0,
    )
    expected = [
        (doc_id, is_held_out, *model.figures(text))
        for (doc_id, text), is_held_out in zip(rows, held_out)
    ]
    assert_same_rows(scores_df.drop("perplexity"), expected)


def test_scores_are_zero_without_training_data(spark):
    assert score_documents(documents(spark, [])).collect() == []
    assert_same_rows(
        score_documents(documents(spark, [(1, "a b")]), F.lit(True)),
        [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)],
    )
