"""Tests for the quality classifier: features, boosted trees and held-out accuracy. Low-quality texts are synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    create_df_with_conflicts,
    generate_text,
)
from tiercast.llm.boosted_trees import BoostingParams
from tiercast.llm.document_statistics import STATISTICS, document_statistics
from tiercast.llm.quality import (
    fit_quality_model,
    load_quality_model,
    save_quality_model,
    score_quality,
)
from tiercast.llm.queries import read_corpus_table, quality_scores

LABELS_SCHEMA = "doc_id long, quality int"


def test_statistics_are_computed_independently_per_document():
    texts = [*EDGE_CASE_TEXTS, "Buy buy NOW!\n$$ 42\n$$ 42", "42 42"]
    batch_stats = document_statistics(pa.array(texts))
    assert batch_stats.tolist() == [
        document_statistics(pa.array([text], pa.string()))[0].tolist() for text in texts
    ]
    assert not batch_stats[:2].any()
    actual = dict(zip(STATISTICS, batch_stats[-2], strict=True))
    expected = {
        "n_words": 7,
        "upper_case_bytes": 4 / 24,
        "white_space_bytes": 6 / 24,
        "symbol_bytes": 4 / 24,
        "words_equal_to_the_last": 1 / 7,
        "distinct_words": 4 / 7,
        "commonest_word": 2 / 7,
        "lines_ending_a_sentence": 1 / 3,
        "distinct_lines": 2 / 3,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)


def test_boosted_trees_learn_interaction_and_match_manual_traversal():
    rows = np.random.default_rng(0).uniform(-1, 1, (4000, 4))
    labels = ((rows[:, 0] > 0.2) != (rows[:, 1] > -0.3)).astype(int)
    forest = BoostingParams(n_trees=30).fit(rows[:1500], labels[:1500])
    probabilities = forest.probabilities(rows[1500:])
    assert np.mean((probabilities > 0.5) == labels[1500:]) > 0.97
    for row, probability in zip(rows[-20:], probabilities[-20:]):
        margin = forest.bias
        for features, thresholds, leaves in zip(*forest[1:]):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_held_out_recall_meets_per_class_thresholds(spark, medium_tables):
    scores = quality_scores(spark, medium_tables).toPandas()
    assert len(scores) == read_corpus_table(spark, medium_tables).count()
    assert (scores["predicted"] == (scores["score"] >= 0.3)).all()
    held_out = scores.query("held_out").merge(
        read_corpus_table(spark, medium_tables, "labels").toPandas()
    )
    is_correct = held_out["predicted"] == held_out["quality"]
    assert is_correct[held_out["quality"] == 1].mean() >= 0.95
    assert is_correct[held_out["quality"] == 0].mean() >= 0.6


def test_sampled_fit_handles_edge_cases_repartitioning_and_save_load(spark, tmp_path):
    rng = Random(0)
    texts = [
        generate_text(rng, 60) if doc_id % 2 else "WIN!! " * rng.randrange(5, 99)
        for doc_id in range(200)
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, generate_text(rng, 50_000)]),
        (1, texts[1]),
        (None, texts[0]),
    ]
    label_rows = [
        *((doc_id, doc_id % 2) for doc_id in range(204)),
        (1, 1),
        (None, 1),
        (5, None),
        (6, 7),
        (999, 0),
    ]
    docs_df = documents(spark, rows, ["id", "label", "score"])
    labels_df = create_df_with_conflicts(
        spark, label_rows, LABELS_SCHEMA, ["id", "text"]
    )
    model = fit_quality_model(docs_df, labels_df, max_examples=80)
    save_quality_model(
        spark,
        fit_quality_model(docs_df.repartition(3), labels_df, max_examples=80),
        str(tmp_path / "model"),
    )
    assert all(
        map(np.array_equal, model, load_quality_model(spark, str(tmp_path / "model")))
    )
    scored_rows = score_quality(docs_df, model).collect()
    assert len(scored_rows) == len(rows)
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert all(
        row.predicted == row.doc_id % 2
        for row in scored_rows
        if row.doc_id in range(200)
    )


def test_empty_tables(spark):
    model = fit_quality_model(
        documents(spark, []), create_df_with_conflicts(spark, [], LABELS_SCHEMA)
    )
    assert score_quality(documents(spark, []), model).collect() == []
    assert score_quality(documents(spark, [(1, "any")]), model).first().score == 0.5
