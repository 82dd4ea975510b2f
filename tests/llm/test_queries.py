"""Tests for the named corpus queries on the sample tables."""

import zlib
from hashlib import sha256

import pytest

from tests.llm.support import ReferenceNgramModel, run_corpus_sql, find_repeated_spans
from tests.support import assert_same_rows
from tiercast.llm import queries, queries_sql


@pytest.fixture(scope="module")
def texts(spark, small_tables):
    return {
        row.doc_id: row.text
        for row in queries.read_corpus_table(spark, small_tables).collect()
    }


@pytest.mark.parametrize(
    "name",
    [
        "embedding_duplicates",
        "url_verdicts",
        "document_duplicates",
        "benchmark_contamination",
    ],
)
def test_query_matches_reference_sql(spark, medium_tables, name):
    actual = getattr(queries, name)(spark, medium_tables)
    expected = run_corpus_sql(medium_tables, getattr(queries_sql, name.upper()))
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def test_repeated_passages(spark, small_tables, texts):
    contents = [text.encode() for text in texts.values()]
    expected = []
    for doc_id, content, spans in zip(
        texts, contents, find_repeated_spans(contents, 200)
    ):
        deduplicated = bytearray(content)
        for start, end in reversed(spans):
            del deduplicated[start:end]
        expected.append(
            (
                doc_id,
                len(content),
                len(content) - len(deduplicated),
                len(spans),
                sha256(deduplicated).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_passages(spark, small_tables), expected)


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, small_tables, texts
):
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts
    }
    model = ReferenceNgramModel(
        [text for doc_id, text in texts.items() if not is_held_out[doc_id]], order=3
    )
    scores = (
        queries.language_model_scores(spark, small_tables).drop("perplexity").toArrow()
    )
    assert_same_rows(
        scores,
        [
            (doc_id, is_held_out[doc_id], *model.figures(text))
            for doc_id, text in texts.items()
        ],
    )
    held_out_scores = scores.to_pandas().query("held_out")
    assert held_out_scores["score"].sum() > held_out_scores["base_score"].sum()


def test_document_shards(spark, small_tables, texts):
    shards = queries.document_shards(spark, small_tables).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in shards], expected)
    assert {row.shard for row in shards} == set(range(8))
    assert {row.grown_shard for row in shards if row.grown_shard != row.shard} == {8}


def test_chat_transcripts_contain_every_distinct_turn(spark, small_tables):
    rendered = "".join(
        row.text for row in queries.chat_transcripts(spark, small_tables).collect()
    )
    turns = queries.read_corpus_table(spark, small_tables, "conversations").collect()
    assert all(
        f"<|im_start|>{turn.role}\n{turn.text}<|im_end|>" in rendered for turn in turns
    )
