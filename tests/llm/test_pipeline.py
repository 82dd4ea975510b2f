"""Test the corpus pipeline end to end on sample and synthetic documents."""

from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    create_df_with_conflicts,
)
from tiercast.llm.byte_bpe import Vocabulary, decode_text
from tiercast.llm.queries import VOCABULARY_FILE, read_corpus_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = [
    "score",
    "kept",
    "cut",
    "spans",
    "contaminated",
    "dirty_hash",
    "id",
]


@pytest.fixture(scope="module")
def survivors(spark, small_tables):
    decoded = decode_text("token_ids", Vocabulary.load(VOCABULARY_FILE))
    return (
        corpus_pipeline.run(spark, small_tables)
        .withColumn("decoded", decoded)
        .orderBy("doc_id")
        .collect()
    )


def test_retains_most_documents_and_tokenizes_cleaned_text(
    spark, small_tables, survivors
):
    assert 0.6 < len(survivors) / read_corpus_table(spark, small_tables).count() < 0.9
    for row in survivors:
        assert (row.decoded, row.n_chars, row.n_tokens) == (
            row.text,
            len(row.text),
            len(row.token_ids),
        )


def test_each_stage_removes_only_targeted_content(
    spark, medium_tables, survivors, tmp_path
):
    clean_texts = [
        row.text for row in survivors if len(row.text) > 1500 and row.text.isascii()
    ][:8]
    passage = clean_texts.pop()[:600]
    benchmark_text = read_corpus_table(spark, medium_tables, "benchmark").first().text
    texts = {
        **dict(enumerate(clean_texts[:4])),
        10: " ".join(f"{word.upper()}!!" for word in clean_texts[0].split()),
        20: clean_texts[1],
        21: replace_random_words(Random(0), clean_texts[2].replace("\n", " "), 1),
        30: f"{clean_texts[4]}\n{passage}",
        31: f"{clean_texts[5]} {passage}",
        40: f"{clean_texts[6]}\n{benchmark_text}",
    }
    rows = [
        (doc_id, text, None, "made up", len(text)) for doc_id, text in texts.items()
    ]
    docs_df, expected = create_df_with_conflicts(
        spark, [*rows, rows[3]], DOCUMENTS_SCHEMA, CONFLICTING_COLUMNS
    ), dict(texts)
    expected_changes = [
        {10: None},
        {20: None, 21: None},
        {30: f"{clean_texts[4]}\n", 31: f"{clean_texts[5]} "},
        {40: None},
        {},
    ]
    for (name, stage), changes in zip(
        corpus_pipeline.STAGES, expected_changes, strict=True
    ):
        stage(spark, docs_df, medium_tables).write.parquet(str(tmp_path / name))
        result_df = spark.read.parquet(str(tmp_path / name))
        assert result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
        assert result_df.columns == docs_df.columns or name == "tokens"
        docs_df, expected = result_df, {
            doc_id: text for doc_id, text in (expected | changes).items() if text
        }
        output_rows = pq.read_table(tmp_path / name).to_pylist()
        assert {row["doc_id"]: row["text"] for row in output_rows} == expected
        assert len(output_rows) == len(expected) + (name == "quality")
        assert all(
            row["n_chars"] == len(row["text"]) and row["cut"] == "extra"
            for row in output_rows
        )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, small_tables, name, stage):
    rows = [
        *(
            (doc_id, text, None, None, None)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ),
        (None,) * 5,
    ]
    output_rows = [
        row[:5]
        for row in stage(
            spark, create_df_with_conflicts(spark, rows, DOCUMENTS_SCHEMA), small_tables
        ).collect()
    ]
    assert set(output_rows) <= set(rows)
    assert name == "quality" or len(output_rows) == len(rows) - (
        name == "near_duplicates"
    )
    assert (
        stage(
            spark, create_df_with_conflicts(spark, [], DOCUMENTS_SCHEMA), small_tables
        ).collect()
        == []
    )
