"""Pipeline stages that turn raw documents into training tokens. Each takes ``(spark, docs, data_dir)``.

All stages except the last preserve the columns of ``docs``, including any beyond ``doc_id`` and ``text``. Empty input
produces empty output, and there is no limit on text length.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.llm.byte_bpe import Vocabulary, encode_documents
from tiercast.llm.decontamination import drop_contaminated, find_contamination
from tiercast.llm.near_dedup import deduplicate_documents, find_near_duplicate_documents
from tiercast.llm.quality import filter_by_quality
from tiercast.llm.queries import (
    VOCABULARY_FILE,
    read_corpus_table,
    fit_corpus_quality_model,
)
from tiercast.llm.suffix_dedup import deduplicate_substrings

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows rejected by a quality classifier trained on the labelled documents in ``data_dir``.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(
        docs, fit_corpus_quality_model(spark, data_dir), min_score=0.3
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near duplicates.

    Texts with no words do not match each other. Rows sharing an id are deduplicated; rows with a null id are all kept.
    """
    return deduplicate_documents(
        docs, find_near_duplicate_documents(docs, similarity=0.75, shingle_words=5)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes, and update ``n_chars`` for modified texts.

    Rows whose text is removed entirely, such as long duplicate rows, are dropped. Null and empty input texts are kept.
    """
    return deduplicate_substrings(
        docs, length=200, length_col="n_chars" if "n_chars" in docs.columns else None
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows sharing an n-gram with the benchmark in ``data_dir``. Null texts and clean duplicate rows are kept."""
    return drop_contaminated(
        docs,
        find_contamination(docs, read_corpus_table(spark, data_dir, "benchmark"), 10),
    )


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add or replace the ``token_ids`` and ``n_tokens`` columns. Null text produces no tokens."""
    encoded = encode_documents(docs, Vocabulary.load(VOCABULARY_FILE), offsets=False)
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    output_dir: str,
) -> DataFrame:
    """Run the stages on the documents in ``data_dir``, writing each result to a new Parquet table in ``output_dir``."""
    docs = read_corpus_table(spark, data_dir)
    for stage_number, (name, stage) in enumerate(stages, start=1):
        result = stage(spark, docs, data_dir)
        path = f"{output_dir}/{stage_number}_{name}"
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
