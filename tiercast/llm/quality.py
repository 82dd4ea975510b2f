"""Train a boosted-tree quality classifier on the statistics of labelled documents and apply it to a corpus."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.llm.batches import (
    from_lists,
    limit_arrow_batch_size,
    map_batches,
    to_lists,
)
from tiercast.llm.boosted_trees import BoostingParams, Forest
from tiercast.llm.document_statistics import STATISTICS, document_statistics
from tiercast.runtime import spread

MAX_EXAMPLES = 50_000

_TREES_SCHEMA = "tree int, bias double, features array<string>, thresholds array<double>, leaves array<double>"


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = MAX_EXAMPLES,
    boosting: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a binary classifier that predicts a document's label from its text alone.

    Training uses at most ``max_examples`` labelled documents, sampled by smallest id hash. This bounds both the
    broadcast ids and the features collected to the driver; the texts stay on the executors. The result does not
    depend on partitioning.

    Labels other than 0 and 1, or with no matching document, are ignored. Duplicate ids use their lowest label and
    smallest feature vector. Null text is treated as empty. With no training examples, every score is 0.5.
    """
    valid_labels = labels.filter(F.col(label_col).isin(0, 1)).groupBy(
        F.col(id_col).alias("id")
    )
    valid_labels = valid_labels.agg(F.min(label_col).cast("int").alias("label"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sampled_labels = (
        valid_labels.join(texts.select("id"), "id", "left_semi")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    labelled = texts.join(F.broadcast(sampled_labels), "id").select(
        F.xxhash64("id").alias("draw"), "label", "text"
    )
    examples = map_batches(
        labelled, _extract_features, "draw long, label int, statistics array<double>"
    )
    examples = (
        examples.groupBy("draw", "label")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("draw")
    )
    features, _ = from_lists(examples["statistics"].combine_chunks())
    return boosting.fit(
        features.reshape(-1, len(STATISTICS)), examples["label"].to_numpy()
    )


def score_quality(
    docs: DataFrame, model: Forest, min_score: float = 0.3, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if ``score >= min_score``, else 0.

    Existing columns with these names are replaced. Each row is scored on its full text alone, without a shuffle, so
    duplicate rows are preserved and get equal scores. Null text is scored as an empty string, whose features are all
    0. Empty input produces empty output.
    """
    scored = spread(limit_arrow_batch_size(docs)).withColumn(
        "score", _score(F.col(text_col), model)
    )
    return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: Forest, min_score: float = 0.3, text_col: str = "text"
) -> DataFrame:
    """Keep the rows that ``score_quality`` would predict as 1, with their columns unchanged."""
    return spread(limit_arrow_batch_size(docs)).filter(
        _score(F.col(text_col), model) >= min_score
    )


def save_quality_model(spark: SparkSession, model: Forest, path: str) -> None:
    """Write the model to a new Parquet table with one row per tree, storing features by name."""
    trees = [
        (
            tree,
            model.bias,
            [STATISTICS[feature] for feature in features],
            thresholds.tolist(),
            leaves.tolist(),
        )
        for tree, (features, thresholds, leaves) in enumerate(
            zip(model.features, model.thresholds, model.leaves)
        )
    ]
    spark.createDataFrame(trees, _TREES_SCHEMA).coalesce(1).write.parquet(path)


def load_quality_model(spark: SparkSession, path: str) -> Forest:
    """Load a model written by ``save_quality_model``."""
    _, biases, feature_names, thresholds, leaves = zip(
        *sorted(spark.read.schema(_TREES_SCHEMA).parquet(path).collect())
    )
    features = [
        [STATISTICS.index(name) for name in tree_features]
        for tree_features in feature_names
    ]
    return Forest(biases[0], np.array(features), np.array(thresholds), np.array(leaves))


def _score(text: Column, model: Forest) -> Column:
    def predict_probabilities(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(document_statistics(texts)))

    return F.arrow_udf(predict_probabilities, "double")(text)


def _extract_features(labelled: pa.RecordBatch) -> pa.RecordBatch:
    features = document_statistics(labelled["text"])
    statistics = to_lists(
        features.ravel(), len(STATISTICS) * np.arange(len(features) + 1)
    )
    return labelled.drop_columns(["text"]).append_column("statistics", statistics)
