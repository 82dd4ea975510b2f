"""Train/test splitting and feature encoding for the labelled table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.operators.rfm import SCORE_COLUMNS

FEATURES = (*SCORE_COLUMNS, "segment_code")
LABEL = "ltv_cluster"

TRAIN, TEST = "train", "test"

# Holdout split: the seed hashed with each key, and the fraction of keys assigned to the test set.
SPLIT_SEED = 56
TEST_FRACTION = 0.05
_NUM_BUCKETS = 10_000


def split_bucket(key: str, seed: int = SPLIT_SEED) -> Column:
    """Hash the seed and key to a bucket from 0 to 9999, reproducible in any engine that supports MD5."""
    return F.expr(
        f"int(bigint(conv(left(md5(concat('{seed}:', `{key}`)), 8), 16, 10)) % {_NUM_BUCKETS})"
    )


def split_train_test(
    df: DataFrame,
    key: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Add ``data_split`` from a hash of the key, so each entity stays in the same split as the data grows."""
    is_test = split_bucket(key, seed) < round(test_fraction * _NUM_BUCKETS)
    return df.withColumn("data_split", F.when(is_test, TEST).otherwise(TRAIN))


def train_rows(split_df: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return split_df.filter(f"data_split = '{TRAIN}'")


def one_hot_encode(
    df: DataFrame, column: str, indicators: Mapping[str, object]
) -> DataFrame:
    """Replace ``column``, at the same position, with one 0/1 column per name and value in ``indicators``."""
    indicator_cols = [
        df[column].eqNullSafe(value).cast("int").alias(name)
        for name, value in indicators.items()
    ]
    position = df.columns.index(column)
    return df.select(
        *df.columns[:position], *indicator_cols, *df.columns[position + 1 :]
    )
