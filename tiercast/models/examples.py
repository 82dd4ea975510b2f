"""Training data preparation, done once and shared across models."""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.functions.sql_text import signed_log
from tiercast.operators.cleaning import drop_missing
from tiercast.operators.features import FEATURES, LABEL
from tiercast.runtime import materialise

# Grid cells are 10% wide, so each score from 0 to 9 falls in a separate cell.
_GRID_STEPS = 10


class Examples(NamedTuple):
    """Materialised training ``rows`` (``key``, features and ``label``) with their distinct tiers and row count."""

    rows: DataFrame
    features: list[str]
    tiers: list[int]
    size: int


def prepare_training_data(
    train_df: DataFrame,
    key: str,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> Examples:
    """Pick the key, the features and a label of small whole numbers; incomplete rows cannot teach and are left out."""
    complete_df = drop_missing(train_df, *features, label)
    prepared_df = materialise(
        complete_df.select(
            F.expr(f"`{key}` AS key"), *features, F.expr(f"int(`{label}`) AS label")
        )
    )
    label_counts = dict(prepared_df.groupBy("label").count().collect())
    return Examples(
        prepared_df, list(features), sorted(label_counts), sum(label_counts.values())
    )


def aggregate_to_grid(
    df: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return the feature means and row count (``weight``) for each ``by`` group and logarithmic grid cell.

    The output size is bounded by the feature ranges, and a smooth loss on the weighted means approximates the
    loss on the full data. Use the result only to warm-start an optimiser; the final fit must use all rows.
    """
    cell_cols = (
        F.expr(f"floor({signed_log(name)} * {_GRID_STEPS}) AS `_{name}_cell`")
        for name in features
    )
    mean_cols = (
        F.expr(f"double(sum(`{name}`)) / count(*) AS `{name}`") for name in features
    )
    return (
        df.groupBy(*by, *cell_cols)
        .agg(F.expr("count(*) AS weight"), *mean_cols)
        .select(*by, "weight", *features)
    )


def repartition_for_training(
    df: DataFrame, rows_per_partition: int, min_partitions: int = 1
) -> DataFrame:
    """Materialise balanced partitions for iterative training, sorted so fits are reproducible across machines."""
    df = materialise(df)
    num_partitions = max(min_partitions, ceil(df.count() / rows_per_partition))
    return materialise(
        df.repartition(num_partitions, *df.columns).sortWithinPartitions(df.columns)
    )
