"""Expressions for scores, value segments and prediction messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered from lowest to highest value; a segment's code is its index.
SEGMENTS = ("Low-Value", "Mid-Value", "High-Value")
LOW_VALUE, MID_VALUE, HIGH_VALUE = SEGMENTS

# Prefix for the predicted tier in a response message.
PREDICTION_PREFIX = "LTV is "


def overall_score(
    recency_cluster: Column, frequency_cluster: Column, revenue_cluster: Column
) -> Column:
    """Return the unweighted sum of the three cluster ranks."""
    return recency_cluster + frequency_cluster + revenue_cluster


def value_segment(score: Column, mid: int = 2, high: int = 4) -> Column:
    """Map a score to its segment: high above ``high``, mid above ``mid``, otherwise low."""
    return (
        F.when(score > high, HIGH_VALUE)
        .when(score > mid, MID_VALUE)
        .when(score <= mid, LOW_VALUE)
    )


def encode_segment(segment: Column) -> Column:
    """Encode the low, mid and high segments as 0, 1 and 2. An unknown segment name fails the job."""
    unknown_segment_error = F.raise_error(F.concat(F.lit("Unknown segment: "), segment))
    code = F.when(segment.isNull(), None)
    for index, name in enumerate(SEGMENTS):
        code = code.when(segment == name, index)
    return code.otherwise(unknown_segment_error)


def format_prediction(prediction: Column) -> Column:
    """Format a prediction as a message with at most two decimal places. A null prediction returns null."""
    return F.concat(F.lit(PREDICTION_PREFIX), F.bround(prediction, 2).cast("string"))
