"""Validate the four text fields of prediction requests and derive the eight model features."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.functions.money import MONEY_TYPE
from tiercast.functions.parsing import parse_as
from tiercast.operators.kmeans import assign_clusters
from tiercast.operators.rfm import MEASURES, add_overall_score

_WHITE_SPACE = " \t\r\n"
_WHOLE_NUMBER = "[+-]?[0-9]{1,18}"

# Request field -> (output column, regex pattern, data type), in validation order.
_FIELDS = {
    "recency": ("recency", _WHOLE_NUMBER, "bigint"),
    "frequency": ("frequency", _WHOLE_NUMBER, "bigint"),
    "revenue": ("revenue", _WHOLE_NUMBER + r"(?:\.[0-9]{1,7})?", MONEY_TYPE),
    "segment": ("segment_code", r"\+?0{0,17}[012]|-0{1,18}", "int"),
}


def parse_requests(requests: DataFrame) -> DataFrame:
    """Parse the request fields as numbers and deduplicate by ``request_id``, preserving other columns.

    Invalid fields become null, and ``error`` names the first one. Duplicate log entries are exact copies.
    They are dropped after parsing to avoid shuffling long raw input strings.
    """
    passthrough_cols = [name for name in requests.columns if name not in _FIELDS]
    parsed_cols = (
        parse_as(requests[field], pattern, data_type, _WHITE_SPACE).alias(column)
        for field, (column, pattern, data_type) in _FIELDS.items()
    )
    error = F.coalesce(
        *(F.when(F.isnull(column), field) for field, (column, _, _) in _FIELDS.items())
    )
    return (
        requests.select(*passthrough_cols, *parsed_cols)
        .dropDuplicates(["request_id"])
        .withColumn("error", error)
    )


def complete_features(parsed_requests: DataFrame, centres: DataFrame) -> DataFrame:
    """Assign RFM clusters from saved centres and add the overall score, leaving ``segment_code`` unchanged."""
    return add_overall_score(assign_clusters(parsed_requests, centres, MEASURES))
