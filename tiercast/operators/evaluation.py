"""Evaluation metrics, computed for multiple models and splits at once by grouping on ``by``.

Rows with a missing group key, label or prediction are excluded. The predictions are aggregated once;
all later steps operate on a few counts per group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.functions.sql_text import sql_array
from tiercast.operators.cleaning import drop_missing

_SCORES = ("precision_score", "recall_score", "f1_score")


def accuracy(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows``, the number of ``correct`` predictions and the ``accuracy`` per group."""
    counts = _select_valid_predictions(df, label, prediction, by).groupBy(*by)
    counts = counts.agg(
        F.expr("count(*) AS n_rows"), F.expr("count_if(truth = answer) AS correct")
    )
    return counts.withColumn("accuracy", F.try_divide("correct", "n_rows"))


def r_squared(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows``, ``sse`` and ``r2`` over finite predictions; ``r2`` is null if the label is constant."""
    sse = "sum((double(truth) - answer) * (double(truth) - answer))"
    return (
        _select_valid_predictions(df, label, prediction, by)
        .filter("abs(answer) < double('Infinity')")
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr(f"{sse} AS sse"),
            F.expr(
                f"if(min(truth) < max(truth), 1 - {sse} / (count(*) * var_pop(truth)), NULL) AS r2"
            ),
        )
    )


def confusion_matrix(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_rows`` for every (label, prediction) pair of the classes seen in either column."""
    return (
        _pair_counts(df, label, prediction, by)
        .groupBy(*by)
        .agg(
            F.expr("array_union(collect_set(truth), collect_set(answer)) AS classes"),
            F.expr(
                "map_from_entries(collect_list(struct(array(truth, answer), n))) AS counts"
            ),
        )
        .withColumn(label, F.explode("classes"))
        .withColumn(prediction, F.explode("classes"))
        .withColumn(
            "n_rows",
            F.coalesce(
                F.try_element_at("counts", F.array(label, prediction)), F.lit(0)
            ),
        )
        .select(*by, label, prediction, "n_rows")
    )


def classification_report(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return precision, recall, F1 and ``support`` for each class, named in ``entry``; undefined ratios are 0.

    Each group also has three summary rows: "macro" and "weighted" hold the unweighted and
    support-weighted means over the classes, and "accuracy" holds the fraction of correct predictions.
    """
    per_class = (
        _pair_counts(df, label, prediction, by)
        .withColumn("class", F.expr("explode(array_distinct(array(truth, answer)))"))
        .groupBy(*by, "class")
        .agg(
            F.expr("sum(if(truth = answer, n, 0)) AS correct"),
            F.expr("sum(if(answer = class, n, 0)) AS predicted"),
            F.expr("sum(if(truth = class, n, 0)) AS support"),
        )
        .selectExpr(
            "*",
            "coalesce(try_divide(correct, predicted), 0) AS precision_score",
            "coalesce(try_divide(correct, support), 0) AS recall_score",
            "2 * correct / (predicted + support) AS f1_score",
        )
    )

    def build_summary_sql(entry: str, template: str) -> str:
        scores = ", ".join(f"{template.format(score)} AS {score}" for score in _SCORES)
        return f"struct('{entry}' AS entry, {scores}, sum(support) AS support)"

    classes_sql = (
        f"collect_list(struct(string(class) AS entry, {', '.join(_SCORES)}, support))"
    )
    summaries = (
        build_summary_sql("accuracy", "sum(correct) / sum(support)"),
        build_summary_sql("macro", "avg({})"),
        build_summary_sql("weighted", "sum({} * support) / sum(support)"),
    )
    entries = per_class.groupBy(*by).agg(
        F.expr(f"concat({classes_sql}, {sql_array(summaries)}) AS entries")
    )
    return entries.select(*by, F.inline("entries")).filter("support IS NOT NULL")


def _select_valid_predictions(
    df: DataFrame, label: str, prediction: str, by: Sequence[str]
) -> DataFrame:
    valid_df = drop_missing(df, label, prediction, *by)
    return valid_df.select(
        *by, F.expr(f"`{label}` AS truth"), F.expr(f"`{prediction}` AS answer")
    )


def _pair_counts(
    df: DataFrame, label: str, prediction: str, by: Sequence[str]
) -> DataFrame:
    return (
        _select_valid_predictions(df, label, prediction, by)
        .groupBy(*by, "truth", "answer")
        .agg(F.expr("count(*) AS n"))
    )
