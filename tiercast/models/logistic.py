"""Multinomial logistic regression, fitted on a whole DataFrame or per group.

MLlib scales each feature by its standard deviation. A single outlier account inflates the standard deviation
of revenue, which stalls its optimiser for hundreds of passes. It also fits only one group at a time.
These models instead run Newton's method over all rows (see ``newton``), with all groups sharing each pass. A fit
on a bounded-size summary provides the warm start, after which two or three full passes reach the optimum.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiercast.functions.sql_text import largest, sql_array
from tiercast.models.examples import Examples, aggregate_to_grid
from tiercast.models.losses import log_loss
from tiercast.models.newton import (
    ROW_TOLERANCE,
    Search,
    elementwise_sum,
    minimise,
    sum_over_rows,
)
from tiercast.models.stages import build_projection
from tiercast.operators.cleaning import drop_missing
from tiercast.operators.features import FEATURES, LABEL
from tiercast.operators.joins import join_group_stats
from tiercast.runtime import (
    materialise,
    register_modules_by_value,
    repartition_by_group,
)

register_modules_by_value(__name__)

# Minimum improvement in mean loss required to take another step in the warm-start fit.
_WARM_START_TOLERANCE = 1e-13
_SEARCH_STATE_SCHEMA = (
    "struct<best: array<double>, loss: double, step: array<double>, gain: double>"
)


def logistic_regression(examples: Examples) -> PipelineModel:
    """Fit on unscaled features, minimising the total log loss plus an L2 penalty of half the squared weights."""
    features = examples.features
    tiers = examples.tiers
    rows = _prepare_training_rows(examples.rows, [], features, "label")
    warm_start = (
        _compute_warm_starts(rows.withColumn("_all", F.lit(True)), ["_all"], features)
        .first()
        .search.best
    )
    objective = partial(
        sum_over_rows, rows, partial(_compute_loss_terms, features, tiers)
    )
    coefficients = minimise(
        objective,
        np.reshape(warm_start, (len(tiers), -1)),
        ROW_TOLERANCE * examples.size,
    )
    literals = (
        [f"{coefficient!r}D" for coefficient in tier_coefficients]
        for tier_coefficients in coefficients.tolist()
    )
    score_exprs = {
        tier: _linear_score_sql(features, tier_literals)
        for tier, tier_literals in zip(tiers, literals, strict=True)
    }
    stages = [
        build_projection(
            {
                "_scores": sql_array(
                    score_exprs.get(tier, "double('-Infinity')")
                    for tier in range(tiers[-1] + 1)
                )
            }
        ),
        build_projection(
            {"_odds": "transform(_scores, _score -> exp(_score - array_max(_scores)))"},
            drop=["_scores"],
        ),
        build_projection(
            {
                "_total": " + ".join(f"_odds[{tier}]" for tier in tiers),
                "prediction": largest("_odds"),
            }
        ),
        build_projection(
            {"probabilities": "transform(_odds, _own -> _own / _total)"},
            drop=["_odds", "_total"],
        ),
    ]
    return PipelineModel(stages)


def fit_group_models(
    train_df: DataFrame,
    by: Sequence[str],
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> DataFrame:
    """Fit one model per group using its rows across all partitions. Converged groups skip later passes.

    Each output row holds a group's ``features``, ``tiers`` and flattened ``coefficients`` (the intercept and
    feature weights for each tier in order). ``train_df`` is read once per pass and should be materialised.
    """
    features, rows = list(features), _prepare_training_rows(
        train_df, by, features, label
    )
    state_df = _compute_warm_starts(rows, by, features).withColumn(
        "_group", F.monotonically_increasing_id()
    )
    converged_dfs = []
    is_active = F.col("search.gain") > ROW_TOLERANCE * F.col("train_rows")
    while True:
        state_df = materialise(state_df)
        converged_dfs.append(state_df.filter(~is_active))
        state_df = state_df.filter(is_active)
        if state_df.isEmpty():
            break
        trial_coefficients = F.zip_with(
            "search.best", "search.step", lambda best, step: best - step
        ).alias("trial")
        trial_df = join_group_stats(
            rows,
            state_df.select(*by, "_group", "tiers", trial_coefficients),
            by,
            "inner",
        ).drop(*by)
        partial_terms_df = trial_df.mapInArrow(
            partial(_sum_loss_terms_by_group, features),
            "_group bigint, terms array<double>",
        )
        group_terms_df = state_df.join(
            partial_terms_df.groupBy("_group").agg(
                elementwise_sum("terms").alias("terms")
            ),
            "_group",
        )
        state_df = group_terms_df.withColumn(
            "search",
            F.arrow_udf(_advance_searches, _SEARCH_STATE_SCHEMA)(
                "search", "tiers", "terms"
            ),
        ).drop("terms")
    return reduce(DataFrame.unionByName, converged_dfs).select(
        *by,
        F.lit(features).alias("features"),
        "tiers",
        F.col("search.best").alias("coefficients"),
        "train_rows",
    )


def predict_by_group(
    df: DataFrame, models_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Add ``prediction`` using each group's model. It is null for groups without a model."""
    (features,) = models_df.select("features").first() or [[]]
    stride = 1 + len(features)
    score_sql = _linear_score_sql(
        features,
        [f"_coefficients[_i * {stride} + {offset}]" for offset in range(stride)],
    )
    lookup_df = models_df.select(
        *by, F.expr("tiers AS _tiers"), F.expr("coefficients AS _coefficients")
    )
    return (
        join_group_stats(df, lookup_df, by)
        .withColumn("_scores", F.expr(f"transform(_tiers, (_tier, _i) -> {score_sql})"))
        .withColumn("prediction", F.expr(f"get(_tiers, {largest('_scores')})"))
        .drop("_tiers", "_coefficients", "_scores")
    )


def _prepare_training_rows(
    train_df: DataFrame, by: Sequence[str], features: Sequence[str], label: str
) -> DataFrame:
    feature_cols = (F.expr(f"double(`{name}`) AS `{name}`") for name in features)
    complete_df = drop_missing(train_df, *by, *features, label)
    return complete_df.select(
        *by, *feature_cols, F.expr(f"int(`{label}`) AS label"), F.expr("1 AS weight")
    )


def _compute_loss_terms(
    features: Sequence[str],
    tiers: Sequence[int],
    rows: pa.Table | pa.RecordBatch,
    coefficients: np.ndarray,
) -> np.ndarray:
    points = np.column_stack([rows[name].to_numpy() for name in features])
    return log_loss(
        points,
        rows["label"].to_numpy()[:, None] == tiers,
        rows["weight"].to_numpy(),
        coefficients,
    )


def _compute_warm_starts(
    rows: DataFrame, by: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Return each group's ``tiers``, ``train_rows`` and initial ``search`` state, fitted on its grid summary."""

    def fit_warm_start(points: pa.Table) -> pa.Table:
        points = points.sort_by([(name, "ascending") for name in ("label", *features)])
        tiers = np.unique(points["label"]).tolist()
        row_count = points["weight"].to_numpy().sum()
        initial_coefficients = np.zeros((len(tiers), 1 + len(features)))
        warm_start = minimise(
            partial(_compute_loss_terms, features, tiers, points),
            initial_coefficients,
            _WARM_START_TOLERANCE * row_count,
        )
        return (
            points.select(list(by))
            .slice(0, 1)
            .append_column("tiers", pa.array([tiers], pa.list_(pa.int32())))
            .append_column("train_rows", pa.array([row_count]))
            .append_column("search", _to_struct_array([Search.starting_at(warm_start)]))
        )

    state_fields = StructType.fromDDL(
        f"tiers array<int>, train_rows bigint, search {_SEARCH_STATE_SCHEMA}"
    )
    summary_df = repartition_by_group(
        aggregate_to_grid(rows, features, [*by, "label"]), by
    )
    return summary_df.groupBy(*by).applyInArrow(
        fit_warm_start, StructType([*rows.select(*by).schema, *state_fields])
    )


def _sum_loss_terms_by_group(
    features: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum the loss, gradient and Hessian per group within a partition, evaluated at the ``trial`` coefficients."""
    group_sums = defaultdict(float)
    for batch in batches:
        batch = batch.sort_by("_group")
        for group_id, offset, row_count in zip(
            *np.unique(batch["_group"], return_index=True, return_counts=True),
            strict=True,
        ):
            tiers = batch["tiers"][offset].as_py()
            trial_coefficients = batch["trial"][offset].as_py()
            group_sums[group_id] += _compute_loss_terms(
                features,
                tiers,
                batch.slice(offset, row_count),
                np.reshape(trial_coefficients, (len(tiers), -1)),
            )
    if group_sums:
        yield pa.record_batch(
            {"_group": list(group_sums), "terms": list(group_sums.values())}
        )


def _advance_searches(searches: pa.Array, tiers: pa.Array, terms: pa.Array) -> pa.Array:
    updated_searches = []
    for state, group_tiers, group_terms in zip(
        searches.to_pylist(), tiers, terms, strict=True
    ):
        state |= {
            name: np.reshape(state[name], (len(group_tiers), -1))
            for name in ("best", "step")
        }
        updated_searches.append(Search(**state).advance(group_terms.values.to_numpy()))
    return _to_struct_array(updated_searches)


def _to_struct_array(searches: Sequence[Search]) -> pa.Array:
    records = [
        search._replace(best=search.best.ravel(), step=search.step.ravel())._asdict()
        for search in searches
    ]
    return pa.RecordBatch.from_pylist(records).to_struct_array()


def _linear_score_sql(features: Sequence[str], coefficients: Sequence[str]) -> str:
    intercept, *weights = coefficients
    return " + ".join(
        [
            intercept,
            *(
                f"{weight} * `{name}`"
                for weight, name in zip(weights, features, strict=True)
            ),
        ]
    )
