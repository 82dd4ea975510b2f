"""Deterministic one-dimensional k-means for many measures and groups at once.

Every score, segment and tier is derived from these clusters, so unlike MLlib's they must not depend on
partitioning or row order. To avoid a full scan per iteration, Spark summarises each series as cells
(see ``cells``) and the iterations run on that bounded summary. Only cells containing a cluster boundary
are refined in a further pass. A hundred million values take about four passes.

The fitting functions return a *clusters* table, with one row per group, ``measure``, ``k`` and
``cluster_id``, and the cluster's ``centre``, ``members``, ``min_value``, ``max_value`` and ``sse``.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from tiercast.functions.sql_text import sql_array
from tiercast.operators import lloyd
from tiercast.operators.cells import (
    get_cell_budget,
    count_values,
    grid_cells,
    single_value_cells,
    split_cells,
    unpivot_values,
)
from tiercast.operators.joins import join_group_stats
from tiercast.runtime import (
    materialise,
    register_modules_by_value,
    repartition_by_group,
)

register_modules_by_value(lloyd.__name__)

Solver = Callable[[pa.Table, int], lloyd.Outcome]

_MIN_PARTS = 32
_CLUSTER_SCHEMA = "k int, cluster_id int, centre double, members bigint, min_value double, max_value double, sse double"


def fit_kmeans(
    df: DataFrame,
    k_by_column: Mapping[str, int],
    by: Sequence[str] = (),
    descending: Collection[str] = (),
    max_iter: int = 300,
) -> DataFrame:
    """Cluster each column independently per group, using exact Lloyd iterations with deterministic initialisation.

    Centre i is initialised at the (2i + 1) / 2k quantile of the distinct values; with at most k distinct
    values, each is its own centre. Ties at a midpoint go to the lower centre, and empty clusters are
    dropped from the result. ``cluster_id`` is numbered from 0 by ascending centre, or by
    descending centre for the columns in ``descending``.
    """
    series_keys = [*by, "measure"]
    values = materialise(count_values(df, list(k_by_column), by))
    fits_budget = values.count() <= get_cell_budget(values)
    cells = (
        single_value_cells(values, series_keys)
        if fits_budget
        else grid_cells(values, series_keys)
    )
    k_values = {column: [k] for column, k in k_by_column.items()}
    return _fit(
        values,
        cells,
        by,
        k_values,
        descending,
        partial(lloyd.from_quantiles, max_iter=max_iter),
    )


def search_kmeans(
    df: DataFrame,
    columns: Sequence[str],
    k_values: Sequence[int],
    by: Sequence[str] = (),
    descending: Collection[str] = (),
    max_iter: int = 300,
    restarts: int = 10,
    seed: int = 0,
) -> DataFrame:
    """Cluster each column for each k with multiple restarts, keeping the run with the lowest SSE.

    Restarts avoid the poor local optima caused by skewed values. This is also cheaper than ``fit_kmeans``:
    cluster boundaries fall between grid cells, 0.1% apart, so one aggregation usually suffices and the
    distinct values are never shuffled. Counts, means and errors are exact for the chosen boundaries.
    """
    series_keys = [*by, "measure"]
    values = unpivot_values(df, columns, by).withColumn("weight", F.expr("1L"))
    solver = partial(
        lloyd.best_of_restarts, max_iter=max_iter, restarts=restarts, seed=seed
    )
    cells = grid_cells(values, series_keys, exact=False)
    return _fit(
        values, cells, by, dict.fromkeys(columns, list(k_values)), descending, solver
    )


def _fit(
    values: DataFrame,
    cells: DataFrame,
    by: Sequence[str],
    k_values: Mapping[str, Sequence[int]],
    descending: Collection[str],
    solver: Solver,
) -> DataFrame:
    """Fit each series on its cells, then refine coarse cells and refit the affected series until none remain."""
    if min(map(min, k_values.values())) < 1:
        raise ValueError("The number of clusters must be at least 1.")
    series_keys = [*by, "measure"]
    cluster_fields = StructType.fromDDL(_CLUSTER_SCHEMA)
    schema = StructType(
        [*cells.schema, StructField("parts", LongType()), *cluster_fields]
    ).toNullable()
    empty_table = to_arrow_schema(schema).empty_table()
    budget = get_cell_budget(values)

    def fit_series(table: pa.Table) -> pa.Table:
        """Return the series' clusters or, if it needs refinement, its cells with a split count in ``parts``."""
        table, key = table.sort_by("low"), {
            name: table[name][0].as_py() for name in series_keys
        }
        rows, too_coarse = [], set()
        for k in k_values[key["measure"]]:
            result = solver(table, k)
            ranked = (
                result.clusters[::-1]
                if key["measure"] in descending
                else result.clusters
            )
            rows += [
                {**key, "k": k, "cluster_id": rank, **cluster._asdict()}
                for rank, cluster in enumerate(ranked)
            ]
            too_coarse |= result.too_coarse
        if not too_coarse:
            return pa.Table.from_pylist(rows, empty_table.schema)
        parts = np.ones(len(table), dtype=np.int64)
        parts[list(too_coarse)] = max(_MIN_PARTS, budget // len(too_coarse))
        return pa.concat_tables(
            [empty_table, table.append_column("parts", [parts])],
            promote_options="default",
        )

    cluster_dfs = []
    while True:
        results = materialise(
            repartition_by_group(cells, by)
            .groupBy(*series_keys)
            .applyInArrow(fit_series, schema)
        )
        cluster_dfs.append(
            results.where("parts IS NULL").select(*series_keys, *cluster_fields.names)
        )
        coarse = results.where("parts > 1")
        if coarse.isEmpty():
            return reduce(DataFrame.unionByName, cluster_dfs)
        cells = (
            results.where("parts = 1")
            .select(cells.columns)
            .unionByName(split_cells(values, coarse, series_keys))
        )


def cluster_columns(centres: DataFrame, measures: Sequence[str]) -> dict[str, Column]:
    """Collect ungrouped centres once and return a ``<measure>_cluster`` column expression for each measure.

    Each expression gives the ``cluster_id`` of the nearest centre, with ties going to the lower centre. It is
    null for a null value or a measure without centres. The expressions also work on streaming DataFrames.
    """
    rows = sorted(centres.select("centre", "cluster_id", "measure").collect())
    columns = {}
    for measure in measures:
        cluster_literals = [
            (f"{row.centre!r}D", str(row.cluster_id))
            for row in rows
            if row.measure == measure
        ]
        columns[f"{measure}_cluster"] = _nearest_cluster(measure, cluster_literals)
    return columns


def assign_clusters(
    df: DataFrame, centres: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``<measure>_cluster`` for each measure, assigning each row to the nearest centre in its group."""
    if not by:
        return df.withColumns(cluster_columns(centres, measures))
    max_clusters = centres.selectExpr("coalesce(max(cluster_id) + 1, 0)").first()[0]
    array_exprs, cluster_cols = {}, {}
    for measure in measures:
        sorted_sql = f"sort_array(collect_list(struct(centre, cluster_id)) FILTER (WHERE measure = '{measure}'))"
        centres_col, ids_col = f"_{measure}_centres", f"_{measure}_ids"
        array_exprs |= {
            centres_col: f"{sorted_sql}.centre",
            ids_col: f"{sorted_sql}.cluster_id",
        }
        elements = [
            (f"get(`{centres_col}`, {i})", f"get(`{ids_col}`, {i})")
            for i in range(max_clusters)
        ]
        cluster_cols[f"{measure}_cluster"] = _nearest_cluster(measure, elements)
    group_centres = centres.groupBy(*by).agg(
        *(F.expr(f"{expr} AS `{name}`") for name, expr in array_exprs.items())
    )
    return (
        join_group_stats(df, group_centres, by)
        .withColumns(cluster_cols)
        .drop(*array_exprs)
    )


def _nearest_cluster(measure: str, clusters: Sequence[tuple[str, str]]) -> Column:
    """Return the nearest cluster's ID from (centre, ID) SQL pairs sorted by centre; trailing pairs may be null."""
    boundaries = (
        f"({lower} + {upper}) / 2" for (lower, _), (upper, _) in pairwise(clusters)
    )
    offset_sql = "".join(
        f" + if(double(`{measure}`) > {boundary}, 1, 0)" for boundary in boundaries
    )
    ids_sql = sql_array(cluster_id for _, cluster_id in clusters)
    return F.expr(f"int(get({ids_sql}, if(`{measure}` IS NULL, NULL, 0){offset_sql}))")
