"""Distributed connected components, computed without collecting edges to the driver."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiercast.runtime import materialise

EDGES_PER_TASK = 500_000

_EDGES_SCHEMA = "node long, parent long"


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``(node, component)`` for every node in ``edges`` except the smallest of each component.

    ``edges`` has two non-null integer columns. Each task contracts its partition into star graphs. Until the stars
    converge across tasks, pointer jumping halves all paths, and the edges are repartitioned by node and contracted
    again. High-degree nodes do not cause skew, as a node has at most one parent from each task.
    """
    edges = materialise(edges.toDF("node", "parent"))
    n_tasks = max(math.ceil(edges.count() / links_per_task), 1)
    stars = materialise(
        edges.repartition(n_tasks).mapInArrow(_contract_edges, _EDGES_SCHEMA)
    )
    while n_tasks > 1:
        grandparents = materialise(_find_unconverged_nodes(stars)).toDF(
            "parent", "grandparent"
        )
        if grandparents.isEmpty():
            stars = materialise(stars.distinct())
            break
        edges = stars.join(grandparents, "parent", "left").select(
            "node", F.coalesce("grandparent", "parent")
        )
        stars = materialise(
            edges.repartition(n_tasks, "node").mapInArrow(
                _contract_edges, _EDGES_SCHEMA
            )
        )
    return stars.toDF("node", "component")


def relabel(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Replace each node id in ``node_col`` with its component id."""
    joined = df.join(components.toDF(node_col, "smallest_node"), node_col, "left")
    return joined.withColumn(node_col, F.coalesce("smallest_node", node_col)).select(
        *df.columns
    )


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an in-memory edge list, and the smallest node in each one's component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[roots]


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        nodes, roots = local_connected_components(
            *(column.to_numpy() for column in pa.Table.from_batches(batches))
        )
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "parent": roots[nodes != roots]}
        )


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that have multiple parents, or both a parent and a child, with their smallest parent."""
    parent_nodes = edges.select(
        F.col("parent").alias("node"), F.lit(None).cast("long").alias("parent")
    )
    grouped = edges.unionByName(parent_nodes).groupBy("node")
    node_stats = grouped.agg(
        F.min("parent").alias("smallest"),
        F.max("parent").alias("largest"),
        F.bool_or(F.col("parent").isNull()).alias("has_child"),
    )
    return node_stats.filter(
        "smallest < largest OR (smallest IS NOT NULL AND has_child)"
    ).select("node", "smallest")
