"""Find near-duplicate embeddings with spherical-cap filters.

1. Identical vectors are deduplicated into one point with a copy count.
2. Each point is list-decoded to all filters that contain it (``cap_filters``). Singleton filters are dropped.
3. Most collisions are false positives. Compact sketches (``sign_sketches``) prune them from the small filters, so
   that only vectors with a likely match are shuffled.
4. The points of a filter are grouped into tiles of bounded size, where exact cosine similarities are computed. A pair
   counts only in the largest filter that it shares. A point's largest filter is its ``home``, and points with the same
   home are not paired again elsewhere, so a cluster of near-duplicates is compared once rather than once per filter.
5. Tiles emit link counts and spanning edges instead of all pairs, and the edges are merged into connected components.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tiercast.llm.batches import (
    lengths_to_bounds,
    from_lists,
    list_sums,
    map_batches,
    map_groups,
    list_parent_indices,
    concat_ranges,
    to_lists,
    to_numpy,
)
from tiercast.llm.cap_filters import ProductCodes
from tiercast.llm.components import (
    connected_components,
    relabel,
    local_connected_components,
)
from tiercast.llm.frames import digest, join_skewed
from tiercast.llm.sign_sketches import (
    SKETCH_WORDS,
    has_near_neighbour,
    sign_sketches,
    max_hamming_distance,
)
from tiercast.llm.totals import TotalsLookupFn, map_with_totals, plan_route
from tiercast.llm.words import mix64
from tiercast.operators.joins import broadcast_if_small
from tiercast.runtime import materialise, spread

_FILTERS_PER_POINT = 128
# Larger filters are mostly clusters of near-duplicates, so all their points are tiled without sketch pruning.
_MAX_SCREENED_SIZE = 64
# Additional false negatives allowed from sketch pruning, as a fraction of the filters' miss rate.
_SKETCH_MISS_SHARE = 0.01
_DECODED_SCHEMA = "id long, filters array<long>, sketch array<long>"
_POSTINGS_SCHEMA = "id long, filter long, size long"
# In a tile that pairs two blocks of a filter, a point is on the first or second side. Otherwise it is on both.
_FIRST, _SECOND, _BOTH = 1, 2, 3


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.93,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str | None = None,
    miss_rate: float = 1e-3,
    tile_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with cosine similarity of at least ``min_cosine``, and keep the smallest id of each component.

    Every link is verified in double precision. A pair at the threshold is missed with a probability of about
    ``miss_rate``, and closer pairs far less often. With ``label_col``, only vectors with the same label are compared.

    Returns one row per value of the integer ``id_col``, with ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest id in its connected component) and ``kept``; other columns are not read. A vector is
    invalid and has no links if it or its label is null, or if it is empty, zero, or has a null or non-finite element.
    Vectors of different dimensions never link. Rows are deduplicated by id, keeping the valid vector with the smallest
    hash. Rows with a null id are dropped, and empty input gives an empty result.
    """
    if not 0 < min_cosine <= 1 or not 0 < miss_rate < 1:
        raise ValueError("min_cosine must lie in (0, 1] and miss_rate in (0, 1).")
    rows = _add_digests(
        vectors,
        F.col(id_col),
        F.col(vector_col),
        F.col(label_col) if label_col else F.lit(0),
    )
    id_digests = materialise(rows.groupBy("id").agg(F.min("digest").alias("digest")))
    copy_counts = id_digests.groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    points = materialise(
        copy_counts.join(rows.drop("id").dropDuplicates(["digest"]), "digest")
    )
    max_points_per_label, n_points = (
        points.groupBy("label").count().agg(F.max("count"), F.sum("count")).first()
    )
    codes = ProductCodes.design(max_points_per_label or 0, min_cosine, miss_rate, seed)

    max_flips = max_hamming_distance(min_cosine, miss_rate * _SKETCH_MISS_SHARE)
    postings = materialise(_build_postings(points, codes, n_points or 0, max_flips))
    candidates = points.join(
        broadcast_if_small(postings.filter("filter = home").select("id")),
        "id",
        "left_semi",
    )
    tiles = _build_tiles(candidates, _prune_redundant_filters(postings), tile_rows)
    matches = materialise(
        map_groups(
            tiles,
            "tile",
            partial(_verify_candidates, min_cosine),
            "id long, root long, links long",
        )
    )

    link_counts = matches.groupBy("id").agg(F.sum("links").alias("links"))
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    assignments = points.join(link_counts, "id", "left").select(
        "digest", n_links.alias("n_links"), F.col("id").alias("root")
    )
    assignments = relabel(
        assignments, "root", connected_components(matches.select("id", "root"))
    )
    component_id = F.coalesce("root", "id")
    return id_digests.join(assignments, "digest", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("id")).alias("kept"),
    )


def _add_digests(
    vectors: DataFrame, row_id: Column, vector: Column, label: Column
) -> DataFrame:
    """Drop null ids, hash each label with the vector's dimension, and add a digest that is null for invalid rows."""
    rows = (
        vectors.filter(row_id.isNotNull())
        .select(row_id.cast("long"), label, vector)
        .toDF("id", "label", "vector")
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.col("label").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    label = F.xxhash64("label", F.array_size("vector")).alias("label")
    return rows.select(
        "id",
        label,
        "vector",
        F.when(is_valid, digest("label", "vector")).alias("digest"),
    )


def _build_postings(
    points: DataFrame, codes: ProductCodes, n_points: int, max_flips: int
) -> DataFrame:
    """Return ``id``, ``filter``, its ``size`` and the point's ``home`` wherever a point has a candidate match."""
    points = spread(points.select("id", "label", "vector"))
    # Materialise because a task retried on another machine may round differently at a cap boundary.
    decoded = materialise(map_batches(points, partial(_decode, codes), _DECODED_SCHEMA))
    route = plan_route(points.sparkSession, n_points * _FILTERS_PER_POINT)
    postings = map_with_totals(
        decoded,
        _count_filters,
        _keep_shared_filters,
        f"{_POSTINGS_SCHEMA}, sketch array<long>",
        route,
    )
    group_key = F.when(F.col("size") <= _MAX_SCREENED_SIZE, F.col("filter")).otherwise(
        F.xxhash64("filter", "id")
    )
    pruned = map_groups(
        postings.withColumn("group", group_key),
        "group",
        partial(_prune_by_sketch_distance, max_flips),
        _POSTINGS_SCHEMA,
    )
    return pruned.withColumn(
        "home",
        F.max(F.struct("size", "filter")).over(Window.partitionBy("id"))["filter"],
    )


def _prune_redundant_filters(postings: DataFrame) -> DataFrame:
    """Keep only the postings of filters that may produce a new candidate pair.

    A filter's main group is the largest group of its points that share another filter as their ``home``. ``in_main``
    flags its members and ``n_main`` is its size.
    """
    home_groups = postings.groupBy("filter", "size", "home").agg(
        F.count("*").alias("n_points"),
        F.bit_xor(F.xxhash64("id")).alias("content"),
        F.min("id").alias("id"),
    )
    main_group = F.max(
        F.when(F.col("home") != F.col("filter"), F.struct("n_points", "home"))
    )
    filter_stats = home_groups.groupBy("filter", "size").agg(
        F.coalesce(main_group["n_points"], F.lit(0)).alias("n_main"),
        main_group["home"].alias("main"),
        F.struct(F.bit_xor("content"), F.min("id")).alias("points"),
    )
    by_point_set = filter_stats.filter(F.col("n_main") < F.col("size")).groupBy(
        "size", "points"
    )
    # Break ties by highest filter key, as when selecting ``home``. Any other rule could drop a main group's home filter.
    distinct_filters = by_point_set.agg(
        F.max(F.struct("filter", "n_main", "main")).alias("first")
    ).select("first.*")
    return join_skewed(postings, distinct_filters, "filter").withColumn(
        "in_main", F.col("home").eqNullSafe(F.col("main"))
    )


def _normalize_rows(values: np.ndarray, n_rows: int) -> np.ndarray:
    rows = values.astype(np.float64).reshape(n_rows, -1)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _decode(codes: ProductCodes, points: pa.RecordBatch) -> pa.RecordBatch:
    values, bounds = from_lists(points["vector"])
    dimensions = np.diff(bounds)
    point_indices = []
    filters = []
    sketches = np.empty((len(points), SKETCH_WORDS), np.int64)
    for dimension in np.unique(dimensions):
        rows = np.flatnonzero(dimensions == dimension)
        unit_vectors = _normalize_rows(
            values[concat_ranges(bounds[rows], dimensions[rows])], len(rows)
        )
        sketches[rows] = sign_sketches(unit_vectors, codes.seed)
        local_indices, filter_ids = codes.decode(unit_vectors)
        point_indices.append(rows[local_indices])
        filters.append(filter_ids)
    point_indices = np.concatenate(point_indices)
    keys = mix64(
        (np.concatenate(filters) + points["label"].to_numpy()[point_indices]).view(
            np.uint64
        )
    ).view(np.int64)
    counts = np.bincount(point_indices, minlength=len(points))
    return pa.record_batch(
        {
            "id": points["id"],
            "filters": to_lists(
                keys[np.argsort(point_indices)], lengths_to_bounds(counts)
            ),
            "sketch": to_lists(
                sketches.ravel(), SKETCH_WORDS * np.arange(len(points) + 1)
            ),
        }
    )


def _count_filters(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    filters, _ = from_lists(block["filters"])
    return filters.view(np.uint64), np.ones(len(filters), np.int32)


def _keep_shared_filters(
    block: pa.RecordBatch, totals: TotalsLookupFn
) -> pa.RecordBatch:
    (filters, bounds), sizes = from_lists(block["filters"]), totals(
        *_count_filters(block)
    )
    rows, filters, sizes = (
        column[sizes > 1] for column in (list_parent_indices(bounds), filters, sizes)
    )
    ids = block["id"].take(rows)
    sketches = block["sketch"].take(rows)
    return pa.record_batch(
        {"id": ids, "filter": filters, "size": sizes, "sketch": sketches}
    )


def _prune_by_sketch_distance(
    max_flips: int, postings: pa.RecordBatch, groups: np.ndarray
) -> pa.RecordBatch:
    """In each small filter, drop points with no other sketch within Hamming distance ``max_flips``; update the size."""
    sketches = from_lists(postings["sketch"])[0].reshape(-1, SKETCH_WORDS)
    sizes = to_numpy(postings["size"])
    is_large = sizes > _MAX_SCREENED_SIZE
    has_neighbour = has_near_neighbour(sketches, groups, max_flips)
    sizes = np.where(
        is_large, sizes, list_sums(has_neighbour, groups)[list_parent_indices(groups)]
    )
    return (
        postings.select(["id", "filter"])
        .append_column("size", pa.array(sizes))
        .filter(is_large | has_neighbour)
    )


def _build_tiles(points: DataFrame, postings: DataFrame, tile_rows: int) -> DataFrame:
    """Split each filter into blocks and build one tile per block pair, unless both blocks are in its main group."""
    filters_by_size = F.sort_array(
        F.collect_list(F.struct("size", "filter", "n_main", "in_main")), asc=False
    )
    point_filters = points.join(
        postings.groupBy("id").agg(filters_by_size.alias("filters")), "id"
    )
    point_filters = point_filters.select(
        "*", F.posexplode("filters").alias("rank", "posting")
    ).select("*", "posting.*")
    n_non_main_blocks = F.ceil((F.col("size") - F.col("n_main")) / tile_rows)
    n_main_blocks = F.ceil(F.col("n_main") / tile_rows)
    in_main = F.col("in_main")
    id_hash = F.xxhash64("id")
    other_block = F.col("other")
    own_block = F.when(
        in_main, n_non_main_blocks + F.pmod(id_hash, n_main_blocks)
    ).otherwise(F.pmod(id_hash, n_non_main_blocks))
    n_paired_blocks = F.when(in_main, n_non_main_blocks).otherwise(
        n_non_main_blocks + n_main_blocks
    )
    return point_filters.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1))
    ).select(
        F.xxhash64(
            "filter",
            F.least(own_block, other_block),
            F.greatest(own_block, other_block),
        ).alias("tile"),
        F.when(own_block < other_block, _FIRST)
        .when(own_block > other_block, _SECOND)
        .otherwise(_BOTH)
        .alias("side"),
        "id",
        "copies",
        "vector",
        F.slice("filters.filter", 1, F.col("rank")).alias("earlier"),
    )


def _verify_candidates(
    min_cosine: float, rows: pa.RecordBatch, tiles: np.ndarray
) -> pa.RecordBatch:
    """Compute exact cosines per tile, and return each linked point's partial link count and local component root."""
    ids, copies, sides = (to_numpy(rows[name]) for name in ("id", "copies", "side"))
    (values, bounds), earlier_filters = from_lists(rows["vector"]), from_lists(
        rows["earlier"]
    )
    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    for start, end in zip(tiles.tolist(), tiles[1:].tolist()):
        unit_vectors = _normalize_rows(values[bounds[start] : bounds[end]], end - start)
        first = np.flatnonzero(sides[start:end] & _FIRST)
        second = np.flatnonzero(sides[start:end] & _SECOND)
        adjacency = unit_vectors[first] @ unit_vectors[second].T >= min_cosine
        if sides[start] == _BOTH:
            adjacency &= first[:, None] < second
        if not adjacency.any():
            continue
        first, second = start + first, start + second
        adjacency &= ~_shares_earlier_filter(*earlier_filters, first, second)
        link_counts[first] += adjacency @ copies[second]
        link_counts[second] += copies[first] @ adjacency
        src, dst = np.nonzero(adjacency)
        nodes, roots[nodes] = local_connected_components(first[src], second[dst])
    linked_rows = np.flatnonzero(link_counts)
    point_ids, root_ids = local_connected_components(
        ids[linked_rows], ids[roots[linked_rows]]
    )
    totals = np.zeros(len(point_ids), np.int64)
    np.add.at(
        totals, np.searchsorted(point_ids, ids[linked_rows]), link_counts[linked_rows]
    )
    return pa.record_batch({"id": point_ids, "root": root_ids, "links": totals})


def _shares_earlier_filter(
    filters: np.ndarray, bounds: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Return a boolean matrix marking the row pairs from ``first`` and ``second`` whose filter lists overlap."""
    lengths = [bounds[rows + 1] - bounds[rows] for rows in (first, second)]
    filters_by_side = [
        filters[concat_ranges(bounds[rows], counts)]
        for rows, counts in zip((first, second), lengths)
    ]
    common = np.intersect1d(*filters_by_side)
    membership = []
    for counts, side_filters in zip(lengths, filters_by_side):
        membership.append(np.zeros((len(counts), len(common)), np.float32))
        is_common = np.isin(side_filters, common)
        membership[-1][
            list_parent_indices(lengths_to_bounds(counts))[is_common],
            np.searchsorted(common, side_filters[is_common]),
        ] = 1
    return membership[0] @ membership[1].T > 0
