"""Near-duplicate text detection using an inverted-index join on MinHash signatures.

1. Deduplicate documents with identical shingle sets.
2. Index each document by its tokens, the (coordinate, value) pairs of its signature, sorted by ascending corpus
   frequency. Two documents with enough collisions must share one of their rarest tokens (*prefix filtering*).
3. Pair each document only with the most central document in its prefix posting lists. This merges near-duplicate
   clusters of any size with linear work.
4. Check the remaining cross-component pairs in each posting list, in tiles of bounded size. An exact count of the
   shingles each document shares with other components first prunes documents that only share a template or a
   common source.

Steps 3 and 4 count collisions with a skip merge, then verify candidate pairs against their full shingle sets.
"""

from fractions import Fraction
from functools import partial
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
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
from tiercast.llm.components import connected_components, relabel
from tiercast.llm.frames import join_skewed
from tiercast.llm.minhash import (
    InvertedIndex,
    collision_threshold,
    shingle_sets,
    compute_signatures,
)
from tiercast.llm.totals import TotalsLookupFn, map_with_totals, plan_route
from tiercast.llm.words import mix64
from tiercast.operators.joins import broadcast_if_small
from tiercast.runtime import materialise, spread

# A document counts as one tile row per this many shingles, which bounds the amount of text in a tile.
_SHINGLES_PER_ROW = 2000
_PROBES_AT_ONCE = 1024
_SKETCHES = "doc long, text_hash long, size long, digest binary, signature array<long>"
_ENTRIES = "doc long, text_hash long, size long, centrality long, tokens array<long>"
_SHAREABLE = "doc long, component long, shareable long"
_CANDIDATES = "tile long, doc long, component long, partners array<long>"

_Count = TypeVar("_Count", int, np.ndarray, Column)


class _SimilarityParams(NamedTuple):
    """Parameters for generating candidate pairs and verifying them as near duplicates."""

    shingle_words: int
    n_coordinates: int
    min_collisions: int
    similarity: Fraction

    def holds(self, intersection_size: _Count, summed_sizes: _Count) -> _Count:
        """Return whether two sets sharing ``intersection_size`` shingles meet the Jaccard similarity threshold."""
        return (
            intersection_size * self.similarity.denominator
            >= (summed_sizes - intersection_size) * self.similarity.numerator
        )


def find_near_duplicate_documents(
    docs: DataFrame,
    similarity: float = 0.75,
    shingle_words: int = 5,
    id_col: str = "doc_id",
    text_col: str = "text",
    n_coordinates: int = 64,
    miss_rate: float = 1e-5,
    tile_rows: int = 256,
) -> DataFrame:
    """Cluster documents whose shingle sets meet the Jaccard ``similarity`` threshold and mark one per cluster as kept.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words`` is a single shingle.
    Every edge is verified on the full sets of 64-bit shingle hashes. The false negative rate is at most ``miss_rate``
    at the threshold and far lower for more similar pairs. Posting lists and candidate counts are not capped.

    Returns one row per integer ``id_col`` value with ``n_shingles``, ``component_id`` (the smallest id in its connected
    component), ``kept`` and ``n_rows``. Only the id and text columns are read. Null or wordless texts never match.
    The ``n_rows`` rows sharing an id count as one document, using the text with the smallest hash. Rows with a null id
    are excluded. Texts are never truncated, and empty input produces empty output.
    """
    min_collisions = (
        collision_threshold(similarity, n_coordinates, miss_rate)
        if 0 < similarity <= 1
        else 0
    )
    if not min_collisions:
        raise ValueError(
            "similarity must lie in (0, 1] and be high enough for so few coordinates."
        )
    params = _SimilarityParams(
        shingle_words,
        n_coordinates,
        min_collisions,
        Fraction(similarity).limit_denominator(10**6),
    )
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")
    )
    texts = texts.filter(F.col("doc").isNotNull()).withColumn(
        "text_hash", F.xxhash64("text")
    )

    sketches = materialise(
        _deduplicate_by_key(
            "doc",
            map_batches(spread(texts), partial(_compute_sketches, params), _SKETCHES),
        )
    )
    unique_sketches = _deduplicate_by_key(
        "digest", sketches.filter(F.col("size") > 0).drop("n_rows")
    ).drop("digest", "n_rows")
    route = plan_route(docs.sparkSession, sketches.count() * n_coordinates)
    entries = materialise(
        map_with_totals(
            unique_sketches,
            _count_tokens,
            partial(_sort_tokens_by_frequency, params),
            _ENTRIES,
            route,
        )
    )
    indexed_texts = texts.join(
        broadcast_if_small(entries.select("doc", "text_hash")),
        ["doc", "text_hash"],
        "left_semi",
    )
    indexed_texts = materialise(
        indexed_texts.select("doc", "text").dropDuplicates(["doc"])
    )

    tile_assignments = _assign_leader_tiles(_build_postings(entries, min_collisions))
    initial_components = connected_components(
        _links(
            tile_assignments,
            entries.withColumn("shareable", F.col("size")),
            indexed_texts,
            params,
        )
    )
    remaining_entries = _filter_by_shared_shingles(
        entries, indexed_texts, initial_components, params
    )
    tile_assignments = _assign_cross_component_tiles(
        _build_postings(remaining_entries, min_collisions), params, tile_rows
    )
    merged_components = connected_components(
        _links(tile_assignments, remaining_entries, indexed_texts, params)
    )

    digest_components = (
        sketches.filter(F.col("size") > 0)
        .groupBy("digest")
        .agg(F.min("doc").alias("component"))
    )
    digest_components = relabel(
        relabel(digest_components, "component", initial_components),
        "component",
        merged_components,
    )
    component = F.coalesce("component", "doc")
    return join_skewed(sketches, digest_components, "digest", "left").select(
        F.col("doc").alias(id_col),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        (component == F.col("doc")).alias("kept"),
        "n_rows",
    )


def deduplicate_documents(
    docs: DataFrame, report: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one row per document marked as kept by ``find_near_duplicate_documents``, plus all rows with a null id."""
    duplicate_ids = materialise(
        report.filter(~F.col("kept") | (F.col("n_rows") > 1)).select(id_col, "kept")
    )
    unique_docs = docs.join(
        broadcast_if_small(duplicate_ids.select(id_col)), id_col, "left_anti"
    ).select(*docs.columns)
    repeated_ids = duplicate_ids.filter("kept").select(id_col)
    if repeated_ids.isEmpty():
        return unique_docs
    rows_by_id = docs.join(
        broadcast_if_small(repeated_ids), id_col, "left_semi"
    ).groupBy(F.col(id_col).alias("id"))
    deduplicated_rows = rows_by_id.agg(
        F.min_by(F.struct(*docs.columns), F.xxhash64(text_col)).alias("row")
    )
    return unique_docs.unionByName(deduplicated_rows.select("row.*"))


def _compute_sketches(
    likeness: _SimilarityParams, texts: pa.RecordBatch
) -> pa.RecordBatch:
    shingles, bounds = shingle_sets(texts["text"], likeness.shingle_words)
    tokens = compute_signatures(shingles, bounds, likeness.n_coordinates).view(np.int64)
    return pa.record_batch(
        {
            "doc": texts["doc"],
            "text_hash": texts["text_hash"],
            "size": np.diff(bounds),
            "digest": pa.array(
                map(xxhash.xxh3_128_digest, np.split(shingles, bounds[1:-1])),
                pa.binary(),
            ),
            "signature": to_lists(
                tokens.ravel(), likeness.n_coordinates * np.arange(len(bounds))
            ),
        }
    )


def _deduplicate_by_key(key: str, sketches: DataFrame) -> DataFrame:
    """Keep the smallest row per ``key`` and record the group size in ``n_rows``."""
    min_row = F.min(F.struct(*(name for name in sketches.columns if name != key)))
    return (
        sketches.groupBy(key)
        .agg(min_row.alias("row"), F.count("*").alias("n_rows"))
        .select(key, "row.*", "n_rows")
    )


def _count_tokens(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    tokens, _ = from_lists(block["signature"])
    return tokens.view(np.uint64), np.ones(len(tokens), np.int32)


def _sort_tokens_by_frequency(
    likeness: _SimilarityParams, block: pa.RecordBatch, totals: TotalsLookupFn
) -> pa.RecordBatch:
    """Sort each document's shared tokens by document frequency, dropping documents with too few shared tokens."""
    tokens = from_lists(block["signature"])[0].reshape(len(block), -1)
    doc_freqs = totals(*_count_tokens(block)).reshape(tokens.shape)
    rows = np.flatnonzero((doc_freqs > 1).sum(axis=1) >= likeness.min_collisions)
    order = np.lexsort((tokens[rows], doc_freqs[rows]))
    tokens = tokens[rows[:, None], order]
    doc_freqs = doc_freqs[rows[:, None], order]
    entries = block.select(["doc", "text_hash", "size"]).take(rows)
    entries = entries.append_column("centrality", pa.array(doc_freqs.sum(axis=1)))
    return entries.append_column(
        "tokens",
        to_lists(tokens[doc_freqs > 1], lengths_to_bounds((doc_freqs > 1).sum(axis=1))),
    )


def _build_postings(entries: DataFrame, min_collisions: int) -> DataFrame:
    """Emit one posting per prefix token. Unshared tokens are omitted but, as the rarest, count towards the prefix."""
    prefix = F.slice("tokens", 1, F.size("tokens") - min_collisions + 1)
    return entries.select("*", F.posexplode(prefix).alias("rank", "token")).drop(
        "tokens"
    )


def _filter_by_shared_shingles(
    entries: DataFrame, texts: DataFrame, groups: DataFrame, likeness: _SimilarityParams
) -> DataFrame:
    """Add ``component`` and the count of shingles shared with other components; drop documents that share too few."""

    def build_shingle_keys(
        block: pa.RecordBatch,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        shingles, bounds = shingle_sets(block["text"], likeness.shingle_words)
        component_keys = mix64(
            shingles
            + to_numpy(block["component"]).view(np.uint64)[list_parent_indices(bounds)]
        )
        return (
            np.concatenate([shingles, component_keys]),
            np.ones(2 * len(shingles), np.int32),
            bounds,
        )

    def count_shared_shingles(
        block: pa.RecordBatch, totals: TotalsLookupFn
    ) -> pa.RecordBatch:
        keys, ones, bounds = build_shingle_keys(block)
        global_counts, component_counts = totals(keys, ones).reshape(2, -1)
        shared_counts = pa.array(list_sums(global_counts > component_counts, bounds))
        return block.drop_columns(["text"]).append_column("shareable", shared_counts)

    rows = relabel(
        texts.select("doc", F.col("doc").alias("component"), "text"),
        "component",
        groups,
    )
    route = plan_route(
        texts.sparkSession, 2 * (entries.agg(F.sum("size")).first()[0] or 0)
    )
    counts = map_with_totals(
        rows,
        lambda block: build_shingle_keys(block)[:2],
        count_shared_shingles,
        _SHAREABLE,
        route,
    )
    shareable = F.col("shareable")
    return materialise(
        entries.join(counts, "doc").filter(
            likeness.holds(shareable, F.col("size") + shareable)
        )
    )


def _tile_assignment(
    tile: Column, doc: str, component: str, probe_rank: Column | None, in_main: Column
) -> Column:
    """Build a tile assignment. ``probe_rank`` is the tile token's rank in a probe's prefix, or None for non-probes."""
    return F.struct(
        tile.alias("tile"),
        F.col(doc).alias("doc"),
        F.col(component).alias("component"),
        (F.lit(-1) if probe_rank is None else probe_rank).alias("met_at"),
        in_main.alias("in_main"),
    )


def _assign_leader_tiles(postings: DataFrame) -> DataFrame:
    """Pair each document with the most central document in its prefix posting lists, using one tile per pair."""
    leaders = postings.groupBy("token").agg(
        F.max(F.struct("centrality", "doc")).alias("leader")
    )
    doc_leaders = join_skewed(postings.select("doc", "token"), leaders, "token")
    pairs = (
        doc_leaders.groupBy("doc")
        .agg(F.max("leader").doc.alias("leader"))
        .filter(F.col("doc") != F.col("leader"))
    )
    probe = _tile_assignment(F.col("doc"), "doc", "doc", F.lit(0), F.lit(False))
    return pairs.select(
        F.inline(
            F.array(
                probe,
                _tile_assignment(F.col("doc"), "leader", "leader", None, F.lit(True)),
            )
        )
    )


def _assign_cross_component_tiles(
    postings: DataFrame, likeness: _SimilarityParams, tile_rows: int
) -> DataFrame:
    """Assign tiles that compare documents outside a posting list's largest component with the whole list, in blocks.

    Documents that share too few shingles to match even the smallest document in a list are pruned from it first.
    """
    postings = join_skewed(
        postings,
        postings.groupBy("token").agg(F.min("size").alias("smallest")),
        "token",
    )
    postings = postings.filter(
        likeness.holds(F.col("shareable"), F.col("size") + F.col("smallest"))
    )
    postings = materialise(postings.select("token", "rank", "doc", "size", "component"))
    load = F.sum(F.ceil(F.col("size") / _SHINGLES_PER_ROW))
    component_loads = postings.groupBy("token", "component").agg(load.alias("load"))
    token_loads = component_loads.groupBy("token").agg(
        F.sum("load").alias("load"), F.max(F.struct("load", "component")).alias("main")
    )
    cross_component_tokens = token_loads.filter(
        F.col("load") > F.col("main.load")
    ).select(
        "token",
        F.col("main.component").alias("main"),
        F.ceil((F.col("load") - F.col("main.load")) / tile_rows).alias(
            "n_probe_blocks"
        ),
        F.ceil(F.col("load") / tile_rows).alias("n_blocks"),
    )
    in_main = F.col("component") == F.col("main")
    probe_block, block = (
        F.pmod(F.xxhash64("doc"), F.col(count_col))
        for count_col in ("n_probe_blocks", "n_blocks")
    )
    as_probe = F.transform(
        F.sequence(F.lit(0), F.col("n_blocks") - 1),
        lambda other_block: _tile_assignment(
            F.xxhash64("token", probe_block, other_block),
            "doc",
            "component",
            F.col("rank"),
            in_main,
        ),
    )
    as_candidate = F.transform(
        F.sequence(F.lit(0), F.col("n_probe_blocks") - 1),
        lambda other_block: _tile_assignment(
            F.xxhash64("token", other_block, block), "doc", "component", None, in_main
        ),
    )
    tile_assignments = F.when(in_main, as_candidate).otherwise(
        F.concat(as_probe, as_candidate)
    )
    return join_skewed(postings, cross_component_tokens, "token").select(
        F.inline(tile_assignments)
    )


def _links(
    seats: DataFrame, entries: DataFrame, texts: DataFrame, likeness: _SimilarityParams
) -> DataFrame:
    """Return verified edges between the components assigned to each tile. Texts are fetched only for candidates."""
    tiled_entries = seats.join(
        entries.select("doc", "size", "shareable", "tokens"), "doc"
    )
    candidates = map_groups(
        tiled_entries, "tile", partial(_count_collisions, likeness), _CANDIDATES
    )
    return map_groups(
        candidates.join(texts, "doc"),
        "tile",
        partial(_verify_candidates, likeness),
        "node long, parent long",
    )


def _count_collisions(
    likeness: _SimilarityParams, rows: pa.RecordBatch, tiles: np.ndarray
) -> pa.RecordBatch:
    """Return the rows of pairs that meet the collision threshold, listing each probe's matches in ``partners``."""
    docs, components, sizes, shareable, probe_ranks, in_main = (
        to_numpy(rows[name])
        for name in ("doc", "component", "size", "shareable", "met_at", "in_main")
    )
    index = InvertedIndex(*from_lists(rows["tokens"]))
    tile_indices = list_parent_indices(tiles)
    all_probes = np.flatnonzero(probe_ranks >= 0)
    candidate_rows = np.flatnonzero(probe_ranks < 0)
    candidate_bounds = np.searchsorted(candidate_rows, tiles)
    matches = []
    for probes in np.array_split(all_probes, len(all_probes) // _PROBES_AT_ONCE + 1):
        starts = candidate_bounds[tile_indices[probes]]
        ends = candidate_bounds[tile_indices[probes] + 1]
        pairs = np.stack(
            [
                np.repeat(probes, ends - starts),
                candidate_rows[concat_ranges(starts, ends - starts)],
            ]
        )
        should_compare = in_main[pairs[1]] | (
            components[pairs[0]] < components[pairs[1]]
        )
        pairs = pairs[
            :,
            should_compare
            & likeness.holds(shareable[pairs].min(axis=0), sizes[pairs].sum(axis=0)),
        ]
        matches.append(
            pairs[
                :,
                index.colliding(*pairs, probe_ranks[pairs[0]], likeness.min_collisions),
            ]
        )
    pairs = np.concatenate(matches, axis=1)
    partners = to_lists(
        docs[pairs[1]], lengths_to_bounds(np.bincount(pairs[0], minlength=len(rows)))
    )
    candidates = rows.select(["tile", "doc", "component"]).append_column(
        "partners", partners
    )
    return candidates.take(np.unique(pairs))


def _verify_candidates(
    likeness: _SimilarityParams, rows: pa.RecordBatch, _tiles: np.ndarray
) -> pa.RecordBatch:
    """Verify candidate pairs on their full shingle sets, using union-find to skip pairs that are already connected."""
    docs, first_rows = np.unique(to_numpy(rows["doc"]), return_index=True)
    shingles, bounds = shingle_sets(
        rows["text"].take(first_rows), likeness.shingle_words
    )
    shingles_by_doc = dict(zip(docs.tolist(), np.split(shingles, bounds[1:-1])))
    components = dict(
        zip(docs.tolist(), rows["component"].take(first_rows).to_pylist())
    )
    parents = {}

    def find_root(doc: int) -> int:
        while components[doc] in parents:
            components[doc] = parents[components[doc]]
        return components[doc]

    partners, partner_bounds = from_lists(rows["partners"])
    for doc, doc_partners in zip(
        rows["doc"].to_pylist(), np.split(partners, partner_bounds[1:-1])
    ):
        for partner in doc_partners.tolist():
            if find_root(doc) != find_root(partner):
                left = shingles_by_doc[doc]
                right = shingles_by_doc[partner]
                intersection_size = np.count_nonzero(
                    left.take(left.searchsorted(right), mode="clip") == right
                )
                if likeness.holds(intersection_size, len(left) + len(right)):
                    min_root, max_root = sorted((find_root(doc), find_root(partner)))
                    parents[max_root] = min_root
    node_ids, parent_ids = (
        pa.array(column, pa.int64()) for column in (parents.keys(), parents.values())
    )
    return pa.record_batch({"node": node_ids, "parent": parent_ids})
