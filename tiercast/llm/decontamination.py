"""Detect benchmark contamination in a corpus with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of word shingles. A document span that contains enough of them must contain
at least one of the window's rarest shingles, its *prefix* (Chaudhuri, Ganti and Kaushik, 2006).

1. A first pass counts the benchmark's shingles across the corpus to rank them by frequency.
2. A second pass joins the documents' shingles with the prefixes only.
3. The matched shingle's offset determines the candidate span, which must lie within the document.
4. Each candidate span is verified by comparing its words with the window's.

Bloom filters drop non-matching shingles before the joins. False positives do not affect the result, so the benchmark
may be of any size.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.llm.batches import (
    lengths_to_bounds,
    map_batches,
    list_parent_indices,
    concat_ranges,
    to_lists,
)
from tiercast.llm.bloom import broadcast_filter, may_contain
from tiercast.llm.frames import digest, unique_column_name
from tiercast.llm.words import ASCII_NON_WORD, Words, shingle_hashes, split_words
from tiercast.operators.joins import broadcast_if_small
from tiercast.runtime import materialise, spread

SHINGLE_WORDS = 3

_WINDOWS_SCHEMA = "item string, words array<binary>, width int, shingles array<long>"
_PROBES_TYPE = "array<struct<shingle: long, position: long, around_from: long, around: array<binary>>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    min_containment: float = 1.0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Report which words in each row of ``docs`` are covered by a matching benchmark window.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. ``benchmark`` has
    ``item_id`` and ``text`` columns. A window is ``window_words`` consecutive words of an item, or the whole item if
    it is shorter. It matches a document span of the same length if at least the fraction ``min_containment`` of its
    shingles appear at the same offsets; 1 requires an exact match.

    Returns the integer ``id_col``, ``n_words``, ``n_hit``, ``hit_words`` (zero-based positions), ``item_ids`` (as
    sorted strings), ``contaminated`` and ``text_hash`` (``xxhash64``); other columns are not read. A null text has no
    words, and an item without words has no windows. Ids may be null or duplicated, as rows are checked independently.
    Items that share an id count as one, and an item with a null id produces hits but is not listed. Texts are never
    truncated. Empty ``docs`` give an empty result, and an empty benchmark marks nothing as contaminated.
    """
    if window_words < 1 or not 0 < min_containment <= 1:
        raise ValueError(
            "window_words must be at least 1 and min_containment lie in (0, 1]."
        )
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    windows = map_batches(
        items, partial(_extract_windows, window_words), _WINDOWS_SCHEMA
    ).withColumn("window", digest("words"))
    windows = materialise(windows)
    widths = [row.width for row in windows.select("width").distinct().collect()]
    texts = spread(
        docs.select(
            F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")
        )
    )

    prefixes = materialise(
        _select_prefix_shingles(
            windows, _count_corpus_shingles(texts, windows, widths), min_containment
        )
    )
    probe_fn = partial(
        _probe, broadcast_filter(prefixes.select("shingle")), widths, window_words
    )
    schema = f"id long, text_hash long, n_words long, probes {_PROBES_TYPE}"
    scanned = map_batches(
        texts.withColumn("text_hash", F.xxhash64("text")), probe_fn, schema
    )
    scanned = materialise(scanned.withColumn("row", F.monotonically_increasing_id()))

    hits = _aggregate_hits(
        _find_occurrences(scanned, prefixes),
        windows.select("window", "item").distinct(),
    )
    hit_words = F.coalesce("hit_words", F.array())
    return scanned.join(hits, "row", "left").select(
        F.col("id").alias(id_col),
        "n_words",
        F.size(hit_words).cast("long").alias("n_hit"),
        hit_words.alias("hit_words"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.col("hit_words").isNotNull().alias("contaminated"),
        "text_hash",
    )


def drop_contaminated(
    docs: DataFrame, report: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove the rows that ``find_contamination`` reported as contaminated, and leave all others unchanged."""
    id_key = unique_column_name(docs, "dirty_id")
    hash_key = unique_column_name(docs, "dirty_hash")
    contaminated = materialise(
        report.filter("contaminated")
        .select(id_col, "text_hash")
        .distinct()
        .toDF(id_key, hash_key)
    )
    join_condition = F.col(id_col).eqNullSafe(F.col(id_key)) & (
        F.xxhash64(text_col) == F.col(hash_key)
    )
    return docs.join(broadcast_if_small(contaminated), join_condition, "left_anti")


def _extract_windows(window_words: int, items: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per window of each item, with its words and shingle hashes in order."""
    words = split_words(items["text"], ASCII_NON_WORD)
    n_words = np.diff(words.bounds)
    n_windows = np.where(n_words > 0, np.maximum(n_words - window_words + 1, 1), 0)
    item_indices = list_parent_indices(lengths_to_bounds(n_windows))
    starts = concat_ranges(words.bounds[:-1], n_windows)
    lengths = np.minimum(n_words, window_words)[item_indices]
    widths = np.minimum(lengths, SHINGLE_WORDS)
    hashes = np.pad(words.hashes(), (0, SHINGLE_WORDS))
    shingles_by_width = np.stack(
        [
            shingle_hashes(hashes, width + 1)[: len(words.starts)]
            for width in range(SHINGLE_WORDS)
        ]
    )
    n_shingles = lengths - widths + 1
    shingles = shingles_by_width[
        np.repeat(widths - 1, n_shingles), concat_ranges(starts, n_shingles)
    ].view(np.int64)
    return pa.record_batch(
        {
            "item": items["item"].take(item_indices),
            "words": to_lists(
                words.take(concat_ranges(starts, lengths)), lengths_to_bounds(lengths)
            ),
            "width": widths.astype(np.int32),
            "shingles": to_lists(shingles, lengths_to_bounds(n_shingles)),
        }
    )


def _filter_shingles(
    words: Words, wanted: np.ndarray, widths: list[int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start position and hash of shingles passing the Bloom filter ``wanted``, by position."""
    hashes = words.hashes()
    matches = [np.empty((3, 0), np.int64)]
    for width in widths:
        shingles = shingle_hashes(hashes, width).view(np.int64)
        positions = may_contain(wanted, shingles)
        text_indices = np.searchsorted(words.bounds, positions, "right") - 1
        matches.append(
            np.stack([text_indices, positions, shingles[positions]])[
                :, positions + width <= words.bounds[text_indices + 1]
            ]
        )
    matches = np.concatenate(matches, axis=1)
    return tuple(matches[:, np.argsort(matches[1])])


def _count_corpus_shingles(
    texts: DataFrame, windows: DataFrame, widths: list[int]
) -> DataFrame:
    """Count the occurrences of each benchmark shingle in the corpus."""
    bloom_filter = broadcast_filter(
        materialise(windows.select(F.explode("shingles")).distinct())
    )

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        *_, shingles = _filter_shingles(
            split_words(batch["text"], ASCII_NON_WORD), bloom_filter.value, widths
        )
        return pa.record_batch(
            list(np.unique(shingles, return_counts=True)), names=["shingle", "count"]
        )

    counts = map_batches(texts.select("text"), count_batch, "shingle long, count long")
    return counts.groupBy("shingle").agg(F.sum("count").alias("count"))


def _select_prefix_shingles(
    windows: DataFrame, counts: DataFrame, min_containment: float
) -> DataFrame:
    """Return the k + 1 rarest shingles of each distinct window, one per row, where k mismatches are allowed."""
    distinct_windows = windows.drop("item").dropDuplicates(["window"])
    shingles = distinct_windows.select(
        "window", F.posexplode("shingles").alias("offset", "shingle")
    )
    by_frequency = F.sort_array(
        F.collect_list(F.struct(F.coalesce("count", F.lit(0)), "shingle", "offset"))
    )
    sorted_shingles = (
        shingles.join(counts, "shingle", "left")
        .groupBy("window")
        .agg(by_frequency.alias("ordered"))
    )
    min_matches = F.ceil(F.round(F.size("ordered") * min_containment, 9)).cast("int")
    prefix = F.explode(
        F.slice("ordered", 1, F.size("ordered") - min_matches + 1)
    ).alias("prefix")
    prefixes = distinct_windows.join(sorted_shingles, "window").select(
        "window", "words", "width", min_matches.alias("needed"), prefix
    )
    return prefixes.select(
        "window", "words", "width", "needed", "prefix.shingle", "prefix.offset"
    )


def _probe(
    wanted: Broadcast, widths: list[int], window_words: int, texts: pa.RecordBatch
) -> pa.RecordBatch:
    """Return each text's candidate prefix shingles, with the surrounding words that a window could cover."""
    words = split_words(texts["text"], ASCII_NON_WORD)
    text_indices, positions, shingles = _filter_shingles(words, wanted.value, widths)
    text_starts = words.bounds[text_indices]
    starts = np.maximum(positions - window_words + 1, text_starts)
    lengths = (
        np.minimum(positions + window_words, words.bounds[text_indices + 1]) - starts
    )
    fields = {
        "shingle": shingles,
        "position": positions - text_starts,
        "around_from": starts - text_starts,
        "around": to_lists(
            words.take(concat_ranges(starts, lengths)), lengths_to_bounds(lengths)
        ),
    }
    probes = to_lists(
        pa.record_batch(fields).to_struct_array(),
        np.searchsorted(positions, words.bounds),
    )
    columns = {
        "id": texts["id"],
        "text_hash": texts["text_hash"],
        "n_words": np.diff(words.bounds),
        "probes": probes,
    }
    return pa.record_batch(columns)


def _find_occurrences(scanned: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return ``row``, ``window``, and the ``first`` and ``last`` word positions of every window match."""
    span_start = F.col("position") - F.col("offset")
    length = F.size("words")
    within_bounds = (
        (length <= F.col("n_words"))
        & (span_start >= 0)
        & (span_start + length <= F.col("n_words"))
    )
    span = F.slice(
        "around", (span_start - F.col("around_from") + 1).cast("int"), length
    )

    def shingle_matches_at(start: Column) -> Column:
        return F.slice(span, start, F.col("width")) == F.slice(
            "words", start, F.col("width")
        )

    n_shingles = length - F.col("width") + 1
    meets_threshold = F.size(
        F.filter(F.sequence(F.lit(1), n_shingles), shingle_matches_at)
    ) >= F.col("needed")
    is_contained = F.when(
        F.col("needed") == n_shingles, span == F.col("words")
    ).otherwise(meets_threshold)
    candidates = scanned.select("row", "n_words", F.inline("probes")).join(
        prefixes, "shingle"
    )
    verified = candidates.filter(F.when(within_bounds, is_contained))
    return verified.select(
        "row",
        "window",
        span_start.alias("first"),
        (span_start + length - 1).alias("last"),
    )


def _aggregate_hits(occurrences: DataFrame, items: DataFrame) -> DataFrame:
    """Return ``hit_words`` and ``item_ids`` for each ``row`` with at least one match."""

    def collect_union(arrays: Column) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))

    by_window = occurrences.groupBy("row", "window").agg(
        collect_union(F.sequence("first", "last")).alias("covered")
    )
    by_row = by_window.join(materialise(items), "window").groupBy("row")
    item_ids = F.sort_array(F.collect_set("item"))
    return by_row.agg(
        collect_union(F.col("covered")).alias("hit_words"), item_ids.alias("item_ids")
    )
