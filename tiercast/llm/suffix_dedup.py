"""Exact substring deduplication of a corpus using a distributed merge sort of its suffixes.

1. Sample the suffixes to find the boundaries of balanced key ranges.
2. Each task sorts its anchored suffixes (``suffix_anchors``) and range-partitions them into front-coded runs.
3. Each range merges its runs with a loser tree (``suffix_runs``). This produces its partition of the sparse suffix
   array along with the longest common prefix (LCP) lengths, which identify the repeated spans.
4. Join the spans back to their texts and remove them.

Matching compares raw bytes, never hashes. Sampling affects only the partitioning, not the result.
"""

import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiercast.llm.batches import limit_arrow_batch_size, map_batches
from tiercast.llm.frames import total_bytes, unique_column_name
from tiercast.llm.packets import (
    FAN_OUT,
    Route,
    choose_num_ranges,
    pack_integers,
    unpack_integers,
)
from tiercast.llm.suffix_anchors import (
    Suffix,
    anchored_suffixes,
    core_sizes,
    split_skewed_suffixes,
)
from tiercast.llm.suffix_runs import (
    RunEntry,
    Span,
    merge_runs,
    decode_run,
    find_repeats,
    sorted_run,
    encode_run,
)
from tiercast.llm.words import concat_utf8
from tiercast.runtime import materialise, spread

RANGE_BYTES = 8 * 1024 * 1024
# Caps the size of the sample and the broadcast boundaries. Past this limit, ranges grow in size instead of number.
MAX_RANGES = 1 << 21

_SAMPLES_PER_RANGE = 32
_SUFFIXES_PER_SORT = 150_000
_OFFSET_BITS = 32
# A packet with null text holds spans that are already known to be duplicates.
_PACKETS_SCHEMA = "node int, numbers binary, text binary"
_PACKETS_ARROW_SCHEMA = pa.schema(
    {"node": pa.int32(), "numbers": pa.binary(), "text": pa.binary()}
)
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_REMOVAL_TYPE = f"struct<spans: {_SPANS_TYPE}, kept_bytes: binary, kept_text: string>"
_REMOVAL_ARROW_TYPE = pa.struct(
    {
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "kept_bytes": pa.binary(),
        "kept_text": pa.string(),
    }
)


def remove_repeated_spans(
    docs: DataFrame,
    length: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    range_bytes: int = RANGE_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every substring of ``length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single text. Matches never cross text
    boundaries. Returns every row of ``docs`` with three added columns, replacing any with the same names:

    - ``spans``: the maximal removed spans in order, as byte offsets ``(start, end)`` with an exclusive end;
    - ``kept_bytes``: the remaining bytes;
    - ``kept_text``: the remaining text, without any partial characters left at span boundaries.

    A null text has no spans, empty ``kept_bytes`` and a null ``kept_text``. A text shorter than ``length`` is
    unchanged. A duplicate row counts as another occurrence of its text. The integer ``id_col`` is used only to
    distribute the work, so it may contain nulls or duplicates. Each task merges the suffixes of one to two times
    ``range_bytes`` of text and sends to at most ``fan_out`` other tasks; neither setting affects the result. Texts
    may be of any length, and empty input produces empty output.
    """
    text = F.col(text_col)
    removal_col = unique_column_name(docs, "cut")
    output_columns = {
        "spans": F.coalesce(F.col(removal_col).spans, F.array().cast(_SPANS_TYPE)),
        "kept_bytes": F.coalesce(
            F.col(removal_col).kept_bytes, text.cast("binary"), F.lit(b"")
        ),
        "kept_text": F.coalesce(F.col(removal_col).kept_text, text),
    }
    return (
        _add_removal_column(
            docs, removal_col, F.col(id_col), text, length, range_bytes, fan_out
        )
        .withColumns(output_columns)
        .drop(removal_col)
    )


def deduplicate_substrings(
    docs: DataFrame,
    length: int = 200,
    id_col: str = "doc_id",
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Replace each text with its ``kept_text`` (see ``remove_repeated_spans``) and drop rows emptied by the removal.

    If given, ``length_col`` is updated to the new character count for modified texts. All other values are unchanged.
    """
    removal_col = unique_column_name(docs, "cut")
    kept_text = F.col(removal_col).kept_text
    updates = {text_col: F.coalesce(kept_text, text_col)}
    if length_col:
        updates[length_col] = F.coalesce(F.length(kept_text), length_col)
    with_removals = _add_removal_column(
        docs, removal_col, F.col(id_col), F.col(text_col), length, RANGE_BYTES, FAN_OUT
    )
    return (
        with_removals.filter(~kept_text.eqNullSafe(""))
        .withColumns(updates)
        .drop(removal_col)
    )


def _add_removal_column(
    docs: DataFrame,
    output_col: str,
    doc_id: Column,
    text: Column,
    length: int,
    range_bytes: int,
    fan_out: int,
) -> DataFrame:
    """Add ``output_col`` with the result of ``_remove_spans_batch``, or null for texts without repeated spans."""
    if length < 1:
        raise ValueError("length must be at least 1.")
    owner = F.coalesce(doc_id.cast("long"), F.xxhash64(F.lit(1), text))
    # Offsets start from a base derived from the text's hash, to distinguish texts that share an ID.
    base = F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(text), _OFFSET_BITS + 1), _OFFSET_BITS
    )
    texts = docs.filter(F.octet_length(text) >= length)
    texts = texts.select(
        owner.alias("owner"), base.alias("base"), text.cast("binary").alias("text")
    )
    spans = _find_repeated_spans(
        limit_arrow_batch_size(texts), length, range_bytes, fan_out
    ).select(F.struct("*").alias(output_col))
    repeats = F.col(output_col)
    joined = docs.join(spans, (owner == repeats.owner) & (base == repeats.base), "left")
    # Mark the UDF nondeterministic so that filtering on its result does not make Spark evaluate it twice.
    remove_spans_udf = F.arrow_udf(
        _remove_spans_batch, _REMOVAL_TYPE
    ).asNondeterministic()
    return joined.withColumn(
        output_col,
        remove_spans_udf(
            F.when(repeats.isNotNull(), text.cast("binary")), repeats.spans
        ),
    )


def _find_repeated_spans(
    texts: DataFrame, length: int, range_bytes: int, fan_out: int
) -> DataFrame:
    """Return ``owner``, ``base`` and the possibly overlapping ``spans`` for each text that contains repeats."""
    borders, skewed_cores = _plan_ranges(texts, length, range_bytes)
    route = Route.first(len(borders) + 1, fan_out)
    sc = texts.sparkSession.sparkContext
    borders = sc.broadcast(borders)
    skewed_cores = sc.broadcast(skewed_cores)
    # Use a deterministic order so that a task retried after executor loss sends the same packets.
    texts = spread(texts).sortWithinPartitions("owner", "base")
    packets = texts.mapInArrow(
        partial(_sort_locally, length, skewed_cores, borders, route), _PACKETS_SCHEMA
    )
    while not route.is_last():
        packets = _merge_and_repartition(packets, borders, route)
        route = route.next()
    packets_by_node = route.deliver(packets).groupBy("node")
    spans = packets_by_node.applyInArrow(
        lambda received: _merge_and_match(received, length),
        "owner long, start long, end long",
    )
    base = F.shiftleft(F.shiftright("start", _OFFSET_BITS), _OFFSET_BITS)
    offsets = F.array(F.col("start") - base, F.col("end") - base)
    return spans.groupBy("owner", base.alias("base")).agg(
        F.collect_set(offsets).alias("spans")
    )


def _plan_ranges(
    texts: DataFrame, length: int, range_bytes: int
) -> tuple[list[bytes], frozenset[bytes]]:
    """Return the range boundary keys and the skewed cores, which have too many distinct suffixes for one range."""
    n_bytes = total_bytes(texts, "text")
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_ranges = min(
        choose_num_ranges(texts.sparkSession, n_bytes / range_bytes), MAX_RANGES
    )
    stride = max(n_bytes // (n_ranges * _SAMPLES_PER_RANGE), length)
    excerpts = materialise(
        texts.select(F.inline(_sample_excerpts(stride, length))).repartition(
            parallelism
        )
    )
    skewed_cores = frozenset()
    while True:
        sample = map_batches(
            excerpts,
            partial(_sample_cores, length, skewed_cores),
            "core binary, suffix long",
        )
        sample = materialise(sample).distinct()
        splittable_core_counts = (
            sample.filter(F.octet_length("core") <= length).groupBy("core").count()
        )
        skewed_rows = splittable_core_counts.filter(
            F.col("count") > _SAMPLES_PER_RANGE
        ).collect()
        if not skewed_rows:
            break
        skewed_cores |= {bytes(row.core) for row in skewed_rows}
    numbered = sample.orderBy("core").withColumn(
        "number", F.monotonically_increasing_id() + F.spark_partition_id()
    )
    borders = numbered.filter(
        F.col("number") % _SAMPLES_PER_RANGE == _SAMPLES_PER_RANGE - 1
    )
    return (
        sorted(set(borders.select("core").toArrow()["core"].to_pylist())),
        skewed_cores,
    )


def _sample_excerpts(stride: int, length: int) -> Column:
    """Extract an excerpt around every ``stride``-th byte of the corpus; ``lead`` is that byte's offset within it."""

    def extract_excerpt(position: Column) -> Column:
        sample_offset = F.least(position, F.lit(length))
        excerpt = F.substring(
            F.col("text"), (position - sample_offset + 1).cast("int"), 3 * length
        )
        return F.struct(sample_offset.alias("lead"), excerpt.alias("text"))

    first = F.pmod(F.xxhash64("owner", "base"), F.lit(stride))
    last = F.octet_length("text").cast("long") - 1
    return F.when(
        first <= last,
        F.transform(
            F.sequence(first, last, F.lit(stride).cast("long")), extract_excerpt
        ),
    )


def _sample_cores(
    length: int, crowded: frozenset[bytes], excerpts: pa.RecordBatch
) -> pa.RecordBatch:
    """Return the core and hash of each suffix anchored just after a sampled byte (about one per excerpt)."""
    sample_offsets = excerpts["lead"].to_numpy()
    sizes = core_sizes(length)
    suffixes = anchored_suffixes(
        *concat_utf8(excerpts["text"]), sample_offsets, -sample_offsets, length
    )
    sample = split_skewed_suffixes(
        [suffix for suffix in suffixes if 0 <= suffix[3] <= length // 2],
        crowded,
        length,
    )
    cores = pa.array([key[: sizes[key[0]]] for key, *_ in sample], pa.binary())
    hashes = pa.array([zlib.crc32(left + key) for key, left, *_ in sample], pa.int64())
    return pa.record_batch({"core": cores, "suffix": hashes})


def _sort_locally(
    length: int,
    crowded: Broadcast,
    borders: Broadcast,
    route: Route,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    suffixes = chain.from_iterable(
        anchored_suffixes(
            *concat_utf8(batch["text"]),
            batch["owner"].to_numpy(),
            batch["base"].to_numpy(),
            length,
        )
        for batch in batches
    )
    for block in batched(suffixes, _SUFFIXES_PER_SORT):
        distinct_indices, spans = _deduplicate_suffixes(block)
        run = sorted_run(
            split_skewed_suffixes(
                [block[index] for index in distinct_indices], crowded.value, length
            )
        )
        yield from _partition_run(
            run, spans, borders.value, route, sender=hash(block[0][2:])
        ).to_batches()


def _deduplicate_suffixes(suffixes: list[Suffix]) -> tuple[list[int], np.ndarray]:
    """Return the first index of each distinct suffix, and the spans of all suffixes that have duplicates.

    Duplicates need no further comparison, so a passage shared by every text is forwarded once, not once per text.
    """
    first_indices, duplicate_indices = {}, set()
    for index, suffix in enumerate(suffixes):
        first_index = first_indices.setdefault(suffix[:2], index)
        if first_index != index:
            duplicate_indices.update((first_index, index))
    duplicates = (suffixes[index] for index in duplicate_indices)
    spans = (
        (owner, position - len(left), position + len(key) - 1)
        for key, left, owner, position in duplicates
    )
    return list(first_indices.values()), _spans_to_array(spans)


def _partition_run(
    run: list[RunEntry],
    spans: np.ndarray,
    borders: list[bytes],
    route: Route,
    sender: int,
) -> pa.Table:
    """Split a run into packets at this hop's range boundaries, and address the spans to one of the receivers."""
    borders = borders[route.stride - 1 :: route.stride]
    packets = []
    start = 0
    keys = [suffix[0] for _, suffix in run]
    while start < len(run):
        partition_id = bisect_right(borders, keys[start])
        end = (
            bisect_left(keys, borders[partition_id], start)
            if partition_id < len(borders)
            else len(run)
        )
        numbers, text = encode_run(run[start:end])
        packets.append(
            {
                "node": route.receiver(partition_id, sender),
                "numbers": numbers,
                "text": text,
            }
        )
        start = end
    if len(spans):
        packets.append(
            {
                "node": sender % route.n_ranges,
                "numbers": pack_integers(*_merge_spans(spans).T),
            }
        )
    return pa.Table.from_pylist(packets, _PACKETS_ARROW_SCHEMA)


def _unpack_and_merge_runs(
    received: pa.Table,
) -> tuple[Iterator[RunEntry], list[np.ndarray]]:
    """Decode the received packets and return the merged run and the known duplicate spans."""
    packets = list(zip(received["numbers"].to_pylist(), received["text"].to_pylist()))
    runs = [decode_run(numbers, text) for numbers, text in packets if text is not None]
    return merge_runs(runs), [
        unpack_integers(numbers, 3).T for numbers, text in packets if text is None
    ]


def _merge_and_repartition(
    packets: DataFrame, borders: Broadcast, route: Route
) -> DataFrame:
    def merge_and_forward(received: pa.Table) -> pa.Table:
        merged, known_spans = _unpack_and_merge_runs(received)
        run = list(merged)
        # Dropping a duplicate of an earlier key does not change the LCP lengths of the remaining entries.
        distinct_indices, spans = _deduplicate_suffixes([suffix for _, suffix in run])
        run, spans = [run[index] for index in distinct_indices], np.concatenate(
            [spans, *known_spans]
        )
        return _partition_run(
            run, spans, borders.value, route.next(), sender=received["node"][0].as_py()
        )

    return (
        route.deliver(packets)
        .groupBy("node")
        .applyInArrow(merge_and_forward, _PACKETS_SCHEMA)
    )


def _merge_and_match(received: pa.Table, length: int) -> pa.Table:
    merged, known_spans = _unpack_and_merge_runs(received)
    spans = _merge_spans(
        np.concatenate([_spans_to_array(find_repeats(merged, length)), *known_spans])
    )
    return pa.table(list(spans.T), names=["owner", "start", "end"])


def _spans_to_array(spans: Iterable[Span]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(spans), np.int64).reshape(-1, 3)


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent spans that have the same owner."""
    owners, starts, ends = spans.T
    start_order = np.lexsort((starts, owners))
    owners, starts, ends = (
        owners[start_order],
        starts[start_order],
        ends[np.lexsort((ends, owners))],
    )
    is_gap = np.ones(len(spans) + 1, bool)
    is_gap[1:-1] = (owners[1:] != owners[:-1]) | (starts[1:] > ends[:-1])
    return np.column_stack([owners[is_gap[:-1]], starts[is_gap[:-1]], ends[is_gap[1:]]])


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [
            None if text is None else _remove_spans(text, text_spans)
            for text, text_spans in rows
        ],
        _REMOVAL_ARROW_TYPE,
    )


def _remove_spans(
    text: bytes, spans: list[list[int]]
) -> tuple[list[tuple[int, int]], bytes, str]:
    offsets = []
    for start, end in sorted(spans):
        if offsets and start <= offsets[-1]:
            offsets[-1] = max(offsets[-1], end)
        else:
            offsets += start, end
    segments = [text[start:end] for start, end in batched([0, *offsets, len(text)], 2)]
    return (
        list(batched(offsets, 2)),
        b"".join(segments),
        "".join(segment.decode(errors="ignore") for segment in segments),
    )
