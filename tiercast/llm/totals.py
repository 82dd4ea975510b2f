"""Look up corpus-wide key counts for rows that each have hundreds of keys.

Exploding the keys, counting them and joining the counts back would shuffle about 50 bytes per occurrence and cause
skew on hot keys. Instead, rows are grouped into blocks. Each block sends its distinct keys once, in sorted packets
of about six bytes per key, to the nodes that own their ranges. Each node responds with the count of each key across
all other blocks. Nothing is broadcast, and no task holds more than one block or one range.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tiercast.llm.batches import (
    lengths_to_bounds,
    limit_arrow_batch_size,
    list_sums,
    run_bounds,
)
from tiercast.llm.packets import (
    FAN_OUT,
    Route,
    choose_num_ranges,
    pack_integers,
    unpack_integers,
)

BLOCK_BYTES = 7 * 1024 * 1024
KEYS_PER_RANGE = 2_000_000

# Maps a block to its keys (uniformly distributed unsigned 64-bit hashes) and the count each one contributes.
KeyCountFn = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
# Maps a block's keys and local counts to the corpus-wide count of each key.
TotalsLookupFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

_PACKETS_SCHEMA = "node int, sender long, packet binary"
_PACKETS_ARROW_SCHEMA = pa.schema(
    {"node": pa.int32(), "sender": pa.int64(), "packet": pa.binary()}
)
# A prime, so that block IDs are distributed evenly across any number of nodes.
_BLOCKS_PER_TASK = 2**31 - 1


def plan_route(spark: SparkSession, n_keys: float, fan_out: int = FAN_OUT) -> Route:
    """Plan the shuffle route for about ``n_keys`` keys, summed over all blocks."""
    return Route.first(choose_num_ranges(spark, n_keys / KEYS_PER_RANGE), fan_out)


def map_with_totals(
    df: DataFrame,
    count_fn: KeyCountFn,
    map_fn: Callable[[pa.RecordBatch, TotalsLookupFn], pa.RecordBatch],
    schema: str,
    route: Route,
) -> DataFrame:
    """Apply ``map_fn(block, totals)`` to each block of ``df``; ``totals(*count_fn(block))`` gives the global counts."""
    blocks = (
        _sort_within_partitions(df)
        .mapInArrow(_serialize_blocks, "block long, content binary")
        .repartition(route.n_ranges, "block")
    )
    requests = blocks.mapInArrow(
        lambda serialized: _build_requests(
            _deserialize_blocks(serialized), count_fn, route
        ),
        _PACKETS_SCHEMA,
    )

    def map_block(serialized: pa.Table, answers: pa.Table) -> pa.Table:
        ((_, block),) = _deserialize_blocks(serialized.to_batches())
        return pa.Table.from_batches([map_fn(block, partial(_compute_totals, answers))])

    return (
        blocks.groupBy("block")
        .cogroup(_build_responses(requests, route))
        .applyInArrow(map_block, schema)
    )


def count_keys(df: DataFrame, count_fn: KeyCountFn, route: Route) -> tuple[int, int]:
    """Return the number of distinct keys with a count above 0, and the sum of all counts."""

    def summarise(packets: pa.Table) -> pa.Table:
        _, counts = _merge_packets(packets)
        return pa.table({"n_keys": [np.count_nonzero(counts)], "total": [counts.sum()]})

    requests = _sort_within_partitions(df).mapInArrow(
        lambda batches: _build_requests(_iter_blocks(batches), count_fn, route),
        _PACKETS_SCHEMA,
    )
    while not route.is_last():
        requests, route = (
            _forward_requests(route.deliver(requests), route.next()),
            route.next(),
        )
    summaries = (
        route.deliver(requests)
        .groupBy("node")
        .applyInArrow(summarise, "n_keys long, total long")
    )
    n_keys, total = summaries.agg(F.sum("n_keys"), F.sum("total")).first()
    return n_keys or 0, total or 0


def _sort_within_partitions(df: DataFrame) -> DataFrame:
    """Sort each partition deterministically so that a retried task produces the same blocks."""
    return limit_arrow_batch_size(df).sortWithinPartitions(*df.columns)


def _iter_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    block_id, buffered = TaskContext.get().partitionId() * _BLOCKS_PER_TASK, []
    for batch in batches:
        buffered.append(batch)
        if sum(part.nbytes for part in buffered) >= BLOCK_BYTES:
            yield block_id, pa.concat_batches(buffered)
            block_id, buffered = block_id + 1, []
    if buffered:
        yield block_id, pa.concat_batches(buffered)


def _serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3), use_threads=False)
    for block_id, block in _iter_blocks(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema, options=options) as writer:
            writer.write_batch(block)
        yield pa.record_batch(
            {"block": [block_id], "content": [sink.getvalue().to_pybytes()]}
        )


def _deserialize_blocks(
    serialized: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in serialized:
        for block_id, content in zip(batch["block"], batch["content"]):
            yield block_id.as_py(), pa.ipc.open_stream(
                content.as_buffer(), options=options
            ).read_next_batch()


def _build_requests(
    blocks: Iterable[tuple[int, pa.RecordBatch]], count_fn: KeyCountFn, route: Route
) -> Iterator[pa.RecordBatch]:
    for block_id, block in blocks:
        keys, counts, _ = _sum_by_key(*count_fn(block))
        yield from _pack_requests(block_id, keys, counts, route).to_batches()


def _sum_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct keys, their summed counts, and each input key's index into the distinct keys."""
    order = np.argsort(keys)
    keys = keys[order]
    bounds = run_bounds(keys)
    inverse_indices = np.empty(len(keys), np.int32)
    inverse_indices[order] = np.repeat(
        np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds)
    )
    return keys[bounds[:-1]], list_sums(counts[order], bounds), inverse_indices


def _pack_requests(
    sender: int, keys: np.ndarray, counts: np.ndarray, route: Route
) -> pa.Table:
    """Range-partition sorted distinct keys into packets of delta-encoded keys and their counts."""
    partition_ids = ((keys >> 32) * route.n_ranges >> 32) // route.stride
    bounds = run_bounds(partition_ids)
    packets = [
        {
            "node": route.receiver(int(partition_ids[start]), sender),
            "sender": sender,
            "packet": pack_integers(
                np.diff(keys[start:end], prepend=np.uint64(0)), counts[start:end]
            ),
        }
        for start, end in zip(bounds, bounds[1:])
    ]
    return pa.Table.from_pylist(packets, _PACKETS_ARROW_SCHEMA)


def _unpack_packets(packets: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated keys and counts of all packets, and the bounds of each packet."""
    payloads = [unpack_integers(packet.as_buffer(), 2) for packet in packets["packet"]]
    keys = np.concatenate([np.cumsum(deltas.view(np.uint64)) for deltas, _ in payloads])
    return (
        keys,
        np.concatenate([counts for _, counts in payloads]),
        lengths_to_bounds([len(deltas) for deltas, _ in payloads]),
    )


def _merge_packets(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys, counts, _ = _unpack_packets(packets)
    return _sum_by_key(keys, counts)[:2]


def _forward_requests(delivered: DataFrame, route: Route) -> DataFrame:
    """Merge each node's request packets and forward them to the next hop."""

    def merge_and_forward(packets: pa.Table) -> pa.Table:
        return _pack_requests(
            packets["node"][0].as_py(), *_merge_packets(packets), route
        )

    return delivered.groupBy("node").applyInArrow(merge_and_forward, _PACKETS_SCHEMA)


def _build_responses(requests: DataFrame, route: Route) -> GroupedData:
    """Build a response for every request packet and group the responses by the request's sender."""
    delivered = route.deliver(requests)
    if route.is_last():
        responses = delivered.groupBy("node").applyInArrow(
            lambda packets: _answer(packets, None), _PACKETS_SCHEMA
        )
    else:
        next_hop_responses = _build_responses(
            _forward_requests(delivered, route.next()), route.next()
        )
        requests_by_relay = delivered.withColumn(
            "relay", F.col("node").cast("long")
        ).groupBy("relay")
        responses = requests_by_relay.cogroup(next_hop_responses).applyInArrow(
            _answer, _PACKETS_SCHEMA
        )
    return responses.groupBy("sender")


def _answer(packets: pa.Table, onward: pa.Table | None) -> pa.Table:
    """Respond to each packet with its keys' counts from all other senders, which are mostly 0 and compress well."""
    keys, counts, bounds = _unpack_packets(packets)
    other_counts = _compute_totals(onward, keys, counts) - counts
    responses = [
        pack_integers(other_counts[start:end]) for start, end in zip(bounds, bounds[1:])
    ]
    return pa.table(
        [packets["node"], packets["sender"], responses], schema=_PACKETS_ARROW_SCHEMA
    )


def _compute_totals(
    answers: pa.Table | None, keys: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return each input key's total: the sum of its local counts plus any remote count in ``answers``."""
    _, totals, inverse_indices = _sum_by_key(keys, counts)
    if answers is not None and len(keys):
        responses = answers.sort_by("node")["packet"]
        totals += np.concatenate(
            [unpack_integers(response.as_buffer(), 1)[0] for response in responses]
        )
    return totals[inverse_indices]
