"""Shuffle sorted arrays as compressed packets, since one Spark row per element would multiply the shuffle size."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession

# At this many packets per sender, framing overhead is about 25%; an extra hop would shuffle all the data again.
FAN_OUT = 8192

_RANGE_COUNT_THRESHOLD = 1024


class Route(NamedTuple):
    """One hop of a shuffle into ``n_ranges`` key ranges, where senders split keys at every ``stride``-th boundary.

    With a million senders and a million ranges, a direct shuffle would put one key in each packet, so each sender
    emits at most ``fan_out`` packets. A packet spanning several ranges goes to one of their nodes, which merges its
    input and splits it more finely on the next hop. There is one node per range, and their load is roughly balanced.
    """

    n_ranges: int
    stride: int
    fan_out: int

    @classmethod
    def first(cls, n_ranges: int, fan_out: int = FAN_OUT) -> "Route":
        """Return the first hop of the shortest route that reaches all ranges."""
        n_hops = max(1, math.ceil(math.log(n_ranges, fan_out)))
        fan_out = math.ceil(n_ranges ** (1 / n_hops))
        return cls(n_ranges, fan_out ** (n_hops - 1), fan_out)

    def is_last(self) -> bool:
        """Return whether this is the final hop, where each packet covers a single range."""
        return self.stride == 1

    def next(self) -> "Route":
        """Return the next hop."""
        return self._replace(stride=self.stride // self.fan_out)

    def receiver(self, split_index: int, sender: int) -> int:
        """Return the target node for a sender's keys between boundaries ``split_index`` and ``split_index + 1``."""
        first_node = split_index * self.stride
        return first_node + sender % min(self.stride, self.n_ranges - first_node)

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Repartition packets so that each ``node`` value gets its own partition."""
        return packets.repartitionById(self.n_ranges, "node")


def choose_num_ranges(spark: SparkSession, estimated_tasks: float) -> int:
    """Return the number of key ranges for a workload of ``estimated_tasks`` tasks, with at least one per core.

    For large workloads, each range takes up to two tasks' worth of data, because fewer, larger packets compress better.
    """
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(min(estimated_tasks, _RANGE_COUNT_THRESHOLD)),
        math.ceil(estimated_tasks / 2),
    )


def pack_integers(*columns: Sequence[int]) -> bytes:
    """Compress equal-length columns of 64-bit integers, one byte plane at a time."""
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        size=8 * sum(map(len, columns))
    )
    chunks = []
    for column in columns:
        for plane in np.asarray(column).astype("<i8").view(np.uint8).reshape(-1, 8).T:
            chunks += stream.compress(plane.tobytes()), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join(chunks) + stream.flush()


def unpack_integers(packet: bytes, n_columns: int) -> np.ndarray:
    """Decompress a ``pack_integers`` packet into an int64 array with one row per original column."""
    planes = np.frombuffer(zstandard.decompress(packet), np.uint8).reshape(
        n_columns, 8, -1
    )
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<i8")[:, :, 0]
