"""Helpers for passing size-limited Arrow batches to Python tasks and for working with ragged arrays."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 * 1024 * 1024


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to 2 MB, unless a limit is already configured, and return ``df``.

    Processing a batch of text takes about 20 times its size in memory, so this setting bounds the memory usage of a
    Python task. A single row that exceeds the limit is still passed whole.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(BATCH_BYTES_CONF_KEY, str(BATCH_BYTES))
    return df


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``func`` to each size-limited Arrow batch of ``df``, producing one output batch per input batch."""
    return limit_arrow_batch_size(df).mapInArrow(
        lambda batches: map(func, batches), schema
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``func(batch, bounds)`` on batches of complete groups; group i is rows ``bounds[i]`` to ``bounds[i + 1]``.

    Unlike ``applyInArrow``, this amortises the Python overhead over thousands of tiny groups. ``key`` must be a
    non-null integer column, and the caller must keep the groups small.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, key):
            yield func(batch, run_bounds(batch[key].to_numpy()))

    return (
        limit_arrow_batch_size(df)
        .repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    buffered = []
    for batch in batches:
        combined = pa.concat_batches([*buffered, batch])
        last_group_start = run_bounds(combined[key].to_numpy())[-2]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        buffered = [combined.slice(last_group_start)]
    yield from buffered


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets into the flattened array."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for every start and length."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def list_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element of a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def list_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each list of a ragged array; an empty list sums to 0."""
    sums = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    non_empty = bounds[:-1] < bounds[1:]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=sums.dtype)
    return sums


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Wrap a ragged array as an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of an Arrow list array, treating null lists as empty."""
    return to_numpy(lists.flatten()), lengths_to_bounds(
        to_numpy(lists.value_lengths().fill_null(0))
    )


def to_numpy(column: pa.Array) -> np.ndarray:
    """Convert an Arrow column to a NumPy array, zero-copy where the memory layout allows."""
    return column.to_numpy(zero_copy_only=False)
