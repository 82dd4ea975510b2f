"""Distributed listing and reading of files in a folder that is mounted on every node.

Spark's built-in readers collect every file's status on the driver each time they list a folder. Here the listing is
a DataFrame with each file's ``uri``, ``modificationTime`` and ``length``, and it stays on the executors.
"""

import os
import re
from collections.abc import Iterator
from contextlib import suppress
from fnmatch import fnmatchcase
from functools import partial, reduce
from itertools import batched
from pathlib import Path
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tiercast.runtime import hadoop_path, materialise, register_modules_by_value

register_modules_by_value(__name__)

_ENTRY_SCHEMA = "uri string, is_folder boolean, millis bigint, length bigint"
# Names that Spark's readers ignore: hidden files and in-progress copies.
_IGNORED_NAME_PATTERN = re.compile(r"\..*|_[^=]*|.*\._COPYING_", re.DOTALL)
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 * 1024**2
_BYTES_PER_TASK = 32 * 1024**2


def resolve_mounted_folder(spark: SparkSession, path: str) -> str | None:
    """Return the absolute path of a mounted folder, or None for a glob or a path on another file system."""
    file_system, location = hadoop_path(spark, path)
    if file_system.getUri().getScheme() != "file" or not file_system.isDirectory(
        location
    ):
        return None
    return file_system.makeQualified(location).toUri().getPath()


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively list files whose names match ``pattern``, distributing each level's subfolders across tasks."""
    folders_df = spark.range(1, numPartitions=1).selectExpr(
        f"'{_to_uri(folder)}' AS uri"
    )
    level_dfs = []
    while True:
        level_dfs.append(
            materialise(
                folders_df.mapInArrow(partial(_list_folders, pattern), _ENTRY_SCHEMA)
            )
        )
        if (subfolders_df := level_dfs[-1].filter("is_folder").select("uri")).isEmpty():
            files_df = reduce(DataFrame.unionByName, level_dfs).filter("NOT is_folder")
            return files_df.selectExpr(
                "uri", "timestamp_millis(millis) AS modificationTime", "length"
            )
        folders_df = subfolders_df.repartition(spark.sparkContext.defaultParallelism)


def read_files(files_df: DataFrame) -> DataFrame:
    """Read the listed files in roughly equal-sized partitions, replacing ``length`` with ``content``."""
    (total_bytes,) = files_df.selectExpr("coalesce(sum(length), 0)").first()
    n_partitions = max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        total_bytes // _BYTES_PER_TASK,
    )
    partitioned_df = files_df.select("uri", "modificationTime").repartition(
        n_partitions, "uri"
    )
    return partitioned_df.mapInArrow(
        _read_contents, "uri string, modificationTime timestamp, content binary"
    )


def _list_folders(
    pattern: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (
        entry
        for batch in batches
        for uri in batch["uri"].to_pylist()
        for entry in _iter_entries(uri, pattern)
    )
    return (
        pa.RecordBatch.from_pylist(list(chunk))
        for chunk in batched(entries, _ENTRIES_PER_BATCH)
    )


def _iter_entries(uri: str, pattern: str) -> Iterator[dict]:
    """Yield a folder's subfolders and matching files, skipping any that are deleted during the listing."""
    with suppress(FileNotFoundError), os.scandir(_path(uri)) as entries:
        for entry in entries:
            if not _IGNORED_NAME_PATTERN.fullmatch(entry.name) and (
                entry.is_dir() or fnmatchcase(entry.name, pattern)
            ):
                with suppress(FileNotFoundError):
                    millis, length = (
                        entry.stat().st_mtime_ns // 10**6,
                        entry.stat().st_size,
                    )
                    yield {
                        "uri": _to_uri(entry.path),
                        "is_folder": entry.is_dir(),
                        "millis": millis,
                        "length": length,
                    }


def _read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, uri in enumerate(batch["uri"].to_pylist(), 1):
            contents.append(Path(_path(uri)).read_bytes())
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                yield batch[end - len(contents) : end].append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def _to_uri(path: str) -> str:
    return f"file:{quote(path, errors='surrogateescape')}"


def _path(uri: str) -> str:
    return unquote(uri.removeprefix("file:"), errors="surrogateescape")
