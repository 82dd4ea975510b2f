"""Upserts and appends on plain Parquet, for jobs that must recover from a failure at any point."""

import uuid
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tiercast.operators.joins import broadcast_if_small, constant
from tiercast.runtime import materialise
from tiercast.sources.notes import exists, read_metadata, write_metadata

_BUCKET = "key_bucket"
_METADATA_SCHEMA = "_version bigint, _removed boolean"


class _Commit(NamedTuple):
    """A table snapshot. Each bucket lists its segments, oldest first, as (folder, input row count) pairs."""

    version: int | None
    note: str | None
    buckets: list[list[tuple[str, int]]]


class KeyedTable:
    """A Parquet table with upsert semantics: new rows replace all existing rows with the same key.

    Rows are hash-bucketed by the first key column, and a batch reads and writes only the buckets that
    contain its keys. It adds a segment to each, compacting the latest segments into it as long as they are
    at most twice its size. Segment count and write amplification therefore grow only logarithmically with
    the table's history. The number of buckets is fixed by the first write and defaults to
    ``spark.sql.shuffle.partitions``. Files are sorted by ``sort_by``, which defaults to the keys.

    A version is committed once its numbered file exists in ``_commits``, so interrupted writes are
    invisible and no version is applied twice. Files are never deleted; a retention policy may expire data
    that ``live_folders`` does not list. Concurrent writers are not supported, and keys must not be null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        buckets: int | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self._schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        self._sort_by = list(sort_by or keys)
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._number = 0
        self._commit = _Commit(None, None, [[] for _ in range(buckets)])

    def version(self) -> int | None:
        """Return the latest committed version, or None if the table has no commits."""
        return self._latest().version

    def note(self) -> str | None:
        """Return the note stored with the latest commit."""
        return self._latest().note

    def live_folders(self) -> list[str]:
        """List the data folders referenced by the latest commit."""
        return [
            f"{self.path}/{folder}"
            for segments in self._latest().buckets
            for folder, _ in segments
        ]

    def read(self) -> DataFrame:
        """Return the current rows. Each bucket's oldest (and largest) segment is only anti-joined with newer keys."""
        buckets = self._latest().buckets
        df = self._scan(segment for segments in buckets for segment in segments[:1])
        if delta_segments := [
            segment for segments in buckets for segment in segments[1:]
        ]:
            delta_df = self._scan(delta_segments)
            unchanged_df = df.join(
                broadcast_if_small(delta_df.select(self.keys)), self.keys, "left_anti"
            )
            df = unchanged_df.unionByName(self._newest(delta_df, self.keys))
        return self._present(df)

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df`` on its key columns, which must include the first key.

        Only the matching buckets are read. The key range is pushed down to the scan, so old files are also
        skipped when keys increase over time, as order numbers do. ``keys_df`` should be materialised.
        """
        buckets = self._latest().buckets
        join_keys = [key for key in self.keys if key in keys_df.columns]
        if not any(buckets):
            return self.read()
        range_exprs = (F.array(F.min(key), F.max(key)) for key in join_keys)
        bucket_ids, *key_ranges = keys_df.agg(
            F.collect_set(self._bucket()), *range_exprs
        ).first()
        df = self._scan(segment for bucket in bucket_ids for segment in buckets[bucket])
        for key, bounds in zip(join_keys, key_ranges, strict=True):
            df = df.filter(
                df[key].between(
                    *(constant(bound, self._schema[key]) for bound in bounds)
                )
            )
        matched_df = df.join(
            broadcast_if_small(keys_df.select(join_keys)), join_keys, "left_semi"
        )
        return self._present(self._newest(matched_df, self.keys))

    def keys_where(self, condition: Column) -> DataFrame:
        """Return the keys of rows matching ``condition``. This is a plain scan, so superseded rows may also match."""
        df = self._scan(
            segment for segments in self._latest().buckets for segment in segments
        )
        return df.filter(condition).select(self.keys)

    def upsert(
        self,
        updates_df: DataFrame,
        version: int,
        removed: DataFrame | None = None,
        note: str | None = None,
    ) -> None:
        """Commit ``updates_df`` as ``version``, unless the table is already at or past that version.

        Existing rows for the keys in ``removed`` are deleted even if ``updates_df`` has no replacements for them.
        """
        if self._has_reached(version):
            return
        df = updates_df.to(self._schema).withColumn("_removed", F.lit(False))
        if removed is not None:
            df = df.unionByName(
                removed.selectExpr(*self.keys, "true AS _removed"),
                allowMissingColumns=True,
            )
        df = materialise(df.withColumn("_version", F.lit(version).cast("bigint")))
        folder = uuid.uuid4().hex
        buckets = [list(segments) for segments in self._commit.buckets]
        to_compact = []
        for bucket, n_rows in df.groupBy(self._bucket()).count().collect():
            while buckets[bucket] and buckets[bucket][-1][1] <= 2 * n_rows:
                to_compact.append(buckets[bucket].pop())
                n_rows += to_compact[-1][1]
            buckets[bucket].append((f"{folder}/{_BUCKET}={bucket}", n_rows))
        df = (
            df.unionByName(self._scan(to_compact))
            .withColumn(_BUCKET, self._bucket())
            .repartition(_BUCKET)
        )
        merged_df = self._newest(df, [_BUCKET, *self.keys]).sortWithinPartitions(
            _BUCKET, *self._sort_by
        )
        merged_df.write.partitionBy(_BUCKET).parquet(f"{self.path}/{folder}")
        write_metadata(
            self.spark,
            self._commit_path(self._number + 1),
            _Commit(version, note, buckets)._asdict(),
        )

    def accumulate(
        self, updates_df: DataFrame, agg_exprs: Sequence[Column], version: int
    ) -> None:
        """Merge ``updates_df`` (one row per key) with the existing rows using ``agg_exprs``, then upsert the result."""
        if not self._has_reached(version) and any(self._commit.buckets):
            updates_df = materialise(updates_df)
            updates_df = (
                self.lookup(updates_df)
                .unionByName(updates_df)
                .groupBy(*self.keys)
                .agg(*agg_exprs)
            )
        self.upsert(updates_df, version)

    def _has_reached(self, version: int) -> bool:
        current_version = self.version()
        return current_version is not None and version <= current_version

    def _bucket(self) -> Column:
        key_field = self._schema[self.keys[0]]
        return F.pmod(
            F.xxhash64(F.col(key_field.name).cast(key_field.dataType)),
            F.lit(len(self._commit.buckets)),
        )

    def _newest(self, df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*partition_by).orderBy(F.desc("_version"))
        )
        return df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")

    def _present(self, df: DataFrame) -> DataFrame:
        return df.filter("NOT _removed").select(self._schema.names)

    def _scan(self, segments: Iterable[tuple[str, int]]) -> DataFrame:
        schema = StructType([*self._schema, *StructType.fromDDL(_METADATA_SCHEMA)])
        if folders := [f"{self.path}/{folder}" for folder, _ in segments]:
            return self.spark.read.schema(schema).parquet(*folders)
        return self.spark.createDataFrame([], schema).limit(0)

    def _latest(self) -> _Commit:
        """Find the latest commit by exponential search from the cached one, without listing the commit log."""
        number, step = self._number, 1
        while step:
            commit_exists = exists(self.spark, self._commit_path(number + step))
            number, step = (
                (number + step, 2 * step) if commit_exists else (number, step // 2)
            )
        if number != self._number:
            self._number, self._commit = number, _Commit(
                **read_metadata(self.spark, self._commit_path(number))
            )
        return self._commit

    def _commit_path(self, number: int) -> str:
        return f"{self.path}/_commits/{number}.json"


class AppendOnlyTable:
    """A Parquet table to which each batch appends rows that are never rewritten.

    A batch becomes visible once ``commit_table`` reaches its version, so append before committing to that table.
    """

    def __init__(self, commit_table: KeyedTable, path: str, schema: str):
        self._ledger = commit_table
        self._path = path
        self._schema = schema

    def append(self, df: DataFrame, version: int) -> None:
        """Write a batch to its own partition; a retry overwrites any incomplete attempt."""
        df.to(StructType.fromDDL(self._schema)).write.mode("overwrite").parquet(
            f"{self._path}/batch={version}"
        )

    def read(self) -> DataFrame:
        """Return the rows of all committed batches using a plain scan."""
        spark = self._ledger.spark
        version = self._ledger.version()
        if version is None:
            return spark.createDataFrame([], self._schema)
        df = spark.read.schema(f"{self._schema}, batch bigint").parquet(self._path)
        return df.filter(F.col("batch") <= version).drop("batch")
