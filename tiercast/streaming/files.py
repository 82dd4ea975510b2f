"""File stream sources and the micro-batch loop shared by the streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from tiercast.functions.parsing import normalize_file_uri
from tiercast.runtime import materialise
from tiercast.sources.keyed_table import KeyedTable
from tiercast.sources.mounted import list_files, resolve_mounted_folder, read_files
from tiercast.sources.notes import exists, write_metadata

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_FILE_METADATA_SCHEMA = "uri string, modificationTime timestamp, length bigint"


@dataclass(frozen=True)
class MicroBatchConfig:
    """Trigger and batch size settings for a stream; they do not affect results.

    Without an ``interval`` such as "1 minute", the stream processes all available data and then stops.
    Each batch is limited to ``max_files`` files if set, and to ``max_bytes`` otherwise.
    """

    interval: str | None = None
    max_files: int | None = None
    max_bytes: int = 256 * 1024**3


AVAILABLE_NOW = MicroBatchConfig()


def read_stream(
    spark: SparkSession, source: str, schema: str, config: MicroBatchConfig
) -> DataFrame:
    """Stream Parquet files from a folder or glob with an explicit schema."""
    return _create_stream_reader(spark, config).schema(schema).parquet(source)


def read_file_stream(
    spark: SparkSession, source: str, pattern: str, config: MicroBatchConfig
) -> DataFrame:
    """Stream files whose names match ``pattern`` from a folder and its subfolders, one row per file."""
    reader = _create_stream_reader(spark, config).options(
        pathGlobFilter=pattern, recursiveFileLookup=True
    )
    files_df = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA).load(source)
    return files_df.select(
        F.col("_metadata.file_path").alias("uri"), "modificationTime", "content"
    )


def list_batch_files(spark: SparkSession, checkpoint: str, batch_id: int) -> DataFrame:
    """List a batch's files from the checkpoint, with the schema of ``read_file_stream`` and null content."""
    reader = spark.read.schema("path string, timestamp bigint, batchId bigint")
    df = reader.json(
        f"{checkpoint}/sources/0/{{{batch_id},{batch_id}.compact}}"
    ).filter(f"batchId = {batch_id}")
    return df.selectExpr(
        "path AS uri",
        "timestamp_millis(timestamp) AS modificationTime",
        "binary(NULL) AS content",
    )


def _create_stream_reader(
    spark: SparkSession, config: MicroBatchConfig
) -> DataStreamReader:
    limit = (
        {"maxFilesPerTrigger": config.max_files}
        if config.max_files
        else {"maxBytesPerTrigger": config.max_bytes}
    )
    # By default, Spark ignores files last modified over a week before the newest one, which can skip moved files.
    return spark.readStream.options(maxFileAge="36500d", **limit)


def create_stream_writer(
    stream_df: DataFrame, checkpoint: str, config: MicroBatchConfig
) -> DataStreamWriter:
    """Return a stream writer configured with the checkpoint location and trigger."""
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint)
    return (
        writer.trigger(processingTime=config.interval)
        if config.interval
        else writer.trigger(availableNow=True)
    )


def start_upserts(
    stream_df: DataFrame,
    table: KeyedTable,
    apply_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    config: MicroBatchConfig,
) -> StreamingQuery:
    """Call ``apply_batch`` exactly once per batch; it must commit the batch id as the table's version.

    Spark replays the last batch after a restart; it is skipped if already committed. The table is the
    only state, so nothing accumulates in executor memory and late data is never dropped.
    """
    _require_checkpoint(table, checkpoint)

    def apply_once(batch_df: DataFrame, batch_id: int) -> None:
        version = table.version()
        if batch_id == version:
            return
        if batch_id != (0 if version is None else version + 1):
            raise RuntimeError(
                f"Batch {batch_id} of {checkpoint} does not follow version {version} of {table.path}."
            )
        apply_batch(batch_df, batch_id)

    return (
        create_stream_writer(stream_df, checkpoint, config)
        .foreachBatch(apply_once)
        .start()
    )


def start_file_upserts(
    source: str,
    pattern: str,
    table: KeyedTable,
    apply_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    config: MicroBatchConfig,
) -> StreamingQuery:
    """Like ``start_upserts``, but for ``read_file_stream`` rows, including a row for each empty file.

    Spark's file source collects the status of all files, old and new, on the driver at every poll. A mounted
    folder is instead listed on the executors at each trigger and anti-joined with the manifests of earlier batches,
    stored in the checkpoint. Spark's source is used for globs, other file systems and checkpoints that it created.
    """
    spark = table.spark
    manifest_dir = f"{checkpoint}/arrivals"
    folder = resolve_mounted_folder(spark, source)

    def apply_with_empty_files(df: DataFrame, version: int) -> None:
        # Spark produces no row for an empty file, so recover those files from the checkpoint's source log.
        df = materialise(df)
        log_df = list_batch_files(spark, checkpoint, version)
        skipped_df = log_df.join(
            df,
            normalize_file_uri(log_df["uri"]) == normalize_file_uri(df["uri"]),
            "left_anti",
        )
        apply_batch(df.unionByName(skipped_df), version)

    if folder is None or exists(spark, f"{checkpoint}/sources/0"):
        stream_df = read_file_stream(spark, source, pattern, config)
        return start_upserts(
            stream_df, table, apply_with_empty_files, checkpoint, config
        )

    def read_manifest(path: str) -> DataFrame:
        return spark.read.schema(_FILE_METADATA_SCHEMA).parquet(path)

    def process_new_files(_trigger_df: DataFrame, _trigger_id: int) -> None:
        # Each batch's manifest is written before it is applied, so an interrupted batch replays with the same files.
        version = 0 if table.version() is None else table.version() + 1
        if exists(spark, f"{manifest_dir}/batch={version}/_complete.json"):
            apply_batch(
                read_files(read_manifest(f"{manifest_dir}/batch={version}")), version
            )
            version += 1
        new_df = list_files(spark, folder, pattern)
        if version:
            new_df = new_df.join(
                read_manifest(manifest_dir).filter(f"batch < {version}").hint("merge"),
                "uri",
                "left_anti",
            )
        while not (new_df := materialise(new_df)).isEmpty():
            _select_next_batch(new_df, config).write.mode("overwrite").parquet(
                f"{manifest_dir}/batch={version}"
            )
            write_metadata(
                spark,
                f"{manifest_dir}/batch={version}/_complete.json",
                {"folder": folder},
            )
            batch_df = read_manifest(f"{manifest_dir}/batch={version}")
            apply_batch(read_files(batch_df), version)
            new_df = new_df.join(batch_df.hint("merge"), "uri", "left_anti")
            version = version + 1

    _require_checkpoint(table, checkpoint)
    if exists(
        spark,
        f"{manifest_dir}/batch={1 if table.version() is None else table.version() + 2}",
    ):
        raise RuntimeError(
            f"The batches of {checkpoint} do not follow version {table.version()} of {table.path}."
        )
    trigger_df = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    return (
        create_stream_writer(trigger_df, checkpoint, config)
        .foreachBatch(process_new_files)
        .start()
    )


def _select_next_batch(pending_df: DataFrame, config: MicroBatchConfig) -> DataFrame:
    """Select the oldest pending files up to the batch size limit, always including at least one."""
    sorted_df = pending_df.orderBy("modificationTime", "uri")
    if config.max_files:
        return sorted_df.limit(config.max_files)
    while True:
        n_files, total_bytes = pending_df.selectExpr("count(*)", "sum(length)").first()
        if n_files == 1 or total_bytes <= config.max_bytes:
            return pending_df
        pending_df = sorted_df.limit(max(1, n_files * config.max_bytes // total_bytes))


def _require_checkpoint(table: KeyedTable, checkpoint: str) -> None:
    if table.version() is not None and not exists(table.spark, f"{checkpoint}/offsets"):
        raise ValueError(
            f"{table.path} already has data, so the stream needs the checkpoint that produced it."
        )
