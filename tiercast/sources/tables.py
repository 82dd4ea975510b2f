"""Reading and writing typed tables."""

import threading
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tiercast.runtime import hadoop_path
from tiercast.sources.schemas import LINE_TYPES, ORDER_LINES
from tiercast.sources.text_lines import is_cast_failure, cast_field

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Covers four years of monthly partitions. Beyond this, a task sorts its remaining rows, spilling as needed.
_MAX_OPEN_FILES = 50

_open_files_lock = threading.Lock()


def read_table(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a Parquet file or folder with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def read_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table that already has the order-line schema."""
    return read_table(spark, path, ORDER_LINES)


def load_order_lines(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    columns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read Parquet, ORC, CSV or JSON files and conform them to the order-line schema.

    ``columns`` maps order-line columns to source column names; unmapped columns are null. NaN is
    converted to null because Spark sorts it above every number. A value that cannot be cast fails
    the job: use ``sources.exports`` to quarantine such records instead.
    """
    columns = columns or {name: name for name in LINE_TYPES}
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(
            header=True, escape='"', enforceSchema=False, mode="FAILFAST"
        )
    elif fmt == "json":
        string_schema = StructType(
            [StructField(source_name, StringType()) for source_name in columns.values()]
        )
        reader = reader.schema(string_schema).options(mode="FAILFAST")
    raw_df = reader.load(path)
    return raw_df.select(
        *(
            _conform_column(raw_df, columns.get(name), name).alias(name)
            for name in LINE_TYPES
        )
    )


def _conform_column(
    raw_df: DataFrame, source_name: str | None, target_name: str
) -> Column:
    if source_name is None:
        return F.lit(None).cast(LINE_TYPES[target_name])
    value = raw_df[source_name]
    source_type = dict(raw_df.dtypes)[source_name]
    if source_type == "string":
        typed = cast_field(target_name, value)
        cast_error = F.raise_error(
            F.concat(F.lit(f"Unreadable {target_name}: "), value)
        )
        return (
            typed
            if target_name == "market"
            else F.when(is_cast_failure(value, typed), cast_error).otherwise(typed)
        )
    if source_type in ("float", "double"):
        value = F.nanvl(value, F.lit(None))
    return value.cast(LINE_TYPES[target_name])


def write_result(
    df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire table at ``path`` with ``df`` and read it back."""
    return _write(df, path, fmt, partition_by, overwrite="static")


def replace_partitions(
    df: DataFrame, path: str, column: str, values: Iterable[object]
) -> DataFrame:
    """Overwrite only the partitions for the given ``values`` of ``column`` and return the full table.

    A partition with no rows in ``df`` is emptied. Each value's string form must match its partition folder name.
    """
    spark = df.sparkSession
    old_files = {
        folder: _list_data_files(spark, folder)
        for folder in (f"{path}/{column}={value}" for value in values)
    }
    _write(df, path, "parquet", [column], overwrite="dynamic")
    for folder, file_names in old_files.items():
        if file_names and file_names == _list_data_files(spark, folder):
            write_result(df.drop(column).limit(0), folder)
    return read_table(spark, path, df.schema).select(*df.columns)


def _list_data_files(spark: SparkSession, folder: str) -> set[str]:
    """List the names of a folder's data files. Every write generates new file names."""
    file_system, pattern = hadoop_path(spark, f"{folder}/part-*")
    return {
        status.getPath().getName() for status in file_system.globStatus(pattern) or ()
    }


# By default, text formats trim whitespace and truncate timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_LOSSLESS_OPTIONS = {
    "json": _TIMESTAMP_OPTIONS,
    "csv": {
        **_TIMESTAMP_OPTIONS,
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def _write(
    df: DataFrame, path: str, fmt: str, partition_by: Sequence[str], overwrite: str
) -> DataFrame:
    # Rows are not shuffled by partition value: each task writes its own share of a large partition.
    options = _LOSSLESS_OPTIONS.get(fmt, {})
    writer = df.write.format(fmt).options(partitionOverwriteMode=overwrite, **options)
    with _enable_concurrent_writers(df.sparkSession) if partition_by else nullcontext():
        writer.partitionBy(*partition_by).mode("overwrite").save(path)
    return (
        df.sparkSession.read.format(fmt)
        .schema(df.schema)
        .options(**options)
        .load(path)
        .select(*df.columns)
    )


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Let each task keep one file open per partition, avoiding the default sort of all its rows.

    Spark only exposes this as a session config, which must not change during a write. A value set by the
    caller takes precedence.
    """
    with _open_files_lock:
        if is_unset := spark.conf.get(OPEN_FILES_SETTING, None) is None:
            spark.conf.set(OPEN_FILES_SETTING, _MAX_OPEN_FILES)
        try:
            yield
        finally:
            if is_unset:
                spark.conf.unset(OPEN_FILES_SETTING)
