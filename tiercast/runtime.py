"""Spark session configuration and helpers for checkpointing, repartitioning and concurrent job submission."""

import atexit
import shutil
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()


def session_builder(app_name: str = "tiercast") -> SparkSession.Builder:
    """Return a builder with the recommended settings; the master and resource sizing are left to the caller."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, which all executors can reach.

    Only a local session may leave the setting out. It then gets a temporary folder that is removed
    when the process ends.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(CHECKPOINT_SETTING, None)
                or _create_local_checkpoint_dir(sc.master)
            )
        return sc.getCheckpointDir()


def _create_local_checkpoint_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="tiercast-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def hadoop_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``; these work with any storage that Spark supports."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it is computed once and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def spread(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core for expensive per-row work, shuffling only if there are too few."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def repartition_by_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Repartition by group across all cores. Otherwise, Spark coalesces small but expensive groups into one task."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism, *by)
        if by
        else df
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark actions concurrently, one thread per item, and return results in input order."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def register_modules_by_value(*module_names: str) -> None:
    """Register modules to be pickled by value, so they ship with tasks and need not be installed on executors."""
    for name in module_names:
        cloudpickle.register_pickle_by_value(sys.modules[name])
