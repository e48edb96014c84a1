"""Spark session configuration, shared scratch paths, and helpers for running independent jobs concurrently."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")
R = TypeVar("R")

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
ARTIFACT_ISOLATION = "spark.sql.artifact.isolation.enabled"
ROWS_PER_PARTITION = 100_000
MIN_CLUSTER_CORES = 500
MIN_CLUSTER_PARTITIONS = 400
MAX_IN_PUSHDOWN_VALUES = 128

# Spark's default timestamp encoding has no Parquet statistics, which prevents data skipping on time filters.
TIMESTAMP_PUSHDOWN_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Spark sizes tasks by compressed bytes. Rows of ids and amounts expand up to 40x when sorted or grouped, so with
# the default sizes a single task would hold gigabytes and skewed partitions would be split far too late.
TASK_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
}
# Skip the _SUCCESS marker for directories that are only exposed to readers once fully written.
NO_SUCCESS_FILE_CONF = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_PARTITION_SIZING_LOCK = threading.Lock()
# Per session: the original initial partition count (None if unset), followed by each running job's requested count.
_REQUESTED_PARTITIONS: dict[SparkSession, list[int | None]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for this library. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("mostrador")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # One refresh generates more classes than the default codegen cache holds, so the next would recompile them.
        "spark.sql.codegen.cache.maxEntries": "4000",
    }
    return configure(builder.config(map={**defaults, **(settings or {})}).getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Set the session time zone to UTC to match the source data, and apply tuning defaults to any unset options."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    cores = spark.sparkContext.defaultParallelism
    defaults = {
        **TIMESTAMP_PUSHDOWN_CONF,
        **TASK_SIZE_CONF,
        # Adaptive query execution (AQE) coalesces small partitions but cannot add more.
        SHUFFLE_PARTITIONS: str(
            cores
            if is_local(spark)
            else max(4 * expected_cores(spark), MIN_CLUSTER_PARTITIONS)
        ),
        # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Parquet skips pages by individual value for IN lists up to this length, and only by min/max for longer ones.
        "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_IN_PUSHDOWN_VALUES),
        # Input arrives as small files, and Spark would otherwise pack only 32 of them into each task.
        "spark.sql.files.openCostInBytes": "512k",
        # An input batch spans only some of a raw table's files, and processing it should still use every core.
        "spark.sql.files.minPartitionNum": str(4 * cores),
        # By default, a stream launches one task per new file just to look up its size.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            expected_cores(spark)
        ),
        # Each stream runs in its own session. With isolation on, every update would get a new class loader on each
        # executor, recompile its generated code and run it without JIT warm-up.
        ARTIFACT_ISOLATION: "false",
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def expected_cores(spark: SparkSession) -> int:
    """Return the core count to plan for, given that a cluster with dynamic allocation starts with few executors."""
    cores = spark.sparkContext.defaultParallelism
    dynamic_allocation = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    return (
        max(cores, MIN_CLUSTER_CORES)
        if dynamic_allocation and not is_local(spark)
        else cores
    )


@contextmanager
def shuffles_sized_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily raise the initial shuffle partition count, if needed, to handle the given number of `rows`.

    With a fixed partition count, memory per task grows with table size. AQE still coalesces small partitions.
    Concurrent jobs share the largest requested count, and the last one to finish restores the original setting.
    """
    required_partitions = math.ceil(rows / ROWS_PER_PARTITION)

    def set_initial_partitions(original: int | None, *requested: int) -> None:
        if max(requested, default=0) > (
            original or int(spark.conf.get(SHUFFLE_PARTITIONS))
        ):
            spark.conf.set(INITIAL_PARTITIONS, max(requested))
        elif original:
            spark.conf.set(INITIAL_PARTITIONS, original)
        else:
            spark.conf.unset(INITIAL_PARTITIONS)

    with _PARTITION_SIZING_LOCK:
        configured = spark.conf.get(INITIAL_PARTITIONS, None)
        partition_counts = _REQUESTED_PARTITIONS.setdefault(
            spark, [int(configured) if configured else None]
        )
        partition_counts.append(required_partitions)
        set_initial_partitions(*partition_counts)
    try:
        yield
    finally:
        with _PARTITION_SIZING_LOCK:
            del partition_counts[partition_counts.index(required_partitions, 1)]
            set_initial_partitions(*partition_counts)
            if len(partition_counts) == 1:
                del _REQUESTED_PARTITIONS[spark]


def scratch_path(spark: SparkSession, label: str) -> str:
    """A path nobody has used yet, inside the shared folder that `spark.checkpoint.dir` names.

    A local session without that setting gets a temporary folder, which goes when the program ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not is_local(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        temp_dir = tempfile.mkdtemp(prefix="mostrador-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/{sc.applicationId}/{label}-{uuid.uuid4().hex}"


def parallel_map(
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply `func` to all items concurrently. All calls finish before the first error is raised."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run the actions concurrently and return their results in order."""
    return parallel_map(spark, lambda action: action(), actions)
