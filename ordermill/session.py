"""Spark session configuration and concurrent execution of independent actions."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# By default, AQE only treats a join partition as skewed above five times the median size, and even
# then does not split it if a downstream aggregation could reuse the join's partitioning.
SKEW_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
}

# Use a shuffled hash join to skip the sort when every partition on one side is within this size.
_JOIN_SETTINGS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB"}

# Spark sizes tasks by compressed bytes. Shop rows are mostly IDs, which expand about 25x in sort
# buffers and hash tables, so the 64 MB and 128 MB defaults would need gigabytes per task.
_TASK_SIZE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16MB",
    "spark.sql.files.maxPartitionBytes": "32MB",
}

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_INPUT_BYTES_PER_PARTITION = 256 * 2**20

# AQE coalesces the initial shuffle partitions into tasks. Parquet data grows about 3x in a shuffle.
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_AUTO_INITIAL_PARTITIONS = "spark.ordermill.fittedSlices"
_STORED_BYTES_PER_SLICE = 4 * 2**20
_MAX_INITIAL_PARTITIONS = 2**17
_initial_partitions_lock = Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset when using ``spark-submit``."""
    builder = SparkSession.builder.appName("ordermill").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    apply_defaults(spark, SKEW_SETTINGS | _JOIN_SETTINGS)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply ``settings`` without overriding values already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def tune_shuffle_partitions(
    spark: SparkSession, get_input_bytes: Callable[[], int]
) -> None:
    """Derive the shuffle partition count from the input size, unless it is already set.

    Spark's default of 200 would give each task half a terabyte of a 100 TB input. Overestimating
    is cheap, since AQE coalesces small partitions at runtime.
    """
    if spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        target = math.ceil(get_input_bytes() / _INPUT_BYTES_PER_PARTITION)
        spark.conf.set(
            _SHUFFLE_PARTITIONS, max(target, spark.sparkContext.defaultParallelism)
        )


def limit_task_size(spark: SparkSession, stored_bytes: int) -> None:
    """Bound task size by scaling scan, join and aggregation parallelism with the table size.

    The initial partition count only increases, so the largest table determines it. User-configured
    task sizes and initial partition counts are not overridden.
    """
    apply_defaults(spark, _TASK_SIZE_SETTINGS)
    target = min(
        math.ceil(stored_bytes / _STORED_BYTES_PER_SLICE), _MAX_INITIAL_PARTITIONS
    )
    with _initial_partitions_lock:
        current = spark.conf.get(_INITIAL_PARTITIONS, None)
        is_user_configured = current not in (
            None,
            spark.conf.get(_AUTO_INITIAL_PARTITIONS, None),
        )
        if not is_user_configured and target > max(
            int(current or 0), shuffle_partitions(spark)
        ):
            spark.conf.set(_INITIAL_PARTITIONS, target)
            spark.conf.set(_AUTO_INITIAL_PARTITIONS, target)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently and return their results in input order.

    Each action can use cores the others leave idle. All actions finish before any error is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
