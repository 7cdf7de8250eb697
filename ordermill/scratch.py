"""Intermediate tables in the shared folder configured by ``spark.checkpoint.dir``.

Reused results are materialized there as Parquet. Unlike cached data, they survive executor loss
and give Spark accurate size statistics for planning downstream joins.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermill.session import is_local
from ordermill.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Maps each DataFrame returned by ``materialize`` to its Parquet path.
_table_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path that is accessible to all executors until the application exits."""
    shared = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared:
        if not is_local(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared = tempfile.gettempdir()
    folder = _unique_scratch_folder(shared)
    files.create_temporary_folder(spark, folder)
    return f"{folder}/{purpose}-{uuid.uuid4().hex[:12]}"


@cache
def _unique_scratch_folder(shared: str) -> str:
    return files.join(shared, f"ordermill-{uuid.uuid4().hex}")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, computing them once and truncating lineage."""
    spark = rows.sparkSession
    path = scratch_path(spark, purpose)
    rows.write.parquet(path)
    table = spark.read.schema(rows.schema).parquet(path)
    _table_paths[table] = path
    return table


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables returned by ``materialize``. Other DataFrames are ignored."""
    for table in tables:
        if path := _table_paths.pop(table, None):
            files.remove_managed_folder(table.sparkSession, path)


def materialize_and_measure(
    rows: DataFrame, purpose: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute ``aggregates`` over them in the same pass.

    The metrics are observed in the write tasks, where Spark counts exactly one attempt per task.
    """
    observation = Observation()
    exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    table = materialize(rows.observe(observation, *exprs), purpose)
    return table, observation.get


def materialize_and_count(rows: DataFrame, purpose: str) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its row count."""
    table, metrics = materialize_and_measure(rows, purpose, count=F.count("*"))
    return table, metrics["count"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch's ``rows`` within a ``with`` block; lost partitions are recomputed.

    Nothing is retained after the block, so this suits repeated work in a long-running application.
    """
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
