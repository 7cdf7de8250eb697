"""Helpers for running this package's Python code on executors and accessing shared storage."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from threading import Lock
from typing import Any
from urllib.parse import quote
from weakref import WeakSet

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.scratch import scratch_path
from ordermill.sources import files

Batches = Iterator[pa.RecordBatch]

# Lists a folder's committed files, which excludes those left by failed task attempts.
_MANIFEST_FILE = "manifest.parquet"

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_PACKAGE_ROOT = Path(__file__).parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per application."""
    with _ship_lock:
        # If the library was imported from an archive, ``--py-files`` has already distributed it.
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_ROOT.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module in _PACKAGE_ROOT.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_ROOT.parent)), module.read_bytes()
                )
        path = files.qualify_path(spark, scratch_path(spark, "library") + ".zip")
        files.write_bytes(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(path)
        _shipped_contexts.add(spark.sparkContext)


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship the library to the executors and apply ``function`` with ``mapInArrow``."""
    ship_library(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    function: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
) -> DataFrame:
    """Ship the library and call ``applyInPandas``. The caller must bound the group size."""
    ship_library(rows.sparkSession)
    return rows.groupBy(key).applyInPandas(lambda group: function(group), schema)


def apply_text_udf(
    spark: SparkSession,
    function: Callable[[str], tuple[Any, ...]],
    schema: str,
    text: Column | str,
) -> Column:
    """Apply ``function`` to ``text`` as a struct-valued pandas UDF, treating null as empty."""
    ship_library(spark)
    return_type = StructType.fromDDL(schema)
    field_names = return_type.names

    def apply(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(function, texts), columns=field_names)

    return F.pandas_udf(apply, return_type)(sanitise_utf8(text))


def sanitise_utf8(text: Column | str) -> Column:
    """Make text safe for Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.make_valid_utf8(F.coalesce(column.cast("string"), F.lit("")))


def records(batches: Batches, chunk_size: int = 256) -> Iterator[dict[str, Any]]:
    """Yield each row as a dict, converting only ``chunk_size`` rows to Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield from batch.slice(start, chunk_size).to_pylist()


def round_robin_index() -> Column:
    """Return an index that, taken modulo N, distributes a task's rows evenly regardless of content.

    It is nondeterministic across task retries, so materialize the rows before shuffling.
    """
    partition_offset = F.pmod(F.hash(F.spark_partition_id()), F.lit(1 << 30))
    return partition_offset + F.monotonically_increasing_id() % (1 << 33)


def repartition_by_file(listing: DataFrame) -> DataFrame:
    """Repartition a file listing to one task per row. It is so small Spark would use one task."""
    return listing.repartitionByRange(max(listing.count(), 1), *listing.columns)


def resolve_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URL, raising if it already holds committed output."""
    manifest_path = files.join(folder, _MANIFEST_FILE)
    if files.exists(spark, manifest_path) and files.has_data_files(
        spark, manifest_path
    ):
        raise FileExistsError(f"{folder} already holds a finished result")
    return files.qualify_path(spark, folder)


def unique_file_name(suffix: str) -> str:
    """Generate a file name that is unique across tasks and task attempts."""
    return (
        f"shard-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:16]}{suffix}"
    )


def write_manifest(entries: DataFrame, folder: str) -> DataFrame:
    """Commit ``folder`` by writing its manifest. The ``file`` column holds the file names."""
    entries.write.mode("append").parquet(files.join(folder, _MANIFEST_FILE))
    return read_manifest(entries.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a committed folder's manifest, adding each file's fully qualified ``path``."""
    entries = spark.read.parquet(files.join(folder, _MANIFEST_FILE))
    return entries.withColumn(
        "path", F.concat(F.lit(f"{files.qualify_path(spark, folder)}/"), "file")
    )


def create_file(url: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent folder if needed."""
    filesystem, path = _resolve_filesystem(url)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_file(url: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(url)
    return filesystem.open_input_file(path)


def memory_map_file(url: str) -> pa.NativeFile:
    """Open a file for zero-copy reads: memory-map it if local, otherwise load it into a buffer."""
    filesystem, path = _resolve_filesystem(url)
    if isinstance(filesystem, fs.LocalFileSystem):
        return pa.memory_map(path)
    with filesystem.open_input_file(path) as source:
        return pa.BufferReader(source.read_buffer())


def _resolve_filesystem(url: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a Hadoop path, which is not percent-encoded."""
    scheme, _, rest = (
        f"file:{url}".partition(":") if url.startswith("/") else url.partition(":")
    )
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, '/:@')}"
    )
