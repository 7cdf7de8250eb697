"""Streaming sources that read Parquet files from a folder."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.fingerprints import fingerprint
from ordermill.schemas import Table
from ordermill.scratch import materialize_and_count, release
from ordermill.sources import files
from ordermill.sources.folder import FolderStore
from ordermill.sources.locations import open_store

# Maximum input bytes per micro-batch. Defaults to one input split per core.
BATCH_BYTES_SETTING = "spark.ordermill.maxBatchBytes"

_BYTES_PER_CORE = 128 << 20
_ROWS_PER_FILE = 250_000

# Marker file with the table's fingerprint as of the last spool. Spark ignores files whose names
# start with an underscore.
_SPOOLED = "_spooled"


def read_feed(
    spark: SparkSession, folder: str, table: Table, max_batch_bytes: float = math.inf
) -> DataFrame:
    """Stream the rows of ``table`` from existing and new files in ``folder``.

    Each micro-batch reads whole files, up to the smaller of ``max_batch_bytes`` and the session
    limit, but always at least one file.
    """
    default_limit = str(_BYTES_PER_CORE * spark.sparkContext.defaultParallelism)
    limit = min(
        max_batch_bytes, int(spark.conf.get(BATCH_BYTES_SETTING, default_limit))
    )
    reader = spark.readStream.schema(table.schema).option(
        "maxBytesPerTrigger", math.ceil(limit)
    )
    return reader.parquet(folder).select(table.columns)


def replay_table(
    source: str, table: Table, output: FolderStore, min_batches: int, live: bool
) -> DataFrame:
    """Stream a stored table, in roughly ``min_batches`` or more micro-batches unless ``live``.

    A table folder is streamed in place, so files added later are picked up. For any other table,
    new rows are first spooled to ``output``, because the checkpoint tracks files by name.
    """
    spark = output.spark
    store = open_store(spark, source)
    [df] = store.read_declared(table)
    if isinstance(store, FolderStore) and files.is_folder(
        spark, store.path(table.name)
    ):
        folder = store.path(table.name)
    elif live:
        raise ValueError(
            f"{table.name} is not a folder, so a running stream would miss new rows"
        )
    else:
        folder = output.path(f"{table.name}_feed")
        _spool_missing_rows(df, table, folder, min_batches)
    max_batch_bytes = math.inf if live else files.size(spark, folder) / min_batches + 1
    return read_feed(spark, folder, table, max_batch_bytes)


def _spool_missing_rows(
    df: DataFrame, table: Table, folder: str, min_files: int
) -> None:
    """Append the rows missing from ``folder``. This also completes an interrupted spool."""
    spark = df.sparkSession
    marker_path = f"{folder}/{_SPOOLED}"
    table_fingerprint = fingerprint(df)
    if (
        files.exists(spark, marker_path)
        and files.read_text(spark, marker_path) == table_fingerprint
    ):
        return
    if files.exists(spark, folder):
        spooled_df = spark.read.schema(table.schema).parquet(folder)
        df, row_count = materialize_and_count(df.exceptAll(spooled_df), "unspooled")
        if (
            table.fields[0].unique
            and not df.join(spooled_df, table.key, "left_semi").isEmpty()
        ):
            raise ValueError(
                f"rows of {table.name} have changed since they were streamed"
            )
    else:
        row_count = df.count()
    rows_per_file = min(math.ceil(row_count / min_files), _ROWS_PER_FILE)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder, mode="append")
    files.write_text(spark, marker_path, table_fingerprint)
    release(df)
