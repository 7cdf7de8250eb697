"""Tables stored as Parquet files or folders named ``<table>.parquet``."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill.schemas import Table
from ordermill.sources import files
from ordermill.sources.keyed_table import KeyedTable
from ordermill.sources.store import (
    INITIAL_LOAD,
    LOAD_ID,
    Store,
    validate_identifier,
    query_tables,
)

_SUFFIX = ".parquet"


class FolderStore(Store):
    """A store backed by a folder of Parquet tables. Each load ID gets its own partition."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark)
        self.folder = folder
        self._written: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        return files.join(self.folder, validate_identifier(name) + _SUFFIX)

    def keyed(
        self,
        name: str,
        schema: StructType | str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ) -> KeyedTable:
        """Open a table in this folder that supports upserts."""
        path = files.join(self.folder, f"{validate_identifier(name)}.keyed")
        return KeyedTable(self.spark, path, schema, key, partition_by)

    def exists(self, name: str) -> bool:
        path = self.path(name)
        if not files.is_folder(self.spark, path):
            return files.exists(self.spark, path)
        # An interrupted initial write leaves a folder with no data files, which is not a table.
        return name in self._written or files.has_data_files(self.spark, path)

    def query(self, sql: str, key: str | None = None) -> DataFrame:
        entries = files.list_names(self.spark, self.folder)
        table_names = [
            entry.removesuffix(_SUFFIX) for entry in entries if entry.endswith(_SUFFIX)
        ]
        return query_tables(self, sql, table_names)

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the table with ``df``, partitioned by the ``partition_by`` columns.

        A failed write leaves the existing table unchanged.
        """
        with files.replacing(self.spark, self.path(name)) as staging_path:
            df.write.partitionBy(*partition_by).parquet(staging_path)
            if partition_by and not files.has_data_files(self.spark, staging_path):
                df.limit(0).write.mode("append").parquet(staging_path)
        self._written[name] = df.schema

    def _scan(self, name: str, key: str | None) -> DataFrame:
        if schema := self._written.get(name):
            return (
                self.spark.read.schema(schema)
                .parquet(self.path(name))
                .select(schema.names)
            )
        return self.spark.read.parquet(self.path(name))

    def _stored_bytes(self, table: Table) -> int:
        paths = (self.path(name) for name in (table.name, table.alias) if name)
        return next(filter(None, (files.size(self.spark, path) for path in paths)), 0)

    def _add(self, name: str, df: DataFrame, load_id: str | None) -> None:
        path = self.path(name)
        if files.exists(self.spark, path) and not files.is_folder(self.spark, path):
            raise ValueError(
                f"cannot append to {path}: it is a single file, not a table folder"
            )
        entries = [
            entry
            for entry in files.list_names(self.spark, path)
            if entry[0] not in "._"
        ]
        untagged_entries = [
            entry for entry in entries if not entry.startswith(f"{LOAD_ID}=")
        ]
        if any("=" in entry for entry in untagged_entries):
            raise ValueError(
                f"cannot append to {path}: it is partitioned by its own columns"
            )
        if load_id is None and untagged_entries == entries:
            df.write.mode("append").parquet(path)
        else:
            # Spark ignores root-level files in a partitioned table, so move them into a partition.
            initial_partition = f"{path}/{LOAD_ID}={INITIAL_LOAD}"
            for entry in untagged_entries:
                files.move(
                    self.spark, f"{path}/{entry}", f"{initial_partition}/{entry}"
                )
            load_id = load_id or f"load-{uuid.uuid4().hex}"
            with files.replacing(
                self.spark, path, f"{LOAD_ID}={load_id}"
            ) as staging_path:
                df.write.parquet(staging_path)
        self._written[name] = df.schema
