"""Table storage backed by a Spark catalog namespace."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.schemas import ORDERS
from ordermill.sources.store import (
    INITIAL_LOAD,
    LOAD_ID,
    SchemaError,
    Store,
    validate_identifier,
    query_tables,
)

_BUCKET = "_bucket"


class CatalogStore(Store):
    """A store backed by a catalog namespace. The tables it creates are partitioned by load ID.

    If ``buckets`` is set, tables with an order ID are also bucketed and sorted by it. This
    co-partitions orders and order items, so downstream summaries join them without a shuffle.
    """

    def __init__(self, spark: SparkSession, namespace: str, buckets: int = 0) -> None:
        super().__init__(spark)
        self.namespace = validate_identifier(namespace)
        self.buckets = buckets

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._qualified(name))

    def query(self, sql: str, key: str | None = None) -> DataFrame:
        tables = self.spark.catalog.listTables(self.namespace)
        return query_tables(
            self, sql, [table.name for table in tables if not table.isTemporary]
        )

    def replace(self, name: str, df: DataFrame) -> None:
        """Write ``df`` to a staging table and swap it in once the write completes.

        The existing table stays readable until the swap, so ``df`` may read from it. It is then
        renamed to ``<name>_replaced_<version>``, never dropped.
        """
        if not self.exists(name):
            self._create(name, df, INITIAL_LOAD)
            return
        version = f"{datetime.now():%Y%m%d_%H%M%S}_{uuid.uuid4().hex[:8]}"
        staging_table = f"{name}_draft_{version}"
        backup_table = f"{name}_replaced_{version}"
        try:
            self._create(staging_table, df, INITIAL_LOAD)
            self._rename(name, backup_table)
            self._rename(staging_table, name)
        except BaseException:
            if self.exists(backup_table) and not self.exists(name):
                self._rename(backup_table, name)
            self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(staging_table)}")
            raise

    def _scan(self, name: str, key: str | None) -> DataFrame:
        return self.spark.table(self._qualified(name))

    def _add(self, name: str, df: DataFrame, load_id: str | None) -> None:
        table = self._qualified(name)
        partition = load_id or f"load-{uuid.uuid4().hex}"
        if not self.exists(name):
            self._create(name, df, partition)
        elif LOAD_ID in self.spark.table(table).columns:
            self.spark.sql(
                f"INSERT OVERWRITE {table} PARTITION ({LOAD_ID} = '{partition}') TABLE {{rows}}",
                rows=df,
            )
        elif load_id is None:
            df.write.insertInto(table)
        else:
            raise SchemaError(
                f"table {table} must be partitioned by {LOAD_ID} for this append"
            )

    def _create(self, name: str, df: DataFrame, load_id: str) -> None:
        df = df.withColumn(LOAD_ID, F.lit(load_id))
        if self.buckets and ORDERS.key in df.columns:
            # Each bucket is written by one task, unless skew from a very large order splits it.
            bucket = F.pmod(F.hash(ORDERS.key), F.lit(self.buckets))
            rebalanced = (
                df.withColumn(_BUCKET, bucket).hint("rebalance", _BUCKET).drop(_BUCKET)
            )
            writer = rebalanced.write.bucketBy(self.buckets, ORDERS.key).sortBy(
                ORDERS.key
            )
        else:
            writer = df.write
        writer.partitionBy(LOAD_ID).saveAsTable(self._qualified(name))

    def _rename(self, name: str, new_name: str) -> None:
        table = self._qualified(new_name)
        self.spark.sql(f"ALTER TABLE {self._qualified(name)} RENAME TO {table}")
        # Spark's built-in catalog moves the table's folder but leaves partition locations stale.
        if any(column.isPartition for column in self.spark.catalog.listColumns(table)):
            self.spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")

    def _qualified(self, name: str) -> str:
        return f"{self.namespace}.{validate_identifier(name)}"
