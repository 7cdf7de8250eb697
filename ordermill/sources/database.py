"""Parallel JDBC reads and writes for SQL database tables.

Tasks never write directly to the target table. They load a staging table, which is then swapped in
or appended in one transaction, so readers never see a partial load and a failed load has no effect.
"""

from __future__ import annotations

import math
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ordermill.operators.frames import create_empty_df
from ordermill.sources.store import LOAD_ID, Store, validate_identifier

_WRITE_ATTEMPTS = 3
_HISTOGRAM_BINS = 256

_RENAME = "ALTER TABLE {old} RENAME TO {new}"
_DERBY_RENAME = "RENAME TABLE {old} TO {new}"


class _KeyRange(NamedTuple):
    low: int
    high: int
    rows: int


class DatabaseStore(Store):
    """A store backed by a JDBC database.

    ``options`` are Spark JDBC options, such as ``user`` and ``password``. ``max_readers`` and
    ``max_writers`` limit the number of read and write tasks per table. The ``numPartitions``
    option overrides both.
    """

    has_column_defaults = True

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        max_readers: int = 32,
        max_writers: int = 16,
        rows_per_task: int = 250_000,
    ) -> None:
        super().__init__(spark)
        self.url = url
        self.rows_per_task = rows_per_task
        self.options = {
            "fetchsize": "10000",
            "batchsize": "10000",
            "preferTimestampNTZ": "true",
            # Derby stores strings as CLOBs, which it cannot compare.
            "pushDownPredicate": str(not _is_derby(url)).lower(),
            **(options or {}),
        }
        self.max_readers = int(self.options.get("numPartitions", max_readers))
        self.max_writers = int(self.options.get("numPartitions", max_writers))
        # Tables load concurrently, so serialize database catalog access to avoid deadlocks.
        self._one_at_a_time = threading.RLock()

    def exists(self, name: str) -> bool:
        with self._one_at_a_time, self._connection() as connection:
            metadata = connection.getMetaData()
            if metadata.storesUpperCaseIdentifiers():
                name = name.upper()
            elif metadata.storesLowerCaseIdentifiers():
                name = name.lower()
            schema, _, table = validate_identifier(name).rpartition(".")
            matches = metadata.getTables(
                None, schema or connection.getSchema(), table, None
            )
            # getTables treats underscores as wildcards, so check for an exact match.
            while matches.next():
                if matches.getString("TABLE_NAME") == table:
                    return True
            return False

    def query(self, sql: str, key: str | None = None) -> DataFrame:
        return self._select(f"({sql.strip().rstrip(';')}\n) source_query", key)

    def replace(self, name: str, df: DataFrame) -> None:
        with self._staged(name, df) as staging_table:
            drop_ddl = [f"DROP TABLE {name}"] if self.exists(name) else []
            rename = _DERBY_RENAME if _is_derby(self.url) else _RENAME
            self._execute(
                *drop_ddl, rename.format(old=staging_table, new=name.rpartition(".")[2])
            )

    def _scan(self, name: str, key: str | None) -> DataFrame:
        return self._select(validate_identifier(name), key)

    def _add(self, name: str, df: DataFrame, load_id: str | None) -> None:
        if df.isEmpty():
            return
        if load_id is not None:
            df = df.withColumn(LOAD_ID, F.lit(load_id))
        if not self.exists(name):
            self.replace(name, df)
            return

        statements = []
        if load_id is not None:
            if LOAD_ID not in self._scan(name, None).columns:
                self._add_load_column(name)
            statements.append(
                f"DELETE FROM {name} WHERE {self._quoted(LOAD_ID)} = '{load_id}'"
            )
        cols = ", ".join(map(self._quoted, df.columns))
        with self._staged(name, df) as staging_table:
            statements.append(
                f"INSERT INTO {name} ({cols}) SELECT {cols} FROM {staging_table}"
            )
            self._execute(*statements)

    def _select(self, relation: str, key: str | None) -> DataFrame:
        """Read the relation partitioned on ``key``, falling back to its first integer column.

        The read is unpartitioned if no key is given or there are no integer columns.
        """
        base_df = self.spark.read.jdbc(self.url, relation, properties=self.options)
        int_cols = [
            f.name for f in base_df.schema if isinstance(f.dataType, IntegralType)
        ]
        if not (key and int_cols):
            return base_df
        predicates, count = self._slices(
            relation, min(int_cols, key=lambda c: c.lower() != key)
        )
        df = self.spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=self.options
        )
        self.known_sizes[df] = count
        return df

    def _slices(self, relation: str, key: str) -> tuple[list[str], int]:
        """Return balanced partition predicates that cover each row once, and the total row count.

        Equal-width ranges between the min and max key would skew nearly all rows into one task
        when there are outliers, so boundaries come from a histogram computed in the database.
        """
        column = self._quoted(key)
        [(row_count, *key_stats)] = self._numbers(
            f"SELECT COUNT(*), MIN({column}), MAX({column}), COUNT({column}) FROM {relation}"
        )
        full_range = _KeyRange(*key_stats)
        rows_per_partition = max(
            self.rows_per_task, math.ceil(row_count / self.max_readers)
        )
        lower_bounds = {}
        cumulative_rows = row_count - full_range.rows
        for bucket in self._histogram(relation, column, full_range, rows_per_partition):
            lower_bounds.setdefault(cumulative_rows // rows_per_partition, bucket.low)
            cumulative_rows += bucket.rows

        _, *boundaries = lower_bounds.values()
        if not boundaries:
            return ["1 = 1"], row_count
        return [
            f"{column} < {boundaries[0]} OR {column} IS NULL",
            *(
                f"{column} >= {low} AND {column} < {high}"
                for low, high in pairwise(boundaries)
            ),
            f"{column} >= {boundaries[-1]}",
        ], row_count

    def _histogram(
        self, relation: str, column: str, key_range: _KeyRange, max_rows: int
    ) -> Iterator[_KeyRange]:
        """Split ``key_range`` into ascending buckets of at most ``max_rows`` rows or one key."""
        if key_range.rows <= max_rows or key_range.low == key_range.high:
            yield key_range
            return
        width = max((key_range.high - key_range.low) // _HISTOGRAM_BINS, 1)
        sql = (
            f"SELECT {column} AS id, {column} - MOD({column}, {width}) AS bar FROM {relation} "
            f"WHERE {column} BETWEEN {key_range.low} AND {key_range.high}"
        )
        buckets = self._numbers(
            f"SELECT MIN(id), MAX(id), COUNT(*) FROM ({sql}) ids GROUP BY bar"
        )
        for bucket in sorted(buckets):
            yield from self._histogram(relation, column, _KeyRange(*bucket), max_rows)

    @contextmanager
    def _staged(self, name: str, df: DataFrame) -> Iterator[str]:
        """Load ``df`` into a staging table in the target's schema, and clean it up on exit.

        All columns are nullable, so appends can omit columns once it is promoted to the target.
        """
        schema, dot, _ = validate_identifier(name).rpartition(".")
        staging_table = f"{schema}{dot}stage_{uuid.uuid4().hex[:16]}"
        with self._one_at_a_time:
            self._write(
                staging_table,
                create_empty_df(self.spark, df.drop(LOAD_ID).schema),
                "error",
            )
        try:
            if LOAD_ID in df.columns:
                self._add_load_column(staging_table)
            self._fill(staging_table, df)
            yield staging_table
        finally:
            if self.exists(staging_table):
                self._execute(f"DROP TABLE {staging_table}")

    def _fill(self, staging_table: str, df: DataFrame) -> None:
        """Insert each row of ``df`` into the staging table exactly once.

        A task that commits and then loses its executor is rerun and inserts duplicates. A row
        count check detects this, in which case the table is truncated and the write retried.
        """
        expected_count = df.count()
        for _ in range(_WRITE_ATTEMPTS):
            self._write(staging_table, df, "append")
            if self._numbers(f"SELECT COUNT(*) FROM {staging_table}") == [
                (expected_count,)
            ]:
                return
            self._execute(f"TRUNCATE TABLE {staging_table}")
        raise RuntimeError(
            f"the database did not receive exactly {expected_count} rows"
        )

    def _add_load_column(self, name: str) -> None:
        self._execute(f"ALTER TABLE {name} ADD {self._quoted(LOAD_ID)} VARCHAR(100)")

    def _quoted(self, column: str) -> str:
        return (
            f"{self._quote}{column.replace(self._quote, self._quote * 2)}{self._quote}"
        )

    @cached_property
    def _quote(self) -> str:
        with self._connection() as connection:
            return connection.getMetaData().getIdentifierQuoteString()

    def _write(self, name: str, df: DataFrame, mode: str) -> None:
        options = {**self.options, "numPartitions": str(self.max_writers)}
        df.write.jdbc(
            self.url, validate_identifier(name), mode=mode, properties=options
        )

    def _execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._one_at_a_time, self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for sql in statements:
                    connection.createStatement().executeUpdate(sql)
            except Exception:
                connection.rollback()
                raise
            connection.commit()

    def _numbers(self, sql: str) -> list[tuple[int, ...]]:
        """Fetch a small, integer-only query result on the driver."""
        with self._connection() as connection:
            result = connection.createStatement().executeQuery(sql)
            column_indexes = range(1, result.getMetaData().getColumnCount() + 1)
            rows = []
            while result.next():
                rows.append(tuple(result.getLong(index) for index in column_indexes))
            return rows

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection


def _is_derby(url: str) -> bool:
    return url.startswith("jdbc:derby:")
