"""Common interface for table storage backends."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.schemas import SHOP_TABLES, Table
from ordermill.session import limit_task_size, run_concurrently

# Identifies the load that appended a row, so a retry can replace that load's rows.
LOAD_ID = "load_id"
INITIAL_LOAD = "initial"


class SchemaError(ValueError):
    """Raised when a required table or column does not exist."""


class Store(ABC):
    """Base class for reading, querying, overwriting and appending to named tables."""

    # Whether the backend supplies defaults for columns omitted from an append.
    has_column_defaults = False

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        # Row counts per DataFrame, cached when opening it already required a count.
        self.known_sizes: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def query(self, sql: str, key: str | None = None) -> DataFrame:
        """Run a SQL query on the store's tables. ``key`` is the result's ID column, if known."""

    @abstractmethod
    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table's data and schema with ``df``."""

    @abstractmethod
    def _scan(self, name: str, key: str | None) -> DataFrame:
        """Read the table with all stored columns."""

    @abstractmethod
    def _add(self, name: str, df: DataFrame, load_id: str | None) -> None:
        """Append rows already aligned to the table's schema, creating the table if needed."""

    def _stored_bytes(self, table: Table) -> int:
        """Return the size of the table's files in bytes, or 0 if unknown."""
        return 0

    def read(self, name: str, key: str | None = None) -> DataFrame:
        """Read the table as stored, minus the load ID. ``key`` is its ID column, if known."""
        if not self.exists(name):
            raise SchemaError(f"there is no table {name}")
        source_df = self._scan(name, key)
        return self._sized_like(source_df, source_df.drop(LOAD_ID))

    def read_declared(self, *tables: Table) -> list[DataFrame]:
        """Read the given tables, conforming each to its declared schema."""
        return run_concurrently(
            self.spark, [partial(self._read_declared, table) for table in tables]
        )

    def _read_declared(self, table: Table) -> DataFrame:
        limit_task_size(self.spark, self._stored_bytes(table))
        use_alias = (
            table.alias and not self.exists(table.name) and self.exists(table.alias)
        )
        source_df = self.read(table.alias if use_alias else table.name, table.key)
        return self._sized_like(source_df, table.conform(source_df))

    def query_declared(self, sql: str, table: Table) -> DataFrame:
        """Run a query in place of reading ``table`` and conform the result to its schema."""
        limit_task_size(self.spark, self._stored_bytes(table))
        result_df = self.query(sql, table.key)
        return self._sized_like(result_df, table.conform(result_df))

    def _sized_like(self, source_df: DataFrame, projected_df: DataFrame) -> DataFrame:
        if source_df in self.known_sizes:
            self.known_sizes[projected_df] = self.known_sizes[source_df]
        return projected_df

    def append(self, name: str, df: DataFrame, load_id: str | None = None) -> None:
        """Append ``df`` by column name, creating the table if it does not exist.

        Missing columns are set to null, or to their defaults in a database. Extra columns raise
        ``SchemaError``. Rows previously appended with the same ``load_id`` are replaced, making
        retries idempotent.
        """
        if load_id is not None and not re.fullmatch(r"[\w-]+", load_id):
            raise ValueError(
                f"a load id consists of letters, digits and dashes, not {load_id!r}"
            )
        if self.exists(name):
            df = self._aligned(name, df)
        self._add(name, df, load_id)

    def _aligned(self, name: str, df: DataFrame) -> DataFrame:
        target_schema = self._scan(name, None).drop(LOAD_ID).schema
        src_cols = {column.lower(): df[column] for column in df.columns}
        if extra_cols := src_cols.keys() - {
            column.lower() for column in target_schema.names
        }:
            raise SchemaError(
                f"table {name} has no column {', '.join(sorted(extra_cols))}"
            )
        return df.select(
            [
                src_cols.get(field.name.lower(), F.lit(None))
                .cast(field.dataType)
                .alias(field.name)
                for field in target_schema
                if field.name.lower() in src_cols or not self.has_column_defaults
            ]
        )


def validate_identifier(name: str) -> str:
    """Validate that ``name`` is safe to use in paths and SQL statements, and return it."""
    if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", name):
        raise ValueError(f"{name!r} is not a valid table name")
    return name


def query_tables(store: Store, sql: str, table_names: list[str]) -> DataFrame:
    """Run ``sql`` in Spark against the tables in ``table_names`` it references by name or alias.

    Tables are bound as CTEs scoped to this query, so existing session views are unaffected.
    """
    name_lookup = {name.lower(): name for name in table_names}
    name_lookup |= {
        table.alias: table.name for table in SHOP_TABLES if table.name in table_names
    }
    tokens = set(re.findall(r"\w+", sql.lower()))
    tables = {
        token: store.read(name)
        for token, name in name_lookup.items()
        if token in tokens
    }
    if not tables:
        raise SchemaError(f"the query names none of the store's tables: {sql}")
    ctes = ", ".join(f"`{name}` AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_sql = sql.strip().rstrip(";").replace("{", "{{").replace("}", "}}")
    return store.spark.sql(f"WITH {ctes} SELECT * FROM (\n{escaped_sql}\n)", **tables)
