"""Resolve location strings to stores and read tables from them."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import parse_qsl, unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

from ordermill.schemas import Table
from ordermill.scratch import scratch_path
from ordermill.session import SKEW_SETTINGS, apply_defaults
from ordermill.sources.catalog import CatalogStore
from ordermill.sources.database import DatabaseStore
from ordermill.sources.folder import FolderStore
from ordermill.sources.store import Store

# Maps connection URL schemes to JDBC subprotocols.
_DATABASE_SCHEMES = {
    "postgresql": "postgresql",
    "postgres": "postgresql",
    "mysql": "mysql",
    "mariadb": "mariadb",
}


def open_store(
    spark: SparkSession, location: str, options: Mapping[str, str] | None = None
) -> Store:
    """Open a folder, ``catalog:<namespace>``, a JDBC URL or ``postgresql://user:pw@host/db``.

    A namespace may end in ``?buckets=<n>``. ``options`` are passed to the JDBC connection. Opening
    a store also enables skew join handling for the session, unless explicitly configured otherwise.
    """
    apply_defaults(spark, SKEW_SETTINGS)
    parsed = urlsplit(location)
    if parsed.scheme == "catalog":
        return CatalogStore(
            spark, parsed.path, int(dict(parse_qsl(parsed.query)).get("buckets", 0))
        )
    if parsed.scheme == "jdbc":
        return DatabaseStore(spark, location, options)
    if subprotocol := _DATABASE_SCHEMES.get(parsed.scheme.partition("+")[0]):
        raw_credentials = {"user": parsed.username, "password": parsed.password}
        credentials = {
            name: unquote(value) for name, value in raw_credentials.items() if value
        }
        db_url = parsed._replace(
            scheme=subprotocol, netloc=parsed.netloc.rpartition("@")[2]
        )
        return DatabaseStore(
            spark, f"jdbc:{db_url.geturl()}", {**credentials, **(options or {})}
        )
    return FolderStore(spark, location)


def output_store(spark: SparkSession, folder: str | None) -> FolderStore:
    """Open the output folder, defaulting to an application-scoped temporary one for dry runs."""
    return FolderStore(spark, folder or scratch_path(spark, "output"))


def read_tables(spark: SparkSession, location: str, *tables: Table) -> list[DataFrame]:
    """Read the given tables from ``location``, conforming each to its declared schema."""
    return open_store(spark, location).read_declared(*tables)


def read_table(spark: SparkSession, location: str, table: Table) -> DataFrame:
    return read_tables(spark, location, table)[0]
