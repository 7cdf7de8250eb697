"""Load a file drop into typed tables, enforcing all declared constraints."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.constraints import LOADED, validate_rows, cast_fields
from ordermill.operators.frames import union_by_name
from ordermill.schemas import SHOP_TABLES, Table
from ordermill.scratch import materialize, release
from ordermill.session import run_concurrently
from ordermill.sources.shop import SOURCES, FileDrop, Shop
from ordermill.sources.store import Store


def quarantine_table_name(table: Table) -> str:
    return f"{table.name}_quarantine"


def load_file_drop(drop: FileDrop, store: Store) -> Shop:
    """Overwrite the four shop tables and their quarantine tables in ``store``, parents first.

    Rejecting a parent row cascades to its children. Every output is fully overwritten, so an
    interrupted load can be rerun with the same result.
    """
    return load_in_dependency_order(store.spark, partial(_load_table, drop, store))


def load_in_dependency_order(
    spark: SparkSession,
    load_table: Callable[[Table, Mapping[Table, DataFrame]], DataFrame],
) -> Shop:
    """Build a shop by calling ``load_table`` with each table and the tables loaded so far."""
    loaded: dict[Table, DataFrame] = {}
    while pending := [table for table in SHOP_TABLES if table not in loaded]:
        ready = [table for table in pending if set(table.parents) <= set(loaded)]
        load_tasks = [partial(load_table, table, loaded) for table in ready]
        loaded.update(zip(ready, run_concurrently(spark, load_tasks)))
    return Shop(*(loaded[table] for table in SOURCES.values()), unique_orders=True)


def accepted_rows(validated: DataFrame, table: Table) -> DataFrame:
    """Return the rows that passed validation, cast to their declared types."""
    return validated.filter(F.col("outcome") == LOADED).select(
        cast_fields(table.fields)
    )


def rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rejected raw rows with their ``outcome`` and input row count (``copies``).

    Exact duplicates beyond the first copy get the outcome ``repeat``.
    """
    invalid_rows = validated.filter(F.col("outcome") != LOADED).withColumn(
        "copies", F.lit(1)
    )
    exact_duplicates = validated.filter(F.col("copies") > 1).withColumns(
        {"copies": F.col("copies") - 1, "outcome": F.lit("repeat")}
    )
    return exact_duplicates.unionByName(invalid_rows)


def count_load_outcomes(store: Store) -> DataFrame:
    """Count each raw table's rows by outcome, using the stored target and quarantine tables."""

    def read_outcomes(table: Table) -> DataFrame:
        loaded = store.read(table.name).select(F.lit(LOADED), F.lit(1))
        outcomes = (
            store.read(quarantine_table_name(table))
            .select("outcome", "copies")
            .union(loaded)
        )
        return outcomes.withColumn("table_name", F.lit(table.raw_name))

    all_outcomes = union_by_name(read_outcomes(table) for table in SHOP_TABLES)
    return all_outcomes.groupBy("table_name", "outcome").agg(
        F.sum("copies").alias("row_count")
    )


def build_unvalidated_shop(drop: FileDrop) -> Shop:
    """Cast a file drop to its declared types without filtering; unparseable values become null.

    Quantities are cast to decimal so that even extreme amounts cannot overflow.
    """
    shop = Shop(
        *(drop[table].select(cast_fields(table.fields)) for table in SOURCES.values())
    )
    items = shop.order_items.withColumn(
        "quantity", F.col("quantity").cast("decimal(10,0)")
    )
    return replace(shop, order_items=items)


def _load_table(
    drop: FileDrop, store: Store, table: Table, parents: Mapping[Table, DataFrame]
) -> DataFrame:
    validated = materialize(validate_rows(drop[table], table, parents), "screened")
    run_concurrently(
        store.spark,
        [
            lambda: store.replace(table.name, accepted_rows(validated, table)),
            lambda: store.replace(
                quarantine_table_name(table), rejected_rows(validated)
            ),
        ],
    )
    release(validated)
    return store.read(table.name, table.key)
