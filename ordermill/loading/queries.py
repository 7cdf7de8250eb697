"""Named queries for the load jobs.

Each takes the location of its input tables. Without an ``output_dir``, outputs are temporary and
last only for the lifetime of the application.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.times import month_of
from ordermill.loading.bulk import (
    load_file_drop,
    count_load_outcomes,
    build_unvalidated_shop,
)
from ordermill.loading.serial_keys import RENUMBERED_ITEMS, renumber
from ordermill.loading.signups import load_signups
from ordermill.loading.sql_scripts import DUMP, dump, restore, row_literal
from ordermill.operators.frames import union_by_name
from ordermill.operators.lines import LINE_COLUMNS, valid_lines
from ordermill.plans.jobs import FULL_REFRESH, GATED_REFRESH
from ordermill.plans.runner import Destination, run_job
from ordermill.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, SHOP_TABLES, SIGNUP_LINES
from ordermill.sources import files
from ordermill.sources.locations import output_store, read_table, read_tables
from ordermill.sources.shop import read_file_drop, read_sales, read_shop


def shop_bulk_load(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Load a file drop into the four typed tables and count the loaded and quarantined rows.

    Unlike a database, files enforce no constraints. Rejected rows are quarantined with their raw
    values as ``repeat``, ``missing``, ``type``, ``check``, ``duplicate`` or ``orphan``. Each
    table's counts sum to its raw row count.
    """
    store = output_store(spark, output_dir)
    load_file_drop(read_file_drop(spark, source), store)
    return count_load_outcomes(store)


def signup_bulk_load(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Load customer CSV lines into a new customer table with serial ids.

    Ids start at 1 and follow line order, so they are stable across reruns. The first valid line for
    each email is kept. All other lines are quarantined with their source file and rejection reason.
    Returns the loaded customers.
    """
    store = output_store(spark, output_dir)
    load_signups(read_table(spark, source, SIGNUP_LINES), store)
    return store.read(CUSTOMERS.name)


def raw_drop_to_analytics(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and load a file drop, then publish the customer summary from it.

    A row reaches the summary only if it and its parents pass every constraint; the rest are
    quarantined. A failed check on the summary raises an error before it is published.
    """
    destination = Destination.in_folder(spark, output_dir)
    shop = load_file_drop(read_file_drop(spark, source), destination.store)
    run_job(FULL_REFRESH, shop, destination)
    return destination.store.read(FULL_REFRESH.table)


def quality_gate_raw_drop(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Summarise an unvalidated file drop and publish only if the quality checks pass.

    This is the final safeguard for unvalidated files: duplicate customers and missing names fail
    the checks, leaving the previous outputs in place. Returns one row per check. With ``strict``,
    a failed check raises an error.
    """
    destination = Destination.in_folder(spark, output_dir)
    shop = build_unvalidated_shop(read_file_drop(spark, source))
    result = run_job(replace(GATED_REFRESH, strict=strict), shop, destination)
    check_results = result.verdict.as_table(spark).drop("first_id")
    return check_results.withColumn("published", F.lit(result.published))


def assign_serial_keys(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Renumber orders and items from 1, and return each item's old and new keys.

    This produces gapless keys for a new store. Orders are numbered by date and items by their
    order, so referential integrity is preserved and the keys do not depend on input partitioning.
    Both tables are stored.
    """
    store = output_store(spark, output_dir)
    renumber(*read_tables(spark, source, ORDERS, ORDER_ITEMS), store)
    return store.read(RENUMBERED_ITEMS).select(
        "item_id", "order_id", "new_item_id", "new_order_id"
    )


def valid_lines_table(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Store the joined, priced and filtered order lines, partitioned by month.

    Reports can read this table instead of repeating the joins, and can prune to a single month.
    Lines use the prices in effect when the table is built.
    """
    lines = valid_lines(read_sales(spark, source)).select(
        *LINE_COLUMNS, month_of("order_date").alias("order_month")
    )
    store = output_store(spark, output_dir)
    # Rebalance so that a small month produces one file and a large month is split across tasks.
    store.replace(
        "valid_lines", lines.hint("rebalance", "order_month"), ["order_month"]
    )
    return store.read("valid_lines")


def sql_dump_and_restore(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Dump the shop to PostgreSQL scripts and restore typed tables from those scripts alone.

    The round trip verifies that a dump is complete before it is relied on. Returns each restored
    row as a SQL ``VALUES`` literal.
    """
    store = output_store(spark, output_dir)
    dump_folder = files.join(store.folder, DUMP)
    dump(read_shop(spark, source), dump_folder)
    restore(dump_folder, store)
    return union_by_name(
        store.read(table.name).select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("row_id"),
            row_literal(table).alias("row_literal"),
        )
        for table in SHOP_TABLES
    )
