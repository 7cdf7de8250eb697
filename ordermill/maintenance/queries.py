"""Maintenance jobs exposed as named queries.

Each job initialises any missing tables in ``output_dir`` from the source, then applies the source's
file drop or change log as a batch. Batches are identified by a fingerprint of their rows, so
duplicates are skipped and new ones are applied. Without an ``output_dir``, the job is a dry run
that writes to temporary tables scoped to the application.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.maintenance.corrections import CorrectedTotals
from ordermill.maintenance.drops import MergedTable, merge_file_drop
from ordermill.maintenance.monthly import MonthlyRevenue
from ordermill.maintenance.order_book import OrderCdcTable
from ordermill.maintenance.prices import PricedSummary
from ordermill.maintenance.running_totals import RunningTotals, split_into_periods
from ordermill.operators.changes import build_status_periods
from ordermill.operators.fingerprints import fingerprint
from ordermill.operators.lines import sold_items
from ordermill.plans.jobs import MERGED_REFRESH
from ordermill.plans.runner import Destination, run_job
from ordermill.schemas import CUSTOMERS, ORDER_CHANGES, ORDERS, PRODUCTS
from ordermill.session import run_concurrently
from ordermill.sources.folder import FolderStore
from ordermill.sources.locations import output_store, read_table, read_tables
from ordermill.sources.shop import read_file_drop, read_sales, read_shop


def customers_upsert(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert customers from a file drop and return every customer with its merge action.

    Rows that violate a constraint or reuse another customer's email are quarantined.
    Customers are never deleted.
    """
    customers_df, raw_df = read_tables(spark, source, CUSTOMERS, CUSTOMERS.raw)
    target = MergedTable(output_store(spark, output_dir), CUSTOMERS)
    batch = fingerprint(raw_df)
    target.table.start_from(customers_df)
    target.merge(raw_df, batch, parents={})
    return target.with_actions(batch)


def shop_drop_merge(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a file drop into all four stored tables, then publish customer totals.

    Raw rows are upserted by id, parent tables first, and rows that violate a constraint are
    quarantined. The totals are always returned, but published only if their checks pass.
    """
    store = output_store(spark, output_dir)
    shop = merge_file_drop(
        read_file_drop(spark, source), read_shop(spark, source), store
    )
    return run_job(MERGED_REFRESH, shop, Destination(store, store.folder)).summary


def price_change_restatement(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a file drop's prices into the catalogue and restate revenue for affected customers.

    Revenue uses current prices, so an update changes historical totals and possibly the top
    category. Returns the old and new values of both. Invalid and conflicting prices are quarantined.
    """
    shop = read_sales(spark, source)
    price_list_df = read_table(spark, source, PRODUCTS.raw)
    summary = PricedSummary(output_store(spark, output_dir))
    batch = fingerprint(price_list_df)
    summary.start_from(sold_items(shop), shop.products)
    summary.merge(price_list_df, sold_items(shop), batch)
    return summary.restatement(batch)


def orders_merge_changes(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    num_batches: int = 2,
) -> DataFrame:
    """Apply the order change log in separately committed batches, so an interrupted run can resume.

    The highest change id for each order takes precedence, regardless of arrival order or
    duplicates. Returns the non-deleted orders, each with its last applied change id.
    """
    orders_df, changes_df = read_tables(spark, source, ORDERS, ORDER_CHANGES)
    cdc_table = OrderCdcTable(output_store(spark, output_dir))
    batch = fingerprint(changes_df)
    cdc_table.start_from(orders_df)
    min_id, max_id = (
        changes_df.agg(F.min("change_id"), F.max("change_id")).fillna(0).first()
    )
    boundaries = [
        min_id + (max_id - min_id) * i // num_batches for i in range(1, num_batches)
    ]
    for i, predicate in enumerate(_range_predicates("change_id", boundaries)):
        cdc_table.merge(
            changes_df.filter(predicate), f"{batch}-{i + 1}-of-{num_batches}"
        )
    return cdc_table.orders()


def order_status_history(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Store each order's status history with validity periods (SCD Type 2).

    The orders table holds only current state, while this table supports point-in-time queries.
    Changes that leave the status unchanged do not start a new period.
    """
    periods_df = build_status_periods(read_table(spark, source, ORDER_CHANGES))
    store = output_store(spark, output_dir)
    store.replace("order_status_history", periods_df.drop("next_status"))
    return store.read("order_status_history")


def customer_totals_upsert(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    batch_ends: Sequence[date] = (
        date(2024, 9, 30),
        date(2024, 10, 31),
        date(2024, 11, 30),
    ),
) -> DataFrame:
    """Upsert per-customer running totals, one period of orders at a time.

    Unlike appended deltas, the table always matches a full refresh, and a batch updates only
    affected customers. Periods end on ``batch_ends``, followed by one open-ended period. A
    reprocessed period counts once, in its latest state, even if its orders or bounds have changed.
    """
    shop = read_sales(spark, source)
    periods = split_into_periods(batch_ends)
    totals = RunningTotals(output_store(spark, output_dir))
    # Replay the last closed period to simulate at-least-once delivery.
    for period in [*periods, *periods[-2:-1]]:
        totals.merge(shop, period)
    return totals.table.read()


def late_change_corrections(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Correct customer totals for orders that were cancelled, reopened, moved or deleted.

    Incremental runs never reprocess an order, so the totals would otherwise stay stale until
    a full refresh. Returns the old and new totals for affected customers.
    """
    shop = read_sales(spark, source)
    store = output_store(spark, output_dir)
    totals = CorrectedTotals(store)
    _, (cdc_table, batch) = run_concurrently(
        spark,
        [lambda: totals.start_from(shop), lambda: _merge_change_log(store, source)],
    )
    for pending_batch, revisions_df in cdc_table.revisions_missing_from(totals.table):
        totals.correct(shop, revisions_df, pending_batch)
    return totals.adjustments(batch)


def monthly_backfill(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the monthly revenue partitions affected by order changes.

    The result matches a full rebuild without reprocessing all history. Returns the full table,
    by month and category, with the rebuilt rows flagged.
    """
    shop = read_sales(spark, source)
    store = output_store(spark, output_dir)
    revenue = MonthlyRevenue(store)
    _, (cdc_table, batch) = run_concurrently(
        spark,
        [lambda: revenue.start_from(shop), lambda: _merge_change_log(store, source)],
    )
    for pending_batch, revisions_df in cdc_table.revisions_missing_from(revenue.table):
        revenue.backfill(
            replace(shop, orders=cdc_table.orders()), revisions_df, pending_batch
        )
    return revenue.with_rebuilt_flag(batch)


def _merge_change_log(store: FolderStore, source: str) -> tuple[OrderCdcTable, str]:
    """Apply the source's change log to the stored orders and return the table and batch id."""
    orders_df, changes_df = read_tables(store.spark, source, ORDERS, ORDER_CHANGES)
    cdc_table = OrderCdcTable(store)
    batch = fingerprint(changes_df)
    cdc_table.start_from(orders_df)
    cdc_table.merge(changes_df, batch)
    return cdc_table, batch


def _range_predicates(column: str, upper_bounds: Sequence[date | int]) -> list[Column]:
    """Return a range predicate per inclusive upper bound, plus one for values above the last."""
    value = F.col(column)
    exceeds_bound = [
        F.lit(True),
        *(value > F.lit(bound) for bound in upper_bounds),
        F.lit(False),
    ]
    return [
        above_lower & ~above_upper
        for above_lower, above_upper in pairwise(exceeds_bound)
    ]
