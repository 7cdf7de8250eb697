"""Audits exposed as named queries. Each takes the location of the source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermill.audits import drift, drop, losses, orders, watermarks
from ordermill.schemas import (
    CUSTOMERS,
    ORDER_CHANGES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RUN_LEDGER,
)
from ordermill.sources.locations import output_store, read_table, read_tables
from ordermill.sources.shop import read_file_drop, read_sales, read_shop


def audit_not_null(spark: SparkSession, source: str) -> DataFrame:
    """Count the nulls in every required column of a file drop.

    Columns without nulls are listed too, so a missing result cannot be mistaken for a pass. Empty
    strings are not treated as null.
    """
    return drop.count_nulls(read_file_drop(spark, source))


def audit_unique_key(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate ids and emails in a file drop.

    Duplicate keys cause join fan-out. If ``distinct_rows`` is 1, the same row was redelivered;
    otherwise the rows conflict and need manual resolution.
    """
    return drop.find_duplicate_keys(read_file_drop(spark, source))


def audit_foreign_key(spark: SparkSession, source: str) -> DataFrame:
    """List orphaned customer, order and product foreign keys in a file drop.

    The summaries' joins would silently drop these rows. Returns one row per missing id, with the
    number of rows that reference it.
    """
    return drop.find_orphaned_foreign_keys(read_file_drop(spark, source))


def audit_positive(spark: SparkSession, source: str) -> DataFrame:
    """List a file drop's prices and quantities that are zero or negative.

    They would silently understate revenue. Prices are checked after rounding to cents. Unparseable
    values are reported by ``audit_types``.
    """
    return drop.find_non_positive_values(
        read_file_drop(spark, source, PRODUCTS, ORDER_ITEMS)
    )


def audit_allowed_values(spark: SparkSession, source: str) -> DataFrame:
    """List raw orders with an invalid status, which could bypass the cancellation filter.

    Statuses are matched exactly, so an order marked ``Cancelled`` counts as a sale. A correction is
    suggested when only case or leading or trailing spaces are wrong.
    """
    return drop.find_disallowed_values(
        read_table(spark, source, ORDERS.raw), ORDERS, "status"
    )


def audit_types(spark: SparkSession, source: str) -> DataFrame:
    """List a file drop's values that violate their declared type or length.

    Returns one row per violation, with the full raw value, so that the sender can find and correct
    it before a load quarantines the row.
    """
    return drop.find_type_violations(read_file_drop(spark, source))


def audit_distribution_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure distribution drift between a file drop and the stored tables.

    Catches errors that violate no constraint, such as prices in the wrong unit. Returns one row per
    compared column. Recent orders naturally differ from the full history, so monitor how the
    stability index changes between drops.
    """
    file_drop = read_file_drop(spark, source)
    return drift.compute_distribution_drift(
        dict(zip(file_drop, read_tables(spark, source, *file_drop))), file_drop
    )


def audit_order_consistency(
    spark: SparkSession, source: str, today: date = date(2024, 12, 31)
) -> DataFrame:
    """List orders that are empty, have implausible dates, or are excluded from every summary.

    These orders violate no constraint, but are missed by the jobs or counted in the wrong period.
    Returns one row per order and problem. Orders dated after ``today`` are flagged as future-dated.
    """
    tables = read_tables(spark, source, ORDERS, ORDER_ITEMS, CUSTOMERS)
    return orders.find_implausible_orders(*tables, today)


def duplicate_orders(spark: SparkSession, source: str) -> DataFrame:
    """List orders that were resubmitted under a new id.

    Duplicates inflate a customer's order count and revenue. Two orders are duplicates if customer,
    date and all lines match, regardless of line ordering. Cancelled orders are ignored, and the
    lowest id is treated as the original.
    """
    return orders.find_resubmitted_orders(
        *read_tables(spark, source, ORDERS, ORDER_ITEMS)
    )


def order_export_diff(
    spark: SparkSession, source: str, period_start: date = date(2024, 11, 1)
) -> DataFrame:
    """Reconcile a raw orders export with the stored orders before loading it.

    Lists the orders that are ``new`` or ``changed``, in ``conflict`` within the export, or
    ``missing`` from it despite being dated on or after ``period_start``.
    """
    return orders.reconcile_order_export(
        *read_tables(spark, source, ORDERS, ORDERS.raw), period_start
    )


def excluded_lines(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the order lines that the customer summary drops, with reason and value.

    Excluded and summarised lines together account for all order lines, so this table explains a
    total that is lower than expected.
    """
    store = output_store(spark, output_dir)
    store.replace("excluded_lines", losses.find_dropped_lines(read_shop(spark, source)))
    return store.read("excluded_lines")


def revenue_control_totals(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each month's gross order value with published revenue, by line outcome.

    Returns one row per month and outcome. Compare these totals with the shop's accounts at
    month-end close.
    """
    return losses.compute_control_totals(read_shop(spark, source))


def customers_without_revenue(spark: SparkSession, source: str) -> DataFrame:
    """List the registered customers excluded from the summary, with the reason.

    They have no orders, only cancelled orders, or only orders without a valid line. Together with
    the summarised customers they account for the whole customer table.
    """
    return losses.find_dropped_customers(read_shop(spark, source))


def stage_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the rows remaining after each stage of the full refresh.

    Joins and filters drop rows silently. An unusually large decrease identifies the stage to
    investigate.
    """
    return losses.count_rows_per_stage(read_shop(spark, source))


def watermark_gap_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count how many times the incremental job has loaded each recently inserted order.

    The job filters on order date rather than insert time, so an order can be ``missed`` or
    ``repeated`` as well as loaded ``once`` or still ``pending``. Its revenue shows what a full
    refresh would correct.
    """
    logs = read_tables(spark, source, ORDER_CHANGES, RUN_LEDGER)
    return watermarks.count_loads_per_order(read_sales(spark, source), *logs)
