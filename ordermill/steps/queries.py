"""Each step of the publishing jobs as a named query, listed in execution order."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.money import to_amount
from ordermill.functions.times import timestamp_literal
from ordermill.operators import lines, summaries
from ordermill.operators.checks import (
    compute_check_results,
    run_checks,
    standard_checks,
)
from ordermill.operators.frames import create_literal_df, row_counts
from ordermill.operators.outliers import Moments, outlier_details
from ordermill.plans.jobs import (
    FULL_REFRESH,
    INCREMENTAL,
    OUTLIER_REFRESH,
    configured_refresh,
)
from ordermill.plans.ledger import RunLedger, is_after_watermark
from ordermill.plans.queries import YEAR_END_RUN
from ordermill.plans.reports import (
    INCREMENTAL_LAYOUT,
    REFRESH_LAYOUT,
    read_report,
    write_report,
)
from ordermill.plans.runner import Destination, Job, run_job, run_on_store
from ordermill.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from ordermill.sources import files
from ordermill.sources.csv_files import read_csv_parts, write_csv_parts
from ordermill.sources.json_files import to_json_rows
from ordermill.sources.locations import (
    open_store,
    output_store,
    read_table,
    read_tables,
)
from ordermill.sources.shop import read_sales, read_shop

# Extraction


def scan_table(
    spark: SparkSession, source: str, table: str = ORDER_ITEMS.name
) -> DataFrame:
    """Read all rows of a table."""
    return open_store(spark, source).read(table)


def scan_query(
    spark: SparkSession,
    source: str,
    sql: str = "SELECT * FROM orders WHERE status <> 'cancelled'",
) -> DataFrame:
    """Run a SQL query against the source, as a job specification's source query would."""
    return open_store(spark, source).query(sql)


def extract_sources(spark: SparkSession, source: str) -> DataFrame:
    """Load the four source tables and return their row counts."""
    return row_counts(read_shop(spark, source).tables)


def last_success_watermark(spark: SparkSession, source: str) -> DataFrame:
    """Return the incremental job's watermark and the number of pending orders."""
    watermark = RunLedger(open_store(spark, source)).watermark()
    pending_orders = read_table(spark, source, ORDERS).filter(
        is_after_watermark(watermark)
    )
    return pending_orders.agg(
        timestamp_literal(watermark).alias("watermark"),
        F.count("*").alias("orders_waiting"),
    )


def scan_incremental(spark: SparkSession, source: str) -> DataFrame:
    """Read the orders that the next incremental run would process."""
    watermark = RunLedger(open_store(spark, source)).watermark()
    return read_table(spark, source, ORDERS).filter(is_after_watermark(watermark))


def resolve_name_column(spark: SparkSession, source: str) -> DataFrame:
    """Read customer names, using the ``name`` column if it exists."""
    return read_table(spark, source, CUSTOMERS).select("customer_id", "customer_name")


# Order line filtering, joins and pricing


def filter_status(spark: SparkSession, source: str) -> DataFrame:
    """Keep the orders that are not cancelled."""
    return read_table(spark, source, ORDERS).filter(lines.STANDARD_RULE.order_counts)


def filter_quantity(spark: SparkSession, source: str) -> DataFrame:
    """Keep the items whose quantity is within the cap."""
    return read_table(spark, source, ORDER_ITEMS).filter(lines.STANDARD_RULE.within_cap)


def join_items_orders(spark: SparkSession, source: str) -> DataFrame:
    """Join items to orders to add customer, date and status, without filtering on them."""
    return lines.with_orders(*read_tables(spark, source, ORDER_ITEMS, ORDERS))


def join_lines_products(spark: SparkSession, source: str) -> DataFrame:
    """Join items to products to add category and current price."""
    priced_items = lines.with_prices(*read_tables(spark, source, ORDER_ITEMS, PRODUCTS))
    return priced_items.select(*ORDER_ITEMS.columns, "category", "unit_price")


def line_total(spark: SparkSession, source: str) -> DataFrame:
    """Compute each item's exact line total as quantity times current price."""
    priced_items = lines.with_prices(*read_tables(spark, source, ORDER_ITEMS, PRODUCTS))
    return priced_items.select("item_id", "line_total")


def valid_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return the joined, priced and filtered lines that are the input to every summary."""
    return lines.valid_lines(read_sales(spark, source)).select(*lines.LINE_COLUMNS)


# Customer aggregations


def orders_per_customer(spark: SparkSession, source: str) -> DataFrame:
    """Count distinct orders per customer."""
    return _get_customer_totals(spark, source).select("customer_id", "total_orders")


def revenue_per_customer(spark: SparkSession, source: str) -> DataFrame:
    """Sum revenue per customer."""
    return _get_customer_totals(spark, source).select("customer_id", "total_revenue")


def avg_order_value(spark: SparkSession, source: str) -> DataFrame:
    """Compute the average order value per customer."""
    return _get_customer_totals(spark, source).select("customer_id", "avg_order_value")


def revenue_per_category(spark: SparkSession, source: str) -> DataFrame:
    """Sum revenue per customer and category."""
    grouped = lines.valid_lines(read_sales(spark, source)).groupBy(
        "customer_id", "category"
    )
    return grouped.agg(to_amount(F.sum("cents")).alias("category_revenue"))


def sort_category_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Sort category revenue by customer, then by revenue descending."""
    revenue = revenue_per_category(spark, source)
    return revenue.orderBy("customer_id", F.desc("category_revenue"), "category")


def top_category(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's highest-revenue category."""
    return join_top_category(spark, source).select("customer_id", "top_category")


def join_top_category(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's totals with their top category."""
    profiles = summaries.with_revenue(
        summaries.customer_profiles(read_sales(spark, source))
    )
    return profiles.select(
        "customer_id", "total_orders", "total_revenue", "top_category"
    )


def join_customer_names(spark: SparkSession, source: str) -> DataFrame:
    """Join customer names to the totals, dropping rows with no matching customer."""
    return summaries.named_customer_totals(read_shop(spark, source))


def project_rename(spark: SparkSession, source: str) -> DataFrame:
    """Return the customer summary in its output schema, without validating or publishing it."""
    return summaries.customer_summary(read_shop(spark, source))


# Outliers


def revenue_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute the mean and sample standard deviation of customer revenue."""
    stats = Moments.of(_get_customer_totals(spark, source))
    schema = "customers bigint, mean_revenue double, stddev_revenue double"
    return create_literal_df(spark, [(stats.count, stats.mean, stats.stddev)], schema)


def flag_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Flag customers whose revenue is more than three standard deviations above the mean."""
    flagged = summaries.with_outlier_flag(_get_customer_totals(spark, source))
    return flagged.select("customer_id", "total_revenue", "is_outlier")


def outlier_rows(spark: SparkSession, source: str) -> DataFrame:
    """Return the outliers among known customers, as listed in a quality report."""
    return outlier_details(summaries.flagged_customer_totals(read_shop(spark, source)))


def records_to_json(spark: SparkSession, source: str) -> DataFrame:
    """Serialize the outlier rows to the JSON objects used in a quality report."""
    return to_json_rows(outlier_rows(spark, source))


# Validation


def check_no_nulls(spark: SparkSession, source: str) -> DataFrame:
    """Count summary rows with a null ID or name."""
    return _run_summary_check(spark, source, "No Nulls")


def check_revenue_positive(spark: SparkSession, source: str) -> DataFrame:
    """Count summary rows whose revenue is not positive."""
    return _run_summary_check(spark, source, "Revenue > 0")


def check_unique_ids(spark: SparkSession, source: str) -> DataFrame:
    """Count summary rows with a duplicate customer ID."""
    return _run_summary_check(spark, source, "Unique IDs")


def check_orders_positive(spark: SparkSession, source: str) -> DataFrame:
    """Count summary rows with no orders."""
    return _run_summary_check(spark, source, "Orders > 0")


def validate_strict(spark: SparkSession, source: str) -> DataFrame:
    """Run all four checks and raise an error naming the first failure, if any."""
    validation = run_checks(
        project_rename(spark, source), FULL_REFRESH.key, FULL_REFRESH.checks
    )
    validation.require_passed()
    return validation.as_table(spark)


def validate_gate(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Run the outlier refresh and return its check results with a ``published`` flag."""
    destination = Destination.in_folder(spark, output_dir)
    result = run_job(OUTLIER_REFRESH, read_shop(spark, source), destination)
    return result.verdict.as_table(spark).withColumn(
        "published", F.lit(result.published)
    )


def check_empty_input(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Run the incremental job twice after the last order date; the second run publishes nothing."""
    shop = read_shop(spark, source)
    destination = Destination.in_folder(spark, output_dir)
    last_order_date = shop.orders.agg(F.max("order_date")).first()[0] or YEAR_END_RUN
    run_time = datetime.combine(last_order_date, datetime.max.time())
    runs = [run_job(INCREMENTAL, shop, destination, lambda: run_time) for _ in range(2)]
    rows = [(n, run.rows_loaded, run.published) for n, run in enumerate(runs, start=1)]
    return create_literal_df(
        spark, rows, "run int, rows_loaded bigint, published boolean"
    )


# Reporting


def report_summary(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Run the outlier refresh and return its quality report."""
    return _run_and_read_report(spark, source, output_dir, OUTLIER_REFRESH)


def iso_timestamp(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Return the ISO 8601 timestamp and row count from the outlier refresh report."""
    header_columns = [REFRESH_LAYOUT.time, REFRESH_LAYOUT.rows]
    return report_summary(spark, source, output_dir).select(header_columns).distinct()


def cast_report_values(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Return the outlier refresh report's counts, check results and revenues as typed values."""
    return report_summary(spark, source, output_dir).drop(REFRESH_LAYOUT.time)


def report_incremental(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Return the quality report for orders since the last successful run in the source ledger."""
    return _run_and_read_report(spark, source, output_dir, INCREMENTAL)


def report_configured(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Run a configured refresh and return its quality report."""
    job = configured_refresh("customer_totals", "customer_totals.csv")
    return _run_and_read_report(spark, source, output_dir, job)


# Loading


def sink_table_replace(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite a table with the product summary, and read it back."""
    store = output_store(spark, output_dir)
    store.replace(
        "product_totals", summaries.product_summary(read_sales(spark, source))
    )
    return store.read("product_totals")


def sink_table_append(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Append the new orders' revenue to a wider table by column name, and read it back."""
    shop = read_sales(spark, source)
    store = output_store(spark, output_dir)
    store.append("product_loads", summaries.product_summary(shop), "all-orders")
    new_sales = summaries.product_summary(
        shop.narrowed_to(scan_incremental(spark, source))
    )
    store.append(
        "product_loads", new_sales.select("total_revenue", "product_id"), "new-orders"
    )
    return store.read("product_loads")


def sink_csv(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Write the product summary as a folder of CSV files, and read it back."""
    summary = summaries.product_summary(read_sales(spark, source))
    path = files.join(output_store(spark, output_dir).folder, "product_totals.csv")
    write_csv_parts(summary, path)
    return read_csv_parts(spark, path, summary.schema)


def sink_json_report(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Write a JSON quality report for the product summary, and read it back."""
    summary = summaries.product_summary(read_sales(spark, source))
    validation = run_checks(summary, "product_id", standard_checks("product"))
    path = files.join(
        output_store(spark, output_dir).folder, "product_quality_report.json"
    )
    write_report(summary, 0, validation, INCREMENTAL_LAYOUT, path, YEAR_END_RUN)
    return read_report(spark, path, INCREMENTAL_LAYOUT).drop(
        "customer_id", "total_revenue"
    )


def run_ledger(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Run the incremental job with its own ledger and return the recorded runs."""
    destination = Destination.in_folder(spark, output_dir)
    run_job(INCREMENTAL, read_shop(spark, source), destination, lambda: YEAR_END_RUN)
    return RunLedger(destination.store).runs()


def _get_customer_totals(spark: SparkSession, source: str) -> DataFrame:
    return summaries.with_revenue(summaries.customer_totals(read_sales(spark, source)))


def _run_summary_check(spark: SparkSession, source: str, label: str) -> DataFrame:
    checks = [check for check in FULL_REFRESH.checks if check.label == label]
    return compute_check_results(
        project_rename(spark, source), FULL_REFRESH.key, checks
    )


def _run_and_read_report(
    spark: SparkSession, source: str, output_dir: str | None, job: Job
) -> DataFrame:
    destination = Destination.in_folder(spark, output_dir)
    reporting_job = replace(job, skip_empty=False)
    run_on_store(
        reporting_job, open_store(spark, source), destination, lambda: YEAR_END_RUN
    )
    return read_report(
        spark, files.join(destination.folder, job.report_path), job.report_layout
    )
