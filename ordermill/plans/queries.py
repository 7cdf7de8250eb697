"""The publishing jobs, exposed as named queries.

Each takes the location of the shop's tables. Without an ``output_dir``, outputs are temporary and
last only as long as the Spark application.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta
from itertools import chain, repeat
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ordermill.operators.checks import run_checks, standard_checks
from ordermill.operators.outliers import materialize_with_outlier_count
from ordermill.operators.summaries import flagged_customer_totals
from ordermill.plans.config import Config, run_configured
from ordermill.plans.jobs import FULL_REFRESH, INCREMENTAL, OUTLIER_REFRESH
from ordermill.plans.ledger import RunLedger, run_history
from ordermill.plans.replay import replay_runs
from ordermill.plans.reports import REFRESH_LAYOUT, read_report, write_report
from ordermill.plans.runner import Destination, RunResult, run_job, run_on_store
from ordermill.plans.spec import JobSpec
from ordermill.schemas import ORDER_CHANGES
from ordermill.sources import files
from ordermill.sources.csv_files import read_csv_file, write_csv_file
from ordermill.sources.locations import open_store, output_store, read_table
from ordermill.sources.shop import read_shop

SPECS_DIR = Path(__file__).with_name("specs")

YEAR_END_RUN = datetime(2025, 1, 1, 6)


def customer_analytics(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each customer's order count, revenue, average order value and top category.

    Downstream consumers rely on this table, so a failed check raises an error before anything is
    written. Overwrites the table and its CSV, and returns the table: one row per known customer
    with a valid order line.
    """
    destination = Destination.in_folder(spark, output_dir)
    run_job(FULL_REFRESH, read_shop(spark, source), destination)
    return destination.store.read(FULL_REFRESH.table)


def customer_analytics_outliers(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the customer summary with a revenue outlier flag and a quality report.

    The flag marks accounts that would distort an average; flagged rows are kept. The report is
    always written, but the table and CSV only if the checks pass. Returns the summary either way.
    """
    destination = Destination.in_folder(spark, output_dir)
    return run_job(OUTLIER_REFRESH, read_shop(spark, source), destination).summary


def customer_analytics_incremental(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Append customer totals for orders dated after the last successful run.

    The cost of a nightly run scales with that day's orders rather than the full history. Totals and
    outliers cover only the new orders, so a customer gets one row for each run in which they have
    sales. Records the run in the ledger and returns the run's summary.
    """
    destination = Destination.in_folder(spark, output_dir)
    return run_on_store(INCREMENTAL, open_store(spark, source), destination).summary


def customer_analytics_configured(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the flagged customer totals to the targets named in a configuration file.

    This lets one job serve several environments. The query uses the example configuration with
    ``source`` and ``output_dir`` as overrides; the ``configured`` command accepts any other file.
    An empty summary leaves existing outputs unchanged.
    """
    config = _load_config(source, output_store(spark, output_dir).folder)
    [result] = run_configured(spark, config, [config.refresh])
    return result.summary


def chained_refresh_and_append(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Run a refresh, an append and a second refresh, and return the table the first two share.

    The outlier refresh overwrites that table and the incremental job appends to it, with nulls for
    the average order value and top category, which it does not compute. The configured refresh runs
    last and writes separate outputs.
    """
    config = _load_config(source, output_store(spark, output_dir).folder)
    refresh_result, *_ = run_configured(spark, config, config.chain)
    store = Destination.beside(open_store(spark, source), config.output_dir).store
    # After a failed refresh, the table is missing or has only the incremental job's columns.
    empty_summary = refresh_result.summary.limit(0)
    if not store.exists(OUTLIER_REFRESH.table):
        return empty_summary
    return empty_summary.unionByName(
        store.read(OUTLIER_REFRESH.table), allowMissingColumns=True
    )


def pipeline_from_spec(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    spec: Path = SPECS_DIR / "completed_product_sales.json",
) -> DataFrame:
    """Run the job defined by a JSON specification and return its summary.

    A specification defines the source queries, filters, checks and targets, so a new use case needs
    only a new file. The summary is returned even if failed checks prevent it from being published.
    """
    return _run_spec(spark, source, output_dir, spec).summary


def customer_analytics_from_spec(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Append new customer sales, as defined by a JSON specification.

    The target has its own ledger, so other jobs do not advance its watermark. The first run loads
    every order dated after 2000-01-01. Returns the run's flagged totals.
    """
    return pipeline_from_spec(
        spark, source, output_dir, SPECS_DIR / "new_customer_sales.json"
    )


def product_analytics(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Append each product's new orders, units and revenue, as defined by a JSON specification.

    Reuses the customer jobs' runner, checks and ledger. Products are keyed by id because names are
    not unique. Returns one row per product sold in the run.
    """
    return pipeline_from_spec(
        spark, source, output_dir, SPECS_DIR / "new_product_sales.json"
    )


def spec_query_sources(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Publish totals for 2024 retail customers, selected entirely by a specification's SQL.

    The segment covers customers with a city, their orders that are past processing, and quantities
    up to 20. The table and CSV are overwritten, and no ledger is kept. Buyers outside the segment
    still count towards the outlier threshold.
    """
    return pipeline_from_spec(
        spark, source, output_dir, SPECS_DIR / "retail_customers_2024.json"
    )


def spec_validation_checks(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Validate a mailing list against its specification's checks and return each check's result.

    A row violates a check when the condition is false or null. ``first_customer_id`` identifies a
    failing row to investigate. The list is published only if every check passes.
    """
    check_results = _run_spec(
        spark, source, output_dir, SPECS_DIR / "mailing_list.json"
    ).verdict
    return check_results.as_table(spark).withColumnRenamed(
        "first_id", "first_customer_id"
    )


def quality_report_summary(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    report_time: datetime = datetime(2025, 1, 1, 6, 0, 0, 250_000),
) -> DataFrame:
    """Write the flagged summary's JSON quality report and return one row per outlier in it.

    Monitoring consumes this file, so the result is read back from it with an explicit schema. The
    timestamp, counts and check results repeat on every row. If there are no outliers, a single row
    with a null customer is returned.
    """
    summary, outlier_count = materialize_with_outlier_count(
        flagged_customer_totals(read_shop(spark, source))
    )
    check_results = run_checks(summary, "customer_id", standard_checks())
    path = files.join(
        output_store(spark, output_dir).folder, OUTLIER_REFRESH.report_path
    )
    write_report(
        summary, outlier_count, check_results, REFRESH_LAYOUT, path, report_time
    )
    return read_report(spark, path, REFRESH_LAYOUT)


def customer_csv_export(
    spark: SparkSession, source: str, output_dir: str | None = None
) -> DataFrame:
    """Export the flagged customer totals as one sorted CSV file and return its numbered records.

    The file is for spreadsheets and other tools that cannot read a directory of part files. Reading
    it back shows that names with commas, quotes, line breaks or surrounding spaces round-trip.
    """
    summary = flagged_customer_totals(read_shop(spark, source))
    path = files.join(output_store(spark, output_dir).folder, "customer_export.csv")
    write_csv_file(summary, path, order_by="customer_id")
    return read_csv_file(spark, path, summary.schema)


def run_ledger_history(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    start: datetime = YEAR_END_RUN,
    end: datetime = YEAR_END_RUN + timedelta(minutes=5),
) -> DataFrame:
    """Record an incremental run, then list every run with its watermark and prior failures.

    The run is recorded with the given ``start`` and ``end`` in a copy of the source's ledger.
    ``failures_before`` counts the failed runs since the last success, which shows how long new
    orders went unprocessed.
    """
    destination = Destination.in_folder(spark, output_dir)
    timestamps = chain([start], repeat(end))
    run_on_store(
        INCREMENTAL, open_store(spark, source), destination, lambda: next(timestamps)
    )
    return run_history(RunLedger(destination.store).runs())


def ledger_replay(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    now: datetime = YEAR_END_RUN,
) -> DataFrame:
    """Rebuild a lost incremental table by replaying the ledger, plus a catch-up run at ``now``.

    Each batch is validated and reported as in its original run, but the orders are read only once.
    The ledger is left unchanged. Returns each run's row count, revenue, outliers and check result.
    """
    start_times = RunLedger(open_store(spark, source)).successful_starts()
    shop = read_shop(spark, source)
    changes = read_table(spark, source, ORDER_CHANGES)
    return replay_runs(
        shop, changes, [*start_times, now], output_store(spark, output_dir)
    )


def _load_config(source: str, output_dir: str) -> Config:
    config = Config.load(SPECS_DIR / "refresh_config.json")
    log_file = files.join(output_dir, Path(config.log_file).name)
    return replace(config, db_url=source, output_dir=output_dir, log_file=log_file)


def _run_spec(
    spark: SparkSession, source: str, output_dir: str | None, path: Path
) -> RunResult:
    spec = JobSpec.load(path)
    return spec.run(open_store(spark, source), Destination.in_folder(spark, output_dir))
