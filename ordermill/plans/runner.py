"""Shared runner for all publishing jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordermill.functions.times import timestamp_literal
from ordermill.operators.checks import Check, ValidationResult, run_checks
from ordermill.operators.outliers import materialize_with_outlier_count
from ordermill.plans.ledger import FAILED, SUCCESS, RunLedger, is_after_watermark
from ordermill.plans.reports import ReportLayout, write_report
from ordermill.session import run_concurrently
from ordermill.sources import files
from ordermill.sources.csv_files import write_csv_file, write_csv_parts
from ordermill.sources.folder import FolderStore
from ordermill.sources.locations import output_store
from ordermill.sources.shop import Shop
from ordermill.sources.store import Store

log = logging.getLogger(__name__)

Clock = Callable[[], datetime]


@dataclass(frozen=True)
class Job:
    """A job definition: its aggregation, validation checks and output names.

    An ``incremental`` job summarises only orders dated after the last successful run in its ledger
    and appends the result; other jobs overwrite their table. A ``strict`` job raises on a failed
    check instead of returning the validation result. With ``skip_empty``, an empty summary leaves
    the table, CSV and report unchanged. ``start_column`` adds the run's start time to every row.
    """

    summarise: Callable[[Shop], DataFrame]
    checks: tuple[Check, ...]
    table: str
    csv_path: str | None = None
    key: str = "customer_id"
    report_layout: ReportLayout | None = None
    report_path: str = "quality_report.json"
    ledger_table: str | None = None
    start_column: str | None = None
    incremental: bool = False
    strict: bool = False
    skip_empty: bool = False

    def __post_init__(self) -> None:
        if not self.checks:
            raise ValueError("a job needs at least one check")
        if self.incremental and not self.ledger_table:
            raise ValueError("an incremental job needs a ledger")


@dataclass(frozen=True)
class Destination:
    """A job's output locations: ``store`` for tables and ledger, ``folder`` for CSV and report.

    The CSV is written as a folder of part files, or with ``single_csv`` as one file sorted by key.
    """

    store: Store
    folder: str
    single_csv: bool = False

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str | None) -> Destination:
        """Create a destination in ``folder``, or in a temporary folder for a dry run."""
        store = output_store(spark, folder)
        return cls(store, store.folder)

    @classmethod
    def beside(
        cls, source: Store, folder: str, single_csv: bool = False
    ) -> Destination:
        """Create a destination that writes tables back to the source database or catalog.

        Source folders are read-only, so for those the tables are written to ``folder``.
        """
        store = (
            FolderStore(source.spark, folder)
            if isinstance(source, FolderStore)
            else source
        )
        return cls(store, folder, single_csv)


@dataclass(frozen=True)
class RunResult:
    """The result of a run, whether or not it was published."""

    summary: DataFrame
    verdict: ValidationResult
    rows_extracted: dict[str, int]
    published: bool

    @property
    def rows_loaded(self) -> int:
        return self.verdict.rows_checked if self.published else 0


def run_job(
    job: Job, shop: Shop, destination: Destination, clock: Clock = datetime.now
) -> RunResult:
    """Compute and validate the summary, write the report, and publish if all checks pass.

    Appends are idempotent because each delta is keyed by its starting watermark. If a run stops
    before updating the ledger, the next run gets the same watermark and overwrites that delta.
    """
    start = clock()
    if not job.ledger_table:
        return _run_stages(job, shop, destination, start, watermark=None)

    ledger = RunLedger(destination.store, job.ledger_table)
    try:
        watermark = ledger.watermark() if job.incremental else None
        result = _run_stages(job, shop, destination, start, watermark)
    except Exception:
        ledger.record(start, clock(), 0, FAILED)
        raise
    ledger.record(
        start, clock(), result.rows_loaded, SUCCESS if result.verdict.passed else FAILED
    )
    return result


def run_on_store(
    job: Job, source: Store, destination: Destination, clock: Clock = datetime.now
) -> RunResult:
    """Run ``job`` on the tables in ``source``. The first run resumes from any ledger there."""
    setup_actions = [partial(Shop.from_store, source)]
    if job.ledger_table:
        setup_actions.append(
            partial(RunLedger(destination.store, job.ledger_table).take_over, source)
        )
    shop, *_ = run_concurrently(source.spark, setup_actions)
    return run_job(job, shop, destination, clock)


def _run_stages(
    job: Job,
    shop: Shop,
    destination: Destination,
    start: datetime,
    watermark: datetime | None,
) -> RunResult:
    spark = destination.store.spark
    if watermark:
        log.info("%s: taking orders dated after %s", job.table, watermark)
        shop = shop.with_orders(is_after_watermark(watermark))

    def summarise() -> tuple[DataFrame, int]:
        summary = job.summarise(shop.narrowed_to(shop.orders) if watermark else shop)
        audit_columns = (
            {job.start_column: timestamp_literal(start)} if job.start_column else {}
        )
        return materialize_with_outlier_count(summary.withColumns(audit_columns))

    rows_extracted, (summary, outlier_count) = run_concurrently(
        spark, [shop.sizes, summarise]
    )
    for source, count in rows_extracted.items():
        log.info("%s: extracted %d rows from %s", job.table, count, source)

    validation = run_checks(summary, job.key, job.checks)
    log.info("%s: summarised into %d rows", job.table, validation.rows_checked)
    for outcome in validation.outcomes:
        level = logging.INFO if outcome.passed else logging.ERROR
        log.log(
            level,
            "%s: %d rows violate %r",
            job.table,
            outcome.violations,
            outcome.check_name,
        )
    if job.skip_empty and not validation.rows_checked:
        log.warning("%s: the summary is empty; the outputs stay as they are", job.table)
        return RunResult(summary, validation, rows_extracted, published=False)

    writes = []
    if job.report_layout:
        path = files.join(destination.folder, job.report_path)
        report = partial(
            write_report,
            summary,
            outlier_count,
            validation,
            job.report_layout,
            path,
            start,
        )
        writes.append(report)
    if validation.passed:
        writes.append(partial(_publish, job, summary, destination, watermark))
    run_concurrently(spark, writes)

    if job.strict:
        validation.require_passed()
    result = RunResult(summary, validation, rows_extracted, published=validation.passed)
    log.info("%s: loaded %d rows", job.table, result.rows_loaded)
    return result


def _publish(
    job: Job, summary: DataFrame, destination: Destination, watermark: datetime | None
) -> None:
    """Write the table before the CSV, so rows the table rejects are never exported."""
    if watermark:
        destination.store.append(
            job.table, summary, f"after-{watermark:%Y%m%d-%H%M%S-%f}"
        )
    else:
        destination.store.replace(job.table, summary)
    if job.csv_path:
        _write_csv(job, summary, destination)


def _write_csv(job: Job, summary: DataFrame, destination: Destination) -> None:
    path = files.join(destination.folder, job.csv_path)
    if destination.single_csv:
        write_csv_file(summary, path, order_by=job.key)
    else:
        write_csv_parts(summary, path)
