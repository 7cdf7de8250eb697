"""The run ledger, which records job runs and provides the watermark for incremental loads."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.times import timestamp_literal
from ordermill.operators.frames import create_literal_df
from ordermill.schemas import RUN_LEDGER
from ordermill.sources.store import Store

SUCCESS = "success"
FAILED = "failed"

# The watermark for a job with no successful runs.
INITIAL_WATERMARK = datetime(2000, 1, 1)


@dataclass(frozen=True)
class RunLedger:
    """An append-only table with one row per run, created by the first run."""

    store: Store
    table: str = RUN_LEDGER.name

    def runs(self) -> DataFrame:
        return RUN_LEDGER.conform(self.store.read(self.table))

    def watermark(self) -> datetime:
        """Return the start time of the latest successful run, or ``INITIAL_WATERMARK`` if none.

        A ledger that exists but cannot be read raises an error, because resetting the watermark
        would load every order a second time.
        """
        if not self.store.exists(self.table):
            return INITIAL_WATERMARK
        latest = (
            self.runs()
            .filter(F.col("status") == SUCCESS)
            .orderBy(F.desc("start_time"))
            .first()
        )
        return latest.start_time if latest else INITIAL_WATERMARK

    def successful_starts(self) -> list[datetime]:
        """Return the sorted, distinct start times of successful runs.

        This collects at most one row per run, regardless of the size of the source data.
        """
        start_times = (
            self.runs()
            .filter(F.col("status") == SUCCESS)
            .select("start_time")
            .distinct()
        )
        return sorted(start for (start,) in start_times.collect())

    def take_over(self, source: Store) -> None:
        """Copy the ledger from a read-only ``source``, unless this store already has one."""
        if not self.store.exists(self.table) and source.exists(self.table):
            self.store.replace(self.table, RunLedger(source, self.table).runs())

    def record(
        self, start: datetime, end: datetime, rows_processed: int, status: str
    ) -> None:
        entry = (start, end, rows_processed, status)
        self.store.append(
            self.table, create_literal_df(self.store.spark, [entry], RUN_LEDGER.schema)
        )


def is_after_watermark(watermark: datetime) -> Column:
    """True for orders whose date, at midnight, is strictly later than ``watermark``."""
    return F.col("order_date") > F.lit(watermark.date())


def run_history(runs: DataFrame) -> DataFrame:
    """Deduplicate runs and add each run's starting ``watermark`` and ``failures_before``.

    ``failures_before`` counts the failed runs between that watermark and the run. The ledger has
    one row per run regardless of data volume, so an unpartitioned window is safe.
    """
    runs = runs.distinct()
    start = F.col("start_time")
    succeeded = F.col("status") == SUCCESS
    status_by_start = runs.groupBy("start_time").agg(
        F.bool_or(succeeded).alias("succeeded"),
        F.count_if(~succeeded).alias("failures"),
    )
    preceding_window = Window.orderBy(start).rowsBetween(Window.unboundedPreceding, -1)
    last_success = F.max(F.when(F.col("succeeded"), start)).over(preceding_window)
    failures = F.sum(F.when(start > F.col("watermark"), F.col("failures")))
    watermark_history = status_by_start.withColumn(
        "watermark", F.coalesce(last_success, timestamp_literal(INITIAL_WATERMARK))
    ).select(
        "start_time",
        "watermark",
        F.zeroifnull(failures.over(preceding_window.partitionBy("watermark"))).alias(
            "failures_before"
        ),
    )
    return runs.join(watermark_history, "start_time")
