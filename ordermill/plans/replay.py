"""Replay a ledger's incremental runs and rebuild their deltas in one pass over the orders."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import to_amount
from ordermill.functions.times import midnight_of, timestamp_literal
from ordermill.operators.changes import get_first_insert_times
from ordermill.operators.checks import DISPLAY_LABELS, standard_checks
from ordermill.operators.lines import order_totals
from ordermill.operators.outliers import Moments
from ordermill.operators.summaries import (
    FLAGGED_TOTALS_COLUMNS,
    with_customer_details,
    with_revenue,
)
from ordermill.plans.ledger import INITIAL_WATERMARK
from ordermill.scratch import materialize, release
from ordermill.sources import files
from ordermill.sources.folder import FolderStore
from ordermill.sources.shop import Shop

TABLE = "replayed_customer_deltas"
REPORTS = "replayed_quality_reports.jsonl"


def replay_runs(
    shop: Shop, changes: DataFrame, starts: Iterable[datetime], store: FolderStore
) -> DataFrame:
    """Write the deltas and reports for runs started at ``starts`` and return per-run metrics.

    Each run processes the orders inserted by its start time and dated after the previous run's
    start. A delta that fails validation is reported but not written. Reports are JSON Lines.
    """
    starts = sorted(set(starts))
    start_times = _array_literal(
        (start.isoformat() for start in starts), "timestamp_ntz"
    )
    deltas = _compute_flagged_deltas(
        _assign_orders_to_runs(shop, changes, start_times, len(starts)),
        shop,
        len(starts),
    )
    metrics = materialize(_figures(deltas), "figures")
    run_start = start_times[F.col("run")].alias("run_start")

    valid_deltas = deltas.join(metrics.filter("passed"), "run", "left_semi")
    store.replace(TABLE, valid_deltas.select(run_start, *FLAGGED_TOTALS_COLUMNS))
    with files.replacing(
        store.spark, files.join(store.folder, REPORTS)
    ) as staging_path:
        timestamps = _array_literal(
            (s.isoformat(timespec="microseconds") for s in starts), "string"
        )
        timestamp = timestamps[F.col("run")].alias("timestamp")
        metrics.select(
            timestamp, "total_records", "checks", "flagged_outliers"
        ).write.json(staging_path)
    release(deltas)

    runs = store.spark.range(len(starts)).select(F.col("id").cast("int").alias("run"))
    return runs.join(metrics, "run", "left").select(
        run_start,
        F.zeroifnull("total_records").alias("total_records"),
        to_amount(F.zeroifnull("cents")).alias("total_revenue"),
        F.zeroifnull(F.array_size("flagged_outliers"))
        .cast("long")
        .alias("outlier_count"),
        F.coalesce("passed", F.lit(True)).alias("passed"),
    )


def _assign_orders_to_runs(
    shop: Shop, changes: DataFrame, start_times: Column, num_runs: int
) -> DataFrame:
    """Explode each order total into one row per ``run`` that processes it (a contiguous range)."""

    def count_runs_before(timestamp: Column) -> Column:
        def binary_search_step(acc: Column, step: Column) -> Column:
            is_before = F.try_element_at(start_times, acc + step) < timestamp
            return F.when(is_before, acc + step).otherwise(acc)

        step_sizes = [1 << bit for bit in reversed(range(num_runs.bit_length()))]
        return F.aggregate(F.lit(step_sizes), F.lit(0), binary_search_step)

    order_ts = midnight_of(F.col("order_date"))
    first = F.col("first")
    last = F.col("last")
    orders = order_totals(shop).join(
        get_first_insert_times(changes), "order_id", "left"
    )
    ranges = orders.select(
        "customer_id",
        "cents",
        count_runs_before(F.coalesce("entered_at", order_ts)).alias("first"),
        F.least(count_runs_before(order_ts), F.lit(num_runs - 1)).alias("last"),
        (order_ts > timestamp_literal(INITIAL_WATERMARK)).alias("suits_first_run"),
    )
    assigned = ranges.withColumn(
        "run", F.explode(F.when(first <= last, F.sequence(first, last)))
    )
    return assigned.filter((F.col("run") > 0) | F.col("suits_first_run"))


def _compute_flagged_deltas(orders: DataFrame, shop: Shop, num_runs: int) -> DataFrame:
    totals = orders.groupBy("run", "customer_id").agg(
        F.count("*").alias("total_orders"), F.sum("cents").alias("cents")
    )
    totals = materialize(totals, "totals")
    # Safe to collect: one row per run, regardless of input size.
    sums = totals.groupBy("run").agg(
        *(c.alias(name) for name, c in Moments.aggregates().items())
    )
    run_limits = {
        row["run"]: Moments.from_values(row.asDict()).limit_cents
        for row in sums.collect()
    }
    limits = _array_literal(
        (str(run_limits.get(run)) for run in range(num_runs)), "bigint"
    )
    is_outlier = (F.col("cents") > limits[F.col("run")]).eqNullSafe(True)
    flagged = with_revenue(totals).withColumn("is_outlier", is_outlier)
    deltas = materialize(with_customer_details(flagged, shop.customers), "deltas")
    release(totals)
    return deltas


def _figures(deltas: DataFrame) -> DataFrame:
    outlier = F.when(F.col("is_outlier"), F.struct("customer_id", "total_revenue"))
    customer_metrics = deltas.groupBy("run", "customer_id").agg(
        F.count("*").alias("rows"),
        F.sum("cents").alias("cents"),
        F.max(outlier).alias("outlier"),
        *(check.violations_per_key().alias(check.label) for check in standard_checks()),
    )
    return customer_metrics.groupBy("run").agg(
        F.sum("rows").alias("total_records"),
        F.sum("cents").alias("cents"),
        F.struct(*((F.sum(label) == 0).alias(label) for label in DISPLAY_LABELS)).alias(
            "checks"
        ),
        F.sort_array(F.collect_list("outlier")).alias("flagged_outliers"),
        (sum(map(F.sum, DISPLAY_LABELS)) == 0).alias("passed"),
    )


def _array_literal(values: Iterable[str], element_type: str) -> Column:
    """Build a large constant array from a single literal. Values that fail the cast become null."""
    return F.split(F.lit(",".join(values)), ",").try_cast(f"array<{element_type}>")
