"""Customer totals, updated incrementally by period and equivalent to a full refresh."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.fingerprints import materialize_and_fingerprint
from ordermill.operators.lines import STANDARD_RULE, SalesRule, valid_lines
from ordermill.operators.summaries import (
    to_partial_aggregates,
    order_and_category_totals,
    profile_aggregates,
    with_revenue,
)
from ordermill.scratch import release
from ordermill.sources.folder import FolderStore
from ordermill.sources.shop import Shop

_PARTIALS_SCHEMA = """
    customer_id bigint, category string, orders bigint, cents bigint, last_order_date date,
    batch int
"""
_TOTALS_SCHEMA = """
    customer_id bigint, total_orders bigint, total_revenue double, avg_order_value double,
    top_category string, last_order_date date
"""


class Period(NamedTuple):
    """An inclusive range of order dates from ``first`` to ``last``."""

    first: date
    last: date

    def overlaps(self, other: Period) -> bool:
        return self.first <= other.last and other.first <= self.last


def split_into_periods(end_dates: Sequence[date]) -> list[Period]:
    """Split the full date range into periods ending on ``end_dates``, plus an open-ended one."""
    end_dates = sorted(set(end_dates))
    start_dates = [date.min, *(end + timedelta(1) for end in end_dates)]
    return list(map(Period, start_dates, [*end_dates, date.max]))


class RunningTotals:
    """Per-customer totals, backed by a table of partial aggregates for each batch.

    A batch id encodes its date range and a fingerprint of its aggregates. The batch is skipped only
    if both are unchanged. Otherwise it supersedes all overlapping batches, such as the previous
    run's open-ended period, so orders are never double-counted.
    """

    def __init__(self, store: FolderStore, rule: SalesRule = STANDARD_RULE) -> None:
        self.rule = rule
        self.parts = store.keyed(
            "customer_running_parts", _PARTIALS_SCHEMA, ["customer_id"]
        )
        self.table = store.keyed(
            "customer_running_totals", _TOTALS_SCHEMA, ["customer_id"]
        )

    def merge(self, shop: Shop, period: Period) -> None:
        """Aggregate the orders in ``period`` and upsert totals for affected customers only."""
        self._publish_parts()
        orders_df = shop.orders.filter(F.col("order_date").between(*map(str, period)))
        lines_df = valid_lines(shop.narrowed_to(orders_df), self.rule)
        totals_df = order_and_category_totals(
            lines_df, F.max("order_date").alias("last_order_date")
        )
        new_df, content_hash = materialize_and_fingerprint(
            _aggregate_by_category(to_partial_aggregates(totals_df)), "parts"
        )

        active_batches = self._standing_batches()
        if (period, content_hash) not in active_batches.values():
            batch_number = len(self.parts.batches)
            superseded_batches = [
                n for n, (other, _) in active_batches.items() if period.overlaps(other)
            ]
            is_superseded = F.col("batch").isin(superseded_batches)
            superseded_keys_df = (
                self.parts.read().filter(is_superseded).select("customer_id")
            )
            existing_df = self.parts.lookup(
                new_df.select("customer_id").union(superseded_keys_df)
            )
            self.parts.upsert(
                existing_df.unionByName(
                    new_df.withColumn("batch", F.lit(batch_number))
                ),
                f"{batch_number}_{period.first}_{period.last}_{content_hash}",
                remove=is_superseded,
            )
            self._publish_parts()
        release(new_df)

    def _standing_batches(self) -> dict[int, tuple[Period, str]]:
        """Return the period and fingerprint of each batch that has not been superseded."""
        active_batches: dict[int, tuple[Period, str]] = {}
        for batch in self.parts.batches:
            batch_number, start_date, end_date, content_hash = batch.split("_")
            period = Period(
                date.fromisoformat(start_date), date.fromisoformat(end_date)
            )
            active_batches = {
                n: entry
                for n, entry in active_batches.items()
                if not period.overlaps(entry[0])
            }
            active_batches[int(batch_number)] = period, content_hash
        return active_batches

    def _publish_parts(self) -> None:
        """Apply pending batches to the totals, including any left by an interrupted run."""
        for batch in self.parts.batches[len(self.table.batches) :]:
            affected_keys_df = (
                self.parts.written_by(batch).select("customer_id").distinct()
            )
            by_customer = _aggregate_by_category(self.parts.kept_by(batch)).groupBy(
                "customer_id"
            )
            totals_df = by_customer.agg(*profile_aggregates(), _max_order_date())
            updates_df = affected_keys_df.join(
                with_revenue(totals_df), "customer_id", "left"
            )
            self.table.upsert(updates_df, batch, remove=F.col("total_orders").isNull())


def _aggregate_by_category(partials_df: DataFrame) -> DataFrame:
    return partials_df.groupBy("customer_id", "category").agg(
        F.sum("orders").alias("orders"),
        F.sum("cents").alias("cents"),
        _max_order_date(),
    )


def _max_order_date() -> Column:
    return F.max("last_order_date").alias("last_order_date")
