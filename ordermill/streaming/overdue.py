"""Alerts for orders that count as revenue but were not resolved by their deadline."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ordermill.functions.times import interval_literal, timestamp_literal
from ordermill.operators.changes import is_valid_change_type
from ordermill.operators.frames import create_literal_df
from ordermill.session import run_concurrently
from ordermill.sources.folder import FolderStore
from ordermill.streaming.running import for_each_stateful_batch

RESOLVING_STATUSES = ("shipped", "completed", "cancelled")

_ORDER_SCHEMA = """
    order_id bigint, entered_at timestamp_ntz, deadline timestamp_ntz, resolved_at timestamp_ntz
"""
_CLOCK_SCHEMA = "job string, latest timestamp_ntz"


class OverdueOrders:
    """Tracks orders not shipped, completed, cancelled or deleted within ``allowed`` of entry.

    The clock is the maximum event time across all orders, so an order with no further changes still
    becomes overdue. It is held in a separate table of pending orders until then. Each micro-batch
    evaluates only changed and pending orders. A late-arriving resolution retracts the alert if its
    event time met the deadline.
    """

    name = "overdue_orders"

    def __init__(
        self, store: FolderStore, allowed: timedelta = timedelta(hours=72)
    ) -> None:
        self.store = store
        self.allowed = allowed
        self.clock = store.keyed(f"{self.name}_clock", _CLOCK_SCHEMA, ["job"])
        self.waiting = store.keyed(f"{self.name}_waiting", _ORDER_SCHEMA, ["order_id"])
        self.table = store.keyed(self.name, _ORDER_SCHEMA, ["order_id"])

    def follow(self, changes: DataFrame) -> DataStreamWriter:
        event_time = F.col("changed_at")
        is_resolution = is_valid_change_type("delete") | F.col("status").isin(
            *RESOLVING_STATUSES
        )
        order_state = changes.groupBy("order_id").agg(
            F.min(F.when(is_valid_change_type("insert"), event_time)).alias(
                "entered_at"
            ),
            F.min(F.when(is_resolution, event_time)).alias("resolved_at"),
            F.max(event_time).alias("latest"),
        )
        writer = for_each_stateful_batch(
            order_state, self.store, self.name, self._update
        )
        return writer.outputMode("update")

    def read(self) -> DataFrame:
        return self.table.read()

    def _update(self, updates: DataFrame, batch_id: str) -> None:
        event_times = (
            self.clock.read(before=batch_id)
            .select("latest")
            .union(updates.select("latest"))
        )
        [max_event_time] = event_times.agg(F.max("latest")).first()
        clock_df = create_literal_df(
            self.store.spark, [(self.name, max_event_time)], _CLOCK_SCHEMA
        )

        updates = updates.withColumn(
            "deadline", F.col("entered_at") + interval_literal(self.allowed)
        )
        deadline = F.col("deadline")
        resolved_at = F.col("resolved_at")
        is_on_time = F.coalesce(resolved_at <= deadline, F.lit(False))
        deadline_passed = deadline < timestamp_literal(max_event_time or datetime.min)
        unchanged = self.waiting.read(before=batch_id).join(
            updates, "order_id", "left_anti"
        )
        orders = unchanged.filter(deadline_passed).unionByName(
            updates.drop("latest").filter(deadline.isNotNull())
        )
        run_concurrently(
            self.store.spark,
            [
                lambda: self.clock.upsert(clock_df, batch_id),
                lambda: self.waiting.upsert(
                    orders, batch_id, remove=deadline_passed | is_on_time
                ),
                lambda: self.table.upsert(
                    orders.filter(deadline_passed), batch_id, remove=is_on_time
                ),
            ],
        )
