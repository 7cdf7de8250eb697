"""Sessionization of new orders by customer."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ordermill.functions.times import interval_literal
from ordermill.operators.changes import is_valid_change_type
from ordermill.sources.folder import FolderStore
from ordermill.streaming.running import deduplicate_stream, for_each_stateful_batch

_SCHEMA = """
    customer_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, order_count bigint
"""


class CustomerSessions:
    """Groups each customer's orders into sessions with at most ``gap`` between consecutive orders.

    Spark's built-in session windows require a watermark and put all of a customer's orders in one
    task. This job instead pre-aggregates orders into tumbling windows of length ``gap``, since
    orders in the same window always share a session. That bounds the rows per customer per day,
    regardless of order volume. The windows are then merged with the stored sessions, so a
    late-arriving order can combine two sessions.
    """

    name = "customer_sessions"

    def __init__(
        self, store: FolderStore, gap: timedelta = timedelta(minutes=30)
    ) -> None:
        self.store = store
        self.gap = gap
        self.table = store.keyed(self.name, _SCHEMA, ["customer_id"])

    def follow(self, changes: DataFrame) -> DataStreamWriter:
        inserts = changes.filter(
            is_valid_change_type("insert") & F.col("customer_id").isNotNull()
        )
        events = inserts.select("change_id", "customer_id", "changed_at")
        return for_each_stateful_batch(
            deduplicate_stream(events, ["change_id"]), self.store, self.name, self._add
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _add(self, inserts: DataFrame, batch_id: str) -> None:
        time_window = F.window("changed_at", f"{self.gap.total_seconds()} seconds")
        windowed = inserts.groupBy("customer_id", time_window).agg(
            F.min("changed_at").alias("session_start"),
            F.max("changed_at").alias("session_end"),
            F.count("*").alias("order_count"),
        )
        intervals = self.table.lookup(inserts, before=batch_id).unionByName(
            windowed.drop("window")
        )
        self.table.upsert(self._merged(intervals), batch_id)

    def _merged(self, intervals: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy("customer_id").orderBy(
            "session_start", "session_end"
        )
        prev_max_end = F.max("session_end").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            intervals.withColumn(
                "opens",
                F.col("session_start") > prev_max_end + interval_literal(self.gap),
            )
            .withColumn("session", F.count_if("opens").over(window_spec))
            .groupBy("customer_id", "session")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("order_count").alias("order_count"),
            )
        )
