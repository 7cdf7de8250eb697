"""Hourly counts of order changes by type and status, streamed from the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ordermill.functions.times import hour_of
from ordermill.operators.changes import is_valid_change_type
from ordermill.sources.folder import FolderStore
from ordermill.streaming.running import deduplicate_stream, for_each_stateful_batch

_SCHEMA = """
    window_start timestamp_ntz, change_count bigint, inserts bigint, deletes bigint,
    shipped bigint, completed bigint, cancelled bigint
"""


class HourlyStatusCounts:
    """Maintains one row of counts per hour. A late change updates its event-time window."""

    name = "hourly_status_counts"

    def __init__(self, store: FolderStore) -> None:
        self.store = store
        self.table = store.keyed(self.name, _SCHEMA, ["window_start"])

    def follow(self, changes: DataFrame) -> DataStreamWriter:
        events = changes.select("change_id", "changed_at", "change_type", "status")
        hourly_counts = (
            deduplicate_stream(events, ["change_id"])
            .groupBy(hour_of(F.col("changed_at")).alias("window_start"))
            .agg(
                F.count("*").alias("change_count"),
                F.count_if(is_valid_change_type("insert")).alias("inserts"),
                F.count_if(is_valid_change_type("delete")).alias("deletes"),
                *(
                    F.count_if(
                        is_valid_change_type("update") & (F.col("status") == status)
                    ).alias(status)
                    for status in ("shipped", "completed", "cancelled")
                ),
            )
        )
        writer = for_each_stateful_batch(
            hourly_counts, self.store, self.name, self.table.upsert
        )
        return writer.outputMode("update")

    def read(self) -> DataFrame:
        return self.table.read()
