"""Maintain the orders table from its change data capture (CDC) log."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.changes import get_latest_changes
from ordermill.operators.frames import signed_difference
from ordermill.schemas import ORDERS
from ordermill.scratch import materialize, release
from ordermill.sources.folder import FolderStore
from ordermill.sources.keyed_table import KeyedTable


class OrderCdcTable:
    """An orders table that tracks the last change id applied to each order.

    Deleted orders are kept as tombstones so that a late-arriving older change cannot reinsert them.
    """

    def __init__(self, store: FolderStore, name: str = ORDERS.name) -> None:
        schema = ORDERS.schema.add("last_change_id", "long").add("deleted", "boolean")
        self.table = store.keyed(name, schema, [ORDERS.key])

    def start_from(self, orders_df: DataFrame) -> None:
        cdc_defaults = {"last_change_id": F.lit(None), "deleted": F.lit(False)}
        self.table.start_from(orders_df.withColumns(cdc_defaults))

    def merge(self, changes_df: DataFrame, batch: str) -> None:
        """Upsert each order's latest change if it is newer than the last one applied."""
        applied_df = (
            self.table.lookup(changes_df, before=batch)
            .filter(F.col("last_change_id").isNotNull())
            .select("order_id", F.col("last_change_id").alias("applied"))
        )
        is_newer = F.col("applied").isNull() | (
            F.col("last_change_id") > F.col("applied")
        )
        latest_df = get_latest_changes(changes_df).join(applied_df, "order_id", "left")
        self.table.upsert(latest_df.filter(is_newer), batch)

    def orders(self) -> DataFrame:
        return _exclude_deleted(self.table.read())

    def revisions(self, batch: str) -> DataFrame:
        """Return an applied batch's before and after images as order rows with a ``sign``.

        To update any sum over orders incrementally, add the signed sum over these rows.
        """
        written_df = self.table.written_by(batch)
        replaced_df = self.table.lookup(written_df, before=batch)
        old_df, new_df = (
            _exclude_deleted(df).select(ORDERS.columns)
            for df in (replaced_df, written_df)
        )
        return signed_difference(old_df, new_df)

    def revisions_missing_from(
        self, downstream_table: KeyedTable
    ) -> Iterator[tuple[str, DataFrame]]:
        """Yield the id and revisions of each batch not yet applied to ``downstream_table``."""
        applied_batches = set(downstream_table.batches)
        for batch in self.table.batches:
            if batch not in applied_batches:
                revisions_df = materialize(self.revisions(batch), "revisions")
                yield batch, revisions_df
                release(revisions_df)


def _exclude_deleted(df: DataFrame) -> DataFrame:
    return df.filter(~F.col("deleted")).drop("deleted")
