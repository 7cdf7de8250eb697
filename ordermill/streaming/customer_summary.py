"""Incremental updates to the customer summary from a stream of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ordermill.operators.frames import sum_by_key
from ordermill.operators.lines import valid_lines
from ordermill.operators.summaries import (
    to_partial_aggregates,
    order_and_category_totals,
    profile_aggregates,
    with_customer_details,
    with_revenue,
)
from ordermill.scratch import materialize, release
from ordermill.session import run_concurrently
from ordermill.sources.folder import FolderStore
from ordermill.sources.shop import Shop, build_order_id_prefilter
from ordermill.streaming.running import for_each_batch

_CATEGORY_TOTALS_SCHEMA = (
    "customer_id bigint, category string, orders bigint, cents bigint"
)
_SCHEMA = """
    customer_id bigint, customer_name string, total_orders bigint, total_revenue double,
    avg_order_value double, top_category string
"""


class LiveCustomerSummary:
    """Maintains a summary table that matches a full refresh after every micro-batch.

    An order's lines can span micro-batches, so counted order IDs are stored to avoid double
    counting. Revenue per category is also stored, because the top category cannot be updated from
    customer totals alone.
    """

    name = "live_customer_analytics"

    def __init__(
        self,
        store: FolderStore,
        orders: DataFrame,
        products: DataFrame,
        customers: DataFrame,
    ) -> None:
        self.store = store
        self.orders = orders
        self.products = products
        self.customers = customers
        self.parts = store.keyed(
            f"{self.name}_parts", _CATEGORY_TOTALS_SCHEMA, ["customer_id"]
        )
        self.counted = store.keyed(
            f"{self.name}_orders", "order_id bigint", ["order_id"]
        )
        self.table = store.keyed(self.name, _SCHEMA, ["customer_id"])

    def follow(self, items: DataFrame) -> DataStreamWriter:
        return for_each_batch(items, self.store, self.name, self._add)

    def read(self) -> DataFrame:
        return self.table.read()

    def _add(self, items: DataFrame, batch_id: str) -> None:
        prefilter = build_order_id_prefilter(items)
        lines = valid_lines(Shop(items, prefilter(self.orders), self.products))
        counted_orders = prefilter(self.counted.read(before=batch_id))
        is_order = F.col("order_id").isNotNull()
        totals = materialize(order_and_category_totals(lines), "totals")
        new_orders = totals.filter(is_order).join(
            counted_orders, "order_id", "left_anti"
        )

        def update_summary() -> None:
            deltas = to_partial_aggregates(
                totals.filter(~is_order).unionByName(new_orders)
            )
            stored = self.parts.lookup(totals, before=batch_id)
            self.parts.upsert(
                sum_by_key(stored.unionByName(deltas), "customer_id", "category"),
                batch_id,
            )
            profiles = (
                self.parts.written_by(batch_id)
                .groupBy("customer_id")
                .agg(*profile_aggregates())
            )
            self.table.upsert(
                with_customer_details(with_revenue(profiles), self.customers), batch_id
            )

        run_concurrently(
            self.store.spark,
            [update_summary, lambda: self.counted.upsert(new_orders, batch_id)],
        )
        release(totals)
