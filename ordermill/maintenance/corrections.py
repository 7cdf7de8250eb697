"""Correct published customer totals for orders that changed after they were loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.money import to_amount
from ordermill.operators.frames import sum_by_key
from ordermill.operators.lines import STANDARD_RULE, SalesRule, order_totals
from ordermill.operators.summaries import customer_totals
from ordermill.scratch import cached
from ordermill.sources.folder import FolderStore
from ordermill.sources.shop import Shop

_SCHEMA = "customer_id bigint, total_orders bigint, cents bigint"


class CorrectedTotals:
    """Stored order count and revenue in cents for each customer."""

    def __init__(self, store: FolderStore, rule: SalesRule = STANDARD_RULE) -> None:
        self.rule = rule
        self.table = store.keyed("corrected_customer_totals", _SCHEMA, ["customer_id"])

    def start_from(self, shop: Shop) -> None:
        self.table.start_from(customer_totals(shop, self.rule))

    def correct(self, shop: Shop, revisions: DataFrame, batch: str) -> None:
        """Retract the old version of each revised order and apply the new one.

        Only the revised orders' lines are priced. Customers left with no orders are deleted.
        """
        signed_totals = order_totals(shop.narrowed_to(revisions), self.rule).select(
            "customer_id",
            F.col("sign").alias("total_orders"),
            (F.col("sign") * F.col("cents")).alias("cents"),
        )
        has_changed = (F.col("total_orders") != 0) | (F.col("cents") != 0)
        net_totals = sum_by_key(
            signed_totals.dropna(subset="customer_id"), "customer_id"
        )
        with cached(net_totals.filter(has_changed)) as deltas:
            previous_totals = self.table.lookup(deltas, before=batch)
            corrected_totals = sum_by_key(
                previous_totals.unionByName(deltas), "customer_id"
            )
            self.table.upsert(
                corrected_totals, batch, remove=F.col("total_orders") == 0
            )

    def adjustments(self, batch: str) -> DataFrame:
        """Return the old and new totals of the customers corrected by ``batch``."""
        new_totals = self.table.written_by(batch).toDF(
            "customer_id", "new_orders", "new_cents"
        )
        old_cents = F.zeroifnull("cents")
        return new_totals.join(
            self.table.lookup(new_totals, before=batch), "customer_id", "left"
        ).select(
            "customer_id",
            F.zeroifnull("total_orders").alias("old_orders"),
            "new_orders",
            to_amount(old_cents).alias("old_revenue"),
            to_amount("new_cents").alias("new_revenue"),
            to_amount(F.col("new_cents") - old_cents).alias("adjustment"),
        )
