"""Stream-stream join of new orders and their order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ordermill.operators.changes import is_valid_change_type
from ordermill.operators.frames import to_struct_type, create_empty_df
from ordermill.operators.lines import STANDARD_RULE, SalesRule, with_prices
from ordermill.schemas import ORDER_ITEMS
from ordermill.session import run_concurrently
from ordermill.sources.folder import FolderStore
from ordermill.sources.shop import build_order_id_prefilter
from ordermill.streaming.running import for_each_batch

_ORDER_INSERT_SCHEMA = (
    "change_id bigint, order_id bigint, customer_id bigint, entered_at timestamp_ntz"
)
_SCHEMA = """
    item_id bigint, change_id bigint, order_id bigint, product_id bigint, customer_id bigint,
    entered_at timestamp_ntz, line_total decimal(21,2)
"""


class MatchedLines:
    """Appends each priced line as soon as both the line and its order's insert have arrived.

    Late data is never dropped, so both sides must be retained indefinitely. Spark's built-in
    stream-stream join would keep them row by row in the state store, with all lines for a hot order
    in one task. This job keeps them in compacted tables sorted by order ID instead, and each
    micro-batch runs a batch join against only the relevant order ID ranges.
    """

    name = "matched_lines"

    def __init__(
        self, store: FolderStore, products: DataFrame, rule: SalesRule = STANDARD_RULE
    ) -> None:
        self.store = store
        self.products, self.rule = products, rule
        self.lines = store.keyed(
            f"{self.name}_items", ORDER_ITEMS.schema, ["order_id", "item_id"]
        )
        self.inserts = store.keyed(
            f"{self.name}_orders", _ORDER_INSERT_SCHEMA, ["order_id", "change_id"]
        )

    def follow(self, changes: DataFrame, items: DataFrame) -> DataStreamWriter:
        inserts = changes.filter(is_valid_change_type("insert")).withColumnRenamed(
            "changed_at", "entered_at"
        )
        lines = items.filter(self.rule.within_cap)
        combined = lines.unionByName(
            inserts.select(to_struct_type(_ORDER_INSERT_SCHEMA).names),
            allowMissingColumns=True,
        )
        return for_each_batch(combined, self.store, self.name, self._match)

    def read(self) -> DataFrame:
        if not self.store.exists(self.name):
            return create_empty_df(self.store.spark, _SCHEMA)
        return self.store.read(self.name)

    def _match(self, batch_df: DataFrame, batch_id: str) -> None:
        prefilter = build_order_id_prefilter(batch_df)
        is_line = F.col("change_id").isNull()
        old_lines, old_inserts = (
            prefilter(t.read(before=batch_id)) for t in (self.lines, self.inserts)
        )
        # Drop redelivered inserts that are already stored.
        unseen_inserts = (
            batch_df.filter(~is_line).select(old_inserts.columns).subtract(old_inserts)
        )
        run_concurrently(
            self.store.spark,
            [
                lambda: self.lines.upsert(batch_df.filter(is_line), batch_id),
                lambda: self.inserts.upsert(unseen_inserts, batch_id),
            ],
        )
        new_lines = self.lines.written_by(batch_id)
        new_inserts = self.inserts.written_by(batch_id)
        matches = new_lines.join(old_inserts.union(new_inserts), "order_id")
        priced = with_prices(
            matches.union(old_lines.join(new_inserts, "order_id")), self.products
        )
        self.store.append(
            self.name, priced.select(to_struct_type(_SCHEMA).names), batch_id
        )
