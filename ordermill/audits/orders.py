"""Checks for order anomalies that schema constraints do not catch."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.labels import all_labels, first_label
from ordermill.operators.frames import prepare_for_skew_join, union_by_name
from ordermill.operators.lines import STANDARD_RULE, SalesRule
from ordermill.plans.ledger import INITIAL_WATERMARK, is_after_watermark
from ordermill.scratch import materialize, materialize_and_count


def find_implausible_orders(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    today: date,
    rule: SalesRule = STANDARD_RULE,
) -> DataFrame:
    """Find orders that are implausible or never summarised, one row per order and ``problem``."""
    min_quantities = items.groupBy("order_id").agg(F.min("quantity").alias("quantity"))
    checks = {
        "no_items": F.col("quantity").isNull(),
        "all_over_cap": ~rule.within_cap,
        "before_registration": F.col("order_date") < F.col("registration_date"),
        "before_first_watermark": ~is_after_watermark(INITIAL_WATERMARK),
        "future_dated": F.col("order_date") > F.lit(today),
    }
    problem = F.explode(all_labels(checks)).alias("problem")
    return (
        orders.join(min_quantities, "order_id", "left")
        .join(customers, "customer_id", "left")
        .select("order_id", problem, "customer_id", "order_date")
    )


def find_resubmitted_orders(
    orders: DataFrame,
    items: DataFrame,
    rule: SalesRule = STANDARD_RULE,
    line_hash: Column | None = None,
) -> DataFrame:
    """Find duplicate orders by customer, date and lines, each with its ``original_order_id``.

    The sum of ``line_hash`` is independent of line ordering, so candidates are found without
    collecting each order's lines. Each candidate is then verified line by line against the lowest
    order id in its group. Hash collisions are regrouped and compared in the next iteration.
    """
    line_hash = F.hash("product_id", "quantity") if line_hash is None else line_hash
    digests = items.groupBy("order_id").agg(
        F.count("*").alias("line_count"), F.sum(line_hash).alias("digest")
    )
    match_keys = ["customer_id", "order_date", "line_count", "digest"]
    unresolved = materialize(
        digests.join(orders.filter(rule.order_counts), "order_id").select(
            "order_id", *match_keys
        ),
        "order-digests",
    )
    duplicate_dfs = []
    while True:
        groups = unresolved.groupBy(*match_keys).agg(
            F.min("order_id").alias("original_order_id"), F.count("*").alias("orders")
        )
        candidates = unresolved.join(
            prepare_for_skew_join(groups.filter(F.col("orders") > 1)), match_keys
        )
        candidates = candidates.filter(F.col("order_id") > F.col("original_order_id"))
        candidates = materialize(candidates, "suspects")
        collisions = _find_hash_collisions(candidates, items)
        collisions, collision_count = materialize_and_count(collisions, "collisions")
        duplicate_dfs.append(candidates.join(collisions, "order_id", "left_anti"))
        if not collision_count:
            break
        unresolved = candidates.join(collisions, "order_id", "left_semi").select(
            "order_id", *match_keys
        )
    return union_by_name(duplicate_dfs).select(
        "order_id", "original_order_id", *match_keys[:-1]
    )


def _find_hash_collisions(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Return the ids of candidates whose lines differ from those of their original order."""
    sign_by_id = F.create_map("order_id", F.lit(1), "original_order_id", F.lit(-1))
    return (
        candidates.select(
            F.col("order_id").alias("suspect"),
            F.explode(sign_by_id).alias("id", "sign"),
        )
        .join(items, F.col("id") == F.col("order_id"))
        .groupBy("suspect", "product_id", "quantity")
        .agg(F.sum("sign").alias("balance"))
        .filter(F.col("balance") != 0)
        .select(F.col("suspect").alias("order_id"))
        .distinct()
    )


def reconcile_order_export(
    orders: DataFrame, raw_orders: DataFrame, period_start: date
) -> DataFrame:
    """Diff a raw export of the orders since ``period_start`` against the stored table."""
    compared_columns = ["customer_id", "order_date", "status"]
    row = F.struct(*compared_columns)
    exported = (
        raw_orders.filter(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min(row).alias("raw"), (F.min(row) != F.max(row)).alias("conflicting"))
    )
    raw, stored = F.col("raw"), F.col("stored")
    changed = all_labels(
        {
            "customer_id": ~raw.customer_id.eqNullSafe(stored.customer_id),
            "order_date": ~F.trim(raw.order_date).eqNullSafe(
                stored.order_date.cast("string")
            ),
            "status": ~raw.status.eqNullSafe(stored.status),
        }
    )
    difference = first_label(
        {
            "conflict": F.col("conflicting"),
            "new": stored.isNull(),
            "missing": raw.isNull() & (stored.order_date >= F.lit(period_start)),
            "changed": raw.isNotNull() & (F.size(changed) > 0),
        }
    )
    changed_columns = F.when(
        F.col("difference") == "changed", F.array_join(changed, ",")
    )
    return (
        exported.join(
            orders.select("order_id", row.alias("stored")), "order_id", "full"
        )
        .withColumn("difference", difference)
        .filter(F.col("difference").isNotNull())
        .select("order_id", "difference", changed_columns.alias("changed_columns"))
    )
