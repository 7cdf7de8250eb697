"""Identity resolution: find accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.aggregates import total
from ordermill.functions.money import to_amount
from ordermill.functions.text import folded, mailbox
from ordermill.operators.components import connected_components
from ordermill.operators.frames import prepare_for_skew_join
from ordermill.operators.summaries import customer_totals
from ordermill.scratch import materialize
from ordermill.sources.shop import Shop


def group_linked_accounts(shop: Shop) -> DataFrame:
    """Return each account's group, with the group's size and revenue.

    Accounts are linked if they match on normalised email, or on normalised name and city. Each
    group is a connected component, identified by its lowest customer id.
    """
    details = shop.customers.select(
        "customer_id",
        mailbox("email").alias("mailbox"),
        folded("customer_name").alias("name"),
        folded("city").alias("city"),
    )
    edges = _build_account_edges(details, ["mailbox"]).union(
        _build_account_edges(details, ["name", "city"])
    )
    components = connected_components(edges).withColumnRenamed("node", "customer_id")
    accounts = materialize(
        shop.customers.join(components, "customer_id", "left")
        .join(customer_totals(shop), "customer_id", "left")
        .select(
            "customer_id", F.coalesce("root", "customer_id").alias("group_id"), "cents"
        ),
        "accounts",
    )
    groups = accounts.groupBy("group_id").agg(
        F.count("*").alias("group_size"),
        to_amount(total("cents")).alias("group_revenue"),
    )
    return accounts.join(prepare_for_skew_join(groups), "group_id").select(
        "customer_id", *groups.columns
    )


def _build_account_edges(details: DataFrame, match_keys: list[str]) -> DataFrame:
    """Link each account to the lowest id with the same ``match_keys``, avoiding all-pairs edges."""
    candidates = details.dropna(subset=match_keys)
    groups = candidates.groupBy(*match_keys).agg(
        F.min("customer_id").alias("first_id"), F.count("*").alias("accounts")
    )
    duplicate_groups = prepare_for_skew_join(groups.filter(F.col("accounts") > 1))
    return candidates.join(duplicate_groups, match_keys).select(
        "customer_id", "first_id"
    )
