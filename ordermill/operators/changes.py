"""Read the orders change log (CDC). Duplicate and out-of-order events do not affect results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.times import timestamp_literal
from ordermill.operators.ordering import (
    LagLead,
    ExclusivePrefixSum,
    with_window_columns,
)
from ordermill.schemas import ORDERS

ORDER_VALUE_COLUMNS = ORDERS.columns[1:]

# The status assigned to deleted orders in the status history.
DELETED = "deleted"


def is_valid_change_type(change_type: str) -> Column:
    """Return whether a change matches ``change_type`` (``insert``, ``update`` or ``delete``)."""
    return F.col("change_type") == change_type


def get_first_insert_times(changes: DataFrame) -> DataFrame:
    """Return the earliest insert time, as ``entered_at``, for each order with an insert."""
    inserts = changes.filter(is_valid_change_type("insert"))
    return inserts.groupBy("order_id").agg(F.min("changed_at").alias("entered_at"))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each order's latest state by ``change_id``, with ``last_change_id`` and ``deleted``."""
    state = F.struct(
        *ORDER_VALUE_COLUMNS,
        F.col("change_id").alias("last_change_id"),
        is_valid_change_type("delete").alias("deleted"),
    )
    latest = changes.groupBy("order_id").agg(
        F.max_by(state, "change_id").alias("state")
    )
    return latest.select("order_id", "state.*")


def orders_as_of(orders: DataFrame, changes: DataFrame, as_of: datetime) -> DataFrame:
    """Reconstruct a point-in-time snapshot of the orders, as far as the change log allows.

    Each order takes the state of its highest ``change_id`` up to ``as_of``, and is excluded if it
    was only inserted later. The log has no earlier state for the remaining orders, so they keep
    their stored rows and are included from the start of their order date.
    """
    is_effective = F.col("changed_at") <= timestamp_literal(as_of)
    reconstructed = get_latest_changes(changes.filter(is_effective)).filter(
        ~F.col("deleted")
    )
    resolved_ids = (
        changes.filter(is_effective | is_valid_change_type("insert"))
        .select("order_id")
        .distinct()
    )
    orders_to_date = orders.filter(F.col("order_date") <= F.lit(as_of.date()))
    fallback_orders = orders_to_date.join(resolved_ids, "order_id", "left_anti")
    return fallback_orders.unionByName(reconstructed.select(ORDERS.columns))


def build_status_periods(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of order statuses, with each period's ``next_status``."""
    state = F.when(is_valid_change_type("delete"), DELETED).otherwise(F.col("status"))
    states = changes.select(
        "order_id", "change_id", "changed_at", state.alias("status")
    ).distinct()
    # Wrap in a struct to distinguish a null previous status from no previous change.
    current_status = F.struct("status")
    transitions = with_window_columns(
        states, ["change_id"], ["order_id"], previous=LagLead(current_status)
    ).filter(~F.col("previous").eqNullSafe(current_status))
    periods = with_window_columns(
        transitions.drop("previous"),
        ["change_id"],
        ["order_id"],
        earlier=ExclusivePrefixSum(F.lit(1)),
        following=LagLead(F.struct("changed_at", "status"), ahead=True),
    )
    next_transition = F.col("following")
    return periods.select(
        "order_id",
        (F.col("earlier") + 1).cast("int").alias("version"),
        "status",
        F.col("changed_at").alias("valid_from"),
        next_transition.changed_at.alias("valid_to"),
        next_transition.isNull().alias("is_current"),
        next_transition.status.alias("next_status"),
    )
