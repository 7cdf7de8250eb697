"""Order lifecycle reports built from the change log.

Revenue is recognised at order entry, so these reports show how much of it may still change.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.aggregates import total
from ordermill.functions.labels import first_label
from ordermill.functions.money import to_amount
from ordermill.functions.times import seconds_between, week_of
from ordermill.operators.changes import (
    DELETED,
    get_first_insert_times,
    is_valid_change_type,
    build_status_periods,
)
from ordermill.operators.frames import prepare_for_skew_join, sum_by_key
from ordermill.operators.lines import STANDARD_RULE, item_totals
from ordermill.operators.ordering import (
    ExclusivePrefixSum,
    exact_quantiles,
    with_window_columns,
)
from ordermill.scratch import materialize, materialize_and_measure
from ordermill.sources.shop import Shop

_WAIT_QUANTILES = {"median": Fraction(1, 2), "p90": Fraction(9, 10)}
_SECONDS_PER_HOUR = 3600
_BACKLOG_STATUS = "processing"


def compute_shipping_lead_times(changes: DataFrame) -> DataFrame:
    """Compute the mean, median and p90 hours from order entry to shipping, by entry week."""
    entered_at = F.col("entered_at")
    changed_at = F.col("changed_at")
    entries = get_first_insert_times(changes).withColumn(
        "entry_week", week_of(entered_at)
    )
    lead_times = materialize(
        changes.filter(F.col("status") == "shipped")
        .join(prepare_for_skew_join(entries), "order_id")
        .filter(changed_at >= entered_at)
        .groupBy("order_id", "entry_week")
        .agg(F.min(seconds_between(entered_at, changed_at)).alias("seconds"))
        .drop("order_id"),
        "waits",
    )
    weekly_counts = entries.groupBy("entry_week").agg(
        F.count("*").alias("orders_entered")
    )
    mean = F.sum("seconds").cast("double") / F.count("*")
    shipped = lead_times.groupBy("entry_week").agg(
        F.count("*").alias("shipped"), mean.alias("mean")
    )
    quantiles = exact_quantiles(lead_times, "entry_week", "seconds", _WAIT_QUANTILES)
    return weekly_counts.join(
        shipped.join(quantiles, "entry_week"), "entry_week", "left"
    ).select(
        "entry_week",
        "orders_entered",
        F.zeroifnull("shipped").alias("orders_shipped"),
        *(
            (F.col(name).cast("double") / _SECONDS_PER_HOUR).alias(f"{name}_hours")
            for name in ("mean", *_WAIT_QUANTILES)
        ),
    )


def summarise_status_transitions(changes: DataFrame) -> DataFrame:
    """Return the count of each status transition and the mean hours spent in the prior status.

    ``revenue_effect`` flags transitions that invalidate a published total: the order's revenue is
    ``lost`` or ``regained``.
    """

    def counts_as_sale(status_col: str) -> Column:
        is_excluded = F.col(status_col).isin(STANDARD_RULE.excluded_status, DELETED)
        return ~is_excluded.eqNullSafe(True)

    was_sale = counts_as_sale("from_status")
    is_sale = counts_as_sale("to_status")
    effect = first_label(
        {"lost": was_sale & ~is_sale, "regained": ~was_sale & is_sale}, otherwise="none"
    )
    total_seconds = F.sum(seconds_between(F.col("valid_from"), F.col("valid_to"))).cast(
        "double"
    )
    return (
        build_status_periods(changes)
        .filter(~F.col("is_current"))
        .groupBy(
            F.col("status").alias("from_status"),
            F.col("next_status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("moves"),
            (total_seconds / F.count("*") / _SECONDS_PER_HOUR).alias("mean_hours"),
        )
        .withColumn("revenue_effect", effect)
    )


def compute_daily_backlog(shop: Shop, changes: DataFrame) -> DataFrame:
    """Compute the end-of-day backlog of ``processing`` orders through the end of the change log.

    ``open_value`` is revenue that the summaries already count but that has not shipped. Intervals
    add a delta on their start date and subtract it on their end date, avoiding a row per order-day.
    """
    endpoints = F.create_map(F.lit(1), "came", F.lit(-1), "went")
    sign = F.col("sign")
    opened = F.col("opened")
    closed = F.col("closed")
    deltas, date_range = materialize_and_measure(
        _get_processing_intervals(shop.orders, changes)
        .join(prepare_for_skew_join(item_totals(shop)), "order_id", "left")
        .select("cents", F.explode(endpoints).alias("sign", "day"))
        .filter(F.col("day").isNotNull())
        .groupBy("day")
        .agg(
            F.count_if(sign > 0).alias("opened"),
            F.count_if(sign < 0).alias("closed"),
            total(sign * F.col("cents")).alias("cents"),
        ),
        "moves",
        first=F.min("day").cast("string"),
        last=F.max("day").cast("string"),
    )
    min_date, max_date = (
        F.lit(date_range[bound]).cast("date") for bound in ("first", "last")
    )
    date_spine = changes.agg(
        F.greatest(F.max("changed_at").cast("date"), max_date).alias("last")
    ).select(F.explode(F.sequence(min_date, "last")), *[F.lit(0)] * 3)
    daily_deltas = sum_by_key(deltas.union(date_spine), "day")
    running_totals = with_window_columns(
        daily_deltas,
        ["day"],
        carried=ExclusivePrefixSum(opened - closed),
        carried_cents=ExclusivePrefixSum(F.col("cents")),
    )
    return running_totals.select(
        "day",
        opened,
        closed,
        (F.col("carried") + opened - closed).alias("open_orders"),
        to_amount(F.col("carried_cents") + F.col("cents")).alias("open_value"),
    )


def _get_processing_intervals(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each processing interval's start (``came``) and end (``went``, null if open) dates.

    An order stored as processing with no insert in the change log is treated as processing from
    its order date until its first logged change.
    """
    periods = build_status_periods(changes).filter(F.col("status") == _BACKLOG_STATUS)
    logged_intervals = periods.select(
        "order_id", F.to_date("valid_from"), F.to_date("valid_to")
    )
    first_changes = changes.groupBy("order_id").agg(
        F.min("changed_at").cast("date").alias("went"),
        F.bool_or(is_valid_change_type("insert")).alias("new"),
    )
    preexisting_orders = orders.filter(F.col("status") == _BACKLOG_STATUS).join(
        first_changes, "order_id", "left"
    )
    preexisting_orders = preexisting_orders.filter(~F.col("new").eqNullSafe(True))
    start_date = F.least("order_date", "went").alias("came")
    return preexisting_orders.select("order_id", start_date, "went").union(
        logged_intervals
    )
