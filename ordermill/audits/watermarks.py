"""Detection of orders that the incremental job has missed or loaded more than once.

The job compares an order's business date with a watermark, the wall-clock time of its last run. A
late-arriving order dated before the watermark is never loaded; a future-dated order is reloaded by
every run until its date has passed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.labels import first_label
from ordermill.functions.money import to_amount
from ordermill.functions.times import midnight_of
from ordermill.operators.changes import get_first_insert_times
from ordermill.operators.lines import STANDARD_RULE, SalesRule, item_totals
from ordermill.plans.ledger import INITIAL_WATERMARK, SUCCESS, is_after_watermark
from ordermill.sources.shop import Shop


def count_loads_per_order(
    shop: Shop, changes: DataFrame, runs: DataFrame, rule: SalesRule = STANDARD_RULE
) -> DataFrame:
    """Return ``times_loaded``, load status and revenue for each order with a logged insert.

    An order is loaded by consecutive runs, from the first after its insert to the first on or after
    its order date. Two lookups therefore replace a cross join of orders and runs.
    """
    run_starts = runs.filter(F.col("status") == SUCCESS).select("start_time").distinct()
    run_count, last_start = run_starts.agg(F.count("*"), F.max("start_time")).first()
    calendar = _build_run_calendar(run_starts)

    def with_prior_run_count(
        df: DataFrame, timestamp: Column, output_col: str
    ) -> DataFrame:
        day = timestamp.cast("date")
        same_day_count = F.array_size(
            F.filter("starts", lambda start: start < timestamp)
        )
        fallback_count = F.when(
            day > F.lit(last_start and last_start.date()), run_count
        ).otherwise(0)
        count = F.coalesce(
            F.col("earlier_runs") + same_day_count, fallback_count
        ).alias(output_col)
        return df.join(calendar, day == F.col("day"), "left").select(*df.columns, count)

    orders = shop.orders.join(get_first_insert_times(changes), "order_id")
    orders = orders.join(item_totals(shop, rule), "order_id", "left")
    orders = with_prior_run_count(orders, F.col("entered_at"), "before_entry")
    orders = with_prior_run_count(
        orders, midnight_of(F.col("order_date")), "before_date"
    )

    last_run = F.least(F.col("before_date") + 1, F.lit(run_count))
    later_run_loads = F.greatest(
        last_run - F.greatest("before_entry", F.lit(1)), F.lit(0)
    )
    in_first_run = (
        (F.col("before_entry") == 0)
        & is_after_watermark(INITIAL_WATERMARK)
        & (run_count > 0)
    )
    load_count = F.col("times_loaded")
    load_status = first_label(
        {
            "once": load_count == 1,
            "repeated": load_count > 1,
            "pending": is_after_watermark(last_start or INITIAL_WATERMARK),
        },
        otherwise="missed",
    )
    return orders.withColumn(
        "times_loaded", later_run_loads + in_first_run.cast("long")
    ).select(
        "order_id",
        "entered_at",
        load_count,
        load_status.alias("verdict"),
        to_amount(F.zeroifnull(F.when(rule.order_counts, F.col("cents")))).alias(
            "order_revenue"
        ),
    )


def _build_run_calendar(run_starts: DataFrame) -> DataFrame:
    """Return one row per ``day`` from first to last run, with ``starts`` and ``earlier_runs``."""
    run_day = F.col("run_day")
    window = Window.orderBy("run_day")
    daily_runs = run_starts.groupBy(
        F.col("start_time").cast("date").alias("run_day")
    ).agg(F.collect_list("start_time").alias("starts"))
    # Forward-fill days without runs from the previous run day, whose starts all count as earlier.
    return daily_runs.withColumns(
        {
            "earlier_runs": F.sum(F.size("starts")).over(window) - F.size("starts"),
            "until": F.coalesce(F.date_sub(F.lead(run_day).over(window), 1), run_day),
        }
    ).select(
        F.explode(F.sequence(run_day, "until")).alias("day"), "starts", "earlier_runs"
    )
