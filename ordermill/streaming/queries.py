"""The streaming jobs as named queries.

Each query streams its input tables until all available data is processed, then returns its output
table. The first run uses about ``batches`` micro-batches, or more if they would exceed the size
limit. Rerunning with the same ``output_dir`` resumes from the checkpoint and processes only new
rows. With ``every_seconds`` set, the query keeps running and polls table folders for new files at
that interval.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.schemas import (
    CUSTOMERS,
    ORDER_CHANGES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Table,
)
from ordermill.sources.locations import output_store, read_table, read_tables
from ordermill.sources.shop import read_sales
from ordermill.streaming.customer_summary import LiveCustomerSummary
from ordermill.streaming.feeds import replay_table
from ordermill.streaming.item_intake import OrderItemRouter
from ordermill.streaming.line_matching import MatchedLines
from ordermill.streaming.net_revenue import NetCategoryRevenue
from ordermill.streaming.overdue import OverdueOrders
from ordermill.streaming.running import StreamingJob, run_stream
from ordermill.streaming.sessions import CustomerSessions
from ordermill.streaming.status_counts import HourlyStatusCounts

BATCHES = 3


def stream_customer_analytics(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    every_seconds: int = 0,
) -> DataFrame:
    """Update the customer summary incrementally as order lines arrive.

    After every micro-batch the table matches a full refresh over the lines received so far. Only
    the customers in the batch are written.
    """
    store = output_store(spark, output_dir)
    job = LiveCustomerSummary(
        store, *read_tables(spark, source, ORDERS, PRODUCTS, CUSTOMERS)
    )
    return _run_streaming_job(job, source, [ORDER_ITEMS], batches, every_seconds)


def stream_item_quarantine(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    every_seconds: int = 0,
) -> DataFrame:
    """Validate incoming raw order lines and route each to a typed table or a quarantine table.

    Redelivered lines are deduplicated to avoid double counting. Returns the lines from both tables
    with their outcomes.
    """
    store = output_store(spark, output_dir)
    job = OrderItemRouter(store, *read_tables(spark, source, ORDERS.raw, PRODUCTS.raw))
    return _run_streaming_job(job, source, [ORDER_ITEMS.raw], batches, every_seconds)


def stream_status_windows(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    every_seconds: int = 0,
) -> DataFrame:
    """Count new, shipped, completed, cancelled and deleted orders per hour.

    A shipping stall or a spike in cancellations is visible within the hour. Each change is counted
    once, in the window that contains its event time.
    """
    store = output_store(spark, output_dir)
    job = HourlyStatusCounts(store)
    return _run_streaming_job(job, source, [ORDER_CHANGES], batches, every_seconds)


def stream_order_line_join(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    every_seconds: int = 0,
) -> DataFrame:
    """Join new orders to their lines, regardless of arrival order, and price the matched lines.

    This shows what is being ordered before the next export of the orders table. Later cancellations
    do not retract rows; use ``stream_net_category_revenue`` for that.
    """
    store = output_store(spark, output_dir)
    job = MatchedLines(store, read_table(spark, source, PRODUCTS))
    return _run_streaming_job(
        job, source, [ORDER_CHANGES, ORDER_ITEMS], batches, every_seconds
    )


def stream_net_category_revenue(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    every_seconds: int = 0,
) -> DataFrame:
    """Maintain daily category revenue, retracting it when orders are cancelled or deleted.

    The table is initialized from the stored orders and updated from the change log. A reopened
    order is counted again, and a change older than the last one applied is ignored.
    """
    store = output_store(spark, output_dir)
    job = NetCategoryRevenue(store, read_sales(spark, source))
    return _run_streaming_job(job, source, [ORDER_CHANGES], batches, every_seconds)


def stream_customer_sessions(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    every_seconds: int = 0,
) -> DataFrame:
    """Group each customer's new orders into sessions with at most 30 minutes between orders.

    Orders in a session can be shipped together, and a very long session suggests a bot. A
    late-arriving order can merge two sessions.
    """
    store = output_store(spark, output_dir)
    job = CustomerSessions(store)
    return _run_streaming_job(job, source, [ORDER_CHANGES], batches, every_seconds)


def stream_overdue_orders(
    spark: SparkSession,
    source: str,
    output_dir: str | None = None,
    batches: int = BATCHES,
    every_seconds: int = 0,
) -> DataFrame:
    """Emit an alert for each order that is still unshipped three days after entry.

    These orders already count as revenue. If an order is resolved after the deadline, its alert is
    kept and records the resolution time.
    """
    store = output_store(spark, output_dir)
    job = OverdueOrders(store)
    return _run_streaming_job(job, source, [ORDER_CHANGES], batches, every_seconds)


def _run_streaming_job(
    job: StreamingJob,
    source: str,
    tables: list[Table],
    batches: int,
    every_seconds: int,
) -> DataFrame:
    streams = [
        replay_table(source, table, job.store, batches, every_seconds > 0)
        for table in tables
    ]
    run_stream(job.follow(*streams), every_seconds)
    return job.read()
