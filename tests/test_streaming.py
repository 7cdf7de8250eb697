"""Tests for how streaming tables handle late and duplicate records across micro-batches."""

from concurrent.futures import ThreadPoolExecutor, wait
from datetime import date, datetime, timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest

from ordermill.schemas import ORDER_CHANGES, ORDER_ITEMS
from ordermill.sources.folder import FolderStore
from ordermill.sources.shop import read_shop
from ordermill.streaming.customer_summary import LiveCustomerSummary
from ordermill.streaming.feeds import BATCH_BYTES_SETTING, read_feed, replay_table
from ordermill.streaming.line_matching import MatchedLines
from ordermill.streaming.net_revenue import NetCategoryRevenue
from ordermill.streaming.overdue import OverdueOrders
from ordermill.streaming.queries import stream_status_windows
from ordermill.streaming.running import run_stream
from ordermill.streaming.sessions import CustomerSessions
from tests.comparison import collect_sorted_rows
from tests.shops import create_arrow_table, write_tables

NOON = datetime(2024, 5, 1, 12)
JANUARY = date(2024, 1, 10)


def after(hours):
    return NOON + timedelta(hours=hours)


def change(change_id, offset_hours, operation, order_id, status="processing"):
    return (change_id, after(offset_hours), operation, order_id, 1, JANUARY, status)


@pytest.fixture
def arrive(tmp_path):
    """Return a function that adds a Parquet file to a table's folder and returns that folder."""
    file_ids = count()

    def add_file(rows, table=ORDER_CHANGES):
        folder = tmp_path / "feeds" / f"{table.name}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        # Write, then rename atomically, so a running stream never reads a partial file.
        pq.write_table(create_arrow_table(rows, table.schema), tmp_path / "upload")
        (tmp_path / "upload").rename(folder / f"{next(file_ids)}.parquet")
        return folder

    return add_file


@pytest.fixture
def deliver(spark, arrive):
    """Return a function that adds an input file, restarts a job and collects its output table."""

    def run_with_new_file(job, rows, table=ORDER_CHANGES):
        run_stream(job.follow(read_feed(spark, str(arrive(rows, table)), table)))
        return collect_sorted_rows(job.read())

    return run_with_new_file


def test_late_order_merges_two_sessions(store, deliver):
    first, middle, last = (change(n, n / 2, "insert", n) for n in range(3))
    assert len(deliver(CustomerSessions(store), [first, last])) == 2
    assert deliver(CustomerSessions(store), [middle, first]) == [(1, NOON, after(1), 3)]


def test_unshipped_order_becomes_overdue_and_late_shipment_event_retracts_alert(
    store, deliver
):
    changes_at_deadline = [change(1, 0, "insert", 7), change(3, 72, "update", 8)]
    assert deliver(OverdueOrders(store), changes_at_deadline) == []
    changes_after_deadline = [change(4, 73, "update", 8)]
    assert deliver(OverdueOrders(store), changes_after_deadline) == [
        (7, NOON, after(72), None)
    ]
    assert deliver(OverdueOrders(store), [change(2, 72, "update", 7, "shipped")]) == []


def test_late_rows_do_not_rewind_event_time_and_state_keeps_only_pending_orders(
    store, deliver
):
    shipped_order_changes = [
        change(3, 100, "insert", 9),
        change(4, 100, "update", 9, "shipped"),
    ]
    assert (
        deliver(
            OverdueOrders(store), [change(2, 100, "insert", 8), *shipped_order_changes]
        )
        == []
    )
    job = OverdueOrders(store)
    assert deliver(job, [change(1, 0, "insert", 7)]) == [(7, NOON, after(72), None)]
    assert collect_sorted_rows(job.waiting.read()) == [
        (8, after(100), after(172), None)
    ]


def test_only_newer_change_restores_revenue_of_deleted_order(
    spark, corner_shop, store, deliver
):
    def get_january_revenue_after(changes):
        rows = deliver(
            NetCategoryRevenue(store, read_shop(spark, corner_shop)), changes
        )
        return [row[1:] for row in rows if row[0] == JANUARY]

    assert get_january_revenue_after([change(5, 0, "delete", 100)]) == []
    assert get_january_revenue_after([change(4, 0, "update", 100)]) == []
    assert get_january_revenue_after([change(6, 0, "update", 100)]) == [
        ("Books", 1, 20.0),
        ("Games", 1, 10.0),
    ]


def test_order_split_across_batches_is_counted_once(spark, corner_shop, store, deliver):
    shop = read_shop(spark, corner_shop)
    job = LiveCustomerSummary(store, shop.orders, shop.products, shop.customers)
    assert deliver(job, [(1, 100, 11, 1)], ORDER_ITEMS) == [
        (1, "Ada", 1, 10.0, 10.0, "Games")
    ]
    assert deliver(job, [(2, 100, 10, 1)], ORDER_ITEMS) == [
        (1, "Ada", 1, 30.0, 30.0, "Books")
    ]


def test_lines_are_joined_once_regardless_of_arrival_order(
    spark, corner_shop, store, arrive
):
    def get_matched_item_ids_after(changes, items):
        job = MatchedLines(store, read_shop(spark, corner_shop).products)
        feeds = {
            ORDER_CHANGES: arrive(changes),
            ORDER_ITEMS: arrive(items, ORDER_ITEMS),
        }
        run_stream(
            job.follow(*(read_feed(spark, str(feeds[table]), table) for table in feeds))
        )
        return sorted(row.item_id for row in job.read().collect())

    early_order = change(1, 0, "insert", 100)
    late_order = change(2, 0, "insert", 101)
    assert get_matched_item_ids_after([early_order], [(1, 101, 10, 1)]) == []
    assert get_matched_item_ids_after([late_order, late_order], [(2, 100, 10, 1)]) == [
        1,
        2,
    ]
    assert get_matched_item_ids_after([early_order, late_order], [(3, 101, 10, 1)]) == [
        1,
        2,
        3,
    ]


def test_named_query_processes_new_files_in_table_folder(spark, store, arrive):
    source = str(arrive([change(1, 0, "insert", 1)]).parent)
    assert collect_sorted_rows(stream_status_windows(spark, source, store.folder)) == [
        (NOON, 1, 1, 0, 0, 0, 0)
    ]
    arrive([change(1, 0, "insert", 1), change(2, 0.5, "update", 1, "shipped")])
    assert collect_sorted_rows(stream_status_windows(spark, source, store.folder)) == [
        (NOON, 2, 1, 0, 1, 0, 0)
    ]


def test_micro_batches_respect_byte_limit(spark, store, arrive):
    [folder] = {arrive([change(n, 0, "insert", n)]) for n in range(6)}
    session, batch_sizes = spark.newSession(), []
    session.conf.set(
        BATCH_BYTES_SETTING, str(2 * (folder / "0.parquet").stat().st_size)
    )
    stream_df = replay_table(
        str(folder.parent), ORDER_CHANGES, FolderStore(session, store.folder), 1, False
    )
    run_stream(
        stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batch_sizes.append(batch_df.count())
        )
    )
    assert batch_sizes == [2, 2, 2]


def test_static_source_replay_rejects_live_mode_and_changed_files(store, tmp_path):
    source = write_tables(tmp_path / "shop", {ORDER_ITEMS: [(1, 100, 10, 1)]})
    replay_table(source, ORDER_ITEMS, store, 1, live=False)
    with pytest.raises(ValueError, match="would miss new rows"):
        replay_table(source, ORDER_ITEMS, store, 1, live=True)
    write_tables(tmp_path / "shop", {ORDER_ITEMS: [(1, 100, 10, 2)]})
    with pytest.raises(ValueError, match="have changed"):
        replay_table(source, ORDER_ITEMS, store, 1, live=False)


def test_named_query_with_trigger_interval_runs_until_stopped(spark, store, arrive):
    source = str(arrive([change(1, 0, "insert", 1)]).parent)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_status_windows, spark, source, store.folder, every_seconds=1
        )
        while not (spark.streams.active or future.done()):
            wait([future], timeout=0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            arrive([change(2, 0, "insert", 2)])
            query.processAllAvailable()
        finally:
            query.stop()
    assert collect_sorted_rows(future.result()) == [(NOON, 2, 2, 0, 0, 0, 0)]
