"""Test that rerunning a job with the same arguments and output folder picks up new data."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from ordermill.catalogue import definition, discover_queries
from ordermill.maintenance import queries
from ordermill.maintenance.corrections import CorrectedTotals
from ordermill.schemas import CUSTOMERS, ORDER_CHANGES, ORDER_ITEMS, ORDERS, PRODUCTS
from tests.comparison import assert_matches_sql, collect_sorted_rows, fetch_sql_rows
from tests.shops import SMALL_SHOP, awkward, write_tables

# Input tables that contain only half their rows on each job's first run.
INCREMENTAL_TABLES_BY_QUERY = {
    "orders_merge_changes": [ORDER_CHANGES],
    "monthly_backfill": [ORDER_CHANGES],
    "customer_totals_upsert": [ORDERS, ORDER_ITEMS],
    "stream_customer_analytics": [ORDER_ITEMS],
    "stream_item_quarantine": [ORDER_ITEMS.raw],
    "stream_status_windows": [ORDER_CHANGES],
    "stream_order_line_join": [ORDER_CHANGES, ORDER_ITEMS],
    "stream_net_category_revenue": [ORDER_CHANGES],
    "stream_customer_sessions": [ORDER_CHANGES],
    "stream_overdue_orders": [ORDER_CHANGES],
}


def downsample_tables(*tables):
    return {
        table: rows[::2] if table in tables else rows
        for table, rows in awkward().items()
    }


@pytest.fixture(scope="module")
def second_runs(request, spark, tmp_path_factory):
    """Run the selected jobs' rerun checks concurrently and return their futures by query name."""

    def run_twice(name, folder):
        query = discover_queries()[name]
        output_dir = str(folder / "out")
        query(
            spark,
            write_tables(
                folder / "shop", downsample_tables(*INCREMENTAL_TABLES_BY_QUERY[name])
            ),
            output_dir,
        )
        source = write_tables(folder / "shop", awkward())
        result_df = query(spark, source, output_dir).drop("rebuilt")
        sql = f"SELECT {', '.join(result_df.columns)} FROM ({definition(name)})"
        assert_matches_sql(result_df, sql, source)

    items = [
        item for item in request.session.items if "second_runs" in item.fixturenames
    ]
    folders = {
        item.callspec.params["name"]: tmp_path_factory.mktemp("job") for item in items
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(run_twice, name, folder)
            for name, folder in folders.items()
        }


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a function that runs a job on ``SMALL_SHOP`` with table overrides and collects its rows."""

    def run(query, table_overrides, **options):
        source = write_tables(tmp_path / "shop", SMALL_SHOP | table_overrides)
        return collect_sorted_rows(query(spark, source, store.folder, **options))

    return run


def test_corrections_accumulate_across_batches(spark, store, tmp_path):
    for tables in (downsample_tables(ORDER_CHANGES), awkward()):
        source = write_tables(tmp_path / "shop", tables)
        queries.late_change_corrections(spark, source, store.folder)
    expected_sql = """
        SELECT customer_id, count(DISTINCT order_id), sum(quantity * unit_price * 100)
        FROM ${orders_merge_changes} JOIN order_items USING (order_id) NATURAL JOIN products
        WHERE quantity <= 100 AND status IS DISTINCT FROM 'cancelled' AND customer_id IS NOT NULL
        GROUP BY ALL
    """
    assert collect_sorted_rows(
        CorrectedTotals(store).table.read()
    ) == collect_sorted_rows(fetch_sql_rows(source, expected_sql))


def test_totals_stay_exact_after_period_close_or_order_deletion(deliver):
    ada = (1, 3, 70.0, 70 / 3, "Games", date(2024, 2, 3))
    bo = (2, 1, 40.0, 40.0, "Books", date(2024, 2, 1))
    di = (4, 1, 250.0, 250.0, "Tools & DIY", date(2024, 2, 2))
    batch_ends = [date(2024, 1, 31), date(2024, 2, 1)]
    assert deliver(queries.customer_totals_upsert, {}, batch_ends=batch_ends[:1]) == [
        ada,
        bo,
        di,
    ]
    assert deliver(queries.customer_totals_upsert, {}, batch_ends=batch_ends) == [
        ada,
        bo,
        di,
    ]

    remaining_orders = {ORDERS: SMALL_SHOP[ORDERS][:3]}
    ada = (1, 2, 40.0, 20.0, "Books", date(2024, 2, 1))
    assert deliver(
        queries.customer_totals_upsert, remaining_orders, batch_ends=batch_ends
    ) == [ada, bo]


def test_customers_upsert_identifies_batches_by_content(deliver, store):
    def upsert_customers(*customers):
        raw_rows = [
            (n, "Ada", f"{local_part}@example.test", "Elm", "2023-01-01")
            for n, local_part in customers
        ]
        tables = {CUSTOMERS: SMALL_SHOP[CUSTOMERS][:1], CUSTOMERS.raw: raw_rows}
        return [
            (row[0], row[2][:3], row[-1])
            for row in deliver(queries.customers_upsert, tables)
        ]

    assert upsert_customers((1, "new"), (2, "ada")) == [(1, "new", "updated")]
    assert upsert_customers((2, "ada"), (1, "new")) == [(1, "new", "updated")]
    quarantined_df = store.read("customers_quarantine").select("customer_id", "outcome")
    assert collect_sorted_rows(quarantined_df) == [(2, "email_taken")]
    assert upsert_customers((2, "ada")) == [
        (1, "new", "unchanged"),
        (2, "ada", "inserted"),
    ]


def test_price_restatement_uses_previous_update_as_baseline(deliver):
    def restate_totals(price):
        return deliver(
            queries.price_change_restatement, {PRODUCTS.raw: [(12, None, None, price)]}
        )

    assert [row[:3] for row in restate_totals("3")] == [
        (1, 70.0, 72.0),
        (4, 250.0, 300.0),
    ]
    assert [row[:3] for row in restate_totals("4")] == [
        (1, 72.0, 76.0),
        (4, 300.0, 400.0),
    ]


def test_merge_resolves_foreign_keys_against_existing_and_previously_merged_rows(
    deliver, store
):
    first_batch = {
        CUSTOMERS.raw: [(6, "Flo", "flo@example.test", None, " 2024-03-01 ")],
        PRODUCTS.raw: [(12, "Nails", "Tools & DIY", "0.004")],
        ORDERS.raw: [
            (107, 6, "2024-03-01", "shipped"),
            (108, 7, "2024-03-01", "shipped"),
        ],
        ORDER_ITEMS.raw: [(11, 107, 10, "+2"), (12, 108, 10, "1"), (7, 104, 12, "101")],
    }
    ada = (1, "Ada", 3, 70.0)
    bo = (2, "O'Neil, Bo", 1, 40.0)
    assert deliver(queries.shop_drop_merge, first_batch) == [
        ada,
        bo,
        (6, "Flo", 1, 40.0),
    ]
    second_batch = dict.fromkeys(first_batch, []) | {
        ORDER_ITEMS.raw: [(13, 107, 12, "2")]
    }
    assert deliver(queries.shop_drop_merge, second_batch) == [
        ada,
        bo,
        (6, "Flo", 1, 45.0),
    ]

    assert collect_sorted_rows(store.read("merged_customer_totals")) == [
        ada,
        bo,
        (6, "Flo", 1, 45.0),
    ]
    assert collect_sorted_rows(store.read("order_items_quarantine")) == [
        (12, 108, 10, "1", 1, "orphan")
    ]
    assert store.read("products_quarantine").first()[-3:] == ("0.004", 1, "check")
