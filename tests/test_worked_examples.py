"""Hand-computed expected results for each rule's boundary cases. All data is synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from statistics import mean, stdev

import pytest

from ordermill.catalogue import discover_queries
from ordermill.schemas import (
    CUSTOMERS,
    ORDER_CHANGES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RUN_LEDGER,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.shops import SMALL_SHOP, write_tables

MONDAY = datetime(2024, 2, 5)

DROP = {
    CUSTOMERS.raw: [
        (1, "é" * 100, "a@example.test", None, "2024-02-29"),
        (2, "é" * 101, "a@example.test", "", "2023-02-29"),
        (None, "", "A@example.test", None, None),
    ],
    PRODUCTS.raw: [
        (10, "Atlas", "Books", "0.004"),
        (11, "Dice", "Games", " 0.005 "),
        (12, "NULL", None, "99999999.995"),
    ],
    ORDERS.raw: [
        *[(100, 1, " 2024-01-10 ", "completed")] * 2,
        (101, 9, "2024-02-02", " SHIPPED"),
        (102, None, "2024-02-01", "processing"),
        (107, 2, "2024-11-01", "canceled"),
        (107, 2, "2024-11-01", None),
        (108, 2, "2024-11-01", "shipped"),
    ],
    ORDER_ITEMS.raw: [
        (1, 100, 10, "2.0"),
        (2, 999, 99, "-0"),
        (3, 999, None, "2147483648"),
    ],
}


def change(seq, hours, operation, order_id, status="processing"):
    return (
        seq,
        MONDAY + timedelta(hours=hours),
        operation,
        order_id,
        1,
        MONDAY.date(),
        status,
    )


@pytest.fixture
def result(spark, tmp_path):
    """Return a query runner over SMALL_SHOP and the raw tables, with optional table overrides."""

    def run_query(name, tables=None, *args):
        source = write_tables(tmp_path / "shop", SMALL_SHOP | DROP | (tables or {}))
        return collect_sorted_rows(discover_queries()[name](spark, source, *args))

    return run_query


def test_not_null_audit_flags_only_nulls_in_required_columns(result):
    rows = result("audit_not_null")
    assert len(rows) == 16
    assert [row[:4] for row in rows if not row[4]] == [
        ("raw_customers", "customer_id", 3, 1),
        ("raw_customers", "registration_date", 3, 1),
        ("raw_order_items", "product_id", 3, 1),
        ("raw_orders", "customer_id", 7, 1),
        ("raw_orders", "status", 7, 1),
        ("raw_products", "category", 3, 1),
    ]


def test_unique_key_audit_distinguishes_exact_duplicates_from_conflicts(result):
    assert result("audit_unique_key") == [
        ("raw_customers", "email", "a@example.test", 2, 2),
        ("raw_orders", "order_id", "100", 2, 1),
        ("raw_orders", "order_id", "107", 2, 2),
    ]


def test_foreign_key_audit_finds_orphans_and_ignores_null_keys(result):
    assert result("audit_foreign_key") == [
        ("raw_order_items", "order_id", 999, 2),
        ("raw_order_items", "product_id", 99, 1),
        ("raw_orders", "customer_id", 9, 1),
    ]


def test_positive_audit_checks_prices_after_rounding(result):
    assert result("audit_positive") == [
        ("raw_order_items", "quantity", 2, "-0"),
        ("raw_products", "unit_price", 10, "0.004"),
    ]


def test_allowed_values_audit_suggests_fixes_for_case_and_whitespace_only(result):
    assert result("audit_allowed_values") == [
        (101, " SHIPPED", "shipped"),
        (107, "canceled", None),
    ]


def test_type_audit_flags_values_just_outside_type_limits(result):
    assert result("audit_types") == [
        ("raw_customers", "customer_name", 2, "é" * 101, "too_long"),
        ("raw_customers", "registration_date", 2, "2023-02-29", "unreadable"),
        ("raw_order_items", "quantity", 1, "2.0", "unreadable"),
        ("raw_order_items", "quantity", 3, "2147483648", "unreadable"),
        ("raw_products", "unit_price", 12, "99999999.995", "unreadable"),
    ]


def test_consistency_audit_flags_implausible_orders(result):
    days = ["2000-01-01", "2000-01-02", "2023-01-01", "2024-12-31", "2025-01-01"]
    days += ["2024-01-01"] * 3
    orders = [
        (100 + n, 1, date.fromisoformat(day), "cancelled") for n, day in enumerate(days)
    ]
    assert [row[:2] for row in result("audit_order_consistency", {ORDERS: orders})] == [
        (100, "before_first_watermark"),
        (100, "before_registration"),
        (101, "before_registration"),
        (104, "future_dated"),
        (105, "all_over_cap"),
        (107, "no_items"),
    ]


def test_export_diff_is_limited_to_export_date_range(result):
    late_orders = [
        (109, 1, date(2024, 10, 31), "shipped"),
        (110, 1, date(2024, 11, 1), "shipped"),
    ]
    assert result("order_export_diff", {ORDERS: SMALL_SHOP[ORDERS] + late_orders}) == [
        (101, "changed", "customer_id,order_date,status"),
        (102, "changed", "customer_id"),
        (107, "conflict", None),
        (108, "new", None),
        (110, "missing", None),
    ]


def test_watermark_misses_backdated_orders_and_reprocesses_future_dated_orders(result):
    first_run = datetime(2024, 2, 1)
    second_run = datetime(2024, 2, 2)
    inserts = {
        100: first_run,
        101: first_run + timedelta(seconds=1),
        104: first_run,
        106: MONDAY,
    }
    tables = {
        RUN_LEDGER: [
            (start, start, 0, "success")
            for start in (first_run, second_run, second_run)
        ],
        ORDER_CHANGES: [
            (n, ts, "insert", n, None, None, None) for n, ts in inserts.items()
        ],
    }
    assert [(row[0], *row[2:]) for row in result("watermark_gap_audit", tables)] == [
        (100, 1, "once", 30.0),
        (101, 0, "missed", 10.0),
        (104, 2, "repeated", 250.0),
        (106, 0, "pending", 30.0),
    ]


def test_status_history_and_transitions_follow_change_log_sequence(result):
    changes = [
        change(4, 6, "update", 100),
        *[change(3, 6, "update", 100, "cancelled")] * 2,
        change(5, 8, "delete", 100, None),
        change(2, 1, "update", 100),
        change(1, 0, "insert", 100),
    ]
    updated_at = MONDAY.replace(hour=6)
    deleted_at = MONDAY.replace(hour=8)
    assert result("order_status_history", {ORDER_CHANGES: changes}) == [
        (100, 1, "processing", MONDAY, updated_at, False),
        (100, 2, "cancelled", updated_at, updated_at, False),
        (100, 3, "processing", updated_at, deleted_at, False),
        (100, 4, "deleted", deleted_at, None, True),
    ]
    assert result("status_transitions", {ORDER_CHANGES: changes}) == [
        ("cancelled", "processing", 1, 0.0, "regained"),
        ("processing", "cancelled", 1, 6.0, "lost"),
        ("processing", "deleted", 1, 2.0, "lost"),
    ]


def test_backlog_starts_with_unlogged_orders_and_includes_days_without_changes(result):
    changes = [
        change(1, -30, "insert", 106),
        change(2, 9, "update", 106, "shipped"),
        change(3, 30, "update", 106, "completed"),
    ]
    assert result("daily_order_backlog", {ORDER_CHANGES: changes}) == [
        (date(2024, 2, 1), 1, 0, 1, 40.0),
        (date(2024, 2, 2), 0, 0, 1, 40.0),
        (date(2024, 2, 3), 1, 0, 2, 70.0),
        (date(2024, 2, 4), 0, 0, 2, 70.0),
        (date(2024, 2, 5), 0, 1, 1, 40.0),
        (date(2024, 2, 6), 0, 0, 1, 40.0),
    ]


def test_fulfilment_time_is_measured_from_insert_to_first_subsequent_shipment(result):
    changes = [change(n, 0, "insert", n) for n in (1, 2, 3)] + [
        change(4, -1, "insert", 4)
    ]
    shipments = [(1, -5), (1, 2), (1, 9), (2, 10)]
    changes += [
        change(10 + n, h, "update", o, "shipped") for n, (o, h) in enumerate(shipments)
    ]
    assert result("fulfilment_times", {ORDER_CHANGES: changes}) == [
        (date(2024, 1, 29), 1, 0, None, None, None),
        (date(2024, 2, 5), 3, 2, 6.0, 2.0, 10.0),
    ]


def test_rfm_assigns_equal_scores_to_tied_customers(result):
    assert result("customer_rfm") == [
        (1, 332, 3, 70.0, 4, 4, 2),
        (2, 334, 1, 40.0, 1, 1, 1),
        (4, 333, 1, 250.0, 2, 1, 4),
    ]


def test_cohort_retention_counts_all_customers_and_excludes_months_before_registration(
    result,
):
    customers = [(*row[:4], date(2024, 2, 29)) for row in SMALL_SHOP[CUSTOMERS]]
    orders = [*SMALL_SHOP[ORDERS][:-1], (106, 1, date(2024, 3, 1), "completed")]
    assert result("cohort_retention", {CUSTOMERS: customers, ORDERS: orders}) == [
        (date(2024, 2, 1), 0, 5, 3, 0.6, 300.0, 60.0),
        (date(2024, 2, 1), 1, 5, 1, 0.2, 30.0, 66.0),
    ]


def test_city_analytics_normalises_names_and_keeps_null_city(result):
    cities = ["Ørby", " ØRBY ", None, " ", "Elm"]
    customers = [
        (*row[:3], city, row[4]) for row, city in zip(SMALL_SHOP[CUSTOMERS], cities)
    ]
    assert result("city_analytics", {CUSTOMERS: customers}) == [
        ("elm", 1, 0, 0, 0.0, None, None),
        ("ørby", 2, 2, 4, 110.0, 27.5, "Games"),
        (None, 2, 1, 1, 250.0, 250.0, "Tools & DIY"),
    ]


def test_largest_outlier_masks_second_largest_for_one_iteration(result):
    revenues = [1000, 100, *[10] * 11]
    tables = {
        ORDERS: [(n, n, MONDAY.date(), "shipped") for n in range(13)],
        ORDER_ITEMS: [(n, n, 11, revenue // 10) for n, revenue in enumerate(revenues)],
    }
    cutoff_1, cutoff_2 = (
        mean(sample) + 3 * stdev(sample) for sample in (revenues, revenues[1:])
    )
    expected = [(0, 1000.0, 1, cutoff_1), (1, 100.0, 2, cutoff_2)]
    assert_same_rows(result("outlier_clipping", tables), expected)


def test_abc_class_thresholds_are_inclusive(result):
    tables = {
        PRODUCTS: [(n, "Thing", "Things", Decimal(1)) for n in range(4)],
        ORDER_ITEMS: [
            (n, 100, n, quantity) for n, quantity in enumerate([80, 15, 5, 101])
        ],
    }
    assert result("product_abc_classes", tables) == [
        (0, 80.0, 1, 0.8, "A"),
        (1, 15.0, 2, 0.95, "B"),
        (2, 5.0, 3, 1.0, "C"),
        (3, 0.0, 4, 1.0, "unsold"),
    ]


def test_orders_are_renumbered_by_date_even_without_items(result, store):
    tables = {
        ORDERS: [
            (n, 1, date(2024, 1, day), "cancelled")
            for n, day in {5: 2, 7: 1, 9: 1}.items()
        ],
        ORDER_ITEMS: [(10, 5, 10, 1), (20, 9, 10, 1), (30, 6, 10, 1)],
    }
    assert result("assign_serial_keys", tables, store.folder) == [
        (10, 5, 2, 3),
        (20, 9, 1, 2),
    ]
    renumbered_df = store.read("renumbered_orders").select("order_id", "new_order_id")
    assert collect_sorted_rows(renumbered_df) == [(5, 3), (7, 1), (9, 2)]
