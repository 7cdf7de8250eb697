import json
import re
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ordermill.operators.checks import QualityError
from ordermill.plans import replay
from ordermill.plans.config import Config, run_configured
from ordermill.plans.jobs import (
    FULL_REFRESH,
    GATED_REFRESH,
    INCREMENTAL,
    OUTLIER_REFRESH,
    configured_refresh,
)
from ordermill.plans.ledger import RunLedger
from ordermill.plans.queries import SPECS_DIR, ledger_replay
from ordermill.plans.runner import Destination, run_job
from ordermill.plans.settings import SettingsError, read_settings
from ordermill.plans.spec import JobSpec
from ordermill.schemas import CUSTOMERS, ORDER_CHANGES, ORDER_ITEMS, ORDERS, RUN_LEDGER
from ordermill.scratch import materialize
from ordermill.sources.locations import open_store
from ordermill.sources.shop import read_shop
from ordermill.sources.store import SchemaError
from ordermill.steps.queries import records_to_json, report_incremental
from tests.comparison import collect_sorted_rows
from tests.shops import SMALL_SHOP, SMALL_SHOP_SUMMARY, write_tables

CONFIGURED_JOB = configured_refresh("totals", "totals.csv")


@pytest.fixture
def shop(spark, corner_shop):
    return read_shop(spark, corner_shop)


@pytest.fixture
def nameless(shop):
    """Return the shop with a null name for one customer who has orders."""
    customer_name = F.when(F.col("customer_id") != 4, F.col("customer_name"))
    return replace(
        shop, customers=shop.customers.withColumn("customer_name", customer_name)
    )


@pytest.fixture
def destination(store):
    return Destination(store, store.folder, single_csv=True)


@pytest.fixture(scope="module")
def one_big_spender(tmp_path_factory):
    day, customer_ids = date(2024, 1, 1), range(1, 13)
    tables = {
        CUSTOMERS: [
            (n, f"Buyer {n}", f"{n}@example.test", None, day) for n in customer_ids
        ],
        ORDERS: [(n, n, day, "completed") for n in customer_ids],
        ORDER_ITEMS: [(n, n, 11, 100 if n == 7 else 1) for n in customer_ids],
    }
    return write_tables(tmp_path_factory.mktemp("spender"), SMALL_SHOP | tables)


def make_fixed_clock(day):
    return lambda: datetime(2024, 2, day, 9)


def test_full_refresh_publishes_table_and_csv_idempotently(shop, destination, tmp_path):
    run_job(FULL_REFRESH, shop, destination)
    result = run_job(FULL_REFRESH, shop, destination)
    assert (
        collect_sorted_rows(destination.store.read("customer_analytics"))
        == SMALL_SHOP_SUMMARY
    )
    assert (tmp_path / "customer_analytics.csv").read_text().splitlines() == [
        "customer_id,customer_name,total_orders,total_revenue,avg_order_value,top_category",
        "1,Ada,3,70.0,23.333333333333332,Games",
        '2,"O\'Neil, Bo",1,40.0,40.0,Books',
        "4,Di,1,250.0,250.0,Tools & DIY",
    ]
    assert result.rows_extracted == {
        table.name: len(rows) for table, rows in SMALL_SHOP.items()
    }
    assert result.rows_loaded == 3


def test_strict_job_raises_before_any_write(nameless, destination, tmp_path):
    with pytest.raises(QualityError, match="No Nulls"):
        run_job(FULL_REFRESH, nameless, destination)
    assert not list(tmp_path.iterdir())


def test_failed_quality_gate_is_recorded_and_keeps_outputs(
    shop, nameless, destination, tmp_path
):
    run_job(GATED_REFRESH, shop, destination, make_fixed_clock(1))
    published_rows = collect_sorted_rows(destination.store.read(GATED_REFRESH.table))
    exported_csv = (tmp_path / GATED_REFRESH.csv_path).read_text()

    assert not run_job(
        GATED_REFRESH, nameless, destination, make_fixed_clock(2)
    ).published
    with pytest.raises(QualityError, match="No Nulls"):
        run_job(
            replace(GATED_REFRESH, strict=True),
            nameless,
            destination,
            make_fixed_clock(3),
        )

    assert (
        collect_sorted_rows(destination.store.read(GATED_REFRESH.table))
        == published_rows
    )
    assert (tmp_path / GATED_REFRESH.csv_path).read_text() == exported_csv
    assert not read_settings(tmp_path / GATED_REFRESH.report_path)[
        "validation_results"
    ]["No Nulls"]
    runs_df = RunLedger(destination.store, GATED_REFRESH.ledger_table).runs()
    assert [run[2:] for run in collect_sorted_rows(runs_df)] == [
        (3, "success"),
        (0, "failed"),
        (0, "failed"),
    ]


@pytest.mark.parametrize(
    ("job", "left"), [(FULL_REFRESH, 0), (OUTLIER_REFRESH, 0), (CONFIGURED_JOB, 3)]
)
def test_empty_summary_clears_or_keeps_outputs_per_job(
    shop, destination, tmp_path, job, left
):
    run_job(job, shop, destination)
    assert run_job(job, shop.with_orders(F.lit(False)), destination).verdict.passed
    assert destination.store.read(job.table).count() == left
    assert len((tmp_path / job.csv_path).read_text().splitlines()) == 1 + left


def read_folder_contents(folder):
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


@pytest.mark.parametrize("single_csv", [False, True])
def test_append_schema_mismatch_preserves_table_and_csv(
    shop, destination, tmp_path, single_csv
):
    destination = replace(destination, single_csv=single_csv)
    run_job(FULL_REFRESH, shop, destination)
    published_files = read_folder_contents(tmp_path)
    extra_column_job = replace(
        INCREMENTAL, table=FULL_REFRESH.table, csv_path=FULL_REFRESH.csv_path
    )
    with pytest.raises(SchemaError, match="no column is_outlier"):
        run_job(extra_column_job, shop, destination)
    assert published_files.items() <= read_folder_contents(tmp_path).items()


def test_failed_overwrite_preserves_table_and_csv(
    shop, destination, tmp_path, monkeypatch
):
    run_job(FULL_REFRESH, shop, destination)
    published_files = read_folder_contents(tmp_path)
    original_replace = destination.store.replace
    failing_filter = F.assert_true(
        F.col("customer_id") != 2, "made-up failure"
    ).isNull()
    monkeypatch.setattr(
        destination.store,
        "replace",
        lambda name, df: original_replace(name, df.filter(failing_filter)),
    )
    with pytest.raises(Exception, match="made-up failure"):
        run_job(FULL_REFRESH, shop, destination)
    assert read_folder_contents(tmp_path) == published_files


@pytest.mark.parametrize("limit", [0, 100])
def test_rows_extracted_is_independent_of_broadcast_limit(
    shop, destination, monkeypatch, limit
):
    monkeypatch.setattr("ordermill.sources.shop.MAX_BROADCAST_IDS", limit)
    result = run_job(
        INCREMENTAL, shop.with_orders(F.col("order_id").isin(100, 106)), destination
    )
    assert list(result.rows_extracted.values()) == [10, 2, 3, 5]


def test_replay_stores_and_reports_rows_loaded_per_run(spark, store, tmp_path):
    first, second, third = (datetime(2024, 2, day, 23) for day in (1, 2, 3))
    tables = {
        RUN_LEDGER: [(start, start, 0, "success") for start in (first, second, second)],
        # Order 106 is future-dated, so three runs extract it. Order 102 arrives late.
        ORDER_CHANGES: [
            (1, first, "insert", 106, None, None, None),
            (2, second, "insert", 102, None, None, None),
        ],
        ORDER_ITEMS: [*SMALL_SHOP[ORDER_ITEMS], (11, 105, 12, -1)],
    }
    source = write_tables(tmp_path / "shop", SMALL_SHOP | tables)
    assert collect_sorted_rows(
        ledger_replay(spark, source, store.folder, now=third)
    ) == [
        (first, 1, 70.0, 0, True),
        (second, 2, 280.0, 0, True),
        (third, 2, 27.5, 0, False),
    ]
    assert collect_sorted_rows(store.read(replay.TABLE)) == [
        (first, 1, 3, 70.0, False, "Ada"),
        (second, 1, 1, 30.0, False, "Ada"),
        (second, 4, 1, 250.0, False, "Di"),
    ]
    report_text = "".join(
        part.read_text() for part in (tmp_path / replay.REPORTS).glob("part-*")
    )
    assert json.loads(sorted(report_text.splitlines())[2]) == {
        "timestamp": "2024-02-03T23:00:00.000000",
        "total_records": 2,
        "checks": {"No Nulls": True, "Revenue > 0": False, "Unique IDs": True},
        "flagged_outliers": [],
    }
    assert report_incremental(spark, source).first().total_records == 2


def test_each_job_writes_its_report_format(
    spark, one_big_spender, destination, tmp_path
):
    timestamp = "2024-02-01T09:00:00.000000"
    outliers = [{"customer_id": 7, "total_revenue": 1000.0}]
    checks = {"No Nulls": True, "Revenue > 0": True, "Unique IDs": True}
    expected_reports = {
        OUTLIER_REFRESH: {
            "etl_timestamp": timestamp,
            "total_records_checked": 12,
            "validation_results": checks,
            "outlier_summary": {"count": 1, "details": outliers},
        },
        INCREMENTAL: {
            "timestamp": timestamp,
            "total_records": 12,
            "checks": checks,
            "flagged_outliers": outliers,
        },
        CONFIGURED_JOB: {
            "timestamp": timestamp,
            "total_records": 12,
            "checks": {"No_Nulls": True, "Revenue_Positive": True, "Unique_IDs": True},
            "outliers_found": 1,
            "flagged_outliers": outliers,
        },
    }
    for job, expected in expected_reports.items():
        run_job(
            job, read_shop(spark, one_big_spender), destination, make_fixed_clock(1)
        )
        assert json.dumps(read_settings(tmp_path / job.report_path)) == json.dumps(
            expected
        )
    json_rows = records_to_json(spark, one_big_spender).collect()
    assert [json.loads(text) for (text,) in json_rows] == outliers


def test_incremental_runs_resume_from_last_successful_run(shop, nameless, destination):
    shops_by_day = {
        1: shop.with_orders(F.col("order_id") <= 101),
        4: nameless,
        5: shop,
        6: shop,
    }
    for day, snapshot in shops_by_day.items():
        run_job(INCREMENTAL, snapshot, destination, make_fixed_clock(day))

    runs = [run[2:] for run in collect_sorted_rows(RunLedger(destination.store).runs())]
    assert runs == [(1, "success"), (0, "failed"), (2, "success"), (0, "success")]
    # Order 102 arrived after the first run but is dated that same day, so no run extracts it.
    loaded_rows = [
        row[:3]
        for row in collect_sorted_rows(destination.store.read(INCREMENTAL.table))
    ]
    assert loaded_rows == [(1, 1, 30.0), (1, 2, 40.0), (4, 1, 250.0)]


def test_rerun_after_crash_before_ledger_write_loads_no_duplicates(
    shop, destination, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(RunLedger, "record", lambda *_: None)
        run_job(
            INCREMENTAL,
            shop.with_orders(F.col("order_id") <= 101),
            destination,
            make_fixed_clock(1),
        )
    run_job(INCREMENTAL, shop, destination, make_fixed_clock(5))
    loaded_rows = [
        row[:3]
        for row in collect_sorted_rows(destination.store.read(INCREMENTAL.table))
    ]
    assert loaded_rows == [(1, 3, 70.0), (2, 1, 40.0), (4, 1, 250.0)]


def test_error_is_recorded_as_failed_run_and_reraised(shop, destination):
    missing_status_df = materialize(shop.orders.drop("status"), "orders")
    with pytest.raises(AnalysisException, match="status"):
        run_job(INCREMENTAL, replace(shop, orders=missing_status_df), destination)
    assert [
        run[2:] for run in collect_sorted_rows(RunLedger(destination.store).runs())
    ] == [(0, "failed")]


def test_config_sets_output_names_and_log_file(spark, corner_shop, store, tmp_path):
    log_file = tmp_path / "logs" / "run.log"
    config = Config(
        corner_shop, store.folder, str(log_file), "chosen", "chosen_too.csv"
    )
    run_configured(spark, config, config.chain, single_csv=True)

    assert store.read("chosen").count() == 3
    assert (tmp_path / "chosen_too.csv").is_file()
    assert store.read(INCREMENTAL.table).filter(F.isnull("top_category")).count() == 3
    assert "top_category" not in (tmp_path / INCREMENTAL.csv_path).read_text()
    assert "flagged_outliers" in read_settings(tmp_path / INCREMENTAL.report_path)
    log_pattern = "chosen: extracted 10 rows from order_items.*summarised into 3 rows.*loaded 3 rows"
    assert re.search(log_pattern, log_file.read_text(), re.DOTALL)


def test_each_spec_target_has_its_own_ledger(spark, corner_shop, destination):
    source = open_store(spark, corner_shop)
    spec_files = [
        "new_customer_sales.json",
        "new_product_sales.json",
        "new_product_sales.json",
    ]
    row_counts = [
        JobSpec.load(SPECS_DIR / name).run(source, destination).rows_loaded
        for name in spec_files
    ]
    assert row_counts == [3, 3, 0]


def test_failed_spec_check_blocks_target_write(
    spark, corner_shop, destination, tmp_path
):
    result = JobSpec.load(SPECS_DIR / "mailing_list.json").run(
        open_store(spark, corner_shop), destination
    )
    assert [outcome for outcome in result.verdict.outcomes if not outcome.passed] == [
        ("City_Filled", 3, 1, 2, False)
    ]
    assert [path.name for path in tmp_path.iterdir()] == [
        "mailing_list_quality_report.json"
    ]


@pytest.mark.parametrize(
    "condition", ["total_revenu > 0", "total_revenue >", "total_orders"]
)
def test_invalid_check_expression_raises_before_job_starts(
    spark, corner_shop, destination, tmp_path, condition
):
    checks = {"validation_checks": {"Sound": condition}}
    spec = JobSpec.parse(read_settings(SPECS_DIR / "new_customer_sales.json") | checks)
    with pytest.raises(SettingsError, match="check Sound"):
        spec.run(open_store(spark, corner_shop), destination)
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"target": {"db_table": "x"}}, "target lacks csv_path"),
        (
            {"sources": {"orders": {"query": "x"}}},
            "sources lacks order_items, products",
        ),
        ({"filters": {"quantity": 5}}, "unknown key 'quantity'"),
        ({"filters": {"quantity_max": True}}, "must be a whole number"),
        ({"incremental": "yes"}, "must be true or false"),
        ({"validation_checks": {"Filled": ""}}, "must be non-empty text"),
        ({"customer_columns": ["shoe_size"]}, "may only list"),
        ({"kind": "city"}, "kind must be"),
    ],
)
def test_invalid_spec_raises_descriptive_error(change, complaint):
    with pytest.raises(SettingsError, match=complaint):
        JobSpec.parse(read_settings(SPECS_DIR / "new_customer_sales.json") | change)
