import json
import subprocess
import sys
from pathlib import Path

import pytest

import ordermill
from ordermill.cli import main
from ordermill.plans.queries import SPECS_DIR
from tests.shops import awkward, write_tables


@pytest.fixture
def run(spark, store):
    return lambda source, *args: main(
        [*args, "--source", source, "--output", store.folder]
    )


@pytest.mark.parametrize(
    ("words", "table", "rows"),
    [
        (["refresh", "--single-csv"], "customer_analytics", 3),
        (["outliers"], "customer_analytics_v2", 3),
        (["incremental"], "etl_metadata", 1),
        (["scheduled"], "customer_deltas", 3),
        (["spec", str(SPECS_DIR / "new_product_sales.json")], "product_analytics", 3),
        (["periods", "totals", "--closed-until", "2024-01-31"], "totals", 4),
        (["extract"], "order_items", 10),
        (
            ["query", "quantity_cap_sensitivity", "--set", "caps=1,2"],
            "quantity_cap_sensitivity_result",
            2,
        ),
        (
            [
                "query",
                "pipeline_from_spec",
                "--set",
                f"spec={SPECS_DIR / 'new_product_sales.json'}",
            ],
            "product_analytics",
            3,
        ),
    ],
)
def test_commands_write_expected_tables(run, corner_shop, store, words, table, rows):
    assert run(corner_shop, *words) == 0
    assert store.read(table).count() == rows


def test_invalid_spec_does_not_block_other_specs(run, corner_shop, store, tmp_path):
    (specs_dir := tmp_path / "specs").mkdir()
    assert run(corner_shop, "specs", str(specs_dir)) == 1
    (specs_dir / "b.json").write_text(
        (SPECS_DIR / "new_product_sales.json").read_text()
    )
    assert run(corner_shop, "specs", str(specs_dir)) == 0
    (specs_dir / "a.json").write_text("{")
    assert run(corner_shop, "specs", str(specs_dir)) == 1
    runs = sorted(store.read("product_analytics_runs").collect())
    assert [row[2:] for row in runs] == [(3, "success"), (0, "success")]


def test_dump_and_restore_round_trip(run, corner_shop, store):
    assert run(corner_shop, "dump") == 0
    assert run(f"{store.folder}/sql_dump", "restore") == 0
    assert store.read("order_items").count() == 10
    assert run(corner_shop, "restore") == 1


def test_raw_data_fails_quality_gate_but_loads_and_publishes(run, sample_shop, store):
    assert run(sample_shop, "gate") == 1
    assert run(sample_shop, "load", "--publish") == 0
    assert store.exists("customer_analytics") and not store.exists(
        "gated_customer_totals"
    )


@pytest.mark.parametrize("command", ["refresh", "outliers"])
def test_failed_validation_exits_nonzero(run, refunding_shop, command):
    assert run(refunding_shop, command) == 1


def test_unknown_query_invalid_parameter_or_missing_table_exits_nonzero(
    run, corner_shop, tmp_path
):
    assert run(corner_shop, "query", "horoscope") == 1
    assert run(corner_shop, "query", "customer_rfm", "--set", "as_of=soon") == 1
    assert run(str(tmp_path), "refresh") == 1


@pytest.mark.parametrize("words", [["extract"], ["query", "signup_bulk_load"]])
def test_rejects_source_folder_as_output(spark, tmp_path, words):
    source = write_tables(tmp_path, awkward())
    original_contents = {path: path.read_bytes() for path in tmp_path.iterdir()}
    assert main([*words, "--source", source, "--output", f"file://{source}/"]) == 1
    assert {path: path.read_bytes() for path in tmp_path.iterdir()} == original_contents


def test_describe_prints_query_parameters_as_cli_options(capsys):
    assert main(["describe", "quantity_cap_sensitivity"]) == 0
    stdout = capsys.readouterr().out
    assert "quantity caps" in stdout and "--set caps=5,20,100,500,1000" in stdout


def test_configured_command_requires_complete_config(spark, corner_shop, tmp_path):
    config_path = tmp_path / "config.json"
    output_dir = tmp_path / "out"
    config = {
        "db_url": corner_shop,
        "output_dir": str(output_dir),
        "log_file": str(output_dir / "log"),
    }
    config_path.write_text(json.dumps(config))
    assert main(["configured", str(config_path)]) == 1
    assert not output_dir.exists()

    config_path.write_text(
        json.dumps(config | {"target_table": "totals", "csv_filename": "totals.csv"})
    )
    assert main(["configured", str(config_path)]) == 0
    assert (output_dir / "totals.parquet").exists()


def test_module_entry_point_propagates_exit_code(tmp_path):
    command = [
        sys.executable,
        "-m",
        "ordermill",
        "chain",
        str(tmp_path / "absent.json"),
    ]
    root = Path(ordermill.__file__).parents[1]
    result = subprocess.run(
        command, cwd=root, capture_output=True, text=True, timeout=120
    )
    assert result.returncode == 1 and "cannot read" in result.stderr
