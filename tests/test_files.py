import csv
import json
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from ordermill.scratch import SHARED_FOLDER_SETTING, materialize, release
from ordermill.sources.csv_files import (
    read_csv_file,
    read_csv_parts,
    write_csv_file,
    write_csv_parts,
)
from ordermill.sources.json_files import read_json, write_json
from tests.comparison import collect_sorted_rows
from tests.shops import EDGE_CASE_NAMES, create_dataframe

SCHEMA = "id bigint, amount double, flag boolean, name string"
ROWS = [
    (n, n / 3, n % 2 == 0, name) for n, name in enumerate([*EDGE_CASE_NAMES, None] * 4)
]


@pytest.fixture(scope="module")
def small_splits(scattered):
    """Return a session whose input splits are small enough to end mid-record."""
    session = scattered.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "97")
    return session


def read_csv_with_stdlib(path):
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_single_csv_file_is_sorted_and_readable_by_stdlib(scattered, tmp_path):
    path = str(tmp_path / "new" / "export.csv")
    write_csv_file(create_dataframe(scattered, ROWS * 2, SCHEMA), path, "id")
    write_csv_file(create_dataframe(scattered, ROWS[::-1], SCHEMA), path, "id")
    expected_rows = [
        [str(n), repr(amount), str(flag), name or ""] for n, amount, flag, name in ROWS
    ]
    assert read_csv_with_stdlib(path) == [
        ["id", "amount", "flag", "name"],
        *expected_rows,
    ]


def test_csv_file_round_trips_across_input_splits(spark, small_splits, tmp_path):
    df = create_dataframe(spark, ROWS, SCHEMA)
    path = str(tmp_path / "export.csv")
    write_csv_file(df, path, "id")
    expected_rows = [(row_number, *row) for row_number, row in enumerate(ROWS, start=1)]
    assert (
        collect_sorted_rows(read_csv_file(small_splits, path, df.schema))
        == expected_rows
    )


def test_rejects_malformed_csv_record(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text("id,amount,flag,name\r\n1,2.0,True,a\r\n2,too few\r\n")
    with pytest.raises(SparkRuntimeException, match="malformed record: number 2"):
        read_csv_file(
            spark, str(path), create_dataframe(spark, [], SCHEMA).schema
        ).collect()


def test_csv_parts_have_header_and_no_scientific_notation(spark, tmp_path):
    df = create_dataframe(
        spark, [(1, 123456789.5, None, "a"), (2, 1e7, True, "b")], SCHEMA
    )
    write_csv_parts(df.coalesce(1), str(tmp_path / "parts"))
    [part_file] = (tmp_path / "parts").glob("part-*")
    assert (
        part_file.read_text()
        == "id,amount,flag,name\n1,123456789.5,,a\n2,10000000.0,True,b\n"
    )


def test_csv_parts_round_trip(spark, tmp_path):
    write_csv_parts(create_dataframe(spark, ROWS, SCHEMA), str(tmp_path / "parts"))
    assert (
        collect_sorted_rows(read_csv_parts(spark, str(tmp_path / "parts"), SCHEMA))
        == ROWS
    )


def test_csv_parts_do_not_overwrite_folder_with_unrelated_files(spark, tmp_path):
    write_csv_parts(spark.range(1), str(tmp_path))
    write_csv_parts(spark.range(2), str(tmp_path))
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_csv_parts(spark.range(3), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


@pytest.mark.parametrize("count", [0, 1, len(ROWS)])
def test_json_document_round_trips_as_single_object(
    scattered, small_splits, tmp_path, count
):
    path = tmp_path / "report.json"
    input_df = create_dataframe(scattered, ROWS[:count], SCHEMA).orderBy("id")
    write_json(scattered, str(path), {"title": "[]", "body": {"rows": []}}, input_df)
    expected_rows = [dict(zip(input_df.columns, row)) for row in ROWS[:count]]
    assert json.loads(path.read_bytes()) == {
        "title": "[]",
        "body": {"rows": expected_rows},
    }

    document_df, rows_df = read_json(small_splits, str(path), "title string", SCHEMA)
    assert (collect_sorted_rows(document_df), collect_sorted_rows(rows_df)) == (
        [("[]",)],
        ROWS[:count],
    )


def test_materialize_writes_to_session_shared_folder(spark):
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    [file_uri] = materialize(spark.range(1, numPartitions=1), "test").inputFiles()
    assert Path(file_uri.removeprefix("file:")).is_relative_to(
        shared_dir.removeprefix("file:")
    )


def test_release_deletes_only_intermediate_tables(spark, store):
    store.replace("things", spark.range(1, numPartitions=1))
    dfs = [store.read("things"), materialize(store.read("things"), "test")]
    paths = [Path(df.inputFiles()[0].removeprefix("file:")) for df in dfs]
    release(*dfs)
    assert [path.exists() for path in paths] == [True, False]
