import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ordermill.sources import files
from ordermill.sources.keyed_table import KeyedTable
from tests.comparison import collect_sorted_rows
from tests.shops import create_dataframe

SCHEMA = "id bigint, value bigint"


@pytest.fixture
def reopen(spark, tmp_path):
    return lambda: KeyedTable(
        spark, str(tmp_path / "table"), SCHEMA, ["id"], max_batches=3
    )


def test_upserts_and_deletes_match_dict_across_compactions(spark, reopen):
    rng, expected = random.Random(1), {}
    for batch_index in range(8):
        batch_id = f"batch-{batch_index}"
        previous_rows = sorted(expected.items())
        changes = {
            key: rng.choice([None, batch_index, batch_index])
            for key in rng.sample(range(8), 4)
        }
        reopen().upsert(
            create_dataframe(spark, list(changes.items()), SCHEMA),
            batch_id,
            F.isnull("value"),
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert collect_sorted_rows(reopen().read()) == sorted(expected.items())
        assert collect_sorted_rows(reopen().read(before=batch_id)) == previous_rows

    table = reopen()
    active_files = {
        *table.read().inputFiles(),
        *table.read(before="batch-7").inputFiles(),
    }
    assert table.superseded_folders()
    assert not any(
        f"{folder}/" in path
        for folder in table.superseded_folders()
        for path in active_files
    )


def test_upsert_replaces_all_rows_with_matching_keys(spark, reopen):
    reopen().start_from(create_dataframe(spark, [(1, 10), (1, 11), (2, 20)], SCHEMA))
    reopen().upsert(create_dataframe(spark, [(1, 12), (1, 13), (1, 14)], SCHEMA), "one")
    assert collect_sorted_rows(reopen().read()) == [(1, 12), (1, 13), (1, 14), (2, 20)]


def test_duplicate_batches_and_reinitialisation_are_ignored(spark, reopen):
    reopen().upsert(create_dataframe(spark, [(1, 10)], SCHEMA), "one")
    reopen().upsert(create_dataframe(spark, [(1, 99)], SCHEMA), "one")
    reopen().start_from(create_dataframe(spark, [(5, 50)], SCHEMA))
    assert (collect_sorted_rows(reopen().read()), reopen().batches) == (
        [(1, 10)],
        ["one"],
    )


def test_batch_without_commit_marker_is_not_visible(spark, reopen, monkeypatch):
    reopen().start_from(create_dataframe(spark, [(1, 10)], SCHEMA))
    with monkeypatch.context() as patch:
        patch.setattr(files, "write_text", lambda *_: None)
        reopen().upsert(create_dataframe(spark, [(1, 99), (2, 99)], SCHEMA), "one")
    assert any(Path(reopen().path, "commit=1").glob("part-*"))
    assert collect_sorted_rows(reopen().read()) == [(1, 10)]
    reopen().upsert(create_dataframe(spark, [(1, 11)], SCHEMA), "one")
    assert collect_sorted_rows(reopen().read()) == [(1, 11)]
