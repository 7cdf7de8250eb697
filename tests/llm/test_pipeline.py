import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_edge_case_documents,
    generate_documents,
    generate_text,
    write_table,
)
from tests.llm.test_packing import assert_valid_packing

BASE_DOCUMENTS = generate_documents(240)
LONG_TEXT = generate_text(random.Random(12), 2000)
INJECTED_DOCUMENTS = [
    (3000, "Ο μύλος δίπλα στο ποτάμι χτίστηκε σε μια χρονιά με πλημμύρες", None, "a"),
    (3001, LONG_TEXT, "aa", "a"),
    (3002, LONG_TEXT, "aa", "b"),
    (3003, LONG_TEXT.title() + " ka", "aa", "c"),
]
ROWS = BASE_DOCUMENTS + make_edge_case_documents() + INJECTED_DOCUMENTS


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the pipeline once and return the rows materialized by each stage."""
    rows_by_stage = {}
    materialize = corpus_pipeline.materialize

    def materialize_spy(df, name):
        materialized_df = materialize(df, name)
        rows_by_stage[name] = materialized_df.collect()
        return materialized_df

    data_dir = write_table(
        tmp_path_factory.mktemp("corpus"), "documents", ROWS, DOCUMENTS_SCHEMA
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(corpus_pipeline, "materialize", materialize_spy)
        assert corpus_pipeline.run(spark, data_dir).count() == len(
            rows_by_stage["packing"]
        )
    return rows_by_stage


def lost(before, after):
    return Counter(row[0] for row in before) - Counter(row[0] for row in after)


def test_each_filter_drops_only_expected_rows(results):
    language_filtered, exact_deduplicated, near_deduplicated, *_ = results.values()
    assert lost(ROWS, language_filtered) == Counter(
        [None, 1000, 1001, 1002, 1003, 3000]
    )
    assert lost(language_filtered, exact_deduplicated) == Counter([None, 1005, 3001])
    assert lost(exact_deduplicated, near_deduplicated) == Counter([3003])


def test_stages_preserve_all_column_values(results):
    *stage_outputs, _ = results.values()
    for rows in stage_outputs:
        assert {row[:4] for row in rows} <= set(ROWS)
        assert {value for row in rows for value in row[4:]} == {"extra"}


def test_source_mixing_is_applied_and_every_copy_is_packed(results):
    copy_counts = Counter(results["source_mixing"])
    assert (
        set(copy_counts) < set(results["near_dedup"]) and max(copy_counts.values()) == 3
    )
    assert_valid_packing(results["packing"], results["source_mixing"])


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_table(tmp_path, "documents", [], DOCUMENTS_SCHEMA)
    ).isEmpty()
