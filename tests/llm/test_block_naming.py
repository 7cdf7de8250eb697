import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ordermill.catalogue import definition
from ordermill.llm import block_naming
from ordermill.llm.block_naming import drop_exact_duplicates, group_exact_duplicates
from ordermill.llm.queries import exact_copies
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_documents,
    write_table,
)


def compute_expected_groups(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[text].append(doc_id)
    return [(n, max(groups[text]), len(groups[text])) for n, text in enumerate(texts)]


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_duplicate_groups_match_reference_sql(spark, tmp_path, rows):
    longest = max((text or "" for _, text, *_ in rows), key=len, default="")
    variants = [(1, longest, None, None), (2, longest[:-1] + "!", None, None)] * bool(
        rows
    )
    data_dir = write_table(tmp_path, "documents", rows + variants, DOCUMENTS_SCHEMA)
    assert_matches_sql(
        exact_copies(spark, data_dir), definition("exact_copies"), data_dir
    )


@pytest.mark.parametrize("buckets", [1, 1 << 24])
def test_grouping_is_exact_with_bucket_collisions_and_skew(
    scattered, monkeypatch, buckets
):
    monkeypatch.setattr(block_naming, "_BUCKETS", buckets)
    rng = random.Random(3)
    texts = ["".join(rng.choices("aé\0", k=rng.randrange(6))) for _ in range(500)]
    texts += ["aéaa"] * 400
    df = documents(scattered, list(enumerate(texts)), "doc_id long, text string")
    groups_df = group_exact_duplicates(df, block_bytes=3).select(
        "doc_id", "keep_id", "group_size"
    )
    assert collect_sorted_rows(groups_df) == compute_expected_groups(texts)


def test_hot_block_is_sorted_across_buckets_without_python_udfs(scattered, capsys):
    df = scattered.range(3000).selectExpr(
        "id AS doc_id", "string(if(id % 3 = 0, 0, id)) AS text"
    )
    blocks_df = block_naming._split_into_blocks(df, 16)
    intermediate_dfs = []
    named_df, _ = block_naming._name(blocks_df, 3000, intermediate_dfs)
    is_hot_block = F.col("key.doc_id") % 3 == 0
    assert (
        intermediate_dfs[0].where(is_hot_block).select("name").distinct().count() == 4
    )
    assert named_df.where(is_hot_block).select("name").distinct().count() == 1

    blocks_df.explain()
    named_df.explain()
    assert not re.search("Python|Arrow|Pandas|SinglePartition", capsys.readouterr().out)


def test_deduplication_keeps_one_complete_row_per_text(spark):
    rows = [
        (1, "x", "aa", "a"),
        (2, "x", "bb", "b"),
        (2, "x", "aa", "b"),
        (2, "y", None, None),
    ]
    input_df = documents(
        spark, [*rows, (None, None, None, None), (None, "", "aa", None)]
    )
    deduplicated_df = drop_exact_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert [row[:4] for row in collect_sorted_rows(deduplicated_df)[:2]] == rows[2:]
    assert deduplicated_df.count() == 3
