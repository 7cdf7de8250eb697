import math

import numpy as np
import pytest

from ordermill.catalogue import definition
from ordermill.llm.mtree import MTree
from ordermill.llm.queries import nearest_vectors
from ordermill.llm.top_k import VectorIndex
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import documents, write_table

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"


def find_top_k_brute_force(vectors, query_id, k):
    scores = (vectors @ vectors[query_id]).tolist()
    ranked = sorted(
        (-score, vec_id) for vec_id, score in enumerate(scores) if vec_id != query_id
    )
    return [(vec_id, -neg_score) for neg_score, vec_id in ranked[:k]]


@pytest.mark.parametrize("page_size", [2, 7, 500])
@pytest.mark.parametrize(("width", "spread"), [(1, 3), (3, 2), (16, 100), (4, 10**9)])
def test_mtree_search_matches_brute_force_including_ties(page_size, width, spread):
    vectors = np.random.default_rng(width).integers(-spread, spread, (300, width))
    vectors[::3] = vectors[0]
    tree = MTree.load(np.arange(300), vectors, page_size)
    assert max(len(page.targets) for page in tree.pages) <= page_size
    for query_id in range(0, 300, 10):
        assert tree.search(vectors[query_id], 5, query_id)[0] == find_top_k_brute_force(
            vectors, query_id, 5
        )


def test_mtree_pruning_skips_most_dot_products_on_clustered_vectors():
    rng = np.random.default_rng(1)
    centroids = rng.choice([-1000, 1000], (64, 24))
    vectors = centroids.repeat(64, axis=0) + rng.integers(-20, 20, (4096, 24))
    tree = MTree.load(np.arange(4096), vectors, 16)
    results = {
        query_id: tree.search(vectors[query_id], 5, query_id)
        for query_id in range(0, 4096, 128)
    }
    assert all(
        hits == find_top_k_brute_force(vectors, query_id, 5)
        for query_id, (hits, _) in results.items()
    )
    assert (
        np.mean([num_dot_products for _, num_dot_products in results.values()])
        < 4096 / 8
    )


def test_sharded_block_search_matches_brute_force(scattered):
    vectors = np.random.default_rng(2).integers(-3, 3, (200, 3))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = documents(scattered, rows, "vec_id long, vector array<long>")
    index = VectorIndex.build(vectors_df, shard_values=150, page_size=4)
    assert index.shards == 4
    assert collect_sorted_rows(
        index.search(vectors_df.filter("vec_id < 20"), 3, block_values=10)
    ) == [
        (query_id, rank, *hit)
        for query_id in range(20)
        for rank, hit in enumerate(
            find_top_k_brute_force(vectors, query_id, 3), start=1
        )
    ]


def test_nearest_vectors_matches_sql_on_sample_embeddings(spark, sample_shop):
    result_df = nearest_vectors(spark, sample_shop)
    assert_matches_sql(result_df, definition("nearest_vectors"), sample_shop)


def test_drops_invalid_vectors_and_zero_pads_short_vectors(spark, tmp_path):
    invalid_vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1e30, 1.0],
    ]
    rows = [(0, [1.0, -0.001])] * 2 + [
        (1, [0.5]),
        (2, [0.0, 1.0, 9.0]),
        (3, []),
        (3, []),
    ]
    rows += [
        (None, [1.0, 1.0]),
        *((50 * n, vector) for n, vector in enumerate(invalid_vectors, start=1)),
    ]
    result_df = nearest_vectors(
        spark, write_table(tmp_path, "embeddings", rows, EMBEDDINGS_SCHEMA)
    )
    assert collect_sorted_rows(result_df) == [
        (0, 1, 1, 256 * 128),
        (0, 2, 3, 0),
        (0, 3, 3, 0),
        (0, 4, 2, -256),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, tmp_path, rows):
    source = write_table(tmp_path, "embeddings", rows, EMBEDDINGS_SCHEMA)
    assert nearest_vectors(spark, source).collect() == []
