"""Test graph and market basket algorithms against brute-force implementations."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise, permutations

import pytest
from pyspark.sql import functions as F

from ordermill.analytics.affinity import (
    find_frequent_itemsets,
    compute_pagerank,
    compute_association_rules,
)
from ordermill.operators.components import connected_components
from ordermill.operators.similarity import find_similar_customers
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.shops import create_dataframe

# A tile size of 2 splits most baskets and handles the largest separately; 256 does neither.
TILE_SIZES = [2, 256]


def generate_baskets():
    rng = random.Random(5)
    baskets = [
        sorted({1, *rng.choices(range(1, 9), k=rng.randint(0, 4))}) for _ in range(60)
    ]
    return [
        *baskets,
        list(range(1, 13)),
        list(range(4, 15)),
        [20, 21, 22, 23, 24, 25],
        [30],
    ]


def create_basket_lines(spark, baskets, owner="order_id"):
    rows = [
        (basket_id, product)
        for basket_id, basket in enumerate(baskets)
        for product in basket
    ]
    return create_dataframe(
        spark, rows + rows[::3], f"{owner} bigint, product_id bigint"
    )


def count_itemsets(baskets, size):
    return Counter(
        itemset for basket in baskets for itemset in combinations(basket, size)
    )


@pytest.mark.parametrize("tile_size", TILE_SIZES)
def test_association_rules_match_brute_force(spark, tile_size):
    baskets = generate_baskets()
    item_counts = {
        product: count for (product,), count in count_itemsets(baskets, 1).items()
    }
    expected = [
        (
            a,
            b,
            n,
            item_counts[a],
            item_counts[b],
            n / item_counts[a],
            n / item_counts[b],
        )
        + (n * len(baskets) / (item_counts[a] * item_counts[b]),)
        for (a, b), n in count_itemsets(baskets, 2).items()
        if n >= 4
    ]
    assert_same_rows(
        compute_association_rules(create_basket_lines(spark, baskets), 4, tile_size),
        expected,
    )


@pytest.mark.parametrize("tile_size", TILE_SIZES)
def test_frequent_itemsets_match_brute_force(spark, tile_size):
    baskets = generate_baskets()
    expected = [
        (",".join(map(str, itemset)), size, n, n / len(baskets))
        for size in range(3, 13)
        for itemset, n in count_itemsets(baskets, size).items()
        if n >= 3
    ]
    assert max(row[1] for row in expected) > 3
    assert_same_rows(
        find_frequent_itemsets(create_basket_lines(spark, baskets), 3, tile_size),
        expected,
    )


@pytest.mark.parametrize("tile_size", TILE_SIZES)
def test_pagerank_matches_brute_force(spark, tile_size):
    baskets = generate_baskets()
    graph = defaultdict(Counter)
    for basket in baskets:
        for product, neighbour in permutations(basket, 2):
            graph[product][neighbour] += 1
    scores = dict.fromkeys(graph, 1 / len(graph))
    for _ in range(6):
        contribs = {
            product: score / graph[product].total() for product, score in scores.items()
        }
        scores = {
            product: 0.15 / len(graph)
            + 0.85 * sum(contribs[src] * weight for src, weight in neighbours.items())
            for product, neighbours in graph.items()
        }
    expected = [
        (product, len(graph[product]), score) for product, score in scores.items()
    ]
    assert_same_rows(
        compute_pagerank(create_basket_lines(spark, baskets), 6, tile_size), expected
    )


def test_oversized_basket_is_not_expanded_into_pairs(spark):
    """Enumerating this basket's five billion product pairs would never finish."""
    oversized_df = spark.range(100_000).select(F.lit(-1).alias("order_id"), "id")
    lines_df = create_basket_lines(spark, [[1, 2]] * 4).union(oversized_df)
    assert [row[:3] for row in compute_association_rules(lines_df, 5).collect()] == [
        (1, 2, 5)
    ]
    graph_stats = (
        compute_pagerank(lines_df, 1)
        .agg(F.min("neighbour_count"), F.sum("score"))
        .first()
    )
    assert tuple(graph_stats) == (99_999, pytest.approx(1))


def test_connected_components_of_path_and_star_graphs(spark):
    ids = random.Random(2).sample(range(-500, 500), 400)
    components = [ids[:200], ids[200:203], ids[203:]]
    edges = [
        *pairwise(components[0]),
        *pairwise(components[1]),
        *((ids[-1], n) for n in components[2]),
    ]
    expected = [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]
    assert collect_sorted_rows(
        connected_components(create_dataframe(spark, edges, "a long, b long"))
    ) == sorted(expected)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_jaccard_similarity_join_matches_brute_force(scattered, threshold):
    rng = random.Random(9)
    product_sets = [
        {0, *rng.sample(range(1, 16), rng.randint(2, 11))} for _ in range(120)
    ]
    product_sets += [
        set(range(900)),
        set(range(300, 1200)),
        set(range(301, 1201)),
        set(range(890)),
    ]
    expected = [
        (a, b, len(set_a & set_b), len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in combinations(enumerate(product_sets), 2)
        if min(len(set_a), len(set_b)) >= 5
        and len(set_a & set_b) >= threshold * len(set_a | set_b)
    ]
    purchases_df = create_basket_lines(scattered, product_sets, owner="customer_id")
    assert_same_rows(find_similar_customers(purchases_df, 5, threshold), expected)
