"""Market basket analysis: association rules, frequent itemsets and co-purchase PageRank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.aggregates import total
from ordermill.operators.baskets import (
    TILE_SIZE,
    Baskets,
    mine_frequent_itemsets,
    generate_product_pairs,
)
from ordermill.operators.frames import union_by_name
from ordermill.scratch import cached, materialize, materialize_and_count, release

DAMPING = 0.85

# With this many large baskets, products have at most 256 distinct membership bitmasks.
_MAX_LARGE_BASKETS = 8
_CHECKPOINT_INTERVAL = 5

# A product's edges are salted into buckets of about this size to spread them across tasks.
_EDGES_PER_SALT_BUCKET = 1024


def compute_association_rules(
    lines: DataFrame, min_orders: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return lift and both confidences for product pairs in at least ``min_orders`` baskets."""
    baskets = Baskets.of(lines, min_orders - 1, tile_size)
    pairs = next(mine_frequent_itemsets(baskets, min_orders)).select(
        F.col("products")[0].alias("product_a"),
        F.col("products")[1].alias("product_b"),
        F.col("orders").alias("pair_orders"),
    )
    product_counts = baskets.products.select("product_id", "orders")
    pair_orders = F.col("pair_orders")
    orders_a = F.col("orders_a")
    orders_b = F.col("orders_b")
    return (
        pairs.join(product_counts.toDF("product_a", "orders_a"), "product_a")
        .join(product_counts.toDF("product_b", "orders_b"), "product_b")
        .select(
            *pairs.columns,
            orders_a,
            orders_b,
            (pair_orders / orders_a).alias("confidence_ab"),
            (pair_orders / orders_b).alias("confidence_ba"),
            (
                pair_orders
                * float(baskets.count)
                / (orders_a.cast("double") * orders_b)
            ).alias("lift"),
        )
    )


def find_frequent_itemsets(
    lines: DataFrame, min_orders: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return all itemsets of three or more products found in at least ``min_orders`` baskets."""
    baskets = Baskets.of(lines, min_orders - 1, tile_size)
    itemsets = union_by_name(mine_frequent_itemsets(baskets, min_orders))
    return itemsets.filter(F.size("products") >= 3).select(
        F.array_join(F.col("products").cast("array<string>"), ",").alias("product_ids"),
        F.size("products").alias("set_size"),
        F.col("orders").alias("order_count"),
        F.try_divide("orders", F.lit(baskets.count)).alias("support"),
    )


def compute_pagerank(
    lines: DataFrame, num_iterations: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return each connected product's neighbour count and PageRank after ``num_iterations``.

    An edge's weight is the number of baskets containing both products. Edges within a large basket
    are never enumerated: each of its products receives the sum of the others' contributions.
    """
    baskets = Baskets.of(lines, _MAX_LARGE_BASKETS, tile_size)
    edges = _build_edges(baskets)
    nodes, node_count = materialize_and_count(_build_nodes(baskets, edges), "nodes")
    uniform_score = 1 / max(node_count, 1)

    scores = checkpoint = nodes.select(
        "product_id", F.lit(uniform_score).alias("score"), "strands"
    )
    with cached(
        _compute_transition_weights(nodes, edges).repartition("product_id", "strand")
    ) as transitions:
        for iteration in range(1, num_iterations + 1):
            # Salted join: only the score is replicated across a high-degree product's buckets.
            salt = F.explode(F.sequence(F.lit(0), F.col("strands") - 1)).alias("strand")
            joined = transitions.join(
                scores.select("product_id", "score", salt), ["product_id", "strand"]
            )
            contribution = (F.col("score") * F.col("part")).alias("inflow")
            contributions = joined.select(
                F.col("target").alias("product_id"), contribution, "strands"
            )
            if baskets.giant_sizes:
                contributions = contributions.union(
                    _compute_large_basket_contributions(nodes, scores, baskets)
                )
            score = (1 - DAMPING) * uniform_score + DAMPING * F.sum("inflow")
            scores = contributions.groupBy("product_id").agg(
                score.alias("score"), F.max("strands").alias("strands")
            )
            if (
                baskets.giant_sizes
                or iteration % _CHECKPOINT_INTERVAL == 0
                or iteration == num_iterations
            ):
                scores = materialize(scores, "scores")
                release(checkpoint)
                checkpoint = scores
    return nodes.join(scores, "product_id").select(
        "product_id", "neighbour_count", "score"
    )


def _compute_transition_weights(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each edge's ``target``, normalised weight (``part``) and salt (``strand``)."""
    # A large basket's sum includes the product's own contribution, which a negative self-loop
    # cancels. The self-loop also carries the salt bucket count (``strands``) to the next iteration.
    self_loops = nodes.select(
        "product_id",
        F.col("product_id").alias("target"),
        (-F.bit_count("giants")).alias("weight"),
    )
    return (
        edges.select(self_loops.columns)
        .union(self_loops)
        .join(nodes, "product_id")
        .select(
            "product_id",
            F.pmod(F.hash("target"), F.col("strands")).alias("strand"),
            "target",
            (F.col("weight") / F.col("total_weight")).alias("part"),
            F.when(F.col("target") == F.col("product_id"), F.col("strands")).alias(
                "strands"
            ),
        )
    )


def _build_edges(baskets: Baskets) -> DataFrame:
    """Build ``product_id`` to ``target`` edges in both directions from regular-sized baskets."""
    members = baskets.members.join(baskets.products.drop("orders"), "product_id")
    pairs = materialize(
        generate_product_pairs(members)
        .groupBy("product_id", F.col("partner").alias("target"))
        .agg(
            F.count("*").alias("weight"), (F.max("giants") != 0).alias("share_a_giant")
        ),
        "links",
    )
    return pairs.union(pairs.select("target", "product_id", "weight", "share_a_giant"))


def _build_nodes(baskets: Baskets, edges: DataFrame) -> DataFrame:
    """Return each connected product's large-basket bitmask, degree, total weight and salt count."""
    basket_mask = F.col("giants")
    large_basket_weight = large_basket_degree = F.lit(0)
    if baskets.giant_sizes:
        large_basket_weight = sum(
            _large_basket_indicator(bit) * (n - 1)
            for bit, n in enumerate(baskets.giant_sizes)
        )
        mask_counts = dict(
            baskets.products.filter(basket_mask != 0)
            .groupBy(basket_mask)
            .count()
            .collect()
        )
        degrees = [
            sum(n for other, n in mask_counts.items() if other & mask) - 1
            for mask in mask_counts
        ]
        degree_by_mask = F.map_from_arrays(F.lit(list(mask_counts)), F.lit(degrees))
        large_basket_degree = F.zeroifnull(
            F.try_element_at(degree_by_mask, basket_mask.cast("int"))
        )
    edge_stats = edges.groupBy("product_id").agg(
        F.count_if(~F.col("share_a_giant")).alias("neighbours"),
        F.sum("weight").alias("weight"),
        F.ceil(F.count("*") / _EDGES_PER_SALT_BUCKET).cast("int").alias("strands"),
    )
    nodes = baskets.products.join(edge_stats, "product_id", "left").select(
        "product_id",
        basket_mask,
        (F.zeroifnull("neighbours") + large_basket_degree).alias("neighbour_count"),
        (F.zeroifnull("weight") + large_basket_weight).alias("total_weight"),
        F.coalesce("strands", F.lit(1)).alias("strands"),
    )
    return nodes.filter(F.col("neighbour_count") > 0)


def _compute_large_basket_contributions(
    nodes: DataFrame, scores: DataFrame, baskets: Baskets
) -> DataFrame:
    members = nodes.filter(F.col("giants") != 0)
    score_per_weight = F.col("score") / F.col("total_weight")
    bits = range(len(baskets.giant_sizes))
    sums = F.array(
        *(total(score_per_weight * _large_basket_indicator(bit)) for bit in bits)
    )
    basket_totals = members.join(scores, "product_id").agg(sums).scalar()
    contribution = sum(
        _large_basket_indicator(bit) * F.col("pools")[bit] for bit in bits
    )
    return members.withColumn("pools", basket_totals).select(
        "product_id", contribution, "strands"
    )


def _large_basket_indicator(bit: int) -> Column:
    """Return 1 if the product is in the large basket at index ``bit``, otherwise 0."""
    return F.getbit("giants", F.lit(bit)).cast("long")
