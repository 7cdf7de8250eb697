"""Recommend products that each customer has not yet bought.

The model assumes that a customer picks a category in proportion to their own purchases, smoothed
with a shop-wide prior, and then picks a product in it by popularity. The ranking within a category
is the same for all customers, so candidates come from the top of a few shared rankings, avoiding a
cross join of customers with the full catalogue.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.models.artifacts import write_model_metrics
from ordermill.operators.frames import (
    explode_range,
    prepare_for_skew_join,
    with_match_flag,
)
from ordermill.operators.lines import valid_lines
from ordermill.operators.ordering import with_row_number
from ordermill.scratch import materialize
from ordermill.session import run_concurrently
from ordermill.sources.folder import FolderStore
from ordermill.sources.shop import Shop

MODEL_TABLE = "recommendation_shelves"

# Weight of the shop-wide prior, as an equivalent number of the customer's own purchases.
_PRIOR_PURCHASES = 10

# Customers with more products than this are heavy buyers, whose candidates are split across tasks.
_HEAVY_BUYER_THRESHOLD = 256
_PURCHASES_PER_TASK = 200_000

_PURCHASE_KEY = ["customer_id", "product_id"]
_ALL_PRODUCTS = "all"


def recommend_products(
    shop: Shop, cutoff: date, top_k: int, store: FolderStore
) -> DataFrame:
    """Return the ``top_k`` products by score for each customer with a purchase by ``cutoff``."""
    is_training = F.col("order_date") <= F.lit(cutoff)
    purchases = materialize(
        valid_lines(shop)
        .groupBy(*_PURCHASE_KEY, "category")
        .agg(
            F.bool_or(is_training).alias("before"),
            F.bool_or(~is_training).alias("after"),
        ),
        "purchases",
    )
    history = purchases.filter("before")
    store.replace(MODEL_TABLE, _fit_group_rankings(history))

    candidates = materialize(
        _generate_candidates(history, store.read(MODEL_TABLE), top_k), "candidates"
    )

    def count_hits(recommended: DataFrame) -> int:
        return recommended.join(
            purchases.filter("after"), _PURCHASE_KEY, "left_semi"
        ).count()

    recommendations, baseline_hits = run_concurrently(
        store.spark,
        [
            lambda: materialize(
                _top_k_per_customer(candidates, F.col("score"), top_k), "offers"
            ),
            lambda: count_hits(_top_k_per_customer(candidates, F.col("prior"), top_k)),
        ],
    )
    metrics = {
        "model_hits": count_hits(recommendations),
        "baseline_hits": baseline_hits,
    }
    write_model_metrics(store, "product_recommendations", metrics)
    return recommendations


def _explode_product_groups(history: DataFrame) -> DataFrame:
    """Emit each purchase for two product groups (``shelf``): all products and its category."""
    groups = F.array(F.lit(_ALL_PRODUCTS), F.concat(F.lit("in "), "category"))
    return history.withColumn("shelf", F.explode(groups))


def _fit_group_rankings(history: DataFrame) -> DataFrame:
    """Compute each product's rank (``place``) in its groups and the two terms of its score.

    The score is ``prior`` plus ``pull`` times the customer's purchase count in the category.
    """
    counts = (
        _explode_product_groups(history)
        .groupBy("shelf", "product_id")
        .agg(F.count("*").alias("buyers"))
    )
    ranked = with_row_number(
        counts, "place", [-F.col("buyers"), "product_id"], ["shelf"]
    )
    totals = ranked.groupBy("shelf").agg(F.sum("buyers").alias("purchases"))
    is_overall = F.col("shelf") == _ALL_PRODUCTS
    total_purchases = totals.filter(is_overall).select("purchases").scalar()
    return ranked.join(prepare_for_skew_join(totals), "shelf").select(
        "shelf",
        "place",
        "product_id",
        (_PRIOR_PURCHASES * F.col("buyers") / total_purchases).alias("prior"),
        F.when(is_overall, 0.0)
        .otherwise(F.col("buyers") / F.col("purchases"))
        .alias("pull"),
    )


def _generate_candidates(
    history: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Generate unpurchased candidates that are guaranteed to include each customer's ``top_k``.

    If a customer has bought n products in a group, only its top n + ``top_k`` need to be checked.
    """
    counts = history.groupBy("customer_id").count()
    heavy_buyers = materialize(
        counts.filter(F.col("count") > _HEAVY_BUYER_THRESHOLD), "giant-customers"
    )
    top_products = materialize(
        rankings.filter(F.col("place") <= _HEAVY_BUYER_THRESHOLD + top_k), "shelf-tops"
    )
    flagged = with_match_flag(
        history, heavy_buyers, "customer_id", "giant", unique=True
    )
    # Purchases with a null customer id form a single group of unbounded size.
    is_heavy_buyer = F.col("giant") | F.col("customer_id").isNull()
    return _build_shortlists(
        flagged.filter(~is_heavy_buyer), top_products, top_k, history.count()
    ).unionByName(
        _generate_distributed_candidates(
            flagged.filter(is_heavy_buyer), rankings, top_k
        )
    )


def _build_shortlists(
    history: DataFrame, top_products: DataFrame, top_k: int, purchase_count: int
) -> DataFrame:
    """Select each customer's ``top_k`` by score and by popularity from ``top_products``.

    As long as Spark can broadcast ``top_products``, candidates are generated and filtered within
    the customer's partition, without another shuffle.
    """
    parallelism = history.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(purchase_count / _PURCHASES_PER_TASK))
    ranks = F.sequence(F.lit(1).cast("long"), F.size("taken").cast("long") + top_k)
    unpurchased_ranks = F.slice(F.array_except(ranks, "taken"), 1, top_k)
    score_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        _explode_product_groups(history.repartition(num_partitions, "customer_id"))
        .join(top_products, ["shelf", "product_id"], "left")
        .groupBy("customer_id", "shelf")
        .agg(F.count("*").alias("bought"), F.collect_list("place").alias("taken"))
        .withColumn("place", F.explode(unpurchased_ranks))
        .join(top_products, ["shelf", "place"])
        .groupBy(*_PURCHASE_KEY)
        .agg(
            *_score_aggregates(),
            F.bool_or(F.col("shelf") == _ALL_PRODUCTS).alias("popular"),
        )
        .withColumn("rank", F.row_number().over(score_window))
        .filter((F.col("rank") <= top_k) | F.col("popular"))
        .drop("rank", "popular")
    )


def _generate_distributed_candidates(
    history: DataFrame, rankings: DataFrame, top_k: int
) -> DataFrame:
    """Generate candidates for histories of any size by splitting each customer across tasks."""
    group_counts = (
        _explode_product_groups(history)
        .groupBy("customer_id", "shelf")
        .agg(F.count("*").alias("bought"))
    )
    return (
        explode_range(group_counts, "place", F.col("bought") + top_k)
        .join(rankings, ["shelf", "place"])
        .join(history, _PURCHASE_KEY, "left_anti")
        .groupBy(*_PURCHASE_KEY)
        .agg(*_score_aggregates())
    )


def _score_aggregates() -> list[Column]:
    """Return aggregates for a product's ``score`` and ``prior`` across a customer's groups."""
    score = F.col("prior") + F.col("bought") * F.col("pull")
    return [F.max(score).alias("score"), F.max("prior").alias("prior")]


def _top_k_per_customer(candidates: DataFrame, score: Column, top_k: int) -> DataFrame:
    """Return each customer's ``top_k``. Spark applies the limit in each task before the shuffle."""
    score_window = Window.partitionBy("customer_id").orderBy(score.desc(), "product_id")
    rank = F.row_number().over(score_window).alias("offer_rank")
    ranked = candidates.select("customer_id", rank, "product_id", score)
    return ranked.filter(F.col("offer_rank") <= top_k)
