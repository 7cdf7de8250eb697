"""Count product co-occurrences while avoiding quadratic work on the largest baskets.

A basket of n products produces O(n^2) pairs, so the largest baskets are excluded from the
self-join. Instead, each product has a bitmask of the ones that contain it, and an itemset's support
among them is the number of bits its products share. Any other large basket is split into tiles that
are processed by separate tasks. No basket is dropped or truncated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.scratch import materialize, materialize_and_count, release

TILE_SIZE = 256

# The number of bits in a bigint, excluding the sign bit.
MAX_LARGE_BASKETS = 63


@dataclass(frozen=True)
class Baskets:
    """The distinct products of each order.

    ``members`` has ``order_id``, ``product_id`` and the basket's ``size`` and number of ``tiles``,
    for baskets that have at least two products and are not bitmask-encoded. ``products`` has every
    ``product_id`` with its count of ``orders`` and its large-basket bitmask, ``giants``.
    ``giant_sizes`` lists the sizes of the bitmask-encoded baskets in bit order.
    """

    members: DataFrame
    products: DataFrame
    giant_sizes: list[int]
    count: int

    @classmethod
    def of(
        cls, lines: DataFrame, max_large_baskets: int, tile_size: int = TILE_SIZE
    ) -> Baskets:
        """Build baskets, bitmask-encoding the largest ones with over ``tile_size`` products.

        At most ``max_large_baskets`` are encoded.
        """
        members = materialize(
            lines.select("order_id", "product_id").distinct(), "baskets"
        )
        sizes, basket_count = materialize_and_count(
            members.groupBy("order_id").count(), "basket-sizes"
        )
        large_baskets = sizes.filter(F.col("count") > tile_size)
        largest = large_baskets.orderBy(F.desc("count"), "order_id").take(
            min(max_large_baskets, MAX_LARGE_BASKETS)
        )

        bits = (
            F.when(F.col("order_id") == row[0], 1 << bit)
            for bit, row in enumerate(largest)
        )
        basket_bit = F.coalesce(*bits, F.lit(0)).cast("long")
        products = members.groupBy("product_id").agg(
            F.count("*").alias("orders"), F.bit_or(basket_bit).alias("giants")
        )
        size = F.col("count").cast("int")
        tiles = F.ceil(size / tile_size).cast("int").alias("tiles")
        pairable_members = members.filter(basket_bit == 0).join(
            sizes.filter(size > 1), "order_id"
        )
        return cls(
            pairable_members.select(
                "order_id", "product_id", size.alias("size"), tiles
            ),
            materialize(products, "basket-products"),
            [size for _, size in largest],
            basket_count,
        )


def generate_product_pairs(members: DataFrame, *extra_keys: str) -> DataFrame:
    """Pair each product with every higher id (``partner``) sharing its basket and ``extra_keys``.

    The resulting ``giants`` bitmask marks the large baskets that contain both products.
    """
    partners = members.select(
        "order_id",
        *extra_keys,
        F.col("product_id").alias("partner"),
        F.col("giants").alias("partner_giants"),
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"),
    )
    # Force a sort-merge join: a broadcast would keep all of a basket's tiles in the task that read it.
    return (
        members.withColumn("tile", F.pmod(F.hash("product_id"), F.col("tiles")))
        .join(partners.hint("merge"), ["order_id", "tile", *extra_keys])
        .filter(F.col("product_id") < F.col("partner"))
        .withColumn("giants", F.col("giants").bitwiseAND(F.col("partner_giants")))
        .drop("tile", "partner_giants")
    )


def mine_frequent_itemsets(baskets: Baskets, min_orders: int) -> Iterator[DataFrame]:
    """Yield sorted itemsets (``products``) whose support (``orders``) is at least ``min_orders``.

    Yields one DataFrame per itemset size, starting at two, until no larger itemset is possible. An
    itemset is stored as a prefix and a last product. Two frequent itemsets with the same prefix form
    a candidate of the next size, which is counted only in the baskets that contain both.
    """
    if len(baskets.giant_sizes) >= min_orders:
        raise ValueError("a set that only the giant baskets hold would be missed")
    full_itemset = F.concat("prefix", F.array("product_id"))
    itemsets = baskets.products.filter(F.col("orders") >= min_orders)
    members = baskets.members.join(itemsets.drop("orders"), "product_id").withColumn(
        "prefix", F.array().cast("array<bigint>")
    )
    while True:
        candidates = generate_product_pairs(members, "prefix").withColumns(
            {"prefix": full_itemset, "product_id": F.col("partner")}
        )
        counts = candidates.groupBy("prefix", "product_id").agg(
            (F.count("*") + F.bit_count(F.max("giants"))).alias("orders")
        )
        itemsets, itemset_count = materialize_and_count(
            counts.filter(F.col("orders") >= min_orders), "sets"
        )
        yield itemsets.select(full_itemset.alias("products"), "orders")
        if itemset_count < 2:
            return
        frequent = candidates.drop("partner").join(
            itemsets, ["prefix", "product_id"], "left_semi"
        )
        # Only baskets larger than the current itemsets can contain one of the next size.
        extendable = frequent.filter(F.col("size") > F.size("prefix") + 1)
        previous = members
        members = materialize(extendable, "set-members")
        release(previous)
