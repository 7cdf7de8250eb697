"""An exact Jaccard similarity self-join on customers' product sets.

Comparing all buyers of a product takes quadratic time, which is too costly for best sellers. The
filters of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008) avoid this
with no false negatives: when every set is sorted by ascending product frequency, two similar sets
must share a product in their prefixes. Best sellers sort last, so they generate no candidate pairs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.frames import prepare_for_skew_join
from ordermill.operators.ordering import with_row_number
from ordermill.scratch import materialize

_SKETCH_WORDS = [f"word_{n}" for n in range(4)]
_BUYERS_PER_TILE = 5_000


def find_similar_customers(
    purchases: DataFrame, min_products: int, threshold: Fraction
) -> DataFrame:
    """Return pairs ``customer_a < customer_b`` with ``shared_products`` and ``jaccard >= threshold``.

    ``purchases`` must have ``customer_id`` and ``product_id`` columns. Only customers with at least
    ``min_products`` distinct products are compared.
    """
    distinct_purchases = materialize(
        purchases.select("customer_id", "product_id").distinct(), "purchases"
    )
    set_stats = distinct_purchases.groupBy("customer_id").agg(
        F.count("*").alias("size"), *_bitmap_sketch()
    )
    buyer_counts = prepare_for_skew_join(
        distinct_purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    )
    ranked = with_row_number(
        distinct_purchases.join(buyer_counts, "product_id"),
        "position",
        ["buyers", "product_id"],
        ["customer_id"],
    ).join(
        prepare_for_skew_join(set_stats.filter(F.col("size") >= min_products)),
        "customer_id",
    )

    # Only the smaller set of each pair needs to be expanded to count the intersection.
    pair_overlaps = (
        _generate_candidate_pairs(ranked, threshold)
        .join(distinct_purchases.withColumnRenamed("customer_id", "smaller"), "smaller")
        .join(
            distinct_purchases.withColumnRenamed("customer_id", "larger"),
            ["larger", "product_id"],
        )
        .groupBy("smaller", "larger", "sizes")
        .agg(F.count("*").alias("shared_products"))
    )
    overlap = F.col("shared_products")
    return pair_overlaps.filter(
        _meets_jaccard_threshold(overlap, F.col("sizes"), threshold)
    ).select(
        F.least("smaller", "larger").alias("customer_a"),
        F.greatest("smaller", "larger").alias("customer_b"),
        overlap,
        (overlap / (F.col("sizes") - overlap)).alias("jaccard"),
    )


def _meets_jaccard_threshold(
    overlap: Column, size_sum: Column, threshold: Fraction
) -> Column:
    """Test whether two sets meet ``threshold``, given their overlap and the sum of their sizes."""
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _bitmap_sketch() -> list[Column]:
    """Hash a set's products into a bitmap.

    The Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference size.
    """
    bit_index = F.pmod(F.xxhash64("product_id"), F.lit(64 * len(_SKETCH_WORDS))).cast(
        "int"
    )
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index % 64)
    return [
        F.bit_or(F.when(F.shiftright(bit_index, 6) == n, bit_mask).otherwise(0)).alias(
            word
        )
        for n, word in enumerate(_SKETCH_WORDS)
    ]


def _generate_candidate_pairs(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``smaller``/``larger`` pairs that pass all filters, with their summed ``sizes``."""
    size, suffix_size = F.col("size"), F.col("rest")
    ranked = ranked.withColumn("rest", size - F.col("position") + 1)
    num_salts = F.ceil(F.col("buyers") / _BUYERS_PER_TILE)
    # Prefix filter: from the first shared product on, both sets must still fit the required overlap.
    prefixes = materialize(
        ranked.filter(
            _meets_jaccard_threshold(suffix_size, size + suffix_size, threshold)
        ),
        "rarest-products",
    )
    salted_small = prefixes.filter(
        _meets_jaccard_threshold(suffix_size, 2 * size, threshold)
    ).withColumn("tile", F.pmod(F.xxhash64("customer_id"), num_salts))
    replicated_large = prefixes.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )

    def column_pair(name: str) -> tuple[Column, Column]:
        return F.col(f"small.{name}"), F.col(f"large.{name}")

    (small_size, large_size), (small_id, large_id) = column_pair("size"), column_pair(
        "customer_id"
    )
    size_sum = small_size + large_size
    hamming_distance = sum(
        F.bit_count(left.bitwiseXOR(right))
        for left, right in map(column_pair, _SKETCH_WORDS)
    )
    return (
        salted_small.alias("small")
        .join(replicated_large.alias("large"), ["product_id", "tile"])
        .filter(
            (small_size < large_size)
            | ((small_size == large_size) & (small_id < large_id))
        )
        .filter(
            _meets_jaccard_threshold(F.least(*column_pair("rest")), size_sum, threshold)
        )
        .filter(
            _meets_jaccard_threshold(
                F.shiftright(size_sum - hamming_distance, 1), size_sum, threshold
            )
        )
        .select(
            small_id.alias("smaller"), large_id.alias("larger"), size_sum.alias("sizes")
        )
        .distinct()
    )
