"""Resampling of data sources to target mixture weights by entropy balancing (Hainmueller, 2012).

Each document gets a sampling rate: its expected number of copies in the mix. The rates minimise
relative entropy (KL divergence) from sampling each document once, subject to every source meeting
its target word count. Copies are modelled as ``c`` Bernoulli trials with probability ``1 / c``,
which caps them at ``c``. The solution exponentially tilts that distribution by ``exp(m * size)``
per copy:

    rate = c * exp(m * size) / (c - 1 + exp(m * size)),

where ``m`` is the Lagrange multiplier of the source's constraint. A downsampled source therefore
drops its long documents first, which affects the fewest documents. The multipliers minimise the
convex dual

    sum of c * log(c - 1 + exp(m * size))  -  sum of m * target,

and each Newton step is one aggregation over the histogram of sources and sizes. Per-source state
stays in DataFrames throughout, so the number of sources is not limited.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.documents import row_key, text_or_empty
from ordermill.operators.frames import prepare_for_skew_join
from ordermill.operators.ordering import (
    ExclusivePrefixSum,
    with_sliced_window_columns,
    with_row_number,
)
from ordermill.scratch import materialize, materialize_and_measure, release

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``, keeping other columns.
Weighting = Callable[[DataFrame], DataFrame]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_ITERATIONS = 100
_TOLERANCE = 1e-5

# At exponents of this magnitude or more, a rate equals its bound up to rounding error.
_SATURATION_LIMIT = 50.0

# Fixed-point scale factor used when rounding rates.
_RATE_SCALE = 1 << 20


def fixed_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weighting:
    """Weight sources by name, using ``default_weight`` for unlisted and null sources."""
    pairs = [
        F.lit(value)
        for name, weight in weights.items()
        for value in (name, float(weight))
    ]
    weight = F.coalesce(F.create_map(*pairs)[F.col("source")], F.lit(default_weight))
    return lambda sources_df: sources_df.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = with_row_number(
            sources_df, "place", [F.col("source").asc_nulls_last()]
        )
        weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
        return ranked_df.withColumn("weight", F.lit(list(weights))[weight_index]).drop(
            "place"
        )

    return assign_weights


def plan_mix(
    documents_df: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_copies: int = 3,
) -> DataFrame:
    """Compute the number of copies to sample for each row of ``doc_id``, ``text`` and ``source``.

    The word budget is ``share`` times the total word count, allocated to sources by weight. Each
    target is capped at ``max_copies`` times the source's size, and the excess is redistributed to
    the other sources. A source deviates from its target by half the length of a short document, or
    by up to about half its longest document if there are too few others to compensate. The result
    is deterministic.

    Returns ``doc_id``, ``size`` in words, ``source_size``, the source's ``target``, the sampled
    word count ``taken``, ``source``, ``rate``, ``copies`` and the row's ``key``. Null is treated as
    a separate source. Null or empty texts have zero words and are sampled once. Duplicate rows
    (same id, text and source) all count and get the same number of copies. Empty input returns an
    empty DataFrame.
    """
    if max_copies < 2 or share < 0:
        raise ValueError(
            "max_copies must be at least 2, and the share must not be negative"
        )
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    sizes_df = documents_df.groupBy(row_key(), _source_join_key(), word_count).agg(
        F.count("*").alias("rows")
    )
    sizes_df = materialize(
        sizes_df.withColumn("words", F.col("size") * F.col("rows")), "sizes"
    )
    histogram_df = materialize(sizes_df.groupBy("origin", "words").count(), "histogram")

    targets_df = _compute_word_targets(histogram_df, weighting, share, max_copies)
    multipliers_df = _solve_dual(histogram_df, targets_df, max_copies)
    solution_df = multipliers_df.select("origin", "source_size", "target", "multiplier")
    rounded_df = _with_copy_counts(
        sizes_df.join(solution_df, "origin").withColumn(
            "rate", _sampling_rate(max_copies)
        )
    )
    release(sizes_df, histogram_df, multipliers_df)
    rounded_df = _correct_rounding_error(rounded_df)
    return rounded_df.withColumn("row", F.explode(F.sequence(F.lit(1), "rows"))).select(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "origin.source",
        "rate",
        "copies",
        "key",
    )


def mix(
    documents_df: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_copies: int = 3,
) -> DataFrame:
    """Resample rows according to ``plan_mix``. Copies keep all columns, including ``doc_id``."""
    plan_df = plan_mix(documents_df, weighting, share, max_copies)
    copies_df = (
        plan_df.filter(F.col("copies") > 0)
        .select("key", _source_join_key(), "copies")
        .distinct()
    )
    keyed_df = documents_df.select(
        row_key(), _source_join_key(), F.struct("*").alias("row")
    )
    copy_id = F.explode(F.sequence(F.lit(1), "copies"))
    return (
        keyed_df.join(copies_df, ["key", "origin"])
        .withColumn("copy", copy_id)
        .select("row.*")
    )


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _compute_word_targets(
    histogram_df: DataFrame, weighting: Weighting, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's target word count by water-filling.

    The words per unit of weight increase until sources below their caps cover the remaining budget.
    """
    words = F.col("words") * F.col("count")
    sizes_df = histogram_df.groupBy(
        "origin", F.col("origin.source").alias("source")
    ).agg(
        F.sum(words).alias("source_size"),
        F.try_divide(_sum(words.cast("double") * F.col("words")), F.sum(words)).alias(
            "typical"
        ),
    )
    sources_df, metrics = materialize_and_measure(
        weighting(sizes_df),
        "sources",
        words=F.zeroifnull(F.sum("source_size")),
        weight=_sum(F.col("weight")),
        invalid=F.count_if(~(F.col("weight") >= 0).eqNullSafe(True)),
    )
    if metrics["invalid"]:
        raise ValueError("every source needs a weight of at least 0")

    cap = F.col("source_size") * max_copies
    uncapped_weight = metrics["weight"]
    scale = 0.0
    capped_words = 0
    while uncapped_weight:
        scale = max(scale, (share * metrics["words"] - capped_words) / uncapped_weight)
        is_capped = F.col("weight") * scale >= cap
        previous_totals = capped_words, uncapped_weight
        capped_words, uncapped_weight = sources_df.agg(
            F.zeroifnull(F.sum(F.when(is_capped, cap))),
            _sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (capped_words, uncapped_weight) == previous_totals:
            break
    return sources_df.withColumn(
        "target", F.least(cap.cast("double"), F.col("weight") * scale)
    )


def _solve_dual(
    histogram_df: DataFrame, targets_df: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for each source's ``multiplier`` using Newton's method with a bisection fallback."""
    cap = F.col("source_size") * max_copies
    target = F.col("target")
    expected = F.col("expected")
    multiplier = F.col("multiplier")
    low = F.col("low")
    high = F.col("high")

    def log_odds(words: Column) -> Column:
        return F.log(F.try_divide(words, cap - words))

    # The exact multiplier for one-word documents. Longer documents need a smaller magnitude.
    multiplier_bound = log_odds(target) + math.log(max_copies - 1)
    saturated = F.when(target > 0, _SATURATION_LIMIT).otherwise(-_SATURATION_LIMIT)
    static_cols = ["origin", "source_size", "target"]
    state_df = targets_df.select(
        *static_cols,
        F.coalesce(F.try_divide(multiplier_bound, "typical"), saturated).alias(
            "multiplier"
        ),
        F.least(2 * multiplier_bound, F.lit(0.0)).alias("low"),
        F.greatest(2 * multiplier_bound, F.lit(0.0)).alias("high"),
    )

    # The dual's gradient is expected minus target words. As log-odds relative to the cap, it is
    # nearly linear in the multiplier, so convergence is fast even for targets near 0 or the cap.
    sampled_words = F.col("count") * F.col("words") * _sampling_rate(max_copies)
    hessian = (
        sampled_words * F.col("words") * (1 - _sampling_rate(max_copies) / max_copies)
    )
    slope = F.try_divide(F.col("hessian") * cap, expected * (cap - expected))
    newton_estimate = multiplier + F.try_divide(
        log_odds(target) - log_odds(expected), slope
    )
    new_low = F.when(expected < target, multiplier).otherwise(low)
    new_high = F.when(expected > target, multiplier).otherwise(high)
    has_converged = F.abs(expected - target) <= F.greatest(
        target * _TOLERANCE, F.lit(0.25)
    )
    new_multiplier = (
        F.when(has_converged, multiplier)
        .when(
            (new_low < newton_estimate) & (newton_estimate < new_high), newton_estimate
        )
        .otherwise((new_low + new_high) / 2)
    )

    previous_df = state_df
    for _ in range(_MAX_ITERATIONS):
        grouped = histogram_df.join(state_df, "origin").groupBy(*state_df.columns)
        evaluated_df, metrics = materialize_and_measure(
            grouped.agg(
                _sum(sampled_words).alias("expected"), _sum(hessian).alias("hessian")
            ),
            "multipliers",
            unmet=F.count_if(~has_converged),
        )
        release(previous_df)
        if not metrics["unmet"]:
            return evaluated_df
        previous_df = evaluated_df
        state_df = evaluated_df.select(
            *static_cols,
            new_multiplier.alias("multiplier"),
            new_low.alias("low"),
            new_high.alias("high"),
        )
    raise ArithmeticError(
        f"{metrics['unmet']} sources miss their targets after {_MAX_ITERATIONS} steps"
    )


def _sampling_rate(max_copies: int) -> Column:
    exponent = F.greatest(
        F.col("multiplier") * F.col("words"), F.lit(-_SATURATION_LIMIT)
    )
    return max_copies / (1 + (max_copies - 1) * F.exp(-exponent))


def _with_copy_counts(rates_df: DataFrame) -> DataFrame:
    """Add integer ``copies`` by rounding each source's cumulative rate, longest document first.

    Each document's rounding error is offset by an adjacent document of similar size.
    """
    scaled_rate = F.round(F.col("rate") * _RATE_SCALE).cast("long")
    cumulative_df = with_sliced_window_columns(
        rates_df,
        [-F.col("words"), "key"],
        ["origin"],
        before=ExclusivePrefixSum(scaled_rate),
    )
    carry = (F.col("before") + _RATE_SCALE // 2) % _RATE_SCALE
    copies = F.floor((carry + scaled_rate) / _RATE_SCALE).cast("int")
    return cumulative_df.select(*rates_df.columns, copies.alias("copies"))


def _correct_rounding_error(rounded_df: DataFrame) -> DataFrame:
    """Flip the rounding direction of each source's shortest documents to offset its residual error.

    The longest documents have no similarly sized neighbours, so their rounding errors do not cancel
    out. Every document's copy count remains the floor or ceiling of its rate.
    """
    rounded_df = materialize(rounded_df, "rounded")
    words, copies = F.col("words"), F.col("copies")
    residual = (F.max("target") - F.sum(copies * words)).alias("missing")
    joined_df = rounded_df.join(
        prepare_for_skew_join(rounded_df.groupBy("origin").agg(residual)), "origin"
    )

    step = F.signum("missing").cast("int")
    can_adjust = (words > 0) & ((F.col("rate") - copies) * step * _RATE_SCALE >= 1)
    cumulative_df = with_sliced_window_columns(
        joined_df,
        [words, "key"],
        ["origin"],
        before=ExclusivePrefixSum(F.when(can_adjust, words)),
    )
    release(rounded_df)
    should_adjust = can_adjust & (F.col("before") + words / 2 < F.abs("missing"))
    return cumulative_df.withColumn(
        "copies", F.when(should_adjust, copies + step).otherwise(copies)
    )


def _sum(values: Column) -> Column:
    """Sum as decimals so that, unlike a floating-point sum, the result is order-independent."""
    return F.sum(values.cast("decimal(38, 12)")).cast("double")
