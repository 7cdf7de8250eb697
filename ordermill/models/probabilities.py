"""Logistic regression and ranking metrics for a binary ``label``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.models.artifacts import with_features
from ordermill.operators.ordering import ExclusivePrefixSum, with_window_columns

# Round for reproducibility: floating-point sums vary slightly with task completion order.
_PROBABILITY_DECIMALS = 6


def fit_logistic(
    examples: DataFrame, features: Sequence[Column]
) -> LogisticRegressionModel:
    """Fit a logistic regression with one synthetic example per class as a prior.

    The prior keeps the fit finite on small or single-class training sets.
    """
    prior = examples.sparkSession.range(2, numPartitions=1).toDF("label")
    train_df = with_features(examples, features).select(
        F.col("label").cast("long"), "features"
    )
    train_df = train_df.union(with_features(prior, [F.lit(0)] * len(features)))
    return LogisticRegression(regParam=1e-3, maxIter=15).fit(train_df)


def with_probability(
    model: LogisticRegressionModel, df: DataFrame, features: Sequence[Column]
) -> DataFrame:
    probability = F.round(
        vector_to_array("probability")[1], _PROBABILITY_DECIMALS
    ).alias("probability")
    return model.transform(with_features(df, features)).select(*df.columns, probability)


def evaluate_ranking(scored: DataFrame, baseline: Column) -> dict[str, float | None]:
    """Compute exact ROC AUC for ``probability`` and ``baseline``, plus summary statistics.

    AUC is the fraction of positive-negative pairs ranked correctly, with ties counting as half.
    """
    scores = {"model": F.col("probability"), "baseline": baseline.cast("double")}
    positives, negatives = F.col("yes"), F.col("no")
    counts_by_score = (
        scored.withColumns(scores)
        .unpivot("label", list(scores), "ranking", "score")
        .groupBy("ranking", "score")
        .agg(F.count_if("label").alias("yes"), F.count_if(~F.col("label")).alias("no"))
    )
    ranked = with_window_columns(
        counts_by_score, ["score"], ["ranking"], lower=ExclusivePrefixSum(negatives)
    )
    metrics = ranked.groupBy("ranking").agg(
        F.try_divide(
            F.sum(positives * (F.col("lower") + negatives / 2)),
            F.sum(positives).cast("double") * F.sum(negatives),
        ),
        F.sum(positives + negatives),
        F.sum(positives) / F.sum(positives + negatives),
        F.sum(F.col("score") * (positives + negatives)) / F.sum(positives + negatives),
    )
    report = {"rows": 0}
    for ranking, auc, row_count, positive_rate, mean_score in sorted(metrics.collect()):
        report |= {
            "rows": row_count,
            "true_share": positive_rate,
            f"{ranking}_auc": auc,
        }
        if ranking == "model":
            report["mean_probability"] = mean_score
    return report
