"""Predict a product's category from the words in its name.

The model is a table of weighted votes with one row per observed (word, category) pair. Training is
an aggregation and scoring is a join, so the vocabulary and categories need not fit in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.aggregates import top_category
from ordermill.models.artifacts import write_model_metrics
from ordermill.scratch import materialize
from ordermill.sources.folder import FolderStore

MODEL_TABLE = "category_word_votes"

# Added to every name, so names with no known words fall back to the most frequent category.
_BIAS_TOKEN = ""

# Scale votes to integers so that their sum does not depend on summation order.
_VOTE_SCALE = 1_000_000


def predict_categories(
    products_df: DataFrame, incoming_df: DataFrame, store: FolderStore
) -> DataFrame:
    """Return a ``predicted_category`` for each distinct product id and name in ``incoming_df``.

    Rows of ``products_df`` whose id is divisible by 5 are held out of training to measure accuracy.
    """
    is_holdout = F.col("product_id") % 5 == 0
    store.replace(MODEL_TABLE, _fit_word_votes(products_df.filter(~is_holdout)))

    inference_df = incoming_df.select("product_id", "product_name").dropna().distinct()
    names_df = inference_df.select("product_name").union(
        products_df.filter(is_holdout).select("product_name")
    )
    predictions_df = materialize(
        _classify_names(names_df.distinct(), store.read(MODEL_TABLE)), "verdicts"
    )

    is_correct = F.col("category").eqNullSafe(F.col("predicted_category")).cast("int")
    holdout_df = products_df.filter(is_holdout).join(predictions_df, "product_name")
    metrics_df = holdout_df.agg(
        F.count("*").alias("rows"), F.avg(is_correct).alias("accuracy")
    )
    write_model_metrics(store, "product_category", metrics_df.first().asDict())
    return inference_df.join(predictions_df, "product_name").select(
        *inference_df.columns, "predicted_category"
    )


def _explode_words(df: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(
        F.lower("product_name"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return df.withColumn(
        "word", F.explode(F.array_union(words, F.array(F.lit(_BIAS_TOKEN))))
    )


def _fit_word_votes(products_df: DataFrame) -> DataFrame:
    """Compute each word's vote for a category from the square of P(category | word).

    Squaring downweights words common to many categories, such as brands. Adding one to the
    denominator downweights rare words.
    """
    counts_df = _explode_words(products_df).groupBy("word", "category").count()
    share = F.col("count") / (F.sum("count").over(Window.partitionBy("word")) + 1)
    return counts_df.select(
        "word", "category", F.ceil(_VOTE_SCALE * share * share).alias("votes")
    )


def _classify_names(names_df: DataFrame, votes_df: DataFrame) -> DataFrame:
    return (
        _explode_words(names_df)
        .join(votes_df, "word", "left")
        .groupBy("product_name", "category")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("product_name")
        .agg(top_category("votes").alias("predicted_category"))
    )
