"""Language identification with a nearest-centroid classifier and multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of letter n-grams. Each language's
training vectors are clustered with spherical k-means, so that different scripts, registers and
lengths get separate centroids. A text is assigned the language of the centroid with the highest
cosine similarity, and is rejected as an outlier if that similarity is much lower than for the
language's training texts of the same length.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.llm.features import has_letter, letter_ngrams
from ordermill.llm.workers import sanitise_utf8, map_groups, apply_text_udf

UNDETERMINED = "und"

# The model is sent to every executor. With the default settings, each language adds 1 MB.
MAX_LANGUAGES = 400

_NGRAMS = letter_ngrams(longest=3, bits=16)
_KMEANS_ITERATIONS = 8
_MIN_CLUSTER_SIZE = 20

# Text lengths are binned by bit length, and cosine similarities in steps of 0.01.
_NUM_LENGTH_BINS = 33
_COSINE_BINS = 100

Vector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    ``centroids`` has one column per entry in ``languages``. ``floors`` maps each language to its
    minimum accepted cosine similarity per length bin.
    """

    idf: np.ndarray
    languages: tuple[str, ...]
    centroids: np.ndarray
    floors: dict[str, np.ndarray]

    def classify(self, text: str) -> tuple[str, float, bool]:
        """Return the predicted language, its cosine similarity and whether the text is rejected."""
        if not has_letter(text):
            return UNDETERMINED, 0.0, True
        if not self.languages:
            return UNDETERMINED, 0.0, False
        similarities = _cosine_similarities(
            _tfidf_vector(text, self.idf), self.centroids
        )
        language = self.languages[similarities.argmax()]
        score = min(float(similarities.max()), 1.0)
        threshold = self.floors[language][len(text).bit_length()] if self.floors else 0
        return language, score, bool(score < threshold)

    def identify(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Classify each full text, returning a struct of ``lang_pred``, ``score`` and ``rejected``.

        Null texts and texts with no letters are undetermined, score 0 and are rejected. A model
        with no languages rejects only those texts. Ties go to the first language in code point
        order.
        """
        schema = "lang_pred string, score double, rejected boolean"
        return apply_text_udf(spark, self.classify, schema, text)


def fit_language_model(
    train_df: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 2000,
    outlier_quantile: float = 0.05,
    threshold_factor: float = 0.5,
) -> LanguageModel:
    """Fit a classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    Returns an empty model if no rows qualify. Only clustering uses a sample, of at most
    ``sample_per_language`` distinct texts. Document frequencies and rejection thresholds use all
    rows. Each threshold is ``threshold_factor`` times the ``outlier_quantile`` of the cosine
    similarities of a language's distinct texts of similar length.
    """
    train_df = train_df.select(
        F.col("lang").cast("string"), sanitise_utf8("text").alias("text")
    )
    train_df = train_df.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts_df = train_df.groupBy("lang").agg(
        F.count("*"), F.count_distinct(F.xxhash64("text"))
    )
    counts = counts_df.limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    if not counts:
        return LanguageModel(np.empty(0), (), np.empty((0, 0)), {})

    idf = _compute_idf(train_df, sum(num_rows for _, num_rows, _ in counts))
    sample_df = _sample_by_language(
        train_df,
        {lang: num_texts for lang, _, num_texts in counts},
        sample_per_language,
    )
    fit_group = partial(_fit_centroids, idf, centroids_per_language)
    centroids_df = map_groups(
        sample_df, "lang", fit_group, "lang string, centroid binary"
    )
    languages, centroid_bytes = zip(*sorted(centroids_df.collect()))
    centroids = np.column_stack(
        [np.frombuffer(buffer, np.float32) for buffer in centroid_bytes]
    )
    model = LanguageModel(idf, languages, centroids, {})
    quantiles = _compute_cosine_quantiles(model, train_df, outlier_quantile)
    return replace(
        model, floors={lang: threshold_factor * q for lang, q in quantiles.items()}
    )


def filter_known_languages(documents_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows whose ``text`` is in one of the model's languages, keeping all columns."""
    return documents_df.where(~model.identify(documents_df.sparkSession)["rejected"])


def _compute_idf(train_df: DataFrame, num_docs: int) -> np.ndarray:
    freq_table = _NGRAMS.document_frequencies(train_df).toArrow()
    doc_freqs = np.zeros(_NGRAMS.size)
    doc_freqs[freq_table["feature"].to_numpy()] = freq_table["texts"].to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _sample_by_language(
    train_df: DataFrame, distinct_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct texts per language, taking the lowest hashes.

    Rows are prefiltered by hash, so little more than the sample is shuffled.
    """
    fractions = chain(
        *((lang, 1.2 * sample_size / n) for lang, n in distinct_counts.items())
    )
    unit_hash = F.xxhash64("text") / 2.0**64 + 0.5
    candidates_df = train_df.where(
        unit_hash <= F.create_map(*map(F.lit, fractions))[F.col("lang")]
    ).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(unit_hash, "text")
    )
    return candidates_df.withColumn("place", row_number).where(
        F.col("place") <= sample_size
    )


def _tfidf_vector(text: str, idf: np.ndarray) -> Vector:
    features, counts = _NGRAMS.count(text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, weights / np.linalg.norm(weights)


def _cosine_similarities(vector: Vector, centroids: np.ndarray) -> np.ndarray:
    features, weights = vector
    return weights @ centroids.take(features, axis=0)


def _fit_centroids(idf: np.ndarray, wanted: int, sample: pd.DataFrame) -> pd.DataFrame:
    """Fit up to ``wanted`` centroids to one language's sample with spherical k-means.

    Undersized clusters are dropped and their texts reassigned.
    """
    vectors = [_tfidf_vector(text, idf) for text in sample.sort_values("place")["text"]]
    wanted = max(1, min(wanted, len(vectors) // _MIN_CLUSTER_SIZE))
    assignments = np.arange(len(vectors)) % wanted
    for _ in range(_KMEANS_ITERATIONS):
        sizes = np.bincount(assignments)
        sums = np.zeros((_NGRAMS.size, len(sizes)), np.float32)
        for (features, weights), cluster in zip(vectors, assignments):
            sums[features, cluster] += weights
        sums = np.compress(sizes >= min(_MIN_CLUSTER_SIZE, sizes.max()), sums, axis=1)
        centroids = sums / np.linalg.norm(sums, axis=0)
        assignments = np.array(
            [_cosine_similarities(vector, centroids).argmax() for vector in vectors]
        )
    centroid_bytes = [centroid.tobytes() for centroid in centroids.T]
    return pd.DataFrame({"lang": sample["lang"].iloc[0], "centroid": centroid_bytes})


def _compute_cosine_quantiles(
    model: LanguageModel, train_df: DataFrame, quantile: float
) -> dict[str, np.ndarray]:
    """Compute the given quantile of training cosine similarities per language and length bin."""
    score_bin = F.floor(
        model.identify(train_df.sparkSession)["score"] * _COSINE_BINS
    ).alias("step")
    length_bin = F.length(F.bin(F.length("text"))).alias("band")
    # Deduplicate so that a frequently repeated text cannot dominate its length bin's quantile.
    scored_df = train_df.select(
        "lang", length_bin, score_bin, F.xxhash64("text")
    ).distinct()
    stats_df = scored_df.groupBy("lang", "band").agg(
        F.percentile("step", quantile), F.count("*")
    )

    all_bins = defaultdict(dict)
    reliable_bins = defaultdict(dict)
    for lang, bin_index, quantile_value, num_texts in stats_df.collect():
        all_bins[lang][bin_index] = quantile_value / _COSINE_BINS
        if num_texts * quantile >= 1:
            reliable_bins[lang][bin_index] = all_bins[lang][bin_index]
    # Languages with few examples overfit, so halve their quantiles to allow for unseen texts.
    fallback = {lang: _fill_missing_bins(bins) / 2 for lang, bins in all_bins.items()}
    return fallback | {
        lang: _fill_missing_bins(bins) for lang, bins in reliable_bins.items()
    }


def _fill_missing_bins(similarity_by_bin: dict[int, float]) -> np.ndarray:
    """Interpolate missing length bins and make the result non-decreasing.

    Shorter texts score lower, so values below the first known bin scale with the square root of
    the text length.
    """
    known_bins = sorted(similarity_by_bin)
    all_bins = np.arange(_NUM_LENGTH_BINS)
    filled = np.interp(
        all_bins, known_bins, [similarity_by_bin[index] for index in known_bins]
    )
    filled *= np.sqrt(2.0 ** np.minimum(all_bins - known_bins[0], 0))
    return np.minimum.accumulate(filled[::-1])[::-1]
