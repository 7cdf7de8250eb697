"""Toxicity scoring with positive-unlabelled (PU) learning.

No text is treated as a known negative. The unlabelled texts are a mixture with a known toxic
fraction (the class prior), so the negative risk is estimated as the risk on unlabelled texts minus
the prior times the risk on positives. Overfitting drives this estimate below zero, in which case
training takes a gradient ascent step on it (Kiryo, Niu, du Plessis and Sugiyama,
"Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

All distinct texts are used. They are hash-partitioned into shards of bounded size, a linear
classifier is trained on each shard, and the classifiers' weights are averaged.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.documents import distinct_texts, text_or_empty
from ordermill.llm.features import words_and_stems
from ordermill.llm.workers import map_groups, apply_text_udf
from ordermill.scratch import materialize, materialize_and_measure, release

_WORD_HASHER = words_and_stems(stems=(4, 5, 6), bits=22)

# Added to the text length so that a single word cannot dominate the score of a very short text.
_LENGTH_SMOOTHING = 1000

# Minimum log-likelihood ratio for selecting a term as overrepresented in toxic texts.
_MIN_EVIDENCE = 2.0

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.1

# L1 penalty per unit of weight, measured in misclassified positive examples.
_SPARSITY = 0.03


@dataclass(frozen=True)
class Terms:
    """The hashed word and stem features used by a model, in ascending order."""

    features: np.ndarray

    @property
    def dimensions(self) -> int:
        """The feature vector size: one dimension per term, plus text length and the intercept."""
        return len(self.features) + 2

    @cached_property
    def _is_term(self) -> np.ndarray:
        return np.bincount(self.features, minlength=_WORD_HASHER.size) > 0

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return sparse indices and values, with term counts divided by sqrt(smoothed length)."""
        return self._scaled(*self._count(text))

    def pack(self, text: str) -> tuple[bytes, float, int]:
        """Losslessly compress the text's vector for ``unpack``, returning (bytes, norm, value count)."""
        indices, counts, length_norm = self._count(text)
        payload = np.append(np.diff(indices, prepend=0), counts).astype("<u4")
        # Deltas and counts are small, so grouping their high bytes gives compressible runs of zeros.
        byte_planes = payload.view(np.uint8).reshape(-1, 4).T
        return zlib.compress(byte_planes.tobytes(), 1), length_norm, len(indices) + 2

    def unpack(
        self, packed: bytes, length_norm: float
    ) -> tuple[np.ndarray, np.ndarray]:
        byte_planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(4, -1)
        deltas, counts = np.frombuffer(byte_planes.T.tobytes(), "<u4").reshape(2, -1)
        return self._scaled(np.cumsum(deltas, dtype=np.int64), counts, length_norm)

    def _count(self, text: str) -> tuple[np.ndarray, np.ndarray, float]:
        features, counts = _WORD_HASHER.count(text)
        length_norm = math.sqrt(1 + counts.sum() / _LENGTH_SMOOTHING)
        is_selected = self._is_term.take(features)
        return (
            np.searchsorted(self.features, features[is_selected]),
            counts[is_selected],
            length_norm,
        )

    def _scaled(
        self, indices: np.ndarray, counts: np.ndarray, length_norm: float
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.append(indices, [self.dimensions - 2, self.dimensions - 1]).astype(
                np.int32
            ),
            np.append(counts / length_norm, [length_norm - 1, 1]).astype(np.float32),
        )


@dataclass(frozen=True)
class ToxicityModel:
    terms: Terms
    weights: np.ndarray

    def probability(self, text: str) -> float:
        indices, values = self.terms.vector(text)
        return float(_sigmoid(self.weights[indices] @ values))

    def score(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Return a toxicity score from 0 to 1 for each full text, treating null as empty."""
        return apply_text_udf(
            spark, lambda value: (self.probability(value),), "score double", text
        )["score"]


def fit_toxicity_model(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    shard_rows: int = 20_000,
    shard_values: int = 2_000_000,
) -> ToxicityModel:
    """Fit a PU classifier on the ``text`` of ``toxic`` and ``unlabelled`` rows, given a class ``prior``.

    ``unlabelled`` represents the whole corpus, so it should include the positive rows. Null texts
    are treated as empty. Texts are deduplicated so that ordinary words in a heavily duplicated text
    are not learned as toxic; ``prior`` is therefore the toxic fraction of distinct texts. Each task
    holds up to about ``shard_rows`` vectors and ``shard_values`` values from each input. If either
    input is empty, or the prior is 0 or 1, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("the prior is a share between 0 and 1")
    if prior in (0, 1) or toxic.isEmpty() or unlabelled.isEmpty():
        return ToxicityModel(
            Terms(np.empty(0, np.int64)), np.array([0, _log_odds(prior)])
        )

    toxic = materialize(toxic.select(text_or_empty().alias("text")).distinct(), "toxic")
    with distinct_texts(unlabelled) as texts:
        terms = _select_discriminative_terms(toxic, texts)
        positive_vectors, num_positive_buckets = _vectorise(
            toxic, terms, shard_rows, shard_values
        )
        unlabelled_vectors, num_unlabelled_buckets = _vectorise(
            texts, terms, shard_rows, shard_values
        )
    num_shards = max(num_positive_buckets, num_unlabelled_buckets)
    # Positive examples are scarce, so replicate each to as many shards as have capacity.
    sharded = _assign_shards(
        positive_vectors, num_positive_buckets, num_shards, True
    ).union(
        _assign_shards(unlabelled_vectors, num_unlabelled_buckets, num_shards, False)
    )
    train_fn = partial(_train_shard, terms, prior)
    shard_weights = map_groups(sharded, "shard", train_fn, "place long, weight double")
    weight_sums = (
        shard_weights.groupBy("place").agg(F.sum("weight").alias("weight")).toArrow()
    )
    release(toxic, positive_vectors, unlabelled_vectors)
    weights = np.bincount(
        weight_sums["place"].to_numpy(),
        weight_sums["weight"].to_numpy(),
        terms.dimensions,
    )
    return ToxicityModel(terms, weights / num_shards)


def _select_discriminative_terms(toxic: DataFrame, unlabelled: DataFrame) -> Terms:
    """Select terms that are overrepresented in toxic texts relative to their corpus frequency."""
    toxic_freqs = _WORD_HASHER.document_frequencies(toxic).withColumnRenamed(
        "texts", "seen"
    )
    toxic_freqs = materialize(toxic_freqs, "seen")
    # The hash space bounds the number of terms regardless of corpus size, so broadcasting is safe.
    candidates = F.broadcast(toxic_freqs.select("feature"))
    corpus_freqs = _WORD_HASHER.document_frequencies(unlabelled).join(
        candidates, "feature", "left_semi"
    )
    counts = toxic_freqs.join(corpus_freqs, "feature", "left")
    expected = (F.zeroifnull("texts") + 0.5) * toxic.count() / unlabelled.count()
    log_likelihood_ratio = (
        F.col("seen") * F.log(F.col("seen") / expected) - F.col("seen") + expected
    )
    selected = counts.where(
        (F.col("seen") > expected) & (log_likelihood_ratio >= _MIN_EVIDENCE)
    )
    features = selected.select("feature").toArrow()["feature"].to_numpy()
    release(toxic_freqs)
    return Terms(np.sort(features))


def _vectorise(
    texts: DataFrame, terms: Terms, rows: int, values: int
) -> tuple[DataFrame, int]:
    """Return packed vectors and the bucket count, given per-bucket ``rows`` and ``values`` limits."""
    schema = "packed binary, root double, size int"
    vector = apply_text_udf(texts.sparkSession, terms.pack, schema, "text").alias(
        "vector"
    )
    vectors = texts.select(F.xxhash64("text").alias("lot"), vector).select(
        "lot", "vector.*"
    )
    vectors, metrics = materialize_and_measure(
        vectors, "vectors", texts=F.count("*"), values=F.sum("size")
    )
    return vectors, math.ceil(max(metrics["texts"] / rows, metrics["values"] / values))


def _assign_shards(
    vectors: DataFrame, num_buckets: int, num_shards: int, is_positive: bool
) -> DataFrame:
    """Hash the vectors into buckets and replicate the buckets round-robin across the shards."""
    bucket = F.pmod("lot", F.lit(num_buckets))
    return vectors.select(
        F.explode(F.sequence(bucket, F.lit(num_shards - 1), F.lit(num_buckets))).alias(
            "shard"
        ),
        F.lit(is_positive).alias("confirmed"),
        "*",
    )


def _train_shard(terms: Terms, prior: float, shard: pd.DataFrame) -> pd.DataFrame:
    """Train on one shard and return the nonzero weights. Terms absent from the shard stay at zero."""
    shard = shard.sort_values(["confirmed", "lot"])
    rows = np.repeat(np.arange(len(shard)), shard["size"])
    columns, values = map(
        np.concatenate, zip(*map(terms.unpack, shard["packed"], shard["root"]))
    )
    active_features, columns = np.unique(columns, return_inverse=True)
    is_positive = shard["confirmed"].to_numpy()
    weights = train_classifier(
        rows, columns, values, is_positive, len(active_features), prior
    )
    return pd.DataFrame({"place": active_features, "weight": weights})[weights != 0]


def train_classifier(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    is_positive: np.ndarray,
    num_features: int,
    prior: float,
) -> np.ndarray:
    """Minimise the non-negative PU risk with sigmoid loss and Adam, given a sparse COO matrix.

    Term weights are constrained to be non-negative, so benign words cannot offset toxic ones.
    """
    positive_coefs = prior * is_positive / max(is_positive.sum(), 1)
    negative_coefs = ~is_positive / max((~is_positive).sum(), 1) - positive_coefs
    weights, first_moment, second_moment = np.zeros((3, num_features))
    weights[-1] = _log_odds(prior)
    matvec = _make_sparse_matvec(rows, columns, values, len(is_positive))
    transposed_matvec = _make_sparse_matvec(columns, rows, values, num_features)
    for step in range(1, _TRAINING_STEPS + 1):
        scores = _sigmoid(matvec(weights))
        negative_risk = negative_coefs @ scores
        loss_coefs = (
            -negative_coefs if negative_risk < 0 else negative_coefs - positive_coefs
        )
        gradient = transposed_matvec(loss_coefs * scores * (1 - scores))
        gradient[:-2] += _SPARSITY * positive_coefs.max()
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += max(0.01, 1 / step) * (gradient**2 - second_moment)
        weights -= _LEARNING_RATE * first_moment / (np.sqrt(second_moment) + 1e-12)
        weights[:-2] = np.maximum(weights[:-2], 0)
    return weights


def _make_sparse_matvec(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, num_rows: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a sparse matrix-vector product. Summing sorted segments is faster than a scatter-add."""
    order = np.argsort(rows, kind="stable")
    nonempty_rows, row_starts = np.unique(rows[order], return_index=True)
    columns, values = columns[order], values[order]
    summands = np.empty(len(values))

    def matvec(vector: np.ndarray) -> np.ndarray:
        # All indices are in range; "clip" avoids the output copy that ``take`` makes by default.
        vector.take(columns, out=summands, mode="clip")
        sums = np.zeros(num_rows)
        sums[nonempty_rows] = np.add.reduceat(
            np.multiply(summands, values, out=summands), row_starts
        )
        return sums

    return matvec


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _log_odds(share: float) -> float:
    return math.log(max(share, 1e-300)) - math.log(max(1 - share, 1e-300))
