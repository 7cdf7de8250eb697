import random
import zlib
from itertools import product

import numpy as np
import pytest

from ordermill.llm import toxicity
from ordermill.llm.documents import distinct_texts
from ordermill.llm.queries import toxicity_scores
from ordermill.llm.toxicity import fit_toxicity_model, train_classifier
from tests.comparison import assert_same_rows, collect_sorted_rows, fetch_sql_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_documents,
    generate_text,
    write_table,
)

LABELS_SCHEMA = "doc_id long, toxic int"

# Made up for the test.
INSULTS = ("grobble", "snarfwit", "blunk")


def text(rng, toxic):
    words = generate_text(rng, rng.randint(10, 200)).split() + rng.choices(
        INSULTS, k=3 * toxic
    )
    return " ".join(rng.sample(words, len(words)))


def make_long_toxic_text():
    """Return a synthetic toxic text with over 4,000 distinct words."""
    return " ".join([*map("".join, product("cdfhjpqv", repeat=4)), *INSULTS])


def score_documents(spark, folder, rows, labels):
    write_table(folder, "labels", labels, LABELS_SCHEMA)
    return collect_sorted_rows(
        toxicity_scores(spark, write_table(folder, "documents", rows, DOCUMENTS_SCHEMA))
    )


def test_detects_held_out_toxic_documents(spark, larger_shop):
    labels = dict(fetch_sql_rows(larger_shop, "SELECT doc_id, toxic FROM labels"))
    held_out = toxicity_scores(spark, larger_shop).filter("held_out").collect()
    clean_preds, toxic_preds = (
        [r.predicted for r in held_out if labels.get(r.doc_id) == label]
        for label in (0, 1)
    )
    assert np.mean(toxic_preds) >= 0.75 and np.mean(clean_preds) <= 0.02


def test_detects_unlabelled_toxic_texts_across_shards(scattered):
    rng = random.Random(7)
    corpus = [(text(rng, i % 5 == 0),) for i in range(1500)]
    positive_df = documents(scattered, corpus[:300:5], "text string")
    unlabelled_df = documents(scattered, corpus, "text string")
    model = fit_toxicity_model(positive_df, unlabelled_df, prior=0.2, shard_rows=400)
    flagged = np.array(
        [model.probability(doc_text) >= 0.7 for (doc_text,) in corpus[300:]]
    )
    assert flagged[::5].mean() > 0.95 and np.delete(flagged, np.s_[::5]).mean() < 0.01


def test_heavily_duplicated_long_text_does_not_affect_other_scores(
    spark, tmp_path_factory
):
    rng = random.Random(9)
    rows = [(n, text(rng, n % 5 == 0), None, None) for n in range(900)]
    labels = [(n, int(n % 5 == 0)) for n in range(900)]

    def score_held_out(num_copies):
        duplicate_ids = range(1000, 1000 + num_copies)
        duplicate_text = make_long_toxic_text()
        corpus = rows + [(n, duplicate_text, None, None) for n in duplicate_ids]
        all_labels = labels + [(n, 1) for n in duplicate_ids if n % 5 < 2]
        scored_rows = score_documents(
            spark, tmp_path_factory.mktemp("corpus"), corpus, all_labels
        )
        return [row for row in scored_rows if row[1] and row[0] < 1000]

    held_out_rows = score_held_out(1000)
    assert np.mean([row[3] for row in held_out_rows if row[0] % 5 == 0]) > 0.95
    assert np.mean([row[3] for row in held_out_rows if row[0] % 5]) < 0.01
    assert_same_rows(held_out_rows, score_held_out(10))


def test_feature_selection_keeps_all_discriminative_terms(spark):
    rng = random.Random(10)
    corpus = [(make_long_toxic_text(),), *((text(rng, False),) for _ in range(100))]
    positive_df, unlabelled_df = (
        documents(spark, rows, "text string") for rows in (corpus[:1], corpus)
    )
    assert (
        len(fit_toxicity_model(positive_df, unlabelled_df, prior=0.01).terms.features)
        > 4000
    )


def test_shard_count_scales_with_vector_size(spark, monkeypatch):
    shard_sizes = []
    original_map_groups = toxicity.map_groups

    def spy_map_groups(sharded_df, *args):
        shard_sizes.extend(
            sharded_df.groupBy("shard", "confirmed").agg({"size": "sum"}).collect()
        )
        assert sharded_df.filter("NOT confirmed").count() == 600
        return original_map_groups(sharded_df, *args)

    monkeypatch.setattr(toxicity, "map_groups", spy_map_groups)
    rng = random.Random(11)
    corpus = [(text(rng, i % 5 == 0),) for i in range(600)]
    positive_df = documents(spark, corpus[:300:5], "text string")
    fit_toxicity_model(
        positive_df,
        documents(spark, corpus, "text string"),
        prior=0.2,
        shard_values=1000,
    )
    assert len(shard_sizes) > 2 and max(size for *_, size in shard_sizes) < 1300


@pytest.mark.parametrize(
    "one",
    ["", "ka " * 70_000, make_long_toxic_text()],
    ids=["empty", "repeats", "long"],
)
def test_vector_packing_is_lossless(one):
    terms = toxicity.Terms(np.arange(1 << 22))
    packed, root, size = terms.pack(one)
    for restored, original in zip(terms.unpack(packed, root), terms.vector(one)):
        assert np.array_equal(restored, original) and len(original) == size


@pytest.mark.parametrize("buckets", [2, 1 << 22])
def test_distinct_texts_handles_bucket_collisions(spark, monkeypatch, buckets):
    monkeypatch.setattr("ordermill.llm.documents._TEXT_BUCKETS", buckets)
    rows = make_edge_case_documents()
    with distinct_texts(documents(spark, rows)) as texts_df:
        assert sorted(row.text for row in texts_df.collect()) == sorted(
            {row[1] or "" for row in rows}
        )


def test_negative_class_risk_stays_non_negative():
    """With a unique feature per row, the uncorrected risk estimate would fall to ``-prior``."""
    num_rows, prior = 200, 0.3
    is_positive = np.arange(num_rows) < 40
    row_indices = np.tile(np.arange(num_rows), 2)
    feature_indices = np.concatenate(
        [np.arange(num_rows), np.full(num_rows, num_rows + 1)]
    )
    weights = train_classifier(
        row_indices,
        feature_indices,
        np.ones(2 * num_rows),
        is_positive,
        num_rows + 2,
        prior,
    )
    scores = 1 / (1 + np.exp(-weights[:num_rows] - weights[-1]))
    assert scores[~is_positive].mean() - prior * scores[is_positive].mean() > -0.03


def test_scores_edge_case_rows_and_ignores_held_out_labels(spark, tmp_path_factory):
    rng = random.Random(8)
    rows = [
        (n, text(rng, n % 4 == 0), None, None) for n in range(200)
    ] + make_edge_case_documents()
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 1),
        (1000, None),
        (5000, 0),
    ]
    scored_rows = score_documents(
        spark, tmp_path_factory.mktemp("corpus"), rows, [*labels, (None, 1)]
    )
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for *_, score, predicted in scored_rows
    )
    assert [row[0] for row in scored_rows if row[3]] == list(range(0, 200, 4))

    altered_labels = [
        (n, 1 if zlib.crc32(b"%d" % n) % 3 == 1 else toxic) for n, toxic in labels
    ]
    rescored_rows = score_documents(
        spark, tmp_path_factory.mktemp("corpus"), rows, [*altered_labels, (None, 1)]
    )
    assert_same_rows(rescored_rows, scored_rows)


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
def test_scores_are_zero_without_labels(spark, tmp_path, rows):
    scored_rows = score_documents(spark, tmp_path, rows, [])
    assert [row[2:] for row in scored_rows] == [(pytest.approx(0), 0)] * len(rows)
