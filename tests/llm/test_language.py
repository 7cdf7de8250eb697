import random
import zlib
from collections import Counter

import numpy as np
import pytest

from ordermill.llm import features
from ordermill.llm.language import fit_language_model
from ordermill.llm.queries import document_languages
from tests.comparison import collect_sorted_rows, fetch_sql_rows
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    make_edge_case_documents,
    generate_documents,
    generate_text,
    write_table,
)


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on two languages, one in two scripts. A third of the rows duplicate one text."""
    rows = [
        (text, lang.replace("cc", "aa")) for _, text, lang, _ in generate_documents(600)
    ]
    train_df = documents(spark, rows + rows[:1] * 300, "text string, lang string")
    return fit_language_model(train_df, sample_per_language=150)


def test_predicts_language_of_held_out_documents(spark, larger_shop):
    labels = dict(fetch_sql_rows(larger_shop, "SELECT doc_id, lang FROM documents"))
    predictions = document_languages(spark, larger_shop).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.99
    )
    assert np.mean([row.rejected for row in predictions]) < 0.01


def test_each_script_of_a_language_has_separate_centroids(model):
    rng = random.Random(6)
    assert min(Counter(model.languages).values()) > 1
    for script, language in {"aa": "aa", "bb": "bb", "cc": "aa"}.items():
        for num_words in (3, 30, 300, 30_000):
            predicted, cosine, rejected = model.classify(
                generate_text(rng, num_words, script)
            )
            assert (predicted, rejected) == (language, False)
        # A single centroid shared by two disjoint scripts could not exceed this similarity.
        assert cosine > 0.5**0.5 + 0.1


@pytest.mark.parametrize(
    "text",
    ["Ο μύλος δίπλα στο ποτάμι", "The quick brown fox jumps over the lazy dog. " * 9],
)
def test_unknown_language_gets_a_label_but_is_rejected(model, text):
    language, cosine, rejected = model.classify(text)
    assert language in model.languages and 0 <= cosine < 0.5 and rejected


def test_classifies_edge_cases_without_leaking_held_out_labels(spark, tmp_path_factory):
    def classify_rows(rows):
        data_dir = write_table(
            tmp_path_factory.mktemp("corpus"), "documents", rows, DOCUMENTS_SCHEMA
        )
        return collect_sorted_rows(document_languages(spark, data_dir))

    rows = generate_documents(60) + make_edge_case_documents()
    predictions = classify_rows(rows)
    assert len(predictions) == len(rows) and all(
        0 <= row[3] <= 1 for row in predictions
    )
    undetermined_ids = [row[0] for row in predictions if row[2:] == ("und", 0, True)]
    assert undetermined_ids == [1000, 1001, 1002, 1003, None]
    assert [row[2] for row in predictions if row[0] in (1004, 1005)] == ["aa"] * 4

    held_out_ids = {row[0] for row in predictions if row[1]}
    relabelled = [
        (doc_id, text, "zz" if doc_id in held_out_ids else lang, None)
        for doc_id, text, lang, _ in rows
    ]
    assert classify_rows(relabelled) == predictions


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(3, "kami", None, None)], [("und", 0.0, False)])]
)
def test_language_is_undetermined_without_training_data(
    spark, tmp_path, rows, expected
):
    predictions_df = document_languages(
        spark, write_table(tmp_path, "documents", rows, DOCUMENTS_SCHEMA)
    )
    assert [row[2:] for row in collect_sorted_rows(predictions_df)] == expected


def test_letter_ngram_counts_ignore_case_and_punctuation():
    normalized = " straße ça va ça "
    ngrams = Counter(
        normalized[end - n : end]
        for n in (1, 2, 3)
        for end in range(n, len(normalized) + 1)
    )
    _, counts = features.letter_ngrams(3, 32).count("Straße, ÇA -- va 12 ça")
    assert sorted(counts) == sorted(ngrams.values())


def test_feature_extraction_does_not_truncate_long_text():
    vectorizer = features.words_and_stems((), 16)
    assert sorted(vectorizer.count("one " * 600_000 + "last")[1]) == [1, 600_000]
