"""Test language identification on held-out documents and rejection of unknown languages."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pytest

from lapledger.llm import language
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, ngram_hash, generate_text

# Two synthetic languages; the first is written in two scripts.
ALPHABETS = [("xx", "aeinrst"), ("xx", "аеинрст"), ("yy", "klmoupb")]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 60, alphabet), lang)
        for n in range(150)
        for lang, alphabet in [ALPHABETS[n % 3]]
    ]
    return language.fit_language_model(documents(spark, rows), sample_rows=40)


def predict_languages(spark, model, texts):
    predictions_df = language.identify_languages(
        documents(spark, list(enumerate(texts))), model
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            predictions_df, "doc_id", "nearest", "language", "score"
        )
    ]


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    labels = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "lang"
        )
    )

    rows = language.language_predictions(spark, sample_dir).collect()

    assert len(rows) == len(labels)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )
    assert np.mean([row.rejected for row in rows]) < 0.1


def test_fits_separate_centroids_for_each_script(spark, model):
    predictions = predict_languages(
        spark, model, [generate_text(999, 200, alphabet) for _, alphabet in ALPHABETS]
    )

    assert [nearest for nearest, _, _ in predictions] == ["xx", "xx", "yy"]
    # A single centroid shared by two scripts could not exceed 0.71 cosine similarity with both.
    assert min(score for *_, score in predictions) > 0.8


def test_rejects_unknown_language(spark, model):
    ((nearest, predicted_lang, _),) = predict_languages(
        spark, model, [generate_text(1, 60, "αβγδεae")]
    )

    assert (nearest, predicted_lang) == ("xx", "und")


def test_prediction_uses_full_text_of_long_document(spark, model):
    text = generate_text(1, 2_000, "ae") + " " + generate_text(2, 50_000, "klmoupb")

    assert predict_languages(spark, model, [text])[0][0] == "yy"


def test_fits_and_predicts_on_edge_case_rows(odd_docs):
    predictions_df = language.identify_languages(
        odd_docs, language.fit_language_model(odd_docs)
    )

    rows = collect_sorted_rows(predictions_df, "doc_id", "nearest", "score", "row")
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert [row[1:] for row in rows if row[0] in (1, 2, 3)] == 3 * [
        ("und", 0, "theirs")
    ]
    assert [row[1] for row in rows if row[0] in (5, 6)] == ["xx", "xx", "yy", "yy"]
    assert all(0 <= row[2] <= 1 for row in rows)


def test_model_fitted_on_empty_input_predicts_undetermined(odd_docs, no_docs):
    model = language.fit_language_model(no_docs)

    assert set(
        collect_sorted_rows(language.identify_languages(odd_docs, model), "nearest")
    ) == {("und",)}
    assert collect_sorted_rows(language.identify_languages(no_docs, model)) == []


def dense_ngram_counts(texts):
    """Return a dense text-by-bucket count matrix, hashing one n-gram at a time."""
    counts = np.zeros((len(texts), 2**15))
    for row, text in zip(counts, texts):
        normalised = "\0".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""])
        for length in (1, 2, 3):
            for start in range(len(normalised) - length + 1):
                row[ngram_hash(normalised[start : start + length]) >> 17] += 1
    return counts


def test_predictions_match_dense_cosine_similarity_and_break_ties_alphabetically(spark):
    train_data = [
        (generate_text(n, 30, alphabet), lang)
        for n in range(4)
        for lang, alphabet in ALPHABETS
    ]
    train_data += [(generate_text(9, 30, "cdfgh"), lang) for lang in ("zz", "tt")]
    texts = [
        generate_text(20, 9, alphabet) + "! 7" for alphabet in ("aEin", "klmа", "cdfgh")
    ]
    doc_frequencies = (dense_ngram_counts([text for text, _ in train_data]) > 0).sum(
        axis=0
    )
    idf = 1 + np.log((1 + len(train_data)) / (1 + doc_frequencies))

    def compute_tfidf(texts):
        counts = dense_ngram_counts(texts)
        weights = (1 + np.log(np.maximum(counts, 1))) * (counts > 0) * idf
        return weights / np.linalg.norm(weights, axis=1, keepdims=True)

    langs = sorted({lang for _, lang in train_data})
    vector_sums = np.array(
        [
            compute_tfidf([t for t, label in train_data if label == lang]).sum(axis=0)
            for lang in langs
        ]
    )
    similarities = (
        compute_tfidf(texts) @ vector_sums.T / np.linalg.norm(vector_sums, axis=1)
    ).round(9)

    rows = [(n, *pair) for n, pair in enumerate(train_data)]
    predictions = predict_languages(
        spark, language.fit_language_model(documents(spark, rows), 1), texts
    )

    assert [row[0] for row in predictions] == [
        langs[n] for n in similarities.argmax(axis=1)
    ]
    assert [row[0] for row in predictions] == ["xx", "yy", "tt"]
    assert [row[2] for row in predictions] == pytest.approx(
        similarities.max(axis=1), abs=1e-6
    )


def test_hundreds_of_languages_are_scored_in_blocks(spark):
    rows = [
        (n, generate_text(n, 12, "abcdefghijklmnop"), f"l{n:03}") for n in range(600)
    ]
    rows.append((600, rows[0][1], "zz"))

    model = language.fit_language_model(documents(spark, rows), centroids=2)
    predictions_df = language.identify_languages(
        documents(spark, rows + EDGE_CASE_ROWS[:3] * 2), model
    )

    assert model.count > 2 * model.per_block
    assert_same_rows(
        collect_sorted_rows(predictions_df, "doc_id", "nearest"),
        [
            *((n, f"l{n % 600:03}") for n in range(601)),
            *((n, "und") for n in (1, 2, 3) * 2),
        ],
    )


def test_held_out_labels_and_source_column_do_not_leak_into_predictions(
    spark, corpus_dir, tmp_path
):
    rows = collect_sorted_rows(spark.read.parquet(f"{corpus_dir}/documents.parquet"))
    held_out = [zlib.crc32(str(row[0]).encode()) % 4 == 2 for row in rows]
    modified_rows = [
        (*row[:2], "qq" if is_held_out else row[2], row[2])
        for row, is_held_out in zip(rows, held_out)
    ]
    documents(spark, modified_rows).write.parquet(f"{tmp_path}/documents.parquet")

    predictions = collect_sorted_rows(language.language_predictions(spark, corpus_dir))

    assert [row[1] for row in predictions] == held_out
    assert (
        collect_sorted_rows(language.language_predictions(spark, str(tmp_path)))
        == predictions
    )
