"""Tests for the factorisation machine against a naive pairwise sum and on held-out labels."""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapledger.llm import quality
from lapledger.llm.common import SparseMatrix, bounded_sample, sigmoid
from tests.comparing import create_df, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

LABELS_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture
def machine_and_rows():
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(5, 6)) * (rng.random((5, 6)) < 0.7)
    x = SparseMatrix.of([(np.flatnonzero(row), row[row != 0]) for row in dense], 6)
    shapes = [1, 6, (6, 3)]
    return (
        quality.FactorisationMachine(*(rng.normal(0, 0.5, s) for s in shapes)),
        dense,
        x,
    )


def test_sum_of_squares_identity_matches_pairwise_sum(machine_and_rows):
    fm, dense, x = machine_and_rows
    interactions = sum(
        fm.factors[i] @ fm.factors[j] * dense[:, i] * dense[:, j]
        for i, j in itertools.combinations(range(6), 2)
    )

    assert fm.margins(x) == pytest.approx(fm.bias + dense @ fm.weights + interactions)


def test_gradients_match_finite_differences(machine_and_rows):
    fm, _, x = machine_and_rows
    labels = np.array([1, 0, 0, 1, 1])

    def log_loss():
        probabilities = sigmoid(fm.margins(x))
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    parameters = [fm.bias, fm.weights, fm.factors]
    for parameter, gradient in zip(parameters, fm.gradients(x, labels, penalty=0)):
        for index in np.ndindex(parameter.shape):
            loss_before = log_loss()
            parameter[index] += 1e-7
            assert (log_loss() - loss_before) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_model_learns_word_metadata_interactions(spark):
    cases = [
        (n, ["north", "south"][n % 2], None, None, [1, 1000][n // 2 % 2])
        for n in range(80)
    ]
    labels = [(n, int(n % 2 == n // 2 % 2)) for n in range(80)]
    docs = documents(spark, cases)

    model = quality.fit_quality_model(
        docs, create_df(spark, LABELS_SCHEMA, labels), ["n_chars"]
    )

    assert (
        collect_sorted_rows(quality.score_quality(docs, model), "doc_id", "predicted")
        == labels
    )


def test_accuracy_on_held_out_labels(spark, sample_dir):
    labels = spark.read.parquet(f"{sample_dir}/labels.parquet")

    scores = (
        quality.quality_scores(spark, sample_dir)
        .join(labels, "doc_id", "left")
        .collect()
    )

    held_out_rows = [row for row in scores if row.held_out and row.quality is not None]
    assert len(scores) == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    assert {row.quality for row in held_out_rows} == {0, 1}
    assert np.mean([row.predicted == row.quality for row in held_out_rows]) >= 0.97
    assert all(row.predicted == (row.score >= 0.3) for row in scores)


def test_scores_all_edge_case_rows(spark, odd_docs):
    labels = [
        (1, 0),
        (2, 0),
        (4, None),
        (5, 1),
        (5, 1),
        (6, 1),
        (6, 0),
        (None, 1),
        (404, 0),
    ]
    model = quality.fit_quality_model(
        odd_docs, create_df(spark, LABELS_SCHEMA, labels), ["n_chars"]
    )

    scored = quality.score_quality(odd_docs, model)
    filtered = quality.drop_low_quality(odd_docs, model)

    rows = collect_sorted_rows(scored, "doc_id", "score", "predicted")
    assert len(rows) == len(EDGE_CASE_ROWS) and len(scored.columns) == len(
        odd_docs.columns
    )
    assert all(0 <= score <= 1 for _, score, _ in rows)
    assert [predicted for doc_id, _, predicted in rows if doc_id in (1, 2, 5)] == [
        0,
        0,
        1,
        1,
    ]
    assert collect_sorted_rows(filtered, "doc_id", "score") == [
        (n, "theirs") for n, _, predicted in rows if predicted
    ]


def test_long_text_is_scored_without_truncation(spark):
    texts = [
        generate_text(1, 50),
        "$$$ " * 50,
        generate_text(2, 50_000),
        generate_text(2, 50_000) + " $$$" * 150_000,
    ]
    docs = documents(spark, list(enumerate(texts)))
    model = quality.fit_quality_model(
        docs, create_df(spark, LABELS_SCHEMA, [(0, 1), (1, 0)])
    )

    scores = dict(
        collect_sorted_rows(quality.score_quality(docs, model), "doc_id", "score")
    )

    assert scores[3] < scores[2]


def test_empty_training_set_gives_neutral_scores(spark, odd_docs, no_docs):
    model = quality.fit_quality_model(no_docs, create_df(spark, LABELS_SCHEMA, []))

    assert set(
        collect_sorted_rows(quality.score_quality(odd_docs, model), "score")
    ) == {(0.5,)}
    assert collect_sorted_rows(quality.score_quality(no_docs, model)) == []


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        collect_sorted_rows(bounded_sample(spark.range(0, 900, 1, n), 50, "id"))
        for n in (1, 7)
    ]

    assert samples[0] == samples[1] and len(samples[0]) == 50


def test_job_scores_match_pairwise_reference(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    labels = collect_sorted_rows(spark.read.parquet(f"{corpus_dir}/labels.parquet"))
    train_labels = [row for row in labels if zlib.crc32(str(row[0]).encode()) % 5]
    model = quality.fit_quality_model(
        docs, create_df(spark, LABELS_SCHEMA, train_labels), ["n_chars"]
    )
    fm, expected = model.machine, []
    buckets = quality._metadata_buckets(docs, ["n_chars"])
    for _, text, metadata in collect_sorted_rows(
        docs.select("doc_id", "text", buckets)
    ):
        indices, values = model.encode(
            quality._extract_text_features(text), np.array(metadata)
        )
        interactions = (
            fm.factors[indices] @ fm.factors[indices].T * np.outer(values, values)
        )
        margin = (
            fm.bias[0] + values @ fm.weights[indices] + np.triu(interactions, 1).sum()
        )
        expected.append(1 / (1 + np.exp(-margin)))

    actual = collect_sorted_rows(quality.quality_scores(spark, corpus_dir))

    assert [row[0] for row in actual if not row[1]] == [
        doc_id for doc_id, _ in train_labels
    ]
    assert [row[2] for row in actual] == pytest.approx(expected, abs=1e-9)


def test_held_out_labels_language_and_source_do_not_leak_into_scores(
    spark, corpus_dir, tmp_path
):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    labels = collect_sorted_rows(spark.read.parquet(f"{corpus_dir}/labels.parquet"))
    flipped = [
        (n, label if zlib.crc32(str(n).encode()) % 5 else 1 - label)
        for n, label in labels
    ]
    create_df(spark, LABELS_SCHEMA, flipped).write.parquet(f"{tmp_path}/labels.parquet")
    modified_docs = docs.withColumns({"lang": F.lit("qq"), "source": F.col("lang")})
    modified_docs.write.parquet(f"{tmp_path}/documents.parquet")

    result = quality.quality_scores(spark, str(tmp_path))

    assert collect_sorted_rows(result) == collect_sorted_rows(
        quality.quality_scores(spark, corpus_dir)
    )


def test_score_threshold_is_inclusive(spark, no_docs):
    docs = documents(spark, [(1, "One")])
    model = quality.fit_quality_model(no_docs, create_df(spark, LABELS_SCHEMA, []))

    assert collect_sorted_rows(
        quality.score_quality(docs, model, 0.5), "score", "predicted"
    ) == [(0.5, 1)]
    assert quality.drop_low_quality(docs, model, 0.5).count() == 1
