"""Per-stage and end-to-end tests for the corpus pipeline."""

from __future__ import annotations

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lapledger.storage import ensure_checkpoint_dir
from tests.comparing import create_df, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.llm.test_mixing import compute_expected_targets, words
from tests.llm.test_near_dedup import brute_force_dedup

pytestmark = pytest.mark.usefixtures("any_tokenizer")


@pytest.mark.parametrize("tables", ["corpus_dir", "sample_dir"])
def test_each_stage_processes_previous_stage_output(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    docs = corpus = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = collect_sorted_rows(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id", "quality"
    )

    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == corpus.dtypes
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        outputs[name] = sorted(docs.collect(), key=lambda row: row.doc_id)

    ids = {name: [row.doc_id for row in rows] for name, rows in outputs.items()}
    assert sum(
        (doc_id in ids["quality"]) == label for doc_id, label in labels
    ) >= 0.98 * len(labels)
    assert ids["exact_dedup"] == sorted(
        {row.text: row.doc_id for row in outputs["quality"]}.values()
    )
    assert ids["near_dedup"] == sorted(
        {row[2] for row in brute_force_dedup(outputs["exact_dedup"])}
    )
    words_by_source = Counter()
    for row in outputs["mixing"]:
        assert row.doc_id in ids["near_dedup"] and row.n_chars == len(row.text)
        words_by_source[row.source] += words(row.text)
    assert words_by_source == pytest.approx(
        compute_expected_targets(outputs["near_dedup"]), abs=0.5
    )
    assert [row.doc_id for row in outputs["packing"] if row.piece == 0] == ids["mixing"]


@pytest.fixture(scope="module")
def unlabelled_dir(spark, odd_docs, tmp_path_factory):
    """Write the edge-case corpus with no labels, so the classifier accepts every document."""
    data_dir = tmp_path_factory.mktemp("unlabelled")
    odd_docs.write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, "doc_id bigint, quality int", []).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality", [-7, 1, 2, 3, 4, 5, 5, 6, 6, 9, 2**62, None, None]),
        ("exact_dedup", [-7, 2, 3, 4, 5, 6, 6, 9, 2**62, None]),
        ("near_dedup", [-7, 1, 4, 5, 6, 6, 9, None]),
    ],
)
def test_filter_stages_leave_retained_edge_case_rows_unchanged(
    spark, odd_docs, unlabelled_dir, name, kept_ids
):
    filtered = dict(corpus_pipeline.STAGES)[name](spark, odd_docs, unlabelled_dir)

    rows = collect_sorted_rows(filtered)
    assert filtered.dtypes == odd_docs.dtypes
    assert [row[0] for row in rows] == kept_ids
    assert set(rows) <= set(collect_sorted_rows(odd_docs))


def test_resampling_edge_case_rows_meets_source_targets(
    spark, odd_docs, unlabelled_dir
):
    resampled = corpus_pipeline.resample_sources(spark, odd_docs, unlabelled_dir)

    words_by_source = Counter()
    for row in resampled.collect():
        assert (row.n_chars, row.taken) == (len(row.text), "theirs")
        words_by_source[row.source] += words(row.text)
    assert resampled.dtypes == odd_docs.dtypes
    assert words_by_source == pytest.approx(
        compute_expected_targets(odd_docs.collect()), abs=0.5
    )


def test_packs_all_edge_case_rows(spark, odd_docs, unlabelled_dir):
    pieces = corpus_pipeline.pack_sequences(spark, odd_docs, unlabelled_dir).collect()

    assert Counter(p.doc_id for p in pieces if p.piece == 0) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    assert [p.length for p in pieces if p.doc_id in (1, 2)] == [1, 1]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_pipeline_handles_edge_case_and_empty_corpora(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    create_df(spark, "doc_id bigint, quality int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    checkpoint_dir = Path(urlparse(ensure_checkpoint_dir(spark)).path)
    files_before = set(checkpoint_dir.rglob("*.parquet"))

    packed = corpus_pipeline.run(spark, str(tmp_path), output=f"{tmp_path}/packed")

    assert set(checkpoint_dir.rglob("*.parquet")) == files_before
    sizes = [
        size
        for _, size in collect_sorted_rows(
            packed.groupBy("sequence_id").agg(F.sum("length"))
        )
    ]
    assert max(sizes, default=0) == (1024 if rows else 0)
    assert packed.filter(F.col("doc_id").isin(1, 2, 3, 2**62)).isEmpty()
