"""Tests that the corpus jobs return the same rows when all executor state is lost mid-run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

import corpus_pipeline
from lapledger.llm import (
    exact_dedup,
    extraction,
    language,
    lexical_search,
    licences,
    manifest,
    mixing,
    near_dedup,
    neighbours,
    packing,
    pii,
    quality,
    urls,
)
from tests.comparing import assert_same_rows, collect_sorted_rows


def simulate_executor_loss(spark):
    """Discard all shuffle outputs and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def run_manifest_verification(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return manifest.verify_documents(docs, manifest.build_manifest(docs))


def run_corpus_pipeline(spark, folder):
    # Sequence assignment is non-deterministic for pieces of equal length.
    return corpus_pipeline.run(spark, folder).drop("sequence_id", "offset")


def test_executor_loss_forces_stage_recomputation(spark):
    run_count = spark.sparkContext.accumulator(0)
    shuffled = spark.sparkContext.parallelize([1], 1).keyBy(run_count.add).groupByKey(1)
    shuffled.count()
    shuffled.count()
    assert run_count.value == 1

    simulate_executor_loss(spark)
    shuffled.count()

    assert run_count.value == 2


@pytest.mark.usefixtures("any_tokenizer")
@pytest.mark.parametrize(
    "job",
    [
        quality.quality_scores,
        exact_dedup.exact_duplicates,
        near_dedup.near_duplicates,
        mixing.source_mix,
        language.language_predictions,
        urls.url_verdicts,
        pii.personal_data,
        licences.licence_findings,
        packing.packed_pieces,
        neighbours.embedding_neighbours,
        run_manifest_verification,
        lexical_search.benchmark_hits,
        extraction.page_texts,
        run_corpus_pipeline,
    ],
)
def test_job_recovers_from_executor_loss_after_each_materialisation(
    spark, request, monkeypatch, job
):
    fixture_name = "sample_dir" if "TEST_DATA_DIR" in os.environ else "corpus_dir"
    folder = request.getfixturevalue(fixture_name)
    expected = collect_sorted_rows(job(spark, folder))

    def with_executor_loss(materialise):
        def wrapper(*args, **kwargs):
            output = materialise(*args, **kwargs)
            simulate_executor_loss(spark)
            return output

        return wrapper

    monkeypatch.setattr(
        DataFrame, "checkpoint", with_executor_loss(DataFrame.checkpoint)
    )
    monkeypatch.setattr(
        DataFrameWriter, "parquet", with_executor_loss(DataFrameWriter.parquet)
    )
    result = job(spark, folder)

    assert expected
    assert_same_rows(collect_sorted_rows(result), expected)
    simulate_executor_loss(spark)
    assert_same_rows(collect_sorted_rows(result), expected)
