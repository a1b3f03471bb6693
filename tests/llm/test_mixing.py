"""Test source mixing against a reference that redistributes the budget iteratively."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lapledger.llm import mixing
from tests.comparing import create_df, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

WEIGHTS_SCHEMA = "source string, weight double"


def words(text):
    return len((text or "").encode().split())


def compute_expected_targets(rows):
    word_counts = Counter()
    for _, text, _, source, *_ in rows:
        word_counts[source] += words(text)
    sorted_sources = sorted(word_counts, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, itertools.cycle([5, 2, 1])))
    targets = {}
    while True:
        words_per_weight = (word_counts.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if words_per_weight * weights[source] > 3 * word_counts[source]
        ]
        if not capped_sources:
            return targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * word_counts[source]
            del weights[source]


def test_every_source_meets_its_word_target(spark, sample_dir):
    rows = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    docs_by_id = {row.doc_id: row for row in rows}
    targets = compute_expected_targets(rows)

    plan = mixing.source_mix(spark, sample_dir).collect()

    sampled_words = Counter()
    truncated_counts = Counter()
    for row in plan:
        document = docs_by_id.pop(row.doc_id)
        assert row.size == words(document.text) and 0 <= row.taken <= 3 * row.size
        assert row.target == pytest.approx(targets[document.source])
        sampled_words[document.source] += row.taken
        truncated_counts[document.source] += bool(row.size and row.taken % row.size)
    assert not docs_by_id
    assert sampled_words == pytest.approx(targets, abs=0.5)
    assert max(truncated_counts.values()) == 1


def test_mix_of_edge_case_rows_meets_word_targets(odd_docs):
    mixed_df = mixing.mix_sources(
        odd_docs, mixing.assign_round_robin_weights(odd_docs, mixing.SOURCE_WEIGHTS)
    )

    sampled_words = Counter()
    for source, text in collect_sorted_rows(mixed_df, "source", "text"):
        assert any(
            full_text and full_text.startswith(text)
            for _, full_text, *_ in EDGE_CASE_ROWS
        )
        sampled_words[source] += words(text)
    assert sampled_words == pytest.approx(
        compute_expected_targets(EDGE_CASE_ROWS), abs=0.5
    )
    assert mixed_df.dtypes == odd_docs.dtypes


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_mix_matches_plan_with_duplicate_rows(
    cluster_like, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(mixing, "BROADCAST_ROWS", broadcast_rows)
    rows = [(n, generate_text(n, n % 9), None, f"source {n % 3}") for n in range(90)]
    docs = documents(
        cluster_like, rows + 40 * [(100, generate_text(100, 7), None, "copies")]
    )
    weights = mixing.assign_round_robin_weights(docs, mixing.SOURCE_WEIGHTS)

    sampled_words = Counter()
    planned_words = Counter()
    for doc_id, text in collect_sorted_rows(
        mixing.mix_sources(docs, weights), "doc_id", "text"
    ):
        sampled_words[doc_id] += words(text)
    for doc_id, taken in collect_sorted_rows(
        mixing.plan_mix(docs, weights), "doc_id", "taken"
    ):
        planned_words[doc_id] += taken

    assert sampled_words == planned_words
    assert planned_words[100] % 7 > 0


def test_plan_spreads_skewed_source_and_is_independent_of_partitioning(
    spark, cluster_like
):
    rows = [
        (n, generate_text(n, n % 9), None, "hot" if n % 10 else f"rare{n % 20}")
        for n in range(800)
    ]
    weights = [
        ("hot", 1.0),
        ("rare0", 0.25),
        ("rare0", 0.25),
        ("rare10", -1.0),
        ("absent", 9.0),
    ]

    def collect_plan(session, rows):
        plan_df = mixing.plan_mix(
            documents(session, rows), create_df(session, WEIGHTS_SCHEMA, weights), 0.5
        )
        return collect_sorted_rows(
            plan_df.select("doc_id", "size", "taken", F.spark_partition_id())
        )

    baseline_plan = collect_plan(spark, rows)
    cluster_plan = collect_plan(cluster_like, rows[::-1])

    assert [row[:3] for row in baseline_plan] == [row[:3] for row in cluster_plan]
    assert (
        max(Counter(partition_id for *_, partition_id in cluster_plan).values())
        < 800 / 3
    )
    assert all(taken == 3 * size for n, size, taken, _ in baseline_plan if n % 20 == 0)
    assert all(taken == 0 for n, _, taken, _ in baseline_plan if n % 20 == 10)


def test_empty_input_returns_empty_mix(no_docs):
    weights = mixing.assign_round_robin_weights(no_docs, [1])

    assert collect_sorted_rows(mixing.plan_mix(no_docs, weights)) == []
    assert collect_sorted_rows(mixing.mix_sources(no_docs, weights)) == []
