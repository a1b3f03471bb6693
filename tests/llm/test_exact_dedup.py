"""Test Golomb coding, duplicate candidate detection, and exact deduplication against a group-by."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapledger.llm import exact_dedup
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.plans import physical_plan, capture_materialised_dfs


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**62)))
def test_golomb_codes_round_trip(values):
    sorted_values = np.array(sorted(values), np.int64)

    decoded = exact_dedup.golomb_decode(exact_dedup.golomb_encode(sorted_values))

    assert decoded.tolist() == sorted_values.tolist()


def test_golomb_encoded_size_is_close_to_gap_entropy():
    values = np.sort(np.random.default_rng(0).integers(10**7, size=10**4))

    assert (
        len(exact_dedup.golomb_encode(values)) * 8 / len(values) < math.log2(1000) + 1.7
    )


def test_candidates_include_all_duplicates_and_few_false_positives(spark):
    docs = spark.range(0, 4000, 1, 20).withColumn(
        "text", (F.col("id") % 3900).cast("string")
    )

    unique_df, candidates_df = exact_dedup.split_duplicate_candidates(
        docs, false_suspects=0.001
    )

    candidate_ids = {n for (n,) in collect_sorted_rows(candidates_df, "id")}
    assert candidate_ids >= {*range(100), *range(3900, 4000)}
    assert len(candidate_ids) < 230
    assert {n for (n,) in collect_sorted_rows(unique_df, "id")} == set(
        range(4000)
    ) - candidate_ids


@pytest.mark.parametrize("false_suspects", [0.001, 1])
def test_groups_edge_case_rows_by_exact_text_despite_hash_collisions(
    odd_docs, false_suspects
):
    groups = defaultdict(list)
    for doc_id, text, *_ in EDGE_CASE_ROWS:
        groups[text or ""].append(doc_id)
    expected = []
    for ids in groups.values():
        ids.sort(key=lambda n: -math.inf if n is None else n, reverse=True)
        expected += [
            (n, ids[0], len(ids), rank == 0, "theirs") for rank, n in enumerate(ids)
        ]

    marked_df = exact_dedup.mark_exact_duplicates(odd_docs, false_suspects)
    deduplicated_df = exact_dedup.drop_exact_duplicates(odd_docs, false_suspects)

    assert_same_rows(
        collect_sorted_rows(
            marked_df, "doc_id", "keep_id", "group_size", "kept", "row"
        ),
        expected,
    )
    assert_same_rows(
        collect_sorted_rows(deduplicated_df, "doc_id"),
        [row[:1] for row in expected if row[3]],
    )
    assert deduplicated_df.dtypes == odd_docs.dtypes


def test_empty_input_returns_no_rows(no_docs):
    assert (
        collect_sorted_rows(exact_dedup.mark_exact_duplicates(no_docs), "group_size")
        == []
    )
    assert collect_sorted_rows(exact_dedup.drop_exact_duplicates(no_docs)) == []


def test_skewed_duplicate_group_is_spread_across_partitions(cluster_like):
    docs = cluster_like.range(4000).select(
        F.col("id").alias("doc_id"), F.lit("same").alias("text")
    )

    marked_df = exact_dedup.mark_exact_duplicates(docs).withColumn(
        "task", F.spark_partition_id()
    )

    rows = collect_sorted_rows(marked_df, "keep_id", "group_size", "task")
    assert {row[:2] for row in rows} == {(3999, 4000)}
    assert max(Counter(rows).values()) < 2200


def test_job_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(exact_dedup.EXACT_DUPLICATES_SQL)

    result_df = exact_dedup.exact_duplicates(spark, sample_dir)

    assert result_df.columns == expected.columns
    assert_same_rows(collect_sorted_rows(result_df), expected.fetchall())


def test_python_udfs_receive_no_text_and_downstream_filter_loses_no_rows(spark):
    docs = spark.range(0, 300, 1, 3).withColumn(
        "text", (F.col("id") % 290).cast("string")
    )

    with capture_materialised_dfs() as materialised_dfs:
        unique_df, candidates_df = exact_dedup.split_duplicate_candidates(
            docs, false_suspects=1e-9
        )

    arrow_nodes = re.findall(
        r"(\w*Arrow\w*) (.*)",
        "".join(map(physical_plan, [*materialised_dfs, unique_df])),
    )
    assert dict(arrow_nodes).keys() == {
        "MapInArrow",
        "FlatMapGroupsInArrow",
        "ArrowEvalPython",
    }
    assert not any(
        re.search("text|row[#.,)]", arguments) for _, arguments in arrow_nodes
    )
    assert collect_sorted_rows(
        unique_df.filter(F.col("id").isin(5, 150, 250)), "id"
    ) == [(150,), (250,)]
    assert candidates_df.count() == 20
