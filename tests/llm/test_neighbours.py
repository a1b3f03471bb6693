"""Tests for the learned nearest-neighbour index, compared with brute-force search."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapledger.llm import neighbours
from tests.comparing import assert_same_rows, create_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, part string, score string"


def brute_force_knn(vectors, query_ids, k):
    ids = list(vectors)
    matrix = np.array(
        list(itertools.zip_longest(*vectors.values(), fillvalue=0)), float
    ).T
    results = []
    for query_id in query_ids:
        scores = (matrix * matrix[ids.index(query_id)]).sum(axis=1)
        ranked = sorted(
            (-score, n) for n, score in zip(ids, scores.tolist()) if n != query_id
        )
        results += [
            (query_id, rank, n, -score) for rank, (score, n) in enumerate(ranked[:k], 1)
        ]
    return results


def recall(actual, expected):
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


@pytest.fixture(scope="module")
def clustered(spark):
    """Return vectors in 16 clusters (a third duplicate one vector), queries and the index."""
    rng = np.random.default_rng(0)
    points = rng.normal(size=(16, 12))[np.arange(1500) % 16] + rng.normal(
        0, 0.1, (1500, 12)
    )
    points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(np.float32)
    points[1000:] = points[0]
    vectors = dict(enumerate(points.tolist()))
    df = create_df(spark, VECTORS_SCHEMA, list(vectors.items()))
    return (
        vectors,
        df.filter(F.col("vec_id") % 21 == 0),
        neighbours.build_index(df, 12, 900),
    )


def test_job_meets_recall_target_with_exact_scores(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = dict(collect_sorted_rows(df, "vec_id", "embedding"))
    expected = brute_force_knn(vectors, [n for n in vectors if n % 20 == 0], 20)

    actual = collect_sorted_rows(neighbours.embedding_neighbours(spark, data_dir))

    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.9
    for query_id, _, neighbour_id, score in actual:
        assert score == pytest.approx(
            np.dot(vectors[query_id], vectors[neighbour_id]), abs=1e-14
        )


def test_exhaustive_search_with_small_tiles_is_exact_and_breaks_ties_by_id(clustered):
    vectors, queries, index = clustered

    result = neighbours.search(index, queries, k=7, probes=12, tile_rows=60)

    assert sum(index.sizes) == len(vectors)
    assert_same_rows(
        collect_sorted_rows(result), brute_force_knn(vectors, range(0, 1500, 21), 7)
    )


def test_clustered_vectors_need_few_probes(clustered):
    vectors, queries, index = clustered

    probes = neighbours.probes_for_recall(index, queries, 10, 0.95)

    actual = collect_sorted_rows(neighbours.search(index, queries, 10, probes))
    assert probes <= 6
    assert recall(actual, brute_force_knn(vectors, range(0, 1500, 21), 10)) >= 0.95


def test_graph_partitions_are_balanced_and_preserve_clusters():
    graph = np.array(
        [[n // 25 * 25 + (n + step) % 25 for step in range(1, 9)] for n in range(100)]
    )

    partition_ids = neighbours.partition_graph(graph, 4, np.random.default_rng(0))

    assert np.bincount(partition_ids).tolist() == [25] * 4
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.9


@pytest.mark.parametrize(
    "usable", [{}, {0: [1.0]}, {0: [1, 2], 1: [3, -1], 2: [2], -20: [1, 2]}]
)
def test_ignores_invalid_vectors_and_duplicate_rows(spark, usable):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [
        *usable.items(),
        *usable.items(),
        *enumerate(invalid, 10),
        (None, [9.0, 9.0]),
    ]
    df = create_df(spark, VECTORS_SCHEMA, rows if usable else [])
    index = neighbours.build_index(df)

    result = neighbours.search(
        index, df, 20, neighbours.probes_for_recall(index, df, 20, 0.9)
    )

    assert_same_rows(collect_sorted_rows(result), brute_force_knn(usable, usable, 20))


def test_partition_count_scales_beyond_sample_and_reduces_scan_fraction(spark):
    scan_fractions = []
    for size, partitions in [(1_000, 8), (6_000, 60)]:
        rng = np.random.default_rng(size)
        centres = rng.normal(size=(8, 16))[np.arange(64) % 8] + rng.normal(
            0, 0.5, (64, 16)
        )
        points = centres[np.arange(size) % 64] + rng.normal(0, 0.05, (size, 16))
        points = (points / np.linalg.norm(points, axis=1, keepdims=True)).astype(
            np.float32
        )
        vectors = dict(enumerate(points.tolist()))
        df = create_df(spark, VECTORS_SCHEMA, list(vectors.items()))
        queries = df.filter(F.col("vec_id") % 37 == 0)

        index = neighbours.build_index(df, partitions, sample_rows=400, degree=20)
        probes = neighbours.probes_for_recall(index, queries, 10, 0.95)
        actual = collect_sorted_rows(neighbours.search(index, queries, 10, probes))

        assert (len(index.sizes), sum(index.sizes)) == (partitions, size)
        assert recall(actual, brute_force_knn(vectors, range(0, size, 37), 10)) >= 0.95
        routes = collect_sorted_rows(
            neighbours.route_queries(index, queries, probes), "routes.part"
        )
        scan_fractions.append(
            np.mean([sum(index.sizes[p] for p in parts) / size for (parts,) in routes])
        )
    assert np.count_nonzero(index.sizes) > 400 // 20 and len(index.levels) == 1
    assert scan_fractions[1] < scan_fractions[0] / 2


def test_three_level_index_is_exact_with_more_partitions_than_vectors(spark):
    vectors = dict(enumerate(np.random.default_rng(1).integers(1, 9, (9, 3)).tolist()))
    df = create_df(spark, VECTORS_SCHEMA, list(vectors.items()))

    index = neighbours.build_index(df, partitions=20, sample_rows=6, degree=2)
    result = neighbours.search(index, df, k=3, probes=20)

    assert (len(index.levels), len(index.sizes)) == (2, 20)
    assert_same_rows(collect_sorted_rows(result), brute_force_knn(vectors, vectors, 3))
