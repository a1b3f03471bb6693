"""Tests for rounding and the distributed algorithms, compared with sequential Python equivalents."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapledger import algorithms
from lapledger.algorithms import (
    as_of_join,
    connected_components,
    skew_safe_left_join,
    round_half_even,
    running_totals,
)
from tests.comparing import create_df, collect_sorted_rows
from tests.plans import max_partition_share, capture_materialised_dfs


def round_with_spark(spark, values, places):
    df = create_df(spark, "n int, x double", list(enumerate(values)))
    return [
        x
        for _, x in sorted(
            df.select("n", round_half_even(F.col("x"), places)).collect()
        )
    ]


@pytest.mark.parametrize("places", [0, 1, 2, 3])
def test_rounding_matches_python_at_and_near_ties(spark, places):
    ties = [(2 * n + 1) / (2 * 10**places) for n in range(-1500, 1500)]
    values = [
        math.nextafter(tie, target)
        for tie in ties
        for target in (-math.inf, tie, math.inf)
    ]

    assert round_with_spark(spark, values, places) == [
        round(value, places) for value in values
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(values=st.lists(st.floats(allow_nan=False), min_size=50, max_size=200))
def test_rounding_matches_python_on_arbitrary_doubles(spark, values):
    assert round_with_spark(spark, values, 2) == [round(x, 2) for x in values]


def test_rounding_preserves_null_and_avoids_negative_zero(spark):
    rounded_null, rounded_zero = round_with_spark(spark, [None, -0.01], 1)

    assert rounded_null is None
    assert math.copysign(1, rounded_zero) == 1


def test_running_totals_carry_across_blocks(cluster_like):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaab"), rng.randint(-3, 3), n, rng.randint(-5, 5))
        for n in range(200)
    ]
    expected = []
    counts = Counter()
    totals = Counter()
    for owner, level, n, amount in sorted(rows):
        counts[owner] += 1
        totals[owner] += amount
        expected.append((owner, level, n, amount, counts[owner], totals[owner]))

    df = create_df(cluster_like, "owner string, level int, n int, amount int", rows)
    result = running_totals(
        df, ["owner"], ["level", "n"], seq=F.lit(1), total=F.col("amount")
    )

    assert collect_sorted_rows(result, *df.columns, "seq", "total") == expected
    assert dict(collect_sorted_rows(result, "owner", "final_total")) == totals


def test_running_totals_split_skewed_group_across_partitions(cluster_like):
    df = cluster_like.range(8_000).withColumn("owner", F.least("id", F.lit(100)))

    with capture_materialised_dfs() as materialised_dfs:
        result = running_totals(df, ["owner"], ["id"], seq=F.lit(1))

    assert max_partition_share([*materialised_dfs, result], "owner") < 0.45


def test_long_chain_forms_one_connected_component(spark):
    num_edges = 50_000
    edges = spark.range(num_edges).select(
        F.xxhash64("id").alias("a"), F.xxhash64(F.col("id") + 1)
    )

    sizes = connected_components(edges.toDF("a", "b")).groupBy("root").count()

    assert collect_sorted_rows(sizes, "count") == [(num_edges + 1,)]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_skew_safe_join_spreads_hot_key_with_and_without_broadcast(
    cluster_like, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(algorithms, "BROADCAST_ROWS", broadcast_rows)
    skewed_df = cluster_like.range(0, 4_000, 1, 8).selectExpr(
        "id", "greatest(id - 3990, 0) AS key"
    )
    lookup_df = create_df(
        cluster_like, "key bigint, value int", [(0, 10), (1, 11), (99, 12)]
    )

    joined = skew_safe_left_join(skewed_df, lookup_df, ["key"], spread=F.col("id"))

    actual = collect_sorted_rows(joined.select("id", "value", F.spark_partition_id()))
    assert [value for _, value, _ in actual] == [10] * 3_991 + [11] + [None] * 8
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 2_000


def test_as_of_join_uses_latest_prior_update_and_breaks_ties_by_max_state(spark):
    rng = random.Random(2)
    rows = [(rng.randint(1, 4), rng.choice([None, *range(12)]), n) for n in range(200)]
    updates = [
        (rng.randint(1, 3), rng.choice([None, *range(2, 12)]), n) for n in range(30)
    ]

    def get_state_as_of(key, time):
        key_updates = [
            (ts, state)
            for k, ts, state in updates
            if k == key and None not in (time, ts)
        ]
        prior_updates = [update for update in key_updates if update[0] < time]
        return max(prior_updates, default=(None, None))[1]

    joined = as_of_join(
        create_df(spark, "key int, time int, n int", rows),
        create_df(spark, "key int, time int, state int", updates),
        ["key"],
        "time",
        "state",
    )

    assert collect_sorted_rows(joined, "n", "state") == [
        (n, get_state_as_of(key, time)) for key, time, n in rows
    ]
