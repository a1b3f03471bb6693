"""Test bootstrap median intervals against the exact resampling distribution and check coverage."""

from __future__ import annotations

import itertools
import math
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapledger.intervals import (
    bootstrap_median_intervals,
    qualifying_gap_intervals,
    bootstrap_median_ranks,
)
from lapledger.qualifying import SAME_SESSION_GAP_SQL
from tests.comparing import create_df, collect_sorted_rows, query_duckdb


def median_ci_rank_bounds(n):
    """Return the allowed rank range, from either end, for a 95% median CI bound on `n` values."""
    median_rank, sqrt_n = (n + 1) / 2, math.sqrt(n)
    return max(math.floor(median_rank - 1.3 * sqrt_n), 1), max(
        math.ceil(median_rank - 0.7 * sqrt_n), 1
    )


def test_bootstrap_median_ranks_match_exhaustive_resampling(spark):
    sizes_df = create_df(spark, "n bigint", [(1,), (4,), (5,)])
    expected = Counter()
    for n in (1, 4, 5):
        for resample in map(sorted, itertools.product(range(1, n + 1), repeat=n)):
            expected[n, resample[(n - 1) // 2], resample[n // 2]] += n**-n

    actual = collect_sorted_rows(bootstrap_median_ranks(sizes_df, redraws=10_000))

    frequencies = {(n, *ranks): count / 10_000 for n, ranks, count in actual}
    assert frequencies == pytest.approx(dict(expected), abs=0.015)


def test_bounds_fall_within_expected_ranks_across_group_sizes(spark):
    sizes = [*range(1, 70), 127, 1_000, 10**6 + 1, 10**10]

    ranks_df = bootstrap_median_ranks(
        create_df(spark, "n bigint", [*zip(sizes)]), redraws=1_000
    )

    median_ranks = defaultdict(list)
    for n, ranks, count in ranks_df.collect():
        median_ranks[n] += [ranks] * count
    for n in sizes:
        min_rank, max_rank = median_ci_rank_bounds(n)
        lower, upper = np.sort(median_ranks[n], axis=0).T
        assert min_rank <= lower[24] and upper[25] <= max_rank
        assert min_rank <= n + 1 - upper[-25] and n + 1 - lower[-26] <= max_rank


def test_intervals_cover_true_median_and_ignore_row_order(spark, cluster_like):
    rng = np.random.default_rng(3)
    rows = [
        (g, x)
        for g in range(600)
        for x in rng.exponential(size=20 + g % 12).round(3).tolist()
    ]

    intervals, reordered_intervals = (
        collect_sorted_rows(
            bootstrap_median_intervals(df, ["g"], "x", level=0.95, redraws=1_000)
        )
        for df in (
            create_df(spark, "g int, x double", [*rows, (1, None), (600, None)]),
            create_df(cluster_like, "g int, x double", rows[::-1]).repartition(5),
        )
    )

    assert intervals == reordered_intervals
    assert (
        0.91
        <= np.mean([low <= math.log(2) <= high for *_, low, high in intervals])
        <= 0.98
    )


def test_large_group_of_tied_values_has_zero_width_interval(spark):
    df = spark.range(20_000).select(
        F.lit(1).alias("g"), (F.col("id") > 19_000).alias("x")
    )

    assert collect_sorted_rows(
        bootstrap_median_intervals(df, ["g"], "x", 0.95, 200)
    ) == [(1, 20_000, 0, 0, 0)]


def test_each_driver_season_has_exact_median_interval_and_verdict(spark, sample_dir):
    gaps_by_driver_season = defaultdict(list)
    sql = f"SELECT year, driver_id, gap FROM ({SAME_SESSION_GAP_SQL}) WHERE gap IS NOT NULL"
    for *key, gap in sorted(query_duckdb(sql, sample_dir)):
        gaps_by_driver_season[tuple(key)].append(gap)

    intervals = collect_sorted_rows(qualifying_gap_intervals(spark, sample_dir))

    assert [row[:2] for row in intervals] == list(gaps_by_driver_season)
    for (*_, n, median, low, high, verdict), gaps in zip(
        intervals, gaps_by_driver_season.values()
    ):
        min_rank, max_rank = median_ci_rank_bounds(n)
        assert (n, median) == (len(gaps), statistics.median(gaps))
        assert gaps[min_rank - 1] - 1e-9 <= low <= gaps[max_rank - 1] + 1e-9
        assert gaps[-max_rank] - 1e-9 <= high <= gaps[-min_rank] + 1e-9
        direction = "faster" if high < 0 else "slower" if low > 0 else "open"
        assert verdict == (direction if n >= 6 else "open")
    assert {row[-1] for row in intervals} == {"faster", "slower", "open"}


def test_empty_archive_has_no_intervals(spark, empty_dir):
    assert collect_sorted_rows(qualifying_gap_intervals(spark, empty_dir)) == []
