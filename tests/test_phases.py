"""Test season change-point detection against an exhaustive search over all segmentations."""

from __future__ import annotations

import math
import random
import statistics
from functools import cache
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from lapledger.phases import season_turning_points, with_phase_starts
from tests.archives import FOCUS_DRIVER_ID
from tests.comparing import create_df, collect_sorted_rows


def enumerate_segmentations(start, n, min_length):
    yield [start]
    for change_point in range(start + min_length, n - min_length + 1):
        yield from (
            [start, *rest]
            for rest in enumerate_segmentations(change_point, n, min_length)
        )


def find_best_segmentation(values, min_length):
    n = len(values)
    segment_sse = cache(
        lambda start, stop: statistics.pvariance(values[start:stop]) * (stop - start)
    )
    penalty = segment_sse(0, n) / n * math.log(n)
    costs = [
        (
            sum(segment_sse(*segment) + penalty for segment in pairwise([*starts, n]))
            - penalty,
            starts,
        )
        for starts in enumerate_segmentations(0, n, min_length)
    ]
    min_cost = min(costs)[0]
    tied = [
        starts for cost, starts in costs if cost - min_cost <= 1e-9 * (1 + min_cost)
    ]
    return min(tied, key=lambda starts: (len(starts), starts)), len(tied)


@pytest.mark.parametrize(("min_length", "longest"), [(1, 9), (3, 24)])
def test_change_points_match_exhaustive_search(spark, min_length, longest):
    rng = random.Random(6)
    seasons = [[0.1] * longest, [7.0]]
    for _ in range(300):
        levels = rng.choice(
            [[0.0, 1.0], [0.0, 0.5, 8.0, 25.0], [1e9, 1e9 + 1, 1e9 + 2]]
        )
        runs = [[rng.choice(levels)] * rng.randint(1, 5) for _ in range(longest)]
        seasons.append(sum(runs, [])[: rng.randint(1, longest)])
    expected = [find_best_segmentation(values, min_length) for values in seasons]

    seasons_df = create_df(
        spark, "n int, points array<double>", list(enumerate(seasons))
    )
    actual = collect_sorted_rows(
        with_phase_starts(seasons_df, F.col("points"), min_length), "n", "starts"
    )

    assert [starts for _, starts in actual] == [starts for starts, _ in expected]
    assert any(len(starts) > 1 and tie_count > 1 for starts, tie_count in expected)
    assert max(len(starts) for starts, _ in expected) >= 4


def test_detects_slump_with_missed_rounds_and_sprint_points(spark, archive_of):
    points = {1: 25, 2: 17, 3: 25, 5: 0, 6: 1, 7: 2, 9: 18, 10: 18, 11: 18, 12: 18}
    archive_dir = archive_of(
        results=[{"race_id": n, "points": float(p)} for n, p in points.items()],
        sprint_results=[{"race_id": 2, "points": 8.0}],
    )

    assert collect_sorted_rows(season_turning_points(spark, archive_dir)) == [
        (2025, FOCUS_DRIVER_ID, 1, 1, 3, 3, 25.0),
        (2025, FOCUS_DRIVER_ID, 2, 5, 7, 3, 1.0),
        (2025, FOCUS_DRIVER_ID, 3, 9, 12, 4, 18.0),
    ]
