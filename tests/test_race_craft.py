"""Test pit strategies, battles, survival curves and pre-race standings on hand-computed cases."""

from __future__ import annotations

import datetime
import itertools
import random
from collections import Counter

import pytest

from lapledger import Settings
from lapledger.battles import CLOSE_BATTLES_SQL, close_battles
from lapledger.championship import standings_before_race
from lapledger.reliability import reliability_curves
from lapledger.strategy import (
    find_frequent_subsequences,
    pit_strategy_patterns,
    tyre_wear,
)
from tests.archives import laps, race
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
)


def test_pattern_support_matches_brute_force_subsequence_counts(spark):
    rng = random.Random(9)
    rows = [
        (n % 2, "".join(rng.choices("SSSMML🏁", k=rng.randint(0, 8))))
        for n in range(400)
    ]
    support_counts = Counter(
        (group, pattern)
        for group, text in rows
        for size in range(1, len(text) + 1)
        for pattern in set(map("".join, itertools.combinations(text, size)))
    )

    patterns_df = find_frequent_subsequences(
        create_df(spark, "g int, text string", rows), ["g"], "text", 5
    )

    expected = [
        (*key, n, rows.count(key), 200) for key, n in support_counts.items() if n >= 10
    ]
    assert_same_rows(collect_sorted_rows(patterns_df), expected)
    assert 10 in support_counts.values() and max(len(row[1]) for row in expected) >= 4


def test_pit_patterns_handle_stint_length_boundaries_and_allow_gaps(spark, archive_of):
    stops = {1: [10, 30, 30, 39], 2: [19, 20], 3: [20], 4: [5, 16]}
    rows = [
        {"driver_id": driver, "stop": stop, "lap": lap}
        for driver, pit_laps in stops.items()
        for stop, lap in enumerate(pit_laps, 1)
    ]
    settings = Settings(pattern_support_pct=50)

    patterns_df = pit_strategy_patterns(spark, archive_of(pit_stops=rows), settings)

    assert collect_sorted_rows(patterns_df) == [
        (2025, "L", 2, 1, 4, 50.0),
        (2025, "M", 3, 0, 4, 75.0),
        (2025, "MS", 2, 1, 4, 50.0),
        (2025, "S", 3, 0, 4, 75.0),
    ]


def test_separating_tyre_wear_from_fuel_effect_requires_pit_stop(spark, archive_of):
    def simulate_laps(base_ms, pit_lap, **overrides):
        tyre_ages = [lap - pit_lap if lap > pit_lap else lap for lap in range(1, 21)]
        times = [base_ms + 80 * age - 30 * lap for lap, age in enumerate(tyre_ages, 1)]
        times[4] += 20_000
        return laps([1] * 20, times, **overrides)

    archive_dir = archive_of(
        lap_times=[
            *simulate_laps(90_000, 8, driver_id=1),
            *simulate_laps(95_000, 12, driver_id=2),
            *simulate_laps(90_000, 99, driver_id=1, race_id=2),
            *simulate_laps(90_000, 99, driver_id=1, race_id=3),
        ],
        pit_stops=[
            {"driver_id": 1, "lap": 8},
            {"driver_id": 2, "lap": 12},
            {"driver_id": 9, "lap": 3, "race_id": 2},
        ],
    )

    assert collect_sorted_rows(tyre_wear(spark, archive_dir)) == [
        (1, 2025, 32, 2, pytest.approx(80), pytest.approx(-30)),
        (2, 2025, 18, 1, None, None),
    ]


def test_close_battles_classifies_all_four_outcomes(spark, archive_of):
    # The trailing driver's lap 4 time by race, after gaps of 1,000, 900 and 800 ms on laps 1-3.
    fourth_lap_times = {1: 89_000, 2: 95_000, 3: None, 4: 89_000}
    rows = []
    for race_id, fourth_lap_ms in fourth_lap_times.items():
        rows += laps([1] * 4, race_id=race_id, driver_id=1)
        rows += laps(
            [2] * 4,
            [91_000, 89_900, 89_900, fourth_lap_ms],
            race_id=race_id,
            driver_id=2,
        )
    archive_dir = archive_of(
        lap_times=2 * rows, pit_stops=[{"race_id": 4, "driver_id": 1, "lap": 4}]
    )

    assert collect_sorted_rows(close_battles(spark, archive_dir)) == [
        (race_id, 2, 1, 3, 1, 2025, 3, 800, outcome)
        for race_id, outcome in enumerate(["passed", "held", "ended", "pit"], 1)
    ]


def test_close_battles_matches_reference_sql_on_sample_data(cluster_like, sample_dir):
    assert_matches_sql(
        close_battles(cluster_like, sample_dir), CLOSE_BATTLES_SQL, sample_dir
    )


def test_reliability_curves_censor_finishers_at_last_lap(spark, archive_of):
    cars = {
        1: ("R", 0),
        2: ("1", 2),
        3: ("R", 3),
        4: ("2", 4),
        5: ("D", 1),
        6: (" 3", 1),
    }
    results = [{"driver_id": n, "position_text": text} for n, (text, _) in cars.items()]
    archive_dir = archive_of(
        results=[*results, {"race_id": 2, "position_text": "R"}],
        lap_times=[
            row
            for n, (_, lap_count) in cars.items()
            for row in laps([1] * lap_count, driver_id=n)
        ],
    )

    assert collect_sorted_rows(reliability_curves(spark, archive_dir)) == [
        (2020, 0, 4, 1, 0, 0.75),
        (2020, 2, 3, 0, 1, 0.75),
        (2020, 3, 2, 1, 0, 0.375),
        (2020, 4, 1, 0, 1, 0.375),
    ]


def test_postponed_race_uses_standings_from_later_round_of_same_championship(
    spark, archive_of
):
    race_days = {1: 1, 2: 20, 3: 10, 4: 10, 5: 15}
    races = [race(n, date=datetime.date(2025, 5, day)) for n, day in race_days.items()]
    results = [
        {"race_id": n, "driver_id": 7, "constructor_id": 1 + (n == 5)}
        for n in race_days
    ]
    standings_rows = [
        (1, 7, 2),
        (1, 7, None),
        (1, 9, 1),
        (1, 8, 1),
        (3, 7, 1),
        (4, 8, 3),
        (5, 7, 1),
    ]
    standings = [
        dict(zip(("race_id", "driver_id", "position"), row)) for row in standings_rows
    ]
    archive_dir = archive_of(races=races, results=results, driver_standings=standings)

    standings_df = standings_before_race(spark, archive_dir)

    assert collect_sorted_rows(
        standings_df, "race_id", "table_race_id", "position", "leader_id"
    ) == [
        (1, None, None, None),
        (2, 4, None, None),
        (3, 1, 2, 8),
        (4, 1, 2, 8),
        (5, None, None, None),
    ]
