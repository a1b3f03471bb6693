"""Test lap sequences, overtakes, pace and grand slams against hand-calculated results."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from lapledger import Settings, careers, pace, slams
from lapledger import laps as lap_jobs
from tests.archives import FOCUS_DRIVER_ID, laps, race
from tests.comparing import collect_sorted_rows
from tests.plans import count_shuffled_rows


def test_in_laps_and_out_laps_are_excluded(spark, archive_of):
    data_dir = archive_of(
        lap_times=laps([5, 3, 8, 9, 7, 8, 8]),
        pit_stops=[{"stop": 1, "lap": 3}, {"stop": 2, "lap": 3}],
    )

    deltas_df = lap_jobs.clean_lap_deltas(spark, data_dir)

    assert collect_sorted_rows(deltas_df, "lap", "delta") == [
        (2, 2),
        (5, 2),
        (6, -1),
        (7, 0),
    ]
    assert collect_sorted_rows(
        lap_jobs.places_moved(spark, data_dir), "gained", "lost"
    ) == [(4, 1)]


def test_out_lap_is_next_recorded_lap(spark, archive_of):
    positions = {1: 4, 2: 6, 5: 3, 6: 2}
    data_dir = archive_of(
        lap_times=[
            {"lap": lap, "position": position} for lap, position in positions.items()
        ],
        pit_stops=[{"lap": 2}],
    )

    assert collect_sorted_rows(
        lap_jobs.pit_lap_flags(spark, data_dir).filter(F.col("pit_out")), "lap"
    ) == [(5,)]
    assert collect_sorted_rows(
        lap_jobs.places_moved(spark, data_dir), "gained", "lost"
    ) == [(1, 0)]


def test_duplicate_lap_has_zero_position_delta(spark, archive_of):
    data_dir = archive_of(lap_times=laps([4], driver_id=1) + 2 * laps([5], driver_id=2))

    assert collect_sorted_rows(lap_jobs.places_moved(spark, data_dir)) == [
        (2025, 2, 0, 0, 1)
    ]


def test_heavily_duplicated_lap_counts_position_change_once(spark, archive_of):
    first, second = laps([5, 3])

    deltas_df = lap_jobs.clean_lap_deltas(
        spark, archive_of(lap_times=[first, *[second] * 60_000])
    )

    assert collect_sorted_rows(deltas_df.groupBy("delta").count()) == [
        (0, 59_999),
        (2, 1),
    ]


@pytest.mark.parametrize(
    "job", [lap_jobs.pit_lap_flags, lap_jobs.places_moved, lap_jobs.gain_breakdown]
)
def test_only_recent_laps_are_shuffled_and_only_once(
    spark, cluster_like, archive_of, job
):
    data_dir = archive_of(
        races=[race(1, 2014), race(2, 2015)],
        lap_times=laps([1] * 700, race_id=1) + laps([1] * 50, race_id=2),
        pit_stops=[{"race_id": 2, "lap": 9}],
    )

    assert [
        count for count in count_shuffled_rows(job(spark, data_dir)) if count > 2
    ] == [50]
    # If the races table is too large to broadcast, the join reuses the same shuffle.
    assert [
        count for count in count_shuffled_rows(job(cluster_like, data_dir)) if count > 2
    ] == [750]


def test_position_gain_is_split_into_start_track_and_pits(spark, archive_of):
    data_dir = archive_of(
        results=[{"grid": 9}, {"grid": 1}],
        lap_times=laps([6, 4, 10, 8, 7]),
        pit_stops=[{"lap": 3}],
    )

    assert collect_sorted_rows(lap_jobs.gain_breakdown(spark, data_dir)) == [
        (2025, FOCUS_DRIVER_ID, 3, 3, -4)
    ]


def test_lead_spell_ends_when_leader_changes(spark, archive_of):
    rows = laps([1, 1, 2, 1], driver_id=1) + 2 * laps([2, 2, 1, 2, 1], driver_id=2)

    assert collect_sorted_rows(
        lap_jobs.lead_spells(spark, archive_of(lap_times=rows))
    ) == [
        (1, 1, 2025, 1, 1, 2, 2, False),
        (1, 2, 2025, 2, 3, 3, 1, False),
        (1, 3, 2025, 1, 4, 4, 1, False),
        (1, 4, 2025, 2, 5, 5, 1, True),
    ]


def test_scoped_laps_pushes_down_filters_and_prunes_columns(spark, awkward_dir, capsys):
    lap_jobs.scoped_laps(spark, awkward_dir).explain("formatted")

    plan = capsys.readouterr().out
    assert "In(driver_id, [830,846,857])" in plan
    assert "EqualTo(year,2025)" in plan
    assert "time_text" not in plan


def make_season_laps(driver_id, starts, gained, lost):
    """Build lap rows with the given season totals, with all position changes in the first race."""
    first_race = laps([60, 60 - gained, 60 - gained + lost], driver_id=driver_id)
    other_races = (
        laps([9], race_id=n, driver_id=driver_id) for n in range(2, starts + 1)
    )
    return [*first_race, *itertools.chain(*other_races)]


def test_overtake_ranking_requires_min_starts_and_ranks_null_ratio_last(
    spark, archive_of
):
    rows = (
        make_season_laps(1, 9, 50, 1)
        + make_season_laps(2, 10, 5, 0)
        + make_season_laps(3, 10, 6, 3)
    )

    leaders_df = lap_jobs.overtakes_by_ratio(spark, archive_of(lap_times=rows))

    assert collect_sorted_rows(leaders_df, "place", "driver_id", "ratio") == [
        (1, 3, 2.0),
        (2, 2, None),
    ]


def test_focus_driver_outside_top_n_is_included_at_actual_rank(spark, archive_of):
    rival_laps = itertools.chain(
        *(make_season_laps(n, 10, 20, 1) for n in range(1, 12))
    )
    data_dir = archive_of(
        lap_times=[*rival_laps, *make_season_laps(FOCUS_DRIVER_ID, 10, 1, 1)]
    )

    leaders_df = lap_jobs.overtakes_by_volume(spark, data_dir)

    assert collect_sorted_rows(leaders_df, "place", "driver_id") == [
        *((n, n) for n in range(1, 11)),
        (12, FOCUS_DRIVER_ID),
    ]


def test_detects_overtakes_for_every_permutation_of_five_cars(spark, archive_of):
    orders = dict(enumerate(itertools.permutations(range(1, 6)), 1))
    data_dir = archive_of(
        races=[race(race_id, round=1) for race_id in orders],
        lap_times=[
            row
            for race_id, order in orders.items()
            for driver_id, position in enumerate(order, 1)
            for row in laps([driver_id, position], race_id=race_id, driver_id=driver_id)
        ],
    )

    passes_df = lap_jobs.on_track_passes(spark, data_dir)

    assert collect_sorted_rows(passes_df, "race_id", "driver_id", "passed_id") == [
        (race_id, driver_id, rival_id)
        for race_id, order in orders.items()
        for driver_id in range(1, 6)
        for rival_id in range(1, driver_id)
        if order[driver_id - 1] < order[rival_id - 1]
    ]


def test_stints_end_with_their_in_lap(spark, archive_of):
    data_dir = archive_of(
        lap_times=laps([1] * 8, [99, 81, 84, 95, 97, 80, None, 82]),
        pit_stops=[{"stop": 1, "lap": 4}, {"stop": 2, "lap": 4}, {"stop": 3, "lap": 7}],
    )

    stints_df = pace.stint_pace(spark, data_dir).drop("race_id", "driver_id")

    assert collect_sorted_rows(stints_df) == [
        (1, 1, 4, 4, 2, 81, 82.5),
        (2, 5, 7, 3, 1, 80, 80.0),
        (3, 8, 8, 1, 0, None, None),
    ]


def test_gap_to_leader_is_null_from_first_missing_lap_time(spark, archive_of):
    rows = laps([1] * 3, [10, None, 10], driver_id=1) + laps(
        [2] * 3, [12, 12, 12], driver_id=2
    )

    gaps_df = pace.gap_to_leader(spark, archive_of(lap_times=rows)).drop("race_id")

    assert collect_sorted_rows(gaps_df) == [
        (1, 1, 10, 0, None),
        (1, 2, None, None, None),
        (1, 3, None, None, None),
        (2, 1, 12, 2, 2),
        (2, 2, 24, 0, None),
        (2, 3, 36, 0, None),
    ]


def test_teammates_are_compared_on_shared_clean_laps(spark, archive_of):
    data_dir = archive_of(
        results=[
            {"driver_id": 1},
            {"driver_id": 2},
            {"driver_id": 3, "constructor_id": 2},
        ],
        lap_times=[
            *laps([1] * 7, [99, 80, 80, 95, 95, 80, 80], driver_id=1),
            *laps([2] * 7, [90, 83, 81, 80, 80, None, 78], driver_id=2),
            *laps([3] * 7, driver_id=3),
        ],
        pit_stops=[{"driver_id": 1, "lap": 4}],
    )

    assert collect_sorted_rows(pace.teammate_race_pace(spark, data_dir)) == [
        (2025, 1, 2, 1, 3, 2, -1.0),
        (2025, 2, 1, 1, 3, 1, 1.0),
    ]


def test_lap_is_neutralised_only_when_all_cars_are_slow(spark, archive_of):
    leader_times = [200, 100, 130, 130, 100, 120, 100, 121, 100, 100]
    rival_times = [200, 300, 140, 140, 100, 120, 300, 121, 100, 100]
    data_dir = archive_of(
        lap_times=laps([1] * 10, leader_times)
        + laps([2] * 10, rival_times, driver_id=1)
    )

    periods_df = pace.neutralised_periods(spark, data_dir)

    assert collect_sorted_rows(periods_df) == [
        (1, 1, 2025, 3, 4, 2),
        (1, 2, 2025, 8, 8, 1),
    ]


def test_pit_stops_are_deduplicated_and_compared_to_race_median(spark, archive_of):
    stops = [
        (1, 1, 9, 20),
        (1, 1, 9, 20),
        (1, 2, 9, 22),
        (2, 1, 7, 30),
        (2, 2, 8, None),
    ]
    data_dir = archive_of(
        results=[{"driver_id": 1}, {"driver_id": 2, "constructor_id": 2}],
        pit_stops=[
            dict(zip(["driver_id", "stop", "lap", "milliseconds"], row))
            for row in stops
        ],
    )

    assert collect_sorted_rows(pace.distinct_pit_laps(spark, data_dir)) == [
        (1, 1, 9),
        (1, 2, 7),
        (1, 2, 8),
    ]
    assert collect_sorted_rows(pace.pit_crew_pace(spark, data_dir)) == [
        (2025, 1, 2, 1, -1.0),
        (2025, 2, 1, 0, 8.0),
    ]


@pytest.mark.parametrize(
    ("rival_stops", "own_places", "own_times", "expected"),
    [
        ([4], [2, 2, 2, 2, 1], [80, 80, 100, 77, 78], [(4, 5, "passed")]),
        ([4], [2, 2, 2, 2, 2], [80, 80, 100, None, 78], [(4, None, "held")]),
        ([4], [2, 2, 2, 2], [80, 80, 100, 77], [(4, None, "unknown")]),
        ([1, 8], [2, 2, 2, 2, 1], [80] * 5, [(8, None, "unknown")]),
        ([9], [2, 2, 2, 2, 1], [80] * 5, []),
        ([3, 4], [2, 2, 2, 2, 1], [80] * 5, []),
        ([4], [3, 3, 3, 2, 1], [80] * 5, []),
    ],
)
def test_classifies_undercut_on_lap_three(
    spark, archive_of, rival_stops, own_places, own_times, expected
):
    rival_laps = laps([1, 1, 1, 1, 2], [80, 80, 80, 100, 80], driver_id=1)
    rival_stop_rows = [{"driver_id": 1, "stop": lap, "lap": lap} for lap in rival_stops]
    data_dir = archive_of(
        lap_times=rival_laps + laps(own_places, own_times),
        pit_stops=[{"lap": 3}, *rival_stop_rows],
    )

    assert (
        collect_sorted_rows(
            pace.pit_undercuts(spark, data_dir), "rival_lap", "gained_ms", "outcome"
        )
        == expected
    )


@pytest.fixture
def four_wins_from_pole(archive_of):
    """Build four wins from pole: all 19 laps led, all 20 led, one lap in P2, and no lap data."""
    wins = [{"race_id": n, "grid": 1, "position_text": "1"} for n in (1, 2, 3, 4)]
    return archive_of(
        results=[*wins, {"race_id": 5, "status_id": 404}],
        lap_times=[
            *laps([1] * 19, race_id=1),
            *laps([1] * 20, race_id=2),
            *laps([1] * 10 + [2] + [1] * 9, race_id=3),
        ],
    )


def test_slam_requires_at_least_twenty_laps_all_led(spark, four_wins_from_pole):
    assert collect_sorted_rows(
        slams.driver_slams(spark, four_wins_from_pole), "result_id"
    ) == [(2,)]
    assert collect_sorted_rows(
        slams.excluded_slams(spark, four_wins_from_pole), "result_id"
    ) == [(1,)]


def test_slam_min_laps_is_configurable(spark, four_wins_from_pole):
    summary_df = slams.slam_summary(
        spark, four_wins_from_pole, Settings(slam_min_laps=19)
    )

    assert collect_sorted_rows(summary_df) == [(19, 1982, 2, 1)]


def test_slam_leaders_count_results_but_profiles_count_entries(
    spark, four_wins_from_pole
):
    assert collect_sorted_rows(
        slams.slam_leaders(spark, four_wins_from_pole), "starts"
    ) == [(5,)]
    assert collect_sorted_rows(
        careers.driver_profiles(spark, four_wins_from_pole), "starts"
    ) == [(4,)]


@pytest.mark.parametrize("direction", [1, -1])
def test_fastest_lap_tie_goes_to_earlier_lap_even_for_extreme_times(
    spark, archive_of, direction
):
    rows = [
        *laps([1] * 3, [90, 80, 80], race_id=1, driver_id=2),
        *laps([2] * 3, [90, 90, 80], race_id=1, driver_id=1),
        *laps([1] * 3, [2**63 - 1, 2**62, 2**62], race_id=2),
        *laps([1] * 3, [5, -7, -7], race_id=3),
        *laps([1], [None], race_id=4),
        *laps([1] * 3, [2**31] * 3, race_id=5),
    ]
    data_dir = archive_of(lap_times=rows[::direction])

    assert collect_sorted_rows(
        slams.fastest_lap_holder(spark, data_dir).drop("year", "n_laps")
    ) == [
        (1, 2, 2, 80),
        (2, FOCUS_DRIVER_ID, 2, 2**62),
        (3, FOCUS_DRIVER_ID, 2, -7),
        (4, None, None, None),
        (5, FOCUS_DRIVER_ID, 1, 2**31),
    ]
