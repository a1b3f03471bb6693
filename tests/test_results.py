"""Tests for results, seasons, careers, championships and audits using hand-calculated values."""

from __future__ import annotations

import pytest

from lapledger import Settings, audits, careers, championship, results, seasons
from lapledger.storage import get_current_build_path
from tests.archives import FOCUS_DRIVER_ID, laps, race
from tests.comparing import assert_matches_sql, collect_sorted_rows


@pytest.fixture
def five_races(archive_of):
    """Create a pole win, a P10-to-P3 finish, a DNF with a position, a pit-lane win and a DSQ."""
    rows = [(1, 1, "1"), (10, 3, "3"), (2, 22, "R"), (0, 1, "1"), (5, None, "D")]
    return archive_of(
        results=[
            {"race_id": n, "grid": grid, "position": position, "position_text": text}
            for n, (grid, position, text) in enumerate(rows, 1)
        ]
    )


def test_finish_requires_numeric_position_text(spark, five_races):
    entries_df = results.result_entries(spark, five_races)

    assert collect_sorted_rows(entries_df, "race_id", "finish", "gain") == [
        (1, 1, 0),
        (2, 3, 7),
        (3, None, None),
        (4, 1, None),
        (5, None, None),
    ]


def test_season_results(spark, five_races):
    (season,) = seasons.season_results(spark, five_races).collect()

    assert (season.races, season.wins, season.podiums, season.dnf) == (5, 2, 3, 2)
    assert (season.finish_rate, season.avg_grid, season.avg_finish) == (60.0, 4.5, 1.67)
    assert season.net_gain == 7


def test_classification_audit_reports_conflicts_and_naive_net_gain(spark, five_races):
    audit_df = audits.classification_audit(spark, five_races)

    assert collect_sorted_rows(audit_df, "conflicts", "net_gain", "naive_net_gain") == [
        (1, 7, -13)
    ]


def test_pit_lane_win_counts_as_off_pole_but_is_excluded_from_wins_by_grid(
    spark, five_races
):
    totals_df = careers.career_totals(spark, five_races)

    assert collect_sorted_rows(totals_df, "wins_from_pole", "wins_off_pole") == [(1, 1)]
    assert collect_sorted_rows(careers.wins_by_grid(spark, five_races)) == [
        (FOCUS_DRIVER_ID, 1, 1)
    ]


def test_career_rates_include_retirements_in_denominator(spark, five_races):
    profiles_df = careers.driver_profiles(spark, five_races)

    assert collect_sorted_rows(profiles_df, "win", "pole", "podium", "span") == [
        (40.0, 20.0, 60.0, "2025–2025")
    ]


def test_season_split_includes_segments_without_entries(spark, five_races):
    halves_df = seasons.season_split(spark, five_races)

    assert collect_sorted_rows(halves_df, "half", "races", "points", "avg_grid") == [
        (1, 5, 0.0, 4.5),
        (2, 0, 0.0, None),
    ]


def test_season_split_supports_overlapping_segments(spark, five_races):
    segments_df = seasons.season_split(
        spark, five_races, Settings(segments=((1, 2), (2, 4), (5, 9)))
    )

    assert collect_sorted_rows(segments_df, "half", "races", "wins") == [
        (1, 2, 1),
        (2, 3, 1),
        (3, 1, 0),
    ]


def test_driver_streaks_returns_earliest_streak_on_tie(spark, five_races):
    streaks_df = results.driver_streaks(spark, five_races)

    assert collect_sorted_rows(
        streaks_df, "kind", "length", "first_result_id", "last_result_id"
    ) == [
        ("finish", 2, 1, 2),
        ("podium", 2, 1, 2),
        ("win", 1, 1, 1),
    ]


def test_season_table_rerun_replaces_published_build(spark, archive_of, tmp_path):
    output = str(tmp_path)
    initial_dir = archive_of(
        results=[{"driver_id": 1}], lap_times=laps([1, 1], driver_id=2)
    )
    season_df = seasons.season_table(spark, initial_dir, output=output)
    # The season total is populated even for a driver who led no laps.
    assert collect_sorted_rows(season_df, "laps_led", "season_lead_laps") == [(0, 2)]
    assert collect_sorted_rows(season_df, "h2h_pct", "teammates") == [(None, [])]

    seasons.season_table(spark, archive_of(results=[{"driver_id": 3}]), output=output)

    assert collect_sorted_rows(
        spark.read.parquet(get_current_build_path(spark, output)), "driver_id"
    ) == [(3,)]


def test_cumulative_points_are_forward_filled_across_missed_rounds(spark, archive_of):
    data_dir = archive_of(
        races=[race(n) for n in (1, 2, 3, 4)],
        results=[{"race_id": 2, "points": 8.0}, {"race_id": 4, "points": 25.0}],
        sprint_results=[{"race_id": 2, "points": 8.0}],
    )

    running_points_df = championship.dense_running_points(spark, data_dir)
    title_fight_df = championship.title_fight(
        spark, data_dir, Settings(contenders=(999, FOCUS_DRIVER_ID))
    )

    assert collect_sorted_rows(running_points_df, "round", "cum") == [
        (1, 0),
        (2, 16),
        (3, 16),
        (4, 41),
    ]
    assert collect_sorted_rows(title_fight_df, "slot", "driver", "cum") == [
        (1, None, [0, 0, 0, 0]),
        (2, "No830", [0, 16, 16, 41]),
    ]


def test_leader_of_incomplete_season_counts_as_champion(spark, archive_of):
    data_dir = archive_of(
        races=[race(n) for n in (1, 2, 3)],
        driver_standings=[
            {"race_id": 1, "driver_id": 1, "position": 1},
            {"race_id": 2, "driver_id": 1, "position": 2},
            {"race_id": 2, "driver_id": 2, "position": 1},
        ],
    )

    assert collect_sorted_rows(championship.champion_years(spark, data_dir)) == [
        (2, 1, [2025])
    ]


def test_position_overflowing_int_is_classified_with_null_finish(spark, archive_of):
    data_dir = archive_of(results=[{"grid": 3, "position_text": "9" * 12}])

    assert collect_sorted_rows(
        results.result_entries(spark, data_dir), "classified", "finish"
    ) == [(True, None)]
    assert collect_sorted_rows(
        seasons.season_results(spark, data_dir), "dnf", "avg_finish"
    ) == [(0, None)]


def test_rolling_form_window_spans_block_boundaries(cluster_like, awkward_dir):
    form_df = results.rolling_form(cluster_like, awkward_dir, block_rows=6)

    assert_matches_sql(form_df, results.ROLLING_FORM_SQL, awkward_dir)


def test_retirement_cause_percentages_are_computed_per_decade(spark, archive_of):
    rows = [
        (1, 1, "1"),
        (1, 2, "R"),
        (2, 2, "R"),
        (2, 3, "D"),
        (2, 3, "R"),
        (3, 2, "R"),
    ]
    data_dir = archive_of(
        races=[race(1, 2010), race(2, 2019), race(3, 2020)],
        status_codes=[{"status_id": n, "status": f"cause {n}"} for n in (1, 2, 3)],
        results=[
            {"race_id": r, "status_id": s, "position_text": text} for r, s, text in rows
        ],
    )

    assert collect_sorted_rows(results.retirement_causes(spark, data_dir)) == [
        (2010, 2, "cause 2", 2, 50.0, 40.0),
        (2010, 3, "cause 3", 2, 50.0, 40.0),
        (2020, 2, "cause 2", 1, 100.0, 100.0),
    ]


def test_season_trends_compare_only_consecutive_years(spark, archive_of):
    positions_by_race = {1: (1, 2), 2: (2, 1), 3: (1, 2)}
    data_dir = archive_of(
        races=[race(1, 2020), race(2, 2021), race(3, 2021), race(4, 2023)],
        results=[
            {"race_id": n, "position_text": text} for n, text in enumerate("1R21", 1)
        ],
        qualifying=[
            {"race_id": race_id, "driver_id": driver_id, "position": position}
            for race_id, positions in positions_by_race.items()
            for driver_id, position in zip((FOCUS_DRIVER_ID, 1), positions)
        ],
    )

    assert collect_sorted_rows(seasons.season_trends(spark, data_dir)) == [
        (2020, FOCUS_DRIVER_ID, 100.0, 100.0, None, None),
        (2021, FOCUS_DRIVER_ID, 0.0, 50.0, -100.0, -50.0),
        (2023, FOCUS_DRIVER_ID, 100.0, None, None, None),
    ]


@pytest.fixture
def shared_drive(archive_of):
    """Create one race in which the focus driver retires for team 1 and then wins for team 2."""
    return archive_of(
        results=[
            {"grid": 1, "position_text": "R"},
            {"constructor_id": 2, "grid": 0, "position_text": "1", "points": 25.0},
            {"driver_id": 1, "grid": 4, "position_text": "3", "points": 15.0},
        ],
        qualifying=[{"position": 3}, {"position": 2}, {"position": None}],
        sprint_results=[
            {"points": 8.0},
            {"points": 8.0},
            {"driver_id": 404, "points": 7.0},
        ],
        lap_times=[*laps([1, 4, 2, 9, 1], [90, 85, 88, 99, None]), *laps([1], [90])],
        pit_stops=[{"lap": 4}, {"lap": 4}, {"lap": 4, "stop": 2}],
    )


def test_sprints_and_laps_are_attributed_to_team_of_first_entry(spark, shared_drive):
    assert collect_sorted_rows(seasons.team_season_table(spark, shared_drive)) == [
        (2025, 1, "Team 1", 2, 2, 0, 1, 1, 1, 15.0, 16.0, 3),
        (2025, 2, "Team 2", 1, 1, 1, 1, 0, 0, 25.0, 0.0, 0),
    ]


def test_race_weekend_facts_combine_all_source_tables(spark, shared_drive):
    assert collect_sorted_rows(seasons.race_weekend_facts(spark, shared_drive)) == [
        (1, 1, 2025, 1, 1, None, 4, 3, 15.0, 0.0, 0, 0, None, 0, 0, 0),
        (1, 404, 2025, 1, None, None, None, None, 0.0, 7.0, 0, 0, None, 0, 0, 0),
        (1, FOCUS_DRIVER_ID, 2025, 1, 1, 2, 1, None, 25.0, 16.0, 5, 3, 85, 2, 2, 3),
    ]


def test_points_ledger_preserves_duplicate_rows(spark, shared_drive):
    assert collect_sorted_rows(
        championship.points_ledger(spark, shared_drive).drop("year", "round")
    ) == [
        (1, 1, 15.0, False),
        (1, 404, 7.0, True),
        (1, FOCUS_DRIVER_ID, 0.0, False),
        (1, FOCUS_DRIVER_ID, 8.0, True),
        (1, FOCUS_DRIVER_ID, 8.0, True),
        (1, FOCUS_DRIVER_ID, 25.0, False),
    ]


def test_era_neutral_points_are_computed_from_finish_position(spark, five_races):
    rescored_df = careers.era_neutral_points(
        spark, five_races, Settings(points_table=(9, 6))
    )

    assert collect_sorted_rows(rescored_df) == [(FOCUS_DRIVER_ID, 5, 0.0, 18, 3.6)]


def test_winner_pool_breaks_ties_by_driver_id(spark, archive_of):
    winners = [{"driver_id": n, "position_text": "1"} for n in (9, 9, 5, 4)]
    data_dir = archive_of(results=[*winners, {"driver_id": 1, "position_text": "2"}])

    assert collect_sorted_rows(
        careers.winner_pool(spark, data_dir, Settings(top_winners=2))
    ) == [(4, 1), (9, 2)]


def test_standings_progress_spans_first_to_last_non_null_position(spark, archive_of):
    positions = [None, 4, 1, 6, 1, 2]
    data_dir = archive_of(
        driver_standings=[
            {"race_id": n, "position": position}
            for n, position in enumerate(positions, 1)
        ]
    )

    progress_df = championship.standings_progress(spark, data_dir)

    assert collect_sorted_rows(progress_df) == [
        (2025, FOCUS_DRIVER_ID, 5, 2, 3, 5, 4, 1, 6, 2)
    ]


def test_standings_rebuild_groups_races_into_championships_by_known_teams(
    spark, archive_of
):
    # Team 9 is missing from the constructors table.
    result_rows = [
        (1, 1, 1, 10),
        (1, 2, 9, 4),
        (2, 2, 1, 6),
        (2, 3, 2, 1),
        (3, 3, 2, 0),
        (4, 1, 9, 5),
    ]
    standings_rows = [(2, 1, 2), (2, 2, 1), (2, 3, 1), (2, 9, 4)]
    data_dir = archive_of(
        results=[
            dict(zip(["race_id", "driver_id", "constructor_id", "points"], r))
            for r in result_rows
        ],
        driver_standings=[
            dict(zip(["race_id", "driver_id", "position"], r)) for r in standings_rows
        ],
    )

    assert collect_sorted_rows(
        championship.standings_rebuild(spark, data_dir).drop("year", "round")
    ) == [
        (1, 1, 1, 10.0, 1, 1, None, "unpublished"),
        (1, 2, 1, 4.0, 2, 2, None, "unpublished"),
        (2, 1, 1, 10.0, 1, 2, 2, "agree"),
        (2, 2, 1, 10.0, 1, 2, 1, "agree"),
        (2, 3, 1, 1.0, 3, 3, 1, "differ"),
        (2, 9, 1, None, None, None, 4, "unsupported"),
        (3, 1, 1, 10.0, 1, 2, None, "unpublished"),
        (3, 2, 1, 10.0, 1, 2, None, "unpublished"),
        (3, 3, 1, 1.0, 3, 3, None, "unpublished"),
        (4, 1, 4, 5.0, 1, 1, None, "unpublished"),
    ]


def test_pole_audit_counts_kept_forfeited_inherited_and_unrecorded_poles(
    spark, archive_of
):
    grid_rows = [(1, 1), (1, 1), (2, 5), (3, 1), (4, 1)]
    data_dir = archive_of(
        results=[{"race_id": n, "grid": grid} for n, grid in grid_rows],
        qualifying=[
            {"race_id": n, "position": position}
            for n, position in [(1, 1), (2, 1), (3, None)]
        ],
    )

    assert collect_sorted_rows(audits.pole_definition_audit(spark, data_dir)) == [
        (2025, FOCUS_DRIVER_ID, 3, 2, 1, 1, 1, 1)
    ]


def test_fastest_lap_sources_are_reconciled_per_race(spark, archive_of):
    rank_one_entries = [(1, FOCUS_DRIVER_ID), (1, 1), (2, 1), (4, 1)]
    data_dir = archive_of(
        results=[
            {"race_id": n, "driver_id": driver_id, "rank": 1}
            for n, driver_id in rank_one_entries
        ],
        lap_times=[row for n in (1, 2, 3) for row in laps([1], race_id=n)],
    )

    assert collect_sorted_rows(
        audits.fastest_lap_reconciliation(spark, data_dir).drop("year")
    ) == [
        (1, FOCUS_DRIVER_ID, [1, FOCUS_DRIVER_ID], "agree"),
        (2, FOCUS_DRIVER_ID, [1], "differ"),
        (3, FOCUS_DRIVER_ID, [], "laps_only"),
        (4, None, [1], "rank_only"),
    ]


def test_finish_order_audit_reports_mismatches_with_last_lap_position(
    spark, archive_of
):
    positions_by_driver = {1: [1, 1], 2: [2, 2], 3: [4], 4: [3, 3], 5: [5]}
    data_dir = archive_of(
        results=[
            {"driver_id": n, "position_text": text} for n, text in enumerate("213D5", 1)
        ],
        lap_times=[
            row
            for n, positions in positions_by_driver.items()
            for row in laps(positions, driver_id=n)
        ],
    )

    audit_df = audits.finish_order_audit(spark, data_dir)

    assert collect_sorted_rows(audit_df, "driver_id", "moved", "full_distance") == [
        (1, -1, True),
        (2, 1, True),
        (3, 1, False),
    ]


def test_era_coverage_counts_distinct_races(spark, archive_of):
    data_dir = archive_of(
        races=[race(1, 1950), race(2, 1950), race(3, 2027)],
        results=[{"rank": 1}, {"rank": 1}, {"race_id": 2, "rank": 2}, {"race_id": 404}],
        lap_times=laps([1, 1]),
    )

    assert collect_sorted_rows(audits.era_coverage(spark, data_dir)) == [
        (1950, 2, 2, 0, 1, 0, 0, 0, 1),
        (2027, 1, 0, 0, 0, 0, 0, 0, 0),
    ]
