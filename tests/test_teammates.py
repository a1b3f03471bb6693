"""Tests for teammate qualifying comparisons using hand-calculated values."""

from __future__ import annotations

from pyspark.sql import functions as F

from lapledger import qualifying
from lapledger.results import driver_names
from tests.archives import FOCUS_DRIVER_ID
from tests.comparing import collect_sorted_rows


def filter_focus_driver(df):
    return df.filter(F.col("driver_id") == FOCUS_DRIVER_ID)


def make_qualifying_row(driver_id, *seconds):
    times = {f"q{n}": value and f"{value:.3f}" for n, value in enumerate(seconds, 1)}
    return {"driver_id": driver_id, **times}


def test_gap_uses_latest_shared_session(spark, archive_of):
    data_dir = archive_of(
        qualifying=[
            make_qualifying_row(FOCUS_DRIVER_ID, 80, 79, 78),
            make_qualifying_row(1, 80.5),
        ]
    )

    gaps_df = filter_focus_driver(qualifying.same_session_gap(spark, data_dir))
    deeper_rate_df = qualifying.deeper_session_rate(spark, data_dir)

    assert collect_sorted_rows(gaps_df, "session", "gap", "gap_best_of_weekend") == [
        ("q1", -0.5, -2.5)
    ]
    assert collect_sorted_rows(deeper_rate_df, "driver_id", "pct") == [
        (1, 0),
        (FOCUS_DRIVER_ID, 100),
    ]


def test_weekend_without_shared_session_is_excluded_from_both_medians(
    spark, archive_of
):
    data_dir = archive_of(
        qualifying=[
            make_qualifying_row(FOCUS_DRIVER_ID, 80),
            make_qualifying_row(1, None, 79),
        ]
    )

    assert qualifying.qualifying_gap(spark, data_dir).isEmpty()


def test_missing_session_time_falls_back_to_slower_teammate(spark, archive_of):
    data_dir = archive_of(
        qualifying=[
            make_qualifying_row(FOCUS_DRIVER_ID, 80, 79, 78),
            make_qualifying_row(1, 79.5, 78.5),
            make_qualifying_row(2, 81, 80, 79),
        ]
    )

    teammate_df = filter_focus_driver(qualifying.fastest_teammate(spark, data_dir))
    gaps_df = filter_focus_driver(qualifying.same_session_gap(spark, data_dir))

    assert collect_sorted_rows(
        teammate_df, "mate_id", "mate_q1", "mate_q2", "mate_q3"
    ) == [(1, 79.5, 78.5, 79)]
    assert collect_sorted_rows(gaps_df, "gap", "gap_best_of_weekend") == [(-1.0, -0.5)]


def test_null_position_counts_as_h2h_pair_without_winner(spark, archive_of):
    position_by_driver = {FOCUS_DRIVER_ID: 3, 1: 5, 2: 2, 404: None}
    data_dir = archive_of(
        qualifying=[
            {"driver_id": n, "position": p} for n, p in position_by_driver.items()
        ]
    )

    h2h_df = filter_focus_driver(qualifying.teammate_h2h(spark, data_dir))

    assert collect_sorted_rows(h2h_df) == [
        (2025, FOCUS_DRIVER_ID, 3, 1, 33, ["Driver No1", "Driver No2"])
    ]


def test_duplicate_rows_are_counted_without_join_explosion(spark, archive_of):
    num_copies = 100_000
    data_dir = archive_of(
        qualifying=[
            {**make_qualifying_row(FOCUS_DRIVER_ID, 80), "position": 1},
            {**make_qualifying_row(1, 81), "position": 2},
        ]
    )
    new_ids = F.explode(F.sequence("qualify_id", F.lit(2 * num_copies), F.lit(2)))
    duplicated_df = qualifying.read_qualifying_rows(spark, data_dir).withColumn(
        "qualify_id", new_ids
    )

    h2h_df = filter_focus_driver(
        qualifying.summarise_teammate_records(
            duplicated_df, driver_names(spark, data_dir)
        )
    )

    assert collect_sorted_rows(h2h_df, "h2h_n", "h2h_won") == [
        (num_copies**2, num_copies**2)
    ]
    assert collect_sorted_rows(
        filter_focus_driver(qualifying.join_fastest_teammate(duplicated_df)),
        "mate_best",
    ) == [(81,)]
