"""Test that streaming results match batch results regardless of order, batching or restarts."""

from __future__ import annotations

import itertools
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lapledger import Settings, live
from lapledger.laps import LAPS_LED_SHARE_SQL
from lapledger.storage import BatchTable
from tests.archives import generate_edge_case_tables, laps, race, write_table
from tests.comparing import assert_matches_sql, create_df, collect_sorted_rows
from tests.plans import count_rows_read, count_shuffled_rows

PLAIN_SQL = {
    live.ingest_laps: live.INGESTED_LAPS_SQL,
    live.follow_laps_led: LAPS_LED_SHARE_SQL,
    live.follow_places_moved: live.CAR_PLACES_MOVED_SQL,
    live.follow_points_table: live.POINTS_TABLE_SQL,
    live.watch_for_slams: live.SLAM_WATCH_SQL,
    live.follow_head_to_head: live.HEAD_TO_HEAD_TOTALS_SQL,
}
FEEDS = ("lap_times", "qualifying", "results", "sprint_results")

ORIGINAL_COMMIT = BatchTable.commit


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that writes input files, runs a streaming job and returns its output."""
    file_ids = itertools.count()

    def write_and_run(job, data_dir, tables, **options):
        for table in FEEDS:
            (input_dir := tmp_path / "inbox" / table).mkdir(parents=True, exist_ok=True)
            if table in tables:
                write_table(
                    input_dir / f"{next(file_ids)}.parquet", table, tables[table]
                )
        return job(
            spark,
            str(tmp_path / "inbox"),
            data_dir,
            str(tmp_path / "output"),
            **options,
        )

    return write_and_run


def crash_after_commit(table_dir):
    def commit(table, df, batch_id):
        result = ORIGINAL_COMMIT(table, df, batch_id)
        if table.folder == str(table_dir):
            raise RuntimeError("made-up crash")
        return result

    return patch.object(BatchTable, "commit", commit)


def track_shuffled_rows(counts):
    def commit(table, df, batch_id):
        counts.extend(count_shuffled_rows(df))
        return ORIGINAL_COMMIT(table, df, batch_id)

    return patch.object(BatchTable, "commit", commit)


def track_rows_read(folder, counts):
    def commit(table, df, batch_id):
        counts.append(count_rows_read(df, folder))
        return ORIGINAL_COMMIT(table, df, batch_id)

    return patch.object(BatchTable, "commit", commit)


@pytest.mark.parametrize("job", PLAIN_SQL)
def test_job_recovers_from_crash_between_commit_and_checkpoint(
    feed, awkward_dir, tmp_path, job
):
    tables = generate_edge_case_tables()
    first, second, third = (
        {name: rows[n::3] for name, rows in tables.items()} for n in range(3)
    )
    feed(job, awkward_dir, first)

    with crash_after_commit(tmp_path / "output"):
        with pytest.raises(StreamingQueryException, match="made-up"):
            feed(job, awkward_dir, second)

    assert_matches_sql(feed(job, awkward_dir, third), PLAIN_SQL[job], awkward_dir)


@pytest.mark.parametrize("job", PLAIN_SQL)
def test_job_without_input_returns_empty_table(feed, empty_dir, job):
    assert_matches_sql(feed(job, empty_dir, {}), PLAIN_SQL[job], empty_dir)


@pytest.mark.parametrize(
    "job",
    [
        live.ingest_laps,
        live.follow_places_moved,
        live.watch_for_slams,
        live.follow_head_to_head,
    ],
)
def test_batch_shuffles_only_affected_races(feed, archive_of, job):
    # The two races of each round have ids far apart, with nearly all other races between them.
    calendar = itertools.product((0, 1_000), range(2015, 2025), range(1, 13))
    races = [
        race(base + year % 100 * 12 + n, year, round=n) for base, year, n in calendar
    ]
    affected_race_ids = [
        row["race_id"] for row in races if (row["year"], row["round"]) == (2020, 5)
    ]

    def make_batch(race_ids, driver_id):
        rows = [
            {"race_id": n, "driver_id": driver_id, "lap": 1, "position": 1}
            for n in race_ids
        ]
        return {"lap_times": rows, "qualifying": rows}

    history = make_batch([row["race_id"] for row in races], driver_id=1)
    data_dir = archive_of(races=races, pit_stops=history["lap_times"])
    feed(job, data_dir, history)

    with track_shuffled_rows(shuffled_counts := []):
        feed(job, data_dir, make_batch(affected_race_ids, driver_id=2))

    assert 0 < max(shuffled_counts) <= 2 * len(affected_race_ids)


def test_batch_reads_current_pit_stops_for_affected_rounds_only(feed, archive_of):
    calendar = itertools.product(range(2015, 2025), (1, 2, 3))
    races = [race(n * 100 + year % 100, year, round=n) for year, n in calendar]
    stops = [{"race_id": row["race_id"], "lap": 2} for row in races]
    data_dir = archive_of(races=races, pit_stops=stops)

    def run_batch(*race_ids):
        rows = [row for n in race_ids for row in laps([5, 4], race_id=n)]
        result_df = feed(live.follow_places_moved, data_dir, {"lap_times": rows})
        return collect_sorted_rows(result_df, "race_id", "gained")

    with track_rows_read("stops", read_counts := []):
        assert run_batch(120, 320) == [(120, 0), (320, 0)]
    write_table(f"{data_dir}/pit_stops.parquet", "pit_stops", stops[:1])

    assert read_counts == [2]
    assert (221, 1) in run_batch(221)


def test_ingest_partitions_laps_by_outcome_and_year(feed, archive_of):
    data_dir = archive_of()
    rows = laps([1, 1]) + laps([1], race_id=404)

    feed(live.ingest_laps, data_dir, {"lap_times": 2 * rows})
    feed(live.ingest_laps, data_dir, {"lap_times": []})
    result_df = feed(live.ingest_laps, data_dir, {"lap_times": rows})

    assert collect_sorted_rows(result_df, "outcome", "laps") == [
        ("quarantined", 1),
        ("stored", 2),
    ]
    quarantined_path, stored_path = sorted(result_df.inputFiles())
    assert "/outcome=quarantined/" in quarantined_path
    assert "/outcome=stored/year=2025/" in stored_path


def test_late_arriving_lap_updates_position_changes(feed, archive_of):
    data_dir, (first, late, last) = archive_of(), laps([5, 9, 4])

    def run_batch(*rows):
        result_df = feed(live.follow_places_moved, data_dir, {"lap_times": rows})
        return collect_sorted_rows(result_df, "laps", "gained", "lost", "last_position")

    assert run_batch(first, last) == [(2, 1, 0, 4)]
    assert run_batch(late, first) == [(3, 5, 4, 4)]


def test_faster_rival_lap_clears_slam_flag(feed, archive_of):
    data_dir = archive_of()
    settings = Settings(slam_min_laps=2)

    def run_batch(rows):
        result_df = feed(
            live.watch_for_slams, data_dir, {"lap_times": rows}, settings=settings
        )
        return collect_sorted_rows(result_df, "fastest_driver_id", "on_course")

    assert run_batch(laps([1, 1], [9, 8], driver_id=1)) == [(1, True)]
    assert run_batch(laps([2, 2], [9, 7], driver_id=2)) == [(2, False)]


@pytest.fixture
def merge(spark, tmp_path):
    """Apply an initial delivery, then provide a helper that upserts entries and returns totals."""

    def upsert_entries(delivery_id, *rows):
        schema = (
            "result_id bigint, year int, driver_id bigint, finish int, points double"
        )
        entries_df = create_df(spark, schema, rows).withColumn(
            "classified", F.isnotnull("finish")
        )
        return live.refresh_season_totals(entries_df, delivery_id, str(tmp_path))

    upsert_entries(
        1, (1, 2024, 1, 1, 25.0), (2, 2025, 1, None, 0.0), (3, 2025, 2, 3, 15.0)
    )
    return upsert_entries


def test_duplicate_and_corrected_entries_count_once(merge):
    updates = [(2, 2025, 1, 2, 18.0), *2 * [(4, 2025, 1, None, 0.0)]]

    merge(2, *updates)

    assert collect_sorted_rows(merge(2, *updates)) == [
        (2024, 1, 1, 1, 1, 0, 25.0, 1),
        (2025, 1, 2, 0, 1, 1, 18.0, 2),
        (2025, 2, 1, 0, 1, 0, 15.0, 1),
    ]


def test_entry_can_move_to_another_season_and_back(merge):
    columns = ("year", "driver_id", "races")

    moved = collect_sorted_rows(merge(2, (1, 2025, 2, 1, 25.0)), *columns)
    restored = collect_sorted_rows(merge(3, (1, 2024, 1, 1, 25.0)), *columns)

    assert moved == [(2025, 1, 1), (2025, 2, 2)]
    assert restored == [(2024, 1, 1), (2025, 1, 1), (2025, 2, 1)]


def test_interrupted_delivery_must_be_retried_first(merge, tmp_path):
    with crash_after_commit(tmp_path / "entries"), pytest.raises(RuntimeError):
        merge(2, (4, 2024, 1, 1, 25.0))
    with pytest.raises(ValueError, match="interrupted"):
        merge(3)
    with pytest.raises(ValueError, match="cannot follow"):
        merge(0)

    totals_df = merge(2, (4, 2024, 1, 1, 25.0))

    assert collect_sorted_rows(
        totals_df.filter(F.col("year") == 2024), "wins", "last_delivery"
    ) == [(2, 2)]


def test_upsert_shuffles_only_affected_driver_seasons(merge):
    entry_keys = itertools.product(range(2000, 2020), range(10, 40), range(3))
    merge(
        2,
        *(
            (100 + n, year, driver, 5, 1.0)
            for n, (year, driver, _) in enumerate(entry_keys)
        ),
    )

    with track_shuffled_rows(shuffled_counts := []):
        totals_df = merge(3, (100, 2000, 10, 1, 25.0))

    assert 0 < max(shuffled_counts) <= 4
    assert collect_sorted_rows(totals_df.filter(F.col("last_delivery") == 3)) == [
        (2000, 10, 3, 1, 1, 0, 27.0, 3)
    ]


def test_upsert_prunes_scan_of_stored_entries(merge, tmp_path):
    entry_keys = itertools.product(range(1980, 2020), range(10, 60))
    merge(
        2,
        *(
            (100 + n, year, driver, 5, 1.0)
            for n, (year, driver) in enumerate(entry_keys)
        ),
    )

    with track_rows_read(tmp_path.name, read_counts := []):
        totals_df = merge(3, (100, 2019, 10, 1, 25.0), (2_099, 2019, 59, 1, 25.0))

    # Of the 2,000 entries, only two index buckets and then the two affected years are read.
    assert 0 < max(read_counts) <= 200
    updated_df = totals_df.filter(F.col("last_delivery") == 3)
    assert collect_sorted_rows(updated_df, "year", "driver_id", "races") == [
        (2019, 10, 2),
        (2019, 59, 1),
    ]
