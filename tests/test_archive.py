"""Test the lap archive against reference set differences, and check its scan and shuffle costs."""

from __future__ import annotations

import random
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from lapledger import archive
from lapledger.archive import (
    NUMBERED_BY,
    ConflictError,
    LapArchive,
    amend_archive,
    read_source_tables,
    sync_archive,
    sync_from,
)
from lapledger.laps import PLACES_MOVED_SQL, compute_position_changes
from lapledger.storage import list_committed_versions
from tests.archives import (
    FOCUS_DRIVER_ID,
    generate_edge_case_tables,
    laps,
    race,
    write_archive,
)
from tests.comparing import assert_same_rows, collect_sorted_rows, query_duckdb
from tests.plans import (
    count_lap_scans,
    physical_plan,
    count_rows_read,
    count_shuffled_rows,
    capture_materialised_dfs,
)

RACES = [race(1, 2023), race(2, 2024), race(3, 2024), race(4, 2025)]


def read_rows_by_key(data_dir, table):
    sql = f"SELECT DISTINCT t.*, year FROM {table} t JOIN races USING (race_id)"
    return {(*row[:3], row[-1]): row for row in query_duckdb(sql, data_dir)}


def get_file_mtimes(archive_dir):
    return {
        file: file.stat().st_mtime_ns
        for file in Path(archive_dir).glob("*/table=*/*/*.parquet")
    }


@pytest.fixture(scope="module")
def synced(spark, awkward_dir, tmp_path_factory):
    """Sync a faulty snapshot, then the correct one.

    Return the faulty source directory, the file mtimes after the first sync, and the final archive.
    """
    rng = random.Random(1)
    tables = generate_edge_case_tables()
    year_by_race = {row["race_id"]: row["year"] for row in tables["races"]}
    # Inject synthetic faults: drop 2026, renumber some 2023 laps, and null the 2025 stop durations.
    for name in NUMBERED_BY:
        tables[name] = [
            row for row in tables[name] if year_by_race.get(row["race_id"]) != 2026
        ]
    for row in list(tables["lap_times"]):
        if year_by_race.get(row["race_id"]) == 2023 and rng.random() < 0.02:
            tables["lap_times"].remove(row)
            tables["lap_times"].append({**row, "lap": row["lap"] + 100})
    tables["pit_stops"] = [
        (
            {**row, "milliseconds": None}
            if year_by_race.get(row["race_id"]) == 2025
            else row
        )
        for row in tables["pit_stops"]
    ]
    faulty_dir = write_archive(tmp_path_factory.mktemp("faulty"), **tables)
    output_dir = str(tmp_path_factory.mktemp("laps") / "it's an archive")
    sync_from(spark, faulty_dir, output_dir)
    return (
        faulty_dir,
        get_file_mtimes(output_dir),
        sync_from(spark, awkward_dir, output_dir),
    )


@pytest.mark.parametrize("table", NUMBERED_BY)
def test_sync_stores_snapshot_and_logs_changes(spark, awkward_dir, synced, table):
    faulty_dir, _, new = synced
    old_rows = read_rows_by_key(faulty_dir, table)
    new_rows = read_rows_by_key(awkward_dir, table)
    expected = [
        (
            table,
            *key,
            (
                "inserted"
                if key not in old_rows
                else "updated" if key in new_rows else "deleted"
            ),
        )
        for key in old_rows.keys() | new_rows.keys()
        if old_rows.get(key) != new_rows.get(key)
    ]

    old = LapArchive.open(
        spark, new.folder, list_committed_versions(spark, new.folder)[0]
    )

    assert LapArchive.open(spark, new.folder) == new
    assert_same_rows(collect_sorted_rows(new.table(table)), list(new_rows.values()))
    assert_same_rows(collect_sorted_rows(old.table(table)), list(old_rows.values()))
    assert_same_rows(
        collect_sorted_rows(new.changes().filter(F.col("table_name") == table)),
        expected,
    )
    assert len({row[-1] for row in expected}) == 2


def test_sync_writes_only_changed_partitions(synced):
    _, mtimes_before, new = synced

    mtimes_after = get_file_mtimes(new.folder.removeprefix("file:"))

    assert mtimes_before and mtimes_before.items() <= mtimes_after.items()
    assert {
        file.parts[-3:-1] for file in mtimes_after.keys() - mtimes_before.keys()
    } == {
        ("table=lap_times", "year=2023"),
        ("table=lap_times", "year=2026"),
        ("table=pit_stops", "year=2025"),
        ("table=pit_stops", "year=2026"),
    }


def test_filtering_by_season_or_race_date_prunes_partitions(spark, awkward_dir, synced):
    *_, lap_archive = synced
    expected = [
        row
        for row in read_rows_by_key(awkward_dir, "lap_times").values()
        if row[-1] == 2016
    ]
    races_df = spark.read.parquet(f"{awkward_dir}/races.parquet")
    season_races_df = races_df.filter(F.col("date").between("2016-01-01", "2016-12-31"))

    for df in (
        lap_archive.season("lap_times", 2016),
        lap_archive.of_races("lap_times", season_races_df),
    ):
        assert count_rows_read(df, "table=lap_times") == len(expected) > 0
        assert_same_rows(
            collect_sorted_rows(df, *lap_archive.table("lap_times").columns), expected
        )


def test_pit_stop_join_and_lap_window_avoid_shuffle(cluster_like, awkward_dir, synced):
    lap_archive = LapArchive.open(cluster_like, synced[-1].folder)

    deltas_df = compute_position_changes(
        lap_archive.table("lap_times"), lap_archive.table("pit_stops")
    )
    totals_df = archive.total_places_moved(lap_archive)

    assert "Window" in physical_plan(deltas_df) and "Exchange" not in physical_plan(
        deltas_df
    )
    assert physical_plan(totals_df).count("Exchange") == 1
    assert_same_rows(
        collect_sorted_rows(totals_df.filter(F.col("gained") + F.col("lost") > 0)),
        query_duckdb(
            f"SELECT * FROM ({PLACES_MOVED_SQL}) WHERE gained + lost > 0", awkward_dir
        ),
    )


def test_failed_sync_is_not_visible_and_retry_logs_all_changes(
    spark, archive_of, tmp_path
):
    unchanged_laps = laps([3, 2], race_id=1)
    stop = {"race_id": 3, "lap": 1, "milliseconds": 20}
    first_dir = archive_of(
        races=RACES,
        lap_times=unchanged_laps + laps([9, 8, 7], race_id=2),
        pit_stops=[stop],
    )
    second_dir = archive_of(
        races=RACES,
        lap_times=2 * unchanged_laps + laps([9, 5], race_id=2) + laps([1], race_id=404),
        pit_stops=[stop, {"race_id": 4, "lap": 1}],
    )
    old = sync_from(spark, first_dir, str(tmp_path))

    with patch.object(archive, "write_text", side_effect=OSError), pytest.raises(
        OSError
    ):
        sync_from(spark, second_dir, str(tmp_path))
    assert LapArchive.open(spark, str(tmp_path)) == old
    new = sync_from(spark, second_dir, str(tmp_path))
    rerun = sync_from(spark, second_dir, str(tmp_path))

    assert collect_sorted_rows(new.race_summary()) == [
        (1, 2023, 2, 0, 0, 0, 0, 0, False, 1),
        (2, 2024, 2, 0, 0, 0, 1, 1, True, 4),
        (3, 2024, 0, 1, 20, 0, 0, 0, True, 0),
        (4, 2025, 0, 1, 0, 1, 0, 0, True, 0),
    ]
    assert rerun.seasons == new.seasons and collect_sorted_rows(rerun.changes()) == []
    assert collect_sorted_rows(
        rerun.changes_since(old.version), "race_id", "number", "change", "version"
    ) == [
        (2, 2, "updated", new.version),
        (2, 3, "deleted", new.version),
        (4, 1, "inserted", new.version),
    ]


def test_sync_drops_emptied_partition_and_allows_new_bucket_count(
    spark, archive_of, tmp_path
):
    rows = laps([1], race_id=1) + laps([1], race_id=4)
    sync_from(spark, archive_of(races=RACES, lap_times=rows), str(tmp_path))

    rescheduled_dir = archive_of(races=[race(1, 2024), race(4, 2025)], lap_times=rows)
    new = sync_from(spark, rescheduled_dir, str(tmp_path), buckets=7)

    assert new.seasons == {
        "lap_times": dict.fromkeys((2024, 2025), new.version),
        "pit_stops": {},
    }
    assert collect_sorted_rows(new.changes()) == [
        ("lap_times", 1, FOCUS_DRIVER_ID, 1, 2023, "deleted"),
        ("lap_times", 1, FOCUS_DRIVER_ID, 1, 2024, "inserted"),
    ]
    for _ in range(2):
        assert collect_sorted_rows(new.table("lap_times"), "race_id", "year") == [
            (1, 2024),
            (4, 2025),
        ]
        new.close()


def test_unchanged_source_is_scanned_once_without_shuffling_laps(
    cluster_like, archive_of, tmp_path
):
    rows = [lap for n in (1, 2, 3, 4) for lap in laps(50 * [1], race_id=n)]
    source_dir = archive_of(races=RACES, lap_times=rows)
    sync_from(cluster_like, source_dir, str(tmp_path))

    with capture_materialised_dfs() as dfs:
        sync_from(cluster_like, source_dir, str(tmp_path))

    assert count_lap_scans(dfs) == 1
    assert max(count for df in dfs for count in count_shuffled_rows(df)) == len(RACES)


def test_extra_duplicates_do_not_rewrite_partition(spark, archive_of, tmp_path):
    rows = laps([3, 2], race_id=1)
    old = sync_from(spark, archive_of(races=RACES, lap_times=2 * rows), str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)

    resynced = sync_from(
        spark, archive_of(races=RACES, lap_times=4 * rows), str(tmp_path)
    )
    assert (
        resynced.seasons == old.seasons and get_file_mtimes(tmp_path) == mtimes_before
    )

    # An even number of copies must not cancel out and hide a correction.
    corrected_dir = archive_of(races=RACES, lap_times=4 * laps([3, 1], race_id=1))
    new = sync_from(spark, corrected_dir, str(tmp_path))
    assert collect_sorted_rows(new.changes_since(old.version), "number", "change") == [
        (2, "updated")
    ]


def test_amendment_overwrites_only_listed_races(spark, archive_of, tmp_path):
    initial_laps = [lap for n in (1, 2, 3, 4, 5) for lap in laps([3, 2], race_id=n)]
    stops = [{"race_id": n, "lap": 1} for n in (2, 3)]
    snapshot_dir = archive_of(
        races=[*RACES, race(5, 2022)], lap_times=initial_laps, pit_stops=stops
    )
    old = sync_from(spark, snapshot_dir, str(tmp_path))
    # Race 2 is corrected, 4 withdrawn, 5 moved to 2024 and 6 new. Race 3 is not in this calendar.
    amendment_dir = archive_of(
        races=[race(2, 2024), race(4, 2025), race(5, 2024), race(6, 2026)],
        lap_times=2 * laps([3, 1, 1], race_id=2)
        + laps([9], race_id=3)
        + laps([3, 2], race_id=5)
        + laps([7], race_id=6),
        pit_stops=stops[:1],
    )

    new = amend_archive(*read_source_tables(spark, amendment_dir), str(tmp_path))
    rerun = amend_archive(*read_source_tables(spark, amendment_dir), str(tmp_path))

    positions = F.sort_array(F.collect_list(F.struct("lap", "position"))).position
    assert collect_sorted_rows(
        new.table("lap_times").groupBy("race_id", "year").agg(positions)
    ) == [
        (1, 2023, [3, 2]),
        (2, 2024, [3, 1, 1]),
        (3, 2024, [3, 2]),
        (5, 2024, [3, 2]),
        (6, 2026, [7]),
    ]
    assert collect_sorted_rows(
        new.changes().groupBy("race_id", "year", "change").count()
    ) == [
        (2, 2024, "inserted", 1),
        (2, 2024, "updated", 1),
        (4, 2025, "deleted", 2),
        (5, 2022, "deleted", 2),
        (5, 2024, "inserted", 2),
        (6, 2026, "inserted", 1),
    ]
    assert new.seasons == {
        "lap_times": {2023: old.version, 2024: new.version, 2026: new.version},
        "pit_stops": {2024: old.version},
    }
    assert rerun.seasons == new.seasons and collect_sorted_rows(rerun.changes()) == []


def test_incremental_amendments_match_full_sync(cluster_like, awkward_dir, tmp_path):
    laps_df, stops_df, races_df = read_source_tables(cluster_like, awkward_dir)
    is_odd_round = F.col("round") % 2 == 1
    sync_archive(laps_df, stops_df, races_df.filter(is_odd_round), str(tmp_path))
    widened_df = laps_df.withColumns(
        {"lap": F.col("lap").cast("long"), "year": F.lit("unknown")}
    )

    amended = amend_archive(
        widened_df, stops_df, races_df.filter(~is_odd_round), str(tmp_path), buckets=2
    )

    for table in NUMBERED_BY:
        expected = read_rows_by_key(awkward_dir, table).values()
        assert_same_rows(collect_sorted_rows(amended.table(table)), list(expected))
    assert (
        sync_from(cluster_like, awkward_dir, str(tmp_path)).seasons == amended.seasons
    )


def test_stale_writer_raises_conflict_without_committing(spark, archive_of, tmp_path):
    unchanged_laps = laps([1], race_id=1)
    output_dir = str(tmp_path)
    initial_dir, fast_writer_dir, slow_writer_dir = (
        archive_of(races=RACES, lap_times=unchanged_laps + laps([position], race_id=2))
        for position in (1, 2, 3)
    )
    old = sync_from(spark, initial_dir, output_dir)
    new = sync_from(spark, fast_writer_dir, output_dir)

    # Simulate a writer that opened the archive before the faster writer committed.
    with patch.object(LapArchive, "open", return_value=old), pytest.raises(
        ConflictError
    ):
        sync_from(spark, slow_writer_dir, output_dir)

    assert LapArchive.open(spark, output_dir) == new
    superseded_dir = f"{new.folder}/version={old.version}/table=lap_times/year=2024"
    assert old.superseded_folders() == [] and new.superseded_folders() == [
        superseded_dir
    ]
    rerun = sync_from(spark, slow_writer_dir, output_dir)
    assert collect_sorted_rows(rerun.table("lap_times"), "race_id", "position") == [
        (1, 1),
        (2, 3),
    ]
    assert [folder[-9:] for folder in rerun.superseded_folders()] == 3 * ["year=2024"]


def test_open_and_amend_fail_before_first_sync(spark, empty_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        LapArchive.open(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        amend_archive(*read_source_tables(spark, empty_dir), str(tmp_path))
