"""Tests that task count scales with input size, with bounded rows per task and the same results."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch

import pytest

from lapledger import live, reports
from lapledger.cli import JOBS
from lapledger.storage import BatchTable, get_current_build_path
from tests.archives import FOCUS_DRIVER_ID, laps, race, write_archive, write_table
from tests.comparing import assert_matches_sql
from tests.plans import peak_mean_rows_per_task, capture_materialised_dfs
from tests.test_jobs import PLAIN_SQL

TASK_LAPS = 200
TASK_ROWS = 200
CARS = [
    {"race_id": n, "driver_id": driver}
    for n in range(1, 25)
    for driver in (1, FOCUS_DRIVER_ID)
]
LAPS = [
    row
    for car in CARS
    for row in laps(
        [1 + (n // 9 + car["driver_id"]) % 2 for n in range(70)], [900] * 70, **car
    )
]


@pytest.fixture(scope="module")
def long_races(tmp_path_factory):
    pit_stops = [{**car, "lap": 30} for car in CARS]
    results = [{**car, "grid": 1, "position_text": "1"} for car in CARS]
    data_dir = tmp_path_factory.mktemp("long")
    return write_archive(data_dir, lap_times=LAPS, pit_stops=pit_stops, results=results)


@pytest.fixture(scope="module")
def full_grids(tmp_path_factory):
    races = [race(n, round=1 + n % 24) for n in range(1, 201)]
    cars = [
        {"race_id": n, "driver_id": driver, "constructor_id": 1 + index % 3}
        for n in range(1, 201)
        for index, driver in enumerate((*range(1, 12), FOCUS_DRIVER_ID))
    ]
    results = [
        {**car, "grid": 1 + n % 11, "position_text": "1R5"[n % 7 % 3]}
        for n, car in enumerate(cars)
    ]
    qualifying_rows = [
        {**car, "position": 1 + n % 13, "q1": f"1:2{n % 7}.{n % 991:03}"}
        for n, car in enumerate(cars)
    ]
    data_dir = tmp_path_factory.mktemp("grids")
    return write_archive(
        data_dir, races=races, results=results, qualifying=qualifying_rows
    )


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr("lapledger.laps.TASK_LAPS", TASK_LAPS)
    monkeypatch.setattr("lapledger.qualifying.TASK_ROWS", TASK_ROWS)
    monkeypatch.setattr("lapledger.results.TASK_ENTRIES", TASK_ROWS)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        pytest.param(live.follow_places_moved, live.CAR_PLACES_MOVED_SQL, id="places"),
        pytest.param(live.ingest_laps, live.INGESTED_LAPS_SQL, id="ingest"),
    ],
)
def test_large_batch_is_partitioned_within_task_limit(
    spark, long_races, tmp_path, monkeypatch, job, sql
):
    monkeypatch.setattr(live, "BROADCAST_ROWS", 0)
    (input_dir := tmp_path / "inbox" / "lap_times").mkdir(parents=True)
    task_sizes = []
    original_commit = BatchTable.commit

    def commit_spy(table, rows, batch):
        task_sizes.append(peak_mean_rows_per_task([rows]))
        return original_commit(table, rows, batch)

    for file_index, rows in enumerate([LAPS[::5], LAPS]):
        write_table(input_dir / f"{file_index}.parquet", "lap_times", rows)
        with patch.object(BatchTable, "commit", commit_spy):
            result_df = job(
                spark, str(input_dir.parent), long_races, str(tmp_path / "output")
            )

    assert 0 < max(task_sizes) <= TASK_LAPS
    assert_matches_sql(result_df, sql, long_races)


@pytest.mark.parametrize(
    "name",
    [
        "close_battles",
        "clean_lap_deltas",
        "race_weekend_facts",
        "pit_lap_flags",
        "driver_reports_export",
        "overtake_pool",
        "overtakes_by_ratio",
        "overtakes_by_volume",
        "places_moved",
        "season_table",
        "on_track_passes",
        "gain_breakdown",
        "report_payload",
    ],
)
def test_job_partitions_laps_within_task_limit(spark, long_races, name):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    with capture_materialised_dfs() as materialised_dfs:
        result_df = JOBS[name](session, long_races)

    assert 0 < peak_mean_rows_per_task([*materialised_dfs, result_df]) <= TASK_LAPS
    if name in PLAIN_SQL:
        assert_matches_sql(result_df, PLAIN_SQL[name], long_races)


@pytest.mark.parametrize(
    "name",
    [
        "driver_reports_export",
        "race_timeline",
        "season_table",
        "season_trends",
        "teammate_h2h",
        "qualifying_gap",
    ],
)
def test_job_partitions_entries_and_qualifying_within_task_limit(
    spark, full_grids, name
):
    with capture_materialised_dfs() as materialised_dfs:
        result_df = JOBS[name](spark, full_grids)

    assert 0 < peak_mean_rows_per_task([*materialised_dfs, result_df]) <= TASK_ROWS
    assert_matches_sql(result_df, PLAIN_SQL[name], full_grids)


@pytest.mark.parametrize("name", ["driver_streaks", "rolling_form"])
def test_careers_are_aggregated_in_blocks_within_task_limit(spark, full_grids, name):
    with capture_materialised_dfs() as materialised_dfs:
        result_df = JOBS[name](spark, full_grids)

    assert 0 < peak_mean_rows_per_task(materialised_dfs) <= TASK_ROWS
    assert_matches_sql(result_df, PLAIN_SQL[name], full_grids)


def test_export_task_count_scales_with_entry_count(spark, full_grids, tmp_path):
    reports.driver_reports_export(spark, full_grids, output=str(tmp_path))

    part_files = list(Path(get_current_build_path(spark, str(tmp_path))).glob("part-*"))
    assert len(part_files) > int(spark.conf.get("spark.sql.shuffle.partitions"))
