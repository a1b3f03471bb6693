"""Tests that incremental lap archive views match a full recompute and skip unchanged seasons."""

from __future__ import annotations

from unittest.mock import patch

import pytest

from lapledger import Settings, season_views
from lapledger.archive import sync_from, total_places_moved
from lapledger.season_views import read_view, refresh_places_moved, refresh_view
from tests.archives import laps, race, write_archive
from tests.comparing import collect_sorted_rows
from tests.plans import count_rows_read, count_shuffled_rows, capture_materialised_dfs


@pytest.fixture(scope="module")
def versions(spark, tmp_path_factory):
    """Create two archive versions; the second drops 2022, adds a 2024 pit stop and adds 2025."""
    races = [race(n, year) for n, year in enumerate((2010, 2022, 2023, 2024, 2025), 1)]
    laps_by_race = {n: laps([9, 8, 6, 3], race_id=n) for n in range(1, 6)}
    snapshots = [
        {
            "lap_times": laps_by_race[1]
            + laps_by_race[2]
            + laps_by_race[3]
            + laps_by_race[4]
        },
        {
            "lap_times": laps_by_race[1]
            + laps_by_race[3]
            + laps_by_race[4]
            + laps_by_race[5],
            "pit_stops": [{"race_id": 4, "lap": 4}],
        },
    ]
    output = str(tmp_path_factory.mktemp("laps"))
    source_dirs = [
        write_archive(tmp_path_factory.mktemp("raw"), races=races, **tables)
        for tables in snapshots
    ]
    return [sync_from(spark, source_dir, output) for source_dir in source_dirs]


def test_refresh_recomputes_only_changed_seasons(spark, versions, tmp_path):
    old_version, new_version = versions
    initial_df = refresh_places_moved(old_version, str(tmp_path))

    with capture_materialised_dfs() as materialised_dfs:
        refreshed_df = refresh_places_moved(new_version, str(tmp_path))

    columns = ["year", "gained", "refresh"]
    assert collect_sorted_rows(initial_df, *columns) == [
        (2022, 6, 1),
        (2023, 6, 1),
        (2024, 6, 1),
    ]
    assert collect_sorted_rows(refreshed_df, *columns) == [
        (2023, 6, 1),
        (2024, 3, 2),
        (2025, 6, 2),
    ]
    assert collect_sorted_rows(refreshed_df.drop("refresh")) == collect_sorted_rows(
        total_places_moved(new_version)
    )
    (written_df,) = materialised_dfs
    assert count_rows_read(written_df, "table=lap_times") == 8 and count_shuffled_rows(
        written_df
    ) == [2]

    with capture_materialised_dfs() as materialised_dfs:
        refresh_places_moved(new_version, str(tmp_path))
    assert not materialised_dfs and collect_sorted_rows(
        read_view(spark, str(tmp_path))
    ) == collect_sorted_rows(refreshed_df)


def test_definition_or_schema_change_invalidates_all_seasons(versions, tmp_path):
    old_version, output = versions[0], str(tmp_path)
    refresh_places_moved(old_version, output)

    extended_range_df = refresh_places_moved(
        old_version, output, Settings(start_year=2000)
    )
    refresh_view(
        old_version, lambda laps_df, _: laps_df.groupBy("year").count(), "laps", output
    )
    max_lap_df = refresh_view(
        old_version,
        lambda laps_df, _: laps_df.groupBy("year").max("lap"),
        "laps",
        output,
    )

    assert collect_sorted_rows(extended_range_df, "year", "refresh") == [
        (year, 2) for year in (2010, 2022, 2023, 2024)
    ]
    assert collect_sorted_rows(max_lap_df) == [
        (year, 4, 4) for year in (2010, 2022, 2023, 2024)
    ]


def test_failed_refresh_is_not_visible_and_view_can_roll_back(
    spark, versions, tmp_path
):
    old_version, new_version = versions
    initial_rows = collect_sorted_rows(refresh_places_moved(new_version, str(tmp_path)))

    with patch.object(season_views, "write_text", side_effect=OSError), pytest.raises(
        OSError
    ):
        refresh_places_moved(old_version, str(tmp_path))

    assert collect_sorted_rows(read_view(spark, str(tmp_path))) == initial_rows
    rerun_df = refresh_places_moved(old_version, str(tmp_path))
    assert collect_sorted_rows(rerun_df.drop("refresh")) == collect_sorted_rows(
        total_places_moved(old_version)
    )


def test_empty_archive_produces_empty_view(spark, empty_dir, tmp_path):
    empty_archive = sync_from(spark, empty_dir, str(tmp_path / "laps"))

    view_df = refresh_places_moved(empty_archive, str(tmp_path / "view"))

    assert view_df.columns == [
        "year",
        "driver_id",
        "gained",
        "lost",
        "starts",
        "refresh",
    ]
    assert collect_sorted_rows(view_df) == []
