"""Test the CLI commands and settings parsing."""

from __future__ import annotations

import pytest

from lapledger import Settings
from lapledger.cli import JOBS, main, parse_settings
from lapledger.live import SeasonTotals
from lapledger.season_views import read_view
from lapledger.storage import get_current_build_path
from tests.archives import laps, race, write_csv_source, write_table
from tests.comparing import collect_sorted_rows


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0

    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_parses_key_value_settings():
    settings = parse_settings(
        ["focus=1", "segments=[[1,8],[9,16]]", "source_label=a=b"]
    )

    assert settings == Settings(focus=1, segments=((1, 8), (9, 16)), source_label="a=b")


@pytest.mark.parametrize(
    "assignment",
    [
        "fokus=1",
        "focus=one",
        'focus="1 OR true"',
        "contenders=[]",
        'contender_labels=["only one"]',
        "segments=[[9,1]]",
        "top_winners=0",
    ],
)
def test_rejects_invalid_settings(assignment):
    with pytest.raises(ValueError):
        parse_settings([assignment])


def test_load_then_run_then_refresh(spark, archive_of, tmp_path):
    archive_dir, table_dir, totals_dir = (str(tmp_path / name) for name in "abc")
    results = [{"race_id": n, "grid": n, "position_text": "1"} for n in (1, 2, 3)]
    source_dir = write_csv_source(spark, archive_of(results=results), tmp_path / "csv")

    main(
        [
            "load",
            "--source",
            source_dir,
            "--output",
            archive_dir,
            "--single-line",
            "lap_times",
        ]
    )
    main(
        [
            "run",
            "comebacks",
            "--data",
            archive_dir,
            "--output",
            table_dir,
            "--set",
            "top_comebacks=2",
        ]
    )
    delivery_args = ["--results", f"{source_dir}/results.csv", "--delivery", "1"]
    main(["refresh", "--data", archive_dir, "--output", totals_dir, *delivery_args])

    assert collect_sorted_rows(
        spark.read.parquet(get_current_build_path(spark, table_dir)), "gain"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(SeasonTotals(spark, totals_dir).current(), "wins") == [
        (3,)
    ]


@pytest.mark.usefixtures("spark")
def test_follow_processes_available_files_and_prints_table(
    archive_of, tmp_path, capsys
):
    (tmp_path / "lap_times").mkdir()
    write_table(tmp_path / "lap_times" / "1.parquet", "lap_times", laps([1, 1, 2]))
    path_args = [
        "--data",
        archive_of(),
        "--inbox",
        str(tmp_path),
        "--output",
        str(tmp_path / "out"),
    ]

    assert main(["follow", "laps_led", *path_args]) == 0

    assert "|2025|830|2|2|100.0|" in capsys.readouterr().out.replace(" ", "")


@pytest.mark.usefixtures("spark")
def test_sync_and_salvage_print_summaries(archive_of, tmp_path, capsys):
    # The second data row is deliberately truncated.
    (csv_path := tmp_path / "laps.csv").write_text(
        "raceId,driverId,lap\n1,830,1\n1,830\n"
    )
    data_dir = archive_of(lap_times=laps([1, 2]))

    main(["sync", "--data", data_dir, "--output", str(tmp_path / "archive")])
    main(
        [
            "salvage",
            "lap_times",
            "--file",
            str(csv_path),
            "--output",
            str(tmp_path / "laps"),
        ]
    )

    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|2025|lap_times|inserted|2|" in stdout
    assert "|quarantined|lap|1|1|0|0|0|" in stdout


def test_sync_applies_amendment_and_refreshes_totals(spark, archive_of, tmp_path):
    path_args = [
        "--output",
        str(tmp_path / "archive"),
        "--places-moved",
        str(tmp_path / "moved"),
    ]
    snapshot_dir = archive_of(races=[race(1, 2024)], lap_times=laps([3, 2], race_id=1))
    amendment_dir = archive_of(races=[race(2, 2025)], lap_times=laps([5, 1], race_id=2))

    main(["sync", "--data", snapshot_dir, *path_args])
    main(["sync", "--data", amendment_dir, "--amend", *path_args])

    totals_df = read_view(spark, str(tmp_path / "moved"))
    assert collect_sorted_rows(totals_df, "year", "gained", "refresh") == [
        (2024, 1, 1),
        (2025, 4, 2),
    ]


@pytest.mark.usefixtures("spark")
def test_missing_source_is_reported_without_traceback(tmp_path, capsys):
    exit_code = main(
        ["report", "--source", str(tmp_path), "--output", str(tmp_path / "out")]
    )

    assert exit_code == 1
    assert "there is no file" in capsys.readouterr().err
