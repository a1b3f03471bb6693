"""Test the CSV exchange format and the load job. The edge-case strings are synthetic."""

from __future__ import annotations

import itertools

import pytest

from lapledger.loading import NULL_TOKENS, SourceError, load_archive, read_csv_table
from lapledger.schemas import COLUMN_TYPES, DRIVERS_SCHEMA
from lapledger.storage import get_current_build_path
from tests.archives import laps, write_csv, write_csv_source
from tests.comparing import (
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    query_duckdb,
)


def normalise_null_token(value):
    return None if value in NULL_TOKENS else value


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    alphabet = ['"', ",", "\n", "\r", "\\", " ", "\t", "#", "'", "é", "\U0001f3c1", "N"]
    texts = [
        "".join(text)
        for n in (1, 2, 3)
        for text in itertools.product(alphabet, repeat=n)
    ]
    texts += [*NULL_TOKENS, " NA", "na", "", None, "long " * 10_000]
    rows = [(n, text, text) for n, text in enumerate(texts)]
    path = str(tmp_path / "drivers.csv")

    write_csv(create_df(spark, DRIVERS_SCHEMA, rows), path)

    assert collect_sorted_rows(read_csv_table(spark, path, "drivers")) == [
        tuple(map(normalise_null_token, row)) for row in rows
    ]


@pytest.mark.parametrize("line_breaks", [True, False])
def test_columns_are_mapped_by_header_and_invalid_numbers_become_null(
    spark, tmp_path, line_breaks
):
    path = tmp_path / "lap_times.csv"
    path.write_bytes(
        "\ufeffmilliseconds,extra,time,position,lap,driverId,raceId\r\n"
        '83456,"a, b",1:23.456,3.0,1,830,5000000000\r\n'
        "\\N,,N/A,PL,2,830,5000000000\r\n"
        "1.5,x, 1:23 ,99999999999,3,830,5000000000\r\n".encode()
    )

    df = read_csv_table(spark, str(path), "lap_times", line_breaks)

    assert df.dtypes == list(COLUMN_TYPES["lap_times"].items())
    assert collect_sorted_rows(df) == [
        (5_000_000_000, 830, 1, 3, "1:23.456", 83456),
        (5_000_000_000, 830, 2, None, None, None),
        (5_000_000_000, 830, 3, None, " 1:23 ", None),
    ]


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("statusId,status\n1,Ran\n")
    (tmp_path / "b.csv").write_text("status,statusId\nSpun,2\n")

    with pytest.raises(Exception, match="header|FAILED_READ_FILE"):
        read_csv_table(spark, str(tmp_path), "status_codes").collect()


def test_reports_all_missing_files_and_columns_in_one_error(spark, tmp_path):
    (tmp_path / "drivers.csv").write_text("driverId,surname\n1,Orl\n")
    (tmp_path / "status.csv").write_text("statusId,status\n")
    (tmp_path / "pit_stops.csv").write_text("")
    (tmp_path / "races.csv").mkdir()

    with pytest.raises(SourceError) as exc_info:
        load_archive(spark, str(tmp_path), str(tmp_path / "archive"))

    message = str(exc_info.value)
    assert "drivers.csv has no column forename" in message
    assert "pit_stops.csv has no column raceId" in message
    assert "races.csv" in message
    assert "results.csv" in message
    assert "status.csv" not in message


def test_load_writes_all_rows_and_replaces_previous_build(
    spark, empty_dir, awkward_dir, tmp_path
):
    output_dir = str(tmp_path / "archive")
    for name, data_dir in (("first", empty_dir), ("second", awkward_dir)):
        source_dir = write_csv_source(spark, data_dir, tmp_path / name)

        profile = collect_sorted_rows(load_archive(spark, source_dir, output_dir))

        expected = []
        for table, columns in COLUMN_TYPES.items():
            sql = f"SELECT * FROM {table}"
            rows = [
                tuple(map(normalise_null_token, row))
                for row in query_duckdb(sql, data_dir)
            ]
            stored_df = spark.read.parquet(
                f"{get_current_build_path(spark, output_dir)}/{table}.parquet"
            )
            assert_same_rows(collect_sorted_rows(stored_df), rows)
            for n, (column, dtype) in enumerate(columns.items()):
                values = [row[n] for row in rows if row[n] is not None]
                char_count = sum(map(len, values)) if dtype == "string" else None
                null_count = len(rows) - len(values)
                expected.append(
                    (table, column, len(rows), null_count, len(set(values)), char_count)
                )
        assert_same_rows(profile, expected)


def test_load_splits_single_line_csv_alongside_multiline_csv(
    cluster_like, archive_of, tmp_path
):
    data_dir = archive_of(
        lap_times=laps([1] * 2_000), status_codes=[{"status": "two\nlines"}]
    )
    source_dir = write_csv_source(cluster_like, data_dir, tmp_path)
    output_dir = str(tmp_path / "archive")
    cluster_like.conf.set("spark.sql.files.maxPartitionBytes", "8k")

    load_archive(cluster_like, source_dir, output_dir, single_line=["lap_times"])

    build_dir = get_current_build_path(cluster_like, output_dir)
    laps_df = cluster_like.read.parquet(f"{build_dir}/lap_times.parquet")
    assert len(list(tmp_path.glob("lap_times.csv/part-*"))) == 1
    assert len(laps_df.inputFiles()) > 4
    assert laps_df.count() == 2_000
    statuses_df = cluster_like.read.parquet(f"{build_dir}/status_codes.parquet")
    assert collect_sorted_rows(statuses_df) == [(1, "two\nlines")]
