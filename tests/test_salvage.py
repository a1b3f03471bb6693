"""Tests for salvaging malformed CSV downloads. All corrupt records are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lapledger import salvage
from lapledger.loading import SourceError
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.plans import physical_plan, capture_materialised_dfs

HEADER = "raceId,driverId,lap,position,milliseconds"
COLUMN_BIT_WIDTHS = {
    "race_id": 64,
    "driver_id": 64,
    "lap": 32,
    "position": 32,
    "milliseconds": 64,
}


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "salvaged")


@pytest.fixture
def load(spark, tmp_path_factory, output):
    """Return a helper that writes CSV part files, salvages them and returns validation counts."""

    def run_salvage(*parts, table="lap_times", session=spark, **options):
        source_dir = tmp_path_factory.mktemp("down load")
        for n, part in enumerate(parts):
            (source_dir / f"{n}.csv").write_bytes(
                part if isinstance(part, bytes) else part.encode()
            )
        return salvage.salvage_csv(session, str(source_dir), table, output, **options)

    return run_salvage


def expected_field_state(fields, index, bits):
    if index >= len(fields):
        return "absent"
    if fields[index] == r"\N":
        return "null"
    int_match = re.fullmatch("-?[0-9]+", fields[index])
    return (
        "valid"
        if int_match and -(2 ** (bits - 1)) <= int(int_match[0]) < 2 ** (bits - 1)
        else "failed"
    )


def test_all_lines_across_file_splits_are_processed_in_single_scan(
    cluster_like, load, output
):
    rng = random.Random(4)
    edge_values = [r"\N", "", "PIT", "1.5", str(2**31), str(2**63), "٣"]
    field_values = ["7", "-3", str(2**31 - 1)] * 8 + edge_values
    lines = [
        rng.choices(field_values, k=rng.choice([1, 2, 3, 4, 5, 5, 5, 5, 6]))
        for _ in range(600)
    ]
    expected_counts = Counter()
    valid_rows = []
    quarantined_rows = []
    for fields in lines:
        states = [
            expected_field_state(fields, index, bits)
            for index, bits in enumerate(COLUMN_BIT_WIDTHS.values())
        ]
        is_valid = len(fields) <= 5 and states[:3] == ["valid"] * 3
        if is_valid:
            values = (
                int(fields[n]) if s == "valid" else None for n, s in enumerate(states)
            )
            valid_rows.append(tuple(values))
        else:
            quarantined_rows.append((",".join(fields),))
        expected_counts.update(
            ("stored" if is_valid else "quarantined", *pair)
            for pair in zip(COLUMN_BIT_WIDTHS, states)
        )
    parts = [
        "".join(f"{text}\n" for text in [HEADER, *map(",".join, lines[n::2])])
        for n in (0, 1)
    ]
    cluster_like.conf.set("spark.sql.files.maxPartitionBytes", "2000")

    with capture_materialised_dfs() as materialised_dfs:
        counts_df = load(*parts, "", session=cluster_like)

    assert_same_rows(
        collect_sorted_rows(counts_df),
        [
            (
                outcome,
                column,
                len(rows),
                *(expected_counts[outcome, column, s] for s in salvage.FIELD_STATES),
            )
            for outcome, rows in [
                ("stored", valid_rows),
                ("quarantined", quarantined_rows),
            ]
            for column in COLUMN_BIT_WIDTHS
        ],
    )
    assert_same_rows(
        collect_sorted_rows(
            salvage.read_valid_rows(cluster_like, output, "lap_times"),
            *COLUMN_BIT_WIDTHS,
        ),
        valid_rows,
    )
    assert_same_rows(
        collect_sorted_rows(
            salvage.read_quarantined_lines(cluster_like, output), "line"
        ),
        quarantined_rows,
    )
    (plan,) = map(physical_plan, materialised_dfs)
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_quarantine_preserves_raw_bytes_and_records_reasons(spark, load, output):
    expected_reasons = {
        b"1,2,3,4,5,x": "extra fields",
        b"1,\\N": "driver_id null, lap absent",
        b"1,2,\xff\xfe,4,5": "lap failed",
        b"": "race_id failed, driver_id absent, lap absent",
    }

    load(b"\r\n".join([b"\xef\xbb\xbf" + HEADER.encode(), *expected_reasons, b"1,2,3"]))

    quarantined_df = salvage.read_quarantined_lines(spark, output)
    assert (
        dict(
            collect_sorted_rows(
                quarantined_df.select(F.col("line").cast("binary"), "reason")
            )
        )
        == expected_reasons
    )
    assert all(
        file.endswith("/0.csv")
        for (file,) in collect_sorted_rows(quarantined_df, "file")
    )
    assert collect_sorted_rows(salvage.read_valid_rows(spark, output, "lap_times")) == [
        (1, 2, 3, *[None] * 3)
    ]


def test_maps_columns_by_header_and_parses_quoted_fields(spark, load, output):
    lines = ['"Orl, ""Jr.""",x,"1",', 'O"rl,,2,"Édo', "Orl,,3,A,B"]

    load("\n".join(["surname,note,driverId,forename", *lines]), table="drivers")

    valid_df = salvage.read_valid_rows(spark, output, "drivers")
    assert collect_sorted_rows(valid_df) == [(1, "", 'Orl, "Jr."'), (2, '"Édo', 'O"rl')]


def test_rerun_replaces_all_outputs_unless_validation_fails(spark, load, output):
    load(f"{HEADER}\n1,1,1\nbad")
    counts = collect_sorted_rows(load(f"{HEADER}\n"))

    with pytest.raises(salvage.QuarantineLimitError, match="1 of 2 lines"):
        load(f"{HEADER}\n1,1,1\nbad", max_quarantined=0.4)
    with pytest.raises(SourceError, match="lacks the header"):
        load(f"{HEADER}\n1,1,1", "lap,raceId,driverId\n1,2,3")

    assert len(counts) == 10 and {row[2:] for row in counts} == {(0,) * 5}
    assert collect_sorted_rows(salvage.read_validation_counts(spark, output)) == counts
    assert salvage.read_valid_rows(spark, output, "lap_times").isEmpty()
    assert salvage.read_quarantined_lines(spark, output).isEmpty()


def test_unreadable_source_raises_descriptive_error(spark, load, output):
    with pytest.raises(SourceError, match="has no column lap"):
        load("raceId,driverId\n1,2")
    with pytest.raises(SourceError, match="is empty"):
        load("")
    with pytest.raises(SourceError, match="there is no file"):
        salvage.salvage_csv(spark, f"{output}/nowhere", "lap_times", output)
