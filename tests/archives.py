"""Builders for small test archives. All names, times and results are synthetic."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from lapledger.loading import CSV_OPTIONS, FILE_NAMES, NULL_MARKER, column_to_header
from lapledger.schemas import COLUMN_TYPES, TABLE_SCHEMAS

Row = dict[str, Any]

FOCUS_DRIVER_ID = 830

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
}
_ROW_ID_COLUMNS = ("result_id", "qualify_id", "sprint_id", "standing_id")

# Defaults for columns that a test does not specify.
_DEFAULT_VALUES = {
    "race_id": 1,
    "driver_id": FOCUS_DRIVER_ID,
    "constructor_id": 1,
    "status_id": 1,
    "points": 0.0,
    "stop": 1,
}

# The last two surnames sort in opposite orders by code point and by UTF-16 code unit.
_SURNAMES = [
    "Orl",
    "van Orl",
    "Orl, Jr.",
    "de\xa0Orl",
    "Orl ",
    'Ø"rl',
    "orl",
    "🏁",
    "\uffe0",
]
_TEAMS = ["Zed", "alto", "Zed", "Éa"]
_STATUSES = ["Ran", "ran ", 'Spun, "twice"']
_RACES = [
    "Orl Grand Prix",
    "Grand Prix of Orl",
    "A Grand Prix Grand Prix ",
    'B, "b"\ngrand prix',
]
_EDGE_CASE_POSITIONS = ["R", "R", None, "", " 3", "01", "3.0", "2\n", "٣"]


def race(race_id: int, year: int = 2025, **overrides: Any) -> Row:
    """Build a `races` row. By default, the round is `race_id` and the date is based on the round."""
    round_number = overrides.get("round", race_id)
    date = datetime.date(year, 3, 1) + datetime.timedelta(weeks=round_number)
    defaults = {
        "round": round_number,
        "name": f"Town {race_id} Grand Prix",
        "date": date,
    }
    return {"race_id": race_id, "year": year, **defaults, **overrides}


def laps(
    positions: Iterable[int | None],
    times_ms: Sequence[int | None] | None = None,
    **overrides: Any,
) -> list[Row]:
    """Build the `lap_times` rows for one car, starting at lap 1."""
    return [
        {
            "lap": i + 1,
            "position": position,
            "milliseconds": times_ms[i] if times_ms else 90_000,
            **overrides,
        }
        for i, position in enumerate(positions)
    ]


def write_table(path: Path | str, table: str, rows: Sequence[Row]) -> None:
    """Write rows to a Parquet file, filling in sequential row ids and default values."""
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in COLUMN_TYPES[table].items()]
    )
    records = [
        {**_DEFAULT_VALUES, **dict.fromkeys(_ROW_ID_COLUMNS, n), **row}
        for n, row in enumerate(rows, 1)
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_archive(output_dir: Path, **tables: Sequence[Row]) -> str:
    """Write all ten tables. Omitted fact tables are empty; omitted lookups get default rows."""
    default_lookups = {
        "races": [race(n) for n in range(1, 25)],
        "drivers": [
            {"driver_id": n, "forename": "Driver", "surname": f"No{n}"}
            for n in (*range(1, 21), FOCUS_DRIVER_ID)
        ],
        "constructors": [{"constructor_id": n, "name": f"Team {n}"} for n in (1, 2, 3)],
        "status_codes": [{"status_id": 1, "status": "Running"}],
    }
    for table in TABLE_SCHEMAS:
        rows = tables.get(table, default_lookups.get(table, []))
        write_table(output_dir / f"{table}.parquet", table, rows)
    return str(output_dir)


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` in the CSV exchange format."""
    df.toDF(*map(column_to_header, df.columns)).write.csv(
        path, **CSV_OPTIONS, nullValue=NULL_MARKER
    )


def write_csv_source(spark: SparkSession, data_dir: str, output_dir: Path) -> str:
    """Export all ten tables of an archive in the CSV exchange format."""
    for table, file_name in FILE_NAMES.items():
        df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(
            f"{data_dir}/{table}.parquet"
        )
        write_csv(df, str(output_dir / file_name))
    return str(output_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[Row]]:
    """Generate random tables with ties, nulls, duplicates, gaps, orphan keys and malformed text."""
    rng = random.Random(seed)
    driver_ids = [FOCUS_DRIVER_ID, 846, *range(1, 13), 2**40]
    tables: dict[str, list[Row]] = defaultdict(list)
    # The last driver, constructor 5 and status 4 appear in the fact tables but not in the lookups.
    tables["drivers"] = [
        {
            "driver_id": n,
            "forename": rng.choice(["Ana", "Édo"]),
            "surname": rng.choice(_SURNAMES),
        }
        for n in driver_ids[:-1]
    ]
    tables["constructors"] = [
        {"constructor_id": n, "name": name} for n, name in enumerate(_TEAMS, 1)
    ]
    tables["status_codes"] = [
        {"status_id": n, "status": s} for n, s in enumerate(_STATUSES, 1)
    ]
    races_per_year = {
        1979: 2,
        1982: 2,
        2014: 2,
        2015: 3,
        2016: 3,
        2023: 18,
        2025: 12,
        2026: 2,
        2027: 2,
    }
    race_ids = rng.sample(range(2**33, 2**33 + 999), sum(races_per_year.values()))
    for year, n_races in races_per_year.items():
        for _ in range(n_races):
            date = datetime.date(year, rng.randint(4, 9), rng.choice([1, 15]))
            round_number = rng.choice([1, 2, 12, 13, 20, 24, 25])
            race_row = race(
                race_ids.pop(),
                year,
                round=round_number,
                date=date,
                name=rng.choice(_RACES),
            )
            tables["races"].append(race_row)
            if year < 2027:
                _simulate_race(rng, tables, race_row["race_id"], driver_ids)
    _simulate_race(rng, tables, 404, driver_ids)

    for table, rows in tables.items():
        if "race_id" in COLUMN_TYPES[table] and table != "races":
            duplicate_rate = 0.01 if table == "lap_times" else 0.05
            rows += [
                row
                for row in rows
                if rng.random() < duplicate_rate
                for _ in range(rng.randint(1, 2))
            ]
        rng.shuffle(rows)
    return dict(tables)


def _simulate_race(
    rng: random.Random,
    tables: dict[str, list[Row]],
    race_id: int,
    driver_ids: list[int],
) -> None:
    def sample_value(default: Any, *edge_cases: Any) -> Any:
        return default if rng.random() < 0.85 else rng.choice(edge_cases)

    def sample_time_text() -> str | None:
        text = f"1:2{rng.randint(0, 1)}.{rng.choice([1, 250, 456, 999]):03}"
        value = sample_value(
            text,
            f" {text}\t",
            "59.5",
            "1:23",
            "1:02:03.456",
            "",
            f"{text}\nnote",
            "N/A",
        )
        return value if rng.random() < 0.7 else None

    entrant_ids = rng.sample(driver_ids, rng.randint(9, 13))
    n_laps = rng.choice([1, 4, 19, 20, 21, 70])
    neutralised_laps = {
        lap for start in rng.sample(range(20), 2) for lap in (start, start + 1)
    }
    slam_driver_id = rng.choice([FOCUS_DRIVER_ID, FOCUS_DRIVER_ID, 846, 1, None, None])
    for driver_id in entrant_ids:
        car_key = {"race_id": race_id, "driver_id": driver_id}
        is_slam_driver = driver_id == slam_driver_id
        for _ in range(sample_value(1, 0, 2)):
            entry = {**car_key, "constructor_id": sample_value(rng.randint(1, 4), 5, 1)}
            finish_position = 1 if is_slam_driver else rng.randint(1, 8)
            result = {
                "status_id": sample_value(1, 2, 3, 4),
                "grid": (
                    1 if is_slam_driver else sample_value(rng.randint(1, 8), 0, None)
                ),
                "position": sample_value(finish_position, None),
                "position_text": sample_value(
                    str(finish_position), *_EDGE_CASE_POSITIONS
                ),
                "points": rng.choice([0.0, 0.0, 0.5, 8.0, 25.0]),
                "rank": sample_value(rng.randint(1, 9), 0, None),
            }
            tables["results"].append({**entry, **result})
            session_times = {
                session: sample_time_text() for session in ("q1", "q2", "q3")
            }
            qualifying_position = sample_value(rng.randint(1, 5), None)
            tables["qualifying"].append(
                {**entry, "position": qualifying_position, **session_times}
            )
        first_lap, last_lap = (
            (1, n_laps)
            if is_slam_driver
            else (sample_value(1, 0, 2), sample_value(n_laps, 0, 1))
        )
        for lap in range(first_lap, last_lap + 1):
            if is_slam_driver:
                timing = {"position": 1, "milliseconds": 79_000 + rng.randint(0, 3)}
            else:
                lap_ms = 80_000 + 100 * rng.randint(0, 30)
                timing = {
                    "position": sample_value(rng.randint(1, 9), None, 30),
                    "milliseconds": sample_value(
                        lap_ms, lap_ms, lap_ms, None, 3_000_000_000
                    ),
                }
            if lap in neutralised_laps and timing["milliseconds"]:
                timing["milliseconds"] += 30_000
            if is_slam_driver or rng.random() < 0.97:
                tables["lap_times"].append(
                    {**car_key, "lap": lap, "time_text": sample_time_text(), **timing}
                )
        for stop in range(1, rng.randint(1, 4)):
            stop_ms = sample_value(rng.randint(17_000, 25_000), None)
            lap = rng.randint(1, n_laps + 1)
            tables["pit_stops"].append(
                {**car_key, "stop": stop, "lap": lap, "milliseconds": stop_ms}
            )
        if rng.random() < 0.3:
            tables["sprint_results"].append(
                {**car_key, "points": rng.choice([0.0, 8.0])}
            )
        if race_id % 5:
            tables["driver_standings"].append(
                {**car_key, "position": sample_value(rng.randint(1, 6), None)}
            )
