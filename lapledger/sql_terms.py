"""SQL fragments shared by the reference queries of several jobs.

Most jobs have a matching `*_SQL` constant: a naive DuckDB query that returns the same result at
the default settings, enumerating all pairs with no regard for scalability. The tests compare each
job's output against it. Nothing here is used when a job runs.
"""

from __future__ import annotations


def round_half_even_sql(expr: str, scale: int) -> str:
    """Build SQL that rounds the exact binary value of a double, as C's printf does."""
    return f"(printf('%.{scale}f', ({expr})::DOUBLE)::DOUBLE + 0)"


_WHITESPACE_CHARS = r"\s\x{0b}\x{85}\pZ"


def _parse_seconds_sql(expr: str) -> str:
    time_pattern = rf"^[{_WHITESPACE_CHARS}]*(?:([0-9]+):)?([0-9]+)\.([0-9]+)[{_WHITESPACE_CHARS}]*$"
    minutes, seconds, millis = (
        f"nullif(regexp_extract({expr}, '{time_pattern}', {group}), '')::DOUBLE"
        for group in (1, 2, 3)
    )
    return f"(coalesce({minutes}, 0) * 60 + {seconds}) + {millis} / 1000"


NAMES_CTE = f"""names AS (
    SELECT driver_id, forename || ' ' || surname AS driver,
           regexp_extract_all(forename || ' ' || surname, '[^{_WHITESPACE_CHARS}]+')[-1] AS last
    FROM drivers)"""

ENTRIES_CTE = """entries AS (
    SELECT result_id, race_id, driver_id, constructor_id, status_id, year, round, date,
           races.name AS race, status, constructors.name AS team,
           position, position_text, points, rank, nullif(grid, 0) AS grid,
           coalesce(regexp_full_match(position_text, '[0-9]+'), false) AS classified,
           CASE WHEN classified THEN try_cast(position_text AS INT) END AS finish
    FROM results
    JOIN races USING (race_id)
    JOIN status_codes USING (status_id)
    JOIN constructors USING (constructor_id))"""

SEATS_CTE = f"""{ENTRIES_CTE}, seats AS (
    SELECT race_id, driver_id, year, constructor_id FROM entries
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY result_id) = 1)"""

CAREER_WINDOW_SQL = "PARTITION BY driver_id ORDER BY year, round, race_id, result_id"

LEDGER_CTE = """ledger AS (
    SELECT year, round, race_id, driver_id, points, is_sprint
    FROM (SELECT race_id, driver_id, points, false AS is_sprint FROM results
          UNION ALL SELECT race_id, driver_id, points, true FROM sprint_results)
    JOIN races USING (race_id))"""

PIT_LAPS_CTE = "pit_laps AS (SELECT DISTINCT race_id, driver_id, lap, true AS pitted FROM pit_stops)"

# Deduplicated laps, with flags for a pit stop on that lap and on the previous one (lap - 1).
DISTINCT_LAPS_CTE = f"""{PIT_LAPS_CTE}, distinct_laps AS (
    SELECT l.*, now.pitted IS NOT NULL AS pit_in, earlier.pitted IS NOT NULL AS after_stop
    FROM (SELECT DISTINCT race_id, driver_id, lap, position, milliseconds FROM lap_times) l
    LEFT JOIN pit_laps now USING (race_id, driver_id, lap)
    LEFT JOIN pit_laps earlier
      ON (earlier.race_id, earlier.driver_id, earlier.lap) = (l.race_id, l.driver_id, l.lap - 1))"""

QUALIFYING_TIMES_CTE = f"""times AS (
    SELECT qualify_id, race_id, year, constructor_id, driver_id, position,
           {_parse_seconds_sql("q1")} AS q1s, {_parse_seconds_sql("q2")} AS q2s, {_parse_seconds_sql("q3")} AS q3s,
           least(q1s, q2s, q3s) AS best
    FROM qualifying JOIN races USING (race_id))"""

PAIRS_CTE = f"""{QUALIFYING_TIMES_CTE}, pairs AS (
    SELECT own.*, mate.qualify_id AS mate_qualify_id, mate.driver_id AS mate_id,
           mate.position AS mate_position, coalesce(mate.position > own.position, false) AS ahead,
           mate.q1s AS m1s, mate.q2s AS m2s, mate.q3s AS m3s, mate.best AS m_best
    FROM times own JOIN times mate USING (race_id, constructor_id)
    WHERE own.driver_id != mate.driver_id)"""
