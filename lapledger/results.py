"""Race entries and per-driver career statistics: timeline, comebacks, form and streaks.

An *entry* is a result with a matching race, status and constructor. The race, team and driver
tables all grow with the archive, so no module gives them a broadcast hint. Spark broadcasts them
automatically while they are below its size threshold and uses a shuffle join above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger import schemas
from lapledger.algorithms import running_totals
from lapledger.settings import DEFAULT_SETTINGS, Settings
from lapledger.sql_terms import CAREER_WINDOW_SQL, ENTRIES_CTE, NAMES_CTE

# The sort key excludes the date, so a postponed race keeps its original position.
CAREER_ORDER = ["year", "round", "race_id", "result_id"]

# Target entries per task. Sorting this many takes about 50 MB.
TASK_ENTRIES = 250_000

# Removed from race names in chart labels.
RACE_SUFFIX = " Grand Prix"

# \z rather than $, which would also match before a trailing newline.
DIGITS = r"\A[0-9]+\z"

# All Unicode whitespace characters; the highest is U+3000.
SPACES = "".join(filter(str.isspace, map(chr, range(0x3001))))


def race_entries(
    spark: SparkSession, data_dir: str, results: DataFrame | None = None
) -> DataFrame:
    """Enrich results with race, status, team and outcome columns. Most jobs build on these rows.

    Pass `results` to process a new batch instead of the archived results.
    """
    if results is None:
        results = spark.read.schema(schemas.RESULTS_SCHEMA).parquet(
            f"{data_dir}/results.parquet"
        )
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")
    statuses = spark.read.schema(schemas.STATUS_CODES_SCHEMA).parquet(
        f"{data_dir}/status_codes.parquet"
    )
    teams = spark.read.schema(schemas.CONSTRUCTORS_SCHEMA).parquet(
        f"{data_dir}/constructors.parquet"
    )

    # Some seasons also set `position` for retired cars, so use `position_text` to detect finishes.
    position_text = F.col("position_text")
    is_classified = F.coalesce(position_text.rlike(DIGITS), F.lit(False))
    finish = F.when(is_classified, position_text.try_cast("int"))
    # Grid position 0 means a pit-lane start.
    grid = F.nullifzero("grid")
    return (
        results.join(races.withColumnRenamed("name", "race"), "race_id")
        .join(statuses, "status_id")
        .join(teams.withColumnRenamed("name", "team"), "constructor_id")
        .withColumns(
            {
                "classified": is_classified,
                "finish": finish,
                "gain": F.try_subtract(grid, finish),
                "grid": grid,
                "fastest_lap": F.col("rank").eqNullSafe(1),
                "won": position_text.eqNullSafe("1"),
            }
        )
        .drop("position_text", "rank")
    )


def result_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result with its race, status, team, finishing position and places gained."""
    key_cols = ["result_id", "race_id", "driver_id"]
    detail_cols = ["year", "round", "date", "race", "status", "team"]
    outcome_cols = [
        "classified",
        "finish",
        "grid",
        "gain",
        "points",
        "fastest_lap",
        "won",
    ]
    return race_entries(spark, data_dir).select(*key_cols, *detail_cols, *outcome_cols)


def scored_years(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the seasons that have results, along with the date of the latest result."""
    return (
        race_entries(spark, data_dir)
        .agg(F.collect_set("year").alias("years"), F.max("date").alias("through"))
        .select(F.explode("years").alias("year"), "through")
        .filter(F.col("year") >= settings.start_year)
    )


def driver_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's display name, and its last word as a short label."""
    drivers = spark.read.schema(schemas.DRIVERS_SCHEMA).parquet(
        f"{data_dir}/drivers.parquet"
    )
    name = F.concat("forename", F.lit(" "), "surname")
    last_word_pattern = rf"(?<![^{SPACES}])[^{SPACES}]++(?=[{SPACES}]*+\z)"
    return drivers.select(
        "driver_id",
        name.alias("driver"),
        F.regexp_substr(name, F.lit(last_word_pattern)).alias("last"),
    )


def race_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one short chart label per year and round, taken from the race with the lowest id."""
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")
    return races.groupBy("year", "round").agg(
        F.replace(F.min_by("name", "race_id"), F.lit(RACE_SUFFIX)).alias("race")
    )


def race_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's entries, numbered in calendar order. Points exclude sprints."""
    return number_entries(race_entries(spark, data_dir))


def number_entries(entries: DataFrame) -> DataFrame:
    """Build the `race_timeline` rows, sorting and numbering in parallel even within one driver."""
    detail_cols = ["race", "grid", "finish", "points", "status", "classified"]
    projected = entries.select("driver_id", *CAREER_ORDER, *detail_cols)
    numbered = _add_career_running_totals(projected)
    return numbered.select(
        "driver_id", "seq", "result_id", "year", "round", *detail_cols
    )


def _add_career_running_totals(entries: DataFrame, **measures: Column) -> DataFrame:
    """Add a per-driver row number `seq` and running totals of `measures`."""
    return running_totals(
        entries,
        ["driver_id"],
        CAREER_ORDER,
        task_rows=TASK_ENTRIES,
        seq=F.lit(1),
        **measures,
    )


def comebacks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each driver's largest grid-to-finish gains. A gain may be zero or negative."""
    return get_top_comebacks(race_entries(spark, data_dir), settings.top_comebacks)


def get_top_comebacks(entries: DataFrame, k: int) -> DataFrame:
    """Return the top `k` gains per driver. Spark applies the limit per task before the shuffle."""
    gain_window = Window.partitionBy("driver_id").orderBy(F.desc("gain"), *CAREER_ORDER)
    return (
        entries.filter(F.col("gain").isNotNull())
        .withColumn("place", F.row_number().over(gain_window))
        .filter(F.col("place") <= k)
        .select(
            "driver_id", "place", "result_id", "year", "race", "grid", "finish", "gain"
        )
    )


def driver_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's longest win, podium and finish streaks. Ties go to the earliest."""
    entries = race_entries(spark, data_dir).select(
        "driver_id", *CAREER_ORDER, "finish", "classified"
    )
    conditions = {
        "win": F.col("finish") == 1,
        "podium": F.col("finish") <= 3,
        "finish": F.col("classified"),
    }

    # Gaps and islands: entries in a streak share the same running count of breaks.
    break_flags = {
        f"{kind}_breaks": F.when(cond, 0).otherwise(1)
        for kind, cond in conditions.items()
    }
    numbered = _add_career_running_totals(entries, **break_flags)
    streak_ids = [
        F.when(cond, F.col(f"{kind}_breaks")).alias(kind)
        for kind, cond in conditions.items()
    ]
    streak = F.struct("length", "first_result_id", "last_result_id")
    return (
        numbered.unpivot(["driver_id", "seq", "result_id"], streak_ids, "kind", "run")
        .filter(F.col("run").isNotNull())
        .groupBy("driver_id", "kind", "run")
        .agg(
            F.count("*").alias("length"),
            F.min_by("result_id", "seq").alias("first_result_id"),
            F.max_by("result_id", "seq").alias("last_result_id"),
        )
        .groupBy("driver_id", "kind")
        .agg(F.max_by(streak, F.struct("length", -F.col("run"))).alias("longest"))
        .select("driver_id", "kind", "longest.*")
    )


def rolling_form(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    block_rows: int = 10_000,
) -> DataFrame:
    """Compute points, retirements and mean finish over a trailing window of a driver's entries.

    Each career is split into blocks of `block_rows` to bound the window partition size. The last
    entries of each block are copied into the next one as lookback rows.
    """
    entries = race_entries(spark, data_dir).select(
        "driver_id", *CAREER_ORDER, "points", "finish", "classified"
    )
    lookback = settings.form_entries - 1
    block_size = max(block_rows, settings.form_entries)

    primary_block = F.floor(F.col("seq") / block_size)
    blocks = F.sequence(primary_block, F.floor((F.col("seq") + lookback) / block_size))
    form_window = (
        Window.partitionBy("driver_id", "block")
        .orderBy("seq")
        .rowsBetween(-lookback, 0)
    )
    return (
        _add_career_running_totals(entries)
        .withColumn("block", F.explode(blocks))
        .withColumns(
            {
                "n": F.count("*").over(form_window).cast("int"),
                "points": F.sum("points").over(form_window),
                "dnf": F.count_if(~F.col("classified")).over(form_window).cast("int"),
                "avg_finish": F.avg("finish").over(form_window),
            }
        )
        .filter(F.col("block") == primary_block)
        .select(
            "result_id",
            "driver_id",
            "year",
            "round",
            "n",
            "points",
            "dnf",
            "avg_finish",
        )
    )


def retirement_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-finishes by decade and cause, to show how much finish rates depend on the era."""
    # The window runs after aggregation, so each partition has only one row per status code.
    decade_window = Window.partitionBy("decade")
    return (
        race_entries(spark, data_dir)
        .groupBy(
            (F.col("year") - F.pmod("year", 10)).alias("decade"), "status_id", "status"
        )
        .agg(
            F.count_if(~F.col("classified")).alias("dnf"), F.count("*").alias("entries")
        )
        .withColumn(
            "pct_of_dnf", F.try_divide("dnf", F.sum("dnf").over(decade_window)) * 100
        )
        .withColumn(
            "pct_of_entries", F.col("dnf") / F.sum("entries").over(decade_window) * 100
        )
        .filter(F.col("dnf") > 0)
        .drop("entries")
    )


# DuckDB reference queries that the tests use to verify job output at the default settings.

RESULT_ENTRIES_SQL = f"""
WITH {ENTRIES_CTE}
SELECT result_id, race_id, driver_id, year, round, date, race, status, team, classified, finish,
       grid, grid - finish AS gain, points, coalesce(rank = 1, false) AS fastest_lap,
       coalesce(position_text = '1', false) AS won
FROM entries"""

SCORED_YEARS_SQL = f"""
WITH {ENTRIES_CTE}
SELECT DISTINCT year, (SELECT max(date) FROM entries) AS through FROM entries WHERE year >= 2015"""

DRIVER_NAMES_SQL = f"WITH {NAMES_CTE} SELECT * FROM names"

RACE_LABELS_SQL = """
SELECT year, round, replace(name, ' Grand Prix', '') AS race FROM races
QUALIFY row_number() OVER (PARTITION BY year, round ORDER BY race_id) = 1"""

RACE_TIMELINE_SQL = f"""
WITH {ENTRIES_CTE}
SELECT driver_id, row_number() OVER ({CAREER_WINDOW_SQL}) AS seq, result_id, year, round, race, grid,
       finish, points, status, classified
FROM entries"""

COMEBACKS_SQL = f"""
WITH {ENTRIES_CTE}
SELECT driver_id,
       row_number() OVER (
           PARTITION BY driver_id ORDER BY grid - finish DESC, year, round, race_id, result_id
       )::INT AS place,
       result_id, year, race, grid, finish, grid - finish AS gain
FROM entries WHERE grid - finish IS NOT NULL QUALIFY place <= 8"""

DRIVER_STREAKS_SQL = f"""
WITH {ENTRIES_CTE},
numbered AS (SELECT *, row_number() OVER ({CAREER_WINDOW_SQL}) AS seq FROM entries),
hits AS (
    SELECT *, seq - row_number() OVER (PARTITION BY driver_id, kind ORDER BY seq) AS run
    FROM (SELECT *, 'win' AS kind FROM numbered WHERE finish = 1
          UNION ALL SELECT *, 'podium' FROM numbered WHERE finish <= 3
          UNION ALL SELECT *, 'finish' FROM numbered WHERE classified))
SELECT driver_id, kind, count(*) AS length, arg_min(result_id, seq) AS first_result_id,
       arg_max(result_id, seq) AS last_result_id
FROM hits GROUP BY driver_id, kind, run
QUALIFY row_number() OVER (PARTITION BY driver_id, kind ORDER BY count(*) DESC, min(seq)) = 1"""

ROLLING_FORM_SQL = f"""
WITH {ENTRIES_CTE}
SELECT result_id, driver_id, year, round, (count(*) OVER recent)::INT AS n,
       sum(points) OVER recent AS points,
       (count(*) FILTER (NOT classified) OVER recent)::INT AS dnf,
       avg(finish) OVER recent AS avg_finish
FROM entries WINDOW recent AS ({CAREER_WINDOW_SQL} ROWS 4 PRECEDING)"""

RETIREMENT_CAUSES_SQL = f"""
WITH {ENTRIES_CTE},
dated AS (SELECT *, year // 10 * 10 AS decade FROM entries),
decades AS (
    SELECT decade, count(*) AS all_entries, count(*) FILTER (NOT classified) AS all_dnf
    FROM dated GROUP BY decade)
SELECT decade, status_id, status, count(*) AS dnf, count(*) / all_dnf * 100 AS pct_of_dnf,
       count(*) / all_entries * 100 AS pct_of_entries
FROM dated JOIN decades USING (decade) WHERE NOT classified
GROUP BY decade, status_id, status, all_dnf, all_entries"""
