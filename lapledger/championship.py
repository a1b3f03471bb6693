"""Cumulative season points, championship standings and title counts.

Every season window operates on one row per calendar round, even if several races share a round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger import schemas
from lapledger.algorithms import as_of_join, connected_components
from lapledger.results import RACE_LABELS_SQL, RACE_SUFFIX
from lapledger.schemas import CAR_KEY, DRIVER_SEASON_KEY, TEAM_KEY, TEAM_SEASON_KEY
from lapledger.settings import DEFAULT_SETTINGS, Settings
from lapledger.sql_terms import LEDGER_CTE
from lapledger.storage import ensure_checkpoint_dir


def points_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union race and sprint points into the base table for all championship totals."""
    results = spark.read.schema(schemas.RESULTS_SCHEMA).parquet(
        f"{data_dir}/results.parquet"
    )
    sprints = spark.read.schema(schemas.SPRINTS_SCHEMA).parquet(
        f"{data_dir}/sprint_results.parquet"
    )
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")
    return (
        results.select(*CAR_KEY, "points", F.lit(False).alias("is_sprint"))
        .union(sprints.select(*CAR_KEY, "points", F.lit(True)))
        .join(races, "race_id")
        .select("year", "round", *CAR_KEY, "points", "is_sprint")
    )


def running_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum race and sprint points per round, with a running total per driver and season."""
    return (
        points_ledger(spark, data_dir)
        .groupBy(*DRIVER_SEASON_KEY, "round")
        .agg(F.sum("points").alias("points"))
        .withColumn(
            "cum",
            F.sum("points").over(
                Window.partitionBy(*DRIVER_SEASON_KEY).orderBy("round")
            ),
        )
    )


def dense_running_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's running total per round, forward-filling missed and future rounds."""
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")
    # Safe to broadcast: one row per year, regardless of archive size.
    calendars = F.broadcast(
        races.groupBy("year").agg(F.collect_set("round").alias("rounds"))
    )

    points = F.zeroifnull(F.col("scored")[F.col("round")])
    cumulative_window = Window.partitionBy(*DRIVER_SEASON_KEY).orderBy("round")
    return (
        points_ledger(spark, data_dir)
        .groupBy(*DRIVER_SEASON_KEY, "round")
        .agg(F.sum("points").alias("points"))
        .groupBy(*DRIVER_SEASON_KEY)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("round", "points"))).alias(
                "scored"
            )
        )
        .join(calendars, "year")
        .withColumn("round", F.explode("rounds"))
        .select(
            *DRIVER_SEASON_KEY,
            "round",
            F.sum(points).over(cumulative_window).alias("cum"),
        )
    )


def title_fight(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each title contender's cumulative points for one season as arrays aligned by round."""
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")
    drivers = spark.read.schema(schemas.DRIVERS_SCHEMA).parquet(
        f"{data_dir}/drivers.parquet"
    )
    return build_contender_series(
        points_ledger(spark, data_dir), races, drivers, settings
    )


def build_contender_series(
    ledger: DataFrame, races: DataFrame, drivers: DataFrame, settings: Settings
) -> DataFrame:
    """Build the `title_fight` result. A contender's label defaults to their surname."""
    in_season = F.col("year") == settings.title_year
    is_contender = F.col("driver_id").isin(*settings.contenders)
    contender_points = (
        ledger.filter(in_season & is_contender)
        .groupBy("driver_id", "round")
        .agg(F.sum("points").alias("points"))
        .groupBy("driver_id")
        .agg(F.sort_array(F.collect_list(F.struct("round", "points"))).alias("scored"))
    )
    calendar = (
        races.filter(in_season)
        .groupBy("round")
        .agg(F.replace(F.min_by("name", "race_id"), F.lit(RACE_SUFFIX)).alias("race"))
        .agg(F.sort_array(F.collect_list(F.struct("round", "race"))).alias("calendar"))
    )

    def sum_points_through(round_number: Column) -> Column:
        round_points = F.filter("scored", lambda entry: entry["round"] <= round_number)[
            "points"
        ]
        return F.zeroifnull(
            F.aggregate(round_points, F.lit(0.0), lambda acc, points: acc + points)
        )

    contenders = F.lit(list(settings.contenders)).cast("array<bigint>")
    labels = F.lit(list(settings.contender_labels)).cast("array<string>")
    return (
        calendar.select("*", F.posexplode(contenders).alias("earlier", "driver_id"))
        .join(contender_points, "driver_id", "left")
        .join(drivers.filter(is_contender), "driver_id", "left")
        .select(
            (F.col("earlier") + 1).alias("slot"),
            "driver_id",
            F.coalesce(F.get(labels, "earlier"), "surname").alias("driver"),
            (F.col("driver_id") == settings.focus).alias("is_focus"),
            F.col("calendar.round").alias("rounds"),
            F.col("calendar.race").alias("races"),
            F.transform("calendar.round", sum_points_through).alias("cum"),
        )
    )


def final_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published championship standings for each season."""
    standings = spark.read.schema(schemas.STANDINGS_SCHEMA).parquet(
        f"{data_dir}/driver_standings.parquet"
    )
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")
    return get_latest_standings(standings, races)


def get_latest_standings(standings: DataFrame, races: DataFrame) -> DataFrame:
    """Filter standings to each season's latest available round, including unfinished seasons."""
    # Safe to broadcast: one row per year, regardless of archive size.
    latest_rounds = F.broadcast(
        standings.select("race_id")
        .distinct()
        .join(races, "race_id")
        .groupBy("year")
        .agg(F.max("round").alias("round"))
    )
    latest_races = races.join(latest_rounds, ["year", "round"], "left_semi")
    return standings.join(latest_races, "race_id").select(
        "standing_id", "year", "round", *CAR_KEY, "position"
    )


def champion_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each champion's title count and winning years."""
    return count_titles(final_standings(spark, data_dir))


def count_titles(standings: DataFrame) -> DataFrame:
    """Build the `champion_years` result. An unfinished season's leader counts as its champion."""
    # A driver may win several championships in one year.
    repeated_year = F.array_repeat("year", F.col("count").cast("int"))
    return (
        standings.filter(F.col("position") == 1)
        .groupBy(*DRIVER_SEASON_KEY)
        .count()
        .groupBy("driver_id")
        .agg(
            F.sum("count").alias("titles"),
            F.flatten(F.sort_array(F.collect_list(repeated_year))).alias("years"),
        )
    )


def standings_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize championship positions and rounds led per driver and season.

    If a driver has several standings rows for one round, their best position is used.
    """
    standings = spark.read.schema(schemas.STANDINGS_SCHEMA).parquet(
        f"{data_dir}/driver_standings.parquet"
    )
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")

    round_led = F.when(F.col("place") == 1, F.col("round"))
    return (
        standings.filter(F.col("position").isNotNull())
        .join(races, "race_id")
        .groupBy(*DRIVER_SEASON_KEY, "round")
        .agg(F.min("position").alias("place"))
        .groupBy(*DRIVER_SEASON_KEY)
        .agg(
            F.count("*").alias("rounds_listed"),
            F.count(round_led).alias("rounds_led"),
            F.min(round_led).alias("first_round_led"),
            F.max(round_led).alias("last_round_led"),
            F.min_by("place", "round").alias("first_place"),
            F.min("place").alias("best_place"),
            F.max("place").alias("worst_place"),
            F.max_by("place", "round").alias("last_place"),
        )
    )


def race_championships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the championship ID, year, round and date of each race with results or standings.

    The source has no championship column. Championships are inferred as connected components of
    races in the same year, linked by shared constructors and identified by their lowest race ID.
    """
    results = spark.read.schema(schemas.RESULTS_SCHEMA).parquet(
        f"{data_dir}/results.parquet"
    )
    standings = spark.read.schema(schemas.STANDINGS_SCHEMA).parquet(
        f"{data_dir}/driver_standings.parquet"
    )
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")
    teams = spark.read.schema(schemas.CONSTRUCTORS_SCHEMA).parquet(
        f"{data_dir}/constructors.parquet"
    )
    ensure_checkpoint_dir(spark)

    # Edges to each team's lowest race ID of the year give the same components as all-pairs edges.
    # Checkpointing `first_races` gives it a separate join shuffle, so AQE can split skewed teams.
    team_entries = (
        results.select(*TEAM_KEY)
        .join(teams, "constructor_id", "left_semi")
        .join(races.select("race_id", "year"), "race_id")
    )
    first_races = (
        team_entries.groupBy(*TEAM_SEASON_KEY)
        .agg(F.min("race_id").alias("opener"))
        .checkpoint()
    )
    components = connected_components(
        team_entries.join(first_races, TEAM_SEASON_KEY).select("race_id", "opener")
    )
    return (
        results.select("race_id")
        .union(standings.select("race_id"))
        .distinct()
        .join(races.drop("name"), "race_id")
        .join(components.toDF("race_id", "championship_id"), "race_id", "left")
        .withColumn("championship_id", F.coalesce("championship_id", "race_id"))
        .checkpoint()
    )


def standings_before_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each result to the championship standings as of the start of its race day.

    Uses the championship's latest standings snapshot from a strictly earlier date, so a postponed
    race may match a later round's snapshot. Ties on date are broken by highest round, then highest
    race ID. A driver missing from that snapshot gets a null `position`, even if they appear in
    older snapshots.
    """
    results = spark.read.schema(schemas.RESULTS_SCHEMA).parquet(
        f"{data_dir}/results.parquet"
    )
    standings = spark.read.schema(schemas.STANDINGS_SCHEMA).parquet(
        f"{data_dir}/driver_standings.parquet"
    )
    championship_races = race_championships(spark, data_dir)

    snapshot_struct = F.struct(
        "round",
        F.col("race_id").alias("table_race_id"),
        F.col("date").alias("table_date"),
        "leader_id",
    )
    snapshots = (
        standings.groupBy("race_id")
        .agg(
            F.min(F.when(F.col("position") == 1, F.col("driver_id"))).alias("leader_id")
        )
        .join(championship_races, "race_id")
        .withColumn("table", snapshot_struct)
    )
    pre_race_snapshots = as_of_join(
        championship_races, snapshots, ["championship_id"], "date", "table"
    )
    positions = standings.groupBy(
        F.col("race_id").alias("table_race_id"), "driver_id"
    ).agg(F.min("position").alias("position"))
    return (
        results.select("result_id", *CAR_KEY)
        .join(pre_race_snapshots.select("race_id", "date", "table.*"), "race_id")
        .join(positions, ["table_race_id", "driver_id"], "left")
        .select(
            "result_id",
            *CAR_KEY,
            "date",
            "table_race_id",
            "table_date",
            "position",
            "leader_id",
        )
    )


def standings_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild standings from points after each race and reconcile them with published standings.

    The archive has no tie-break data, so drivers tied on points may have any position from
    `best_place` to `worst_place`.
    """
    standings = spark.read.schema(schemas.STANDINGS_SCHEMA).parquet(
        f"{data_dir}/driver_standings.parquet"
    )
    championship_races = race_championships(spark, data_dir)

    rounds = championship_races.groupBy("championship_id").agg(
        F.collect_set("round").alias("rounds")
    )
    cumulative_window = Window.partitionBy("championship_id", "driver_id").orderBy(
        "round"
    )
    # Each window partition is bounded by the number of drivers in one championship.
    rank_window = Window.partitionBy("championship_id", "round").orderBy(
        F.desc("points")
    )
    round_standings = (
        points_ledger(spark, data_dir)
        .join(championship_races.select("race_id", "championship_id"), "race_id")
        .groupBy("championship_id", "driver_id", "round")
        .agg(F.sum("points").alias("points"))
        .groupBy("championship_id", "driver_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("round", "points"))).alias(
                "scored"
            )
        )
        .join(rounds, "championship_id")
        .withColumn("round", F.explode("rounds"))
        .withColumn(
            "points", F.sum(F.col("scored")[F.col("round")]).over(cumulative_window)
        )
        .filter(F.col("points").isNotNull())
        .withColumn("best_place", F.rank().over(rank_window))
        .withColumn("worst_place", F.count("*").over(rank_window).cast("int"))
    )
    metric_cols = ["points", "best_place", "worst_place"]
    rebuilt = championship_races.join(
        round_standings, ["championship_id", "round"]
    ).select(*CAR_KEY, *metric_cols)

    published = standings.groupBy(*CAR_KEY).agg(F.min("position").alias("published"))
    verdict = (
        F.when(F.col("published").isNull(), "unpublished")
        .when(F.col("points").isNull(), "unsupported")
        .when(
            F.col("published").between(F.col("best_place"), F.col("worst_place")),
            "agree",
        )
        .otherwise("differ")
    )
    return (
        rebuilt.join(published, CAR_KEY, "full")
        .join(championship_races, "race_id")
        .select(*CAR_KEY, "championship_id", "year", "round", *metric_cols, "published")
        .withColumn("verdict", verdict)
    )


# DuckDB reference queries, used by the tests to validate job output at the default settings.

POINTS_LEDGER_SQL = f"WITH {LEDGER_CTE} SELECT * FROM ledger"

RUNNING_POINTS_SQL = f"""
WITH {LEDGER_CTE}
SELECT year, driver_id, round, sum(points) AS points,
       sum(sum(points)) OVER (PARTITION BY year, driver_id ORDER BY round) AS cum
FROM ledger GROUP BY year, driver_id, round"""

DENSE_RUNNING_POINTS_SQL = f"""
WITH {LEDGER_CTE}
SELECT year, driver_id, calendar.round,
       coalesce(sum(points) FILTER (ledger.round <= calendar.round), 0) AS cum
FROM ledger JOIN (SELECT DISTINCT year, round FROM races) calendar USING (year)
GROUP BY year, driver_id, calendar.round"""

TITLE_FIGHT_SQL = f"""
WITH {LEDGER_CTE},
contenders(slot, driver_id) AS (VALUES (1, 830::BIGINT), (2, 846), (3, 857)),
series AS (
    SELECT slot, round, race,
           (SELECT coalesce(sum(points), 0) FROM ledger
            WHERE year = 2025 AND driver_id = c.driver_id AND round <= labels.round) AS cum
    FROM contenders c, ({RACE_LABELS_SQL}) labels WHERE year = 2025),
lists AS (
    SELECT slot, list(round ORDER BY round) AS rounds, list(race ORDER BY round) AS labels,
           list(cum ORDER BY round) AS cum
    FROM series GROUP BY slot)
SELECT slot, driver_id, surname AS driver, driver_id = 830 AS is_focus,
       coalesce(rounds, []) AS rounds, coalesce(labels, []) AS races, coalesce(cum, []) AS cum
FROM contenders LEFT JOIN drivers USING (driver_id) LEFT JOIN lists USING (slot)"""

FINAL_STANDINGS_SQL = """
SELECT standing_id, year, round, race_id, driver_id, position
FROM driver_standings JOIN races USING (race_id)
QUALIFY round = max(round) OVER (PARTITION BY year)"""

CHAMPION_YEARS_SQL = f"""
SELECT driver_id, count(*) AS titles, list(year ORDER BY year) AS years
FROM ({FINAL_STANDINGS_SQL}) WHERE position = 1 GROUP BY driver_id"""

STANDINGS_PROGRESS_SQL = """
SELECT year, driver_id, count(*) AS rounds_listed, count(*) FILTER (place = 1) AS rounds_led,
       min(round) FILTER (place = 1) AS first_round_led,
       max(round) FILTER (place = 1) AS last_round_led,
       first(place ORDER BY round) AS first_place,
       min(place) AS best_place, max(place) AS worst_place, last(place ORDER BY round) AS last_place
FROM (SELECT year, driver_id, round, min(position) AS place
      FROM driver_standings JOIN races USING (race_id) GROUP BY year, driver_id, round)
WHERE place IS NOT NULL GROUP BY year, driver_id"""

_CHAINS = """entered AS (
    SELECT DISTINCT year, constructor_id, race_id
    FROM results JOIN races USING (race_id) JOIN constructors USING (constructor_id)),
links AS (
    SELECT DISTINCT a.race_id, b.race_id AS next_id
    FROM entered a JOIN entered b USING (year, constructor_id)),
reach(race_id, other_id) AS (
    SELECT race_id, race_id FROM races
    UNION SELECT reach.race_id, next_id FROM reach JOIN links ON links.race_id = other_id),
chains AS (SELECT race_id, min(other_id) AS championship_id FROM reach GROUP BY race_id)"""

STANDINGS_BEFORE_RACE_SQL = f"""
WITH RECURSIVE {_CHAINS},
held AS (SELECT * FROM races JOIN chains USING (race_id)),
in_force AS (
    SELECT now.race_id, earlier.race_id AS table_race_id, earlier.date AS table_date
    FROM held now JOIN held earlier USING (championship_id)
    WHERE earlier.date < now.date AND earlier.race_id IN (SELECT race_id FROM driver_standings)
    QUALIFY row_number() OVER (PARTITION BY now.race_id ORDER BY earlier.date DESC,
                               earlier.round DESC, earlier.race_id DESC) = 1)
SELECT result_id, race_id, driver_id, date, table_race_id, table_date,
       (SELECT min(s.position) FROM driver_standings s
        WHERE s.race_id = table_race_id AND s.driver_id = results.driver_id) AS position,
       (SELECT min(s.driver_id) FROM driver_standings s
        WHERE s.race_id = table_race_id AND s.position = 1) AS leader_id
FROM results JOIN races USING (race_id) LEFT JOIN in_force USING (race_id)"""

RACE_CHAMPIONSHIPS_SQL = f"""
WITH RECURSIVE {_CHAINS}
SELECT race_id, year, round, date, championship_id FROM races JOIN chains USING (race_id)
WHERE race_id IN (SELECT race_id FROM results UNION SELECT race_id FROM driver_standings)"""

STANDINGS_REBUILD_SQL = f"""
WITH RECURSIVE {LEDGER_CTE},
{_CHAINS},
held AS (
    SELECT race_id, championship_id, year, round FROM races JOIN chains USING (race_id)
    WHERE race_id IN (SELECT race_id FROM results UNION SELECT race_id FROM driver_standings)),
rebuilt AS (
    SELECT held.race_id, driver_id, sum(points) AS points,
           (rank() OVER by_points)::INT AS best_place, (count(*) OVER by_points)::INT AS worst_place
    FROM held JOIN (FROM ledger JOIN chains USING (race_id)) award USING (championship_id)
    WHERE award.round <= held.round GROUP BY held.race_id, driver_id
    WINDOW by_points AS (PARTITION BY held.race_id ORDER BY sum(points) DESC)),
listed AS (SELECT race_id, driver_id, min(position) AS published FROM driver_standings GROUP BY ALL)
SELECT race_id, driver_id, championship_id, year, round, points, best_place, worst_place, published,
       CASE WHEN published IS NULL THEN 'unpublished' WHEN points IS NULL THEN 'unsupported'
            WHEN published BETWEEN best_place AND worst_place THEN 'agree' ELSE 'differ'
       END AS verdict
FROM rebuilt FULL JOIN listed USING (race_id, driver_id) JOIN held USING (race_id)"""
