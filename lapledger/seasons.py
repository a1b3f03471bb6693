"""Driver and team season summaries, and the underlying race weekend fact table.

The aggregates that make up a summary are already co-partitioned, so they are sort-merge joined
without another shuffle. A broadcast would only add a stage, and its size grows with the archive.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger import laps, qualifying, schemas
from lapledger.algorithms import round_half_even
from lapledger.laps import LAPS_LED_SHARE_SQL, PLACES_MOVED_SQL
from lapledger.qualifying import (
    QUALIFYING_GAP_SQL,
    QUALIFYING_SUMMARY_SQL,
    TEAMMATE_H2H_SQL,
)
from lapledger.results import DIGITS, driver_names, race_entries
from lapledger.schemas import CAR_KEY, DRIVER_SEASON_KEY, TEAM_KEY, TEAM_SEASON_KEY
from lapledger.settings import DEFAULT_SETTINGS, Settings
from lapledger.sql_terms import (
    DISTINCT_LAPS_CTE,
    ENTRIES_CTE,
    SEATS_CTE,
    round_half_even_sql,
)
from lapledger.storage import ensure_checkpoint_dir, publish_version, new_scratch_path


def sprint_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's total sprint points per season."""
    sprints = spark.read.schema(schemas.SPRINTS_SCHEMA).parquet(
        f"{data_dir}/sprint_results.parquet"
    )
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")
    return (
        sprints.join(races, "race_id")
        .groupBy(*DRIVER_SEASON_KEY)
        .agg(F.sum("points").alias("sprint_points"))
    )


def season_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's wins, podiums, poles, retirements, points and averages per season."""
    return summarise_results(race_entries(spark, data_dir))


def summarise_results(entries: DataFrame) -> DataFrame:
    """Aggregate entries into `season_results` rows. `team` lists every team the driver drove for."""
    decimal_places = {"finish_rate": 1, "avg_grid": 2, "avg_finish": 2}
    return (
        entries.groupBy(*DRIVER_SEASON_KEY)
        .agg(
            F.array_join(F.sort_array(F.collect_set("team")), " / ").alias("team"),
            F.count("*").alias("races"),
            F.count_if(F.col("finish") == 1).alias("wins"),
            F.count_if(F.col("finish") <= 3).alias("podiums"),
            # A pole is a start from the first grid slot, regardless of who qualified fastest.
            F.count_if(F.col("grid") == 1).alias("poles"),
            F.count_if(~F.col("classified")).alias("dnf"),
            F.count_if("fastest_lap").alias("fastest_laps"),
            F.sum("points").alias("race_points"),
            (F.count_if("classified") / F.count("*") * 100).alias("finish_rate"),
            F.avg("grid").alias("avg_grid"),
            F.avg("finish").alias("avg_finish"),
            F.zeroifnull(F.sum("gain")).alias("net_gain"),
        )
        .withColumns(
            {
                name: round_half_even(F.col(name), n)
                for name, n in decimal_places.items()
            }
        )
    )


def season_table(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Build a table of result, sprint, lap and teammate metrics per driver and season.

    The table is published to `output`, replacing the previous build, then read back and returned.
    """
    ensure_checkpoint_dir(spark)
    year_filter = F.col("year") >= settings.start_year
    # Checkpoint the lap totals, which feed both the driver metrics and the season's lead lap total.
    # The other aggregates run concurrently with that single scan of the laps.
    with ThreadPoolExecutor() as pool:
        flagged_laps = laps.flagged_laps(spark, data_dir, settings)
        lap_totals_future = pool.submit(laps.season_lap_totals(flagged_laps).checkpoint)
        entries = race_entries(spark, data_dir).filter(year_filter)
        race_summary_future = pool.submit(summarise_results(entries).checkpoint)
        sessions = qualifying.read_qualifying_rows(spark, data_dir).filter(year_filter)
        quali_summary = summarise_qualifying(
            sessions, driver_names(spark, data_dir)
        ).checkpoint()

    sprints = sprint_points(spark, data_dir)
    table = combine_seasons(
        race_summary_future.result(), sprints, quali_summary, lap_totals_future.result()
    )
    with publish_version(
        spark, output or new_scratch_path(spark, "season-table")
    ) as path:
        table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def summarise_qualifying(sessions: DataFrame, names: DataFrame) -> DataFrame:
    """Aggregate qualifying positions, head-to-head records and median gaps per driver and season."""
    gaps = qualifying.compute_weekend_gaps(qualifying.join_fastest_teammate(sessions))
    return (
        sessions.groupBy(*DRIVER_SEASON_KEY)
        .agg(
            F.count_if(F.col("position") == 1).alias("fastest_quali"),
            F.avg("position").alias("avg_quali"),
        )
        .join(
            qualifying.summarise_teammate_records(sessions, names).hint("merge"),
            DRIVER_SEASON_KEY,
            "left",
        )
        .join(
            qualifying.compute_median_gaps(gaps).hint("merge"),
            DRIVER_SEASON_KEY,
            "left",
        )
    )


def combine_seasons(
    race_summary: DataFrame,
    sprints: DataFrame,
    quali_summary: DataFrame,
    lap_totals: DataFrame,
) -> DataFrame:
    """Build `season_table` rows by joining the aggregates to the `season_results` in `race_summary`.

    `lap_totals` must include every driver who led a lap, since season totals are derived from it.
    """
    # Safe to broadcast: one row per year, regardless of archive size.
    lead_laps = lap_totals.groupBy("year").agg(
        F.sum("laps_led").alias("season_lead_laps")
    )
    lap_count_cols = ["laps_led", "season_lead_laps", "gained", "lost"]
    return (
        race_summary.join(sprints.hint("merge"), DRIVER_SEASON_KEY, "left")
        .join(quali_summary.hint("merge"), DRIVER_SEASON_KEY, "left")
        .join(lap_totals.hint("merge"), DRIVER_SEASON_KEY, "left")
        .join(F.broadcast(lead_laps), "year", "left")
        .fillna(
            0,
            [
                "sprint_points",
                "fastest_quali",
                "h2h_n",
                "h2h_won",
                "gap_n",
                *lap_count_cols,
            ],
        )
        .withColumn(
            "share", F.zeroifnull(F.try_divide("laps_led", "season_lead_laps") * 100)
        )
        .withColumn("ratio", F.try_divide("gained", "lost"))
        .select(
            *DRIVER_SEASON_KEY,
            "team",
            "races",
            "wins",
            "podiums",
            "poles",
            "fastest_quali",
            (F.col("race_points") + F.col("sprint_points")).alias("points"),
            "race_points",
            "sprint_points",
            "dnf",
            "finish_rate",
            "avg_grid",
            "avg_finish",
            round_half_even(F.col("avg_quali"), 2).alias("avg_quali"),
            "net_gain",
            "fastest_laps",
            "laps_led",
            "season_lead_laps",
            round_half_even(F.col("share"), 1).alias("pct_laps_led"),
            "gained",
            "lost",
            round_half_even(F.col("ratio"), 2).alias("gain_ratio"),
            "h2h_n",
            "h2h_won",
            "h2h_pct",
            F.coalesce("teammates", F.array()).alias("teammates"),
            round_half_even(F.col("gap_median"), 3).alias("quali_gap_s"),
            F.col("gap_n").alias("quali_gap_n"),
            round_half_even(F.col("gap_best_median"), 3).alias("quali_gap_best_s"),
        )
    )


def season_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each driver's metrics for the first and second half of every season."""
    sprints = spark.read.schema(schemas.SPRINTS_SCHEMA).parquet(
        f"{data_dir}/sprint_results.parquet"
    )
    lap_times = spark.read.schema(schemas.LAP_TIMES_SCHEMA).parquet(
        f"{data_dir}/lap_times.parquet"
    )
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")
    year_filter = F.col("year") >= settings.start_year

    entries = race_entries(spark, data_dir).filter(year_filter)
    lead_lap_counts = (
        lap_times.filter(F.col("position") == 1)
        .groupBy(*CAR_KEY)
        .agg(F.count("*").alias("lead_rows"))
    )
    halves = aggregate_season_segments(
        entries, sprints, lead_lap_counts, races.filter(year_filter), settings.segments
    )
    return halves.filter(F.col("entered")).drop("entered")


def aggregate_season_segments(
    entries: DataFrame,
    sprints: DataFrame,
    lead_lap_counts: DataFrame,
    races: DataFrame,
    segments: Sequence[tuple[int, int]],
) -> DataFrame:
    """Aggregate by driver, season and round range, numbered in `half`. Points include sprints.

    `lead_lap_counts` holds `lead_rows` per car. A range the driver missed still gets a row, and
    `entered` indicates whether they had any entry that season.
    """
    sprint_and_lap_rows = (
        sprints.select(*CAR_KEY, "points")
        .unionByName(
            lead_lap_counts.select(*CAR_KEY, "lead_rows"), allowMissingColumns=True
        )
        .join(races.select("race_id", "year", "round"), "race_id")
    )
    round_ranges = F.posexplode(F.lit([list(rounds) for rounds in segments]))
    in_segment = F.col("round").between(F.col("rounds")[0], F.col("rounds")[1])
    finish = F.when(in_segment, F.col("finish"))
    decimal_places = {"points": 1, "avg_finish": 2, "avg_grid": 2}
    return (
        entries.unionByName(sprint_and_lap_rows, allowMissingColumns=True)
        .select("*", round_ranges.alias("earlier", "rounds"))
        .groupBy(*DRIVER_SEASON_KEY, (F.col("earlier") + 1).alias("half"))
        .agg(
            F.count(F.when(in_segment, F.col("result_id"))).alias("races"),
            F.count_if(finish == 1).alias("wins"),
            F.count_if(finish <= 3).alias("podiums"),
            F.count_if(in_segment & ~F.col("classified")).alias("dnf"),
            F.zeroifnull(F.sum(F.when(in_segment, F.col("points")))).alias("points"),
            F.avg(finish).alias("avg_finish"),
            F.avg(F.when(in_segment, F.col("grid"))).alias("avg_grid"),
            F.zeroifnull(F.sum(F.when(in_segment, F.col("lead_rows")))).alias(
                "laps_led"
            ),
            (F.count("result_id") > 0).alias("entered"),
        )
        .withColumns(
            {
                name: round_half_even(F.col(name), n)
                for name, n in decimal_places.items()
            }
        )
    )


def season_trends(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each driver's year-over-year change in win rate and teammate head-to-head rate.

    A falling win rate with a stable head-to-head suggests that the car declined, not the driver.
    Both changes are null if the driver missed the previous season.
    """
    year_filter = F.col("year") >= settings.start_year
    entries = race_entries(spark, data_dir).filter(year_filter)
    sessions = qualifying.read_qualifying_rows(spark, data_dir).filter(year_filter)

    positions = (
        qualifying.repartition_by_race(sessions)
        .groupBy("year", *TEAM_KEY, "driver_id", "position")
        .count()
    )
    # Each window partition has one row per year.
    prev_year_window = (
        Window.partitionBy("driver_id").orderBy("year").rangeBetween(-1, -1)
    )
    return (
        entries.groupBy(*DRIVER_SEASON_KEY)
        .agg((F.count_if(F.col("finish") == 1) / F.count("*") * 100).alias("win_pct"))
        .join(
            qualifying.count_head_to_head(positions).hint("merge"),
            DRIVER_SEASON_KEY,
            "left",
        )
        .select(
            *DRIVER_SEASON_KEY,
            "win_pct",
            (F.col("h2h_won") / F.col("h2h_n") * 100).alias("h2h_pct"),
        )
        .withColumn(
            "win_change", F.col("win_pct") - F.max("win_pct").over(prev_year_window)
        )
        .withColumn(
            "h2h_change", F.col("h2h_pct") - F.max("h2h_pct").over(prev_year_window)
        )
    )


def team_season_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate driver results, sprints and laps per team and season.

    Sprint and lap rows have no team, so they are attributed to the team of the car's first entry.
    """
    sprints = spark.read.schema(schemas.SPRINTS_SCHEMA).parquet(
        f"{data_dir}/sprint_results.parquet"
    )
    lap_times = spark.read.schema(schemas.LAP_TIMES_SCHEMA).parquet(
        f"{data_dir}/lap_times.parquet"
    )
    entries = race_entries(spark, data_dir)

    lead_lap_counts = lap_times.filter(F.col("position") == 1).groupBy(*CAR_KEY).count()
    sprint_and_lap_rows = sprints.select(*CAR_KEY, "points").unionByName(
        lead_lap_counts, allowMissingColumns=True
    )
    sprint_and_lap_totals = (
        entries.groupBy(*CAR_KEY, "year")
        .agg(F.min_by("constructor_id", "result_id").alias("constructor_id"))
        .join(sprint_and_lap_rows, CAR_KEY)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(F.sum("points").alias("sprint_points"), F.sum("count").alias("laps_led"))
    )
    return (
        entries.groupBy(*TEAM_SEASON_KEY, "team")
        .agg(
            F.count("*").alias("entries"),
            F.count_distinct("driver_id").alias("drivers"),
            F.count_if(F.col("finish") == 1).alias("wins"),
            F.count_if(F.col("finish") <= 3).alias("podiums"),
            F.count_if(F.col("grid") == 1).alias("poles"),
            F.count_if(~F.col("classified")).alias("dnf"),
            F.sum("points").alias("race_points"),
        )
        .join(sprint_and_lap_totals.hint("merge"), TEAM_SEASON_KEY, "left")
        .fillna(0, ["sprint_points", "laps_led"])
    )


def race_weekend_facts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Combine results, qualifying, sprints, laps and pit stops into one row per driver and weekend.

    A driver needs a row in only one of those tables, and only the race reference must resolve. Team,
    grid slot and finish come from the driver's first result. The table is published to `output`,
    replacing the previous build, then read back and returned.
    """
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")
    results = spark.read.schema(schemas.RESULTS_SCHEMA).parquet(
        f"{data_dir}/results.parquet"
    )
    sessions = spark.read.schema(schemas.QUALIFYING_SCHEMA).parquet(
        f"{data_dir}/qualifying.parquet"
    )
    sprints = spark.read.schema(schemas.SPRINTS_SCHEMA).parquet(
        f"{data_dir}/sprint_results.parquet"
    )
    lap_times = spark.read.schema(schemas.LAP_TIMES_SCHEMA).parquet(
        f"{data_dir}/lap_times.parquet"
    )
    pit_stops = spark.read.schema(schemas.PIT_STOPS_SCHEMA).parquet(
        f"{data_dir}/pit_stops.parquet"
    )

    lap_totals = (
        laps.compute_position_changes(*laps.copartition_by_race(lap_times, pit_stops))
        .groupBy(*CAR_KEY)
        .agg(
            F.count_if(~F.col("prev_lap").eqNullSafe(F.col("lap"))).alias("laps"),
            F.count_if(F.col("position") == 1).alias("laps_led"),
            F.min("milliseconds").alias("best_lap_ms"),
            F.sum("gained").alias("gained"),
            F.sum("lost").alias("lost"),
        )
    )
    position_text = F.col("position_text")
    finish = F.when(position_text.rlike(DIGITS), position_text.try_cast("int"))
    # Union and aggregate the five sources in one shuffle; full outer joins would need four.
    facts = (
        results.withColumns({"finish": finish, "race_points": F.col("points")})
        .select(
            *CAR_KEY, "result_id", "constructor_id", "grid", "finish", "race_points"
        )
        .unionByName(sessions.select(*CAR_KEY, "position"), allowMissingColumns=True)
        .unionByName(sprints.select(*CAR_KEY, "points"), allowMissingColumns=True)
        .unionByName(pit_stops.select(*CAR_KEY, "stop"), allowMissingColumns=True)
        .unionByName(lap_totals, allowMissingColumns=True)
        .join(races.select("race_id", "year", "round"), "race_id")
        .groupBy(*CAR_KEY, "year", "round")
        .agg(
            F.min_by("constructor_id", "result_id").alias("constructor_id"),
            F.min("position").alias("quali_position"),
            F.min_by(F.nullifzero("grid"), "result_id").alias("grid"),
            F.min_by("finish", "result_id").alias("finish"),
            F.sum("race_points").alias("race_points"),
            F.sum("points").alias("sprint_points"),
            F.sum("laps").alias("laps"),
            F.sum("laps_led").alias("laps_led"),
            F.min("best_lap_ms").alias("best_lap_ms"),
            F.size(F.collect_set("stop")).cast("long").alias("stops"),
            F.sum("gained").alias("gained"),
            F.sum("lost").alias("lost"),
        )
        .fillna(
            0, ["race_points", "sprint_points", "laps", "laps_led", "gained", "lost"]
        )
    )
    with publish_version(
        spark, output or new_scratch_path(spark, "weekend-facts")
    ) as path:
        facts.write.parquet(path)
    return spark.read.schema(facts.schema).parquet(path)


# Equivalent DuckDB queries at the default settings, used as reference implementations in tests.

SPRINT_POINTS_SQL = """
SELECT year, driver_id, sum(points) AS sprint_points
FROM sprint_results JOIN races USING (race_id) GROUP BY year, driver_id"""

SEASON_RESULTS_SQL = f"""
WITH {ENTRIES_CTE}
SELECT year, driver_id, string_agg(DISTINCT team, ' / ' ORDER BY team) AS team, count(*) AS races,
       count(*) FILTER (finish = 1) AS wins, count(*) FILTER (finish <= 3) AS podiums,
       count(*) FILTER (grid = 1) AS poles, count(*) FILTER (NOT classified) AS dnf,
       count(*) FILTER (rank = 1) AS fastest_laps, sum(points) AS race_points,
       {round_half_even_sql("count(*) FILTER (classified) / count(*) * 100", 1)} AS finish_rate,
       {round_half_even_sql("sum(grid) / count(grid)", 2)} AS avg_grid,
       {round_half_even_sql("sum(finish) / count(finish)", 2)} AS avg_finish,
       coalesce(sum(grid - finish), 0)::BIGINT AS net_gain
FROM entries GROUP BY year, driver_id"""

SEASON_TABLE_SQL = f"""
WITH led AS ({LAPS_LED_SHARE_SQL})
SELECT year, driver_id, team, r.races, wins, podiums, poles,
       coalesce(fastest_quali, 0) AS fastest_quali,
       race_points + coalesce(sprint_points, 0) AS points, race_points,
       coalesce(sprint_points, 0) AS sprint_points, dnf, finish_rate, avg_grid, avg_finish,
       {round_half_even_sql("avg_quali", 2)} AS avg_quali, net_gain, fastest_laps,
       coalesce(laps_led, 0) AS laps_led,
       (SELECT coalesce(sum(laps_led), 0)::BIGINT FROM led WHERE year = r.year) AS season_lead_laps,
       coalesce(pct, 0) AS pct_laps_led, coalesce(gained, 0) AS gained, coalesce(lost, 0) AS lost,
       {round_half_even_sql("gained / nullif(lost, 0)", 2)} AS gain_ratio,
       coalesce(h2h_n, 0) AS h2h_n, coalesce(h2h_won, 0) AS h2h_won, h2h_pct,
       coalesce(teammates, []) AS teammates, {round_half_even_sql("gap_median", 3)} AS quali_gap_s,
       coalesce(gap_n, 0) AS quali_gap_n, {round_half_even_sql("gap_best_median", 3)} AS quali_gap_best_s
FROM ({SEASON_RESULTS_SQL}) r
LEFT JOIN ({SPRINT_POINTS_SQL}) USING (year, driver_id)
LEFT JOIN ({QUALIFYING_SUMMARY_SQL}) USING (year, driver_id)
LEFT JOIN led USING (year, driver_id)
LEFT JOIN ({PLACES_MOVED_SQL}) USING (year, driver_id)
LEFT JOIN ({TEAMMATE_H2H_SQL}) USING (year, driver_id)
LEFT JOIN ({QUALIFYING_GAP_SQL}) USING (year, driver_id)
WHERE year >= 2015"""

_IN_HALF = """year = h.year AND driver_id = h.driver_id
    AND round BETWEEN h.half * 12 - 11 AND h.half * 12"""

_HALF_POINTS = f"""coalesce(sum(e.points), 0) + (
    SELECT coalesce(sum(points), 0) FROM sprint_results JOIN races USING (race_id)
    WHERE {_IN_HALF})"""

SEASON_SPLIT_SQL = f"""
WITH {ENTRIES_CTE},
halves AS (SELECT DISTINCT year, driver_id, unnest([1, 2]) AS half FROM entries WHERE year >= 2015)
SELECT h.year, h.driver_id, half, count(result_id) AS races, count(*) FILTER (finish = 1) AS wins,
       count(*) FILTER (finish <= 3) AS podiums, count(*) FILTER (NOT classified) AS dnf,
       {round_half_even_sql(_HALF_POINTS, 1)} AS points,
       {round_half_even_sql("sum(finish) / count(finish)", 2)} AS avg_finish,
       {round_half_even_sql("sum(grid) / count(grid)", 2)} AS avg_grid,
       (SELECT count(*) FROM lap_times JOIN races USING (race_id)
        WHERE position = 1 AND {_IN_HALF}) AS laps_led
FROM halves h LEFT JOIN entries e
  ON e.year = h.year AND e.driver_id = h.driver_id AND e.round BETWEEN half * 12 - 11 AND half * 12
GROUP BY h.year, h.driver_id, half"""

SEASON_TRENDS_SQL = f"""
WITH rates AS (
    SELECT year, driver_id, wins / r.races * 100 AS win_pct, h2h_won / h2h_n * 100 AS h2h_pct
    FROM ({SEASON_RESULTS_SQL}) r LEFT JOIN ({TEAMMATE_H2H_SQL}) USING (year, driver_id)
    WHERE year >= 2015)
SELECT now.*, now.win_pct - earlier.win_pct AS win_change,
       now.h2h_pct - earlier.h2h_pct AS h2h_change
FROM rates now
LEFT JOIN rates earlier ON earlier.driver_id = now.driver_id AND earlier.year = now.year - 1"""

TEAM_SEASON_TABLE_SQL = f"""
WITH {SEATS_CTE}
SELECT year, constructor_id, team, count(*) AS entries, count(DISTINCT driver_id) AS drivers,
       count(*) FILTER (finish = 1) AS wins, count(*) FILTER (finish <= 3) AS podiums,
       count(*) FILTER (grid = 1) AS poles, count(*) FILTER (NOT classified) AS dnf,
       sum(points) AS race_points,
       (SELECT coalesce(sum(points), 0) FROM sprint_results JOIN seats USING (race_id, driver_id)
        WHERE year = e.year AND constructor_id = e.constructor_id) AS sprint_points,
       (SELECT count(*) FROM lap_times JOIN seats USING (race_id, driver_id)
        WHERE position = 1 AND year = e.year AND constructor_id = e.constructor_id) AS laps_led
FROM entries e GROUP BY year, constructor_id, team"""

RACE_WEEKEND_FACTS_SQL = f"""
WITH {DISTINCT_LAPS_CTE},
raced AS (
    SELECT race_id, driver_id, constructor_id, nullif(grid, 0) AS grid,
           CASE WHEN regexp_full_match(position_text, '[0-9]+')
                THEN try_cast(position_text AS INT) END AS finish,
           sum(points) OVER (PARTITION BY race_id, driver_id) AS race_points
    FROM results
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY result_id) = 1),
qualified AS (SELECT race_id, driver_id, min(position) AS place FROM qualifying GROUP BY ALL),
sprinted AS (SELECT race_id, driver_id, sum(points) AS points FROM sprint_results GROUP BY ALL),
stopped AS (SELECT race_id, driver_id, count(DISTINCT stop) AS stops FROM pit_stops GROUP BY ALL),
lapped AS (
    SELECT race_id, driver_id, count(DISTINCT lap) AS laps, count(*) FILTER (position = 1) AS led,
           min(milliseconds) AS best_lap_ms
    FROM lap_times GROUP BY ALL),
moved AS (
    SELECT race_id, driver_id, sum(step) FILTER (step > 0) AS up,
           sum(step) FILTER (step < 0) AS down
    FROM (SELECT *, CASE WHEN NOT pit_in AND NOT lag(pit_in) OVER car
                         THEN lag(position) OVER car - position END AS step
          FROM distinct_laps WINDOW car AS (PARTITION BY race_id, driver_id ORDER BY lap))
    GROUP BY ALL)
SELECT race_id, driver_id, year, round, constructor_id, place AS quali_position, grid, finish,
       coalesce(race_points, 0) AS race_points, coalesce(points, 0) AS sprint_points,
       coalesce(laps, 0) AS laps, coalesce(led, 0) AS laps_led, best_lap_ms,
       coalesce(stops, 0) AS stops, coalesce(up, 0)::BIGINT AS gained,
       coalesce(-down, 0)::BIGINT AS lost
FROM raced FULL JOIN qualified USING (race_id, driver_id)
FULL JOIN sprinted USING (race_id, driver_id) FULL JOIN stopped USING (race_id, driver_id)
FULL JOIN lapped USING (race_id, driver_id) LEFT JOIN moved USING (race_id, driver_id)
JOIN races USING (race_id)"""
