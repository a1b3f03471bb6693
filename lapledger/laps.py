"""Lap-level position analytics: laps led, positions gained and lost on track, and overtakes.

The source data does not record overtakes, so position changes between a car's successive laps are
used as a proxy, excluding in-laps and out-laps. A gain from a rival's slow lap still counts as a pass.

The lap table is by far the largest. Each job either reduces it before the shuffle, or shuffles it
once with `copartition_by_race`, which scales the partition count with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger import schemas
from lapledger.algorithms import (
    BROADCAST_ROWS,
    round_half_even,
    running_totals,
    repartition_args,
)
from lapledger.results import driver_names, race_entries, scored_years
from lapledger.schemas import CAR_KEY, LAP_KEY, DRIVER_SEASON_KEY
from lapledger.settings import DEFAULT_SETTINGS, Settings
from lapledger.sql_terms import (
    DISTINCT_LAPS_CTE,
    ENTRIES_CTE,
    NAMES_CTE,
    PIT_LAPS_CTE,
    round_half_even_sql,
)
from lapledger.storage import ensure_checkpoint_dir

# Target lap rows per task. Sorting this many takes about 100 MB of memory.
TASK_LAPS = 1_000_000


def copartition_by_race(laps: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """Co-partition `laps` and the smaller `tables` by race, with about `TASK_LAPS` laps per partition.

    Subsequent joins on `race_id`, and windows or aggregations within a race, need no further shuffle.
    More data adds tasks instead of enlarging them. The smaller tables get a shuffle hash join hint
    to avoid sorting the laps. Triggers a count of `laps`, which Parquet serves from footer metadata.
    """
    partition_args = [*repartition_args(laps, TASK_LAPS), "race_id"]
    return [
        laps.repartition(*partition_args),
        *(t.repartition(*partition_args).hint("shuffle_hash") for t in tables),
    ]


def scoped_laps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return laps for the configured drivers, season and round range, joined with race details."""
    lap_times = spark.read.schema(schemas.LAP_TIMES_SCHEMA).parquet(
        f"{data_dir}/lap_times.parquet"
    )
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")
    return (
        lap_times.filter(F.col("driver_id").isin(*settings.extract_drivers))
        .join(races.withColumnRenamed("name", "race"), "race_id")
        .filter(F.col("year") == settings.extract_year)
        .filter(F.col("round").between(*settings.extract_rounds))
        .select(*LAP_KEY, "position", "milliseconds", "year", "round", "date", "race")
    )


def laps_led(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count laps led per season and driver, including duplicate rows and tied leaders."""
    lap_times = spark.read.schema(schemas.LAP_TIMES_SCHEMA).parquet(
        f"{data_dir}/lap_times.parquet"
    )
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")
    # A downstream join on driver_id would push this null filter into the scan. Applying it here
    # keeps the subplan identical for all consumers, so Spark scans the laps only once.
    return (
        lap_times.filter((F.col("position") == 1) & F.col("driver_id").isNotNull())
        .groupBy(*CAR_KEY)
        .count()
        .join(races.filter(F.col("year") >= settings.start_year), "race_id")
        .groupBy(*DRIVER_SEASON_KEY)
        .agg(F.sum("count").alias("laps_led"))
    )


def laps_led_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each driver's laps led per season and their share of the season total."""
    return compute_lead_shares(laps_led(spark, data_dir, settings))


def compute_lead_shares(lead_counts: DataFrame) -> DataFrame:
    """Add `laps_led` as a percentage of the season total, to normalise for season length."""
    # Safe to broadcast: one row per year regardless of input size.
    totals = F.broadcast(
        lead_counts.groupBy("year").agg(F.sum("laps_led").alias("season_lead_laps"))
    )
    pct = F.col("laps_led") / F.col("season_lead_laps") * 100
    return lead_counts.join(totals, "year").withColumn("pct", round_half_even(pct, 1))


def top_lap_leaders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top drivers by laps led for each season that has results."""
    lead_counts = laps_led(spark, data_dir, settings)
    leaders = rank_lap_leaders(lead_counts, driver_names(spark, data_dir), settings)
    return leaders.join(scored_years(spark, data_dir, settings), "year", "left_semi")


def rank_lap_leaders(
    lead_counts: DataFrame, names: DataFrame, settings: Settings
) -> DataFrame:
    """Return the top drivers per year by `laps_led`, with their name and share of laps led."""
    rank_window = Window.partitionBy("year").orderBy(F.desc("laps_led"), "driver_id")
    return (
        compute_lead_shares(lead_counts)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= settings.top_lap_leaders)
        .join(names, "driver_id", "left")
        .withColumn("is_focus", F.col("driver_id") == settings.focus)
        .select("year", "place", "driver_id", "driver", "laps_led", "pct", "is_focus")
    )


def lead_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive laps led by one driver, numbered within its race."""
    lap_times = spark.read.schema(schemas.LAP_TIMES_SCHEMA).parquet(
        f"{data_dir}/lap_times.parquet"
    )
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")

    race_lengths = lap_times.groupBy("race_id").agg(F.max("lap").alias("n_laps"))
    # Gaps and islands: lap number minus sorted index is constant across consecutive laps.
    spells = (
        lap_times.filter(F.col("position") == 1)
        .groupBy(*CAR_KEY)
        .agg(F.sort_array(F.collect_set("lap")).alias("led"))
        .select(*CAR_KEY, F.posexplode("led").alias("slot", "lap"))
        .groupBy(*CAR_KEY, (F.col("lap") - F.col("slot")).alias("run"))
        .agg(F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"))
    )
    race_window = Window.partitionBy("race_id").orderBy("first_lap", "driver_id")
    return (
        spells.join(race_lengths, "race_id")
        .join(races, "race_id")
        .select(
            "race_id",
            F.row_number().over(race_window).alias("spell"),
            "year",
            "driver_id",
            "first_lap",
            "last_lap",
            (F.col("last_lap") - F.col("first_lap") + 1).alias("laps"),
            (F.col("last_lap") == F.col("n_laps")).alias("to_flag"),
        )
    )


def flagged_laps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return laps from `start_year` onwards, with `year` and the `compute_position_changes` columns."""
    lap_times = spark.read.schema(schemas.LAP_TIMES_SCHEMA).parquet(
        f"{data_dir}/lap_times.parquet"
    )
    pit_stops = spark.read.schema(schemas.PIT_STOPS_SCHEMA).parquet(
        f"{data_dir}/pit_stops.parquet"
    )
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")

    recent_races = races.filter(F.col("year") >= settings.start_year).select(
        "race_id", "year"
    )
    # Where possible, use a broadcast semi join to filter out earlier seasons before the shuffle.
    broadcast_enabled = not spark.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if broadcast_enabled and recent_races.count() <= BROADCAST_ROWS:
        lap_times = lap_times.join(F.broadcast(recent_races), "race_id", "left_semi")
    lap_times, pit_stops, recent_races = copartition_by_race(
        lap_times, pit_stops, recent_races
    )
    return compute_position_changes(lap_times.join(recent_races, "race_id"), pit_stops)


def compute_position_changes(laps: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Add pit flags and the positions `gained` and `lost` since each car's previous recorded lap.

    Gaps in lap numbers are ignored: after a stop on lap 2, lap 5 is the out-lap if laps 3 and 4 are
    missing. A duplicate lap sorts after its original and has no position change. A change is
    `on_track` only if the lap is neither an in-lap nor an out-lap.
    """
    # Aggregate stops to one row per race so the laps are shuffled only once at any scale. If the
    # join shuffles them by race, the window reuses that partitioning.
    driver_lap = F.struct("driver_id", "lap")
    stops = pit_stops.groupBy("race_id").agg(F.collect_set(driver_lap).alias("stops"))

    car_window = Window.partitionBy(*CAR_KEY).orderBy("lap")
    on_track = F.col("prev_position").isNotNull() & ~F.col("pit_in") & ~F.col("pit_out")
    delta = F.when(on_track, F.col("prev_position") - F.col("position"))
    return (
        laps.join(stops, "race_id", "left")
        .withColumn(
            "pit_in", F.coalesce(F.array_contains("stops", driver_lap), F.lit(False))
        )
        .drop("stops")
        .withColumns(
            {
                "pit_out": F.lag("pit_in", default=False).over(car_window),
                "prev_position": F.lag("position").over(car_window),
                "prev_lap": F.lag("lap").over(car_window),
            }
        )
        .withColumns(
            {
                "on_track": on_track,
                "gained": F.greatest(delta, F.lit(0)),
                "lost": F.greatest(-delta, F.lit(0)),
            }
        )
    )


def pit_lap_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each lap with in-lap and out-lap flags and the car's previous position."""
    position_changes = flagged_laps(spark, data_dir, settings)
    return position_changes.select(
        "year", *LAP_KEY, "position", "pit_in", "pit_out", "prev_position"
    )


def clean_lap_deltas(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return position changes per lap, excluding in-laps and out-laps; null if `position` is null."""
    has_position = F.col("position").isNotNull()
    return (
        flagged_laps(spark, data_dir, settings)
        .filter(F.col("on_track"))
        .select(
            "year",
            *LAP_KEY,
            (F.col("prev_position") - F.col("position")).alias("delta"),
            F.when(has_position, F.col("gained")).alias("gained"),
            F.when(has_position, F.col("lost")).alias("lost"),
        )
    )


def places_moved(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return positions gained and lost on track per driver and season, as a proxy for overtakes."""
    totals = season_lap_totals(flagged_laps(spark, data_dir, settings))
    return totals.filter(F.col("raced")).select(
        *DRIVER_SEASON_KEY, "gained", "lost", "starts"
    )


def season_lap_totals(position_changes: DataFrame) -> DataFrame:
    """Aggregate `compute_position_changes` output into all driver-season metrics in a single pass."""
    return position_changes.groupBy(*DRIVER_SEASON_KEY).agg(
        F.sum("gained").alias("gained"),
        F.sum("lost").alias("lost"),
        F.count_if(F.col("prev_lap").isNull()).alias("starts"),
        F.bool_or("on_track").alias("raced"),
        F.count_if(F.col("position") == 1).alias("laps_led"),
    )


def overtake_pool(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank each season's regular starters by positions gained, with gain/loss ratio and mean grid slot."""
    position_totals = places_moved(spark, data_dir, settings)
    starters = filter_regular_starters(
        position_totals, race_entries(spark, data_dir), settings.min_starts
    )
    return (
        running_totals(
            starters, ["year"], [F.desc("gained"), "driver_id"], place=F.lit(1)
        )
        .withColumnRenamed("final_place", "pool")
        .select(
            *DRIVER_SEASON_KEY,
            "gained",
            "lost",
            "starts",
            "ratio",
            "avg_grid",
            "place",
            "pool",
        )
    )


def filter_regular_starters(
    position_totals: DataFrame, entries: DataFrame, min_starts: int
) -> DataFrame:
    """Keep `places_moved` rows with at least `min_starts` starts, and add `ratio` and `avg_grid`."""
    grids = entries.groupBy(*DRIVER_SEASON_KEY).agg(F.avg("grid").alias("avg_grid"))
    return (
        position_totals.filter(F.col("starts") >= min_starts)
        .withColumn("ratio", F.try_divide("gained", "lost"))
        .join(grids.hint("merge"), DRIVER_SEASON_KEY, "left")
    )


def overtakes_by_volume(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each season's top drivers by positions gained on track, plus the focus driver."""
    ensure_checkpoint_dir(spark)
    position_totals = places_moved(spark, data_dir, settings)
    starters = filter_regular_starters(
        position_totals, race_entries(spark, data_dir), settings.min_starts
    )
    return rank_by_volume(
        starters.checkpoint(), driver_names(spark, data_dir), settings
    )


def rank_by_volume(
    starters: DataFrame, names: DataFrame, settings: Settings
) -> DataFrame:
    """Build the `overtakes_by_volume` leaderboard from materialised `filter_regular_starters` output.

    Avoids a full sort per season by using top-k for the leaders and a count for the focus driver's rank.
    """
    rank_window = Window.partitionBy("year").orderBy(F.desc("gained"), "driver_id")
    leaders = starters.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= settings.top_by_volume
    )
    # Safe to broadcast: one row per year regardless of input size.
    focus_stats = starters.filter(F.col("driver_id") == settings.focus).select(
        "year", F.struct(*starters.columns).alias("own")
    )
    tied_at_or_above_focus = (F.col("gained") == F.col("own.gained")) & (
        F.col("driver_id") <= settings.focus
    )
    focus_outside_top_k = (
        starters.join(F.broadcast(focus_stats), "year")
        .groupBy("own")
        .agg(
            F.count_if(
                (F.col("gained") > F.col("own.gained")) | tied_at_or_above_focus
            ).alias("place")
        )
        .filter(F.col("place") > settings.top_by_volume)
        .select("own.*", "place")
    )
    return _format_leaderboard(
        leaders.unionByName(focus_outside_top_k), names, settings.focus
    )


def overtakes_by_ratio(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each season's top drivers by ratio of positions gained to positions lost."""
    position_totals = places_moved(spark, data_dir, settings)
    starters = filter_regular_starters(
        position_totals, race_entries(spark, data_dir), settings.min_starts
    )
    return rank_by_ratio(starters, driver_names(spark, data_dir), settings)


def rank_by_ratio(
    starters: DataFrame, names: DataFrame, settings: Settings
) -> DataFrame:
    """Build the `overtakes_by_ratio` leaderboard. Null ratios (no positions lost) rank last."""
    rank_window = Window.partitionBy("year").orderBy(
        F.desc_nulls_last("ratio"), "driver_id"
    )
    leaders = starters.withColumn("place", F.row_number().over(rank_window)).filter(
        F.col("place") <= settings.top_by_ratio
    )
    return _format_leaderboard(leaders, names, settings.focus)


def _format_leaderboard(ranked: DataFrame, names: DataFrame, focus: int) -> DataFrame:
    return ranked.join(names, "driver_id", "left").select(
        "year",
        F.col("place").cast("long"),
        "driver_id",
        "driver",
        "gained",
        "lost",
        round_half_even(F.col("ratio"), 2).alias("ratio"),
        round_half_even(F.col("avg_grid"), 1).alias("avg_grid"),
        (F.col("driver_id") == focus).alias("is_focus"),
    )


def gain_breakdown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Break down net positions gained per driver and season by race start, racing laps and pit cycles."""
    results = spark.read.schema(schemas.RESULTS_SCHEMA).parquet(
        f"{data_dir}/results.parquet"
    )
    position_changes = flagged_laps(spark, data_dir, settings)

    delta = F.col("prev_position") - F.col("position")
    car_totals = position_changes.groupBy(*CAR_KEY, "year").agg(
        F.max(F.when(F.col("lap") == 1, F.col("position"))).alias("opening_position"),
        F.sum(F.when(F.col("on_track"), delta)).alias("track_net"),
        F.sum(F.when(~F.col("on_track"), delta)).alias("pit_net"),
    )
    grids = results.groupBy(*CAR_KEY).agg(
        F.min_by(F.nullifzero("grid"), "result_id").alias("grid")
    )
    return (
        car_totals.join(grids, CAR_KEY, "left")
        .groupBy(*DRIVER_SEASON_KEY)
        .agg(
            F.zeroifnull(F.sum(F.col("grid") - F.col("opening_position"))).alias(
                "start_net"
            ),
            F.zeroifnull(F.sum("track_net")).alias("track_net"),
            F.zeroifnull(F.sum("pit_net")).alias("pit_net"),
        )
    )


def on_track_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per overtake, excluding position changes caused by pit stops or retirements.

    A car is eligible if it has a position on both the current and previous lap, and pitted on neither.

    To avoid pairwise comparison, cars are sorted by position at the start and at the end of each lap.
    Each car is compared only across the indices it moved through: against the start order if it
    gained, and the end order if it lost. This finds every pass (inversion) exactly once, with at
    most twice as many comparisons as passes (Diaconis and Graham, 1977).
    """
    lap_times = spark.read.schema(schemas.LAP_TIMES_SCHEMA).parquet(
        f"{data_dir}/lap_times.parquet"
    )
    pit_stops = spark.read.schema(schemas.PIT_STOPS_SCHEMA).parquet(
        f"{data_dir}/pit_stops.parquet"
    )
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")

    # A single shuffle by race covers both the per-car window and the per-lap aggregation.
    lap_times, pit_stops, races = copartition_by_race(lap_times, pit_stops, races)
    racing_laps = (
        compute_position_changes(lap_times, pit_stops)
        .filter(F.col("on_track") & F.col("position").isNotNull())
        .filter(F.col("prev_lap") == F.col("lap").cast("long") - 1)
    )
    car_positions = F.struct("prev_position", "position", "driver_id")
    # Once sorted, this maps each end-of-lap index to the same car's start-of-lap index.
    end_positions = F.transform(
        "began", lambda car, idx: F.struct(car.position, idx.alias("slot"))
    )
    lap_orders = (
        racing_laps.groupBy("race_id", "lap")
        .agg(
            F.collect_list(car_positions).alias("cars"),
            F.bool_or(F.col("position") != F.col("prev_position")).alias("changed"),
        )
        .filter(F.col("changed"))
        .select("race_id", "lap", F.sort_array("cars").alias("began"))
        .withColumn("ended", F.sort_array(end_positions)["slot"])
    )

    to_slot = F.col("to_slot")
    from_slot = F.col("from_slot")
    slot = F.col("slot")
    gained_position = to_slot < from_slot
    slot_range = F.sequence(
        F.least(to_slot, from_slot + 1), F.greatest(from_slot, to_slot) - 1
    )
    passer = F.col("began")[
        F.when(gained_position, from_slot).otherwise(F.col("ended")[slot])
    ]
    passed = F.col("began")[F.when(gained_position, slot).otherwise(from_slot)]
    return (
        lap_orders.select("*", F.posexplode("ended").alias("to_slot", "from_slot"))
        .filter(gained_position | (to_slot > from_slot + 1))
        .withColumn("slot", F.explode(slot_range))
        .select("race_id", "lap", passer.alias("passer"), passed.alias("passed"))
        .filter(F.col("passer.prev_position") > F.col("passed.prev_position"))
        .filter(F.col("passer.position") < F.col("passed.position"))
        .join(races, "race_id")
        .select(
            "race_id",
            "lap",
            "passer.driver_id",
            F.col("passed.driver_id").alias("passed_id"),
            "year",
            "passer.position",
        )
    )


# DuckDB reference queries that the tests compare each job against, using the default settings.

SCOPED_LAPS_SQL = """
SELECT race_id, driver_id, lap, position, milliseconds, year, round, date, name AS race
FROM lap_times JOIN races USING (race_id)
WHERE driver_id IN (830, 846, 857) AND year = 2025 AND round BETWEEN 13 AND 24"""

PIT_LAP_FLAGS_SQL = f"""
WITH {PIT_LAPS_CTE}
SELECT year, race_id, driver_id, lap, position, pitted IS NOT NULL AS pit_in,
       lag(pitted) OVER car IS NOT NULL AS pit_out, lag(position) OVER car AS prev_position
FROM lap_times JOIN races USING (race_id) LEFT JOIN pit_laps USING (race_id, driver_id, lap)
WHERE year >= 2015 WINDOW car AS (PARTITION BY race_id, driver_id ORDER BY lap)"""

CLEAN_LAP_DELTAS_SQL = f"""
SELECT year, race_id, driver_id, lap, prev_position - position AS delta,
       (abs(delta) + delta) // 2 AS gained, (abs(delta) - delta) // 2 AS lost
FROM ({PIT_LAP_FLAGS_SQL}) WHERE prev_position IS NOT NULL AND NOT pit_in AND NOT pit_out"""

LAPS_LED_SHARE_SQL = f"""
SELECT *, {round_half_even_sql("laps_led / season_lead_laps * 100", 1)} AS pct
FROM (SELECT year, driver_id, count(*) AS laps_led,
             (sum(count(*)) OVER (PARTITION BY year))::BIGINT AS season_lead_laps
      FROM lap_times JOIN races USING (race_id)
      WHERE year >= 2015 AND position = 1 GROUP BY year, driver_id)"""

TOP_LAP_LEADERS_SQL = f"""
WITH {ENTRIES_CTE}, {NAMES_CTE}
SELECT year, row_number() OVER (PARTITION BY year ORDER BY laps_led DESC, driver_id)::INT AS place,
       driver_id, driver, laps_led, pct, driver_id = 830 AS is_focus
FROM ({LAPS_LED_SHARE_SQL}) LEFT JOIN names USING (driver_id)
WHERE year IN (SELECT year FROM entries) QUALIFY place <= 5"""

LEAD_SPELLS_SQL = """
WITH led AS (
    SELECT *, lap - row_number() OVER (PARTITION BY race_id, driver_id ORDER BY lap) AS run
    FROM (SELECT DISTINCT race_id, driver_id, lap FROM lap_times WHERE position = 1)),
spells AS (
    SELECT race_id, driver_id, min(lap) AS first_lap, max(lap) AS last_lap, count(*)::INT AS laps
    FROM led GROUP BY race_id, driver_id, run),
lengths AS (SELECT race_id, max(lap) AS n_laps FROM lap_times GROUP BY race_id)
SELECT race_id,
       row_number() OVER (PARTITION BY race_id ORDER BY first_lap, driver_id)::INT AS spell,
       year, driver_id, first_lap, last_lap, laps, last_lap = n_laps AS to_flag
FROM spells JOIN races USING (race_id) JOIN lengths USING (race_id)"""

PLACES_MOVED_SQL = f"""
SELECT * FROM (
    SELECT year, driver_id, coalesce(sum(gained), 0)::BIGINT AS gained,
           coalesce(sum(lost), 0)::BIGINT AS lost
    FROM ({CLEAN_LAP_DELTAS_SQL}) GROUP BY year, driver_id)
JOIN (SELECT year, driver_id, count(DISTINCT race_id) AS starts
      FROM lap_times JOIN races USING (race_id) GROUP BY year, driver_id) USING (year, driver_id)"""

OVERTAKE_POOL_SQL = f"""
WITH {ENTRIES_CTE},
grids AS (SELECT year, driver_id, avg(grid) AS avg_grid FROM entries GROUP BY year, driver_id)
SELECT year, driver_id, gained, lost, starts, gained / nullif(lost, 0) AS ratio, avg_grid,
       row_number() OVER (PARTITION BY year ORDER BY gained DESC, driver_id) AS place,
       count(*) OVER (PARTITION BY year) AS pool
FROM ({PLACES_MOVED_SQL}) LEFT JOIN grids USING (year, driver_id) WHERE starts >= 10"""

_LEADERBOARD = f"""driver_id, driver, gained, lost, {round_half_even_sql("p.ratio", 2)} AS ratio,
    {round_half_even_sql("avg_grid", 1)} AS avg_grid, driver_id = 830 AS is_focus
FROM ({OVERTAKE_POOL_SQL}) p LEFT JOIN names USING (driver_id)"""

OVERTAKES_BY_VOLUME_SQL = f"""
WITH {NAMES_CTE} SELECT year, place, {_LEADERBOARD} WHERE place <= 10 OR driver_id = 830"""

OVERTAKES_BY_RATIO_SQL = f"""
WITH {NAMES_CTE}
SELECT * FROM (
    SELECT year,
           row_number() OVER (PARTITION BY year
                              ORDER BY p.ratio DESC NULLS LAST, driver_id) AS place,
           {_LEADERBOARD})
WHERE place <= 8"""

GAIN_BREAKDOWN_SQL = f"""
WITH {DISTINCT_LAPS_CTE},
grids AS (
    SELECT race_id, driver_id, nullif(grid, 0) AS grid FROM results
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY result_id) = 1),
steps AS (
    SELECT *, lag(position) OVER car - position AS step, pit_in OR lag(pit_in) OVER car AS in_pits
    FROM distinct_laps WINDOW car AS (PARTITION BY race_id, driver_id ORDER BY lap))
SELECT year, driver_id,
       coalesce(sum(grid - position) FILTER (lap = 1), 0)::BIGINT AS start_net,
       coalesce(sum(step) FILTER (NOT in_pits), 0)::BIGINT AS track_net,
       coalesce(sum(step) FILTER (in_pits), 0)::BIGINT AS pit_net
FROM steps JOIN races USING (race_id) LEFT JOIN grids USING (race_id, driver_id)
WHERE year >= 2015 GROUP BY year, driver_id"""

ON_TRACK_PASSES_SQL = f"""
WITH {DISTINCT_LAPS_CTE},
racing AS (
    SELECT now.*, earlier.position AS was
    FROM distinct_laps now JOIN distinct_laps earlier USING (race_id, driver_id)
    WHERE earlier.lap = now.lap - 1 AND NOT now.pit_in AND NOT now.after_stop)
SELECT race_id, lap, a.driver_id, b.driver_id AS passed_id, year, a.position
FROM racing a JOIN racing b USING (race_id, lap) JOIN races USING (race_id)
WHERE a.was > b.was AND a.position < b.position"""
