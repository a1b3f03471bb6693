"""Grand slams: pole, win, fastest lap and every lap led in one race.

The fastest lap is derived from the lap table, which covers two more decades than the fastest-lap
rank in the results. Laps are pre-aggregated to one row per car before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger import schemas
from lapledger.algorithms import running_totals
from lapledger.results import RACE_SUFFIX, driver_names, race_entries
from lapledger.schemas import CAR_KEY
from lapledger.settings import DEFAULT_SETTINGS, Settings
from lapledger.sql_terms import ENTRIES_CTE, NAMES_CTE
from lapledger.storage import ensure_checkpoint_dir

SLAM_ORDER = ["date", "race_id", "result_id"]


def car_lap_records(laps: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Aggregate laps per car: last lap, best time, earliest lap with that time, and lead-lap stats.

    `laps` may be a streaming DataFrame. `extra_group_cols`, such as `year`, are kept in the output.
    """
    timed_lap = F.when(
        F.col("milliseconds").isNotNull(), F.struct("milliseconds", "lap")
    )
    lead_lap = F.when(F.col("position") == 1, F.col("lap"))
    return laps.groupBy(*CAR_KEY, *extra_group_cols).agg(
        F.max("lap").alias("last_lap"),
        F.min(timed_lap)["milliseconds"].alias("best_ms"),
        F.min(timed_lap)["lap"].alias("best_lap"),
        F.count(lead_lap).alias("lead_rows"),
        F.min(lead_lap).alias("first_lead"),
        F.max(lead_lap).alias("last_lead"),
    )


def race_lap_records(car_stats: DataFrame) -> DataFrame:
    """Aggregate `car_lap_records` per race into `n_laps`, `fastest` and `led_throughout`.

    Fastest-lap ties are broken by the earlier lap, then the lower driver id. Lead rows are not
    deduplicated, so a missing or duplicate lead lap excludes a driver from `led_throughout`.
    """
    best_lap = F.struct("best_ms", "best_lap", "driver_id", "lead_rows")
    led_from_start = (F.col("first_lead") == 1) & (
        F.col("last_lead") == F.col("lead_rows")
    )
    full_race_leaders = F.filter(
        "leaders", lambda car: car.last_lead == F.col("n_laps")
    )
    return (
        car_stats.groupBy("race_id")
        .agg(
            F.max("last_lap").alias("n_laps"),
            F.min(F.when(F.col("best_ms").isNotNull(), best_lap)).alias("fastest"),
            F.collect_list(
                F.when(led_from_start, F.struct("driver_id", "last_lead"))
            ).alias("leaders"),
        )
        .select(
            "race_id",
            "n_laps",
            "fastest",
            full_race_leaders["driver_id"].alias("led_throughout"),
        )
    )


def fastest_lap_holder(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each race's lap count and fastest lap, derived from the lap table."""
    lap_times = spark.read.schema(schemas.LAP_TIMES_SCHEMA).parquet(
        f"{data_dir}/lap_times.parquet"
    )
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")
    return (
        race_lap_records(car_lap_records(lap_times))
        .join(races.filter(F.col("year") >= settings.slam_since), "race_id")
        .select(
            "race_id",
            "year",
            "n_laps",
            "fastest.driver_id",
            F.col("fastest.best_lap").alias("lap"),
            F.col("fastest.best_ms").alias("milliseconds"),
        )
    )


def led_every_lap(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the drivers who led a race from its first lap to its last."""
    lap_times = spark.read.schema(schemas.LAP_TIMES_SCHEMA).parquet(
        f"{data_dir}/lap_times.parquet"
    )
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")
    return (
        race_lap_records(car_lap_records(lap_times))
        .join(races.filter(F.col("year") >= settings.slam_since), "race_id")
        .select(
            "race_id", F.explode("led_throughout").alias("driver_id"), "year", "n_laps"
        )
    )


def slam_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flag each entry with the grand slam conditions: pole, win, fastest lap and every lap led."""
    lap_times = spark.read.schema(schemas.LAP_TIMES_SCHEMA).parquet(
        f"{data_dir}/lap_times.parquet"
    )
    flagged = _add_slam_conditions(
        race_entries(spark, data_dir), car_lap_records(lap_times), settings
    )
    condition_cols = ["won", "pole", "led_all", "fastest", "short_race"]
    return flagged.select(
        "result_id", *CAR_KEY, "year", "n_laps", *condition_cols, "slam"
    )


def _add_slam_conditions(
    entries: DataFrame, car_stats: DataFrame, settings: Settings
) -> DataFrame:
    """Add a flag per slam condition to entries from the lap-timing era. Missing data gives false.

    A race stopped after a few laps is easy to lead throughout, so a `short_race` does not qualify.
    """
    led_all = F.array_contains("led_throughout", F.col("driver_id"))
    is_candidate = F.col("won") & F.col("pole") & F.col("led_all") & F.col("fastest")
    return (
        entries.filter(F.col("year") >= settings.slam_since)
        .join(race_lap_records(car_stats), "race_id", "left")
        .withColumns(
            {
                "pole": F.col("grid").eqNullSafe(1),
                "led_all": F.coalesce(led_all, F.lit(False)),
                "fastest": F.col("fastest.driver_id").eqNullSafe(F.col("driver_id")),
                "short_race": F.coalesce(
                    F.col("n_laps") < settings.slam_min_laps, F.lit(False)
                ),
            }
        )
        .withColumns(
            {"sweep": is_candidate, "slam": is_candidate & ~F.col("short_race")}
        )
    )


def find_slam_candidates(
    entries: DataFrame, car_stats: DataFrame, settings: Settings
) -> DataFrame:
    """Return entries that meet all four conditions. `slam` is true if the race was long enough."""
    return (
        _add_slam_conditions(entries, car_stats, settings)
        .filter(F.col("sweep"))
        .select(
            "result_id",
            *CAR_KEY,
            "year",
            "date",
            "race",
            F.col("n_laps").alias("laps"),
            "slam",
        )
    )


def excluded_slams(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the grand slam candidates excluded because the race was too short."""
    lap_times = spark.read.schema(schemas.LAP_TIMES_SCHEMA).parquet(
        f"{data_dir}/lap_times.parquet"
    )
    candidates = find_slam_candidates(
        race_entries(spark, data_dir), car_lap_records(lap_times), settings
    )
    return candidates.filter(~F.col("slam")).drop("slam")


def driver_slams(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each driver's grand slams, numbered in date order."""
    lap_times = spark.read.schema(schemas.LAP_TIMES_SCHEMA).parquet(
        f"{data_dir}/lap_times.parquet"
    )
    ensure_checkpoint_dir(spark)
    candidates = find_slam_candidates(
        race_entries(spark, data_dir), car_lap_records(lap_times), settings
    )
    slams = candidates.filter(F.col("slam")).checkpoint()
    numbered = running_totals(slams, ["driver_id"], SLAM_ORDER, seq=F.lit(1))
    return numbered.select(
        "driver_id", "seq", "result_id", "year", "date", "race", "laps"
    )


def slam_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the grand slams and seasons in the lap-timing era."""
    return slam_flags(spark, data_dir, settings).agg(
        F.lit(settings.slam_min_laps).alias("min_laps"),
        F.lit(settings.slam_since).alias("since"),
        F.count_if("slam").alias("total"),
        F.count_distinct("year").alias("seasons_covered"),
    )


def slam_leaders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top drivers by grand slam count, with career stats and their slams in date order."""
    lap_times = spark.read.schema(schemas.LAP_TIMES_SCHEMA).parquet(
        f"{data_dir}/lap_times.parquet"
    )
    results = spark.read.schema(schemas.RESULTS_SCHEMA).parquet(
        f"{data_dir}/results.parquet"
    )
    entries = race_entries(spark, data_dir)
    names = driver_names(spark, data_dir)
    ensure_checkpoint_dir(spark)

    candidates = find_slam_candidates(
        entries, car_lap_records(lap_times), settings
    ).checkpoint()
    return rank_slam_holders(candidates, entries, results, names, settings)


def rank_slam_holders(
    candidates: DataFrame,
    entries: DataFrame,
    results: DataFrame,
    names: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build the `slam_leaders` result from the materialized output of `find_slam_candidates`.

    The top drivers are selected first, so slam lists and career stats are aggregated only for them.
    `starts` counts all of a driver's result rows, including those missing from `entries`.
    """
    slams = candidates.filter(F.col("slam"))
    rank_order = [F.desc("slams"), "driver_id"]
    leaders = F.broadcast(
        slams.groupBy("driver_id")
        .agg(F.count("*").alias("slams"))
        .orderBy(*rank_order)
        .limit(settings.top_slam_holders)
        .withColumn("place", F.row_number().over(Window.orderBy(*rank_order)))
    )
    slam_struct = F.struct(
        *SLAM_ORDER, "year", F.replace("race", F.lit(RACE_SUFFIX)).alias("race")
    )
    driver_facts = (
        slams.select("driver_id", slam_struct.alias("slam"))
        .unionByName(results.select("driver_id", "result_id"), allowMissingColumns=True)
        .unionByName(entries.select("driver_id", "year"), allowMissingColumns=True)
        .unionByName(names.select("driver_id", "driver"), allowMissingColumns=True)
    )
    return (
        driver_facts.join(leaders, "driver_id")
        .groupBy("place", "driver_id", "slams")
        .agg(
            F.max("driver").alias("driver"),
            F.count("result_id").alias("starts"),
            F.size(F.collect_set("year")).cast("long").alias("seasons"),
            F.sort_array(F.collect_list("slam")).alias("won"),
        )
        .select(
            "place",
            "driver_id",
            "driver",
            "slams",
            F.array_min("won.year").alias("first_year"),
            F.array_max("won.year").alias("last_year"),
            "starts",
            "seasons",
            F.col("won.year").alias("slam_years"),
            F.col("won.race").alias("slam_races"),
            (F.col("driver_id") == settings.focus).alias("is_focus"),
        )
    )


# DuckDB reference queries for the default settings. The tests compare job output against them.

_LENGTHS = """lengths AS (
    SELECT race_id, year, max(lap) AS n_laps FROM lap_times JOIN races USING (race_id)
    WHERE year >= 1982 GROUP BY race_id, year)"""

FASTEST_LAP_HOLDER_SQL = f"""
WITH {_LENGTHS},
quickest AS (
    SELECT * FROM lap_times WHERE milliseconds IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY milliseconds, lap, driver_id) = 1)
SELECT race_id, year, n_laps, driver_id, lap, milliseconds
FROM lengths LEFT JOIN quickest USING (race_id)"""

LED_EVERY_LAP_SQL = f"""
WITH {_LENGTHS}
SELECT race_id, driver_id, year, n_laps FROM lap_times JOIN lengths USING (race_id)
WHERE position = 1 GROUP BY race_id, driver_id, year, n_laps
HAVING count(*) = n_laps AND min(lap) = 1 AND max(lap) = n_laps"""

SLAM_FLAGS_SQL = f"""
WITH {ENTRIES_CTE}
SELECT result_id, e.race_id, e.driver_id, e.year, holder.n_laps,
       coalesce(position_text = '1', false) AS won, coalesce(grid = 1, false) AS pole,
       leader.driver_id IS NOT NULL AS led_all,
       coalesce(holder.driver_id = e.driver_id, false) AS fastest,
       coalesce(holder.n_laps < 20, false) AS short_race,
       won AND pole AND led_all AND fastest AND NOT short_race AS slam
FROM entries e
LEFT JOIN ({FASTEST_LAP_HOLDER_SQL}) holder ON holder.race_id = e.race_id
LEFT JOIN ({LED_EVERY_LAP_SQL}) leader
  ON leader.race_id = e.race_id AND leader.driver_id = e.driver_id
WHERE e.year >= 1982"""

_SWEEPS = f"""sweeps AS (
    SELECT result_id, race_id, driver_id, f.year, date, name AS race, n_laps AS laps, slam
    FROM ({SLAM_FLAGS_SQL}) f JOIN races USING (race_id)
    WHERE won AND pole AND led_all AND fastest)"""

SLAM_SUMMARY_SQL = f"""
SELECT 20 AS min_laps, 1982 AS since, count(*) FILTER (slam) AS total,
       count(DISTINCT year) AS seasons_covered
FROM ({SLAM_FLAGS_SQL})"""

SLAM_LEADERS_SQL = f"""
WITH {ENTRIES_CTE}, {NAMES_CTE}, {_SWEEPS}
SELECT row_number() OVER (ORDER BY count(*) DESC, driver_id)::INT AS place, driver_id, driver,
       count(*) AS slams, min(year) AS first_year, max(year) AS last_year,
       (SELECT count(*) FROM results WHERE driver_id = s.driver_id) AS starts,
       (SELECT count(DISTINCT year) FROM entries WHERE driver_id = s.driver_id) AS seasons,
       list(year ORDER BY date, race_id, result_id) AS slam_years,
       list(replace(race, ' Grand Prix', '') ORDER BY date, race_id, result_id) AS slam_races,
       driver_id = 830 AS is_focus
FROM sweeps s LEFT JOIN names USING (driver_id)
WHERE slam GROUP BY driver_id, driver QUALIFY place <= 8"""

DRIVER_SLAMS_SQL = f"""
WITH {_SWEEPS}
SELECT driver_id,
       row_number() OVER (PARTITION BY driver_id ORDER BY date, race_id, result_id) AS seq,
       result_id, year, date, race, laps
FROM sweeps WHERE slam"""

EXCLUDED_SLAMS_SQL = f"""
WITH {_SWEEPS}
SELECT result_id, race_id, driver_id, year, date, race, laps FROM sweeps WHERE laps < 20"""
