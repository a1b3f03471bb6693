"""On-track battles: consecutive laps in which a car ran close behind another, and their outcome."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger import schemas
from lapledger.laps import copartition_by_race
from lapledger.pace import GAP_TO_LEADER_SQL
from lapledger.schemas import CAR_KEY, LAP_KEY
from lapledger.settings import DEFAULT_SETTINGS, Settings


def close_battles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each run of consecutive laps a car spent close behind one rival, with its outcome.

    Cars are ordered by elapsed time, and either car's in-laps and out-laps are excluded. The
    `outcome` comes from the lap after the run: "pit" if either car pitted on it, "ended" if
    either has no time for it, "passed" if the following car was then ahead, and "held" otherwise.
    """
    lap_times = spark.read.schema(schemas.LAP_TIMES_SCHEMA).parquet(
        f"{data_dir}/lap_times.parquet"
    )
    pit_stops = spark.read.schema(schemas.PIT_STOPS_SCHEMA).parquet(
        f"{data_dir}/pit_stops.parquet"
    )
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")
    lap_times, pit_stops, races = copartition_by_race(lap_times, pit_stops, races)

    # Each row includes the next lap's elapsed time and pit flag, so the outcome needs no self-join.
    car_state = F.struct("driver_id", "elapsed_ms", "next_ms", "near_pits", "pits_next")
    position_window = Window.partitionBy("race_id", "lap").orderBy(
        "elapsed_ms", "driver_id"
    )
    rival = F.col("rival")
    outcome = (
        F.when(F.col("pits_next") | rival.pits_next, "pit")
        .when(F.col("next_ms") < rival.next_ms, "passed")
        .when(F.col("next_ms") >= rival.next_ms, "held")
        .otherwise("ended")
    )
    # Gaps and islands: per car and rival, lap minus row number is constant over consecutive laps.
    pair_row_number = F.row_number().over(
        Window.partitionBy(*CAR_KEY, "rival_id").orderBy("lap")
    )
    return (
        _build_race_trace(lap_times, pit_stops)
        .withColumn("rival", F.lag(car_state).over(position_window))
        .withColumn("interval_ms", F.col("elapsed_ms") - rival.elapsed_ms)
        .filter(F.col("interval_ms") <= settings.battle_ms)
        .filter(~F.col("near_pits") & ~rival.near_pits)
        .select(
            *LAP_KEY,
            rival.driver_id.alias("rival_id"),
            "interval_ms",
            outcome.alias("outcome"),
        )
        .withColumn("spell", F.col("lap") - pair_row_number)
        .groupBy(*CAR_KEY, "rival_id", "spell")
        .agg(
            F.min("lap").alias("first_lap"),
            F.max("lap").alias("last_lap"),
            F.count("*").alias("laps"),
            F.min("interval_ms").alias("closest_ms"),
            F.max_by("outcome", "lap").alias("outcome"),
        )
        .filter(F.col("laps") >= settings.battle_laps)
        .join(races, "race_id")
        .select(
            *CAR_KEY,
            "first_lap",
            "last_lap",
            "rival_id",
            "year",
            "laps",
            "closest_ms",
            "outcome",
        )
    )


def _build_race_trace(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Return each car's laps up to its first missing lap time, with elapsed time and pit flags.

    Both inputs come from `copartition_by_race`, so later windows by car or lap need no shuffle.
    """
    lap = F.col("lap")
    stops_by_race = pit_stops.groupBy("race_id").agg(
        F.collect_set(F.struct("driver_id", "lap")).alias("stops")
    )

    def has_pit_stop(lap_number: Column) -> Column:
        stop = F.struct("driver_id", lap_number.alias("lap"))
        return F.coalesce(F.array_contains("stops", stop), F.lit(False))

    car_window = Window.partitionBy(*CAR_KEY).orderBy("lap")
    elapsed = F.sum("milliseconds").over(
        car_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    next_lap_time = F.when(
        F.lead("lap").over(car_window) - 1 == lap,
        F.lead("milliseconds").over(car_window),
    )
    return (
        lap_times.filter((lap >= 1) & F.col("milliseconds").isNotNull())
        .select(*LAP_KEY, "milliseconds")
        .distinct()
        .select(
            *LAP_KEY,
            elapsed.alias("elapsed_ms"),
            (elapsed + next_lap_time).alias("next_ms"),
            F.row_number().over(car_window).alias("timed_laps"),
        )
        .filter(F.col("timed_laps") == lap)
        .join(stops_by_race, "race_id", "left")
        .withColumns(
            {
                "near_pits": has_pit_stop(lap) | has_pit_stop(lap - 1),
                "pits_next": has_pit_stop(lap + 1),
            }
        )
        .drop("stops", "timed_laps")
    )


# DuckDB reference query that the tests compare the Spark job against, at the default settings.
CLOSE_BATTLES_SQL = f"""
WITH trace AS (
    SELECT *, lag(driver_id) OVER (PARTITION BY race_id, lap
                                   ORDER BY elapsed_ms, driver_id) AS rival_id
    FROM ({GAP_TO_LEADER_SQL}) WHERE elapsed_ms IS NOT NULL),
chases AS (
    SELECT *,
           lap - row_number() OVER (PARTITION BY race_id, driver_id, rival_id ORDER BY lap) AS run
    FROM trace t
    WHERE interval_ms <= 1000 AND NOT EXISTS (
        SELECT * FROM pit_stops p WHERE p.race_id = t.race_id
        AND p.driver_id IN (t.driver_id, t.rival_id) AND p.lap IN (t.lap, t.lap - 1))),
spells AS (
    SELECT race_id, driver_id, min(lap) AS first_lap, max(lap) AS last_lap, rival_id, year,
           count(*) AS laps, min(interval_ms) AS closest_ms
    FROM chases JOIN races USING (race_id)
    GROUP BY race_id, driver_id, rival_id, year, run HAVING laps >= 3)
SELECT s.*,
       CASE WHEN EXISTS (SELECT * FROM pit_stops p WHERE p.race_id = s.race_id
                         AND p.driver_id IN (s.driver_id, s.rival_id) AND p.lap = last_lap + 1)
            THEN 'pit'
            WHEN own.elapsed_ms IS NULL OR rival.elapsed_ms IS NULL THEN 'ended'
            WHEN own.elapsed_ms < rival.elapsed_ms THEN 'passed' ELSE 'held' END AS outcome
FROM spells s
LEFT JOIN trace own
  ON own.race_id = s.race_id AND own.driver_id = s.driver_id AND own.lap = last_lap + 1
LEFT JOIN trace rival
  ON rival.race_id = s.race_id AND rival.driver_id = s.rival_id AND rival.lap = last_lap + 1"""
