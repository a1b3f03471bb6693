"""Lap time and pit stop analysis: race trace, stints, teammate pace, undercuts and sketches.

A *clean* lap is representative of a car's pace: it has a time and is not the opening lap, an in-lap
or an out-lap. Duplicate laps and stops count once, except in the two sketch-based jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger import schemas
from lapledger.qualifying import build_teammate_edges
from lapledger.results import race_entries
from lapledger.schemas import CAR_KEY, LAP_KEY, DRIVER_SEASON_KEY, TEAM_SEASON_KEY
from lapledger.settings import DEFAULT_SETTINGS, Settings
from lapledger.sql_terms import DISTINCT_LAPS_CTE, SEATS_CTE
from lapledger.storage import publish_version, new_scratch_path, write_scratch_table

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 250
# 2^16 HyperLogLog registers take 32 KiB and have a standard error of 0.4%.
HLL_LOG_REGISTERS = 16


def collect_laps_per_car(
    lap_times: DataFrame, pit_stops: DataFrame, *fields: str
) -> DataFrame:
    """Return one row per car with sorted, deduplicated `laps` and `pit_laps` arrays.

    Each element of `laps` is a struct of `lap` and `fields`. Map-side aggregation keeps duplicate
    rows and repeated keys out of the shuffle, and downstream joins run per car instead of per lap.
    Array size is bounded by race length, regardless of dataset size.
    """
    sorted_laps = F.sort_array(F.collect_set(F.struct("lap", *fields)))
    stops = pit_stops.groupBy(*CAR_KEY).agg(
        F.sort_array(F.collect_set("lap")).alias("pit_laps")
    )
    return (
        lap_times.groupBy(*CAR_KEY)
        .agg(sorted_laps.alias("laps"))
        .join(stops, CAR_KEY, "left")
        .withColumn("pit_laps", F.coalesce("pit_laps", F.array()))
    )


def gap_to_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each car's elapsed time and its gaps to the leader and the car ahead on every lap.

    Elapsed time is null from a car's first missing or untimed lap onward.
    """
    lap_times = spark.read.schema(schemas.LAP_TIMES_SCHEMA).parquet(
        f"{data_dir}/lap_times.parquet"
    )

    car_window = (
        Window.partitionBy(*CAR_KEY)
        .orderBy("lap")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    lap_ms = F.when(F.col("lap") >= 1, F.col("milliseconds"))
    has_all_laps = F.count(lap_ms).over(car_window) == F.col("lap")
    elapsed = F.col("elapsed_ms")
    lap_window = Window.partitionBy("race_id", "lap").orderBy(
        elapsed.asc_nulls_last(), "driver_id"
    )
    return (
        lap_times.groupBy(*CAR_KEY)
        .agg(F.collect_set(F.struct("lap", "milliseconds")).alias("laps"))
        .select(*CAR_KEY, F.inline("laps"))
        .select(
            *LAP_KEY,
            F.when(has_all_laps, F.sum(lap_ms).over(car_window)).alias("elapsed_ms"),
        )
        .withColumn("gap_ms", elapsed - F.first(elapsed).over(lap_window))
        .withColumn("interval_ms", elapsed - F.lag(elapsed).over(lap_window))
    )


def stint_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each car's race into stints and compute their best and median clean lap times.

    An in-lap is the last lap of its stint.
    """
    lap_times = spark.read.schema(schemas.LAP_TIMES_SCHEMA).parquet(
        f"{data_dir}/lap_times.parquet"
    )
    pit_stops = spark.read.schema(schemas.PIT_STOPS_SCHEMA).parquet(
        f"{data_dir}/pit_stops.parquet"
    )
    prev_end = F.col("earlier_in_lap")
    end = F.col("in_lap")

    def is_in_stint(lap: Column) -> Column:
        return (prev_end.isNull() | (lap.lap > prev_end)) & (
            end.isNull() | (lap.lap <= end)
        )

    def is_clean(lap: Column) -> Column:
        is_flying_lap = (
            lap.lap > F.greatest(prev_end + 1, F.lit(1))
        ) & ~lap.lap.eqNullSafe(end)
        return is_flying_lap & lap.milliseconds.isNotNull()

    n_times = F.size("times")
    lower_median = F.get("times", F.shiftright(n_times - 1, 1))
    upper_median = F.get("times", F.shiftright(n_times, 1))
    return (
        collect_laps_per_car(lap_times, pit_stops, "milliseconds")
        .withColumn("stint", F.explode(F.sequence(F.lit(1), F.size("pit_laps") + 1)))
        .withColumn("earlier_in_lap", F.get("pit_laps", F.col("stint") - 2))
        .withColumn("in_lap", F.get("pit_laps", F.col("stint") - 1))
        .filter(F.exists("laps", is_in_stint))
        .withColumn("run", F.filter("laps", is_in_stint))
        .withColumn("times", F.sort_array(F.filter("run", is_clean)["milliseconds"]))
        .select(
            *CAR_KEY,
            "stint",
            F.array_min("run.lap").alias("first_lap"),
            F.array_max("run.lap").alias("last_lap"),
            F.size("run").cast("long").alias("laps"),
            n_times.cast("long").alias("clean_laps"),
            F.get("times", 0).alias("best_ms"),
            ((lower_median.cast("double") + upper_median) / 2).alias("median_ms"),
        )
    )


def teammate_race_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median lap time gap between teammates per season, over laps clean for both.

    Each pair is computed in one direction and then mirrored. Spark's exact `median` merges per-task
    counts of each distinct value. Gaps are whole milliseconds, so the aggregation state grows with
    their range rather than the number of laps.
    """
    lap_times = spark.read.schema(schemas.LAP_TIMES_SCHEMA).parquet(
        f"{data_dir}/lap_times.parquet"
    )
    pit_stops = spark.read.schema(schemas.PIT_STOPS_SCHEMA).parquet(
        f"{data_dir}/pit_stops.parquet"
    )
    results = spark.read.schema(schemas.RESULTS_SCHEMA).parquet(
        f"{data_dir}/results.parquet"
    )
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")

    def is_non_pit_lap(lap: Column) -> Column:
        return ~F.array_contains("pit_laps", lap.lap) & ~F.array_contains(
            "pit_laps", lap.lap - 1
        )

    timed_laps = lap_times.filter(
        (F.col("lap") > 1) & F.col("milliseconds").isNotNull()
    )
    car_laps = collect_laps_per_car(timed_laps, pit_stops, "milliseconds").select(
        *CAR_KEY, F.map_from_entries(F.filter("laps", is_non_pit_lap)).alias("ours")
    )
    pairs = build_teammate_edges(results.join(races, "race_id"), "race_id", "year")

    shared_laps = F.array_intersect(F.map_keys("ours"), F.map_keys("theirs"))
    gap = F.col("ours")[F.col("lap")] - F.col("theirs")[F.col("lap")]
    pair_stats = (
        pairs.filter(F.col("driver_id") < F.col("mate_id"))
        .join(car_laps.hint("merge"), CAR_KEY)
        .join(
            car_laps.toDF("race_id", "mate_id", "theirs").hint("merge"),
            ["race_id", "mate_id"],
        )
        .select("*", F.posexplode(shared_laps).alias("nth", "lap"))
        .select("driver_id", "mate_id", "year", "nth", gap.alias("gap"))
        .groupBy("driver_id", "mate_id", "year")
        .agg(
            F.count_if(F.col("nth") == 0).alias("races"),
            F.count("*").alias("laps"),
            F.count_if(F.col("gap") < 0).alias("faster"),
            F.count_if(F.col("gap") > 0).alias("slower"),
            F.median("gap").alias("median_gap_ms"),
        )
    )
    forward = F.struct(
        "driver_id", "mate_id", "races", "laps", "faster", "median_gap_ms"
    )
    mirrored = F.struct(
        F.col("mate_id").alias("driver_id"),
        F.col("driver_id").alias("mate_id"),
        "races",
        "laps",
        F.col("slower").alias("faster"),
        (0 - F.col("median_gap_ms")).alias("median_gap_ms"),
    )
    return pair_stats.select("year", F.inline(F.array(forward, mirrored)))


def neutralised_periods(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Detect each race's safety-car and red-flag periods from lap times.

    Each lap is represented by its fastest time, so a few slow cars have no effect. A lap is
    neutralised if that time exceeds the race's median of such times by more than
    `settings.neutralised_pct` percent. The opening lap is excluded.
    """
    lap_times = spark.read.schema(schemas.LAP_TIMES_SCHEMA).parquet(
        f"{data_dir}/lap_times.parquet"
    )
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")

    # The windows run after aggregation, on one row per race and lap.
    race_window = Window.partitionBy("race_id")
    return (
        lap_times.filter((F.col("lap") > 1) & F.col("milliseconds").isNotNull())
        .groupBy("race_id", "lap")
        .agg(F.min("milliseconds").cast("double").alias("best_ms"))
        .withColumn("usual_ms", F.median("best_ms").over(race_window))
        .filter(
            F.col("best_ms") * 100
            > F.col("usual_ms") * (100 + settings.neutralised_pct)
        )
        .withColumn(
            "run", F.col("lap") - F.row_number().over(race_window.orderBy("lap"))
        )
        .groupBy("race_id", "run")
        .agg(F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"))
        .withColumn("period", F.row_number().over(race_window.orderBy("first_lap")))
        .withColumn("laps", F.col("last_lap") - F.col("first_lap") + 1)
        .join(races, "race_id")
        .select("race_id", "period", "year", "first_lap", "last_lap", "laps")
    )


def distinct_pit_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each car's distinct pit laps, which can be joined to laps without duplicating rows."""
    pit_stops = spark.read.schema(schemas.PIT_STOPS_SCHEMA).parquet(
        f"{data_dir}/pit_stops.parquet"
    )
    return pit_stops.select(*LAP_KEY).distinct()


def pit_crew_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each team's pit stop times per season, relative to each race's median stop.

    Pit lanes differ in length, so only relative times are comparable across races. A stop is
    attributed to the team of the car's first entry.
    """
    pit_stops = spark.read.schema(schemas.PIT_STOPS_SCHEMA).parquet(
        f"{data_dir}/pit_stops.parquet"
    )
    car_teams = (
        race_entries(spark, data_dir)
        .groupBy(*CAR_KEY, "year")
        .agg(F.min_by("constructor_id", "result_id").alias("constructor_id"))
    )
    race_median_ms = F.median("milliseconds").over(Window.partitionBy("race_id"))
    return (
        pit_stops.filter(F.col("milliseconds").isNotNull())
        .distinct()
        .withColumn("loss", F.col("milliseconds") - race_median_ms)
        .join(car_teams, CAR_KEY)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.count("*").alias("stops"),
            F.count_if(F.col("loss") < 0).alias("quicker"),
            F.median("loss").alias("median_loss_ms"),
        )
    )


def pit_undercuts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find undercut attempts, where a car pits shortly before the car directly ahead of it.

    An attempt spans the attacker's in-lap through the rival's out-lap. `gained_ms` is the time the
    attacker gained over those laps, or null if either car is missing a lap time. `outcome` is
    derived from the positions on the last of those laps.
    """
    lap_times = spark.read.schema(schemas.LAP_TIMES_SCHEMA).parquet(
        f"{data_dir}/lap_times.parquet"
    )
    pit_stops = spark.read.schema(schemas.PIT_STOPS_SCHEMA).parquet(
        f"{data_dir}/pit_stops.parquet"
    )
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")
    first_lap = F.col("lap")
    last_lap = F.col("rival_lap") + 1

    def get_position(lap: Column) -> Column:
        return F.get("laps", F.array_position("laps.lap", lap).cast("int") - 1)[
            "position"
        ]

    attempt_laps = F.filter("laps", lambda lap: lap.lap.between(first_lap, last_lap))
    total_ms = F.aggregate(
        attempt_laps, F.lit(0).cast("long"), lambda acc, lap: acc + lap.milliseconds
    )
    attempt_ms = F.when(F.size(attempt_laps) == last_lap - first_lap + 1, total_ms)

    stops = collect_laps_per_car(
        lap_times, pit_stops, "position", "milliseconds"
    ).select("*", F.posexplode("pit_laps").alias("earlier_stops", "in_lap"))
    in_lap = F.col("in_lap")
    max_lap_gap = settings.undercut_laps
    candidate_laps = F.filter(
        "laps", lambda lap: lap.lap.between(in_lap, in_lap + max_lap_gap + 1)
    )
    attacker_stops = stops.select(
        *CAR_KEY,
        in_lap.alias("lap"),
        (get_position(in_lap - 1) - 1).alias("target"),
        candidate_laps.alias("laps"),
    )
    # A rival's stop can respond to an attempt up to `max_lap_gap` laps earlier, but only after its
    # previous stop. Explode over those laps to allow an equi-join instead of comparing all cars.
    earliest_lap = F.greatest(
        in_lap - max_lap_gap, F.get("pit_laps", F.col("earlier_stops") - 1) + 1
    )
    rival_stops = (
        stops.filter(earliest_lap < in_lap)
        .withColumn("lap", F.explode(F.sequence(earliest_lap, in_lap - 1)))
        .withColumn("rival_lap", in_lap)
        .select(
            "race_id",
            "lap",
            get_position(first_lap - 1).alias("target"),
            F.col("driver_id").alias("rival_id"),
            "rival_lap",
            attempt_ms.alias("rival_ms"),
            get_position(last_lap).alias("rival_position"),
        )
    )
    is_ahead = get_position(last_lap) < F.col("rival_position")
    return (
        attacker_stops.join(rival_stops.hint("merge"), ["race_id", "lap", "target"])
        .join(races, "race_id")
        .select(
            *LAP_KEY,
            "rival_id",
            "year",
            "rival_lap",
            (F.col("rival_ms") - attempt_ms).alias("gained_ms"),
            F.when(is_ahead, "passed")
            .when(~is_ahead, "held")
            .otherwise("unknown")
            .alias("outcome"),
        )
    )


def lap_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the gap to each race's fastest lap, per season and driver."""
    lap_times = spark.read.schema(schemas.LAP_TIMES_SCHEMA).parquet(
        f"{data_dir}/lap_times.parquet"
    )
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")

    timed_laps = lap_times.filter(F.col("milliseconds").isNotNull())
    fastest_laps = (
        timed_laps.groupBy("race_id")
        .agg(F.min("milliseconds").alias("fastest_ms"))
        .join(races.select("race_id", "year"), "race_id")
    )
    # Materialise so Spark knows the size and can broadcast it if small, avoiding a shuffle of laps.
    fastest_laps = write_scratch_table(fastest_laps, "fastest-laps")

    gap_ms = (F.col("milliseconds") - F.col("fastest_ms")).cast("double")
    return (
        timed_laps.join(fastest_laps, "race_id")
        # Spark sorts this aggregate's input, which is fastest with the highest-cardinality key first.
        .groupBy("driver_id", "year")
        .agg(
            F.count("*").alias("laps"),
            F.percentile_approx(gap_ms, [0.1, 0.5, 0.9], QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select(
            *DRIVER_SEASON_KEY,
            "laps",
            F.col("quantiles")[0].alias("p10_ms"),
            F.col("quantiles")[1].alias("p50_ms"),
            F.col("quantiles")[2].alias("p90_ms"),
        )
    )


def lap_starts_estimate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct drivers and starts per season, per decade and overall.

    Compact per-season HyperLogLog sketches are published to `output` and merged for each estimate.
    """
    lap_times = spark.read.schema(schemas.LAP_TIMES_SCHEMA).parquet(
        f"{data_dir}/lap_times.parquet"
    )
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")

    sketches = (
        lap_times.groupBy(*CAR_KEY)
        .count()
        .join(races, "race_id")
        .groupBy("year")
        .agg(
            F.sum("count").alias("lap_rows"),
            F.hll_sketch_agg("driver_id", HLL_LOG_REGISTERS).alias("drivers"),
            F.hll_sketch_agg(F.xxhash64(*CAR_KEY), HLL_LOG_REGISTERS).alias("starts"),
        )
    )
    with publish_version(
        spark, output or new_scratch_path(spark, "season-sketches")
    ) as path:
        sketches.write.parquet(path)

    periods = [
        "year",
        (F.col("year") - F.pmod("year", 10)).alias("decade"),
        F.lit(0).alias("all"),
    ]
    return (
        spark.read.schema(sketches.schema)
        .parquet(path)
        .unpivot(["lap_rows", "drivers", "starts"], periods, "level", "period")
        .groupBy("level", "period")
        .agg(
            F.sum("lap_rows").alias("lap_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("drivers")).alias("drivers"),
            F.hll_sketch_estimate(F.hll_union_agg("starts")).alias("starts"),
        )
    )


# DuckDB reference queries that the tests compare the jobs against, at the default settings.

_CLEAN = "lap > 1 AND milliseconds IS NOT NULL AND NOT pit_in AND NOT after_stop"

GAP_TO_LEADER_SQL = f"""
WITH {DISTINCT_LAPS_CTE},
elapsed AS (
    SELECT race_id, driver_id, lap,
           CASE WHEN count(milliseconds) FILTER (lap >= 1) OVER car = lap
                THEN sum(milliseconds) FILTER (lap >= 1) OVER car END::BIGINT AS elapsed_ms
    FROM distinct_laps WINDOW car AS (PARTITION BY race_id, driver_id ORDER BY lap))
SELECT *, elapsed_ms - min(elapsed_ms) OVER (PARTITION BY race_id, lap) AS gap_ms,
       elapsed_ms - lag(elapsed_ms) OVER (PARTITION BY race_id, lap
                                          ORDER BY elapsed_ms NULLS LAST, driver_id) AS interval_ms
FROM elapsed"""

STINT_PACE_SQL = f"""
WITH {DISTINCT_LAPS_CTE},
stinted AS (
    SELECT *, CASE WHEN {_CLEAN} THEN milliseconds END AS clean_ms,
           (SELECT count(*) + 1 FROM pit_laps p
            WHERE p.race_id = l.race_id AND p.driver_id = l.driver_id AND p.lap < l.lap) AS stint
    FROM distinct_laps l)
SELECT race_id, driver_id, stint::INT AS stint, min(lap) AS first_lap, max(lap) AS last_lap,
       count(*) AS laps, count(clean_ms) AS clean_laps, min(clean_ms) AS best_ms,
       median(clean_ms::DOUBLE) AS median_ms
FROM stinted GROUP BY race_id, driver_id, stint"""

TEAMMATE_RACE_PACE_SQL = f"""
WITH {DISTINCT_LAPS_CTE},
clean AS (SELECT * FROM distinct_laps WHERE {_CLEAN}),
mates AS (
    SELECT DISTINCT race_id, a.driver_id, b.driver_id AS mate_id
    FROM results a JOIN results b USING (race_id, constructor_id) WHERE a.driver_id != b.driver_id),
gaps AS (
    SELECT mates.*, own.milliseconds - mate.milliseconds AS gap
    FROM mates JOIN clean own USING (race_id, driver_id)
    JOIN clean mate ON (mate.race_id, mate.driver_id, mate.lap) = (own.race_id, mate_id, own.lap))
SELECT year, driver_id, mate_id, count(DISTINCT race_id) AS races, count(*) AS laps,
       count(*) FILTER (gap < 0) AS faster, median(gap::DOUBLE) AS median_gap_ms
FROM gaps JOIN races USING (race_id) GROUP BY year, driver_id, mate_id"""

DISTINCT_PIT_LAPS_SQL = "SELECT DISTINCT race_id, driver_id, lap FROM pit_stops"

PIT_CREW_PACE_SQL = f"""
WITH {SEATS_CTE},
losses AS (
    SELECT *, milliseconds - median(milliseconds::DOUBLE) OVER (PARTITION BY race_id) AS loss
    FROM (SELECT DISTINCT * FROM pit_stops WHERE milliseconds IS NOT NULL))
SELECT year, constructor_id, count(*) AS stops, count(*) FILTER (loss < 0) AS quicker,
       median(loss) AS median_loss_ms
FROM losses JOIN seats USING (race_id, driver_id) GROUP BY year, constructor_id"""

NEUTRALISED_PERIODS_SQL = """
WITH quickest AS (
    SELECT race_id, lap, min(milliseconds)::DOUBLE AS ms FROM lap_times
    WHERE lap > 1 GROUP BY race_id, lap),
slow AS (SELECT * FROM quickest QUALIFY ms * 100 > median(ms) OVER (PARTITION BY race_id) * 120),
runs AS (SELECT *, lap - row_number() OVER (PARTITION BY race_id ORDER BY lap) AS run FROM slow)
SELECT race_id, row_number() OVER (PARTITION BY race_id ORDER BY min(lap))::INT AS period, year,
       min(lap) AS first_lap, max(lap) AS last_lap, count(*)::INT AS laps
FROM runs JOIN races USING (race_id) GROUP BY race_id, year, run"""

PIT_UNDERCUTS_SQL = f"""
WITH {DISTINCT_LAPS_CTE},
duels AS (
    SELECT stop.race_id, stop.driver_id, stop.lap, rival.driver_id AS rival_id,
           (SELECT min(lap) FROM pit_laps
            WHERE race_id = stop.race_id AND driver_id = rival.driver_id AND lap >= stop.lap) AS m
    FROM pit_laps stop
    JOIN distinct_laps own
      ON (own.race_id, own.driver_id, own.lap) = (stop.race_id, stop.driver_id, stop.lap - 1)
    JOIN distinct_laps rival
      ON rival.race_id = own.race_id AND rival.lap = own.lap AND rival.position = own.position - 1)
SELECT d.race_id, d.driver_id, d.lap, rival_id, year, m AS rival_lap,
       CASE WHEN count(milliseconds) = 2 * (m + 2 - d.lap)
            THEN sum(if(l.driver_id = rival_id, 1, -1) * milliseconds)::BIGINT END AS gained_ms,
       CASE max(position) FILTER (l.lap = m + 1 AND l.driver_id = d.driver_id)
            < max(position) FILTER (l.lap = m + 1 AND l.driver_id = rival_id)
            WHEN true THEN 'passed' WHEN false THEN 'held' ELSE 'unknown' END AS outcome
FROM duels d JOIN races USING (race_id)
LEFT JOIN distinct_laps l ON l.race_id = d.race_id AND l.driver_id IN (d.driver_id, rival_id)
                         AND l.lap BETWEEN d.lap AND m + 1
WHERE m BETWEEN d.lap + 1 AND d.lap + 5
GROUP BY d.race_id, d.driver_id, d.lap, rival_id, year, m"""
