"""Pit strategy analysis: frequent stint patterns per season and tyre wear per race."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger import schemas
from lapledger.algorithms import evaluate_once, skew_safe_left_join
from lapledger.pace import collect_laps_per_car
from lapledger.schemas import CAR_KEY
from lapledger.settings import DEFAULT_SETTINGS, Settings
from lapledger.sql_terms import DISTINCT_LAPS_CTE, PIT_LAPS_CTE
from lapledger.storage import ensure_checkpoint_dir

# Above this squared correlation between tyre age and lap number, their effects cannot be separated.
MAX_COLLINEARITY = 0.9999


def pit_strategies(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Encode each car's strategy as a string of short, medium and long stints (S, M, L).

    Multiple stops on one lap count once. A final stint that does not end in a stop is not encoded.
    """
    pit_stops = spark.read.schema(schemas.PIT_STOPS_SCHEMA).parquet(
        f"{data_dir}/pit_stops.parquet"
    )
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")
    min_medium_laps, min_long_laps = settings.stint_laps

    def classify_stint(pit_lap: Column, stop_index: Column) -> Column:
        laps = pit_lap.cast("long") - F.zeroifnull(F.get("pit_laps", stop_index - 1))
        return (
            F.when(laps < min_medium_laps, "S")
            .when(laps < min_long_laps, "M")
            .otherwise("L")
        )

    return (
        pit_stops.groupBy(*CAR_KEY)
        .agg(F.sort_array(F.collect_set("lap")).alias("pit_laps"))
        .join(races, "race_id")
        .select(
            *CAR_KEY,
            "year",
            F.array_join(F.transform("pit_laps", classify_stint), "").alias("strategy"),
        )
    )


def pit_strategy_patterns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each season's frequent stint subsequences and the number of `cars` matching each.

    Gaps are allowed: "MLS" contains "MS" but not "SM". `exact_cars` counts exact strategy matches.
    """
    strategies = pit_strategies(spark, data_dir, settings)
    return (
        find_frequent_subsequences(
            strategies, ["year"], "strategy", settings.pattern_support_pct
        )
        .toDF("year", "pattern", "cars", "exact_cars", "season_cars")
        .withColumn("pct", F.col("cars") / F.col("season_cars") * 100)
    )


def find_frequent_subsequences(
    rows: DataFrame, group: Sequence[str], sequence_col: str, min_support_pct: int
) -> DataFrame:
    """Find the subsequences that occur in at least `min_support_pct` percent of rows per `group`.

    `support` counts rows containing the `pattern`, `exact` rows equal to it, and `total` all rows.

    Implements PrefixSpan (Pei et al., 2001), with one pass per pattern length across all groups and
    patterns. Each pattern keeps only the suffix after its earliest match in each string, and is
    extended with the symbols in that suffix. Identical strings and suffixes are aggregated into
    counts, so even a strategy used by a third of all cars takes one row.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    suffix = F.col("rest")
    symbol = F.col("letter")
    pattern_key = [*group, "pattern", "total"]
    sequence_counts = (
        rows.groupBy(*group, F.col(sequence_col).alias("rest")).count().checkpoint()
    )
    group_totals = sequence_counts.groupBy(*group).agg(F.sum("count").alias("total"))
    # `unbroken` counts the strings that have the pattern as a contiguous prefix.
    projected = skew_safe_left_join(
        sequence_counts, group_totals, group, spread=suffix
    ).withColumns({"pattern": F.lit(""), "unbroken": F.col("count")})
    patterns_by_length = []
    while not patterns_by_length or not projected.isEmpty():
        candidates = (
            projected.filter(suffix != "")
            .withColumn("letter", F.explode(F.array_distinct(F.split(suffix, ""))))
            .withColumns(
                {
                    "pattern": F.concat("pattern", symbol),
                    "rest": F.substr(suffix, F.position(symbol, suffix) + 1),
                    "unbroken": F.when(
                        suffix.startswith(symbol), F.col("unbroken")
                    ).otherwise(0),
                }
            )
            .groupBy(*pattern_key, "rest")
            .agg(F.sum("count").alias("count"), F.sum("unbroken").alias("unbroken"))
            .checkpoint()
        )
        frequent = (
            candidates.groupBy(*pattern_key)
            .agg(
                F.sum("count").alias("support"),
                F.sum(F.when(suffix == "", F.col("unbroken")).otherwise(0)).alias(
                    "exact"
                ),
            )
            .filter(F.col("support") * 100 >= F.col("total") * min_support_pct)
        )
        patterns_by_length.append(
            frequent.select(*group, "pattern", "support", "exact", "total")
        )
        projected = candidates.filter(suffix != "").join(
            frequent, pattern_key, "left_semi"
        )
    return reduce(DataFrame.union, patterns_by_length)


def tyre_wear(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate, per race, the time lost per lap of tyre age and the lap time trend from fuel burn.

    Fits lap times by least squares as a driver fixed effect, plus `wear_ms` times the laps since
    the car's last stop, plus `trend_ms` times the lap number. Only clean laps near the car's best
    are used. Both coefficients are null when there are too few stops to separate them.

    Demeaning within each car eliminates the fixed effects. Each car is therefore aggregated to five
    sums, and the two normal equations are solved from their totals per race.
    """
    lap_times = spark.read.schema(schemas.LAP_TIMES_SCHEMA).parquet(
        f"{data_dir}/lap_times.parquet"
    )
    pit_stops = spark.read.schema(schemas.PIT_STOPS_SCHEMA).parquet(
        f"{data_dir}/pit_stops.parquet"
    )
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")

    def is_clean_lap(lap: Column) -> Column:
        return ~F.array_contains("pit_laps", lap.lap) & ~F.array_contains(
            "pit_laps", lap.lap - 1
        )

    timed_laps = lap_times.filter(
        (F.col("lap") > 1) & F.col("milliseconds").isNotNull()
    )
    last_pit_lap = F.array_max(
        F.filter("pit_laps", lambda pit_lap: pit_lap < F.col("lap"))
    )
    col_pairs = [
        ("age", "age"),
        ("lap", "lap"),
        ("age", "lap"),
        ("age", "loss"),
        ("lap", "loss"),
    ]
    sum_cols = [f"{a}_{b}" for a, b in col_pairs]
    age_age, lap_lap, age_lap, age_loss, lap_loss = map(F.col, sum_cols)
    is_identifiable = age_lap**2 <= MAX_COLLINEARITY * age_age * lap_lap
    determinant = F.when(is_identifiable, F.nullifzero(age_age * lap_lap - age_lap**2))
    return (
        collect_laps_per_car(timed_laps, pit_stops, "milliseconds")
        .withColumn("laps", evaluate_once(F.filter("laps", is_clean_lap)))
        .withColumn("best", F.array_min("laps.milliseconds").cast("double"))
        .select(*CAR_KEY, "pit_laps", "best", F.inline("laps"))
        .withColumn("loss", F.col("milliseconds") - F.col("best"))
        .filter(F.col("loss") * 100 <= F.col("best") * settings.wear_margin_pct)
        .withColumn("age", F.col("lap").cast("long") - F.zeroifnull(last_pit_lap))
        .groupBy(*CAR_KEY)
        .agg(
            F.count("*").alias("laps"),
            *(F.regr_sxy(a, b).alias(f"{a}_{b}") for a, b in col_pairs),
        )
        .groupBy("race_id")
        .agg(
            F.count("*").alias("cars"),
            *(F.sum(name).alias(name) for name in ["laps", *sum_cols]),
        )
        .join(pit_stops.select("race_id").distinct(), "race_id", "left_semi")
        .join(races, "race_id")
        .select(
            "race_id",
            "year",
            "laps",
            "cars",
            ((age_loss * lap_lap - lap_loss * age_lap) / determinant).alias("wear_ms"),
            ((lap_loss * age_age - age_loss * age_lap) / determinant).alias("trend_ms"),
        )
    )


# DuckDB reference queries for the default settings. The tests compare job output against them.

PIT_STRATEGIES_SQL = f"""
WITH {PIT_LAPS_CTE},
stints AS (
    SELECT *, lap - lag(lap, 1, 0) OVER (PARTITION BY race_id, driver_id ORDER BY lap) AS laps
    FROM pit_laps)
SELECT race_id, driver_id, year,
       string_agg(CASE WHEN laps < 10 THEN 'S' WHEN laps < 20 THEN 'M' ELSE 'L' END, ''
                  ORDER BY lap) AS strategy
FROM stints JOIN races USING (race_id) GROUP BY race_id, driver_id, year"""

PIT_STRATEGY_PATTERNS_SQL = f"""
WITH RECURSIVE strategies AS ({PIT_STRATEGIES_SQL}),
shown(race_id, driver_id, pattern, rest) AS (
    SELECT race_id, driver_id, '', strategy FROM strategies
    UNION
    SELECT race_id, driver_id, pattern || if(taken, rest[1], ''), rest[2:]
    FROM shown, (VALUES (true), (false)) choice(taken) WHERE rest != ''),
seasons AS (SELECT year, count(*) AS season_cars FROM strategies GROUP BY year)
SELECT year, pattern, count(*) AS cars, count(*) FILTER (pattern = strategy) AS exact_cars,
       season_cars, cars / season_cars * 100 AS pct
FROM shown JOIN strategies USING (race_id, driver_id) JOIN seasons USING (year)
WHERE rest = '' AND pattern != ''
GROUP BY year, pattern, season_cars HAVING cars * 100 >= season_cars"""

TYRE_WEAR_SQL = f"""
WITH {DISTINCT_LAPS_CTE},
kept AS (
    SELECT *, lap - (SELECT coalesce(max(p.lap), 0) FROM pit_laps p WHERE p.lap < l.lap
                     AND p.race_id = l.race_id AND p.driver_id = l.driver_id) AS age,
           milliseconds - min(milliseconds) OVER car AS loss
    FROM distinct_laps l
    WHERE lap > 1 AND NOT pit_in AND NOT after_stop AND race_id IN (SELECT race_id FROM pit_stops)
    WINDOW car AS (PARTITION BY race_id, driver_id)
    QUALIFY 100 * milliseconds <= 107 * min(milliseconds) OVER car),
centred AS (
    SELECT race_id, driver_id, age - avg(age) OVER car AS a, lap - avg(lap) OVER car AS n,
           loss - avg(loss) OVER car AS t
    FROM kept WINDOW car AS (PARTITION BY race_id, driver_id)),
sums AS (
    SELECT race_id, count(*) AS laps, count(DISTINCT driver_id) AS cars, fsum(a * a) AS aa,
           fsum(n * n) AS nn, fsum(a * n) AS an, fsum(a * t) AS ta, fsum(n * t) AS tn,
           CASE WHEN aa * nn > 0 AND an * an <= 0.9999 * aa * nn THEN aa * nn - an * an END AS det
    FROM centred GROUP BY race_id)
SELECT race_id, year, laps, cars, (ta * nn - tn * an) / det AS wear_ms,
       (tn * aa - ta * an) / det AS trend_ms
FROM sums JOIN races USING (race_id)"""
