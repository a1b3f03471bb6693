"""Car reliability as survival curves, comparable across races of different lengths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger import schemas
from lapledger.results import DIGITS, race_entries
from lapledger.schemas import CAR_KEY
from lapledger.settings import DEFAULT_SETTINGS, Settings
from lapledger.sql_terms import ENTRIES_CTE

# The `position_text` of a car that retired, as opposed to one that was excluded or never started.
RETIRED = "R"


def reliability_curves(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate a car's survival probability after each lap, per decade (Kaplan and Meier, 1958).

    A raw finishing rate is biased towards eras with short races, so finishers are right-censored:
    they count as `at_risk` only through their last lap. A car with no laps in a timed race is
    treated as stopping on lap 0. Races without timing data are excluded.
    """
    lap_times = spark.read.schema(schemas.LAP_TIMES_SCHEMA).parquet(
        f"{data_dir}/lap_times.parquet"
    )
    results = spark.read.schema(schemas.RESULTS_SCHEMA).parquet(
        f"{data_dir}/results.parquet"
    )

    position_text = F.col("position_text")
    year = F.col("year")
    starters = race_entries(
        spark,
        data_dir,
        results.filter((position_text == RETIRED) | position_text.rlike(DIGITS)),
    )
    # Aggregate per race so a single join both filters to timed races and adds each car's last lap.
    timed_races = (
        lap_times.groupBy(*CAR_KEY)
        .agg(F.max("lap").alias("lap"))
        .groupBy("race_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("driver_id", "lap"))).alias(
                "distances"
            )
        )
    )
    # The windows run after aggregation, on one row per decade and lap.
    decade_window = Window.partitionBy("decade").orderBy("lap")
    at_risk_window = decade_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    return (
        starters.filter(year >= settings.reliability_since)
        .join(timed_races, "race_id")
        .groupBy(
            (year - F.pmod(year, 10)).alias("decade"),
            F.zeroifnull(F.col("distances")[F.col("driver_id")]).alias("lap"),
        )
        .agg(
            F.count_if(~F.col("classified")).alias("retired"),
            F.count_if("classified").alias("finished"),
        )
        .withColumn(
            "at_risk", F.sum(F.col("retired") + F.col("finished")).over(at_risk_window)
        )
        .withColumn(
            "survival",
            F.product(1 - F.col("retired") / F.col("at_risk")).over(decade_window),
        )
        .select("decade", "lap", "at_risk", "retired", "finished", "survival")
    )


# DuckDB reference query that the tests compare the job against, at the default settings.
RELIABILITY_CURVES_SQL = f"""
WITH {ENTRIES_CTE},
runs AS (
    SELECT (year // 10 * 10)::INT AS decade, classified,
           (SELECT coalesce(max(lap), 0) FROM lap_times l
            WHERE l.race_id = e.race_id AND l.driver_id = e.driver_id) AS lap
    FROM entries e
    WHERE year >= 1982 AND (classified OR position_text = 'R')
      AND race_id IN (SELECT race_id FROM lap_times)),
steps AS (
    SELECT decade, lap,
           (sum(count(*)) OVER (PARTITION BY decade ORDER BY lap DESC))::BIGINT AS at_risk,
           count(*) FILTER (NOT classified) AS retired, count(*) FILTER (classified) AS finished
    FROM runs GROUP BY decade, lap)
SELECT *, product(1 - retired / at_risk) OVER (PARTITION BY decade ORDER BY lap) AS survival
FROM steps"""
