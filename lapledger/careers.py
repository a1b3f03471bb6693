"""Career aggregates and metrics for comparing drivers across eras."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger.algorithms import round_half_even
from lapledger.championship import CHAMPION_YEARS_SQL, champion_years
from lapledger.laps import laps_led
from lapledger.results import driver_names, race_entries
from lapledger.schemas import DRIVER_SEASON_KEY
from lapledger.seasons import sprint_points
from lapledger.settings import DEFAULT_SETTINGS, Settings
from lapledger.sql_terms import ENTRIES_CTE, NAMES_CTE, round_half_even_sql

# Metrics available in every era, ordered from the most common achievement to the rarest, each
# with its chart label and unit.
PROFILE_AXES = (
    {"key": "starts", "label": "Starts", "unit": ""},
    {"key": "points", "label": "Points finishes", "unit": "%"},
    {"key": "podium", "label": "Podium rate", "unit": "%"},
    {"key": "pole", "label": "Pole rate", "unit": "%"},
    {"key": "win", "label": "Win rate", "unit": "%"},
    {"key": "titles", "label": "Titles", "unit": ""},
)
RATES = ["points", "podium", "pole", "win"]


def career_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each driver's total races, wins, podiums, poles, points and laps led."""
    entries = race_entries(spark, data_dir)
    sprints = sprint_points(spark, data_dir)
    return aggregate_careers(entries, sprints, laps_led(spark, data_dir, settings))


def aggregate_careers(
    entries: DataFrame, sprints: DataFrame, season_laps_led: DataFrame
) -> DataFrame:
    """Aggregate entries and per-season `sprint_points` and `laps_led` into `career_totals` rows.

    All sprint points count. Laps led count only for seasons in which the driver has an entry.
    """
    is_win = F.col("finish") == 1
    is_pole = F.col("grid") == 1
    season_totals = entries.groupBy(*DRIVER_SEASON_KEY).agg(
        F.count("*").alias("races"),
        F.count_if(is_win).alias("wins"),
        F.count_if(F.col("finish") <= 3).alias("podiums"),
        F.count_if(is_pole).alias("poles"),
        F.count_if("fastest_lap").alias("fastest_laps"),
        F.sum("points").alias("points"),
        F.count_if(is_win & is_pole).alias("wins_from_pole"),
    )
    count_columns = ["races", "wins", "podiums", "poles", "fastest_laps"]
    sum_columns = [*count_columns, "points", "laps_led", "wins_from_pole"]
    sprint_totals = sprints.groupBy("driver_id").agg(
        F.sum("sprint_points").alias("sprint_points")
    )
    return (
        season_totals.join(season_laps_led.hint("merge"), DRIVER_SEASON_KEY, "left")
        .groupBy("driver_id")
        .agg(*(F.sum(name).alias(name) for name in sum_columns))
        .join(sprint_totals.hint("merge"), "driver_id", "left")
        .withColumns(
            {
                "points": F.col("points") + F.zeroifnull("sprint_points"),
                "laps_led": F.zeroifnull("laps_led"),
                "wins_off_pole": F.col("wins") - F.col("wins_from_pole"),
            }
        )
        .drop("sprint_points")
    )


def wins_by_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each driver's wins by grid position, excluding wins with a null grid position."""
    return (
        race_entries(spark, data_dir)
        .filter((F.col("finish") == 1) & F.col("grid").isNotNull())
        .groupBy("driver_id", "grid")
        .agg(F.count("*").alias("wins"))
    )


def top_six_finish_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's top-six finish rate, which is comparable across points systems."""
    return (
        race_entries(spark, data_dir)
        .groupBy("driver_id")
        .agg(
            F.count("*").alias("starts"),
            F.count_if(F.col("finish") <= 6).alias("top_six"),
        )
        .withColumn("pct", F.col("top_six") / F.col("starts") * 100)
    )


def era_neutral_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rescore every career with the same points table, so totals are comparable across eras."""
    rescored_points = F.zeroifnull(
        F.get(F.lit(list(settings.points_table)), F.col("finish") - 1)
    )
    return (
        race_entries(spark, data_dir)
        .groupBy("driver_id")
        .agg(
            F.count("*").alias("starts"),
            F.sum("points").alias("awarded"),
            F.sum(rescored_points).alias("rescored"),
        )
        .withColumn("rescored_per_start", F.col("rescored") / F.col("starts"))
    )


def career_rates(entries: DataFrame) -> DataFrame:
    """Compute each driver's starts, wins, first and last year, and `RATES`.

    Rates are unrounded percentages, with retirements included in the denominator.
    """
    starts = F.count("*")
    wins = F.count_if(F.col("finish") == 1)
    return entries.groupBy("driver_id").agg(
        starts.alias("starts"),
        wins.alias("wins"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        (F.count_if(F.col("points") > 0) / starts * 100).alias("points"),
        (F.count_if(F.col("finish") <= 3) / starts * 100).alias("podium"),
        (F.count_if(F.col("grid") == 1) / starts * 100).alias("pole"),
        (wins / starts * 100).alias("win"),
    )


def winner_pool(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the top drivers by career wins, who are shown in the profile chart."""
    return (
        race_entries(spark, data_dir)
        .filter(F.col("finish") == 1)
        .groupBy("driver_id")
        .agg(F.count("*").alias("wins"))
        .orderBy(F.desc("wins"), "driver_id")
        .limit(settings.top_winners)
    )


def driver_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return profiles of the all-time top race winners, using metrics available in every era."""
    entries = race_entries(spark, data_dir)
    champions = champion_years(spark, data_dir)
    return build_winner_profiles(
        entries, champions, driver_names(spark, data_dir), settings
    )


def build_winner_profiles(
    entries: DataFrame, champions: DataFrame, names: DataFrame, settings: Settings
) -> DataFrame:
    """Build the `driver_profiles` rows, ranked by win rate as rounded for display."""
    rate_columns = ["win", "pole", "podium", "points"]
    # An unpartitioned window is safe here because it runs only over the top winners.
    win_rate_window = Window.orderBy(F.desc("win"), F.desc("wins"), "driver_id")
    return (
        career_rates(entries)
        .filter(F.col("wins") > 0)
        .orderBy(F.desc("wins"), "driver_id")
        .limit(settings.top_winners)
        .withColumns({rate: round_half_even(F.col(rate), 1) for rate in rate_columns})
        .withColumn("place", F.row_number().over(win_rate_window))
        .join(champions, "driver_id", "left")
        .join(names, "driver_id", "left")
        .select(
            "driver_id",
            "place",
            "driver",
            "last",
            "starts",
            F.concat_ws("\N{EN DASH}", "first_year", "last_year").alias("span"),
            F.col("first_year").alias("era"),
            (F.col("driver_id") == settings.focus).alias("is_focus"),
            *rate_columns,
            F.zeroifnull("titles").alias("titles"),
        )
    )


def profile_axis_shares(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Normalize each top winner's six profile metrics by the metric's maximum (null if it is 0)."""
    axes = [axis["key"] for axis in PROFILE_AXES]
    axis_max = F.max("value").over(Window.partitionBy("axis"))
    return (
        driver_profiles(spark, data_dir, settings)
        .unpivot("driver_id", axes, "axis", "value")
        .select(
            "driver_id",
            "axis",
            F.array_position(F.lit(axes), F.col("axis"))
            .cast("int")
            .alias("axis_order"),
            "value",
            F.try_divide("value", axis_max).alias("share"),
        )
    )


# DuckDB reference queries that the tests compare the Spark jobs against, at the default settings.

CAREER_TOTALS_SQL = f"""
WITH {ENTRIES_CTE}
SELECT driver_id, count(*) AS races, count(*) FILTER (finish = 1) AS wins,
       count(*) FILTER (finish <= 3) AS podiums, count(*) FILTER (grid = 1) AS poles,
       count(*) FILTER (rank = 1) AS fastest_laps,
       sum(points) + (SELECT coalesce(sum(points), 0) FROM sprint_results JOIN races USING (race_id)
                      WHERE driver_id = e.driver_id) AS points,
       (SELECT count(*) FROM lap_times JOIN races USING (race_id)
        SEMI JOIN entries USING (year, driver_id)
        WHERE position = 1 AND year >= 2015 AND driver_id = e.driver_id) AS laps_led,
       count(*) FILTER (finish = 1 AND grid = 1) AS wins_from_pole,
       count(*) FILTER (finish = 1 AND grid IS DISTINCT FROM 1) AS wins_off_pole
FROM entries e GROUP BY driver_id"""

WINS_BY_GRID_SQL = f"""
WITH {ENTRIES_CTE}
SELECT driver_id, grid, count(*) AS wins FROM entries
WHERE finish = 1 AND grid IS NOT NULL GROUP BY driver_id, grid"""

TOP_SIX_FINISH_RATE_SQL = f"""
WITH {ENTRIES_CTE}
SELECT driver_id, count(*) AS starts, count(*) FILTER (finish <= 6) AS top_six,
       top_six / starts * 100 AS pct
FROM entries GROUP BY driver_id"""

ERA_NEUTRAL_POINTS_SQL = f"""
WITH {ENTRIES_CTE},
scale AS (SELECT unnest(range(1, 11)) AS finish, unnest([25, 18, 15, 12, 10, 8, 6, 4, 2, 1]) AS due)
SELECT driver_id, count(*) AS starts, sum(points) AS awarded,
       coalesce(sum(due), 0)::BIGINT AS rescored, rescored / starts AS rescored_per_start
FROM entries LEFT JOIN scale USING (finish) GROUP BY driver_id"""

WINNER_POOL_SQL = f"""
WITH {ENTRIES_CTE}
SELECT driver_id, count(*) AS wins FROM entries WHERE finish = 1
GROUP BY driver_id ORDER BY wins DESC, driver_id LIMIT 30"""


def _rate_sql(condition: str) -> str:
    return round_half_even_sql(f"count(*) FILTER ({condition}) / count(*) * 100", 1)


DRIVER_PROFILES_SQL = f"""
WITH {ENTRIES_CTE}, {NAMES_CTE},
winners AS (
    SELECT driver_id, count(*) FILTER (finish = 1) AS wins, count(*) AS starts,
           min(year) || chr(8211) || max(year) AS span, min(year) AS era,
           {_rate_sql("finish = 1")} AS win, {_rate_sql("grid = 1")} AS pole,
           {_rate_sql("finish <= 3")} AS podium, {_rate_sql("points > 0")} AS points
    FROM entries GROUP BY driver_id HAVING wins > 0 ORDER BY wins DESC, driver_id LIMIT 30)
SELECT driver_id, row_number() OVER (ORDER BY win DESC, wins DESC, driver_id)::INT AS place,
       driver, last, starts, span, era, driver_id = 830 AS is_focus, win, pole, podium, points,
       coalesce(titles, 0) AS titles
FROM winners LEFT JOIN names USING (driver_id) LEFT JOIN ({CHAMPION_YEARS_SQL}) USING (driver_id)"""

PROFILE_AXIS_SHARES_SQL = f"""
SELECT *, value / nullif(max(value) OVER (PARTITION BY axis), 0) AS share
FROM (SELECT driver_id, unnest(['starts', 'points', 'podium', 'pole', 'win', 'titles']) AS axis,
             unnest([1, 2, 3, 4, 5, 6]) AS axis_order,
             unnest([starts, points, podium, pole, win, titles]::DOUBLE[]) AS value
      FROM ({DRIVER_PROFILES_SQL}))"""
