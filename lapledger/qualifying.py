"""Qualifying metrics, including teammate comparisons that control for the car and conditions.

Teammate metrics are defined over pairs of rows with different drivers and the same race and
constructor. Only `teammate_pairs` materialises those pairs. The other jobs first collapse each
driver's duplicate rows and then compare the team's few *seats*, where a seat is one driver in one
team and race.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger import schemas
from lapledger.algorithms import repartition_args
from lapledger.results import SPACES, driver_names
from lapledger.schemas import CAR_KEY, DRIVER_SEASON_KEY, TEAM_KEY
from lapledger.sql_terms import (
    NAMES_CTE,
    PAIRS_CTE,
    QUALIFYING_TIMES_CTE,
    round_half_even_sql,
)

# The knock-out sessions, in the order they are run.
SESSIONS = ("q1", "q2", "q3")

# Target rows per task. A teammate comparison holds up to nine sorts and aggregations in memory.
TASK_ROWS = 250_000

_CLOCK = rf"\A[{SPACES}]*+((?:[0-9]++:)?[0-9]++\.[0-9]++)[{SPACES}]*+\z"


def read_qualifying_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the qualifying rows of known races, adding the race year and date."""
    qualifying = spark.read.schema(schemas.QUALIFYING_SCHEMA).parquet(
        f"{data_dir}/qualifying.parquet"
    )
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")
    return qualifying.join(races.select("race_id", "year", "date"), "race_id")


def repartition_by_race(rows: DataFrame) -> DataFrame:
    """Repartition by race to about `TASK_ROWS` rows per partition, co-locating teams and seats."""
    return rows.repartition(*repartition_args(rows, TASK_ROWS), "race_id")


def qualifying_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse qualifying times to seconds and add each car's best time of the weekend."""
    seconds_cols = [
        parse_time_to_seconds(session).alias(f"{session}s") for session in SESSIONS
    ]
    return (
        read_qualifying_rows(spark, data_dir)
        .select("qualify_id", "race_id", "year", "driver_id", *seconds_cols)
        .withColumn("best", F.least("q1s", "q2s", "q3s"))
    )


def parse_time_to_seconds(text: str | Column) -> Column:
    """Parse a `[minutes:]seconds.thousandths` time to seconds, returning null for other formats.

    The digits after the point are a count of thousandths, so `1:23.4` is 83.004.
    """
    time_str = F.get(F.regexp_extract_all(text, F.lit(_CLOCK)), 0)
    minutes = F.substring_index(
        F.substring_index(F.concat(F.lit("0:"), time_str), ":", -2), ":", 1
    )
    seconds = F.substring_index(F.substring_index(time_str, ".", 1), ":", -1)
    thousandths = F.substring_index(time_str, ".", -1)
    return (
        minutes.cast("double") * 60
        + seconds.cast("double")
        + thousandths.cast("double") / 1000
    )


def qualifying_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's first-place count and mean qualifying position per season."""
    return (
        read_qualifying_rows(spark, data_dir)
        .groupBy(*DRIVER_SEASON_KEY)
        .agg(
            F.count_if(F.col("position") == 1).alias("fastest_quali"),
            F.avg("position").alias("avg_quali"),
        )
    )


def teammate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each qualifying result with every teammate result and flag whether it was ahead.

    Joining through the teammate edges ensures that rows of the same driver are never compared.
    """
    qualifying = read_qualifying_rows(spark, data_dir)
    teammates = qualifying.select(
        *TEAM_KEY,
        F.col("qualify_id").alias("mate_qualify_id"),
        F.col("driver_id").alias("mate_id"),
        F.col("position").alias("mate_position"),
    )
    return (
        qualifying.join(
            build_teammate_edges(qualifying, *TEAM_KEY), [*TEAM_KEY, "driver_id"]
        )
        .join(teammates, [*TEAM_KEY, "mate_id"])
        .select(
            "qualify_id",
            "mate_qualify_id",
            "race_id",
            "year",
            "constructor_id",
            "driver_id",
            "mate_id",
            "position",
            "mate_position",
            F.coalesce(F.col("mate_position") > F.col("position"), F.lit(False)).alias(
                "ahead"
            ),
        )
    )


def build_teammate_edges(rows: DataFrame, *group_cols: str) -> DataFrame:
    """Return distinct driver-teammate edges, in both directions, for each `group_cols` value.

    `group_cols` must be constant within a team and race, such as `year`.
    """
    teammate_ids = F.array_remove("lineup", F.col("driver_id"))
    return (
        rows.groupBy(*dict.fromkeys([*TEAM_KEY, *group_cols]))
        .agg(F.collect_set("driver_id").alias("lineup"))
        .select(*group_cols, F.explode("lineup").alias("driver_id"), "lineup")
        .select(*group_cols, "driver_id", F.explode(teammate_ids).alias("mate_id"))
        .distinct()
    )


def teammate_h2h(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's head-to-head qualifying record against teammates per season."""
    return summarise_teammate_records(
        read_qualifying_rows(spark, data_dir), driver_names(spark, data_dir)
    )


def summarise_teammate_records(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Return `count_head_to_head` with a rounded win percentage and sorted, distinct teammate names."""
    rows = repartition_by_race(rows)
    position_counts = rows.groupBy("year", *TEAM_KEY, "driver_id", "position").count()
    teammates = (
        build_teammate_edges(rows, "year")
        .join(names.withColumnRenamed("driver_id", "mate_id"), "mate_id")
        .groupBy(*DRIVER_SEASON_KEY)
        .agg(F.sort_array(F.collect_set("driver")).alias("teammates"))
    )
    return (
        count_head_to_head(position_counts)
        .withColumn(
            "h2h_pct", F.rint(F.col("h2h_won") / F.col("h2h_n") * 100).cast("int")
        )
        .join(teammates.hint("merge"), DRIVER_SEASON_KEY, "left")
        .withColumn("teammates", F.coalesce("teammates", F.array()))
    )


def count_head_to_head(position_counts: DataFrame) -> DataFrame:
    """Count teammate comparisons and wins per season and driver.

    `position_counts` holds the `count` of qualifying rows per seat and position. A tie or a null
    position on either side counts as a comparison with no winner.
    """
    team_window = Window.partitionBy(*TEAM_KEY)
    seat_window = Window.partitionBy(*TEAM_KEY, "driver_id")
    position_desc = F.col("position").cast("long").desc()
    behind_in_team = team_window.orderBy(position_desc).rangeBetween(
        Window.unboundedPreceding, -1
    )
    behind_in_seat = seat_window.orderBy(position_desc).rangeBetween(
        Window.unboundedPreceding, -1
    )
    n_rows = F.sum("count")
    wins = F.zeroifnull(n_rows.over(behind_in_team)) - F.zeroifnull(
        n_rows.over(behind_in_seat)
    )
    return (
        position_counts.withColumns(
            {
                "mates": n_rows.over(team_window) - n_rows.over(seat_window),
                "beaten": F.when(F.col("position").isNull(), 0).otherwise(wins),
            }
        )
        .filter(F.col("mates") > 0)
        .groupBy(*DRIVER_SEASON_KEY)
        .agg(
            F.sum(F.col("count") * F.col("mates")).alias("h2h_n"),
            F.sum(F.col("count") * F.col("beaten")).alias("h2h_won"),
        )
    )


def fastest_teammate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the qualifying times of each driver and their fastest teammate per race weekend."""
    return join_fastest_teammate(read_qualifying_rows(spark, data_dir))


def join_fastest_teammate(rows: DataFrame) -> DataFrame:
    """Pair each car's qualifying times with its fastest teammate's, where both set a time.

    Teammate rows are ranked by best time, then driver ID and row ID. Each time column takes the
    first non-null value in that order, so a session the fastest teammate missed is filled from a
    slower one. A driver's own rows are ranked by their fastest teammate, then by row ID.
    """
    time_cols = [*SESSIONS, "best"]
    seat_key = [*TEAM_KEY, "driver_id", "year"]
    # Deduplicate rows with the same seat and times, since only the lowest ID can rank first. One
    # shuffle by race covers this and the seat, team and car groupings. Using an integer rank lets
    # Spark choose hash aggregation instead of sort aggregation.
    rank_window = Window.partitionBy("race_id").orderBy(
        "best", "driver_id", "qualify_id"
    )
    ranked_times = (
        repartition_by_race(rows)
        .groupBy(*seat_key, *SESSIONS)
        .agg(F.min("qualify_id").alias("qualify_id"))
        .withColumns({session: parse_time_to_seconds(session) for session in SESSIONS})
        .withColumn("best", F.least(*SESSIONS))
        .withColumn("rank", F.row_number().over(rank_window))
    )

    # Per seat and time column: the driver's value, the value teammates compare to, and its rank.
    seat_aggs = []
    for time in time_cols:
        has_time = F.col(time).isNotNull()
        seat_aggs.append(
            F.min_by(time, F.when(has_time, F.col("qualify_id"))).alias(f"own_{time}")
        )
        seat_aggs.append(F.min_by(time, F.when(has_time, F.col("rank"))).alias(time))
        seat_aggs.append(F.min(F.when(has_time, F.col("rank"))).alias(f"rank_{time}"))

    # Emit two candidates per seat: the top-ranked values of the team's preceding and following seats.
    team_window = Window.partitionBy(*TEAM_KEY).rowsBetween(
        Window.unboundedPreceding, -1
    )
    candidates = []
    for window in (
        team_window.orderBy("driver_id"),
        team_window.orderBy(F.desc("driver_id")),
    ):
        mate_cols = [F.min_by("driver_id", "rank_best").over(window).alias("mate_id")]
        for time in time_cols:
            mate_cols.append(
                F.min_by(time, f"rank_{time}").over(window).alias(f"mate_{time}")
            )
            mate_cols.append(
                F.min(f"rank_{time}").over(window).alias(f"mate_rank_{time}")
            )
        candidates.append(F.struct(*mate_cols))

    # A driver may be listed for two teams in one race.
    own_aggs, mate_aggs = [], []
    for time in time_cols:
        sort_key = F.when(F.col(f"own_{time}").isNotNull(), F.col("mate_rank_best"))
        own_aggs.append(F.min_by(f"own_{time}", sort_key).alias(f"own_{time}"))
        mate_aggs.append(
            F.min_by(f"mate_{time}", f"mate_rank_{time}").alias(f"mate_{time}")
        )
    return (
        ranked_times.groupBy(*seat_key)
        .agg(*seat_aggs)
        .withColumn("sides", F.array(*candidates))
        .select("*", F.inline("sides"))
        .dropna(subset=["own_best", "mate_best"])
        .groupBy(*CAR_KEY, "year")
        .agg(
            F.min_by("mate_id", "mate_rank_best").alias("mate_id"),
            *own_aggs,
            *mate_aggs,
        )
    )


def same_session_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weekend's qualifying gap to the teammate in the last session both set a time in."""
    return compute_weekend_gaps(fastest_teammate(spark, data_dir))


def compute_weekend_gaps(paired_times: DataFrame) -> DataFrame:
    """Compute the gap in the last shared session from `fastest_teammate` output. Negative is faster.

    Also returns the gap between best laps. That gap is biased towards a driver whose teammate was
    eliminated early, since later sessions are run on a faster track.
    """
    gaps = {
        name: F.col(f"own_{name}") - F.col(f"mate_{name}")
        for name in reversed(SESSIONS)
    }
    return paired_times.select(
        *CAR_KEY,
        "year",
        F.coalesce(
            *(F.when(gap.isNotNull(), name) for name, gap in gaps.items())
        ).alias("session"),
        F.coalesce(*gaps.values()).alias("gap"),
        (F.col("own_best") - F.col("mate_best")).alias("gap_best_of_weekend"),
    )


def qualifying_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's median same-session and best-lap qualifying gaps per season."""
    return compute_median_gaps(same_session_gap(spark, data_dir))


def compute_median_gaps(gaps: DataFrame) -> DataFrame:
    """Compute exact season medians of both gaps from `compute_weekend_gaps`.

    Only weekends with a shared session are included. Spark's `median` merges per-task counts of
    each distinct value. Times have millisecond precision, so the aggregation state grows with the
    range of the gaps rather than the number of weekends.
    """
    return (
        gaps.filter(F.col("gap").isNotNull())
        .groupBy(*DRIVER_SEASON_KEY)
        .agg(
            F.count("*").alias("gap_n"),
            F.median("gap").alias("gap_median"),
            F.median("gap_best_of_weekend").alias("gap_best_median"),
        )
    )


def deeper_session_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each driver set a time in a later qualifying session than any teammate."""

    def get_last_session(prefix: str) -> Column:
        return (
            F.when(F.col(f"{prefix}_q3").isNotNull(), 3)
            .when(F.col(f"{prefix}_q2").isNotNull(), 2)
            .otherwise(1)
        )

    return (
        fastest_teammate(spark, data_dir)
        .groupBy(*DRIVER_SEASON_KEY)
        .agg(
            F.count("*").alias("weekends"),
            F.count_if(get_last_session("own") > get_last_session("mate")).alias(
                "deeper"
            ),
        )
        .withColumn("pct", F.col("deeper") / F.col("weekends") * 100)
    )


# DuckDB reference queries that the tests compare the jobs against, at the default settings.

QUALIFYING_SECONDS_SQL = f"""
WITH {QUALIFYING_TIMES_CTE}
SELECT qualify_id, race_id, year, driver_id, q1s, q2s, q3s, best FROM times"""

QUALIFYING_SUMMARY_SQL = """
SELECT year, driver_id, count(*) FILTER (position = 1) AS fastest_quali, avg(position) AS avg_quali
FROM qualifying JOIN races USING (race_id) GROUP BY year, driver_id"""

TEAMMATE_PAIRS_SQL = f"""
WITH {PAIRS_CTE}
SELECT qualify_id, mate_qualify_id, race_id, year, constructor_id, driver_id, mate_id, position,
       mate_position, ahead
FROM pairs"""

TEAMMATE_H2H_SQL = f"""
WITH {PAIRS_CTE}, {NAMES_CTE}
SELECT year, pairs.driver_id, count(*) AS h2h_n, count(*) FILTER (ahead) AS h2h_won,
       {round_half_even_sql("h2h_won / h2h_n * 100", 0)}::INT AS h2h_pct,
       list_sort(list_distinct(list(driver))) AS teammates
FROM pairs LEFT JOIN names ON names.driver_id = mate_id GROUP BY year, pairs.driver_id"""


def _first_non_null_sql(column: str) -> str:
    order_by = "m_best, mate_id, mate_qualify_id, qualify_id"
    return f"first({column} ORDER BY {order_by}) FILTER ({column} IS NOT NULL)"


FASTEST_TEAMMATE_SQL = f"""
WITH {PAIRS_CTE}
SELECT race_id, driver_id, year, {_first_non_null_sql("mate_id")} AS mate_id,
       {_first_non_null_sql("q1s")} AS own_q1, {_first_non_null_sql("q2s")} AS own_q2,
       {_first_non_null_sql("q3s")} AS own_q3, {_first_non_null_sql("best")} AS own_best,
       {_first_non_null_sql("m1s")} AS mate_q1, {_first_non_null_sql("m2s")} AS mate_q2,
       {_first_non_null_sql("m3s")} AS mate_q3, {_first_non_null_sql("m_best")} AS mate_best
FROM pairs WHERE best IS NOT NULL AND m_best IS NOT NULL GROUP BY race_id, driver_id, year"""

SAME_SESSION_GAP_SQL = f"""
SELECT race_id, driver_id, year,
       CASE WHEN own_q3 IS NOT NULL AND mate_q3 IS NOT NULL THEN 'q3'
            WHEN own_q2 IS NOT NULL AND mate_q2 IS NOT NULL THEN 'q2'
            WHEN own_q1 IS NOT NULL AND mate_q1 IS NOT NULL THEN 'q1' END AS session,
       CASE session WHEN 'q3' THEN own_q3 - mate_q3 WHEN 'q2' THEN own_q2 - mate_q2
                    WHEN 'q1' THEN own_q1 - mate_q1 END AS gap,
       own_best - mate_best AS gap_best_of_weekend
FROM ({FASTEST_TEAMMATE_SQL})"""


def _median_sql(value: str) -> str:
    sorted_values = f"list({value} ORDER BY {value})"
    return f"({sorted_values}[(count(*) + 1) // 2] + {sorted_values}[count(*) // 2 + 1]) / 2"


QUALIFYING_GAP_SQL = f"""
SELECT year, driver_id, count(*) AS gap_n, {_median_sql("gap")} AS gap_median,
       {_median_sql("gap_best_of_weekend")} AS gap_best_median
FROM ({SAME_SESSION_GAP_SQL}) WHERE gap IS NOT NULL GROUP BY year, driver_id"""

DEEPER_SESSION_RATE_SQL = f"""
WITH {PAIRS_CTE},
depths AS (
    SELECT year, driver_id,
           max(CASE WHEN q3s IS NOT NULL THEN 3 WHEN q2s IS NOT NULL THEN 2 ELSE 1 END) AS own,
           max(CASE WHEN m3s IS NOT NULL THEN 3 WHEN m2s IS NOT NULL THEN 2 ELSE 1 END) AS mate
    FROM pairs WHERE best IS NOT NULL AND m_best IS NOT NULL GROUP BY year, driver_id, race_id)
SELECT year, driver_id, count(*) AS weekends, count(*) FILTER (own > mate) AS deeper,
       deeper / weekends * 100 AS pct
FROM depths GROUP BY year, driver_id"""
