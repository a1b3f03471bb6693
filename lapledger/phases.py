"""Change point detection: segment a season into phases with a constant mean.

A fixed split into halves can land in the middle of a good or bad streak. Instead, change points
(cuts) are chosen to minimise the sum of squared errors (SSE) from each phase's mean, plus a penalty
per cut. Dynamic programming over the number of cuts finds the exact optimum (Auger and Lawrence,
1989).

Points are first summed per calendar round, however many races share that round. Each series is then
a short array in a single row, so all series are segmented in parallel with no further shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.algorithms import evaluate_once
from lapledger.championship import points_ledger
from lapledger.results import race_entries
from lapledger.schemas import DRIVER_SEASON_KEY, TEAM_SEASON_KEY
from lapledger.settings import DEFAULT_SETTINGS, Settings
from lapledger.sql_terms import ENTRIES_CTE, LEDGER_CTE

# Segmentations tie if their cost is within TOLERANCE * (1 + minimum cost) of the minimum.
TOLERANCE = 1e-9


def season_turning_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Segment each driver's season into phases of steady scoring, including sprint points."""
    return segment_scoring_phases(
        points_ledger(spark, data_dir), DRIVER_SEASON_KEY, settings.phase_rounds
    )


def team_turning_points(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Segment each team's season by race points to show when car performance changed."""
    return segment_scoring_phases(
        race_entries(spark, data_dir), TEAM_SEASON_KEY, settings.phase_rounds
    )


def segment_scoring_phases(
    points: DataFrame, group: Sequence[str], min_rounds: int
) -> DataFrame:
    """Segment `points` per `round` into one row per `group` and phase, skipping missed rounds."""
    seasons = (
        points.groupBy(*group, "round")
        .agg(F.sum("points").alias("points"))
        .groupBy(*group)
        .agg(F.sort_array(F.collect_list(F.struct("round", "points"))).alias("season"))
    )
    start = F.col("start")
    stop = F.coalesce(F.get("starts", F.col("earlier") + 1), F.size("season"))
    return (
        with_phase_starts(seasons, F.col("season.points"), min_rounds)
        .select("*", F.posexplode("starts").alias("earlier", "start"))
        .withColumn("run", F.slice("season", start + 1, stop - start))
        .select(
            *group,
            (F.col("earlier") + 1).alias("phase"),
            F.array_min("run.round").alias("first_round"),
            F.array_max("run.round").alias("last_round"),
            F.size("run").cast("long").alias("rounds"),
            _array_mean(F.col("run.points")).alias("mean_points"),
        )
    )


def with_phase_starts(rows: DataFrame, series: Column, min_length: int) -> DataFrame:
    """Add `starts`, the zero-based phase start indices in the optimal segmentation of `series`.

    `series` must be non-empty. A phase has at least `min_length` values, unless it is the whole
    series. The penalty per cut is the series variance times the log of its length, as in the
    Schwarz criterion (BIC), so the cuts are scale-invariant. Ties are broken by fewest phases, then
    earliest cuts.
    """
    n = F.size(series)
    costs = F.col("costs")
    sums = F.col("sums")
    squares = F.col("squares")

    def build_prefix_sums(power: int) -> Column:
        def append_sum(acc: Column, value: Column) -> Column:
            deviation = value - F.col("mean")
            return F.array_append(acc, F.element_at(acc, -1) + deviation**power)

        return F.reduce(series, F.array(F.lit(0.0)), append_sum)

    def compute_sse(start: Column, stop: Column) -> Column:
        return (
            squares[stop]
            - squares[start]
            - (sums[stop] - sums[start]) ** 2 / (stop - start)
        )

    def get_candidate_cuts(start: Column, suffix_costs: Column) -> Column:
        return F.sequence(start + min_length, F.size(suffix_costs) - 1)

    def compute_cost(start: Column, cut: Column, suffix_costs: Column) -> Column:
        return compute_sse(start, cut) + F.col("penalty") + suffix_costs[cut]

    # `costs[c][i]` is the minimum cost of the suffix starting at index i, with exactly c cuts.
    def append_cost_row(cost_table: Column, _: Column) -> Column:
        suffix_costs = F.element_at(cost_table, -1)

        def compute_min_cost(start: Column) -> Column:
            cuts = get_candidate_cuts(start, suffix_costs)
            return F.array_min(
                F.transform(cuts, lambda cut: compute_cost(start, cut, suffix_costs))
            )

        starts = F.sequence(F.lit(0), F.size(suffix_costs) - min_length - 1)
        return F.array_append(cost_table, F.transform(starts, compute_min_cost))

    # Select the earliest cut whose excess over the optimal cost is within the remaining tolerance.
    def select_next_cut(state: Column, _: Column) -> Column:
        start = F.element_at(state.starts, -1)
        cuts_left = F.col("cuts") + 1 - F.size(state.starts)

        def apply_cut(cut: Column) -> Column:
            excess_cost = (
                compute_cost(start, cut, costs[cuts_left - 1]) - costs[cuts_left][start]
            )
            return _make_search_state(
                F.array_append(state.starts, cut), state.slack - excess_cost
            )

        next_states = F.transform(
            get_candidate_cuts(start, costs[cuts_left - 1]), apply_cut
        )
        return F.filter(next_states, lambda next_state: next_state.slack >= 0)[0]

    last_phase_starts = F.sequence(F.lit(0), F.greatest(n - min_length, F.lit(0)))
    base_costs = F.transform(
        last_phase_starts, lambda start: compute_sse(start, F.size(sums) - 1)
    )
    cut_steps = F.array_repeat(F.lit(0), F.floor(n / min_length).cast("int") - 1)
    total_costs = F.transform(costs, lambda row: row[0])
    min_cuts = (
        F.array_position(
            F.transform(total_costs, lambda cost: cost <= F.col("limit")), True
        )
        - 1
    )
    initial_state = _make_search_state(
        F.array(F.lit(0)), F.col("limit") - costs[F.col("cuts")][0]
    )
    final_state = F.reduce(
        F.array_repeat(F.lit(0), "cuts"), initial_state, select_next_cut
    )
    return (
        rows.withColumn("mean", evaluate_once(_array_mean(series)))
        .withColumn("sums", evaluate_once(build_prefix_sums(1)))
        .withColumn("squares", evaluate_once(build_prefix_sums(2)))
        .withColumn("penalty", evaluate_once(squares[n] / n * F.ln(n)))
        .withColumn(
            "costs",
            evaluate_once(F.reduce(cut_steps, F.array(base_costs), append_cost_row)),
        )
        .withColumn(
            "limit",
            evaluate_once(F.array_min(total_costs) * (1 + TOLERANCE) + TOLERANCE),
        )
        .withColumn("cuts", evaluate_once(min_cuts.cast("int")))
        .withColumn("best", evaluate_once(final_state))
        .select(*rows.columns, "best.starts")
    )


def _make_search_state(starts: Column, slack: Column) -> Column:
    return F.struct(starts.alias("starts"), slack.alias("slack"))


def _array_mean(values: Column) -> Column:
    return F.reduce(values, F.lit(0.0), lambda acc, value: acc + value) / F.size(values)


# Brute-force DuckDB reference queries that enumerate every segmentation, at the default settings.


def _phases_sql(ctes: str, points_table: str, owner: str) -> str:
    return f"""
WITH RECURSIVE {ctes},
scored AS (
    SELECT year, {owner}, round, sum(points) AS points,
           row_number() OVER (PARTITION BY year, {owner} ORDER BY round) AS place
    FROM {points_table} GROUP BY year, {owner}, round),
seasons AS (
    SELECT year, {owner}, count(*) AS n, var_pop(points) * ln(count(*)) AS penalty
    FROM scored GROUP BY ALL),
phases AS (
    SELECT year, {owner}, a.place AS first, b.place AS last, a.round AS first_round,
           b.round AS last_round, count(*) AS rounds, avg(x.points) AS mean_points,
           var_pop(x.points) * count(*) AS spread
    FROM scored a JOIN scored b USING (year, {owner}) JOIN scored x USING (year, {owner})
    WHERE x.place BETWEEN a.place AND b.place GROUP BY ALL),
cuttings(year, {owner}, ends, cost) AS (
    SELECT year, {owner}, [0::BIGINT], -penalty FROM seasons
    UNION ALL
    SELECT year, {owner}, list_append(ends, last), cost + penalty + spread
    FROM cuttings JOIN phases USING (year, {owner}) JOIN seasons USING (year, {owner})
    WHERE first = ends[-1] + 1 AND rounds >= least(3, n)),
cheapest AS (
    SELECT * FROM cuttings JOIN seasons USING (year, {owner}) WHERE ends[-1] = n
    WINDOW season AS (PARTITION BY year, {owner})
    QUALIFY cost - min(cost) OVER season <= 1e-9 * (1 + min(cost) OVER season)),
best AS (
    SELECT year, {owner}, first(ends ORDER BY len(ends), ends) AS ends FROM cheapest GROUP BY ALL)
SELECT year, {owner}, list_position(ends, first - 1)::INT AS phase, first_round, last_round, rounds,
       mean_points
FROM best JOIN phases USING (year, {owner}) WHERE ends[phase + 1] = last"""


SEASON_TURNING_POINTS_SQL = _phases_sql(LEDGER_CTE, "ledger", "driver_id")

TEAM_TURNING_POINTS_SQL = _phases_sql(ENTRIES_CTE, "entries", "constructor_id")
