"""Graph analysis of teammates and rivals, and driver ratings adjusted for opponent strength.

The data can be heavily skewed: one driver may account for a large share of the rows, and one
component for nearly all drivers. Joins to aggregates on these keys use a `salt` to distribute rows
across all tasks, and each aggregate row is replicated once per salt present for its key. Adaptive
query execution cannot handle this skew, as it cannot split a join to an aggregate on the same key.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger import schemas
from lapledger.algorithms import BROADCAST_ROWS, connected_components
from lapledger.qualifying import (
    parse_time_to_seconds,
    read_qualifying_rows,
    build_teammate_edges,
)
from lapledger.results import race_entries
from lapledger.schemas import CAR_KEY, TEAM_KEY, TEAM_SEASON_KEY
from lapledger.settings import DEFAULT_SETTINGS, Settings
from lapledger.storage import ensure_checkpoint_dir

_log = logging.getLogger(__name__)

# PageRank damping factor: the probability of following a defeat edge rather than teleporting.
DAMPING = 0.85

# Number of iterations between convergence checks, each of which also truncates lineage.
_SWEEPS_PER_CHECK = 4
_MAX_CHECKS = 500
# Below this partition size, task startup overhead in each iteration outweighs the processing time.
_MIN_ROWS_PER_TASK = 25_000
# Step size that does not diverge when momentum is zero.
_SAFE_STEP = 0.5


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the teammate graph, within which drivers are comparable.

    Each component is identified by its lowest driver id.
    """
    results = spark.read.schema(schemas.RESULTS_SCHEMA).parquet(
        f"{data_dir}/results.parquet"
    )
    ensure_checkpoint_dir(spark)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))

    # Add self-loops to retain drivers who never had a teammate.
    self_loops = results.select("driver_id", "driver_id").distinct()
    edges = build_teammate_edges(results).union(self_loops).checkpoint()
    degrees = edges.groupBy("driver_id").agg((F.count("*") - 1).alias("teammates"))
    components = (
        connected_components(edges.filter(F.col("driver_id") <= F.col("mate_id")))
        .toDF("driver_id", "network_id")
        .withColumn("salt", F.pmod(F.xxhash64("driver_id"), num_partitions))
    )
    component_sizes = (
        components.groupBy("network_id")
        .agg(F.count("*").alias("network_size"), F.collect_set("salt").alias("salts"))
        .select("network_id", "network_size", F.explode("salts").alias("salt"))
    )
    return (
        components.join(degrees, "driver_id")
        .join(component_sizes, ["network_id", "salt"])
        .select("driver_id", "network_id", "network_size", "teammates")
    )


def teammate_distance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute shortest paths in the teammate graph from the focus driver to every other driver.

    Uses breadth-first search, where `via_id` is the predecessor with the lowest id. The graph is
    undirected, so a revisited driver must be in one of the last two layers, and the cost of an
    iteration does not grow with the total number of visited drivers.
    """
    results = spark.read.schema(schemas.RESULTS_SCHEMA).parquet(
        f"{data_dir}/results.parquet"
    )
    ensure_checkpoint_dir(spark)
    edges = build_teammate_edges(results).checkpoint()
    all_drivers = results.select("driver_id").distinct().checkpoint()

    source = all_drivers.filter(F.col("driver_id") == settings.focus).withColumns(
        {"hops": F.lit(0), "via_id": F.lit(None).cast("long")}
    )
    layers, layer_sizes = [source], [1]
    for hops in count(1):
        frontier = layers[-1]
        visited = reduce(DataFrame.union, layers[-2:])
        if sum(layer_sizes[-2:]) <= BROADCAST_ROWS:
            frontier = F.broadcast(frontier)
            visited = F.broadcast(visited)
        layer = (
            edges.join(frontier, "driver_id", "left_semi")
            .groupBy("mate_id")
            .agg(F.lit(hops).alias("hops"), F.min("driver_id").alias("via_id"))
            .withColumnRenamed("mate_id", "driver_id")
            .join(visited, "driver_id", "left_anti")
            .checkpoint()
        )
        if not (layer_size := layer.count()):
            break
        layers.append(layer)
        layer_sizes.append(layer_size)
    return all_drivers.join(reduce(DataFrame.union, layers), "driver_id", "left")


def teammate_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each driver on qualifying head-to-head results, adjusted for teammate strength."""
    position_counts = (
        read_qualifying_rows(spark, data_dir)
        .filter(F.col("position").isNotNull())
        .groupBy(*TEAM_KEY, "driver_id", "position")
        .count()
    )
    pair_count = F.col("count") * F.col("mate_count")
    head_to_head = (
        position_counts.join(
            position_counts.toDF(*TEAM_KEY, "mate_id", "theirs", "mate_count"), TEAM_KEY
        )
        .filter(
            (F.col("driver_id") != F.col("mate_id"))
            & (F.col("position") != F.col("theirs"))
        )
        .groupBy("driver_id", "mate_id")
        .agg(
            F.sum(pair_count).alias("duels"),
            F.sum(
                F.when(F.col("position") < F.col("theirs"), pair_count).otherwise(0)
            ).alias("wins"),
        )
    )
    return fit_strengths(head_to_head)


def fit_strengths(head_to_head: DataFrame, tolerance: float = 0.019) -> DataFrame:
    """Fit Bradley-Terry ratings, where strength s beats strength t with probability s / (s + t).

    As a prior, each driver gets one win and one loss against a virtual opponent of strength 1,
    which keeps unbeaten drivers' ratings finite. The fit converges when each driver's expected wins
    are within relative `tolerance` of their actual wins. Applies the update from Newman (2023) to
    log strengths.
    """
    duels = F.col("duels")
    wins = F.col("wins")
    strength = F.exp("value")
    # Each window partition holds two rows, one for each driver in the pair.
    mate_strength = F.exp(
        F.sum("value").over(Window.partitionBy("low_id", "high_id")) - F.col("value")
    )
    total_strength = strength + F.col("theirs")
    prior_term = 1 / (F.max(strength) + 1)
    win_term = F.sum(wins * F.col("theirs") / total_strength) + prior_term
    loss_term = F.sum((duels - wins) / total_strength) + prior_term
    expected_wins = (
        F.sum(duels * strength / total_strength) + 2 * F.max(strength) * prior_term
    )

    solver = FixedPointSolver(
        group=["low_id", "high_id"],
        relate=lambda df: df.withColumn("theirs", mate_strength),
        per_driver=[
            F.ln(win_term / loss_term).alias("target"),
            (expected_wins / (F.sum(wins) + 1) - 1).alias("misfit"),
            F.sum(duels).alias("duels"),
            F.sum(wins).alias("wins"),
        ],
        error=F.max(F.abs("misfit")),
    )
    pairs = head_to_head.withColumns(
        {
            "low_id": F.least("driver_id", "mate_id"),
            "high_id": F.greatest("driver_id", "mate_id"),
        }
    )
    solution = solver.solve(
        pairs, start=0.0, tolerance=tolerance, step=1.0, momentum=0.3
    )
    return solution.select("driver_id", "duels", "wins", strength.alias("strength"))


def driver_dominance_scores(
    spark: SparkSession, data_dir: str, tolerance: float = 0.0009
) -> DataFrame:
    """Score drivers by who they finished ahead of, giving more weight to stronger opponents.

    Runs PageRank on loser-to-winner edges without materialising them. A driver's score is split
    evenly across their defeats, so the incoming contribution in a race is a running sum over the
    drivers who finished behind.

    The scores solve x = 1 + DAMPING * (incoming contributions from x), normalised to sum to 1. The
    system's inverse is non-negative, so the range of the residuals bounds the relative error of
    every score. Iteration stops once that bound is within `tolerance`.
    """
    ensure_checkpoint_dir(spark)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    race_window = Window.partitionBy("race_id")
    behind_window = race_window.orderBy("merit").rangeBetween(
        Window.unboundedPreceding, -1
    )
    finishes = (
        race_entries(spark, data_dir)
        .filter(F.col("finish").isNotNull())
        .groupBy(*CAR_KEY)
        .agg((-F.min("finish").cast("long")).alias("merit"))
        .withColumns(
            {
                "beaten": F.count("*").over(behind_window),
                "beaten_by": F.count("*").over(race_window)
                - F.count("*").over(race_window.orderBy("merit")),
                "salt": F.pmod(F.xxhash64("race_id"), num_partitions),
            }
        )
        .checkpoint()
    )
    driver_totals = finishes.groupBy("driver_id").agg(
        F.sum("beaten").alias("victories"),
        F.sum("beaten_by").alias("defeats"),
        F.collect_set("salt").alias("salts"),
    )
    edge_weights = driver_totals.select(
        "driver_id",
        F.explode("salts").alias("salt"),
        F.zeroifnull(F.try_divide(F.lit(DAMPING), "defeats")).alias("per_defeat"),
    )
    weighted_finishes = finishes.join(edge_weights, ["driver_id", "salt"]).select(
        *CAR_KEY, "merit", "per_defeat"
    )

    incoming_score = F.sum(F.col("value") * F.col("per_defeat")).over(behind_window)
    residual = F.col("target") - F.col("value")
    solver = FixedPointSolver(
        group=["race_id"],
        order=["merit"],
        relate=lambda df: df.withColumn("received", incoming_score),
        per_driver=[(1 + F.zeroifnull(F.sum("received"))).alias("target")],
        error=(F.max(residual) - F.min(residual))
        / F.greatest(1 - F.max(residual), F.lit(0.1)),
    )
    solution = solver.solve(
        weighted_finishes, 1 / (1 - DAMPING), tolerance, step=1.27, momentum=0.27
    )
    score = F.col("value") / solution.agg(F.sum("value")).scalar()
    return driver_totals.drop("salts").join(
        solution.select("driver_id", score.alias("score")), "driver_id"
    )


def driver_car_effects(
    spark: SparkSession, data_dir: str, tolerance: float = 0.009
) -> DataFrame:
    """Decompose qualifying pace into driver effects and car (team-season) effects.

    Pace is the percentage by which a Q1 time exceeds the median for its race. Effects are fitted by
    ridge regression, which shrinks those with few observations towards 0.

    Car effects have a closed form given the driver effects, so only the latter are iterated. The L2
    penalty makes the loss strongly convex, so the squared gradient norm bounds the optimality gap.
    Iteration stops once that bound, relative to the loss, is within `tolerance`.
    """
    ensure_checkpoint_dir(spark)
    q1_times = (
        read_qualifying_rows(spark, data_dir)
        .withColumn("seconds", parse_time_to_seconds("q1"))
        .filter(F.col("seconds") > 0)
    )
    medians = q1_times.groupBy("race_id").agg(F.median("seconds").alias("typical"))
    pace_stats = (
        q1_times.join(medians, "race_id")
        .withColumn("deficit", (F.col("seconds") / F.col("typical") - 1) * 100)
        .groupBy(*TEAM_SEASON_KEY, "driver_id")
        .agg(
            F.count("*").alias("n"),
            F.avg("deficit").alias("mean"),
            (F.var_pop("deficit") * F.count("*")).alias("scatter"),
        )
        .checkpoint()
    )

    n = F.col("n")
    mean = F.col("mean")
    value = F.col("value")
    car_effect = F.col("car_effect")
    # Each window partition holds one row per driver in a team-season.
    car_window = Window.partitionBy(*TEAM_SEASON_KEY)
    car_columns = {
        "car_effect": F.sum(n * (mean - value)).over(car_window)
        / (F.sum(n).over(car_window) + 1),
        "car_seats": F.count("*").over(car_window),
    }
    residual = mean - value - car_effect
    loss = F.col("scatter") + n * residual**2 + car_effect**2 / F.col("car_seats")
    solver = FixedPointSolver(
        group=TEAM_SEASON_KEY,
        relate=lambda df: df.withColumns(car_columns),
        per_driver=[
            (F.sum(n * (mean - car_effect)) / (F.sum(n) + 1)).alias("target"),
            F.sum(n * residual).alias("pull"),
            F.sum(loss).alias("loss"),
        ],
        error=F.try_divide(
            F.sum((F.col("pull") - value) ** 2), F.sum(F.col("loss") + value**2)
        ),
    )
    solution = solver.solve(
        pace_stats, start=0.0, tolerance=tolerance, step=1.6, momentum=0.5
    )
    return (
        pace_stats.join(solution, "driver_id")
        .withColumns(car_columns)
        .select(
            *TEAM_SEASON_KEY,
            "driver_id",
            "n",
            value.alias("driver_effect"),
            "car_effect",
        )
    )


@dataclass(frozen=True)
class FixedPointSolver:
    """Solves for one `value` per driver by fixed-point iteration over a fact table.

    Each iteration joins the current values to the facts. `relate` then compares the drivers using
    a window partitioned by `group` and sorted by `order`. The `per_driver` expressions aggregate
    the result by driver and must include `target`, the fixed-point update for the value. `error`
    aggregates the per-driver rows into a bound on the distance from the solution.
    """

    group: Sequence[str]
    relate: Callable[[DataFrame], DataFrame]
    per_driver: Sequence[Column]
    error: Column
    order: Sequence[str] = ()

    def solve(
        self,
        facts: DataFrame,
        start: float,
        tolerance: float,
        step: float,
        momentum: float,
    ) -> DataFrame:
        """Iterate from `start` until the error is within `tolerance`, and return the final state.

        Each update is `step` times the distance to the target plus `momentum` times the previous
        update. When a convergence check shows no improvement, `step` moves halfway to `_SAFE_STEP`
        and `momentum` is halved, trading speed for stability.
        """
        spark = facts.sparkSession
        ensure_checkpoint_dir(spark)
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        facts = facts.withColumn(
            "salt", F.pmod(F.xxhash64(*self.group), num_partitions)
        ).checkpoint()
        num_rows, num_drivers = facts.agg(
            F.count("*"), F.count_distinct("driver_id")
        ).first()

        # Cache the facts partitioned and sorted for the window, so broadcast joins don't shuffle them.
        facts = (
            facts.repartition(
                min(2 + num_rows // _MIN_ROWS_PER_TASK, num_partitions), *self.group
            )
            .sortWithinPartitions(*self.group, *self.order)
            .persist()
        )
        salts = facts.select("driver_id", "salt").distinct().persist()
        value = F.col("value")
        previous = F.col("previous")
        # Don't group by the values: floating-point sums can differ slightly if a stage is rerun.
        state_aggs = [F.max(value).alias("value"), F.max(previous).alias("previous")]

        def run_iteration(df: DataFrame) -> DataFrame:
            return (
                self.relate(df).groupBy("driver_id").agg(*state_aggs, *self.per_driver)
            )

        state_df = run_iteration(
            facts.withColumns({"value": F.lit(start), "previous": F.lit(start)})
        )
        best_error = math.inf
        try:
            for _ in range(_MAX_CHECKS):
                new_value = (
                    value
                    + step * (F.col("target") - value)
                    + momentum * (value - previous)
                )
                update_columns = [
                    "driver_id",
                    new_value.alias("value"),
                    value.alias("previous"),
                ]
                for _ in range(_SWEEPS_PER_CHECK):
                    if num_drivers <= BROADCAST_ROWS:
                        state_df = run_iteration(
                            facts.join(
                                F.broadcast(state_df.select(*update_columns)),
                                "driver_id",
                            )
                        )
                    else:
                        salted_values = salts.join(
                            state_df.select(*update_columns), "driver_id"
                        )
                        state_df = run_iteration(
                            facts.join(salted_values, ["driver_id", "salt"])
                        )
                state_df = state_df.checkpoint()
                error = state_df.agg(self.error).first()[0] or 0.0
                _log.info("error %g, to be brought within %g", error, tolerance)
                if error <= tolerance:
                    return state_df
                if not math.isfinite(error):
                    break
                if error >= best_error:
                    step, momentum = (step + _SAFE_STEP) / 2, momentum / 2
                best_error = min(best_error, error)
        finally:
            salts.unpersist()
            facts.unpersist()
        raise ArithmeticError(
            f"the sweeps ended with an error of {error}, above {tolerance}"
        )


# DuckDB reference queries for the default settings, used by the tests to validate the Spark jobs.

_LINKS = """links AS (
    SELECT DISTINCT a.driver_id, b.driver_id AS mate_id
    FROM results a JOIN results b USING (race_id, constructor_id)
    WHERE a.driver_id != b.driver_id)"""

TEAMMATE_COMPONENTS_SQL = f"""
WITH RECURSIVE {_LINKS},
reach(driver_id, other_id) AS (
    SELECT DISTINCT driver_id, driver_id FROM results
    UNION SELECT reach.driver_id, mate_id FROM reach JOIN links ON links.driver_id = other_id)
SELECT driver_id, min(other_id) AS network_id, count(*) AS network_size,
       (SELECT count(*) FROM links WHERE driver_id = reach.driver_id) AS teammates
FROM reach GROUP BY driver_id"""

TEAMMATE_DISTANCE_SQL = f"""
WITH RECURSIVE {_LINKS},
reached(driver_id, hops, via_id) USING KEY (driver_id) AS (
    SELECT DISTINCT driver_id, 0, NULL::BIGINT FROM results WHERE driver_id = 830
    UNION ALL
    SELECT mate_id, min(hops) + 1, min(driver_id) FROM reached JOIN links USING (driver_id)
    WHERE mate_id NOT IN (SELECT driver_id FROM recurring.reached) GROUP BY mate_id)
SELECT * FROM (SELECT DISTINCT driver_id FROM results) LEFT JOIN reached USING (driver_id)"""
