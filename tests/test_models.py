"""Test graph, rating, sketch and ML jobs against brute-force results or on held-out years."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapledger import Settings, learning, networks
from lapledger.sql_terms import ENTRIES_CTE, PAIRS_CTE, QUALIFYING_TIMES_CTE
from tests.archives import FOCUS_DRIVER_ID, generate_edge_case_tables, laps, race
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_sorted_rows,
    query_duckdb,
)
from tests.plans import (
    max_partition_share,
    prefetch_job_results,
    capture_materialised_dfs,
)

# Jobs whose results cannot be expressed as a reference SQL query.
OPEN_JOBS = (
    "teammate_strength",
    "driver_dominance_scores",
    "driver_car_effects",
    "similar_drivers",
    "driver_profile_clusters",
    "podium_model",
    "lap_time_model",
    "lap_time_quantiles",
    "lap_starts_estimate",
)

PROFILES_SCHEMA = (
    "driver_id bigint, points double, podium double, pole double, win double"
)

PROFILES_SQL = f"""
WITH {ENTRIES_CTE}
SELECT driver_id, count(*) FILTER (points > 0) / count(*) * 100,
       count(*) FILTER (finish <= 3) / count(*) * 100, count(*) FILTER (grid = 1) / count(*) * 100,
       count(*) FILTER (finish = 1) / count(*) * 100
FROM entries GROUP BY driver_id HAVING count(*) >= 10"""


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result_of(spark, awkward_dir, sample_dir, empty_dir):
    runs = itertools.product(OPEN_JOBS, (awkward_dir, sample_dir, empty_dir))
    with prefetch_job_results(spark, runs) as results:
        yield results


def test_long_chain_forms_one_component_without_broadcast(cluster_like, archive_of):
    chain = random.Random(3).sample(range(-100, 100), 120)
    results = [
        {"race_id": n // 2, "driver_id": chain[(n + 1) // 2]} for n in range(238)
    ]
    archive_dir = archive_of(results=[*results, {"race_id": 999, "driver_id": 999}])

    components_df = networks.teammate_components(cluster_like, archive_dir)

    assert set(collect_sorted_rows(components_df, "network_id", "network_size")) == {
        (min(chain), 120),
        (999, 1),
    }
    assert_matches_sql(components_df, networks.TEAMMATE_COMPONENTS_SQL, archive_dir)


@pytest.fixture
def one_driver_in_every_race(archive_of):
    """Build a skewed archive: the focus driver has half the rows and connects all other drivers."""
    race_ids = range(1_001, 3_001)
    entries = [
        {
            "race_id": n,
            "driver_id": driver_id,
            "position": position,
            "position_text": str(position),
        }
        for n in race_ids
        for position, driver_id in enumerate(
            (FOCUS_DRIVER_ID, n) if n % 3 else (n, FOCUS_DRIVER_ID), 1
        )
    ]
    return archive_of(
        races=[race(n, round=1) for n in race_ids], results=entries, qualifying=entries
    )


def test_largest_component_does_not_skew_partitions(
    cluster_like, one_driver_in_every_race
):
    components_df = networks.teammate_components(cluster_like, one_driver_in_every_race)

    assert set(collect_sorted_rows(components_df, "network_size")) == {(2_001,)}
    assert max_partition_share([components_df], "network_id") < 0.45


@pytest.mark.parametrize(
    "job", [networks.teammate_strength, networks.driver_dominance_scores]
)
def test_hot_driver_key_does_not_skew_partitions_without_broadcast(
    spark, cluster_like, one_driver_in_every_race, monkeypatch, job
):
    expected = collect_sorted_rows(job(spark, one_driver_in_every_race))
    monkeypatch.setattr(networks, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(networks, "_MIN_ROWS_PER_TASK", 1)

    with capture_materialised_dfs() as materialised_dfs:
        ratings_df = job(cluster_like, one_driver_in_every_race)

    assert max_partition_share(materialised_dfs, "driver_id") < 0.3
    assert np.array(collect_sorted_rows(ratings_df)) == pytest.approx(
        np.array(expected)
    )


def test_shortest_path_ties_break_on_lowest_id(spark, archive_of):
    edges = [(5, 3), (5, 2), (3, 1), (2, 1), (1, 4), (3, 2), (8, 9)]
    archive_dir = archive_of(
        results=[
            {"race_id": n, "driver_id": vertex}
            for n, edge in enumerate(edges)
            for vertex in edge
        ]
    )

    assert collect_sorted_rows(
        networks.teammate_distance(spark, archive_dir, Settings(focus=5))
    ) == [
        (1, 2, 2),
        (2, 1, 5),
        (3, 1, 5),
        (4, 3, 1),
        (5, 0, None),
        (8, None, None),
        (9, None, None),
    ]
    assert set(
        collect_sorted_rows(networks.teammate_distance(spark, archive_dir), "hops")
    ) == {(None,)}


def assert_strengths_match_wins(ratings, duels):
    strength = {row.driver_id: row.strength for row in ratings}
    expected_wins = {driver: 2 * s / (s + 1) for driver, s in strength.items()}
    duel_counts = defaultdict(int)
    win_counts = defaultdict(int)
    for driver, teammate, n, wins in duels:
        expected_wins[driver] += (
            n * strength[driver] / (strength[driver] + strength[teammate])
        )
        duel_counts[driver] += n
        win_counts[driver] += wins
    assert {row.driver_id: (row.duels, row.wins) for row in ratings} == {
        driver: (duel_counts[driver], win_counts[driver]) for driver in duel_counts
    }
    assert expected_wins == pytest.approx(
        {driver: win_counts[driver] + 1 for driver in win_counts}, rel=0.02
    )


def test_fitted_strengths_match_observed_wins(result_of, data_dir):
    duels_sql = f"""WITH {PAIRS_CTE} SELECT driver_id, mate_id, count(*), count(*) FILTER (ahead)
                FROM pairs WHERE position != mate_position GROUP BY ALL"""

    ratings = result_of("teammate_strength", data_dir).collect()

    assert_strengths_match_wins(ratings, query_duckdb(duels_sql, data_dir))


def test_strengths_converge_with_one_sided_duels(spark):
    matchups = [
        (1, 2, 10**6, 10**6),
        (2, 3, 5000, 5000),
        (3, 4, 1, 1),
        (7, 8, 900, 450),
    ]
    duels = matchups + [
        (teammate, driver, n, n - wins) for driver, teammate, n, wins in matchups
    ]
    duels_df = create_df(
        spark, "driver_id bigint, mate_id bigint, duels bigint, wins bigint", duels
    )

    assert_strengths_match_wins(networks.fit_strengths(duels_df).collect(), duels)


def assert_scores_match_pagerank(scores_df, data_dir):
    places_cte = f"""WITH {ENTRIES_CTE}, places AS (
        SELECT race_id, driver_id, min(finish) AS place FROM entries
        WHERE classified GROUP BY ALL)"""
    drivers = sorted(
        {
            d
            for (d,) in query_duckdb(
                f"{places_cte} SELECT driver_id FROM places", data_dir
            )
        }
    )
    losses = np.zeros((len(drivers), len(drivers)))
    losses_sql = f"""{places_cte} SELECT a.driver_id, b.driver_id, count(*)
        FROM places a JOIN places b USING (race_id) WHERE a.place > b.place GROUP BY ALL"""
    for loser, winner, n in query_duckdb(losses_sql, data_dir):
        losses[drivers.index(loser), drivers.index(winner)] = n
    defeats = losses.sum(axis=1, keepdims=True)
    teleport = 1 / len(drivers)
    transition_matrix = np.where(
        defeats > 0, 0.85 * losses / np.maximum(defeats, 1) + 0.15 * teleport, teleport
    )
    expected_scores = np.linalg.matrix_power(transition_matrix, 512)[0]

    ids, win_counts, loss_counts, scores = zip(*collect_sorted_rows(scores_df))

    assert list(ids) == drivers
    assert list(win_counts) == losses.sum(axis=0).tolist()
    assert list(loss_counts) == defeats.ravel().tolist()
    assert scores == pytest.approx(expected_scores, rel=0.001)
    assert sum(scores) == pytest.approx(1)


def test_dominance_scores_match_pagerank(result_of, data_dir):
    assert_scores_match_pagerank(
        result_of("driver_dominance_scores", data_dir), data_dir
    )


def test_dominance_scores_converge_on_cyclic_graph(spark, archive_of):
    races = [(1, 2), (2, 3), (3, 4), (4, 1), (1, 5), (6,)]
    results = [
        {"race_id": n, "driver_id": driver, "position_text": str(position)}
        for n, finish_order in enumerate(races, 1)
        for position, driver in enumerate(finish_order, 1)
    ]
    archive_dir = archive_of(results=results)

    assert_scores_match_pagerank(
        networks.driver_dominance_scores(spark, archive_dir), archive_dir
    )


def test_driver_car_effects_loss_is_within_one_percent_of_optimum(result_of, data_dir):
    observations = query_duckdb(
        f"""WITH {QUALIFYING_TIMES_CTE}
            SELECT year, constructor_id, driver_id,
                   (q1s / median(q1s) OVER (PARTITION BY race_id) - 1) * 100
            FROM times WHERE q1s > 0""",
        data_dir,
    )
    effect_keys = {
        key for year, team, driver, _ in observations for key in (driver, (year, team))
    }
    column_index = {key: n for n, key in enumerate(effect_keys)}
    design = np.zeros((len(observations), len(column_index)))
    counts = defaultdict(int)
    for n, (year, team, driver, _) in enumerate(observations):
        design[n, [column_index[driver], column_index[year, team]]] = 1
        counts[year, team, driver] += 1
    deficits = np.array([deficit for *_, deficit in observations])
    ridge_solution = np.linalg.solve(
        design.T @ design + np.eye(len(column_index)), design.T @ deficits
    )

    def ridge_loss(effects):
        return ((deficits - design @ effects) ** 2).sum() + (effects**2).sum()

    rows = collect_sorted_rows(result_of("driver_car_effects", data_dir))

    fitted_effects = {}
    for year, team, driver, _, driver_effect, car_effect in rows:
        assert fitted_effects.setdefault(driver, driver_effect) == driver_effect
        assert fitted_effects.setdefault((year, team), car_effect) == car_effect
    assert {row[:3]: row[3] for row in rows} == counts
    assert ridge_loss(
        np.array([fitted_effects[key] for key in column_index])
    ) <= 1.01 * ridge_loss(ridge_solution)


def assert_nearest_neighbours(actual, profiles, k):
    rates = {driver: rest for driver, *rest in profiles}
    expected = []
    for driver, driver_rates in rates.items():
        distances = sorted(
            math.dist(driver_rates, rates[other]) for other in rates if other != driver
        )
        expected += [
            (driver, rank, distance) for rank, distance in enumerate(distances[:k], 1)
        ]
    assert_same_rows(
        [(driver, rank, distance) for driver, rank, _, distance in actual], expected
    )
    assert len(
        {(driver, other) for driver, _, other, _ in actual if driver != other}
    ) == len(actual)
    for driver, _, other, distance in actual:
        assert distance == pytest.approx(math.dist(rates[driver], rates[other]))


def test_similar_drivers_match_exhaustive_search(result_of, data_dir):
    actual = collect_sorted_rows(result_of("similar_drivers", data_dir))

    assert_nearest_neighbours(actual, query_duckdb(PROFILES_SQL, data_dir), 5)


@pytest.mark.parametrize("size", [1, 4, 600])
def test_nearest_neighbours_are_exact_with_dense_clusters_duplicates_and_outliers(
    spark, size
):
    rng = random.Random(size)
    rate_generators = [
        lambda: [0.0] * 4,
        lambda: [64 + rng.uniform(-0.01, 0.01) for _ in range(4)],
        lambda: [rng.choice([0.0, 50.0, 100.0]) for _ in range(4)],
        lambda: [rng.uniform(0, 100) for _ in range(4)],
    ]
    profiles = [(n, *rate_generators[n % 4]()) for n in range(size)]

    actual = collect_sorted_rows(
        learning.find_nearest_profiles(create_df(spark, PROFILES_SCHEMA, profiles), 5)
    )

    assert_nearest_neighbours(actual, profiles, 5)


def test_profile_clusters_have_lower_inertia_than_podium_rate_quintiles(
    result_of, sample_dir
):
    def inertia(groups):
        return sum(
            ((group - group.mean(axis=0)) ** 2).sum() for group in groups if len(group)
        )

    rows = collect_sorted_rows(result_of("driver_profile_clusters", sample_dir))

    assert_same_rows([row[:5] for row in rows], query_duckdb(PROFILES_SQL, sample_dir))
    sorted_profiles = np.array(sorted(rows, key=lambda row: (row[2], row[0])))
    rates = sorted_profiles[:, 1:5]
    clusters = sorted_profiles[:, 5]
    assert set(clusters) == set(range(5))
    quintiles = np.array_split(rates, 5)
    assert inertia(rates[clusters == n] for n in range(5)) <= 0.9 * inertia(quintiles)


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark):
    profiles_df = create_df(
        spark, PROFILES_SCHEMA, [(n, *[50.0 * (n < 2)] * 4) for n in range(4)]
    )

    clusters_df = learning.career_types(profiles_df, 5)

    assert collect_sorted_rows(clusters_df, "driver_id", "cluster") == [
        (0, 1),
        (1, 1),
        (2, 0),
        (3, 0),
    ]


def test_podium_model_beats_base_rate_on_held_out_years(result_of, sample_dir):
    outcomes_sql = f"""WITH {ENTRIES_CTE}
        SELECT result_id, race_id, driver_id, year, coalesce(finish <= 3, false) FROM entries"""
    base_rate = np.mean(
        [
            row[4]
            for row in query_duckdb(f"{outcomes_sql} WHERE year < 2025", sample_dir)
        ]
    )

    rows = collect_sorted_rows(result_of("podium_model", sample_dir))

    held_out = query_duckdb(f"{outcomes_sql} WHERE year >= 2025", sample_dir)
    assert_same_rows([row[:5] for row in rows], held_out)
    labels, probabilities = np.array([row[4:] for row in rows]).T
    assert 0 <= probabilities.min() and probabilities.max() <= 1
    assert ((probabilities - labels) ** 2).mean() <= 0.9 * (
        (base_rate - labels) ** 2
    ).mean()


def test_podium_features_do_not_leak_current_or_future_results(
    spark, awkward_dir, archive_of
):
    tables = generate_edge_case_tables()
    cutoff = (2025, 13)
    schedule = {row["race_id"]: (row["year"], row["round"]) for row in tables["races"]}
    tables["results"] = [
        (
            {**row, "position_text": "1"}
            if schedule.get(row["race_id"], cutoff) >= cutoff
            else row
        )
        for row in tables["results"]
    ]
    within_cutoff = F.col("race_id").isin(
        [race_id for race_id in schedule if schedule[race_id] <= cutoff]
    )

    def collect_features(data_dir):
        features_df = learning.podium_features(spark, data_dir).filter(within_cutoff)
        return collect_sorted_rows(features_df.drop("podium"))

    assert collect_features(archive_of(**tables)) == collect_features(awkward_dir)


def test_podium_probability_defaults_to_half_without_training_data(spark, archive_of):
    archive_dir = archive_of(results=[{"position_text": "1"}, {"grid": -4}])

    assert collect_sorted_rows(
        learning.podium_model(spark, archive_dir), "probability"
    ) == [(0.5,), (0.5,)]


def test_lap_time_model_beats_previous_lap_baseline_on_held_out_years(
    result_of, data_dir
):
    targets_sql = """
        WITH timed AS (SELECT DISTINCT * FROM lap_times WHERE milliseconds IS NOT NULL)
        SELECT race_id, driver_id, now.lap, earlier.milliseconds, now.milliseconds
        FROM timed now JOIN timed earlier USING (race_id, driver_id) JOIN races USING (race_id)
        WHERE earlier.lap = now.lap - 1 AND year >= 2025"""

    rows = collect_sorted_rows(result_of("lap_time_model", data_dir))

    assert_same_rows([row[:5] for row in rows], query_duckdb(targets_sql, data_dir))
    previous, actual, predicted = np.array([row[3:] for row in rows], dtype=float).T
    assert np.isfinite(predicted).all()

    def clipped_mae(predictions):
        return np.minimum(abs(predictions - actual), 30_000).mean()

    assert clipped_mae(predicted) <= 0.9 * clipped_mae(previous)


def test_lap_features_do_not_leak_current_or_future_laps(spark, awkward_dir):
    lap_times = spark.read.parquet(f"{awkward_dir}/lap_times.parquet")
    pit_stops = spark.read.parquet(f"{awkward_dir}/pit_stops.parquet")
    perturbed_ms = F.col("milliseconds") - F.when(F.col("lap") >= 9, 50_000).otherwise(
        0
    )
    within_cutoff = F.col("lap") <= 9

    def collect_features(*tables):
        return collect_sorted_rows(
            learning.build_lap_features(*tables).filter(within_cutoff).drop("actual_ms")
        )

    perturbed = collect_features(
        lap_times.withColumn("milliseconds", perturbed_ms),
        pit_stops.filter(within_cutoff),
    )
    assert perturbed == collect_features(lap_times, pit_stops)


def test_lap_time_model_falls_back_to_previous_lap_without_training_data(
    spark, archive_of
):
    archive_dir = archive_of(lap_times=laps([1, 1, 1], [90, 0, 80]))

    assert collect_sorted_rows(
        learning.lap_time_model(spark, archive_dir), "lap", "predicted_ms"
    ) == [(2, 90), (3, 0)]


def test_quantile_rank_error_is_within_one_percent(result_of, data_dir):
    deficits_sql = """
        SELECT year, driver_id, list(deficit ORDER BY deficit)
        FROM (SELECT *, milliseconds - min(milliseconds) OVER (PARTITION BY race_id) AS deficit
              FROM lap_times JOIN races USING (race_id) WHERE milliseconds IS NOT NULL)
        GROUP BY ALL"""
    exact = {
        (year, driver): values
        for year, driver, values in query_duckdb(deficits_sql, data_dir)
    }

    rows = collect_sorted_rows(result_of("lap_time_quantiles", data_dir))

    assert [row[:3] for row in rows] == sorted(
        (*key, len(values)) for key, values in exact.items()
    )
    for year, driver, n, *estimates in rows:
        for p, estimate in zip((0.1, 0.5, 0.9), estimates):
            min_rank = max(math.floor((p - 0.01) * n), 1)
            max_rank = min(math.ceil((p + 0.01) * n) + 1, n)
            assert (
                exact[year, driver][min_rank - 1]
                <= estimate
                <= exact[year, driver][max_rank - 1]
            )


def test_approximate_distinct_counts_roll_up_across_seasons(result_of, data_dir):
    exact = query_duckdb(
        """SELECT level, period, count(*), count(DISTINCT driver_id),
                  count(DISTINCT (race_id, driver_id))
           FROM (SELECT *, unnest(['year', 'decade', 'all']) AS level,
                        unnest([year, year // 10 * 10, 0]) AS period
                 FROM lap_times JOIN races USING (race_id))
           GROUP BY ALL ORDER BY ALL""",
        data_dir,
    )

    rows = collect_sorted_rows(result_of("lap_starts_estimate", data_dir))

    assert [row[:3] for row in rows] == [row[:3] for row in exact]
    for estimated_row, exact_row in zip(rows, exact):
        assert estimated_row[3:] == pytest.approx(exact_row[3:], rel=0.05, abs=2)


@pytest.mark.parametrize("name", OPEN_JOBS)
def test_empty_archive_returns_no_rows(result_of, empty_dir, name):
    assert result_of(name, empty_dir).collect() == []
