"""Test that jobs with exact results match their reference SQL and use scalable query plans."""

from __future__ import annotations

import inspect
import re

import pytest

from lapledger.cli import JOBS
from tests.comparing import assert_matches_sql, query_duckdb
from tests.plans import (
    count_lap_scans,
    physical_plan,
    prefetch_job_results,
    capture_materialised_dfs,
)

PLAIN_SQL = {
    name: sql
    for name, job in JOBS.items()
    if (sql := getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None))
}

# Operators that compare all pairs of rows or run outside the JVM.
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)

# Unicode normalisation of names is the only UDF allowed, as Spark has no built-in equivalent.
NORMALISE_UDF_PATTERN = re.compile(r"ArrowEvalPython \[decomposed\(")


@pytest.fixture(scope="module")
def stored():
    with capture_materialised_dfs() as dfs:
        yield dfs


@pytest.fixture(scope="module")
def result_of(spark, awkward_dir, empty_dir, stored):
    runs = [
        (name, data_dir) for data_dir in (awkward_dir, empty_dir) for name in PLAIN_SQL
    ]
    with prefetch_job_results(spark, runs) as get_result:
        yield get_result


@pytest.mark.parametrize("name", PLAIN_SQL)
def test_job_matches_sql_on_edge_cases(result_of, awkward_dir, stored, name):
    result_df = result_of(name, awkward_dir)

    # Checkpoints and writes truncate lineage, so also inspect the materialised DataFrames' plans.
    plans = "".join(
        map(physical_plan, [result_df, *(stored.pop() for _ in range(len(stored)))])
    )
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in NORMALISE_UDF_PATTERN.sub("", plans)
    ]
    assert query_duckdb(
        PLAIN_SQL[name], awkward_dir
    ), "the archive does not exercise this job"
    assert_matches_sql(result_df, PLAIN_SQL[name], awkward_dir)


@pytest.mark.parametrize("name", PLAIN_SQL)
def test_job_matches_sql_on_empty_archive(result_of, empty_dir, name):
    assert_matches_sql(result_of(name, empty_dir), PLAIN_SQL[name], empty_dir)


@pytest.mark.parametrize(
    "name",
    [
        "season_table",
        "slam_leaders",
        "driver_streaks",
        "overtake_pool",
        "standings_rebuild",
    ],
)
def test_job_matches_sql_with_cluster_like_config(cluster_like, sample_dir, name):
    assert_matches_sql(
        JOBS[name](cluster_like, sample_dir), PLAIN_SQL[name], sample_dir
    )


@pytest.mark.parametrize(
    "name",
    ["season_table", "overtakes_by_volume", "slam_leaders", "race_weekend_facts"],
)
def test_job_scans_laps_once(spark, awkward_dir, name):
    with capture_materialised_dfs() as dfs:
        result_df = JOBS[name](spark, awkward_dir)

    assert count_lap_scans([*dfs, result_df]) == 1


@pytest.mark.parametrize(
    "name",
    ["comebacks", "top_lap_leaders", "overtakes_by_volume", "overtakes_by_ratio"],
)
def test_top_n_limit_is_applied_before_shuffle(spark, awkward_dir, name):
    assert re.search(
        "WindowGroupLimit .*Partial", physical_plan(JOBS[name](spark, awkward_dir))
    )
