"""Data quality checks on the source tables: invalid rows, conflicts and coverage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger import schemas
from lapledger.qualifying import read_qualifying_rows
from lapledger.results import race_entries
from lapledger.schemas import CAR_KEY, DRIVER_SEASON_KEY
from lapledger.settings import DEFAULT_SETTINGS, Settings
from lapledger.slams import FASTEST_LAP_HOLDER_SQL, fastest_lap_holder
from lapledger.sql_terms import ENTRIES_CTE
from lapledger.storage import publish_version, new_scratch_path, temporary_folder

# Referential integrity checks: check name -> (foreign key column, referenced table).
LOOKUPS = {
    "unknown_race": ("race_id", "races"),
    "unknown_driver": ("driver_id", "drivers"),
    "unknown_constructor": ("constructor_id", "constructors"),
    "unknown_status": ("status_id", "status_codes"),
}

# Expected fact table grain: one row per car (with a row id), or one per car and sequence number.
ROW_IDS = {
    "results": "result_id",
    "qualifying": "qualify_id",
    "sprint_results": "sprint_id",
    "driver_standings": "standing_id",
}
COUNTERS = {"lap_times": "lap", "pit_stops": "stop"}


def source_integrity_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the source rows with an unmatched foreign key or a duplicate key.

    Failing rows are quarantined to `output`, each serialized as JSON with its number of
    `copies`. A row may fail several checks. The source tables are not modified.
    """
    tables = {
        name: spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
        for name, schema in schemas.TABLE_SCHEMAS.items()
    }
    failures, row_counts = [], []
    with temporary_folder(spark, "audit") as temp_dir:
        for name in [*ROW_IDS, *COUNTERS]:
            rows = tables[name]
            checks = [
                check
                for check, (column, _) in LOOKUPS.items()
                if column in rows.columns
            ]
            orphans = _find_orphan_rows(
                rows, checks, tables, f"{temp_dir}/{name}-unknown"
            )
            duplicates = _find_duplicate_rows(
                rows, name, f"{temp_dir}/{name}-repeating"
            )

            table_name = F.lit(name).alias("table_name")
            row_json = F.to_json(
                F.struct(*rows.columns), {"ignoreNullFields": "false"}
            ).alias("row")
            failures.append(
                orphans.unionByName(duplicates).select(
                    table_name, "check_name", row_json, "copies"
                )
            )
            row_counts.append(
                rows.agg(F.count("*").alias("n_rows")).select(
                    table_name,
                    F.explode(F.lit([*checks, "repeated_key"])).alias("check_name"),
                    "*",
                )
            )
        quarantine = reduce(DataFrame.union, failures)
        with publish_version(
            spark, output or new_scratch_path(spark, "quarantine")
        ) as path:
            quarantine.write.parquet(path)

    failure_counts = (
        spark.read.schema(quarantine.schema)
        .parquet(path)
        .groupBy("table_name", "check_name")
        .agg(F.sum("copies").alias("n_failed"))
    )
    return (
        reduce(DataFrame.union, row_counts)
        .join(failure_counts, ["table_name", "check_name"], "left")
        .fillna(0, "n_failed")
    )


def _find_orphan_rows(
    rows: DataFrame, checks: list[str], tables: dict[str, DataFrame], path: str
) -> DataFrame:
    """Return each row once for every foreign key check in `checks` that it fails.

    There are usually few unmatched ids. Materializing them at `path` gives Spark their size, so it
    can broadcast them when small instead of shuffling the fact table once per check.
    """
    foreign_keys, reference_ids = [], []
    for check in checks:
        column, table = LOOKUPS[check]
        foreign_keys.append(F.col(column).alias(check))
        reference_ids.append(
            tables[table].select(F.lit(check), column).toDF("check_name", "id")
        )
    join_keys = ["check_name", "id"]
    unpivoted = rows.unpivot(rows.columns, foreign_keys, *join_keys)
    unmatched_ids = (
        unpivoted.select(*join_keys)
        .distinct()
        # An anti join would be pushed below the `distinct` and shuffle every row.
        .join(
            reduce(DataFrame.union, reference_ids).withColumn("known", F.lit(True)),
            join_keys,
            "left",
        )
        .filter(F.col("known").isNull())
    )
    unmatched_ids.write.parquet(path)
    materialized_ids = rows.sparkSession.read.schema(unmatched_ids.schema).parquet(path)
    return unpivoted.join(materialized_ids, join_keys, "left_semi").select(
        *rows.columns, "check_name", F.lit(1).alias("copies")
    )


def _find_duplicate_rows(rows: DataFrame, table: str, path: str) -> DataFrame:
    """Return rows after the first for each key, materializing the few affected cars at `path`."""
    if table in COUNTERS:
        # Count distinct sequence numbers with a bitmap of 64-bit words, so about one row per car is
        # shuffled instead of the whole table.
        seq_num = F.col(COUNTERS[table])
        bitmask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(seq_num, 64)
        )
        duplicate_counts = rows.groupBy(
            *CAR_KEY, F.shiftright(seq_num, 6).alias("word")
        ).agg((F.count("*") - F.bit_count(F.bit_or(bitmask))).alias("surplus"))
    else:
        duplicate_counts = rows.groupBy(*CAR_KEY).agg(
            (F.count("*") - 1).alias("surplus"), F.min(ROW_IDS[table]).alias("first_id")
        )
    duplicate_counts.filter(F.col("surplus") > 0).write.parquet(path)
    duplicate_counts = rows.sparkSession.read.schema(duplicate_counts.schema).parquet(
        path
    )

    if table in COUNTERS:
        # Rows that share a key are exact duplicates, so collapse them into one row with a count.
        duplicates = (
            rows.join(duplicate_counts, CAR_KEY, "left_semi")
            .groupBy(*rows.columns)
            .agg((F.count("*") - 1).alias("copies"))
            .filter(F.col("copies") > 0)
        )
    else:
        duplicates = (
            rows.join(duplicate_counts, CAR_KEY)
            .filter(F.col(ROW_IDS[table]) > F.col("first_id"))
            .select(*rows.columns, F.lit(1).cast("long").alias("copies"))
        )
    return duplicates.withColumn("check_name", F.lit("repeated_key"))


def classification_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retirements that have a finishing position and show how they distort places gained."""
    naive_gain = F.col("grid").cast("long") - F.col("position")
    return (
        race_entries(spark, data_dir)
        .groupBy(*DRIVER_SEASON_KEY)
        .agg(
            F.count_if(~F.col("classified") & F.col("position").isNotNull()).alias(
                "conflicts"
            ),
            F.zeroifnull(F.sum("gain")).alias("net_gain"),
            F.zeroifnull(F.sum(naive_gain)).alias("naive_net_gain"),
        )
    )


def pole_definition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two definitions of pole: first on the grid and first in qualifying.

    A pole is `kept` or `forfeited` by the fastest qualifier, `inherited` by another qualifier, or
    `unrecorded` when the driver has no qualifying row. Each race counts once.
    """
    poles = (
        race_entries(spark, data_dir)
        .filter(F.col("grid") == 1)
        .select("year", *CAR_KEY, "grid")
    )
    qualifying = read_qualifying_rows(spark, data_dir).select(
        "year", *CAR_KEY, F.col("position").eqNullSafe(1).alias("quickest")
    )
    is_pole = F.col("pole")
    is_fastest = F.col("quickest")
    return (
        poles.unionByName(qualifying, allowMissingColumns=True)
        .groupBy("year", *CAR_KEY)
        .agg(
            (F.count("grid") > 0).alias("pole"), F.bool_or(is_fastest).alias("quickest")
        )
        .filter(is_pole | is_fastest)
        .groupBy(*DRIVER_SEASON_KEY)
        .agg(
            F.count_if(is_pole).alias("poles"),
            F.count_if(is_fastest).alias("fastest"),
            F.count_if(is_pole & is_fastest).alias("kept"),
            F.count_if(is_fastest & ~is_pole).alias("forfeited"),
            F.count_if(is_pole & ~is_fastest).alias("inherited"),
            F.count_if(is_pole & is_fastest.isNull()).alias("unrecorded"),
        )
    )


def fastest_lap_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile each race's fastest lap derived from lap times with the one recorded in results."""
    results = spark.read.schema(schemas.RESULTS_SCHEMA).parquet(
        f"{data_dir}/results.parquet"
    )
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")

    derived_fastest = (
        fastest_lap_holder(spark, data_dir, settings)
        .filter(F.col("driver_id").isNotNull())
        .select("race_id", F.col("driver_id").alias("lap_driver_id"))
    )
    recorded_fastest = (
        results.filter(F.col("rank") == 1)
        .groupBy("race_id")
        .agg(F.sort_array(F.collect_set("driver_id")).alias("ranked"))
    )
    match_status = (
        F.when(F.col("ranked").isNull(), "laps_only")
        .when(F.col("lap_driver_id").isNull(), "rank_only")
        .when(F.array_contains("ranked", F.col("lap_driver_id")), "agree")
        .otherwise("differ")
    )
    return (
        derived_fastest.join(recorded_fastest, "race_id", "full")
        .join(races.filter(F.col("year") >= settings.slam_since), "race_id")
        .withColumns(
            {"verdict": match_status, "ranked": F.coalesce("ranked", F.array())}
        )
        .select("race_id", "year", "lap_driver_id", "ranked", "verdict")
    )


def finish_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find finishers whose classified position differs from their position on their last lap.

    Lap-based metrics miss these changes. A positive `moved` means places gained. For a car that ran
    the `full_distance`, a mismatch suggests a post-race penalty or an error in one of the sources.
    """
    lap_times = spark.read.schema(schemas.LAP_TIMES_SCHEMA).parquet(
        f"{data_dir}/lap_times.parquet"
    )

    n_laps = F.max("last_lap").over(Window.partitionBy("race_id"))
    last_laps = (
        lap_times.groupBy(*CAR_KEY)
        .agg(
            F.max("lap").alias("last_lap"), F.max_by("position", "lap").alias("on_road")
        )
        .withColumn("full_distance", F.col("last_lap") == n_laps)
    )
    return (
        race_entries(spark, data_dir)
        .join(last_laps, CAR_KEY)
        .withColumn("moved", F.col("on_road") - F.col("finish"))
        .filter(F.col("moved") != 0)
        .select(
            "result_id", *CAR_KEY, "year", "on_road", "finish", "moved", "full_distance"
        )
    )


def era_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the races each source covers per season, to show what is comparable across eras."""
    tables = {
        name: spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
        for name, schema in schemas.TABLE_SCHEMAS.items()
    }
    sources = {
        "with_results": tables["results"],
        "with_qualifying": tables["qualifying"],
        "with_laps": tables["lap_times"],
        "with_pit_stops": tables["pit_stops"],
        "with_sprint": tables["sprint_results"],
        "with_standings": tables["driver_standings"],
        "with_rank": tables["results"].filter(F.col("rank") == 1),
    }
    tagged = [
        rows.select("race_id", F.lit(name).alias("source"))
        for name, rows in sources.items()
    ]
    race_coverage = (
        reduce(DataFrame.union, tagged)
        .groupBy("race_id")
        .agg(*(F.bool_or(F.col("source") == name).alias(name) for name in sources))
    )
    return (
        tables["races"]
        .join(race_coverage, "race_id", "left")
        .groupBy("year")
        .agg(
            F.count("*").alias("races"),
            *(F.count_if(name).alias(name) for name in sources),
        )
    )


# DuckDB reference queries that the tests compare the Spark jobs against, at the default settings.


def _integrity_checks_sql(table: str, key: str, **lookups: str) -> str:
    failure_exprs = {"repeated_key": f"count(*) - count(DISTINCT ({key}))"}
    for entity, lookup_table in {
        "race": "races",
        "driver": "drivers",
        **lookups,
    }.items():
        failure_exprs[f"unknown_{entity}"] = (
            f"count(*) FILTER ({entity}_id NOT IN (SELECT {entity}_id FROM {lookup_table}))"
        )
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{check}' AS check_name, count(*) AS n_rows,
                   {count_expr} AS n_failed FROM {table}"""
        for check, count_expr in failure_exprs.items()
    )


SOURCE_INTEGRITY_AUDIT_SQL = f"""
{_integrity_checks_sql("results", "race_id, driver_id", constructor="constructors", status="status_codes")}
UNION ALL {_integrity_checks_sql("qualifying", "race_id, driver_id", constructor="constructors")}
UNION ALL {_integrity_checks_sql("lap_times", "race_id, driver_id, lap")}
UNION ALL {_integrity_checks_sql("pit_stops", "race_id, driver_id, stop")}
UNION ALL {_integrity_checks_sql("sprint_results", "race_id, driver_id")}
UNION ALL {_integrity_checks_sql("driver_standings", "race_id, driver_id")}"""

CLASSIFICATION_AUDIT_SQL = f"""
WITH {ENTRIES_CTE}
SELECT year, driver_id, count(position) FILTER (NOT classified) AS conflicts,
       coalesce(sum(grid - finish), 0)::BIGINT AS net_gain,
       coalesce(sum(grid - position), 0)::BIGINT AS naive_net_gain
FROM entries GROUP BY year, driver_id"""

POLE_DEFINITION_AUDIT_SQL = f"""
WITH {ENTRIES_CTE},
on_pole AS (SELECT DISTINCT race_id, driver_id, true AS pole FROM entries WHERE grid = 1),
on_top AS (SELECT DISTINCT race_id, driver_id, true AS top FROM qualifying WHERE position = 1),
took_part AS (SELECT DISTINCT race_id, driver_id, true AS ran FROM qualifying)
SELECT year, driver_id, count(pole) AS poles, count(top) AS fastest,
       count(*) FILTER (pole AND top) AS kept, count(*) FILTER (pole IS NULL) AS forfeited,
       count(*) FILTER (top IS NULL AND ran) AS inherited,
       count(*) FILTER (ran IS NULL) AS unrecorded
FROM on_pole FULL JOIN on_top USING (race_id, driver_id)
LEFT JOIN took_part USING (race_id, driver_id) JOIN races USING (race_id)
GROUP BY year, driver_id"""

FASTEST_LAP_RECONCILIATION_SQL = f"""
WITH ranks AS (
    SELECT race_id, list(DISTINCT driver_id ORDER BY driver_id) AS ids
    FROM results WHERE rank = 1 GROUP BY race_id)
SELECT race_id, races.year, driver_id AS lap_driver_id, coalesce(ids, []) AS ranked,
       CASE WHEN ids IS NULL THEN 'laps_only' WHEN driver_id IS NULL THEN 'rank_only'
            WHEN list_contains(ids, driver_id) THEN 'agree' ELSE 'differ' END AS verdict
FROM races LEFT JOIN ({FASTEST_LAP_HOLDER_SQL}) USING (race_id) LEFT JOIN ranks USING (race_id)
WHERE races.year >= 1982 AND (driver_id IS NOT NULL OR ids IS NOT NULL)"""

FINISH_ORDER_AUDIT_SQL = f"""
WITH {ENTRIES_CTE},
last_laps AS (
    SELECT race_id, driver_id, position AS on_road,
           lap = max(lap) OVER (PARTITION BY race_id) AS full_distance
    FROM lap_times
    QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY lap DESC) = 1)
SELECT result_id, race_id, driver_id, year, on_road, finish, on_road - finish AS moved,
       full_distance
FROM entries JOIN last_laps USING (race_id, driver_id) WHERE finish != on_road"""

ERA_COVERAGE_SQL = """
SELECT year, count(*) AS races,
       count(*) FILTER (race_id IN (SELECT race_id FROM results)) AS with_results,
       count(*) FILTER (race_id IN (SELECT race_id FROM qualifying)) AS with_qualifying,
       count(*) FILTER (race_id IN (SELECT race_id FROM lap_times)) AS with_laps,
       count(*) FILTER (race_id IN (SELECT race_id FROM pit_stops)) AS with_pit_stops,
       count(*) FILTER (race_id IN (SELECT race_id FROM sprint_results)) AS with_sprint,
       count(*) FILTER (race_id IN (SELECT race_id FROM driver_standings)) AS with_standings,
       count(*) FILTER (race_id IN (SELECT race_id FROM results WHERE rank = 1)) AS with_rank
FROM races GROUP BY year"""
