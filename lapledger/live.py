"""Incrementally maintained tables, updated by streaming jobs and batch upserts.

Each streaming job reads new Parquet files under `inbox`, one directory per table, and loads its
static tables from `data_dir`. It writes its table and checkpoint to `output`, so it can be stopped
at any point and resumed. Results are independent of restarts, row order and micro-batch
boundaries. With the default `trigger`, a job processes all available data and returns its table.

The sources have no event time and accept arbitrarily late rows, so there is no watermark. Rows that
cannot affect the result are therefore filtered out before any stateful operation.

The cost of a batch scales with the data it affects. History is partitioned by year, sorted by
round, and pruned to the batch's races or seasons before any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger import schemas
from lapledger.algorithms import BROADCAST_ROWS
from lapledger.laps import (
    copartition_by_race,
    compute_position_changes,
    compute_lead_shares,
)
from lapledger.qualifying import TEAMMATE_H2H_SQL, count_head_to_head
from lapledger.schemas import CAR_KEY, LAP_KEY, DRIVER_SEASON_KEY, TEAM_KEY
from lapledger.settings import DEFAULT_SETTINGS, Settings
from lapledger.slams import car_lap_records, race_lap_records
from lapledger.storage import (
    BatchTable,
    get_current_build_path,
    fingerprint_files,
    list_committed_versions,
    publish_version,
)

CATCH_UP = MappingProxyType({"availableNow": True})

# Number of partitions in the entry index, which is bucketed by a hash of `result_id`.
_INDEX_BUCKETS = 32

# Output tables, one per job. Another session can read one while its job is running, e.g. with
# `PointsTable(spark, output).current()`.
IngestedLaps = partial(
    BatchTable,
    schema=f"{schemas.LAP_TIMES_SCHEMA}, round int, outcome string, year int",
    partition_by=["outcome", "year"],
    sort_by=["round"],
    spread=True,
)
LapsLed = partial(
    BatchTable,
    schema="year int, driver_id bigint, laps_led bigint",
    key=DRIVER_SEASON_KEY,
)
CarPlaces = partial(
    BatchTable,
    schema="""race_id bigint, driver_id bigint, year int, laps bigint, gained bigint, lost bigint,
        last_position int, round int, positions array<struct<lap: int, position: int>>""",
    key=CAR_KEY,
    partition_by=["year"],
    sort_by=["round"],
    spread=True,
)
PointsTable = partial(
    BatchTable,
    schema="""year int, driver_id bigint, race_points double, sprint_points double, points double,
        last_round int""",
    key=DRIVER_SEASON_KEY,
)
SlamWatch = partial(
    BatchTable,
    schema="""race_id bigint, n_laps int, fastest_driver_id bigint, fastest_ms bigint,
        lead_rows bigint, on_course boolean""",
    key=["race_id"],
)
HeadToHead = partial(
    BatchTable,
    schema="year int, driver_id bigint, h2h_n bigint, h2h_won bigint",
    key=DRIVER_SEASON_KEY,
    sort_by=["year"],
)
SeasonTotals = partial(
    BatchTable,
    schema="""year int, driver_id bigint, races bigint, wins bigint, podiums bigint, dnf bigint,
        race_points double, last_delivery int""",
    key=DRIVER_SEASON_KEY,
)


def ingest_laps(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    output: str,
    trigger: Mapping = CATCH_UP,
) -> DataFrame:
    """Deduplicate laps and write them by season, quarantining those whose race is unknown.

    Returns a summary of the written laps per race and outcome. Duplicates can arrive at any time,
    so deduplicating in streaming state would make the state as large as the table. Instead, each
    batch is checked against the stored laps of its own races. These are shuffled as bitmaps with
    one bit per lap, and the batch's rows are shuffled once.
    """
    lap_stream = spark.readStream.schema(schemas.LAP_TIMES_SCHEMA).parquet(
        f"{inbox}/lap_times"
    )
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")
    table = IngestedLaps(spark, output)

    # Each 64-bit bitmap word covers 64 consecutive laps of one car.
    word_key = F.struct("driver_id", F.shiftright("lap", 6).alias("word"))
    lap_mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("lap"))
    is_stored = (
        F.zeroifnull(F.try_element_at("held", word_key)).bitwiseAND(lap_mask) != 0
    )
    outcome = F.when(F.col("year").isNull(), "quarantined").otherwise("stored")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _cached_races(batch_df, races, "left") as batch_races:
            bitmap_words = (
                _filter_by_batch_keys(
                    batch_races, table.history(before=batch_id), ["race_id"]
                )
                .dropna(subset=LAP_KEY)
                .groupBy("race_id", word_key.alias("word"))
                .agg(F.bit_or(lap_mask).alias("bits"))
            )
            laps, bitmap_words, calendar = copartition_by_race(
                batch_df, bitmap_words, batch_races
            )
            bitmaps = bitmap_words.groupBy("race_id").agg(
                F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias(
                    "held"
                )
            )
            new_laps = (
                laps.join(bitmaps, "race_id", "left")
                .filter(~is_stored)
                .drop("held")
                .distinct()
            )
            enriched_laps = new_laps.join(calendar, "race_id", "left").withColumn(
                "outcome", outcome
            )
            table.commit(enriched_laps, batch_id)

    (
        lap_stream.writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=f"{output}/progress")
        .awaitTermination()
    )
    return (
        table.current()
        .groupBy("race_id", "outcome", "year")
        .agg(
            F.count("*").alias("laps"),
            F.count_distinct("driver_id").alias("drivers"),
            F.count_if(F.col("milliseconds").isNull()).alias("untimed"),
            F.zeroifnull(F.sum("milliseconds")).alias("total_ms"),
        )
    )


def follow_laps_led(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    output: str,
    trigger: Mapping = CATCH_UP,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Incrementally update the laps-led table. State is one counter per season and lap leader."""
    lap_stream = spark.readStream.schema(schemas.LAP_TIMES_SCHEMA).parquet(
        f"{inbox}/lap_times"
    )
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")
    table = LapsLed(spark, output)
    (
        lap_stream.filter(F.col("position") == 1)
        .join(races.filter(F.col("year") >= settings.start_year), "race_id")
        .groupBy(*DRIVER_SEASON_KEY)
        .agg(F.count("*").alias("laps_led"))
        .writeStream.outputMode("update")
        .foreachBatch(table.commit)
        .trigger(**trigger)
        .start(checkpointLocation=f"{output}/progress")
        .awaitTermination()
    )
    # Compute shares on read, because each new lap led changes every share in its season.
    return compute_lead_shares(table.current())


def follow_places_moved(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    output: str,
    trigger: Mapping = CATCH_UP,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Incrementally update each car's on-track position changes from late, out-of-order laps.

    A late lap splits one position change into two, so each new lap triggers a recompute of the
    car's totals from all its laps. The distinct `positions` are stored with the totals for this
    purpose. Streaming state would lock all later batches to the first batch's partition count.
    """
    lap_stream = spark.readStream.schema(schemas.LAP_TIMES_SCHEMA).parquet(
        f"{inbox}/lap_times"
    )
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")
    pit_stops = _partition_stops_by_round(
        spark, data_dir, f"{output}/stops", settings.start_year
    )
    recent_races = races.filter(F.col("year") >= settings.start_year)
    table = CarPlaces(spark, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _cached_races(batch_df, recent_races, "inner") as batch_races:
            history = _filter_by_batch_keys(
                batch_races, table.history(before=batch_id), ["race_id"]
            )
            laps, stops, calendar = copartition_by_race(
                batch_df.withColumn("new", F.lit(True)).union(
                    history.select(*CAR_KEY, F.inline("positions"), F.lit(False))
                ),
                _filter_by_batch_keys(batch_races, pit_stops, ["race_id"]),
                batch_races,
            )
            deduped_laps = laps.groupBy(*LAP_KEY, "position").agg(
                F.bool_or("new").alias("new")
            )
            totals = (
                compute_position_changes(deduped_laps.join(calendar, "race_id"), stops)
                .groupBy(*CAR_KEY, "year", "round")
                .agg(
                    F.count("*").alias("laps"),
                    F.sum("gained").alias("gained"),
                    F.sum("lost").alias("lost"),
                    F.max_by("position", "lap").alias("last_position"),
                    F.collect_list(F.struct("lap", "position")).alias("positions"),
                    F.bool_or("new").alias("new"),
                )
            )
            table.commit(totals.filter(F.col("new")), batch_id)

    (
        lap_stream.select(*LAP_KEY, "position")
        .writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=f"{output}/progress")
        .awaitTermination()
    )
    return table.current().drop("round", "positions")


@contextmanager
def _cached_races(laps: DataFrame, races: DataFrame, how: str) -> Iterator[DataFrame]:
    """Yield the distinct races in `laps` with their year and round, cached until the block exits."""
    calendar = races.select("race_id", "year", "round")
    batch_races = (
        laps.select("race_id")
        .distinct()
        .join(calendar, "race_id", how)
        .distinct()
        .persist()
    )
    try:
        yield batch_races
    finally:
        batch_races.unpersist()


def _partition_stops_by_round(
    spark: SparkSession, data_dir: str, folder: str, start_year: int
) -> DataFrame:
    """Return the static pit stops partitioned by year and round, rebuilding `folder` if stale."""
    source_paths = [f"{data_dir}/pit_stops.parquet", f"{data_dir}/races.parquet"]
    pit_stops = spark.read.schema(schemas.PIT_STOPS_SCHEMA).parquet(source_paths[0])
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(source_paths[1])
    recent_races = races.filter(F.col("year") >= start_year)
    stops = pit_stops.join(recent_races, "race_id").select(*LAP_KEY, "year", "round")

    version_tag = f"{start_year}-{fingerprint_files(spark, source_paths)}"
    if not any(
        version_tag in version
        for version in list_committed_versions(spark, folder)[-1:]
    ):
        rebalanced_stops = stops.hint("rebalance", "year", "round")
        with publish_version(spark, folder, version_tag) as path:
            rebalanced_stops.write.partitionBy("year", "round").parquet(path)
    return spark.read.schema(stops.schema).parquet(
        get_current_build_path(spark, folder)
    )


def follow_points_table(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    output: str,
    trigger: Mapping = CATCH_UP,
) -> DataFrame:
    """Update season points from the race and sprint streams. State is one row per driver season."""
    results = spark.readStream.schema(schemas.RESULTS_SCHEMA).parquet(
        f"{inbox}/results"
    )
    sprints = spark.readStream.schema(schemas.SPRINTS_SCHEMA).parquet(
        f"{inbox}/sprint_results"
    )
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")
    table = PointsTable(spark, output)
    (
        results.select(
            *CAR_KEY, F.col("points").alias("in_race"), F.lit(0.0).alias("in_sprint")
        )
        .union(sprints.select(*CAR_KEY, F.lit(0.0), "points"))
        .join(races, "race_id")
        .groupBy(*DRIVER_SEASON_KEY)
        .agg(
            F.sum("in_race").alias("race_points"),
            F.sum("in_sprint").alias("sprint_points"),
            F.max("round").alias("last_round"),
        )
        .withColumn("points", F.col("race_points") + F.col("sprint_points"))
        .writeStream.outputMode("update")
        .foreachBatch(table.commit)
        .trigger(**trigger)
        .start(checkpointLocation=f"{output}/progress")
        .awaitTermination()
    )
    return table.current()


def watch_for_slams(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    output: str,
    trigger: Mapping = CATCH_UP,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Flag races where the driver with the fastest lap has led every lap so far.

    State is a few aggregates per car. Each race in a batch is recomputed from all its cars, so a
    flag is cleared if a later lap invalidates it.
    """
    lap_stream = spark.readStream.schema(schemas.LAP_TIMES_SCHEMA).parquet(
        f"{inbox}/lap_times"
    )
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")
    table = SlamWatch(spark, output)
    cars_table = BatchTable(
        spark,
        f"{output}/cars",
        """race_id bigint, driver_id bigint, year int, round int, last_lap int, best_ms bigint,
            best_lap int, lead_rows bigint, first_lead int, last_lead int""",
        key=CAR_KEY,
        partition_by=["year"],
        sort_by=["round"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        committed = cars_table.commit(batch_df, batch_id)
        car_stats = cars_table.latest(
            _filter_by_batch_keys(committed, cars_table.history(), ["race_id"])
        )
        is_on_course = (F.col("n_laps") >= settings.slam_min_laps) & F.array_contains(
            "led_throughout", F.col("fastest.driver_id")
        )
        slam_status = race_lap_records(car_stats).select(
            "race_id",
            "n_laps",
            F.col("fastest.driver_id").alias("fastest_driver_id"),
            F.col("fastest.best_ms").alias("fastest_ms"),
            F.zeroifnull("fastest.lead_rows").alias("lead_rows"),
            F.coalesce(is_on_course, F.lit(False)).alias("on_course"),
        )
        table.commit(slam_status, batch_id)

    laps = lap_stream.join(
        races.filter(F.col("year") >= settings.slam_since), "race_id"
    )
    (
        car_lap_records(laps, "year", "round")
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=f"{output}/progress")
        .awaitTermination()
    )
    return table.current()


def follow_head_to_head(
    spark: SparkSession,
    inbox: str,
    data_dir: str,
    output: str,
    trigger: Mapping = CATCH_UP,
) -> DataFrame:
    """Update qualifying head-to-head totals, even when teammates arrive in different batches.

    Counts for the affected teams are computed with and without the batch, and the delta is added
    to the totals. This counts each pair exactly once without enumerating or storing pairs.
    """
    qualifying_stream = spark.readStream.schema(schemas.QUALIFYING_SCHEMA).parquet(
        f"{inbox}/qualifying"
    )
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")
    table = HeadToHead(spark, output)
    positions_table = BatchTable(
        spark,
        f"{output}/places",
        """year int, round int, race_id bigint, constructor_id bigint, driver_id bigint,
            position int, count bigint""",
        partition_by=["year"],
        sort_by=["round"],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        position_counts = batch_df.groupBy(
            "year", "round", *TEAM_KEY, "driver_id", "position"
        ).count()
        committed = positions_table.commit(position_counts, batch_id)
        team_history = _filter_by_batch_keys(
            committed, positions_table.history(), TEAM_KEY
        )
        previous_counts = count_head_to_head(
            team_history.filter(F.col("batch") < batch_id)
        )
        totals = (
            table.latest(
                _filter_by_batch_keys(
                    team_history, table.history(before=batch_id), DRIVER_SEASON_KEY
                )
            )
            .drop("batch")
            .union(count_head_to_head(team_history))
            .union(
                previous_counts.select(
                    *DRIVER_SEASON_KEY, -F.col("h2h_n"), -F.col("h2h_won")
                )
            )
            .groupBy(*DRIVER_SEASON_KEY)
            .agg(F.sum("h2h_n").alias("h2h_n"), F.sum("h2h_won").alias("h2h_won"))
        )
        table.commit(totals, batch_id)

    (
        qualifying_stream.join(races, "race_id")
        .writeStream.foreachBatch(process_batch)
        .trigger(**trigger)
        .start(checkpointLocation=f"{output}/progress")
        .awaitTermination()
    )
    return table.current()


def refresh_season_totals(entries: DataFrame, delivery: int, output: str) -> DataFrame:
    """Upsert a batch of entries by `result_id` and recompute totals for the affected seasons.

    `delivery` is the batch id, assigned in arrival order. Reruns are idempotent: an already merged
    batch is skipped, and an interrupted one is reprocessed from the start. Returns all stored
    totals, each with the id of the last batch that updated it.
    """
    totals_table = SeasonTotals(entries.sparkSession, output)
    entries_table = BatchTable(
        entries.sparkSession,
        f"{output}/entries",
        """year int, driver_id bigint, result_id bigint, finish int, classified boolean,
            points double, withdrawn boolean""",
        key=[*DRIVER_SEASON_KEY, "result_id"],
        partition_by=["year"],
    )
    index_table = BatchTable(
        entries.sparkSession,
        f"{output}/index",
        "result_id bigint, year int, driver_id bigint, bucket int",
        key=["result_id"],
        partition_by=["bucket"],
        sort_by=["result_id"],
    )
    merged_batch_ids = totals_table.batches()
    latest_batch_id = max(entries_table.batches(), default=delivery)
    if delivery in merged_batch_ids:
        return totals_table.current().filter(F.col("races") > 0)
    if latest_batch_id > delivery:
        raise ValueError(
            f"delivery {delivery} cannot follow delivery {latest_batch_id}"
        )
    if latest_batch_id < delivery and latest_batch_id not in merged_batch_ids:
        raise ValueError(
            f"delivery {latest_batch_id} was interrupted and must be merged again first"
        )

    # If an entry's driver or year has changed, write a tombstone under its previous key.
    upserts = (
        entries.select(
            *DRIVER_SEASON_KEY, "result_id", "finish", "classified", "points"
        )
        .dropDuplicates(["result_id"])
        .withColumn("withdrawn", F.lit(False))
    )
    bucket = F.pmod(F.hash(F.col("result_id").cast("long")), _INDEX_BUCKETS).alias(
        "bucket"
    )
    result_ids = entries.select("result_id", bucket)
    tombstones = (
        index_table.latest(
            _filter_by_batch_keys(
                result_ids, index_table.history(delivery), ["result_id"]
            )
        )
        .join(upserts, [*DRIVER_SEASON_KEY, "result_id"], "left_anti")
        .select(*DRIVER_SEASON_KEY, "result_id", F.lit(True).alias("withdrawn"))
    )
    changes = entries_table.commit(
        upserts.unionByName(tombstones, allowMissingColumns=True), delivery
    )
    is_active = ~F.col("withdrawn")
    index_table.commit(
        changes.filter(is_active).select("result_id", *DRIVER_SEASON_KEY, bucket),
        delivery,
    )

    updated_totals = (
        entries_table.latest(
            _filter_by_batch_keys(changes, entries_table.history(), DRIVER_SEASON_KEY)
        )
        .groupBy(*DRIVER_SEASON_KEY)
        .agg(
            F.count_if(is_active).alias("races"),
            F.count_if(is_active & (F.col("finish") == 1)).alias("wins"),
            F.count_if(is_active & (F.col("finish") <= 3)).alias("podiums"),
            F.count_if(is_active & ~F.col("classified")).alias("dnf"),
            F.sum(F.when(is_active, F.col("points"))).alias("race_points"),
            F.lit(delivery).alias("last_delivery"),
        )
    )
    totals_table.commit(updated_totals, delivery)
    return totals_table.current().filter(F.col("races") > 0)


def _filter_by_batch_keys(
    batch_df: DataFrame, history: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of `history` whose `key` appears in `batch_df` (a left semi join).

    The batch's key range and its few distinct values of any shared year, round or bucket column
    are pushed down as literal filters to prune partitions and row groups. If the key set is small
    enough it is broadcast, so unmatched rows are never shuffled. Otherwise a shuffle hash join is
    used, which at least avoids sorting the history.
    """
    common_cols = {*batch_df.columns} & {*history.columns}
    pruning_cols = [name for name in ("year", "round", "bucket") if name in common_cols]
    keys = batch_df.select(*dict.fromkeys([*key, *pruning_cols])).distinct()
    agg_exprs = [
        F.count("*"),
        F.min(key[0]),
        F.max(key[0]),
        *map(F.collect_set, pruning_cols),
    ]
    num_keys, min_key, max_key, *pruning_values = keys.agg(*agg_exprs).first()
    history = history.filter(F.col(key[0]).between(min_key, max_key))
    for name, values in zip(pruning_cols, pruning_values):
        # Year and round are null for rows whose race was unknown at ingestion time.
        history = history.filter(F.col(name).isNull() | F.col(name).isin(values))
    keys = (
        F.broadcast(keys) if num_keys <= BROADCAST_ROWS else keys.hint("shuffle_hash")
    )
    return history.join(keys, list(key), "left_semi")


# DuckDB reference queries for the tests: each streaming job's expected output on the full input.

INGESTED_LAPS_SQL = """
SELECT race_id, if(year IS NULL, 'quarantined', 'stored') AS outcome, year, count(*) AS laps,
       count(DISTINCT driver_id) AS drivers, count(*) - count(milliseconds) AS untimed,
       coalesce(sum(milliseconds), 0)::BIGINT AS total_ms
FROM (SELECT DISTINCT * FROM lap_times) LEFT JOIN races USING (race_id) GROUP BY race_id, year"""

CAR_PLACES_MOVED_SQL = """
WITH laps AS (
    SELECT DISTINCT race_id, driver_id, lap, position, stop IS NOT NULL AS pitted
    FROM lap_times LEFT JOIN pit_stops USING (race_id, driver_id, lap)),
steps AS (
    SELECT *, CASE WHEN NOT pitted AND NOT lag(pitted) OVER car
                   THEN lag(position) OVER car - position END AS step
    FROM laps WINDOW car AS (PARTITION BY race_id, driver_id ORDER BY lap))
SELECT race_id, driver_id, year, count(*) AS laps,
       coalesce(sum(step) FILTER (step > 0), 0)::BIGINT AS gained,
       coalesce(sum(-step) FILTER (step < 0), 0)::BIGINT AS lost,
       last(position ORDER BY lap) AS last_position
FROM steps JOIN races USING (race_id) WHERE year >= 2015 GROUP BY race_id, driver_id, year"""

POINTS_TABLE_SQL = """
SELECT year, driver_id, sum(race) AS race_points, sum(sprint) AS sprint_points,
       sum(race + sprint) AS points, max(round) AS last_round
FROM (SELECT race_id, driver_id, points AS race, 0 AS sprint FROM results
      UNION ALL SELECT race_id, driver_id, 0, points FROM sprint_results)
JOIN races USING (race_id) GROUP BY year, driver_id"""

SLAM_WATCH_SQL = """
WITH lengths AS (SELECT race_id, max(lap) AS n_laps FROM lap_times GROUP BY race_id),
quickest AS (
    SELECT race_id, driver_id, milliseconds FROM lap_times WHERE milliseconds IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY milliseconds, lap, driver_id) = 1),
led AS (SELECT race_id, driver_id, lap FROM lap_times WHERE position = 1)
SELECT race_id, n_laps, driver_id AS fastest_driver_id, milliseconds AS fastest_ms,
       count(lap) AS lead_rows,
       n_laps >= 20 AND count(lap) = n_laps AND min(lap) = 1 AND max(lap) = n_laps AS on_course
FROM lengths JOIN races USING (race_id) LEFT JOIN quickest USING (race_id)
LEFT JOIN led USING (race_id, driver_id)
WHERE year >= 1982 GROUP BY race_id, n_laps, driver_id, milliseconds"""

HEAD_TO_HEAD_TOTALS_SQL = (
    f"SELECT year, driver_id, h2h_n, h2h_won FROM ({TEAMMATE_H2H_SQL})"
)
