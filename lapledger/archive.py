"""A versioned archive of laps and pit stops, incrementally synced from the two source tables.

The raw tables are unordered, so every job on them scans all seasons and shuffles the laps. The
archive incurs that cost once, at write time. It is partitioned by season, so a job reads only the
years it needs. Within each partition both tables are bucketed by race, so joining them and
ordering laps require no shuffle.

    version=00000001_.../table=lap_times/year=2024/   one file per bucket, sorted by car and lap
    version=00000001_.../table=pit_stops/year=2024/
    version=00000002_.../table=lap_times/year=2025/   only partitions changed by the second sync
    version=00000002_.../digests/                     one row per table and race, for the next sync
    version=00000002_.../changes/                     the inserted, updated and deleted keys
    version=00000002_.../contents.json                manifest mapping each partition to a version

Files are immutable. Incomplete syncs are invisible to readers, a reader stays on the version it
opened, and all earlier versions remain readable.
"""

from __future__ import annotations

import hashlib
import json
import logging
import math
import uuid
from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger import schemas
from lapledger.laps import (
    PLACES_MOVED_SQL,
    SCOPED_LAPS_SQL,
    compute_position_changes,
    season_lap_totals,
)
from lapledger.schemas import CAR_KEY, COLUMN_TYPES, LAP_KEY, DRIVER_SEASON_KEY
from lapledger.settings import DEFAULT_SETTINGS, Settings
from lapledger.storage import (
    list_committed_versions,
    resolve_hadoop_path,
    publish_version,
    read_text,
    new_scratch_path,
    write_scratch_table,
    temporary_folder,
    write_text,
)

_log = logging.getLogger(__name__)

# Maps each archived table to its per-car sequence number column.
NUMBERED_BY = {"lap_times": "lap", "pit_stops": "stop"}

CHANGES = ("inserted", "updated", "deleted")

# Each bucket is read by a single task. The maximum bucket count is Spark's limit.
_ROWS_PER_BUCKET = 5_000_000
_FEWEST_BUCKETS, _MOST_BUCKETS = 4, 100_000

_DIGESTS = "table_name string, race_id bigint, year int, rows bigint, digest bigint"
_LOG = "table_name string, race_id bigint, driver_id bigint, number int, year int, change string"


class ConflictError(RuntimeError):
    """A concurrent writer modified the archive. Retrying builds on that writer's version."""


@dataclass(frozen=True)
class LapArchive:
    """A snapshot of the archive in `folder` at a given `version`.

    `seasons` maps each table and year to the version that contains that partition's files.
    """

    spark: SparkSession
    folder: str
    version: str | None
    buckets: int
    seasons: Mapping[str, Mapping[int, str]]

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, version: str | None = None
    ) -> LapArchive:
        """Open a version listed by `list_committed_versions`, defaulting to the latest."""
        folder, versions = _qualify_path(spark, folder), list_committed_versions(
            spark, folder
        )
        if not versions or version not in (None, *versions):
            raise FileNotFoundError(
                f"{folder} holds no archive of version {version or 'any'}"
            )
        version = version or versions[-1]
        manifest = json.loads(
            read_text(spark, f"{folder}/version={version}/contents.json")
        )
        seasons = {
            table: {int(year): data_version for year, data_version in years.items()}
            for table, years in manifest["seasons"].items()
        }
        return cls(spark, folder, version, manifest["buckets"], seasons)

    def table(self, name: str) -> DataFrame:
        """Return all rows of "lap_times" or "pit_stops", including the `year` partition column.

        Spark reads bucketing metadata only from its catalog, so this registers the version's files
        as an external table until `close` is called.
        """
        if not self.seasons[name]:
            return self._files(name, [])
        catalog_table = self._catalog_name(name)
        years = self.seasons[name]
        locations = {
            f"folder{i}": folder for i, folder in enumerate(self._folders(name, years))
        }
        partitions = [
            f"PARTITION (year = {year}) LOCATION :{param}"
            for year, param in zip(years, locations)
        ]
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {catalog_table} ({schemas.TABLE_SCHEMAS[name]}, year int) USING parquet
            PARTITIONED BY (year) CLUSTERED BY (race_id) SORTED BY ({", ".join(_key_columns(name))})
            INTO {self.buckets} BUCKETS LOCATION :home""",
            {"home": locations["folder0"].rpartition("/")[0]},
        )
        self.spark.sql(
            f"ALTER TABLE {catalog_table} ADD IF NOT EXISTS {' '.join(partitions)}",
            locations,
        )
        return self.spark.table(catalog_table)

    def season(self, name: str, year: int) -> DataFrame:
        """Return one season of a `table` without listing or reading other partitions."""
        return self.table(name).filter(F.col("year") == year)

    def of_races(self, name: str, races: DataFrame) -> DataFrame:
        """Join a `table` to `races`, which can be any subset of the race calendar.

        Only the partitions for those races are read, even if they were filtered by name or date.
        """
        # Dynamic partition pruning requires a broadcast; this one has only one row per year.
        years = F.broadcast(races.select("year").distinct())
        rows = self.table(name).join(years, "year", "left_semi")
        return rows.join(races.drop("year"), "race_id")

    def changes(self) -> DataFrame:
        """Return this version's change log of "inserted", "updated" and "deleted" keys.

        `number` is the lap or stop number. If the calendar moves a race to another year, its rows
        are logged as deleted from the old season and inserted into the new one.
        """
        return self._own_table("changes", _LOG)

    def changes_since(self, version: str) -> DataFrame:
        """Return the change logs after `version` through this one, with a `version` column.

        An incremental job can pass the last version it read to find all races to reprocess.
        """
        versions = list_committed_versions(self.spark, self.folder)
        if version not in versions:
            raise FileNotFoundError(
                f"{self.folder} holds no archive of version {version}"
            )
        change_logs = [
            replace(self, version=log_version)
            .changes()
            .withColumn("version", F.lit(log_version))
            for log_version in versions
            if version < log_version <= self.version
        ]
        empty_log = self.changes().withColumn("version", F.lit("")).limit(0)
        return reduce(DataFrame.union, change_logs, empty_log)

    def race_summary(self) -> DataFrame:
        """Summarise laps, stops, places gained and this version's changes per archived race."""
        laps = self.table("lap_times")
        stops = self.table("pit_stops")
        race_key = ["race_id", "year"]
        lap_totals = (
            compute_position_changes(laps, stops)
            .groupBy(*race_key)
            .agg(F.count("*").alias("laps"), F.sum("gained").alias("gained"))
        )
        stop_totals = stops.groupBy(*race_key).agg(
            F.count("*").alias("stops"), F.sum("milliseconds").alias("pit_ms")
        )
        log = self.changes()
        change_counts = log.groupBy(*race_key).agg(
            *(F.count_if(log.change == c).alias(c) for c in CHANGES)
        )
        # Safe to broadcast: one row per year, regardless of archive size.
        changed_years = F.broadcast(
            log.select("year", F.lit(True).alias("season_changed")).distinct()
        )
        return (
            lap_totals.join(stop_totals, race_key, "full")
            .join(change_counts, race_key, "left")
            .join(changed_years, "year", "left")
            .fillna(0)
            .fillna(False)
            .select(
                *race_key,
                "laps",
                "stops",
                "pit_ms",
                *CHANGES,
                "season_changed",
                "gained",
            )
        )

    def superseded_folders(self) -> list[str]:
        """List partition folders that are not referenced by this or any later version.

        These were replaced, or orphaned by an aborted sync. A retention policy may expire them once
        no reader has an earlier version open. Change logs and in-progress syncs are excluded.
        """
        fs, root_path = resolve_hadoop_path(self.spark, self.folder)

        def list_children(folder: JavaObject, prefix: str) -> list[JavaObject]:
            paths = (status.getPath() for status in fs.listStatus(folder))
            return [path for path in paths if path.getName().startswith(prefix)]

        version_prefix = f"version={self.version}".partition("_")[0]
        written_paths = {
            f"{self.folder}/{version_dir.getName()}/{table_dir.getName()}/{season_dir.getName()}"
            for version_dir in list_children(root_path, "version=")
            if version_dir.getName().partition("_")[0] <= version_prefix
            for table_dir in list_children(version_dir, "table=")
            for season_dir in list_children(table_dir, "year=")
        }
        referenced_paths = (
            self._folders(name, years) for name, years in self.seasons.items()
        )
        return sorted(written_paths.difference(*referenced_paths))

    def close(self) -> None:
        """Drop this version's external tables from the catalog without deleting their files."""
        for name in NUMBERED_BY:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._catalog_name(name)}")

    def _catalog_name(self, name: str) -> str:
        version_hash = hashlib.sha256(
            f"{self.folder}/{self.version}".encode()
        ).hexdigest()[:16]
        return f"lapledger_{name}_{version_hash}"

    def _folders(self, name: str, years: Collection[int]) -> list[str]:
        version_by_year = self.seasons[name]
        return [
            f"{self.folder}/version={version_by_year[year]}/table={name}/year={year}"
            for year in years
            if year in version_by_year
        ]

    def _files(self, name: str, years: Collection[int]) -> DataFrame:
        """Read the given seasons of a table directly from Parquet, bypassing the catalog."""
        folders = self._folders(name, years)
        reader = self.spark.read.schema(f"{schemas.TABLE_SCHEMAS[name]}, year int")
        options = {"basePath": self.folder} if folders else {}
        return (
            reader.options(**options)
            .parquet(*folders)
            .select(*COLUMN_TYPES[name], "year")
        )

    def _own_table(self, name: str, schema: str) -> DataFrame:
        paths = [f"{self.folder}/version={self.version}/{name}"] if self.version else []
        return self.spark.read.schema(schema).parquet(*paths)


def sync_archive(
    lap_times: DataFrame,
    pit_stops: DataFrame,
    races: DataFrame,
    output: str,
    buckets: int | None = None,
) -> LapArchive:
    """Sync the archive in `output` with a full source snapshot and return the new version.

    The archive stores deduplicated rows for known races. The source is first aggregated map-side
    to one digest per table and race. Only races whose digests differ from the stored ones are
    compared row by row, and only seasons with changed rows are rewritten. Re-syncing the same
    snapshot therefore scans it once, shuffles no source rows and logs no changes. The probability
    that a changed race has the same 64-bit digest is about 1 in 2^63.

    The first sync derives the bucket count from the source size. Passing a different count later
    rewrites all seasons. If a concurrent writer commits first, this raises `ConflictError` and
    publishes nothing. The conflict check runs just before publishing and does not take a lock.
    """
    spark = races.sparkSession
    output = _qualify_path(races.sparkSession, output)
    previous = LapArchive(spark, output, None, 0, {name: {} for name in NUMBERED_BY})
    if list_committed_versions(spark, output):
        previous = LapArchive.open(spark, output)
    return _publish_next_version(
        previous,
        _cast_to_archive_schema(lap_times, pit_stops),
        races,
        buckets,
        keep_others=False,
    )


def amend_archive(
    lap_times: DataFrame,
    pit_stops: DataFrame,
    races: DataFrame,
    output: str,
    buckets: int | None = None,
) -> LapArchive:
    """Like `sync_archive`, but for a batch that covers only `races`, such as the latest weekend.

    The batch replaces all stored rows for those races in any season, so a race with no incoming
    rows is deleted. Other races are unchanged, and incoming rows for them are ignored. Laps and
    stops are read only from the batch and the affected seasons.
    """
    previous = LapArchive.open(races.sparkSession, output)
    return _publish_next_version(
        previous,
        _cast_to_archive_schema(lap_times, pit_stops),
        races,
        buckets,
        keep_others=True,
    )


def read_source_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read laps, stops and races from `folder` as inputs for `sync_archive` or `amend_archive`."""
    return [
        spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
            f"{folder}/{name}.parquet"
        )
        for name in (*NUMBERED_BY, "races")
    ]


def sync_from(
    spark: SparkSession, data_dir: str, output: str, buckets: int | None = None
) -> LapArchive:
    """Run `sync_archive` on the source tables in `data_dir`."""
    return sync_archive(*read_source_tables(spark, data_dir), output, buckets)


def archived_lap_extract(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Sync the archive in `output` and extract `scoped_laps` from a single season partition."""
    races = spark.read.schema(schemas.RACES_SCHEMA).parquet(f"{data_dir}/races.parquet")
    archive = sync_from(
        spark, data_dir, output or new_scratch_path(spark, "lap-archive")
    )
    return extract_laps(archive, races, settings)


def extract_laps(
    archive: LapArchive, races: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the distinct laps for the configured drivers, season and range of rounds."""
    selected_races = races.withColumnRenamed("name", "race").filter(
        (F.col("year") == settings.extract_year)
        & F.col("round").between(*settings.extract_rounds)
    )
    return (
        archive.of_races("lap_times", selected_races)
        .filter(F.col("driver_id").isin(*settings.extract_drivers))
        .select(*LAP_KEY, "position", "milliseconds", "year", "round", "date", "race")
    )


def archived_places_moved(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Sync the archive in `output`, then compute `places_moved` without shuffling lap rows."""
    archive = sync_from(
        spark, data_dir, output or new_scratch_path(spark, "lap-archive")
    )
    return total_places_moved(archive, settings)


def total_places_moved(
    archive: LapArchive, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum places gained and lost on track per driver and season, shuffling only the aggregates."""
    return sum_places_moved(*map(archive.table, NUMBERED_BY), settings)


def sum_places_moved(
    laps: DataFrame, stops: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute `total_places_moved` for any subset of seasons from the two archived tables."""
    year_filter = F.col("year") >= settings.start_year
    position_changes = compute_position_changes(
        laps.filter(year_filter), stops.filter(year_filter)
    )
    totals = season_lap_totals(position_changes).filter(F.col("raced"))
    return totals.select(*DRIVER_SEASON_KEY, "gained", "lost", "starts")


def _qualify_path(spark: SparkSession, folder: str) -> str:
    """Fully qualify `folder`, since the catalog resolves relative paths against a different base."""
    fs, path = resolve_hadoop_path(spark, folder)
    return fs.makeQualified(path).toString()


def _key_columns(name: str) -> list[str]:
    return [*CAR_KEY, NUMBERED_BY[name]]


def _cast_to_archive_schema(*tables: DataFrame) -> dict[str, DataFrame]:
    """Cast laps and stops to the archive schema, since digests and bucketing depend on types."""
    return {
        name: df.select(
            *(F.col(column).cast(dtype) for column, dtype in COLUMN_TYPES[name].items())
        )
        for name, df in zip(NUMBERED_BY, tables)
    }


def _publish_next_version(
    previous: LapArchive,
    source_tables: Mapping[str, DataFrame],
    races: DataFrame,
    buckets: int | None,
    keep_others: bool,
) -> LapArchive:
    """Publish source rows for `races` as the next version, keeping other races if `keep_others`."""
    spark = previous.spark
    calendar = races.select("race_id", F.col("year").cast("int"))

    def merge_retained_races(incoming: DataFrame, existing: DataFrame) -> DataFrame:
        retained = existing.join(calendar, "race_id", "left_anti")
        return incoming.unionByName(retained) if keep_others else incoming

    with publish_version(spark, previous.folder, "sync") as version_dir:
        old_digests = previous._own_table("digests", _DIGESTS)
        merge_retained_races(
            _race_digests(source_tables, calendar), old_digests
        ).write.parquet(f"{version_dir}/digests")
        new_digests = spark.read.schema(_DIGESTS).parquet(f"{version_dir}/digests")
        # Safe to collect: one row per table and year, regardless of archive size.
        row_counts = (
            new_digests.groupBy("table_name", "year").agg(F.sum("rows")).collect()
        )
        buckets = buckets or _resolve_bucket_count(
            sum(rows for _, _, rows in row_counts), previous
        )
        version = version_dir.rpartition("version=")[2]

        with temporary_folder(spark, "sync"):
            change_log = _build_change_log(
                previous, source_tables, _diff_digests(old_digests, new_digests)
            )
            changed_years = _years_by_table(change_log)
            seasons: dict[str, dict[int, str]] = {name: {} for name in NUMBERED_BY}
            for name, year, _ in row_counts:
                can_reuse = (
                    buckets == previous.buckets and year not in changed_years[name]
                )
                seasons[name][year] = (
                    previous.seasons[name].get(year, version) if can_reuse else version
                )
            new_archive = LapArchive(spark, previous.folder, version, buckets, seasons)

            def write_changed_partitions(name: str) -> DataFrame:
                if years := [
                    year
                    for year, data_version in seasons[name].items()
                    if data_version == version
                ]:
                    rows = source_tables[name].join(
                        calendar.filter(F.col("year").isin(years)), "race_id"
                    )
                    rows = merge_retained_races(rows, previous._files(name, years))
                    _write_seasons(
                        rows, _key_columns(name), buckets, f"{version_dir}/table={name}"
                    )
                # Every row in a new season is an insert, so no shuffle or diff is needed.
                inserted = new_archive._files(
                    name, seasons[name].keys() - previous.seasons[name].keys()
                )
                return _to_change_log(name, inserted, F.lit("inserted"))

            with ThreadPoolExecutor(len(NUMBERED_BY)) as pool:
                insert_logs = list(pool.map(write_changed_partitions, NUMBERED_BY))
            reduce(DataFrame.union, insert_logs, change_log).write.parquet(
                f"{version_dir}/changes"
            )

        manifest = {"buckets": buckets, "seasons": seasons}
        write_text(
            spark,
            f"{version_dir}/contents.json",
            json.dumps(manifest, indent=1, sort_keys=True),
        )
        if (
            latest := max(list_committed_versions(spark, previous.folder), default=None)
        ) != previous.version:
            raise ConflictError(
                f"{previous.folder} has moved on to version {latest}; run this again"
            )
    return new_archive


def _race_digests(
    source_tables: Mapping[str, DataFrame], calendar: DataFrame
) -> DataFrame:
    """Compute a row count and an order-independent hash per table and known race.

    Duplicates are included, so each task can pre-aggregate and shuffle only one row per race.
    """
    digests = []
    for name, df in source_tables.items():
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
        digest = F.xxhash64(F.sum(row_hash.cast("decimal(28, 0)")))
        digests.append(
            df.groupBy("race_id")
            .agg(F.count("*").alias("rows"), digest.alias("digest"))
            .withColumn("table_name", F.lit(name))
        )
    matched_digests = reduce(DataFrame.union, digests).join(calendar, "race_id")
    return matched_digests.select("table_name", "race_id", "year", "rows", "digest")


def _diff_digests(old_digests: DataFrame, new_digests: DataFrame) -> DataFrame:
    """Return each changed (table, race, year), with `delivered` true if it is in `new_digests`."""
    join_keys = ["table_name", "race_id", "year"]
    before, after = (
        df.select(*join_keys, F.struct("rows", "digest"))
        for df in (old_digests, new_digests)
    )
    return (
        before.toDF(*join_keys, "was")
        .join(after.toDF(*join_keys, "now"), join_keys, "full")
        .filter(~F.col("was").eqNullSafe(F.col("now")))
        .select(*join_keys, F.col("now").isNotNull().alias("delivered"))
    )


def _build_change_log(
    previous: LapArchive, source_tables: Mapping[str, DataFrame], races: DataFrame
) -> DataFrame:
    """Build the change log for seasons already in `previous`, diffing only the changed `races`."""
    empty_log = previous.spark.read.schema(_LOG).parquet()
    if not previous.version:
        return empty_log
    # Materialise the races so Spark knows their size and can broadcast a small set, which avoids
    # shuffling the source tables.
    races = write_scratch_table(races, "races")
    change_logs = []
    for name, years in _years_by_table(races).items():
        if years := years & previous.seasons[name].keys():
            changed_races = races.filter(
                (F.col("table_name") == name) & F.col("year").isin(years)
            )
            old_rows = previous._files(name, years).join(
                changed_races, ["race_id", "year"], "left_semi"
            )
            new_rows = source_tables[name].join(
                changed_races.filter("delivered").select("race_id", "year"), "race_id"
            )
            change_logs.append(_diff_table_rows(name, old_rows, new_rows.distinct()))
    return (
        write_scratch_table(reduce(DataFrame.union, change_logs), "revisions")
        if change_logs
        else empty_log
    )


def _years_by_table(rows: DataFrame) -> dict[str, set[int]]:
    # Safe to collect: one row per table and year, regardless of archive size.
    seasons = rows.select("table_name", "year").distinct().collect()
    return {
        name: {year for table, year in seasons if table == name} for name in NUMBERED_BY
    }


def _resolve_bucket_count(rows: int, previous: LapArchive) -> int:
    """Return the existing bucket count, or derive one from the row count for a new archive."""
    recommended_buckets = min(
        max(math.ceil(rows / _ROWS_PER_BUCKET), _FEWEST_BUCKETS), _MOST_BUCKETS
    )
    if 0 < 4 * previous.buckets < recommended_buckets:
        _log.warning(
            "%s has outgrown its buckets; sync it with %d",
            previous.folder,
            recommended_buckets,
        )
    return previous.buckets or recommended_buckets


def _write_seasons(rows: DataFrame, key: list[str], buckets: int, path: str) -> None:
    """Deduplicate `rows` and write one sorted file per year and bucket, using a single shuffle."""
    spark = rows.sparkSession
    temp_table = f"lapledger_writing_{uuid.uuid4().hex}"
    bucketed = (
        rows.withColumn("bucket", F.pmod(F.hash("race_id"), buckets))
        .repartition("year", "bucket")
        .distinct()
        .drop("bucket")
    )
    writer = (
        bucketed.write.partitionBy("year").bucketBy(buckets, "race_id").sortBy(*key)
    )
    try:
        # Bucketed writes require a catalog table. It is external, so dropping it keeps the files.
        writer.saveAsTable(temp_table, "parquet", path=path)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {temp_table}")


def _diff_table_rows(name: str, old_rows: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Diff one table's `old_rows` and `new_rows` by key and return the change log."""
    join_keys = [*_key_columns(name), "year"]
    values = F.struct(
        *(column for column in COLUMN_TYPES[name] if column not in join_keys)
    )
    before = old_rows.select(*join_keys, values.alias("was"))
    after = new_rows.select(*join_keys, values.alias("now"))
    change_type = (
        F.when(F.col("was").isNull(), "inserted")
        .when(F.col("now").isNull(), "deleted")
        .otherwise("updated")
    )
    changed_rows = before.join(after, join_keys, "full").filter(
        ~F.col("was").eqNullSafe(F.col("now"))
    )
    return _to_change_log(name, changed_rows, change_type)


def _to_change_log(name: str, rows: DataFrame, change_type: Column) -> DataFrame:
    table_col = F.lit(name).alias("table_name")
    number_col = F.col(NUMBERED_BY[name]).alias("number")
    return rows.select(
        table_col, *CAR_KEY, number_col, "year", change_type.alias("change")
    )


# DuckDB reference queries that the tests use to validate job output at the default settings.

ARCHIVED_LAP_EXTRACT_SQL = f"SELECT DISTINCT * FROM ({SCOPED_LAPS_SQL})"

ARCHIVED_PLACES_MOVED_SQL = f"""
WITH lap_times AS (SELECT DISTINCT * FROM main.lap_times) SELECT * FROM ({PLACES_MOVED_SQL})"""
