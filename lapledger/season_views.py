"""Materialised views over the lap archive, refreshed incrementally by season.

A new race changes only one season, but a full refresh would recompute all of them. Each view
tracks the source lap and pit stop files for every season. Archive files are immutable, so a season
is stale if and only if the archive now lists different files for it. This check reads only
metadata, regardless of how many syncs ran between two refreshes.

    version=00000001_.../year=2024/
    version=00000001_.../year=2025/
    version=00000002_.../year=2025/       only partitions recomputed by the second refresh
    version=00000002_.../_contents.json   manifest of each season's sources and data version
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapledger.archive import NUMBERED_BY, LapArchive, sum_places_moved
from lapledger.settings import DEFAULT_SETTINGS, Settings
from lapledger.storage import (
    get_current_build_path,
    list_committed_versions,
    resolve_hadoop_path,
    publish_version,
    read_text,
    write_text,
)


def refresh_places_moved(
    archive: LapArchive, output: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Refresh the materialised totals of places gained and lost in `output` from `archive`."""
    definition = f"places moved from {settings.start_year} on"
    return refresh_view(
        archive, partial(sum_places_moved, settings=settings), definition, output
    )


def refresh_view(
    archive: LapArchive,
    transform: Callable[[DataFrame, DataFrame], DataFrame],
    definition: str,
    output: str,
) -> DataFrame:
    """Refresh the view in `output` to match any `archive` version, and return it as `read_view` does.

    `transform` receives the laps and pit stops of the stale seasons, still bucketed by race. Each
    output row must have a `year` and depend only on that season. The column names `version` and
    `refresh` are reserved. Change `definition` whenever the logic changes: like a schema change,
    this invalidates every season. An incomplete refresh is never visible to readers.
    """
    spark = archive.spark
    sources = {
        str(year): [archive.seasons[name].get(year) for name in NUMBERED_BY]
        for years in archive.seasons.values()
        for year in years
    }
    laps, stops = map(archive.table, NUMBERED_BY)
    signature = {
        "definition": definition,
        "schema": transform(laps, stops).schema.toNullable().json(),
    }

    seasons = {}
    if list_committed_versions(spark, output):
        previous_manifest = _read_manifest(spark, get_current_build_path(spark, output))
        if previous_manifest["shape"] == signature:
            previous_seasons = previous_manifest["seasons"].items()
            seasons = {
                year: entry
                for year, entry in previous_seasons
                if entry["sources"] == sources.get(year)
            }
    stale_years = sources.keys() - seasons.keys()

    with publish_version(spark, output, "refresh") as build:
        if stale_years:
            is_stale = F.col("year").isin(*map(int, stale_years))
            refreshed = transform(laps.filter(is_stale), stops.filter(is_stale))
            refreshed.write.partitionBy("year").parquet(build)
        for year in stale_years:
            # A season with no output rows has no partition directory, but is still up to date.
            fs, partition_path = resolve_hadoop_path(spark, f"{build}/year={year}")
            data_version = (
                build.rpartition("version=")[2] if fs.exists(partition_path) else None
            )
            seasons[year] = {"sources": sources[year], "holder": data_version}
        manifest_json = json.dumps(
            {"shape": signature, "seasons": seasons}, indent=1, sort_keys=True
        )
        write_text(spark, f"{build}/_contents.json", manifest_json)
    return _read_view_rows(spark, output, build)


def read_view(spark: SparkSession, output: str) -> DataFrame:
    """Read the view in `output`, with the number of the `refresh` that computed each row."""
    return _read_view_rows(spark, output, get_current_build_path(spark, output))


def _read_manifest(spark: SparkSession, build: str) -> dict:
    return json.loads(read_text(spark, f"{build}/_contents.json"))


def _read_view_rows(spark: SparkSession, output: str, build: str) -> DataFrame:
    manifest = _read_manifest(spark, build)
    schema = StructType.fromJson(json.loads(manifest["shape"]["schema"]))
    partition_paths = [
        f"{output}/version={season['holder']}/year={year}"
        for year, season in manifest["seasons"].items()
        if season["holder"]
    ]
    read_options = {"basePath": output} if partition_paths else {}
    reader = spark.read.schema(
        StructType(list(schema)).add("version", "string")
    ).options(**read_options)
    refresh_number = F.substring_index("version", "_", 1).cast("int")
    return reader.parquet(*partition_paths).select(
        *schema.names, refresh_number.alias("refresh")
    )
