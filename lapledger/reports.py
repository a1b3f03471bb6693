"""Build the focus driver's JSON report and export one JSON document per driver.

Most report sections are small, but three lists grow with the archive: the timeline, the driver's
slams and the excluded slams. They are sorted, nested and serialised in parallel, in blocks, so
each file's single writer only concatenates text. Documents of any size are therefore written in
full without any task holding one in memory.
"""

from __future__ import annotations

import datetime
import logging
import uuid
from collections.abc import Collection, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import partial, reduce

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger import careers, championship, laps, results, schemas, seasons, slams
from lapledger.algorithms import running_totals, repartition_args
from lapledger.championship import CHAMPION_YEARS_SQL
from lapledger.loading import convert_to_parquet
from lapledger.qualifying import read_qualifying_rows
from lapledger.schemas import DRIVER_SEASON_KEY, TEAM_KEY
from lapledger.settings import DEFAULT_SETTINGS, Settings
from lapledger.sql_terms import ENTRIES_CTE, NAMES_CTE
from lapledger.storage import (
    get_current_build_path,
    ensure_checkpoint_dir,
    resolve_hadoop_path,
    publish_version,
    new_scratch_path,
    temporary_folder,
)

_log = logging.getLogger(__name__)

SECTIONS = (
    "meta",
    "career",
    "seasons",
    "comebacks",
    "champion_years",
    "wins_by_grid",
    "rivals",
    "profile_axes",
    "driver_profiles",
    "title",
    "split",
    "overtakes_by_volume",
    "overtakes_by_ratio",
    "overtakes_rank",
    "overtakes_pool",
    "overtakes_year",
    "grand_slams",
    "timeline",
)

# Lists processed in blocks, in the order they appear in the report.
LONG_LISTS = ("focus_slams", "excluded", "timeline")
BLOCK_ITEMS = 2_000

# Stable file name for the latest report in an output directory, so that pages can link to it.
LATEST_REPORT = "data.json"

# Maximum size of a line or value that Spark can read. Writes have no such limit.
MAX_RECORD_BYTES = 2**31 - 16

DOCUMENT_SCHEMA = """
    driver_id bigint,
    driver string,
    career struct<races bigint, wins bigint, podiums bigint, poles bigint, fastest_laps bigint,
        points double, laps_led bigint, wins_from_pole bigint, wins_off_pole bigint>,
    seasons array<struct<year int, team string, races bigint, wins bigint, podiums bigint,
        poles bigint, fastest_quali bigint, points double, race_points double,
        sprint_points double, dnf bigint, finish_rate double, avg_grid double, avg_finish double,
        avg_quali double, net_gain bigint, fastest_laps bigint, laps_led bigint,
        season_lead_laps bigint, pct_laps_led double, gained bigint, lost bigint,
        gain_ratio double, h2h_n bigint, h2h_won bigint, h2h_pct int, teammates array<string>,
        quali_gap_s double, quali_gap_n bigint, quali_gap_best_s double>>,
    comebacks array<struct<place int, result_id bigint, year int, race string, grid int,
        finish int, gain int>>,
    champion_years array<int>,
    wins_by_grid map<string, bigint>,
    timeline array<struct<seq bigint, result_id bigint, year int, round int, race string,
        grid int, finish int, points double, status string, classified boolean>>"""


@dataclass(frozen=True)
class RunSummary:
    """Summary statistics for the focus driver and the paths of the two published files."""

    first_season: int | None
    last_season: int | None
    races: int
    wins: int
    poles: int
    indented: str
    compact: str

    def __str__(self) -> str:
        span = (
            "none"
            if self.first_season is None
            else f"{self.first_season} to {self.last_season}"
        )
        return (
            f"{self.races} races, {self.wins} wins, {self.poles} poles; seasons: {span}"
        )


def build_report(
    spark: SparkSession,
    source: str,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    single_line: Collection[str] = (),
) -> RunSummary:
    """Read the CSV files in `source` and publish the focus driver's report to `output`.

    Writes pretty-printed JSON for reading and compact JSON for embedding in a page. Both files
    replace the previous build together, then `LATEST_REPORT` is updated. If a file or required
    column is missing, raises a `SourceError` naming it and publishes nothing.
    """
    with temporary_folder(spark, "report-tables") as data_dir:
        # Several sections read each table, so convert to Parquet to parse the CSV only once.
        convert_to_parquet(spark, source, data_dir, single_line)
        parts = _build_report_parts(spark, data_dir, settings)
    skeleton = _merge_report_parts(parts.filter(F.col("block").isNull())).checkpoint()

    pretty_fragments, compact_fragments = (
        _build_json_fragments(skeleton, parts, LONG_LISTS, pretty=pretty)
        .repartitionByRange("part", "block")
        .sortWithinPartitions("part", "block")
        .checkpoint()
        for pretty in (True, False)
    )
    with publish_version(spark, output) as build_dir:
        files = {
            "indented": f"{build_dir}/report.json",
            "compact": f"{build_dir}/report.min.json",
        }
        _join_into_file(pretty_fragments, files["indented"])
        _join_into_file(compact_fragments, files["compact"])
    latest_path = f"{output}/{LATEST_REPORT}"
    with _staging_folder(spark, latest_path) as staging:
        _concatenate_files(
            spark,
            [resolve_hadoop_path(spark, files["indented"])[1]],
            staging,
            latest_path,
        )

    year_bounds = [F.array_min("seasons.year"), F.array_max("seasons.year")]
    metrics = skeleton.select(
        *year_bounds, "career.races", "career.wins", "career.poles"
    ).first()
    summary = RunSummary(*metrics, **files)
    _log.info("published the report on driver %d: %s", settings.focus, summary)
    return summary


def read_report(spark: SparkSession, output: str) -> DataFrame:
    """Read the current build in `output` as one row per `section`, with size `n` and JSON `body`.

    `n` is the element count for a list or map, and the value itself for a number.
    """
    path = f"{get_current_build_path(spark, output)}/report.min.json"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if (size := fs.getFileStatus(hadoop_path).getLen()) > MAX_RECORD_BYTES:
        raise ValueError(
            f"{path} is whole, but at {size} bytes too large for Spark to read back"
        )
    schema = ", ".join(f"{section} string" for section in SECTIONS)

    section, body = F.col("section"), F.col("body")
    section_size = (
        F.when(section.isin("meta", "career"), 1)
        .when(
            section == "title",
            F.json_array_length(F.get_json_object(body, "$.drivers")),
        )
        .when(
            section == "grand_slams",
            F.json_array_length(F.get_json_object(body, "$.leaders")),
        )
        .when(body.startswith("["), F.json_array_length(body))
        .when(body.startswith("{"), F.size(F.json_object_keys(body)))
        .otherwise(body.try_cast("long"))
    )
    return (
        spark.read.json(path, schema, mode="FAILFAST")
        .unpivot([], list(SECTIONS), "section", "body")
        .select(
            "section",
            section_size.alias("n"),
            F.coalesce(body, F.lit("null")).alias("body"),
        )
    )


def republish_report(
    spark: SparkSession,
    data_dir: str,
    output: str,
    settings: Settings = DEFAULT_SETTINGS,
    before: datetime.date | None = None,
) -> DataFrame:
    """Rebuild `LATEST_REPORT` in `output` and return a diff of its metrics.

    If `before` is set, only races strictly before that date are included. Career, season and
    title metrics are read from the old and new versions of the file, and each gets a `verdict` of
    "added", "same" or "changed".
    """
    ensure_checkpoint_dir(spark)
    path = f"{output}/{LATEST_REPORT}"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    old_metrics = _read_report_metrics(
        spark, [path] if fs.exists(hadoop_path) else []
    ).checkpoint()

    parts = _build_report_parts(spark, data_dir, settings, before)
    skeleton = _merge_report_parts(parts.filter(F.col("block").isNull()))
    fragments = (
        _build_json_fragments(skeleton, parts, LONG_LISTS, pretty=True)
        .repartitionByRange("part", "block")
        .sortWithinPartitions("part", "block")
        .checkpoint()
    )
    _join_into_file(fragments, path)
    new_metrics = _read_report_metrics(spark, [path]).checkpoint()

    join_keys = ["section", "item", "field"]
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    change_type = (
        F.when(F.col("known").isNull(), "added")
        .when(
            old_value.eqNullSafe(new_value) | (F.abs(old_value - new_value) <= 1e-6),
            "same",
        )
        .otherwise("changed")
    )
    return (
        old_metrics.toDF(*join_keys, "old_value")
        .withColumn("known", F.lit(True))
        .join(new_metrics.toDF(*join_keys, "new_value"), join_keys, "full")
        .select(*join_keys, old_value, new_value, change_type.alias("verdict"))
    )


def _read_report_metrics(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read the career, season and title metrics. The streaming parser skips other sections."""
    schema = """career map<string, double>, seasons array<map<string, string>>,
        title struct<rounds array<int>, drivers array<struct<driver string, cum array<double>>>>"""
    report = spark.read.json(paths, schema, multiLine=True, mode="FAILFAST")

    career_metrics = report.select(F.lit("career"), F.lit("total"), F.explode("career"))
    season_metrics = (
        report.select(F.explode("seasons").alias("season"))
        .select(F.lit("seasons"), F.col("season")["year"], F.explode("season"))
        .filter(~F.col("key").isin("year", "team", "teammates"))
        .withColumn("value", F.col("value").cast("double"))
    )
    points_by_round = F.map_from_arrays(F.col("rounds").cast("array<string>"), "cum")
    title_metrics = report.select("title.rounds", F.inline("title.drivers")).select(
        F.lit("title"), "driver", F.explode(points_by_round)
    )
    return career_metrics.union(season_metrics).union(title_metrics)


def report_payload(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every section of the focus driver's report in one typed, nested row.

    Unlike the file output, this row must fit in the memory of the task that merges its blocks.
    """
    return _merge_report_parts(_build_report_parts(spark, data_dir, settings))


def driver_reports_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    output: str | None = None,
) -> DataFrame:
    """Publish one complete JSON document per driver to `output` and return a manifest.

    Writes one line per driver with a race entry, replacing the previous export. The manifest is
    built by reading the published files back.
    """
    ensure_checkpoint_dir(spark)
    names = results.driver_names(spark, data_dir)
    qualifying = read_qualifying_rows(spark, data_dir).filter(
        F.col("year") >= settings.start_year
    )
    shared_dfs = [
        laps.season_lap_totals(laps.flagged_laps(spark, data_dir, settings)),
        results.race_entries(spark, data_dir),
        seasons.summarise_qualifying(qualifying, names),
        championship.champion_years(spark, data_dir),
    ]
    with ThreadPoolExecutor(len(shared_dfs)) as pool:
        lap_totals, entries, qualifying_stats, champions = pool.map(
            lambda df: df.checkpoint(), shared_dfs
        )

    drivers = (
        entries.select("driver_id")
        .distinct()
        .join(names.drop("last"), "driver_id", "left")
    )
    sprints = seasons.sprint_points(spark, data_dir)
    skeletons = _add_driver_sections(
        drivers, entries, sprints, qualifying_stats, lap_totals, champions, settings
    ).withColumn("timeline", F.array().cast("array<int>"))
    timeline_blocks = _group_into_blocks(
        results.number_entries(entries), "timeline", "driver_id"
    )
    fragments = _build_json_fragments(
        skeletons, timeline_blocks, ["timeline"], "driver_id"
    ).checkpoint()

    # Separate fragments with spaces to keep each document on one line, and prepend a newline to all
    # but a file's first document. The id's lower 33 bits are the row index within the partition.
    is_first_fragment = (F.col("part") == 0) & F.col("block").isNull()
    lines = (
        fragments.repartition(
            *repartition_args(entries, results.TASK_ENTRIES), "driver_id"
        )
        .sortWithinPartitions("driver_id", "part", "block")
        .withColumn("row", F.monotonically_increasing_id() % 2**33)
        .select(
            F.concat_ws(
                "", F.when(is_first_fragment & (F.col("row") > 0), "\n"), "text"
            )
        )
    )
    with publish_version(
        spark, output or new_scratch_path(spark, "driver-reports")
    ) as path:
        lines.write.option("maxRecordsPerFile", 0).text(path, lineSep=" ")

    _check_document_size(fragments, path)
    null_finishes = F.filter("timeline", lambda entry: entry.finish.isNull())
    return spark.read.json(path, DOCUMENT_SCHEMA, mode="FAILFAST").select(
        "driver_id",
        "driver",
        F.size("seasons").cast("long").alias("seasons"),
        F.size("timeline").cast("long").alias("entries"),
        F.element_at("timeline", 1).race.alias("first_race"),
        F.element_at("timeline", -1).race.alias("last_race"),
        F.size(null_finishes).cast("long").alias("null_finishes"),
        F.size("comebacks").cast("long").alias("comebacks"),
        F.size("champion_years").cast("long").alias("titles"),
        F.size("wins_by_grid").cast("long").alias("grid_slots"),
    )


def _check_document_size(pieces: DataFrame, path: str) -> None:
    """Raise if a document exceeds Spark's read limit. Skip the scan if no file exceeds it."""
    fs, export_dir = resolve_hadoop_path(pieces.sparkSession, path)
    if all(status.getLen() <= MAX_RECORD_BYTES for status in fs.listStatus(export_dir)):
        return
    sizes = pieces.groupBy("driver_id").agg(
        F.sum(F.octet_length("text") + 1).alias("bytes")
    )
    if oversized := sizes.filter(F.col("bytes") > MAX_RECORD_BYTES).first():
        raise ValueError(
            f"the documents in {path} are whole, but that of driver {oversized.driver_id} is too large"
            f" for Spark to read back, at {oversized.bytes} bytes"
        )


def _build_report_parts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    before: datetime.date | None = None,
) -> DataFrame:
    """Build the checkpointed report parts. Each row holds either some sections or a list `block`.

    Lap times are scanned twice: once to aggregate all laps to one record per car before any
    shuffle, and once to sort only the laps of the focus driver and the overtake year.
    """
    ensure_checkpoint_dir(spark)
    tables = {
        name: spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
        for name, schema in schemas.TABLE_SCHEMAS.items()
    }
    before_cutoff = F.col("date") < before if before else F.lit(True)
    is_focus = F.col("driver_id") == settings.focus
    in_year_range = F.col("year") >= settings.start_year
    races = tables["races"].filter(before_cutoff)
    names = results.driver_names(spark, data_dir)
    race_years = races.filter(in_year_range).select("race_id", "year")
    sprints = tables["sprint_results"].filter(is_focus)

    # The parts are many small Spark jobs, so submit them concurrently to use all cores.
    with ThreadPoolExecutor(16) as pool:
        lap_times, pit_stops, calendar = laps.copartition_by_race(
            tables["lap_times"], tables["pit_stops"], race_years
        )
        lap_filter = is_focus | (F.col("year") == settings.overtake_year)
        position_changes = laps.compute_position_changes(
            lap_times.join(calendar, "race_id").filter(lap_filter), pit_stops
        )
        shared_futures = [
            pool.submit(slams.car_lap_records(tables["lap_times"]).checkpoint),
            pool.submit(
                laps.season_lap_totals(position_changes).drop("laps_led").checkpoint
            ),
            pool.submit(
                results.race_entries(spark, data_dir).filter(before_cutoff).checkpoint
            ),
        ]
        latest_standings = championship.get_latest_standings(
            tables["driver_standings"], races
        )
        shared_futures.append(
            pool.submit(championship.count_titles(latest_standings).checkpoint)
        )
        qualifying = read_qualifying_rows(spark, data_dir).filter(
            before_cutoff & in_year_range
        )
        focus_team_qualifying = qualifying.join(
            qualifying.filter(is_focus), TEAM_KEY, "left_semi"
        )
        qualifying_future = pool.submit(
            seasons.summarise_qualifying(focus_team_qualifying, names).checkpoint
        )
        ledger = championship.points_ledger(spark, data_dir).join(
            races, "race_id", "left_semi"
        )
        title_future = pool.submit(
            _build_title_section, ledger, races, tables["drivers"], settings
        )

        cars, overtake_totals, entries, champions = (
            future.result() for future in shared_futures
        )
        laps_led = (
            cars.filter(F.col("lead_rows") > 0)
            .join(race_years, "race_id")
            .groupBy(*DRIVER_SEASON_KEY)
            .agg(F.sum("lead_rows").alias("laps_led"))
        )
        part_futures = [
            title_future,
            pool.submit(
                _build_grand_slams_section,
                entries,
                cars,
                tables["results"],
                names,
                settings,
            ),
            pool.submit(
                _build_overtakes_section, overtake_totals, entries, names, settings
            ),
            pool.submit(_build_timeline_blocks, entries.filter(is_focus)),
            pool.submit(
                _build_season_split_section,
                entries.filter(is_focus),
                sprints,
                cars.filter(is_focus),
                races,
                settings,
            ),
            pool.submit(_build_rivals_and_coverage, entries, laps_led, names, settings),
            pool.submit(_build_profiles_section, entries, champions, names, settings),
        ]
        focus_driver = names.filter(is_focus).agg(
            F.lit(settings.focus).cast("long").alias("driver_id"),
            F.max("driver").alias("driver"),
        )
        sprint_points = (
            sprints.join(races, "race_id")
            .groupBy(*DRIVER_SEASON_KEY)
            .agg(F.sum("points").alias("sprint_points"))
        )
        lap_totals = laps_led.join(
            overtake_totals.filter(is_focus), DRIVER_SEASON_KEY, "full"
        )
        driver_sections = _add_driver_sections(
            focus_driver,
            entries.filter(is_focus),
            sprint_points,
            qualifying_future.result(),
            lap_totals,
            champions,
            settings,
        )
        driver_sections = driver_sections.withColumn(
            "source", F.lit(settings.source_label)
        ).checkpoint()
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    return reduce(
        union_by_name, (future.result() for future in part_futures), driver_sections
    )


def _add_driver_sections(
    drivers: DataFrame,
    entries: DataFrame,
    sprints: DataFrame,
    qualifying_stats: DataFrame,
    lap_totals: DataFrame,
    champions: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Add the career, seasons, comebacks, titles and wins-by-grid sections to `drivers`.

    Sections with no rows are empty, never null. Arrays are sorted by their first struct field.
    """
    career_totals = careers.aggregate_careers(entries, sprints, lap_totals)
    race_stats = seasons.summarise_results(
        entries.filter(F.col("year") >= settings.start_year)
    )
    season_stats = seasons.combine_seasons(
        race_stats, sprints, qualifying_stats, lap_totals
    )
    top_comebacks = results.get_top_comebacks(entries, settings.top_comebacks)
    wins = (
        entries.filter((F.col("finish") == 1) & F.col("grid").isNotNull())
        .groupBy("driver_id", "grid")
        .count()
    )
    sections = drivers.join(career_totals.hint("merge"), "driver_id", "left").fillna(0)
    for name, df in {
        "seasons": season_stats,
        "comebacks": top_comebacks,
        "wins_by_grid": wins,
    }.items():
        items = F.sort_array(F.collect_list(F.struct(*df.drop("driver_id").columns)))
        items_by_driver = df.groupBy("driver_id").agg(items.alias(name))
        sections = sections.join(items_by_driver.hint("merge"), "driver_id", "left")
    return sections.join(champions.hint("merge"), "driver_id", "left").select(
        *drivers.columns,
        F.struct(*career_totals.drop("driver_id").columns).alias("career"),
        F.coalesce("seasons", F.array()).alias("seasons"),
        F.coalesce("comebacks", F.array()).alias("comebacks"),
        F.coalesce("years", F.array()).alias("champion_years"),
        F.map_from_entries(F.coalesce("wins_by_grid", F.array())).alias("wins_by_grid"),
    )


def _build_timeline_blocks(entries: DataFrame) -> DataFrame:
    """Build one driver's timeline, grouped into blocks."""
    return _group_into_blocks(
        results.number_entries(entries).drop("driver_id"), "timeline"
    ).checkpoint()


def _build_rivals_and_coverage(
    entries: DataFrame, led: DataFrame, names: DataFrame, settings: Settings
) -> DataFrame:
    """Return lap leaders per season with results, the latest race date and the seasons covered."""
    leaders = laps.rank_lap_leaders(led, names, settings)
    leader = F.struct(*leaders.drop("year").columns)
    leaders_by_year = leaders.groupBy("year").agg(
        F.sort_array(F.collect_list(leader)).alias("leaders")
    )

    season = F.struct("year", F.coalesce("leaders", F.array()))
    map_entries = F.sort_array(
        F.collect_list(F.when(F.col("year") >= settings.start_year, season))
    )
    return (
        entries.groupBy("year")
        .agg(F.max("date").alias("through"))
        .join(leaders_by_year, "year", "left")
        .agg(
            F.map_from_entries(map_entries).alias("rivals"),
            F.max("through").alias("through"),
            F.count_if(F.col("year") >= settings.slam_since).alias("seasons_covered"),
        )
        .checkpoint()
    )


def _build_profiles_section(
    entries: DataFrame, champions: DataFrame, names: DataFrame, settings: Settings
) -> DataFrame:
    """Build the top winners' profiles and their chart axes."""
    axes = [
        F.struct(*(F.lit(text).alias(name) for name, text in axis.items()))
        for axis in careers.PROFILE_AXES
    ]
    sorted_profiles = F.sort_array(
        F.collect_list(F.struct("place", F.struct("*").alias("profile")))
    )
    return (
        careers.build_winner_profiles(entries, champions, names, settings)
        .agg(
            F.array(*axes).alias("profile_axes"),
            sorted_profiles["profile"].alias("driver_profiles"),
        )
        .checkpoint()
    )


def _build_title_section(
    ledger: DataFrame, races: DataFrame, drivers: DataFrame, settings: Settings
) -> DataFrame:
    """Build the title section, storing the rounds and their labels once for all contenders."""
    contender = F.struct("slot", "driver_id", "driver", "is_focus", "cum")
    title = F.struct(
        F.lit(settings.title_year).alias("year"),
        F.first("rounds").alias("rounds"),
        F.first("races").alias("races"),
        F.sort_array(F.collect_list(contender)).alias("drivers"),
    )
    series = championship.build_contender_series(ledger, races, drivers, settings)
    return series.agg(title.alias("title")).checkpoint()


def _build_season_split_section(
    entries: DataFrame,
    sprints: DataFrame,
    cars: DataFrame,
    races: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Aggregate the focus driver's season by segment (a range of rounds)."""
    # A placeholder row keeps every segment, even in a season with no entries. It affects no totals.
    placeholder = entries.sparkSession.range(1).select(
        F.lit(settings.split_year).alias("year"),
        F.lit(settings.focus).alias("driver_id"),
    )
    entries = entries.unionByName(placeholder, allowMissingColumns=True)
    labels = F.lit(
        [f"Rounds {first}\N{EN DASH}{last}" for first, last in settings.segments]
    )
    return (
        seasons.aggregate_season_segments(
            entries, sprints, cars, races, settings.segments
        )
        .filter(F.col("year") == settings.split_year)
        .withColumn("label", F.element_at(labels, F.col("half")))
        .drop("driver_id", "entered")
        .agg(F.sort_array(F.collect_list(F.struct("*"))).alias("split"))
        .checkpoint()
    )


def _build_overtakes_section(
    moved: DataFrame, entries: DataFrame, names: DataFrame, settings: Settings
) -> DataFrame:
    """Build both overtake-year leaderboards and the focus driver's rank among regular starters."""
    season_totals = moved.filter(
        (F.col("year") == settings.overtake_year) & F.col("raced")
    )
    eligible = laps.filter_regular_starters(
        season_totals, entries, settings.min_starts
    ).checkpoint()
    by_volume = laps.rank_by_volume(eligible, names, settings).select(
        F.struct("*").alias("by_volume")
    )
    by_ratio = laps.rank_by_ratio(eligible, names, settings).select(
        F.struct("*").alias("by_ratio")
    )
    focus_rank = F.when(F.col("by_volume.is_focus"), F.col("by_volume.place"))
    return (
        eligible.select("driver_id")
        .unionByName(by_volume, allowMissingColumns=True)
        .unionByName(by_ratio, allowMissingColumns=True)
        .agg(
            F.sort_array(F.collect_list("by_volume")).alias("overtakes_by_volume"),
            F.sort_array(F.collect_list("by_ratio")).alias("overtakes_by_ratio"),
            F.max(focus_rank).alias("overtakes_rank"),
            F.count("driver_id").alias("overtakes_pool"),
            F.lit(settings.overtake_year).alias("overtakes_year"),
        )
        .checkpoint()
    )


def _build_grand_slams_section(
    entries: DataFrame,
    cars: DataFrame,
    starts: DataFrame,
    names: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Build a row with the slam count and leaders, plus the `focus_slams` and `excluded` blocks."""
    candidates = slams.find_slam_candidates(entries, cars, settings).checkpoint()
    leaders = slams.rank_slam_holders(candidates, entries, starts, names, settings)
    summary = (
        candidates.select("slam")
        .unionByName(
            leaders.select(F.struct("*").alias("leader")), allowMissingColumns=True
        )
        .agg(
            F.lit(settings.slam_min_laps).alias("min_laps"),
            F.lit(settings.slam_since).alias("since"),
            F.count_if("slam").alias("total"),
            F.sort_array(F.collect_list("leader")).alias("leaders"),
        )
    )
    focus_or_excluded = candidates.filter(
        ~F.col("slam") | (F.col("driver_id") == settings.focus)
    )
    numbered = running_totals(
        focus_or_excluded, ["slam"], slams.SLAM_ORDER, seq=F.lit(1)
    )
    detail_cols = ["year", "date", "race", "laps"]
    focus_slams = numbered.filter(F.col("slam")).select(
        "seq", "result_id", *detail_cols
    )
    excluded = numbered.filter(~F.col("slam")).select(
        "seq", "result_id", *schemas.CAR_KEY, *detail_cols
    )
    return (
        summary.unionByName(
            _group_into_blocks(focus_slams, "focus_slams"), allowMissingColumns=True
        )
        .unionByName(_group_into_blocks(excluded, "excluded"), allowMissingColumns=True)
        .checkpoint()
    )


def _group_into_blocks(df: DataFrame, name: str, *owner: str) -> DataFrame:
    """Group rows by 1-based `seq` into sorted, bounded-size arrays with a 0-based `block` index."""
    block = F.floor((F.col("seq") - 1) / BLOCK_ITEMS).alias("block")
    items = F.sort_array(F.collect_list(F.struct(*df.drop(*owner).columns)))
    return df.groupBy(*owner, block).agg(items.alias(name))


def _merge_report_parts(parts: DataFrame) -> DataFrame:
    """Merge `_build_report_parts` output into a `SECTIONS` row. Lists without blocks are empty."""
    agg_exprs = []
    for name in parts.columns:
        if name in LONG_LISTS:
            blocks = F.collect_list(
                F.when(F.col(name).isNotNull(), F.struct("block", name))
            )
            agg_exprs.append(F.flatten(F.sort_array(blocks)[name]).alias(name))
        else:
            agg_exprs.append(F.first(name, ignorenulls=True).alias(name))
    slam_summary_cols = ["min_laps", "since", "total", "seasons_covered"]
    return (
        parts.agg(*agg_exprs)
        .withColumn("meta", F.struct("source", "driver", "through"))
        .withColumn(
            "grand_slams",
            F.struct(*slam_summary_cols, "leaders", "focus_slams", "excluded"),
        )
        .select(*SECTIONS)
    )


def _build_json_fragments(
    skeletons: DataFrame,
    blocks: DataFrame,
    list_names: Sequence[str],
    *owner: str,
    pretty: bool = False,
) -> DataFrame:
    """Serialise each document to JSON `text` fragments, with `part` and `block` as the sort key.

    `skeletons` holds the documents with the lists in `list_names` left empty. Each is split after
    those lists' opening brackets, where the matching `blocks` are inserted. Quotes inside JSON
    strings are escaped, so the split pattern cannot match within a string value.
    """
    options = {"ignoreNullFields": "false", "pretty": str(pretty).lower()}
    split_pattern = "|".join(rf'(?<="{name}" ?: ?\[)' for name in list_names)
    split_json = F.split(F.to_json(F.struct("*"), options), split_pattern)
    fragments = skeletons.select(*owner, F.posexplode(split_json).alias("part", "text"))
    for part, name in enumerate(list_names):
        # The items are JSON objects, so trimming removes only the enclosing array brackets.
        items = F.btrim(F.to_json(name, options), F.lit("[ ]"))
        text = F.concat_ws("", F.when(F.col("block") > 0, ","), items)
        block_fragments = blocks.filter(F.col(name).isNotNull()).select(
            *owner, F.lit(part).alias("part"), "block", text.alias("text")
        )
        fragments = fragments.unionByName(block_fragments, allowMissingColumns=True)
    return fragments


def _join_into_file(pieces: DataFrame, path: str) -> None:
    """Concatenate `_build_json_fragments` output and publish it to `path` with a single rename.

    `pieces` must be sorted within and across partitions. Each task writes its own part file, and
    the files are concatenated in order because `coalesce` does not guarantee partition order.
    """
    spark = pieces.sparkSession
    with _staging_folder(spark, path) as staging:
        text = pieces.select("text")
        text.write.option("maxRecordsPerFile", 0).text(
            staging, compression="none", lineSep=" "
        )
        fs, pattern = resolve_hadoop_path(spark, f"{staging}/part-*")
        part_files = [status.getPath() for status in fs.globStatus(pattern)]
        part_files.sort(key=lambda file: int(file.getName().split("-")[1]))
        _concatenate_files(spark, part_files, staging, path)


@contextmanager
def _staging_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a unique staging directory on the file system of `path`; always delete it on exit."""
    staging = f"{path.rpartition('/')[0]}/_writing-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, staging)
    try:
        yield staging
    finally:
        fs.delete(hadoop_path, True)


def _concatenate_files(
    spark: SparkSession, sources: list[JavaObject], staging: str, path: str
) -> None:
    """Stream `sources` into a single file in `staging`, then rename it to `path`."""
    fs, target_path = resolve_hadoop_path(spark, path)
    staged_path = resolve_hadoop_path(spark, f"{staging}/whole")[1]
    with closing(fs.create(staged_path, False)) as output_stream:
        for file in sources:
            with closing(fs.open(file)) as input_stream:
                input_stream.transferTo(output_stream)
    if not fs.rename(staged_path, target_path):
        # HDFS and object stores need an explicit overwrite option to replace an existing file.
        fs_package = spark._jvm.org.apache.hadoop.fs
        rename_options = spark.sparkContext._gateway.new_array(
            fs_package.Options.Rename, 1
        )
        rename_options[0] = fs_package.Options.Rename.OVERWRITE
        context = fs_package.FileContext.getFileContext(fs.getUri(), fs.getConf())
        context.rename(staged_path, target_path, rename_options)


# DuckDB reference query that the tests use to verify job output at the default settings.

DRIVER_REPORTS_EXPORT_SQL = f"""
WITH {ENTRIES_CTE}, {NAMES_CTE}
SELECT driver_id, driver, count(DISTINCT year) FILTER (year >= 2015) AS seasons,
       count(*) AS entries, first(race ORDER BY year, round, race_id, result_id) AS first_race,
       last(race ORDER BY year, round, race_id, result_id) AS last_race,
       count(*) - count(finish) AS null_finishes, least(count(grid - finish), 8) AS comebacks,
       coalesce(any_value(titles), 0) AS titles,
       count(DISTINCT grid) FILTER (finish = 1) AS grid_slots
FROM entries LEFT JOIN names USING (driver_id) LEFT JOIN ({CHAMPION_YEARS_SQL}) USING (driver_id)
GROUP BY driver_id, driver"""
