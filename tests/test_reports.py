"""Test the focus driver report and the per-driver JSON export."""

from __future__ import annotations

import datetime
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lapledger import (
    Settings,
    careers,
    championship,
    laps,
    reports,
    results,
    seasons,
    slams,
)
from lapledger.loading import SourceError
from lapledger.reports import build_report, read_report
from lapledger.storage import get_current_build_path
from tests.archives import FOCUS_DRIVER_ID, race, write_csv_source
from tests.comparing import assert_matches_sql, connect, collect_sorted_rows
from tests.plans import count_lap_scans, capture_materialised_dfs


def records(data_dir, sql, order_by, where="true", without=()):
    """Run a SQL query and return its rows as JSON-compatible dicts."""
    query = f"SELECT * FROM ({sql}) WHERE {where} ORDER BY {order_by}"
    with connect(data_dir) as connection:
        relation = connection.sql(query)
        return [
            {
                column: value.isoformat() if isinstance(value, datetime.date) else value
                for column, value in zip(relation.columns, row)
                if column not in without
            }
            for row in relation.fetchall()
        ]


def query_driver_records(
    data_dir, sql, order_by, driver_id=FOCUS_DRIVER_ID, where="true"
):
    return records(
        data_dir, sql, order_by, f"driver_id = {driver_id} AND {where}", ["driver_id"]
    )


def expected_driver_sections(data_dir, driver_id):
    def query_section(sql, order_by):
        return query_driver_records(data_dir, sql, order_by, driver_id)

    titles = query_section(championship.CHAMPION_YEARS_SQL, "titles")
    return {
        "career": query_section(careers.CAREER_TOTALS_SQL, "races")[0],
        "seasons": query_section(seasons.SEASON_TABLE_SQL, "year"),
        "timeline": query_section(results.RACE_TIMELINE_SQL, "seq"),
        "comebacks": query_section(results.COMEBACKS_SQL, "place"),
        "champion_years": titles[0]["years"] if titles else [],
        "wins_by_grid": {
            str(r["grid"]): r["wins"]
            for r in query_section(careers.WINS_BY_GRID_SQL, "grid")
        },
    }


def to_local_path(uri):
    return Path(uri.removeprefix("file:"))


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(f"{constant} is not JSON")

    return json.loads(text, parse_constant=reject_constant)


def build_report_from_archive(spark, data_dir, csv_dir, output_dir):
    # Use a small block size so that every long list spans multiple blocks.
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(reports, "BLOCK_ITEMS", 3)
        return build_report(
            spark, write_csv_source(spark, data_dir, csv_dir), output_dir
        )


def read_documents_by_driver(spark, output_dir):
    files = to_local_path(get_current_build_path(spark, str(output_dir))).glob("part-*")
    documents = [
        parse_strict_json(line)
        for file in files
        for line in file.read_bytes().splitlines()
    ]
    return {document["driver_id"]: document for document in documents}


@pytest.fixture(scope="module")
def built(spark, awkward_dir, empty_dir, tmp_path_factory):
    """Return the output directory and the summaries of an empty build and its replacement."""
    output_dir = str(tmp_path_factory.mktemp("report"))
    empty_summary = build_report_from_archive(
        spark, empty_dir, tmp_path_factory.mktemp("first"), output_dir
    )
    latest_summary = build_report_from_archive(
        spark, awkward_dir, tmp_path_factory.mktemp("second"), output_dir
    )
    return output_dir, empty_summary, latest_summary


def test_report_sections_match_reference_sql(built, awkward_dir):
    def query_ranked(sql, where="true", without=()):
        return records(awkward_dir, sql, "place", where, without)

    overtake_pool = query_ranked(laps.OVERTAKE_POOL_SQL, "year = 2023")
    years = records(awkward_dir, results.SCORED_YEARS_SQL, "year")
    title_fight = records(awkward_dir, championship.TITLE_FIGHT_SQL, "slot")
    (name_record,) = query_driver_records(
        awkward_dir, results.DRIVER_NAMES_SQL, "driver"
    )

    report = parse_strict_json(to_local_path(built[2].compact).read_text())

    axes = [axis["key"] for axis in report.pop("profile_axes")]
    assert axes == ["starts", "points", "podium", "pole", "win", "titles"]
    assert [half.pop("label") for half in report["split"]] == [
        "Rounds 1–12",
        "Rounds 13–24",
    ]
    excluded = report["grand_slams"]["excluded"]
    assert [item.pop("seq") for item in excluded] == list(range(1, len(excluded) + 1))
    assert report == {
        **expected_driver_sections(awkward_dir, FOCUS_DRIVER_ID),
        "meta": {
            "source": Settings().source_label,
            "driver": name_record["driver"],
            "through": years[0]["through"],
        },
        "rivals": {
            str(row["year"]): query_ranked(
                laps.TOP_LAP_LEADERS_SQL, f"year = {row['year']}", ["year"]
            )
            for row in years
        },
        "driver_profiles": query_ranked(careers.DRIVER_PROFILES_SQL),
        "title": {
            "year": 2025,
            "rounds": title_fight[0]["rounds"],
            "races": title_fight[0]["races"],
            "drivers": records(
                awkward_dir,
                championship.TITLE_FIGHT_SQL,
                "slot",
                without=["rounds", "races"],
            ),
        },
        "split": query_driver_records(
            awkward_dir, seasons.SEASON_SPLIT_SQL, "half", where="year = 2025"
        ),
        "overtakes_by_volume": query_ranked(
            laps.OVERTAKES_BY_VOLUME_SQL, "year = 2023"
        ),
        "overtakes_by_ratio": query_ranked(laps.OVERTAKES_BY_RATIO_SQL, "year = 2023"),
        "overtakes_rank": next(
            row["place"] for row in overtake_pool if row["driver_id"] == FOCUS_DRIVER_ID
        ),
        "overtakes_pool": len(overtake_pool),
        "overtakes_year": 2023,
        "grand_slams": {
            **records(awkward_dir, slams.SLAM_SUMMARY_SQL, "total")[0],
            "leaders": query_ranked(slams.SLAM_LEADERS_SQL),
            "focus_slams": query_driver_records(
                awkward_dir, slams.DRIVER_SLAMS_SQL, "seq"
            ),
            "excluded": records(
                awkward_dir, slams.EXCLUDED_SLAMS_SQL, "date, race_id, result_id"
            ),
        },
    }


@pytest.mark.parametrize("build", [1, 2])
def test_compact_and_indented_reports_have_same_content(built, build):
    compact = to_local_path(built[build].compact).read_text()
    indented = to_local_path(built[build].indented).read_text()

    assert parse_strict_json(compact) == parse_strict_json(indented)
    assert "\n" not in compact
    assert indented.startswith('{\n  "meta"')


def test_empty_archive_produces_empty_sections(built):
    report = parse_strict_json(to_local_path(built[1].compact).read_text())

    assert len(report) == 18
    assert report["timeline"] == report["seasons"] == report["driver_profiles"] == []
    assert report["rivals"] == report["wins_by_grid"] == {}
    assert (report["overtakes_rank"], report["overtakes_pool"]) == (None, 0)
    assert [(half["races"], half["avg_grid"]) for half in report["split"]] == [
        (0, None),
        (0, None),
    ]
    assert str(built[1]) == "0 races, 0 wins, 0 poles; seasons: none"


def test_read_report_returns_sections_of_latest_build(spark, built):
    output_dir, _, summary = built
    report = parse_strict_json(to_local_path(summary.compact).read_text())
    sizes = {
        name: section if isinstance(section, int) else len(section)
        for name, section in report.items()
    }
    sizes.update(
        meta=1, career=1, title=3, grand_slams=len(report["grand_slams"]["leaders"])
    )

    sections = collect_sorted_rows(read_report(spark, output_dir))

    assert {name: parse_strict_json(body) for name, _, body in sections} == report
    assert {name: n for name, n, _ in sections} == sizes
    assert (summary.races, summary.first_season) == (len(report["timeline"]), 2015)


def test_missing_source_publishes_nothing(spark, built, tmp_path):
    output_dir = built[0]
    paths_before = sorted(Path(output_dir).rglob("*"))

    with pytest.raises(SourceError, match="races.csv"):
        build_report(spark, str(tmp_path), output_dir)

    assert sorted(Path(output_dir).rglob("*")) == paths_before


def test_report_payload_supports_custom_focus_driver(spark, awkward_dir):
    with capture_materialised_dfs() as materialised_dfs:
        payload_df = reports.report_payload(
            spark, awkward_dir, Settings(846, overtake_year=2015)
        )

    (payload_json,) = payload_df.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    ).first()

    assert count_lap_scans([*materialised_dfs, payload_df]) == 2
    report = parse_strict_json(payload_json)
    expected = expected_driver_sections(awkward_dir, 846)
    assert len(report) == 18
    assert {section: report[section] for section in expected} == expected
    assert [driver["is_focus"] for driver in report["title"]["drivers"]] == [
        False,
        True,
        False,
    ]
    assert (report["overtakes_year"], report["overtakes_rank"]) == (2015, None)


def test_latest_build_is_also_published_to_fixed_path(built):
    output_dir, _, summary = built

    assert (
        Path(output_dir, "data.json").read_text()
        == to_local_path(summary.indented).read_text()
    )
    assert not list(Path(output_dir).rglob("_writing-*"))


def test_republish_overwrites_report_and_returns_diff(spark, archive_of, tmp_path):
    archive_dir = archive_of(
        races=[race(1), race(2), race(3, 2026)],
        results=[
            {"race_id": n, "position_text": "1", "points": 10.0} for n in (1, 2, 3)
        ],
    )
    settings = Settings(
        contenders=(FOCUS_DRIVER_ID, 1), contender_labels=("Us", "Them")
    )

    first_diff_df = reports.republish_report(
        spark, archive_dir, str(tmp_path), settings, race(2)["date"]
    )
    second_diff_df = reports.republish_report(
        spark, archive_dir, str(tmp_path), settings
    )

    assert set(collect_sorted_rows(first_diff_df, "old_value", "verdict")) == {
        (None, "added")
    }
    metric_diffs = {row[:3]: row[3:] for row in collect_sorted_rows(second_diff_df)}
    assert len(metric_diffs) == 9 + 2 * 27 + 2 * 2
    assert metric_diffs["career", "total", "wins"] == (1, 3, "changed")
    assert metric_diffs["seasons", "2025", "avg_finish"] == (1, 1, "same")
    assert metric_diffs["seasons", "2025", "avg_grid"] == (None, None, "same")
    assert metric_diffs["seasons", "2026", "avg_grid"] == (None, None, "added")
    assert metric_diffs["title", "Us", "2"] == (None, 20, "added")
    assert metric_diffs["title", "Them", "1"] == (0, 0, "same")
    assert list(parse_strict_json((tmp_path / "data.json").read_text())) == list(
        reports.SECTIONS
    )


def test_report_order_is_preserved_across_partitions(
    cluster_like, archive_of, tmp_path, monkeypatch
):
    archive_dir = archive_of(results=[{"race_id": 24 - n % 24} for n in range(100)])
    layouts = []
    original_join_into_file = reports._join_into_file

    def spy_join_into_file(fragments_df, path):
        layout_df = fragments_df.select(
            F.spark_partition_id(), "part", F.coalesce("block", F.lit(-1))
        )
        layouts.append(layout_df.collect())
        original_join_into_file(fragments_df, path)

    monkeypatch.setattr(reports, "BLOCK_ITEMS", 3)
    monkeypatch.setattr(reports, "_join_into_file", spy_join_into_file)

    reports.republish_report(cluster_like, archive_dir, str(tmp_path))

    (layout,) = layouts
    assert [row[1:] for row in layout] == sorted(row[1:] for row in layout)
    assert len({row[0] for row in layout}) > 1
    timeline = parse_strict_json((tmp_path / "data.json").read_text())["timeline"]
    assert [entry["seq"] for entry in timeline] == list(range(1, 101))


def test_export_writes_one_complete_document_per_driver(
    cluster_like, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(reports, "BLOCK_ITEMS", 7)

    manifest_df = reports.driver_reports_export(
        cluster_like, awkward_dir, output=str(tmp_path)
    )

    documents = read_documents_by_driver(cluster_like, tmp_path)
    for driver_id in (FOCUS_DRIVER_ID, 2**40):
        expected = expected_driver_sections(awkward_dir, driver_id)
        assert {
            section: documents[driver_id][section] for section in expected
        } == expected
    assert_matches_sql(manifest_df, reports.DRIVER_REPORTS_EXPORT_SQL, awkward_dir)


def test_export_keeps_very_long_career_in_one_document(spark, archive_of, tmp_path):
    entry_count = 260_000
    # The fake driver name mimics the JSON marker where the timeline is inserted.
    archive_dir = archive_of(
        drivers=[{"forename": '"timeline":[', "surname": "]}"}],
        results=[{"race_id": 24 - n % 24} for n in range(entry_count)],
    )

    manifest_df = reports.driver_reports_export(
        spark, archive_dir, output=str(tmp_path)
    )

    (document,) = read_documents_by_driver(spark, tmp_path).values()
    assert [entry["seq"] for entry in document["timeline"]] == list(
        range(1, entry_count + 1)
    )
    assert collect_sorted_rows(
        manifest_df, "driver", "entries", "last_race", "null_finishes"
    ) == [('"timeline":[ ]}', entry_count, "Town 24 Grand Prix", entry_count)]


def test_oversized_records_fail_on_read_but_are_still_published(
    spark, built, archive_of, tmp_path, monkeypatch
):
    monkeypatch.setattr(reports, "MAX_RECORD_BYTES", 100)

    with pytest.raises(ValueError, match="too large for Spark to read back"):
        read_report(spark, built[0])
    with pytest.raises(ValueError, match="driver 830 is too large"):
        reports.driver_reports_export(
            spark, archive_of(results=[{}]), output=str(tmp_path)
        )

    assert (
        len(read_documents_by_driver(spark, tmp_path)[FOCUS_DRIVER_ID]["timeline"]) == 1
    )


def test_failed_write_preserves_previous_report_and_leaves_no_temp_files(
    spark, tmp_path
):
    (latest_path := tmp_path / reports.LATEST_REPORT).write_text("{}")
    failing_df = spark.range(1).select(
        F.raise_error("made-up failure").cast("string").alias("text")
    )

    with pytest.raises(Exception, match="made-up failure"):
        reports._join_into_file(failing_df, str(latest_path))

    assert list(tmp_path.iterdir()) == [latest_path] and latest_path.read_text() == "{}"
