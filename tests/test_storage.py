"""Tests for build publishing, batch tables and the shared checkpoint directory."""

from __future__ import annotations

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from lapledger.audits import source_integrity_audit
from lapledger.storage import (
    BatchTable,
    get_current_build_path,
    ensure_checkpoint_dir,
    publish_version,
    write_scratch_table,
    temporary_folder,
)
from tests.archives import laps
from tests.comparing import create_df, collect_sorted_rows

SCHEMA = "year int, name string, amount bigint"


def test_failed_build_is_not_published(spark, tmp_path):
    output_dir = str(tmp_path / "out put")
    with pytest.raises(FileNotFoundError):
        get_current_build_path(spark, output_dir)
    with publish_version(spark, output_dir) as path:
        spark.range(1).write.parquet(path)

    with pytest.raises(RuntimeError), publish_version(spark, output_dir) as path:
        spark.range(2).write.parquet(path)
        raise RuntimeError("stopped")
    assert spark.read.parquet(get_current_build_path(spark, output_dir)).count() == 1

    with publish_version(spark, output_dir) as path:
        spark.range(3).write.parquet(path)
    assert spark.read.parquet(get_current_build_path(spark, output_dir)).count() == 3


def test_batch_append_is_idempotent_on_retry(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), SCHEMA, partition_by=["year"], merge_every=3
    )
    assert collect_sorted_rows(table.current()) == []

    table.commit(create_df(spark, SCHEMA, [(2024, "a", 1)]), 0)
    table.commit(create_df(spark, SCHEMA, []), 1)
    for _ in range(2):
        committed_df = table.commit(create_df(spark, SCHEMA, [(2025, "a", 2)]), 2)

    assert collect_sorted_rows(committed_df) == [(2025, "a", 2)]
    assert collect_sorted_rows(table.current()) == [(2024, "a", 1), (2025, "a", 2)]
    assert collect_sorted_rows(table.history(before=2)) == [(2024, "a", 1, 0)]


def test_upsert_keeps_latest_row_and_compacts_old_versions(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), SCHEMA, key=["year", "name"], merge_every=2
    )

    for batch_id, name in enumerate("abacb", 8):
        table.commit(create_df(spark, SCHEMA, [(2025, name, batch_id)]), batch_id)

    assert collect_sorted_rows(table.current(), "name", "amount") == [
        ("a", 10),
        ("b", 12),
        ("c", 11),
    ]
    assert collect_sorted_rows(table.history(before=10), "name", "amount") == [
        ("a", 8),
        ("b", 9),
    ]
    assert len({Path(file).parent for file in table.current().inputFiles()}) == 2


def test_integrity_audit_quarantines_invalid_rows(spark, archive_of, tmp_path):
    data_dir = archive_of(results=[{}, {"status_id": 404}], lap_times=3 * laps([1]))

    source_integrity_audit(spark, data_dir, str(tmp_path))

    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(get_current_build_path(spark, str(tmp_path)))
    )
    assert [(table, check, copies) for table, check, _, copies in quarantined_rows] == [
        ("lap_times", "repeated_key", 2),
        ("results", "repeated_key", 1),
        ("results", "unknown_status", 1),
    ]
    assert [
        json.loads(row_json).get("result_id") for _, _, row_json, _ in quarantined_rows
    ] == [None, 2, 2]


def make_fake_session(master, configured_dir):
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    conf = {"spark.checkpoint.dir": configured_dir} if configured_dir else {}
    return SimpleNamespace(sparkContext=context, conf=conf), recorded_dirs


def test_uses_configured_checkpoint_dir():
    session, recorded_dirs = make_fake_session("yarn", "hdfs:///shared")

    assert ensure_checkpoint_dir(session) == "hdfs:///shared"
    assert recorded_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    session, recorded_dirs = make_fake_session(master, None)

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(session)
    assert not recorded_dirs


def test_local_session_creates_default_checkpoint_dir():
    session, recorded_dirs = make_fake_session("local[2]", None)

    assert [ensure_checkpoint_dir(session)] == recorded_dirs
    assert Path(recorded_dirs[0]).is_dir()


def test_scratch_table_is_deleted_with_enclosing_temporary_folder(spark):
    def get_input_paths(df):
        return [Path(urlparse(file).path) for file in df.inputFiles()]

    with temporary_folder(spark, "block"):
        scoped_files = get_input_paths(write_scratch_table(spark.range(3), "inside"))
    unscoped_files = get_input_paths(write_scratch_table(spark.range(3), "outside"))

    assert scoped_files and not any(file.exists() for file in scoped_files)
    assert unscoped_files and all(file.exists() for file in unscoped_files)
