"""Storage utilities: shared scratch space, versioned builds and batch tables.

Outputs are never overwritten. Each write goes to a new `version=...` directory and becomes visible
once its commit marker exists. A failed run therefore has no effect on readers, and no directory
rename is needed, which would not be atomic on an object store.
"""

from __future__ import annotations

import atexit
import hashlib
import re
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The innermost active `temporary_folder` in this thread.
_active_temp_folder: ContextVar[str | None] = ContextVar("open_folder", default=None)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a new file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a metadata hash that changes when a file or directory in `paths` is rewritten."""
    metadata = []
    for path in paths:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        summary = fs.getContentSummary(hadoop_path)
        mtime = fs.getFileStatus(hadoop_path).getModificationTime()
        metadata.append((path, summary.getFileCount(), summary.getLength(), mtime))
    return hashlib.sha256(repr(metadata).encode()).hexdigest()[:16]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder in `spark.checkpoint.dir`, and see to it that checkpoints go there.

    Only a local session may go without the setting. It gets a temporary folder, which is removed
    when Python exits.
    """
    sc = spark.sparkContext
    existing_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or existing_dir
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lapledger-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not existing_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory, which all executors share."""
    return f"{ensure_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a directory at a `new_scratch_path`, yield it, and delete it recursively on exit."""
    temp_dir = new_scratch_path(spark, label)
    fs, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    token = _active_temp_folder.set(temp_dir)
    try:
        yield temp_dir
    finally:
        _active_temp_folder.reset(token)
        fs.delete(hadoop_path, True)


def write_scratch_table(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as a scratch Parquet table. Unlike a checkpoint, it has size statistics.

    The table is deleted when the enclosing `temporary_folder` block exits or, if there is none,
    when Spark shuts down.
    """
    spark = df.sparkSession
    temp_dir = _active_temp_folder.get()
    path = (
        f"{temp_dir}/{label}-{uuid.uuid4().hex}"
        if temp_dir
        else new_scratch_path(spark, label)
    )
    df.write.parquet(path)
    if not temp_dir:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        fs.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def publish_version(
    spark: SparkSession, output: str, label: str = "build"
) -> Iterator[str]:
    """Yield a new path and commit it as the latest version of `output` if the block succeeds."""
    committed = list_committed_versions(spark, output)
    version_number = int(committed[-1].split("_")[0]) + 1 if committed else 1
    version = f"{version_number:08}_{label}_{uuid.uuid4().hex[:8]}"
    yield f"{output}/version={version}"
    fs, marker_path = resolve_hadoop_path(spark, f"{output}/_finished/{version}")
    fs.create(marker_path, False).close()


def list_committed_versions(spark: SparkSession, output: str) -> list[str]:
    """Return the names of the committed versions of `output`, oldest first."""
    fs, marker_dir = resolve_hadoop_path(spark, f"{output}/_finished")
    if not fs.exists(marker_dir):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(marker_dir))


def get_current_build_path(spark: SparkSession, output: str) -> str:
    """Return the path of the latest build published to `output`."""
    versions = list_committed_versions(spark, output)
    if not versions:
        raise FileNotFoundError(f"nothing has been published to {output}")
    return f"{output}/version={versions[-1]}"


class _TableVersion(NamedTuple):
    """A version of a batch table, with its batch id range and compaction level."""

    version: str
    first: int
    last: int
    level: int

    @classmethod
    def of(cls, version: str) -> _TableVersion:
        return cls(version, *map(int, version.split("_")[1:4]))


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table with idempotent commits per batch id, so batches can be retried safely.

    With a `key`, rows are upserted over those from earlier batches. Without one, the table is
    append-only. Every `merge_every` versions at the same level are compacted into one, so both the
    number of directories to read and write amplification grow logarithmically with the batch count.

    Set `spread` if the input is already well partitioned, to skip rebalancing until compaction.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    merge_every: int = 16
    spread: bool = False

    def batches(self) -> set[int]:
        """Return the ids of the committed batches."""
        return {
            _TableVersion.of(version).last
            for version in list_committed_versions(self.spark, self.folder)
        }

    def history(self, before: int | None = None) -> DataFrame:
        """Read all batches, or those with an id below `before`, including the `batch` column.

        The result may contain superseded rows. Filter it first, then deduplicate with `latest`.
        """
        return self._scan(
            [f"{self.folder}/version={part.version}" for part in self._parts(before)]
        )

    def latest(self, history: DataFrame) -> DataFrame:
        """Deduplicate `history` by key, keeping the row from the latest batch."""
        if not self.key:
            return history
        row_num = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("batch"))
        )
        return history.withColumn("age", row_num).filter(F.col("age") == 1).drop("age")

    def current(self) -> DataFrame:
        """Return a snapshot of the table as of its latest batch."""
        return self.latest(self.history()).drop("batch")

    def commit(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Commit `df` as the given batch and return the stored rows. Keys in `df` must be unique."""
        prior_parts, to_compact, level = self._parts(before=batch_id), [], 0
        while (
            len(level_parts := [p for p in prior_parts if p.level == level])
            >= self.merge_every - 1
        ):
            to_compact, level = level_parts + to_compact, level + 1

        df = df.withColumn("batch", F.lit(batch_id)).to(self._fields())
        if to_compact:
            existing_df = self._scan(
                [f"{self.folder}/version={part.version}" for part in to_compact]
            )
            df = self.latest(df.union(existing_df))
        if layout_cols := [*self.partition_by, *self.sort_by]:
            # Rebalancing avoids small files while still splitting large partitions across tasks.
            if to_compact or not self.spread:
                df = df.hint("rebalance", *layout_cols)
            df = df.sortWithinPartitions(*layout_cols)
        first_batch_id = to_compact[0].first if to_compact else batch_id
        with publish_version(
            self.spark, self.folder, f"{first_batch_id}_{batch_id}_{level}"
        ) as path:
            df.write.partitionBy(*self.partition_by).parquet(path)
        return self._scan([path]).filter(F.col("batch") == batch_id).drop("batch")

    def _parts(self, before: int | None) -> list[_TableVersion]:
        """Return the active versions, excluding those superseded by a compaction or a retry."""
        parts: list[_TableVersion] = []
        for part in map(
            _TableVersion.of, list_committed_versions(self.spark, self.folder)
        ):
            if before is None or part.last < before:
                parts = [*(prior for prior in parts if prior.last < part.first), part]
        return parts

    def _fields(self) -> StructType:
        return StructType.fromDDL(f"{self.schema}, batch bigint")

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        schema = self._fields()
        options = {"basePath": self.folder} if paths else {}
        return (
            self.spark.read.schema(schema)
            .options(**options)
            .parquet(*paths)
            .select(*schema.names)
        )
