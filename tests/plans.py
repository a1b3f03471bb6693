"""Helpers for inspecting job execution: materialised DataFrames, query plans and shuffle metrics."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from unittest.mock import patch

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from lapledger.cli import JOBS


@contextmanager
def capture_materialised_dfs() -> Iterator[list[DataFrame]]:
    """Capture every checkpointed or written DataFrame, since the final plan omits their lineage."""
    frames: list[DataFrame] = []
    original_checkpoint = DataFrame.checkpoint
    original_parquet = DataFrameWriter.parquet

    def checkpoint_spy(frame, *args, **kwargs):
        frames.append(frame)
        return original_checkpoint(frame, *args, **kwargs)

    def parquet_spy(writer, *args, **kwargs):
        # Resolve cached data in the plan now, because the job unpersists it after the write.
        writer._df._jdf.queryExecution().withCachedData()
        frames.append(writer._df)
        return original_parquet(writer, *args, **kwargs)

    with (
        patch.object(DataFrame, "checkpoint", checkpoint_spy),
        patch.object(DataFrameWriter, "parquet", parquet_spy),
    ):
        yield frames


def physical_plan(frame: DataFrame) -> str:
    """Return the physical plan of `frame` as a string."""
    return frame._jdf.queryExecution().executedPlan().toString()


def count_lap_scans(frames: Iterable[DataFrame]) -> int:
    """Count the scans of the `lap_times` table across `frames`. A cached table counts once."""
    scan_ids = {
        node.id()
        for frame in frames
        for node in _walk_executed_plan(frame)
        if node.nodeName().startswith("Scan parquet")
        and "lap_times" in node.relation().location().rootPaths().toString()
    }
    return len(scan_ids)


def count_rows_read(frame: DataFrame, path_substring: str) -> int:
    """Execute `frame` and count the rows scanned from paths containing `path_substring`."""
    return sum(
        node.metrics().apply("numOutputRows").value()
        for node in _walk_executed_plan(frame)
        if node.nodeName().startswith("Scan parquet")
        and path_substring in node.relation().location().rootPaths().toString()
    )


def count_shuffled_rows(frame: DataFrame) -> list[int]:
    """Execute `frame` and return the number of rows written by each shuffle."""
    shuffles = (
        node for node in _walk_executed_plan(frame) if node.nodeName() == "Exchange"
    )
    return [node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles]


def count_shuffled_bytes(frame: DataFrame) -> int:
    """Execute `frame` and return the total shuffle bytes written."""
    shuffles = {
        node.id(): node
        for node in _walk_executed_plan(frame)
        if node.nodeName() == "Exchange"
    }
    return sum(
        node.metrics().apply("shuffleBytesWritten").value()
        for node in shuffles.values()
    )


def peak_mean_rows_per_task(frames: Iterable[DataFrame]) -> float:
    """Execute `frames` and return the highest mean row count per partition of any shuffle."""
    return max(
        node.metrics().apply("shuffleRecordsWritten").value() / node.numPartitions()
        for frame in frames
        for node in _walk_executed_plan(frame)
        if node.nodeName() == "Exchange"
    )


def max_partition_share(
    frames: Iterable[DataFrame], key: str, min_rows: int = 1_000
) -> float:
    """Return the largest partition's byte share in any shuffle by `key` of at least `min_rows` rows."""
    partition_sizes_by_stage = [
        list(node.mapStats().get().bytesByPartitionId())
        for frame in frames
        for node in _walk_executed_plan(frame)
        if node.nodeName() == "ShuffleQueryStage"
        and key in node.shuffle().outputPartitioning().toString()
        and node.shuffle().metrics().apply("shuffleRecordsWritten").value() >= min_rows
    ]
    return max(max(sizes) / sum(sizes) for sizes in partition_sizes_by_stage)


def _walk_executed_plan(frame: DataFrame) -> Iterator[JavaObject]:
    execution = frame._jdf.queryExecution()
    execution.toRdd().count()
    stack = [execution.executedPlan()]
    while stack:
        node = stack.pop()
        yield node
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "InMemoryTableScan":
            stack.append(node.relation().cachedPlan())
        else:
            stack += [node.children().apply(n) for n in range(node.children().size())]


@contextmanager
def prefetch_job_results(
    spark: SparkSession, runs: Iterable[tuple[str, str]]
) -> Iterator[Callable[[str, str], DataFrame]]:
    """Submit each (job name, data directory) pair in `runs` and yield a result lookup function.

    On a small dataset a job spends most of its time in single-threaded query planning, so several
    can run concurrently.
    """

    def run_job(name: str, data_dir: str) -> DataFrame:
        result = JOBS[name](spark, data_dir)
        # Collecting the same DataFrame again only reruns its final stage.
        result.collect()
        return result

    def get_result(name: str, data_dir: str) -> DataFrame:
        future = futures[name, data_dir]
        return run_job(name, data_dir) if future.cancel() else future.result()

    pool = ThreadPoolExecutor(4)
    futures = {key: pool.submit(run_job, *key) for key in runs}
    try:
        yield get_result
    finally:
        pool.shutdown(cancel_futures=True)
