"""Shared algorithms that Spark does not provide, such as exact rounding and connected components."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapledger.storage import ensure_checkpoint_dir, temporary_folder

# Maximum row count for broadcasting a table with a few numeric columns (tens of megabytes).
BROADCAST_ROWS = 500_000


def evaluate_once(value: Column) -> Column:
    """Wrap `value` so that downstream expressions reuse its result instead of recomputing it.

    Spark inlines a column's expression where it is referenced, even inside a higher-order function
    that runs once per array element. Generator output cannot be inlined.
    """
    return F.explode(F.array(value))


def repartition_args(rows: DataFrame, task_rows: int) -> list[int]:
    """Return the `repartition` arguments that precede the keys, targeting `task_rows` per task.

    This triggers a count, so that larger inputs get more partitions rather than larger ones.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    required_partitions = math.ceil(rows.count() / task_rows)
    # Let adaptive execution coalesce partitions if the table is small enough that enough remain.
    can_coalesce = required_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    )
    return [] if can_coalesce else [max(required_partitions, shuffle_partitions)]


def skew_safe_left_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], spread: Column
) -> DataFrame:
    """Left-join `rows`, whose join key may be skewed, to a lookup `table` that grows with the data.

    The lookup table must have only a few numeric columns. It is checkpointed, counted and broadcast
    if small. Otherwise the join key is salted with a hash of `spread`, and each lookup row is
    replicated once per salt that occurs for its key, which scans `rows` twice.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    table = table.checkpoint()
    if table.count() <= BROADCAST_ROWS:
        return rows.join(F.broadcast(table), list(on), "left")
    num_salts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("lookup_salt", F.pmod(F.xxhash64(spread), num_salts))
    salted_lookup = salted.select(*on, "lookup_salt").distinct().join(table, list(on))
    return salted.join(salted_lookup.hint("merge"), [*on, "lookup_salt"], "left").drop(
        "lookup_salt"
    )


def round_half_even(value: Column, places: int) -> Column:
    """Round a double to 0-7 decimal places using its exact binary value, like Python's `round`.

    Spark's `round` and `bround` use a double's shortest decimal representation, so they treat
    2.675 as a tie even though the stored value is slightly lower. This function breaks apparent
    ties in the scaled value using the sign of the multiplication's rounding error.
    """
    if not 0 <= places <= 7:
        raise ValueError("places must be between 0 and 7")
    scale = 10.0**places
    scaled = value * scale
    # Split the value into high and low parts that can each be scaled exactly (Dekker, 1971).
    high = value.cast("float").cast("double")
    product_error = (high * scale - scaled) + (value - high) * scale
    correction = F.when(
        F.abs(scaled % 1) == 0.5, F.signum(product_error) / 2
    ).otherwise(0.0)
    # Doubles of magnitude 2^53 or more are already integers. Adding zero normalises -0.0 to 0.0.
    return F.when(
        F.abs(scaled) < 2.0**53, F.rint(scaled + correction) / scale + 0.0
    ).otherwise(value)


def running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    task_rows: int | None = None,
    **amounts: Column,
) -> DataFrame:
    """Add a cumulative sum for each of `amounts`, partitioned by `group` and sorted by `order`.

    Each sum also gets a `final_<name>` column with the group total. Summing 1 gives row numbers.

    A plain window would sort an entire group in one task. Instead, rows are range-partitioned into
    blocks of similar size, regardless of group boundaries. Each block is summed independently, and
    its offset is computed from one subtotal row per group and block. All columns of `rows` are
    checkpointed, so pass only those needed.

    Uses one block per shuffle partition, or more if a block would exceed `task_rows` rows.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    partition_args = repartition_args(rows, task_rows) if task_rows else []
    # Range boundaries are sampled, so checkpoint to keep block assignments stable downstream.
    blocks = (
        rows.repartitionByRange(*partition_args, *group, *order)
        .withColumn("block", F.spark_partition_id())
        .checkpoint()
    )
    across_blocks = Window.partitionBy(*group).orderBy("block")
    preceding_blocks = across_blocks.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = across_blocks.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        blocks.groupBy(*group, "block")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *group,
            "block",
            *(
                F.sum(name).over(preceding_blocks).alias(f"before_{name}")
                for name in amounts
            ),
            *(F.sum(name).over(all_blocks).alias(f"final_{name}") for name in amounts),
        )
    )
    within_block = (
        Window.partitionBy(*group, "block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        name: F.zeroifnull(f"before_{name}") + F.sum(amount).over(within_block)
        for name, amount in amounts.items()
    }
    if partition_args:
        blocks, offsets = (
            df.repartition(*partition_args, *group, "block") for df in (blocks, offsets)
        )
    # A sort-merge join produces the partitioning that the window requires.
    return (
        blocks.join(offsets.hint("merge"), [*group, "block"])
        .withColumns(totals)
        .drop("block", *(f"before_{name}" for name in amounts))
    )


def as_of_join(
    rows: DataFrame,
    updates: DataFrame,
    by: Sequence[str],
    time_col: str,
    state_col: str,
) -> DataFrame:
    """Add `state_col` from the latest strictly earlier update for each row's key, or null if none.

    If several updates share a timestamp, the maximum state is used, so a struct should list its
    tie-breaking fields first.

    An inequality join would match each row with its key's entire history. Instead, both sides are
    unioned into a timeline with exactly one row per key and timestamp. The state is forward-filled
    along the timeline, which is then equi-joined back to `rows`.
    """
    preceding_rows = (
        Window.partitionBy(*by)
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    timeline = (
        updates.select(*by, time_col, state_col)
        .unionByName(rows.select(*by, time_col), allowMissingColumns=True)
        .filter(F.col(time_col).isNotNull())
        .groupBy(*by, time_col)
        .agg(F.max(state_col).alias(state_col))
        .withColumn(state_col, F.last(state_col, ignorenulls=True).over(preceding_rows))
    )
    return rows.join(timeline, [*by, time_col], "left")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the two-column `edges` with its component's smallest node as `root`.

    Edges are undirected and may contain duplicates. An isolated node needs a self-loop.

    Each node points to a smaller `parent`. In each iteration, a node and its parent are both hooked
    to the minimum grandparent of the node's neighbours (FastSV; Zhang, Azad and Hu, 2020). Path
    lengths halve each time, so the iteration count is logarithmic in the component's diameter. Both
    sides of each join have their own shuffle, which lets adaptive execution split the skewed
    partitions of high-degree nodes.
    """
    spark = edges.sparkSession
    # Write each iteration to Parquet for accurate size statistics. A checkpoint would retain
    # Spark's size estimate, which is cubed every iteration until computing it dominates planning.
    with temporary_folder(spark, "components") as scratch_dir:
        adjacency = (
            edges.select(F.array(*edges.columns).alias("ends"))
            .select(F.explode("ends").alias("node"), "ends")
            .select("node", F.explode("ends").alias("neighbour"))
            .distinct()
        )
        adjacency.write.parquet(f"{scratch_dir}/links")
        adjacency = spark.read.schema(adjacency.schema).parquet(f"{scratch_dir}/links")
        forest = adjacency.groupBy("node").agg(
            F.min("neighbour").alias("parent"), F.lit(True).alias("apart")
        )
        for iteration in count():
            forest.write.parquet(f"{scratch_dir}/pass-{iteration}")
            forest = spark.read.schema(forest.schema).parquet(
                f"{scratch_dir}/pass-{iteration}"
            )
            if forest.filter(F.col("apart")).isEmpty():
                break
            parents = forest.select("node", "parent")
            forest = (
                adjacency.join(parents.toDF("node", "own"), "node")
                .join(parents.toDF("neighbour", "theirs"), "neighbour")
                .join(parents.toDF("theirs", "offer"), "theirs")
                .select(
                    F.explode(F.array("node", "own")).alias("node"),
                    "own",
                    "theirs",
                    "offer",
                )
                .groupBy("node")
                .agg(
                    F.min("offer").alias("parent"),
                    F.bool_or(F.col("own") != F.col("theirs")).alias("apart"),
                )
            )
        return forest.select("node", F.col("parent").alias("root")).checkpoint()
