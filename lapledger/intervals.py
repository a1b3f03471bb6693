"""Bootstrap confidence intervals for medians, to distinguish a real advantage from noise.

A bootstrap repeatedly resamples a group's n values with replacement and measures the variation in
the median. A naive implementation multiplies the row count by the number of resamples. However, the
distribution of a resample's median *ranks* depends only on n. Ranks are therefore resampled once
per distinct group size, and each group only looks up its values at those ranks.

The n draws in a resample do not need to be materialized either. They are uniform points on a line
divided evenly among the ranks, so the median can be found by bisection: a binomial sample splits a
segment's points between its halves, and the search continues in the half containing the median.
This takes O(log n) steps, so resampling a billion rows costs little more than ten. Each split uses
a hash of the resample and segment IDs, making results deterministic across runs and partitionings.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.algorithms import skew_safe_left_join, running_totals
from lapledger.qualifying import same_session_gap
from lapledger.schemas import DRIVER_SEASON_KEY
from lapledger.settings import DEFAULT_SETTINGS, Settings
from lapledger.storage import ensure_checkpoint_dir

# Five gaps all have the same sign by chance with probability 1/16, which is not significant.
MIN_GAPS = 6

# Extra bisection steps beyond log2(n). They limit off-by-one rank errors to one draw in thousands.
_SPARE_HALVINGS = 12

# Maximum number of Bernoulli trials sampled directly from the bits of one hash.
_COINS_PER_HASH = 62


def qualifying_gap_intervals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute a confidence interval for the median teammate qualifying gap per driver and season.

    The `verdict` is "faster" if the whole interval is below zero and "slower" if it is above zero.
    It is "open" if the interval contains zero or there are fewer than `MIN_GAPS` weekends.
    """
    gaps = same_session_gap(spark, data_dir)
    verdict = (
        F.when(F.col("n") < MIN_GAPS, "open")
        .when(F.col("high") < 0, "faster")
        .when(F.col("low") > 0, "slower")
        .otherwise("open")
    )
    return (
        bootstrap_median_intervals(
            gaps,
            DRIVER_SEASON_KEY,
            "gap",
            settings.interval_pct / 100,
            settings.redraws,
        )
        .withColumnRenamed("median", "gap_median")
        .withColumn("verdict", verdict)
    )


def bootstrap_median_intervals(
    rows: DataFrame,
    group: Sequence[str],
    value: str,
    level: float,
    redraws: int,
    seed: int = 0,
) -> DataFrame:
    """Return the count `n`, exact `median` and bootstrap confidence interval for each `group`.

    `low` and `high` bound the central `level` fraction of the medians from `redraws` resamples.
    Rows with a null group key or value are dropped. Groups are ranked in blocks to avoid collecting
    a whole group in one task, and at most two rows per group and resample reach the aggregation.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    values = (
        rows.select(*group, F.col(value).cast("double").alias("value"))
        .dropna()
        .withColumn("serial", F.monotonically_increasing_id())
        .checkpoint()
    )
    group_sizes = (
        values.groupBy(*group).agg(F.count("*").alias("n")).select("n").distinct()
    )
    # Include the observed median's ranks with zero frequency so they do not affect the bounds.
    observed_ranks = group_sizes.select(
        "n", F.array(*_median_ranks(F.col("n"))), F.lit(0)
    )
    rank_pairs = bootstrap_median_ranks(group_sizes, redraws, seed).union(
        observed_ranks
    )
    rank_lookup = rank_pairs.withColumn("rank", F.explode("ranks"))

    ranked = running_totals(values, group, ["value", "serial"], rank=F.lit(1))
    ranked = ranked.withColumnRenamed("final_rank", "n")
    bounds = F.percentile("median", [(1 - level) / 2, (1 + level) / 2], F.col("times"))
    return (
        skew_safe_left_join(ranked, rank_lookup, ["n", "rank"], spread=F.col("serial"))
        .filter(F.col("times").isNotNull())
        .groupBy(*group, "n", "ranks", "times")
        .agg(F.avg("value").alias("median"))
        .groupBy(*group, "n")
        .agg(
            F.min_by("median", "times").alias("median"),
            bounds[0].alias("low"),
            bounds[1].alias("high"),
        )
    )


def bootstrap_median_ranks(
    group_sizes: DataFrame, redraws: int, seed: int = 0
) -> DataFrame:
    """Return the resampled pairs of median `ranks` and their frequencies (`times`) per size `n`."""
    spark = group_sizes.sparkSession
    n = F.col("n")
    resample_id = F.col("redraw")
    num_steps = (F.ceil(F.log2(n)) + _SPARE_HALVINGS).cast("int")

    # Segments use binary heap indexing: the root is 1, and segment s splits into 2s and 2s + 1.
    def make_state(
        segment_id: Column, num_draws: Column, target_rank: Column
    ) -> Column:
        return F.struct(
            segment_id.alias("stretch"),
            num_draws.alias("picks"),
            target_rank.alias("nth"),
        )

    def bisect_segment(state: Column, _: Column) -> Column:
        lower_count = _sample_binomial(
            state.picks, F.xxhash64(F.lit(seed), n, resample_id, state.stretch)
        )
        upper_state = make_state(
            2 * state.stretch + 1, state.picks - lower_count, state.nth - lower_count
        )
        return F.when(
            state.nth <= lower_count,
            make_state(2 * state.stretch, lower_count, state.nth),
        ).otherwise(upper_state)

    def find_original_rank(target_rank: Column) -> Column:
        initial_state = make_state(F.lit(1).cast("long"), n, target_rank)
        segment_id = F.reduce(
            F.sequence(F.lit(1), num_steps), initial_state, bisect_segment
        ).stretch
        return F.floor(((segment_id + 0.5) / F.pow(2, num_steps) - 1) * n) + 1

    return (
        group_sizes.withColumn(
            "redraw", F.explode(F.sequence(F.lit(1), F.lit(redraws)))
        )
        .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "n", "redraw")
        .groupBy(
            "n",
            F.transform(F.array(*_median_ranks(n)), find_original_rank).alias("ranks"),
        )
        .agg(F.count("*").alias("times"))
    )


def _median_ranks(n: Column) -> tuple[Column, Column]:
    """Return the two 1-based middle ranks of `n` values. They are equal if `n` is odd."""
    return F.shiftright(n + 1, 1), F.shiftright(n, 1) + 1


def _sample_binomial(num_trials: Column, random_bits: Column) -> Column:
    """Sample from Binomial(`num_trials`, 0.5) using the 64-bit value `random_bits`.

    Large trial counts use a normal approximation, sampled with the Box-Muller transform (1958).
    """
    mask = (
        F.call_function("shiftleft", F.lit(1).cast("long"), num_trials.cast("int")) - 1
    )
    radius = F.sqrt(-2 * F.ln((F.shiftrightunsigned(random_bits, 32) + 1) / 2.0**32))
    normal = radius * F.cos(random_bits.bitwiseAND(2**32 - 1) * (2 * math.pi / 2**32))
    approx_count = F.rint((num_trials + F.sqrt(num_trials) * normal) / 2).cast("long")
    return F.when(
        num_trials <= _COINS_PER_HASH, F.bit_count(random_bits.bitwiseAND(mask))
    ).otherwise(approx_count)
