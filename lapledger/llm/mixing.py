"""Mix data sources according to target weights using only built-in Spark operators.

Each source gets a word budget and is repeated for as many full epochs as fit. The remainder is
sampled from its documents in pseudorandom hash order until the budget is met exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger.algorithms import BROADCAST_ROWS, running_totals
from lapledger.storage import ensure_checkpoint_dir

# Weights assigned to the sources round-robin, and the maximum number of times a document is used.
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3

# A word is a sequence of characters other than ASCII whitespace.
_SPACE = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]++"

# Use several key ranges per task to reduce skew from hash partitioning.
_RANGES_PER_TASK = 4


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return plan_mix(documents, assign_round_robin_weights(documents, SOURCE_WEIGHTS))


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to the sources of `docs`, sorted by code point, nulls last."""
    sources = docs.select("source").distinct()
    numbered_sources = running_totals(
        sources, [], [F.asc_nulls_last("source")], place=F.lit(1)
    )
    weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
    return numbered_sources.select(
        "source", F.lit([float(w) for w in weights])[weight_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `doc_id`, `size`, `source_size`, `target` and sampled word count `taken`.

    `weights` has `source` and `weight` columns. The total budget is `fraction` times the word count
    of `docs`, split across sources by weight. Each target is capped at `max_epochs` times the
    source's size, and the excess is redistributed to the other sources. Each source contributes
    exactly its rounded target, so one of its documents may be truncated. `taken` includes repeats.

    Null is treated as a regular source. Sources without a positive weight and documents without
    words contribute nothing. Duplicate weights are summed, and duplicate documents are counted
    separately. The result depends on `seed`, but not on row order or partitioning. Long texts are
    counted in full, other columns are dropped regardless of name, and empty input returns no rows.
    """
    sampled_words = F.col("epochs") * F.col("size") + F.col("last_epoch")
    return _allocate_epochs(
        _with_sampling_keys(docs, seed), weights, fraction, max_epochs
    ).select("doc_id", "size", "source_size", "target", sampled_words.alias("taken"))


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Build the mix described by `plan_mix`, emitting each row once per epoch that samples it.

    Columns are unchanged, except that the one copy per source that crosses the budget has its
    `text` truncated after the last sampled word.

    Each source's plan reduces to a number of full epochs and a cutoff key for the final epoch. If
    there are few enough sources to broadcast the plans, only the texts at the cutoffs are shuffled.
    """
    keyed_docs = _with_sampling_keys(docs, seed)
    # Duplicate rows share a key, so aggregate them before finding the cutoff.
    cutoffs = (
        _allocate_epochs(keyed_docs, weights, fraction, max_epochs)
        .groupBy("origin", "key_range", "key", "epochs")
        .agg(F.sum("last_epoch").alias("words"), F.sum("size").alias("size"))
        .filter(F.col("words") < F.col("size"))
        .groupBy("origin", "epochs")
        .agg(F.min("key").alias("cut"), F.min_by("words", "key").alias("words_at_cut"))
        .checkpoint()
    )
    docs_with_cutoffs = keyed_docs.join(
        F.broadcast(cutoffs) if cutoffs.count() <= BROADCAST_ROWS else cutoffs, "origin"
    )

    num_copies = F.col("epochs").cast("int") + (F.col("key") < F.col("cut")).cast("int")
    full_docs = docs_with_cutoffs.filter(F.col("row.text").rlike(_WORD)).select(
        F.explode(F.array_repeat("row", num_copies)).alias("row")
    )
    prefix_pattern = F.format_string(rf"\A(?:{_SPACE}*+{_WORD}){{%d}}+", "wanted")
    truncated_text = F.when(
        F.col("wanted") < F.col("size"), F.regexp_substr("row.text", prefix_pattern)
    )
    cutoff_docs = (
        docs_with_cutoffs.filter(
            (F.col("key") == F.col("cut")) & (F.col("words_at_cut") > 0)
        )
        .dropDuplicates(["origin"])
        .withColumn("size", F.regexp_count("row.text", F.lit(_WORD)))
        .withColumn(
            "wanted", F.explode(F.sequence("words_at_cut", F.lit(1), -F.col("size")))
        )
        .select(
            F.col("row").withField("text", truncated_text.otherwise(F.col("row.text")))
        )
    )
    return full_docs.union(cutoff_docs).select("row.*")


def _with_sampling_keys(docs: DataFrame, seed: int) -> DataFrame:
    """Return each `row` with a pseudorandom sampling `key` and the `key_range` it falls in.

    Keys are uniformly distributed, so equal-width ranges split a source of any size evenly, and
    the range boundaries do not have to be estimated by sampling.
    """
    num_ranges = _RANGES_PER_TASK * int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / 2.0**53
    return docs.select(
        F.struct("*").alias("row"),
        # Wrap the source in a struct to make joins null-safe.
        F.struct("source").alias("origin"),
        key.alias("key"),
        F.floor(key * num_ranges).alias("key_range"),
    )


def _allocate_epochs(
    keyed_docs: DataFrame, weights: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Compute each row's `size`, full `epochs` and words sampled in the partial `last_epoch`.

    The partial epoch ends where the source's cumulative word count, in key order, meets the budget.
    """
    if fraction < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    ensure_checkpoint_dir(keyed_docs.sparkSession)
    # Rows are small once the text is dropped, so checkpoint them to count the words only once.
    word_count = F.regexp_count(F.coalesce("row.text", F.lit("")), F.lit(_WORD)).cast(
        "long"
    )
    doc_sizes = (
        keyed_docs.select("*", "row.doc_id", word_count.alias("size"))
        .drop("row")
        .checkpoint()
    )
    range_sizes = (
        doc_sizes.groupBy("origin", "key_range")
        .agg(F.sum("size").alias("words"))
        .checkpoint()
    )
    sources = range_sizes.groupBy("origin").agg(F.sum("words").alias("source_size"))

    preceding_ranges = (
        Window.partitionBy("origin")
        .orderBy("key_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_in_range = (
        Window.partitionBy("origin", "key_range")
        .orderBy("key", "doc_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    budgets = range_sizes.withColumn(
        "offset", F.sum("words").over(preceding_ranges)
    ).join(_with_source_targets(sources, weights, fraction, max_epochs), "origin")
    budget = F.rint("target").cast("long")
    epoch_size = F.greatest("source_size", F.lit(1))
    words_before = F.zeroifnull("offset") + F.zeroifnull(
        F.sum("size").over(preceding_in_range)
    )
    last_epoch_words = F.least(
        F.greatest(budget % epoch_size - words_before, F.lit(0)), "size"
    )
    return doc_sizes.join(budgets, ["origin", "key_range"]).withColumns(
        {"epochs": F.floor(budget / epoch_size), "last_epoch": last_epoch_words}
    )


def _with_source_targets(
    sources: DataFrame, weights: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Add each source's `target` word count using weighted water-filling.

    Sources reach their caps in order of cap-to-weight ratio. For each source, assume all earlier
    sources are capped and divide the remaining budget by the remaining weight. The maximum of these
    ratios is the actual allocation per unit of weight, so prefix sums replace iterative
    redistribution.
    """
    valid_weights = (
        weights.filter((F.col("weight") > 0) & (F.col("weight") < float("inf")))
        .groupBy(F.struct("source").alias("origin"))
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    cap = F.when(F.col("weight").isNull(), 0).otherwise(
        F.col("source_size") * max_epochs
    )
    prefix_sums = running_totals(
        sources.join(valid_weights, "origin", "left")
        .withColumn("cap", cap)
        .fillna(0.0, "weight"),
        group=[],
        order=[F.try_divide("cap", "weight"), "origin"],
        caps=F.col("cap"),
        load=F.col("weight"),
        words=F.col("source_size"),
    )
    remaining_words = fraction * F.col("final_words") - (F.col("caps") - F.col("cap"))
    remaining_weight = F.col("final_load") - F.col("load") + F.col("weight")
    words_per_weight = prefix_sums.agg(
        F.zeroifnull(F.max(F.try_divide(remaining_words, remaining_weight)))
    ).scalar()
    return prefix_sums.select(
        "origin",
        "source_size",
        F.least("cap", words_per_weight * F.col("weight")).alias("target"),
    )
