"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. Each
language is clustered so that its scripts, genres and very short texts can get separate centroids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger.algorithms import skew_safe_left_join, running_totals
from lapledger.llm.common import (
    CharKind,
    SparseMatrix,
    SparseRow,
    char_kinds,
    code_points,
    ngram_buckets,
    prepare_workers,
    l2_normalise,
)
from lapledger.storage import ensure_checkpoint_dir

UNDETERMINED = "und"

# Fallback key for size classes that have no training data for a language.
_ANY_SIZE_CLASS = -1

_NGRAM_LENGTHS = range(1, 4)
_BITS = 15
_BUCKETS = 2**_BITS
_CLUSTERING_PASSES = 8


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag predictions beyond the rejection threshold.

    A quarter of the document ids are held out from training for evaluation.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2

    model = fit_language_model(documents.filter(~is_held_out))
    return identify_languages(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("nearest").alias("lang_pred"),
        "score",
        (F.col("language") != F.col("nearest")).alias("rejected"),
    )


@dataclass(frozen=True)
class LanguageModel:
    """N-gram IDF weights and a checkpointed DataFrame that scales to any number of languages.

    Each row holds a `lang`, its 1-based `number`, its `centroids` and its rejection thresholds
    (`reach`). Thresholds are keyed by size class because short texts are further from the
    centroids than long ones.
    """

    idf: np.ndarray
    languages: DataFrame
    count: int
    per_block: int


class _CentroidBlock(NamedTuple):
    """A broadcast block of centroids (one per column) with their languages and thresholds."""

    centroids: np.ndarray
    languages: list[str]
    reach: dict[str, dict[int, float]]


def fit_language_model(
    docs: DataFrame,
    centroids: int = 4,
    sample_rows: int = 1_000,
    outlier_fraction: float = 0.01,
    seed: int = 0,
    centroids_per_block: int = 512,
) -> LanguageModel:
    """Fit up to `centroids` centroids per `lang` on the `text` column.

    Each language is clustered in a single task, on a sample of at most `sample_rows` documents.
    Document frequencies and rejection thresholds use all labelled documents; the thresholds are
    calibrated to reject `outlier_fraction` of them.

    Texts are scored against `centroids_per_block` centroids (128 KB each) at a time, which bounds
    the broadcast size. Rows with a null `lang` or no letters are ignored. Rows are not
    deduplicated.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prepare_workers(docs.sparkSession)
    labelled = docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    ).select(
        "doc_id",
        "lang",
        F.make_valid_utf8("text").alias("text"),
        (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / 2**53
        ).alias("draw"),
    )
    lang_stats = (
        labelled.groupBy("lang")
        .agg(F.count("*").alias("docs"), F.min("draw").alias("first_draw"))
        .checkpoint()
    )
    n_langs, n_docs = lang_stats.agg(F.count("*"), F.zeroifnull(F.sum("docs"))).first()
    idf = _compute_idf(labelled, n_docs)

    @F.arrow_udf("buckets array<int>, weights array<float>")
    def vectorise(texts: pa.Array) -> pa.Array:
        columns = zip(*(_tfidf_vector(text.as_py(), idf) for text in texts))
        return pa.StructArray.from_arrays(
            list(map(pa.array, columns)), ["buckets", "weights"]
        )

    # Downsample each language to about twice the sample size before shuffling its texts to one task.
    lang_centroids = (
        skew_safe_left_join(labelled, lang_stats, ["lang"], spread=F.col("draw"))
        .filter(F.col("draw") <= F.col("first_draw") + 2 * sample_rows / F.col("docs"))
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("place") <= sample_rows)
        .withColumn("vector", vectorise("text"))
        .select("lang", "place", "vector.*")
        .groupBy("lang")
        .applyInArrow(
            lambda rows: _spherical_kmeans(rows, centroids),
            "lang string, centroids array<array<float>>",
        )
    )
    lang_numbers = running_totals(
        lang_stats.select("lang", F.lit(0).alias("all")),
        ["all"],
        ["lang"],
        number=F.lit(1),
    )
    languages = lang_centroids.join(
        lang_numbers.select("lang", "number").hint("merge"), "lang"
    ).checkpoint()
    null_thresholds = F.lit(None).cast("map<bigint, double>")
    langs_per_block = max(centroids_per_block // centroids, 1)
    model = LanguageModel(
        idf, languages.withColumn("reach", null_thresholds), n_langs, langs_per_block
    )

    # Round distances up to thousandths so the exact percentile uses bounded memory at any scale.
    quantised_distance = F.floor((1 - F.col("score")) * 1000) + 1
    threshold_entry = F.struct(
        F.coalesce("size_class", F.lit(_ANY_SIZE_CLASS)), "reach"
    )
    thresholds = (
        _nearest_centroids(labelled, model)
        .select("row.lang", "match.*")
        .withColumn(
            "distance", F.when(F.col("nearest") == F.col("lang"), quantised_distance)
        )
        .groupingSets([["lang", "size_class"], ["lang"]], "lang", "size_class")
        .agg((F.percentile("distance", 1 - outlier_fraction) / 1000).alias("reach"))
        .filter(F.col("reach").isNotNull())
        .groupBy("lang")
        .agg(F.map_from_entries(F.collect_list(threshold_entry)).alias("reach"))
    )
    return replace(
        model, languages=languages.join(thresholds, "lang", "left").checkpoint()
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the `nearest` language, its cosine similarity `score`, and the final `language`.

    `language` is "und" if the distance to the centroid exceeds the rejection threshold for that
    language and size class. Null texts and texts without letters get "und" in both columns and a
    score of 0, as do all texts if the model is empty. Ties go to the language that sorts first.

    Long texts are not truncated, and duplicate rows get the same prediction. Existing columns with
    these three names are overwritten, and empty input gives empty output. A single-block model
    needs no shuffle. A larger one scans the texts once per block and joins the best matches back.
    """
    prepare_workers(docs.sparkSession)
    row = F.col("row")
    for name in ("nearest", "score", "language"):
        row = row.withField(name, F.col("match")[name])
    return _nearest_centroids(docs, model).select(row.alias("row")).select("row.*")


def _nearest_centroids(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each `row` of `docs` with its best `match` across all model blocks."""
    rows = docs.select(F.struct("*").alias("row"))
    text = F.make_valid_utf8(F.coalesce("row.text", F.lit("")))
    matches = [
        _nearest_in_block(text, model, block_start).alias("match")
        for block_start in range(1, max(model.count, 1) + 1, model.per_block)
    ]
    if len(matches) == 1:
        return rows.select("row", *matches)

    # Include doc_id in the join key so that duplicate texts do not cause skew.
    keyed_rows = rows.withColumn("key", F.struct(F.sha2(text, 256), "row.doc_id"))
    best_matches = (
        reduce(DataFrame.union, (keyed_rows.select("key", match) for match in matches))
        .groupBy("key")
        .agg(
            F.min_by("match", F.struct(-F.col("match.score"), "match.nearest")).alias(
                "match"
            )
        )
    )
    return keyed_rows.join(best_matches, "key").drop("key")


def _nearest_in_block(text: Column, model: LanguageModel, block_start: int) -> Column:
    """Return a struct of the `identify_languages` columns and `size_class` for one block."""
    block_df = model.languages.filter(
        F.col("number").between(block_start, block_start + model.per_block - 1)
    )
    table = block_df.toArrow().sort_by("number")
    labels = table["lang"].take(pc.list_parent_indices(table["centroids"])).to_pylist()
    centroids = (
        pc.list_flatten(table["centroids"], recursive=True)
        .to_numpy()
        .reshape(-1, _BUCKETS)
        .T
    )
    thresholds = {
        lang: dict(size_thresholds or ())
        for lang, size_thresholds in zip(
            table["lang"].to_pylist(), table["reach"].to_pylist()
        )
    }
    broadcast_block = block_df.sparkSession.sparkContext.broadcast(
        _CentroidBlock(centroids.copy(), labels, thresholds)
    )
    idf = model.idf

    def classify(text: str, block: _CentroidBlock) -> dict[str, object]:
        buckets, weights = _tfidf_vector(text, idf)
        size_class = len(buckets).bit_length()
        nearest = UNDETERMINED
        score = 0.0
        language = UNDETERMINED
        if len(buckets) and block.languages:
            best_index, score = _closest_centroid(
                weights, block.centroids.take(buckets, axis=0)
            )
            nearest = block.languages[best_index]
            size_thresholds = block.reach[nearest]
            if 1 - score <= size_thresholds.get(
                size_class, size_thresholds.get(_ANY_SIZE_CLASS, 1.0)
            ):
                language = nearest
        return {
            "nearest": nearest,
            "score": score,
            "language": language,
            "size_class": size_class,
        }

    @F.arrow_udf("nearest string, score double, language string, size_class bigint")
    def classify_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [classify(text.as_py(), broadcast_block.value) for text in texts]
        )

    return classify_batch(text)


def _closest_centroid(weights: np.ndarray, centroids: np.ndarray) -> tuple[int, float]:
    """Return the column index and cosine similarity of the nearest centroid (the first on ties).

    Rounding in a matrix product varies by column, so identical centroids could score differently.
    The product only selects candidates, which are then rescored with a fixed summation order.
    """
    approx_scores = weights @ centroids
    candidates = np.flatnonzero(approx_scores >= approx_scores.max() - 1e-4).tolist()
    scores = [
        float((weights * centroids[:, i]).sum(dtype=np.float64)) for i in candidates
    ]
    return candidates[scores.index(max(scores))], min(max(scores), 1.0)


def _compute_idf(docs: DataFrame, n_docs: int) -> np.ndarray:
    """Compute each bucket's smoothed IDF. Each task emits at most one count per bucket."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts[_ngram_counts(text.as_py())[0]] += 1
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "docs": counts[counts > 0]}
        )

    totals = (
        docs.select("text")
        .mapInArrow(count_doc_freqs, "bucket bigint, docs bigint")
        .groupBy("bucket")
        .agg(F.sum("docs").alias("docs"))
        .toArrow()
    )
    doc_freqs = np.bincount(
        totals["bucket"].to_numpy(), totals["docs"].to_numpy(), _BUCKETS
    )
    return (1 + np.log((1 + n_docs) / (1 + doc_freqs))).astype(np.float32)


def _spherical_kmeans(sample: pa.Table, k: int) -> pa.Table:
    """Run spherical k-means on one language's sample, initialised with `k` random clusters."""
    sample = sample.sort_by("place")
    vectors = zip(sample["buckets"], sample["weights"])
    x = SparseMatrix.of(
        [(b.values.to_numpy(), w.values.to_numpy()) for b, w in vectors], _BUCKETS
    )
    assignments = np.arange(len(sample)) % k
    for _ in range(_CLUSTERING_PASSES):
        membership = assignments[:, None] == np.unique(assignments)
        centroids = l2_normalise(x.transposed() @ membership, axis=0)
        assignments = (x @ centroids).argmax(axis=1)
    centroid_rows = list(centroids.T.astype(np.float32))
    return pa.table({"lang": sample["lang"][:1], "centroids": [centroid_rows]})


def _tfidf_vector(text: str, idf: np.ndarray) -> SparseRow:
    buckets, counts = _ngram_counts(text)
    return buckets, l2_normalise(
        (1 + np.log(counts, dtype=np.float32)) * idf.take(buckets)
    )


def _ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Count hashed n-grams after lower-casing and collapsing each non-letter run to one space."""
    codes = code_points(f" {text.lower()} ")
    kinds = char_kinds().take(codes)
    in_word = kinds <= CharKind.ACCENT
    keep_mask = in_word | np.concatenate([[True], in_word[:-1]])
    has_letter = kinds.min() <= CharKind.UPPER
    buckets = ngram_buckets(
        (codes * in_word)[keep_mask & has_letter], _NGRAM_LENGTHS, _BITS
    )
    return np.unique(np.concatenate(list(buckets)).view(np.int32), return_counts=True)
