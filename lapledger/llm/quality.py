"""Classify document quality with a factorisation machine over words, structure and metadata.

Each feature has a linear weight and a small latent vector, and pairwise interactions are modelled
as dot products of those vectors (Rendle, 2010). This lets the model learn that repetition is worse
in a long text than in a short one, without a parameter for every feature pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType
from xxhash import xxh3_64_intdigest

from lapledger.llm.common import (
    CharKind,
    SparseMatrix,
    SparseRow,
    bounded_sample,
    char_kinds,
    code_points,
    minimise_with_adam,
    prepare_workers,
    sigmoid,
)

THRESHOLD = 0.3

# Feature vector layout: hashed words, then hashed metadata, then structural statistics.
_WORD_BUCKETS = 2**13
_METADATA_BUCKETS = 2**9
_NUM_STATISTICS = len(CharKind) + 8
_NUM_FEATURES = _WORD_BUCKETS + _METADATA_BUCKETS + _NUM_STATISTICS

# Clip standardised statistics to this magnitude so that no single one dominates.
_MAX_Z_SCORE = 4
_BATCH_ROWS = 128
_TRAINING_STEPS = 400


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag.

    About 20% of document ids are held out from training for evaluation.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0

    model = fit_quality_model(
        documents, labels_df.filter(~is_held_out), metadata=["n_chars"]
    )
    return score_quality(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


class TextFeatures(NamedTuple):
    """A text's word hash buckets, their weights, and its structural statistics."""

    words: np.ndarray
    weights: np.ndarray
    statistics: np.ndarray


@dataclass(frozen=True)
class FactorisationMachine:
    """A linear model with low-rank pairwise feature interactions."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, x: SparseMatrix) -> np.ndarray:
        """Compute the log-odds of each row, in time linear in its number of stored entries.

        For each factor, the sum over all pairs equals (squared sum - sum of squares) / 2.
        """
        squared_sums = ((x @ self.factors) ** 2).sum(axis=1)
        sums_of_squares = x.squared() @ (self.factors**2).sum(axis=1)
        return self.bias + x @ self.weights + (squared_sums - sums_of_squares) / 2

    def gradients(
        self, x: SparseMatrix, labels: np.ndarray, penalty: float
    ) -> list[np.ndarray]:
        """Compute the bias, weight and factor gradients of mean log loss with an L2 `penalty`."""
        errors = (sigmoid(self.margins(x)) - labels) / len(labels)
        x_t = x.transposed()
        self_interaction = self.factors * (x_t.squared() @ errors)[:, None]
        return [
            errors.sum(keepdims=True),
            x_t @ errors + penalty * self.weights,
            x_t @ (errors[:, None] * (x @ self.factors))
            - self_interaction
            + penalty * self.factors,
        ]


@dataclass(frozen=True)
class QualityModel:
    """A fitted quality classifier. Its size is under 1 MB and independent of the corpus."""

    machine: FactorisationMachine
    metadata: Sequence[str]
    centre: np.ndarray
    spread: np.ndarray

    def encode(self, features: TextFeatures, metadata: np.ndarray) -> SparseRow:
        """Encode one document as a sparse input row for the factorisation machine."""
        z_scores = (features.statistics - self.centre) / self.spread
        statistics = z_scores.clip(-_MAX_Z_SCORE, _MAX_Z_SCORE)
        indices = [
            features.words,
            metadata,
            np.arange(_NUM_FEATURES - _NUM_STATISTICS, _NUM_FEATURES),
        ]
        values = [features.weights, np.ones(len(metadata)), statistics]
        return np.concatenate(indices), np.concatenate(values)


def fit_quality_model(
    docs: DataFrame,
    labels_df: DataFrame,
    metadata: Sequence[str] = (),
    sample_rows: int = 10_000,
    rank: int = 8,
    penalty: float = 1e-3,
    seed: int = 0,
) -> QualityModel:
    """Fit a classifier that predicts `quality` (0 or 1) from the `text` and `metadata` columns.

    Labels are joined on `doc_id`, and at most `sample_rows` labelled documents are sampled.
    Executors extract features from each full text (typically 2 KB, never over 50 KB), and only the
    features are collected to the driver.

    Null labels, null ids and labels with no matching document are ignored. Multiple labels for a
    document are averaged, and documents are deduplicated by id. With no labels, every score is 0.5.
    """
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("words array<smallint>, weights array<float>, statistics array<float>")
    def extract_features(texts: pa.Array) -> pa.Array:
        columns = zip(*(_extract_text_features(text.as_py()) for text in texts))
        return pa.StructArray.from_arrays(
            list(map(pa.array, columns)), TextFeatures._fields
        )

    valid_labels_df = (
        labels_df.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    texts_df = docs.select(
        "doc_id",
        F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text"),
        _metadata_buckets(docs, metadata).alias("metadata"),
    )
    sample = (
        texts_df.join(
            F.broadcast(bounded_sample(valid_labels_df, sample_rows, "doc_id")),
            "doc_id",
        )
        .withColumn("features", extract_features("text"))
        .groupBy("doc_id", "label")
        .agg(F.min(F.struct("features", "metadata")).alias("example"))
        .select("doc_id", "label", "example.features.*", "example.metadata")
        .toArrow()
        .sort_by("doc_id")
    )
    fm = FactorisationMachine(
        np.zeros(1), np.zeros(_NUM_FEATURES), np.zeros((_NUM_FEATURES, rank))
    )
    if not sample.num_rows:
        return QualityModel(
            fm, metadata, np.zeros(_NUM_STATISTICS), np.ones(_NUM_STATISTICS)
        )

    feature_rows = zip(*sample.select(TextFeatures._fields).columns)
    features = [
        TextFeatures(*(cell.values.to_numpy() for cell in row)) for row in feature_rows
    ]
    buckets = [cell.values.to_numpy() for cell in sample["metadata"]]
    targets = sample["label"].to_numpy()
    statistics = np.array([text_features.statistics for text_features in features])
    # Floor the standard deviation so that near-constant statistics do not amplify noise.
    std = np.maximum(statistics.std(axis=0), 0.05)
    model = QualityModel(fm, metadata, statistics.mean(axis=0), std)
    rng = np.random.default_rng(seed)

    def compute_batch_gradients() -> list[np.ndarray]:
        indices = rng.integers(len(features), size=_BATCH_ROWS)
        x = SparseMatrix.of(
            [model.encode(features[i], buckets[i]) for i in indices], _NUM_FEATURES
        )
        return fm.gradients(x, targets[indices], penalty)

    fm.factors[:] = rng.normal(0, 0.01, fm.factors.shape)
    minimise_with_adam(
        [fm.bias, fm.weights, fm.factors],
        compute_batch_gradients,
        _TRAINING_STEPS,
        rate=0.03,
    )
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add `score` (probability of label 1) and `predicted` (1 if `score >= threshold`, else 0).

    Every row is scored, and identical rows get identical scores. Null or empty text has no word
    features, and null metadata is treated as its own category. Long texts are not truncated,
    existing `score` and `predicted` columns are overwritten, and empty input returns no rows. No
    shuffle is required.
    """
    scored_df = docs.withColumn("score", _score(docs, model))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter `docs` to the rows that `score_quality` predicts as 1, leaving columns unchanged."""
    return docs.filter(_score(docs, model) >= threshold)


def _score(docs: DataFrame, model: QualityModel) -> Column:
    prepare_workers(docs.sparkSession)

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        encoded_rows = (
            model.encode(
                _extract_text_features(text.as_py()), buckets.values.to_numpy()
            )
            for text, buckets in zip(texts, metadata)
        )
        margins = []
        while batch := list(islice(encoded_rows, _BATCH_ROWS)):
            margins.extend(model.machine.margins(SparseMatrix.of(batch, _NUM_FEATURES)))
        return pa.array(sigmoid(np.array(margins)))

    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    return predict_quality(text, _metadata_buckets(docs, model.metadata))


def _metadata_buckets(docs: DataFrame, metadata: Sequence[str]) -> Column:
    """Hash each metadata value to a feature index, binning numeric values on a log2 scale first."""
    buckets = []
    for col_name in metadata:
        value = F.col(col_name)
        if isinstance(docs.schema[col_name].dataType, NumericType):
            value = F.signum(value) * F.rint(F.log2(F.abs(value.cast("double")) + 1))
        buckets.append(
            F.pmod(F.xxhash64(F.lit(col_name), value), _METADATA_BUCKETS)
            + _WORD_BUCKETS
        )
    return F.array(*buckets).cast("array<int>")


def _extract_text_features(text: str) -> TextFeatures:
    """Extract hashed word frequencies, character class ratios, and length and repetition stats."""
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, text.lower().encode().split()), np.uint64
    )
    buckets, counts = np.unique(
        (word_hashes % _WORD_BUCKETS).astype(np.int32), return_counts=True
    )
    weights = np.sqrt(counts / max(len(word_hashes), 1), dtype=np.float32)

    lines = text.splitlines()
    word_count = len(word_hashes) + 1
    line_count = len(lines) + 1
    char_kind_counts = np.bincount(
        char_kinds().take(code_points(text)), minlength=len(CharKind)
    )
    term_counts = np.unique(word_hashes, return_counts=True)[1]
    bigram_hashes = np.sort(word_hashes[:-1] * 3 + word_hashes[1:])
    statistics = [
        # Smooth the denominator to keep the ratios near zero for texts of one or two words.
        *(char_kind_counts / (len(text) + 20)),
        np.log(word_count),
        np.log1p(len(text) / word_count),
        np.log1p(word_count / line_count),
        (len(word_hashes) - len(term_counts)) / word_count,
        (term_counts.max(initial=1) - 1) / word_count,
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]) / word_count,
        np.count_nonzero(bigram_hashes[1:] == bigram_hashes[:-1]) / word_count,
        (len(lines) - len(set(lines))) / line_count,
    ]
    return TextFeatures(
        buckets.astype(np.int16), weights, np.array(statistics, np.float32)
    )
