"""Shared utilities for the corpus models: sampling, character features, sparse matrices and Adam."""

from __future__ import annotations

import io
import sys
import unicodedata
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass, replace
from enum import IntEnum
from functools import cache
from pathlib import Path
from threading import Lock

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import lapledger
from lapledger.storage import resolve_hadoop_path, new_scratch_path

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_LIBRARY_FILE = "lapledger.zip"
_upload_lock = Lock()

# Punctuation used in ordinary prose. All other punctuation is classified as a symbol.
_PROSE_PUNCTUATION = ".,;:?'\"()-–—‘’“”«»¿。、，"

# 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# A sparse row as (column indices, values).
SparseRow = tuple[np.ndarray, np.ndarray]


def prepare_workers(spark: SparkSession) -> None:
    """Configure the executors' Python workers for text processing, unless already configured.

    Ships this package if it was not passed with `--py-files`, and defaults to small Arrow batches.
    A worker holds several copies of each batch and retains that memory between tasks.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "2m")
    package_dir = Path(lapledger.__file__).parent
    with _upload_lock:
        is_uploaded = any(
            path.endswith(f"/{_LIBRARY_FILE}") for path in spark.sparkContext.listFiles
        )
        if is_uploaded or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{new_scratch_path(spark, 'library')}/{_LIBRARY_FILE}"
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(buffer.getvalue())
        spark.sparkContext.addPyFile(path)


def bounded_sample(df: DataFrame, max_rows: int, *keys: str | Column) -> DataFrame:
    """Deterministically sample up to `max_rows` rows, selected and ordered by a hash of `keys`.

    Prefilters to about twice that many rows, so the input to the final task does not grow with the
    number of partitions.
    """
    hash_fraction = F.shiftrightunsigned(F.xxhash64(*keys), 11) / 2.0**53
    return (
        df.filter(hash_fraction < 2 * max_rows / max(df.count(), 1))
        .orderBy(hash_fraction)
        .limit(max_rows)
    )


class CharKind(IntEnum):
    """Character categories. Uncased letters are classified as `LOWER`."""

    LOWER = 0
    UPPER = 1
    ACCENT = 2
    DIGIT = 3
    SPACE = 4
    PUNCTUATION = 5
    SYMBOL = 6


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of `text` as a uint32 array."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def char_kinds() -> np.ndarray:
    """Return a lookup table from code point to `CharKind`."""
    kind_by_category = {"L": CharKind.LOWER, "M": CharKind.ACCENT, "N": CharKind.DIGIT}

    def classify_char(char: str) -> CharKind:
        category = unicodedata.category(char)
        if char.isspace():
            return CharKind.SPACE
        return (
            CharKind.UPPER
            if category == "Lu"
            else kind_by_category.get(category[0], CharKind.SYMBOL)
        )

    table = np.fromiter(
        map(classify_char, map(chr, range(sys.maxunicode + 1))), np.uint8
    )
    table[code_points(_PROSE_PUNCTUATION)] = CharKind.PUNCTUATION
    return table


def ngram_buckets(
    codes: np.ndarray, lengths: range, hash_bits: int
) -> Iterator[np.ndarray]:
    """Hash the n-gram at each position into 2^`hash_bits` buckets, yielding an array per length."""
    hashes = np.ones(len(codes) + 1, np.uint32)
    for length in range(1, lengths.stop):
        hashes = (hashes[:-1] ^ codes[length - 1 :]) * _HASH_MULTIPLIER
        if length in lengths:
            yield hashes >> (32 - hash_bits)


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format. Multiplication is linear in the stored entries."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, rows: Sequence[SparseRow], num_cols: int) -> SparseMatrix:
        """Build a matrix by stacking one or more sparse rows."""
        columns, values = zip(*rows)
        row_indices = np.repeat(np.arange(len(rows)), [len(row) for row in columns])
        col_indices = np.concatenate(columns).astype(np.intp)
        return cls(
            row_indices, col_indices, np.concatenate(values), (len(rows), num_cols)
        )

    def transposed(self) -> SparseMatrix:
        """Return the transpose."""
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def squared(self) -> SparseMatrix:
        """Return the element-wise square."""
        return replace(self, values=self.values**2)

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        if dense.ndim == 2:
            return np.column_stack([self @ column for column in dense.T])
        return np.bincount(self.rows, self.values * dense[self.columns], self.shape[0])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def l2_normalise(vectors: np.ndarray, axis: int = -1) -> np.ndarray:
    """Scale `vectors` to unit L2 norm along `axis`. Zero vectors are left unchanged."""
    norms = np.linalg.norm(vectors, axis=axis, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def minimise_with_adam(
    params: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence[np.ndarray]],
    num_steps: int,
    rate: float,
) -> None:
    """Optimise `params` in place with Adam (Kingma and Ba, 2015), decaying `rate` linearly to 0."""
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
    for step in range(1, num_steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / num_steps)
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, (first_moment, second_moment) in zip(
            params, grad_fn(), moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
