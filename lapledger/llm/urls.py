"""URL classification using allow/block rules, with a logistic regression model as the fallback."""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.llm.common import (
    SparseMatrix,
    bounded_sample,
    code_points,
    minimise_with_adam,
    ngram_buckets,
    prepare_workers,
    sigmoid,
)

ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = range(3, 6)
# Host and path each get 2**_HASH_BITS buckets, since an n-gram needs a different weight in each.
_HASH_BITS = 16
_URL_BATCH_SIZE = 500
_TRAINING_STEPS = 150


@dataclass(frozen=True)
class Rule:
    """A rule assigning `verdict` to URLs on `host` or its subdomains with path prefix `path`."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )


# Default allow/block rules for the crawl.
RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


@dataclass(frozen=True)
class UrlModel:
    """Model weights for hashed character n-grams. Size is 1 MB regardless of the training data."""

    bias: np.ndarray
    weights: np.ndarray


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    The crawl has no hand-labelled URLs, so the model is trained on a sample of URLs labelled by
    the rules. It then classifies the URLs that match no rule.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    labelled = apply_rules(pages, RULES).select(
        "url", (F.col("verdict") == BLOCK).alias("blocked")
    )

    model = fit_url_model(labelled)
    return classify_urls(pages, model, RULES).select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def apply_rules(pages: DataFrame, rules: Iterable[Rule]) -> DataFrame:
    """Parse `url` into `host` and `path`, and add the matching `rule` and its `verdict`.

    The host runs from the first `://` to a `/`, `?` or `#`, with A-Z lower-cased, and the path from
    there to a `?` or `#`. Both are empty for a null URL or one without `://`.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, `rule`
    and `verdict` are null. The rules compile to a single expression, so they suit a short list of
    overrides rather than a blocklist with thousands of entries.
    """
    url = F.make_valid_utf8(F.coalesce("url", F.lit("")))
    raw_host = F.regexp_extract(url, _HOST_PATH_PATTERN, 1)
    parsed = pages.withColumns(
        {
            "host": F.translate(
                raw_host, string.ascii_uppercase, string.ascii_lowercase
            ),
            "path": F.regexp_extract(url, _HOST_PATH_PATTERN, 2),
        }
    )
    rule_exprs = []
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r.host)
    ):
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
        rule_matches = host_matches & F.col("path").startswith(rule.path)
        rule_exprs.append(
            F.when(rule_matches, F.lit([rule.host + rule.path, rule.verdict]))
        )
    first_match = F.coalesce(*rule_exprs, F.lit(None).cast("array<string>"))
    return parsed.withColumns({"rule": first_match[0], "verdict": first_match[1]})


def fit_url_model(
    examples: DataFrame, sample_rows: int = 5_000, l2_penalty: float = 1e-5
) -> UrlModel:
    """Train the model on at most `sample_rows` examples, each with a `url` and a `blocked` label.

    Rows with a null label are dropped and the rest are deduplicated. With no training examples,
    every score is 0.5, which is allowed at the default threshold.
    """
    labelled = (
        apply_rules(examples.filter(F.col("blocked").isNotNull()), rules=[])
        .select("host", "path", F.col("blocked").cast("int"))
        .distinct()
    )
    sample = bounded_sample(labelled, sample_rows, *labelled.columns).toArrow()
    model = UrlModel(np.zeros(1), np.zeros(2 << _HASH_BITS))
    if not sample.num_rows:
        return model
    x = _build_ngram_matrix(sample["host"], sample["path"])
    labels = sample["blocked"].to_numpy()

    def compute_gradients() -> list[np.ndarray]:
        errors = (sigmoid(x @ model.weights + model.bias) - labels) / len(labels)
        return [
            errors.sum(keepdims=True),
            x.transposed() @ errors + l2_penalty * model.weights,
        ]

    minimise_with_adam(
        [model.bias, model.weights], compute_gradients, _TRAINING_STEPS, rate=0.3
    )
    return model


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Iterable[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Run `apply_rules`, add the model's `block_score`, and use it for URLs that match no rule.

    Scores above `threshold` are blocked. A null or malformed URL has no n-grams, so its score
    depends only on the bias. Long URLs are not truncated, and duplicate rows get the same verdict.
    Existing columns with the same names as the output columns are overwritten, and empty input
    gives empty output. No shuffle is required.
    """
    prepare_workers(pages.sparkSession)

    @F.arrow_udf("double")
    def predict_block_score(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        batches = (
            slice(i, i + _URL_BATCH_SIZE) for i in range(0, len(hosts), _URL_BATCH_SIZE)
        )
        margins = [
            _build_ngram_matrix(hosts[batch], paths[batch]) @ model.weights
            for batch in batches
        ]
        return pa.array(sigmoid(np.concatenate(margins) + model.bias))

    model_verdict = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return (
        apply_rules(pages, rules)
        .withColumn("block_score", predict_block_score("host", "path"))
        .withColumn("verdict", F.coalesce("verdict", model_verdict))
    )


def _build_ngram_matrix(hosts: pa.Array, paths: pa.Array) -> SparseMatrix:
    """Build a sparse matrix of hashed n-gram features with one row per URL.

    Host and path features are normalised separately so that neither dominates. All hosts and paths
    are concatenated for hashing, and n-grams that cross a boundary between them are dropped.
    """
    parts = [part.lower() for part in hosts.to_pylist() + paths.to_pylist()]
    char_part_ids = np.repeat(np.arange(len(parts)), [len(part) for part in parts])
    part_id_arrays, bucket_arrays = [], []
    for buckets in ngram_buckets(
        code_points("".join(parts)), _NGRAM_LENGTHS, _HASH_BITS
    ):
        start_part = char_part_ids[: len(buckets)]
        end_part = char_part_ids[len(char_part_ids) - len(buckets) :]
        part_id_arrays.append(start_part[start_part == end_part])
        bucket_arrays.append(buckets[start_part == end_part])
    part_ids = np.concatenate(part_id_arrays)
    is_path, row = np.divmod(part_ids, len(hosts))
    column = np.concatenate(bucket_arrays) + (is_path << _HASH_BITS)
    return SparseMatrix(
        row,
        column,
        np.bincount(part_ids)[part_ids] ** -0.5,
        (len(hosts), 2 << _HASH_BITS),
    )
