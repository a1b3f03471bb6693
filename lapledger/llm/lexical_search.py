"""Rank corpus documents against benchmark items using BM25 with integer arithmetic.

Items are few and documents many, so the inverted index is built on the items rather than the
documents, and is broadcast. Each task scores its documents' term counts against the index and keeps
a top-k heap per item. Only these heaps are shuffled and merged. The corpus is scanned twice, once
for statistics and once for scoring, and is never persisted or shuffled.

Text is tokenised on ASCII control characters, spaces and punctuation, and only A to Z are
lower-cased. Given N documents with at least one term, L total terms and document frequency df:

    weight = floor(1000 ln((2 N + 2) / (2 df + 1)))
    norm   = 100 - b + (b n N) div L                             for a document of n terms
    score  = sum of weight * (10^9 tf div (1000 tf + k1 norm))   over the item's term occurrences

Here b is in hundredths and k1 in tenths. Integer sums are order-independent, so rankings are
deterministic across runs and clusters.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger.algorithms import running_totals
from lapledger.llm.common import prepare_workers
from lapledger.storage import ensure_checkpoint_dir

DEFAULT_TOP_K = 20

# Lower-cases A to Z and maps non-alphanumeric ASCII bytes to spaces.
_NORMALISATION_TABLE = bytes(
    b if b > 127 or bytes([b]).isalnum() else ord(" ") for b in range(256)
).lower()

# Approximate upper bound on the postings visited per scoring batch.
_POSTINGS_PER_BATCH = 2**20

# Size of one hit: a 64-bit score and a 64-bit document id.
_HIT_BYTES = 16

# Heaps are pre-merged in groups of this many tasks to keep each item's final merge small.
_HEAPS_PER_MERGE = 1_000


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top documents for each benchmark item, as candidates for contamination."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return rank_documents(documents, benchmark, DEFAULT_TOP_K)


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters for term frequency saturation (k1) and document length normalisation (b)."""

    k1_tenths: int = 12
    b_hundredths: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_hundredths <= 100:
            raise ValueError(
                "k1_tenths must not be negative, and b_hundredths from 0 to 100"
            )


class _InvertedIndex(NamedTuple):
    """Inverted index in which `starts[t]:starts[t + 1]` spans the (item, count) postings of `terms[t]`."""

    item_ids: pa.Array
    terms: pa.Array
    starts: np.ndarray
    items: np.ndarray
    repeats: np.ndarray


class _CorpusStatistics(NamedTuple):
    """The count of documents with any terms, the total term count, and each indexed term's IDF."""

    documents: int
    terms: int
    weights: np.ndarray


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int,
    bm25: Bm25Params = Bm25Params(),
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Return each item's top `k` documents scoring above 0: `item_id`, `rank`, `doc_id`, `score`.

    `items` must have `item_id` and `text` columns. Items are indexed in blocks whose texts and hits
    take at most `block_bytes` plus the size of one item, which bounds the broadcast and per-task
    heaps. Each block rescans the corpus; the block size does not affect the result.

    Ties go to the smaller `doc_id`. Null or empty texts have no terms, and long texts are not
    truncated. `docs` is not deduplicated; rows with a null id count towards the statistics but are
    never returned. Distinct texts sharing an `item_id`, including a null one, form a single item.
    Other columns are dropped, and the result is empty if either input is empty.
    """
    if k < 1 or block_bytes < 1:
        raise ValueError("k and block_bytes must be at least 1")
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    prepare_workers(spark)
    binary_text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    corpus = docs.select(F.col("doc_id").cast("long").alias("doc_id"), binary_text)

    item_texts = (
        items.select(F.struct("item_id").alias("item"), binary_text)
        .distinct()
        .checkpoint()
    )
    item_bytes = F.sum(F.octet_length("text")) + k * _HIT_BYTES
    sizes = item_texts.groupBy("item").agg(item_bytes.alias("bytes"))
    offsets = running_totals(
        sizes.withColumn("all", F.lit(0)), ["all"], ["item"], end=sizes.bytes
    )
    item_blocks = offsets.select(
        "item", F.floor((F.col("end") - F.col("bytes")) / block_bytes)
    )
    texts_with_block = item_texts.join(
        item_blocks.toDF("item", "block"), "item"
    ).checkpoint()
    block_ids = [
        row.block for row in texts_with_block.select("block").distinct().collect()
    ]

    rankings = [
        _rank_block(
            corpus, texts_with_block.filter(F.col("block") == block_id), k, bm25
        )
        for block_id in block_ids or [0]
    ]
    return reduce(DataFrame.union, rankings)


def _rank_block(
    corpus: DataFrame, block: DataFrame, k: int, bm25: Bm25Params
) -> DataFrame:
    """Rank documents for one item block, checkpointing so its broadcasts can be unpersisted."""
    sc = corpus.sparkSession.sparkContext
    items = block.select("item.item_id", "text")
    index = sc.broadcast(_build_inverted_index(items.toArrow()))
    statistics = sc.broadcast(_corpus_statistics(corpus, index))

    id_type = items.schema["item_id"].dataType.simpleString()
    hits = corpus.mapInArrow(
        partial(_partition_top_k, index, statistics, bm25, k),
        f"item_id {id_type}, doc_id bigint, score bigint",
    ).withColumn("merge", F.floor(F.spark_partition_id() / _HEAPS_PER_MERGE))
    for partition_cols in (["item_id", "merge"], ["item_id"]):
        rank_window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("score"), "doc_id"
        )
        hits = hits.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )
    ranking = hits.select("item_id", "rank", "doc_id", "score").checkpoint()
    index.unpersist()
    statistics.unpersist()
    return ranking


def _build_inverted_index(items: pa.Table) -> _InvertedIndex:
    encoded_ids = pc.dictionary_encode(
        items["item_id"].combine_chunks(), null_encoding="encode"
    )
    rows, terms = _tokenise_texts(items["text"])
    encoded_terms = terms.dictionary_encode()
    n_items = max(len(encoded_ids.dictionary), 1)
    pair_keys = (
        encoded_terms.indices.to_numpy().astype(np.int64) * n_items
        + encoded_ids.indices.to_numpy()[rows]
    )
    postings, term_freqs = np.unique(pair_keys, return_counts=True)
    starts = np.searchsorted(
        postings // n_items, np.arange(len(encoded_terms.dictionary) + 1)
    )
    return _InvertedIndex(
        encoded_ids.dictionary,
        encoded_terms.dictionary,
        starts,
        postings % n_items,
        term_freqs,
    )


def _corpus_statistics(
    corpus: DataFrame, index: Broadcast[_InvertedIndex]
) -> _CorpusStatistics:
    """Compute corpus-wide BM25 statistics. Each task emits at most one count per indexed term."""
    # One document frequency per term, followed by the document count and the total term count.
    n_counters = len(index.value.terms) + 2

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_counters, np.int64)
        for batch in batches:
            doc_lengths, _, term_ids, _ = _term_counts(batch["text"], index.value.terms)
            totals += np.bincount(term_ids, minlength=n_counters)
            totals[-2:] += np.count_nonzero(doc_lengths), doc_lengths.sum()
        yield pa.record_batch(
            {"counter": np.flatnonzero(totals), "total": totals[totals > 0]}
        )

    aggregated = (
        corpus.select("text")
        .mapInArrow(count_partition, "counter bigint, total bigint")
        .groupBy("counter")
        .agg(F.sum("total").alias("total"))
        .toArrow()
    )
    totals = np.zeros(n_counters, np.int64)
    totals[aggregated["counter"].to_numpy()] = aggregated["total"].to_numpy()
    *doc_freqs, n_docs, n_terms = totals.tolist()
    idf = [
        math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in doc_freqs
    ]
    return _CorpusStatistics(n_docs, n_terms, np.array(idf, np.int64))


def _partition_top_k(
    index: Broadcast[_InvertedIndex],
    statistics: Broadcast[_CorpusStatistics],
    bm25: Bm25Params,
    k: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each item's top `k` documents within one partition, using a min-heap per item."""
    item_ids = index.value.item_ids
    heaps: list[list[tuple[int, int]]] = [[] for _ in range(len(item_ids))]
    min_scores = np.ones(len(item_ids), np.int64)
    for batch in batches:
        batch = batch.drop_null()
        batch_scores = _score_texts(batch["text"], index.value, statistics.value, bm25)
        for doc_id, scores in zip(batch["doc_id"].to_pylist(), batch_scores):
            candidates = np.flatnonzero(scores >= min_scores)
            for item, score in zip(candidates.tolist(), scores[candidates].tolist()):
                heap = heaps[item]
                if len(heap) < k:
                    heapq.heappush(heap, (score, -doc_id))
                else:
                    heapq.heappushpop(heap, (score, -doc_id))
                    min_scores[item] = heap[0][0]
    hits = [
        (item, -neg_id, score)
        for item, heap in enumerate(heaps)
        for score, neg_id in heap
    ]
    items, doc_ids, scores = np.array(hits, np.int64).reshape(-1, 3).T
    yield pa.record_batch(
        {"item_id": item_ids.take(items), "doc_id": doc_ids, "score": scores}
    )


def _score_texts(
    texts: pa.Array,
    index: _InvertedIndex,
    statistics: _CorpusStatistics,
    bm25: Bm25Params,
) -> Iterator[np.ndarray]:
    """Yield each text's BM25 scores against all items, in input order."""
    doc_lengths, rows, term_ids, term_freqs = _term_counts(texts, index.terms)
    b = bm25.b_hundredths
    n_items = len(index.item_ids)
    # Use Python ints: on a large corpus the product overflows int64, although the quotient fits.
    scaled_lengths = (
        doc_lengths.astype(object)
        * (b * statistics.documents)
        // max(statistics.terms, 1)
    )
    length_norms = 100 - b + scaled_lengths.astype(np.int64)
    saturated_tf = (
        10**9 * term_freqs // (1000 * term_freqs + bm25.k1_tenths * length_norms[rows])
    )
    term_scores = statistics.weights[term_ids] * saturated_tf

    batch_size = max(_POSTINGS_PER_BATCH // max(len(index.items), n_items, 1), 1)
    for batch_start in range(0, len(texts), batch_size):
        batch_slice = slice(
            *np.searchsorted(rows, [batch_start, batch_start + batch_size])
        )
        starts = index.starts[term_ids[batch_slice]]
        sizes = index.starts[term_ids[batch_slice] + 1] - starts
        postings = np.arange(sizes.sum()) + np.repeat(
            starts - (np.cumsum(sizes) - sizes), sizes
        )
        flat_indices = (
            np.repeat((rows[batch_slice] - batch_start) * n_items, sizes)
            + index.items[postings]
        )
        scores = np.zeros(
            (min(batch_size, len(texts) - batch_start), n_items), np.int64
        )
        np.add.at(
            scores.ravel(),
            flat_indices,
            np.repeat(term_scores[batch_slice], sizes) * index.repeats[postings],
        )
        yield from scores


def _term_counts(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, ...]:
    """Return each text's token count, then row indices, ids and counts of in-vocabulary terms."""
    rows, terms = _tokenise_texts(texts)
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    vocab_size = max(len(vocabulary), 1)
    pair_keys, counts = np.unique(
        (rows * vocab_size + term_ids)[term_ids >= 0], return_counts=True
    )
    return (
        np.bincount(rows, minlength=len(texts)),
        pair_keys // vocab_size,
        pair_keys % vocab_size,
        counts,
    )


def _tokenise_texts(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Tokenise UTF-8 `texts` into parallel arrays of row indices and terms."""
    normalised = pa.array(
        [text.translate(_NORMALISATION_TABLE) for text in texts.to_pylist()],
        pa.large_binary(),
    )
    term_lists = pc.split_pattern(normalised, " ")
    terms = term_lists.flatten()
    non_empty = pc.greater(pc.binary_length(terms), 0)
    return pc.list_parent_indices(term_lists).filter(
        non_empty
    ).to_numpy(), terms.filter(non_empty)
