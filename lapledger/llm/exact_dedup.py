"""Exact deduplication that shuffles compressed fingerprints instead of full texts.

1. Each partition (a sender) sorts its text fingerprints, splits them by hash range, and sends each
   Golomb-coded run to the owner of that range.
2. Each owner replies with a bitmap of the fingerprints it also received from another sender.
3. Rows flagged in the bitmap, and rows that collide within their partition, are duplicate
   candidates. Only candidates are shuffled and compared byte for byte. Other texts are not moved.

This is the single-shot Bloom filter of Sanders, Schlag and Müller (2013). Each distinct fingerprint
is sent once per partition, so large duplicate groups cause no skew on the owners. Python workers
receive only batches of fingerprints, never the text.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lapledger.llm.common import prepare_workers
from lapledger.storage import ensure_checkpoint_dir

# Target number of fingerprints in memory per sender or owner, at 8 bytes each.
_ROWS_PER_PEER = 4_000_000

# Schema of a sender-to-owner message, which covers `rows` input rows. Replies use the same schema.
_MESSAGE_SCHEMA = pa.schema(
    {
        "sender": pa.int32(),
        "owner": pa.int32(),
        "rows": pa.int64(),
        "code": pa.binary(),
        "repeated": pa.binary(),
    }
)

# Golomb code header: value count and remainder bit width.
_HEADER = struct.Struct("<IB")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical id, duplicate group size, keep flag and SHA-256 digest."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    return mark_exact_duplicates(documents).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"),
    )


def mark_exact_duplicates(docs: DataFrame, false_suspects: float = 0.001) -> DataFrame:
    """Group `docs` by byte-identical text and add `keep_id`, `group_size` and `kept` columns.

    Exactly one row per group is `kept`: the one with the largest `doc_id`, which becomes `keep_id`.
    Null ids sort lowest, and only one row is kept if several tie for the largest id. Null and empty
    texts form one group, and long texts are compared in full. Existing columns with these three
    names are overwritten, all others pass through, and empty input gives empty output.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    unique_docs, candidates = split_duplicate_candidates(docs, false_suspects)

    # `serial` distinguishes identical rows. Salting spreads a large group across all partitions to
    # avoid skew, and the group's result is replicated once per salt value in the group.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted_candidates = (
        candidates.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("serial")
        )
        .checkpoint()
        .withColumn("content", F.coalesce("row.text", F.lit("")).cast("binary"))
        .withColumn("salt", F.pmod(F.hash("serial"), num_partitions))
    )
    groups = (
        salted_candidates.groupBy("content")
        .agg(
            F.max(F.struct("row.doc_id", "serial")).alias("keeper"),
            F.count("*").alias("group_size"),
            F.collect_set("salt").alias("salts"),
        )
        .select("content", "keeper", "group_size", F.explode("salts").alias("salt"))
    )
    marked_row = (
        F.col("row")
        .withField("keep_id", F.col("keeper.doc_id"))
        .withField("group_size", F.col("group_size"))
        .withField("kept", F.col("serial") == F.col("keeper.serial"))
    )
    marked_candidates = salted_candidates.join(groups, ["content", "salt"]).select(
        marked_row.alias("row")
    )
    marked_unique_docs = unique_docs.withColumns(
        {
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1).cast("long"),
            "kept": F.lit(True),
        }
    )
    return marked_unique_docs.union(marked_candidates.select("row.*"))


def drop_exact_duplicates(docs: DataFrame, false_suspects: float = 0.001) -> DataFrame:
    """Return the rows of `docs` that `mark_exact_duplicates` keeps, with their columns unchanged.

    Duplicates are combined map-side first, so a large group is never shuffled to a single task.
    """
    unique_docs, candidates = split_duplicate_candidates(docs, false_suspects)
    deduped_candidates = candidates.groupBy(
        F.coalesce("text", F.lit("")).cast("binary")
    ).agg(F.max_by(F.struct("*"), F.struct("doc_id")).alias("row"))
    return unique_docs.union(deduped_candidates.select("row.*"))


def split_duplicate_candidates(
    docs: DataFrame, false_suspects: float
) -> tuple[DataFrame, DataFrame]:
    """Exchange fingerprints to split `docs` into provably unique rows and duplicate candidates.

    `false_suspects` is the false positive rate: the fraction of unique texts shuffled needlessly.
    Halving it costs one extra bit per fingerprint, and it never affects the deduplication result.
    `docs` is scanned three times, so materialise it first if it is expensive or nondeterministic.
    """
    if not 0 < false_suspects <= 1:
        raise ValueError("false_suspects must be above 0 and at most 1")
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    prepare_workers(spark)
    num_docs = docs.count()
    if not num_docs:
        return docs, docs

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_peers = max(num_partitions, math.ceil(num_docs / _ROWS_PER_PEER))
    range_size = min(
        math.ceil(num_docs / false_suspects / num_peers), 2**62 // num_peers
    )
    fingerprint = F.pmod(
        F.xxhash64(F.coalesce("text", F.lit(""))), range_size * num_peers
    )
    fingerprinted_docs = docs.select(
        F.struct("*").alias("row"), fingerprint.alias("fingerprint")
    )
    partitions = _PinnedPartitions(fingerprinted_docs.coalesce(num_peers))

    messages = (
        partitions.rows()
        .select("fingerprint")
        .mapInArrow(
            partial(_encode_fingerprint_messages, range_size),
            from_arrow_schema(_MESSAGE_SCHEMA),
        )
        .checkpoint()
    )
    # Zipping requires equal row counts per partition, so pad each sender's merged reply with nulls.
    # Checkpointing avoids running a second Python worker alongside the one that flags the rows.
    replies = (
        messages.repartition(num_peers, "owner")
        .groupBy("owner")
        .applyInArrow(_mark_shared_fingerprints, messages.schema)
        .repartitionById(partitions.count, "sender")
        .mapInArrow(partial(_merge_replies, range_size), "notice binary, rows bigint")
        .checkpoint()
        .withColumn("nth", F.explode(F.sequence(F.lit(1), "rows")))
        .select(F.when(F.col("nth") == 1, F.col("notice")).alias("notice"))
    )
    is_unique = F.arrow_udf(_flag_candidates, "boolean").asNondeterministic()(
        "fingerprint", "notice"
    )
    flagged_docs = partitions.rows_beside(replies).withColumn("unique", is_unique)

    def filter_rows(condition: Column) -> DataFrame:
        # Use a generator to block predicate pushdown: a downstream filter pushed below the UDF
        # could drop the row that carries the reply.
        return flagged_docs.select(F.inline(F.when(condition, F.array("row"))))

    return filter_rows(F.col("unique")), filter_rows(~F.col("unique"))


class _PinnedPartitions:
    """Fixes a DataFrame's partitioning so that each partition can later be zipped with its replies.

    Joining DataFrames requires a shuffle or a broadcast, but Spark's Java API can zip their RDDs
    without the rows leaving the JVM.
    """

    def __init__(self, df: DataFrame) -> None:
        self._frame = df
        self._rdd = df._jdf.javaRDD()
        self.count = self._rdd.getNumPartitions()

    def rows(self) -> DataFrame:
        """Return the rows as a DataFrame with the pinned partitioning."""
        return self._as_frame(self._rdd, self._frame._jdf.encoder())

    def rows_beside(self, other: DataFrame) -> DataFrame:
        """Zip the rows with `other`, which must have the same row count in each partition."""
        encoders = getattr(other.sparkSession._jvm, "org.apache.spark.sql.Encoders")
        tuple_encoder = encoders.tuple(self._frame._jdf.encoder(), other._jdf.encoder())
        return self._as_frame(
            self._rdd.zip(other._jdf.javaRDD()), tuple_encoder
        ).select("_1.*", "_2.*")

    def _as_frame(self, rdd: JavaObject, encoder: JavaObject) -> DataFrame:
        spark = self._frame.sparkSession
        return DataFrame(
            spark._jsparkSession.createDataset(rdd.rdd(), encoder).toDF(), spark
        )


def _encode_fingerprint_messages(
    owned: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build one message per owner, with a bitmap of the fingerprints duplicated in this partition."""
    all_fingerprints = pa.chunked_array(
        [batch["fingerprint"] for batch in batches], pa.int64()
    ).to_numpy()
    fingerprints, counts = np.unique(all_fingerprints, return_counts=True)
    owners, starts = np.unique(fingerprints // owned, return_index=True)
    runs = zip(np.split(fingerprints % owned, starts[1:]), np.split(counts, starts[1:]))
    messages = [
        {
            "sender": TaskContext.get().partitionId(),
            "owner": owner,
            "rows": int(run_counts.sum()),
            "code": golomb_encode(run),
            "repeated": np.packbits(run_counts > 1).tobytes(),
        }
        for owner, (run, run_counts) in zip(owners.tolist(), runs)
    ]
    yield pa.RecordBatch.from_pylist(messages, _MESSAGE_SCHEMA)


def _mark_shared_fingerprints(messages: pa.Table) -> pa.Table:
    """Update the bitmaps in one owner's messages to flag fingerprints sent by multiple senders."""
    runs = [golomb_decode(encoded) for encoded in messages["code"].to_pylist()]
    _, inverse, sender_counts = np.unique(
        np.concatenate(runs), return_inverse=True, return_counts=True
    )
    shared_masks = np.split(
        sender_counts[inverse] > 1, np.cumsum([len(run) for run in runs])[:-1]
    )
    bitmaps = [
        (np.packbits(mask) | np.frombuffer(local_bitmap, np.uint8)).tobytes()
        for mask, local_bitmap in zip(shared_masks, messages["repeated"].to_pylist())
    ]
    return messages.drop_columns("repeated").append_column(
        "repeated", pa.array(bitmaps)
    )


def _merge_replies(
    owned: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge the replies to one sender into its sorted unique fingerprints and its row count."""
    unique_runs, num_rows = [], 0
    for reply in (reply for batch in batches for reply in batch.to_pylist()):
        run = golomb_decode(reply["code"]) + reply["owner"] * owned
        duplicate_mask = np.unpackbits(
            np.frombuffer(reply["repeated"], np.uint8), count=len(run)
        )
        unique_runs.append(run[duplicate_mask == 0])
        num_rows += reply["rows"]
    if num_rows:
        payload = np.sort(np.concatenate(unique_runs)).tobytes()
        yield pa.record_batch({"notice": [payload], "rows": [num_rows]})


def _flag_candidates(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Flag unique rows by fingerprint rather than position, so row order may differ on a rerun."""
    unique_fingerprints = None
    for fingerprints, replies in batches:
        if unique_fingerprints is None:
            unique_fingerprints = np.frombuffer(replies[0].as_py(), np.int64)
        values = fingerprints.to_numpy()
        yield pa.array(
            unique_fingerprints.searchsorted(values, "right")
            > unique_fingerprints.searchsorted(values, "left")
        )


def golomb_encode(values: np.ndarray) -> bytes:
    """Encode ascending, non-negative `values` with Golomb-Rice coding (a power-of-two divisor).

    Gaps between uniformly distributed values are geometric, so this takes about
    log2(mean gap) + 1.5 bits per value. All remainders are stored before the unary quotients, so
    both encoding and decoding are vectorised.
    """
    gaps = np.diff(values, prepend=0)
    width = int(math.log2(max(gaps.mean(), 1))) if len(gaps) else 0
    remainders = [((gaps >> bit) & 1).astype(bool) for bit in range(width)]
    end_offsets = np.cumsum((gaps >> width) + 1)
    quotients = np.zeros(end_offsets.max(initial=0), bool)
    quotients[end_offsets - 1] = True
    bits = np.packbits(np.concatenate([*remainders, quotients]))
    return _HEADER.pack(len(gaps), width) + bits.tobytes()


def golomb_decode(encoded: bytes) -> np.ndarray:
    """Decode the output of `golomb_encode`."""
    count, width = _HEADER.unpack_from(encoded)
    bits = np.unpackbits(np.frombuffer(encoded, np.uint8, offset=_HEADER.size))
    gaps = (np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1) << width
    for bit, plane in enumerate(bits[: count * width].reshape(width, count)):
        gaps |= plane.astype(np.int64) << bit
    return np.cumsum(gaps)


# DuckDB reference query that the tests compare the job's output against.
EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))"""
