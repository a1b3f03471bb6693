"""Tokenise documents and pack them into fixed-capacity sequences with best-two-fit bin packing.

Each sequence is filled greedily with the longest pieces that fit. Its shortest piece is then
replaced by two unpacked pieces if that leaves less unused space (Friesen and Langston, 1991).

The algorithm depends only on lengths, so pieces of equal length are interchangeable. It runs on a
length histogram, whose size is bounded by the capacity, and allocates a few slot ranges to each
length. Spark ranks the pieces within each length and assigns them to those slots. The result is
equivalent to packing the whole corpus in one pass, regardless of its size.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator, Mapping
from contextlib import suppress
from functools import cache, lru_cache
from itertools import islice, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from lapledger.llm.common import prepare_workers
from lapledger.storage import write_scratch_table

# Tokenizer filename, EOS token id appended to every document, and training sequence length.
TOKENIZER_FILENAME = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
SEQUENCE_TOKENS = 1024

# Token ids are stored as contiguous little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECES_PER_BATCH = 500

# Pre-tokenisation regex that a byte-level tokenizer applies before the BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"(?:'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"
)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences and a CRC of its token ids.

    The tokenizer is loaded from `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment
    variable.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )

    pieces_df = tokenise_into_pieces(
        documents, tokenizer_file, EOS_TOKEN_ID, SEQUENCE_TOKENS
    )
    checksummed_df = pieces_df.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return pack_pieces(checksummed_df, SEQUENCE_TOKENS)


def tokenise_into_pieces(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenise each document, append `end_id` and split into pieces of at most `capacity` tokens.

    Only documents longer than `capacity` are split, and only the first piece may be partial. Output
    columns are `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `token_ids` (encoded as `TOKEN_ID_DTYPE`). Null or empty text yields one piece containing only
    `end_id`. Duplicate rows each produce their own pieces, other columns are dropped, and empty
    input returns no rows.

    `tokenizer_file` is a `tokenizers` JSON file of a few megabytes, broadcast to the executors.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    prepare_workers(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_bytes()
    )

    def iter_pieces(texts: pa.Array) -> Iterator[tuple[int, int, bytes]]:
        encode = make_text_encoder(definition.value)
        for row_index, text in enumerate(texts):
            ids = np.append(encode(text.as_py()), end_id).astype(TOKEN_ID_DTYPE)
            stops = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
            for start, stop in pairwise([0, *stops]):
                yield row_index, start, ids[start:stop].tobytes()

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = iter_pieces(batch["text"])
            while chunk := list(islice(pieces, _PIECES_PER_BATCH)):
                row_indices, starts, token_ids = map(pa.array, zip(*chunk))
                doc_ids = batch["doc_id"].take(row_indices)
                yield pa.record_batch(
                    {"doc_id": doc_ids, "start": starts, "token_ids": token_ids}
                )

    doc_id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.select(
            "doc_id", F.make_valid_utf8(F.coalesce("text", F.lit(""))).alias("text")
        )
        .mapInArrow(
            tokenise_batches, f"doc_id {doc_id_type}, start bigint, token_ids binary"
        )
        .select(
            "doc_id",
            F.ceil(F.col("start") / capacity).cast("int").alias("piece"),
            "start",
            (F.octet_length("token_ids") / TOKEN_ID_DTYPE.itemsize)
            .cast("long")
            .alias("length"),
            "token_ids",
        )
    )


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence.

    Every `length` must be between 1 and `capacity`. Pieces in a sequence are contiguous from offset
    0. Sequence ids are unique but not consecutive. The result reads from a table created by
    `write_scratch_table` and is valid only while that table exists.

    Pieces of equal length, including duplicate rows, each get one of that length's slots. Existing
    `sequence_id` and `offset` columns are overwritten, and empty input returns no rows.
    """
    spark = pieces_df.sparkSession
    indexed_df = pieces_df.select(
        F.struct("*").alias("row"),
        "length",
        F.monotonically_increasing_id().alias("serial"),
    )
    staged_df = write_scratch_table(indexed_df, "pieces")

    length_counts = dict(
        staged_df.groupBy("length").count().limit(capacity + 1).collect()
    )
    if not length_counts.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"every length must be between 1 and {capacity}")
    length_counts.pop(capacity, None)
    patterns = best_two_fit(length_counts, capacity)
    # Safe to broadcast: the capacity bounds the number of patterns, and therefore the slot table.
    slots_df = F.broadcast(spark.createDataFrame(_build_slot_table(patterns)))

    # Lengths can be heavily skewed, so salt the window partitions used to rank the pieces.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    partial_pieces_df = staged_df.filter(F.col("length") < capacity).withColumn(
        "salt", F.pmod(F.hash("serial"), num_partitions)
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    salt_counts_df = (
        partial_pieces_df.groupBy("length", "salt")
        .count()
        .withColumn("up_to_part", running_count)
    )
    rank_in_salt = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("serial")
    )
    slot_index = F.col("rank") - F.col("first_rank")
    assigned_df = (
        partial_pieces_df.join(salt_counts_df, ["length", "salt"])
        .withColumn("rank", F.col("up_to_part") - rank_in_salt)
        .join(slots_df, "length")
        .filter((slot_index >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(
            "row",
            (
                F.col("first_sequence") + F.floor(slot_index / F.col("per_sequence"))
            ).alias("sequence_id"),
            (
                F.col("first_offset")
                + slot_index % F.col("per_sequence") * F.col("length")
            ).alias("offset"),
        )
    )
    # A full-length piece fills a sequence on its own, so it needs no shuffle.
    next_sequence_id = sum(pattern.sequences for pattern in patterns)
    full_pieces_df = staged_df.filter(F.col("length") == capacity).select(
        "row", F.col("serial") + next_sequence_id, F.lit(0)
    )
    row_with_position = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        assigned_df.union(full_pieces_df)
        .select(row_with_position.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate `pack_pieces` output into `token_ids`, `doc_ids` and `lengths` per sequence."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.reduce(
                "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


class PackingPattern(NamedTuple):
    """A sequence layout (piece count by length) and the number of sequences that use it."""

    pieces: dict[int, int]
    sequences: int


def best_two_fit(
    length_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Compute packing patterns for a histogram of piece lengths between 1 and `capacity`.

    Each pattern is repeated while the remaining pieces would lead to the same choices. This
    exhausts or at least halves the remaining count of some length, so the number of patterns is
    bounded by the capacity rather than by the number of pieces.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(length_counts)] = list(length_counts.values())
    patterns = []
    while remaining.any():
        greedy = np.zeros_like(remaining)
        free_space = capacity
        while len(
            candidate_lengths := np.flatnonzero((remaining - greedy)[: free_space + 1])
        ):
            length = candidate_lengths[-1]
            greedy[length] = min(remaining[length], free_space // length)
            free_space -= greedy[length] * length
        selected = _swap_shortest(greedy, free_space, unpacked=remaining - greedy)
        lengths = np.flatnonzero(selected)[::-1]
        num_sequences = (
            int(
                (
                    (remaining - np.maximum(greedy, selected))[lengths]
                    // selected[lengths]
                ).min()
            )
            + 1
        )
        remaining -= num_sequences * selected
        patterns.append(
            PackingPattern(
                dict(zip(lengths.tolist(), selected[lengths].tolist())), num_sequences
            )
        )
    return patterns


def _swap_shortest(
    selected: np.ndarray, free_space: int, unpacked: np.ndarray
) -> np.ndarray:
    """Swap the shortest selected piece for the best-fitting `unpacked` pair, if it fits better.

    A single-piece selection is unchanged. Ties go to the pair closest in length, which reserves
    short pieces for later gaps.
    """
    if selected.sum() < 2:
        return selected
    shortest = np.flatnonzero(selected)[0]
    for total in range(shortest + free_space, shortest, -1):
        shorter = np.arange(total // 2, 0, -1)
        is_available = (unpacked[shorter] > 0) & (
            unpacked[total - shorter] > (2 * shorter == total)
        )
        if is_available.any():
            first_length = shorter[is_available.argmax()]
            swapped = selected.copy()
            np.add.at(
                swapped, [shortest, first_length, total - first_length], [-1, 1, 1]
            )
            return swapped
    return selected


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build a lookup from length and rank range [`first_rank`, `end_rank`) to sequence slots."""
    columns = [
        "length",
        "first_rank",
        "end_rank",
        "per_sequence",
        "first_sequence",
        "first_offset",
    ]
    rows, next_ranks, sequence_id = [], {}, 0
    for pieces, num_sequences in patterns:
        offset = 0
        for length, count in pieces.items():
            first_rank = next_ranks.get(length, 0)
            next_ranks[length] = first_rank + count * num_sequences
            rows.append(
                (length, first_rank, next_ranks[length], count, sequence_id, offset)
            )
            offset += count * length
        sequence_id += num_sequences
    return pa.table(list(np.array(rows, np.int64).reshape(-1, len(columns)).T), columns)


@lru_cache(maxsize=1)
def make_text_encoder(definition: bytes) -> Callable[[str], np.ndarray]:
    """Build an encoder that returns the ids of `Tokenizer.encode` without adding special tokens.

    Plain byte-level BPE tokenizers use tiktoken, which produces the same ids several times faster.
    Anything tiktoken cannot handle falls back to the original tokenizer.
    """
    spec = json.loads(definition)
    added_tokens = [token["content"] for token in spec["added_tokens"]]
    ranks = _merge_ranks(spec)
    fast_encoder = ranks and tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens={},
    )

    @cache
    def load_tokenizer() -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(text: str) -> np.ndarray:
        if fast_encoder and not any(token in text for token in added_tokens):
            # tiktoken's regex fails on about a million consecutive whitespace characters.
            with suppress(ValueError):
                return fast_encoder.encode_to_numpy(text)
        return np.array(
            load_tokenizer().encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )

    return encode


def _merge_ranks(spec: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None if `spec` is not a tiktoken-compatible byte-level BPE.

    tiktoken merges any adjacent pair that forms a token, lowest id first. This matches the merge
    list only if the ids are in merge order and each merged token encodes to itself.
    """
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if not (
        spec["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in model
        and not any(map(model.get, unsupported_options))
    ):
        return None
    vocab = model["vocab"]
    alphabet = set(pre_tokenizers.ByteLevel.alphabet())
    # Merges are serialised as either pairs or space-separated strings.
    merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    merged = ["".join(merge) for merge in merges]
    if not alphabet <= vocab.keys() or any(
        vocab[a] >= vocab[b] for a, b in pairwise(merged)
    ):
        return None
    if any(
        len(tokens) != 1 for tokens in map(models.BPE(vocab, merges).tokenize, merged)
    ):
        return None
    # The vocabulary encodes unprintable bytes as consecutive code points starting at U+0100.
    unprintable = dict(
        enumerate((byte for byte in range(256) if chr(byte) not in alphabet), 256)
    )
    return {
        t.translate(unprintable).encode("latin-1"): vocab[t]
        for t in (*alphabet, *merged)
    }
