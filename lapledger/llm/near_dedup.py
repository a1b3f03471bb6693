"""Near-duplicate detection: group documents by the Hamming distance of their SimHash fingerprints.

Fingerprints are deduplicated, then bucketed by fuzzy blocking keys to generate candidate pairs.
Candidates are verified by exact Hamming distance, and the resulting edges are grouped into
connected components. Blocking produces no false negatives.

The keys come from the (23, 12) Golay code, a perfect code: every 23-bit word lies within three bits
of exactly one of 4,096 codewords. Decoding therefore maps similar words to the same 12-bit index,
unless they straddle a decoding boundary. A word on a boundary is also assigned the indices of its
one-bit neighbours, six in total including its own. Two words that differ in up to two bits have a
common neighbour, so they share an index (Berkovich and El-Qawasmeh, 2000).

Each fingerprint is split into three segments, and a key combines values from two or three of them.
A single index would put about 1/4,096 of the corpus in each bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lapledger.algorithms import BROADCAST_ROWS, connected_components
from lapledger.llm.common import prepare_workers
from lapledger.storage import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_HASHES_AT_ONCE = 2**15

# The generator polynomial of the Golay code, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11

# A key holds at most three indices, plus two bits for its layout id.
_KEY_BITS = 3 * _INDEX_BITS + 2

# Bit offset and width of each segment. Segments are zero-padded to a 23-bit word.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))

# Number of bit errors a key layout tolerates in each segment. None excludes the segment.
KeyLayout = tuple[int | None, int | None, int | None]


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    groups = near_duplicate_groups(documents, SHINGLE_WORDS, MAX_DISTANCE)
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and `component_id` of each row in `docs`.

    Two documents share an edge if their fingerprints differ in at most `max_distance` bits.
    `component_id` is the smallest non-null id in the connected component. Texts that are null or
    contain no words get fingerprint 0 and are matched like any other.

    Long texts are not truncated, and a tie in the SimHash majority vote leaves that bit 0.
    Duplicate rows are preserved, other columns are dropped, and empty input gives empty output.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    prepare_workers(spark)
    # Salt the join key to spread skewed fingerprints across all tasks. Each fingerprint's
    # component label is replicated once for each salt value among its rows.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    fingerprints = (
        docs.select(
            "doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")
        )
        .checkpoint()
        .withColumn("salt", F.pmod(F.hash("doc_id"), num_partitions))
    )
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.collect_set("salt").alias("salts")
    )
    roots = _with_component_roots(distinct_fingerprints.checkpoint(), max_distance)
    # Checkpoint the aggregate so the join gets its own shuffle and AQE can split skewed groups.
    components = (
        roots.groupBy("root").agg(F.min("first_id").alias("component_id")).checkpoint()
    )
    labels = roots.join(components, "root").withColumn("salt", F.explode("salts"))
    return fingerprints.join(labels, ["fingerprint", "salt"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id in each near-duplicate group.

    Groups match `near_duplicate_groups`. Null ids sort last, and only one row is kept on a tie.

    The texts are joined only against the keys of dropped or repeated rows. Those keys are broadcast
    when small enough, which avoids shuffling the texts. Otherwise a shuffle join is used.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prepare_workers(docs.sparkSession)
    # The row key distinguishes rows that share an id, and sorts by id with nulls last.
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    ).alias("identity")
    fingerprints = (
        docs.select(row_key, simhash(F.col("text"), shingle_words).alias("fingerprint"))
        .groupBy("identity", "fingerprint")
        .count()
        .checkpoint()
    )
    min_keys = fingerprints.groupBy("fingerprint").agg(
        F.min("identity").alias("identity")
    )
    canonical_keys = (
        _with_component_roots(min_keys.checkpoint(), max_distance)
        .groupBy("root")
        .agg(F.min("identity").alias("identity"))
    )
    is_canonical = F.col("root").isNotNull()
    duplicate_keys = (
        fingerprints.join(canonical_keys, "identity", "left")
        .filter(~is_canonical | (F.col("count") > 1))
        .select("identity", is_canonical.alias("stays"))
        .checkpoint()
    )
    repeated_keys = duplicate_keys.filter(F.col("stays"))
    num_duplicates, num_repeated = duplicate_keys.agg(
        F.count("*"), F.count_if("stays")
    ).first()
    if num_duplicates <= BROADCAST_ROWS:
        duplicate_keys = F.broadcast(duplicate_keys)
    if num_repeated <= BROADCAST_ROWS:
        repeated_keys = F.broadcast(repeated_keys)

    rows = docs.select(row_key, F.struct("*").alias("row"))
    deduplicated = rows.join(repeated_keys, "identity", "left_semi").dropDuplicates(
        ["identity"]
    )
    return (
        rows.join(duplicate_keys, "identity", "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def simhash(text: Column, shingle_words: int) -> Column:
    """Compute the SimHash fingerprint of `text` as a signed 64-bit integer (Charikar, 2002).

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, counting
    repeats. Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    `shingle_words` words forms a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def compute_simhash(content: bytes) -> int:
        words = content.lower().split()
        offsets = range(min(shingle_words, len(words)))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in offsets))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASHES_AT_ONCE):
            bits = np.unpackbits(hashes[start : start + _HASHES_AT_ONCE].view(np.uint8))
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(value.as_py() or b"") for value in texts], pa.int64()
        )

    return simhash_udf(text.cast("binary"))


def _with_component_roots(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add a `root` column identifying the connected component of each distinct `fingerprint`."""
    edges = find_near_duplicate_edges(fingerprints.select("fingerprint"), max_distance)
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    return fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, chunk_rows: int = 500
) -> DataFrame:
    """Return edges (`a`, `b`) connecting all distinct `fingerprints` at most `max_distance` apart.

    Fingerprints that share a blocking key form a tile and are compared pairwise. A hot key is split
    into chunks of about `chunk_rows` rows, with one tile per pair of chunks, so its work is spread
    across tasks without dropping candidates. Each task emits a spanning forest of its verified
    edges rather than all pairs.
    """
    spark = fingerprints.sparkSession
    ensure_checkpoint_dir(spark)
    prepare_workers(spark)
    layouts = key_layouts(max_distance)

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column(0).to_numpy()
            positions, keys = fuzzy_keys(members, layouts)
            yield pa.record_batch({"key": keys, "member": members[positions]})

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Compare each row with every earlier row in its tile, one lag at a time."""
        tiles = members = np.empty(0, np.int64)
        for batch in batches:
            in_last_tile = tiles == tiles[-1:]
            tiles = np.concatenate([tiles[in_last_tile], batch["tile"]])
            members = np.concatenate([members[in_last_tile], batch["member"]])
            rows = np.arange(len(tiles) - len(batch), len(tiles))
            lag = 0
            edges = []
            while rows.size:
                lag += 1
                rows = rows[(rows >= lag) & (tiles[rows - lag] == tiles[rows])]
                pairs = members[[rows - lag, rows]]
                distances = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
                edges.append(pairs[:, distances <= max_distance])
            yield pa.record_batch(list(_spanning_forest(np.hstack(edges))), ["a", "b"])

    # The chunk count does not affect correctness, so estimate it from a sample of about ten
    # fingerprints per chunk. An exact count would shuffle every key a second time.
    stride = max(chunk_rows // 10, 1)
    hot_keys = (
        fingerprints.filter(F.pmod(F.hash("fingerprint"), stride) == 0)
        .mapInArrow(generate_keys, "key bigint, member bigint")
        .groupBy("key")
        .agg(F.ceil(F.count("*") * stride / chunk_rows).alias("chunks"))
        .filter(F.col("chunks") > 1)
        .checkpoint()
    )
    if hot_keys.count() <= BROADCAST_ROWS:
        hot_keys = F.broadcast(hot_keys)

    num_chunks = F.coalesce("chunks", F.lit(1))
    chunk_id = F.pmod(F.xxhash64("member"), num_chunks)
    chunk_pair_id = F.least(chunk_id, "other") * num_chunks + F.greatest(
        chunk_id, "other"
    )
    # Repartition first: the input is small, but each fingerprint fans out to dozens of keys.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        fingerprints.repartition(num_partitions, "fingerprint")
        .mapInArrow(generate_keys, "key bigint, member bigint")
        .join(hot_keys, "key", "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_chunks - 1)))
        .select(F.shiftleft(chunk_pair_id, _KEY_BITS).bitwiseOR(F.col("key")), "member")
        .toDF("tile", "member")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(verify_candidates, "a bigint, b bigint")
    )


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Return edges from each node to its component's smallest node. Edge arrays are 2 x n."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def key_layouts(max_distance: int) -> list[KeyLayout]:
    """Return key layouts covering any distribution of `max_distance` bit errors across segments."""
    if not 0 <= max_distance <= 8:
        raise ValueError("max_distance must be between 0 and 8")
    if max_distance > 5:
        # At least one segment has at most two errors.
        return [(2, None, None), (None, 2, None), (None, None, 2)]
    if max_distance > 3:
        # At least two segments have at most two errors each.
        return [(2, 2, None), (None, 2, 2), (2, None, 2)]
    # Either an error-free segment precedes one with at most two errors, or each has exactly one.
    base_layouts: list[KeyLayout] = [(0, 2, None), (None, 0, 2), (2, None, 0)]
    return [*base_layouts, (1, 1, 1)] if max_distance == 3 else base_layouts


def fuzzy_keys(
    fingerprints: np.ndarray, layouts: list[KeyLayout]
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of positions in `fingerprints` and their blocking keys.

    When `layouts` is `key_layouts(d)`, fingerprints within Hamming distance `d` always share a key.
    At distance 3, each fingerprint has about 48 keys of 33 to 36 bits.
    """
    positions, keys = [], []
    for layout_id, layout in enumerate(layouts):
        position = np.arange(len(fingerprints))
        key = np.zeros(len(fingerprints), np.int64)
        for (offset, width), max_errors in zip(_SEGMENTS, layout):
            words = (fingerprints >> offset) & (2**width - 1)
            if max_errors == 0:
                key = (key << width) | words[position]
            elif max_errors:
                indices = _nearby_codeword_indices(words, max_errors)[position]
                row, slot = np.nonzero(indices >= 0)
                position = position[row]
                key = (key[row] << _INDEX_BITS) | indices[row, slot]
        positions.append(position)
        keys.append((key << 2) | layout_id)
    return np.concatenate(positions), np.concatenate(keys)


def _nearby_codeword_indices(words: np.ndarray, max_errors: int) -> np.ndarray:
    """Return up to six codeword indices per word, padded with -1.

    Words that differ in at most `max_errors` bits (1 or 2) share an index. Codewords on either side
    of a decoding boundary differ in seven bits, so one of them has even weight. For a single error,
    only the odd-weight side needs to probe across the boundary, which halves the number of indices.
    """
    flip_masks = np.array([0, *(1 << bit for bit in range(_WORD_BITS))])
    codewords = golay_decode(words[:, None] ^ flip_masks)
    if max_errors == 1:
        codewords = np.where(
            np.bitwise_count(codewords) % 2 == 0, codewords, codewords[:, :1]
        )
    indices = np.sort(codewords >> _CHECK_BITS)
    distinct = np.where(np.diff(indices, prepend=-1) > 0, indices, -1)
    return np.sort(distinct)[:, -6:]


def golay_decode(words: np.ndarray) -> np.ndarray:
    """Decode each 23-bit word to its nearest codeword, whose upper 12 bits are its index."""
    check_bits, error_patterns = _golay_tables()
    syndromes = check_bits[words >> _CHECK_BITS] ^ (words & (2**_CHECK_BITS - 1))
    return words ^ error_patterns[syndromes]


@cache
def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of check bits by index and error patterns (up to 3 bits) by syndrome."""

    def compute_remainders(words: np.ndarray) -> np.ndarray:
        for shift in reversed(range(_INDEX_BITS)):
            words = words ^ (
                ((words >> (_CHECK_BITS + shift)) & 1) * (_GENERATOR << shift)
            )
        return words

    bits = [1 << bit for bit in range(_WORD_BITS)]
    error_patterns = np.array(
        [sum(flipped) for n in range(4) for flipped in combinations(bits, n)]
    )
    check_bits = compute_remainders(np.arange(2**_INDEX_BITS) << _CHECK_BITS)
    return check_bits, error_patterns[np.argsort(compute_remainders(error_patterns))]
