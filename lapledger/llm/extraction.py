"""Extract the main text of web pages by removing content repeated across pages of the same host.

1. Each page is parsed map-side into a token stream of tags and words. Scripts, styles and most
   attributes are dropped before the shuffle.
2. A suffix array is built over each host's concatenated streams. Adjacent suffixes from different
   pages with a common prefix of `min_tokens` form a repeat. Large hosts are split into shards of
   bounded size, and counts are aggregated across shards, so each page is compared with every page
   of its host regardless of the shard count. Most text occurs on only one page, so shards first
   exchange short fingerprints and then aggregate only the candidate duplicates (Sanders, Schlag
   and Müller, 2013). A fingerprint collision costs a few bytes but does not affect the counts.
3. Text blocks covered by repeats are removed as boilerplate, and unique text is kept.

Repetition alone gives both false positives and false negatives, so each has an extra check. An
article may be copied or quoted on other pages of its host. Unique text is therefore also used to
locate the host's article element, and repeats inside it are removed only if they look like part of
the template. Conversely, reader comments, rotating adverts and the menus of a single-page host
never repeat. Unique text is therefore removed if its markup identifies it as one of those, or if
boilerplate separates it from the article.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice, pairwise, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapledger.algorithms import skew_safe_left_join
from lapledger.llm import compact
from lapledger.llm.common import bounded_sample, prepare_workers
from lapledger.llm.html_blocks import Block, Element, Page, parse_page

# A window is `min_tokens` consecutive tokens, identified by a 64-bit hash key. Two keys are reserved:
# the first marks windows that cross a page boundary, and the second holds the total page count.
_CUT_OFF, _EVERY_PAGE = np.uint64(0), np.uint64(1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A host's windows are partitioned by key into buckets, each sized for this many full shards.
_SHARDS_PER_BUCKET = 8

# Training sample for the compression dictionary: number of pages, and leading bytes per page.
_SAMPLE_PAGES, _SAMPLE_BYTES = 1_000, 2**14

# Messages exchanged between shards and buckets. `ranks` index the shard's sorted distinct keys.
_WINDOW_LIST_SCHEMA = (
    "host long, shard long, bucket long, ranks binary, keys binary, counts binary"
)
_WINDOW_LIST_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(["host", "shard", "bucket"], pa.int64())
    | dict.fromkeys(["ranks", "keys", "counts"], pa.binary())
)

# Each shard emits one row per slot, plus a null-slot row with all its block coverage in `covers`.
_SLOT_STATS_SCHEMA = (
    "host long, shard long, slot long, words long, unique_words long, covers binary"
)
_SLOT_STATS_ARROW_SCHEMA = pa.schema(
    dict.fromkeys(["host", "shard", "slot", "words", "unique_words"], pa.int64())
    | {"covers": pa.binary()}
)

_MAIN_TEXT_ARROW_SCHEMA = pa.schema(
    {"text": pa.string(), "repeated_chars": pa.int64(), "marked_chars": pa.int64()}
)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the pages table and return each page's main text and removed character counts."""
    return extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))


@dataclass(frozen=True)
class BoilerplateRule:
    """Thresholds for classifying a block as boilerplate.

    A block is repeated if at least `min_cover` of its words are covered by sequences of
    `min_tokens` or more tokens that also occur on another page. To be removed, a paragraph of the
    article itself must also occur on at least `template_share` of the distinct pages and on no
    fewer than `template_pages`. A headline or inset (a styled element inside the article) must be
    in a template slot whose fraction of unique words is below `template_novelty`.
    """

    min_tokens: int = 8
    min_cover: float = 0.6
    template_share: float = 0.8
    template_pages: int = 4
    template_novelty: float = 0.1

    def __post_init__(self) -> None:
        if self.min_tokens < 1 or not 0 < self.min_cover <= 1:
            raise ValueError(
                "min_tokens must be at least 1, and min_cover above 0 and at most 1"
            )


class BlockCoverage(NamedTuple):
    """Word counts for a block: in total, in any repeat, and in repeats found on most pages."""

    words: int
    repeated: int
    pervasive: int


class WindowCounts(NamedTuple):
    """Window hash keys and the number of distinct pages containing each (document frequency)."""

    keys: np.ndarray
    counts: np.ndarray


class _TokenStream(NamedTuple):
    """Tokenised pages: each token's hash, page index and window key, and each block's word range."""

    tokens: np.ndarray
    page_of: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    stops: np.ndarray


@dataclass(frozen=True)
class _Shard:
    """The `rows` of one shard and the broadcast `dictionary` used to compress their pages."""

    rows: pa.Table
    dictionary: Broadcast[bytes]

    def __getitem__(self, column: str) -> int:
        return self.rows[column][0].as_py()

    @property
    def weight(self) -> int:
        """The count multiplier: 0 for an overflow shard, whose pages are counted elsewhere, else 1."""
        return int(self["shard"] < self["shards"])

    @property
    def sender(self) -> dict[str, int]:
        """The key columns that route a reply back to this shard."""
        return {"host": self["host"], "shard": self["shard"]}

    def records(self) -> tuple[list[bytes], pa.Array]:
        """Return the deduplicated page records in deterministic order, and each row's record index."""
        distinct_pages = pc.unique(self.rows["page"]).sort()
        decompress = compact.make_decompressor(self.dictionary.value).decompress
        return list(map(decompress, distinct_pages.to_pylist())), pc.index_in(
            self.rows["page"], distinct_pages
        )

    def read(self, min_tokens: int) -> tuple[Sequence[bytes], _TokenStream]:
        """Return the serialised structure of each distinct page, and their combined token stream."""
        structures, serialised_blocks = zip(
            *(record.split(b"\n", 1) for record in self.records()[0])
        )
        return structures, _tokenise_pages(serialised_blocks, min_tokens)

    def by_bucket(self, keys: np.ndarray) -> Iterator[tuple[dict[str, int], slice]]:
        """Range-partition sorted `keys`, yielding a routing key and slice per non-empty bucket."""
        buckets = (keys >> 32) * self["buckets"] >> 32
        boundaries = np.flatnonzero(
            np.diff(buckets.view(np.int64), prepend=-1, append=-1)
        )
        shard_key = self.sender
        for start, stop in pairwise(boundaries.tolist()):
            yield shard_key | {"bucket": int(buckets[start])}, slice(start, stop)


def extract_main_text(
    pages: DataFrame,
    rule: BoilerplateRule = BoilerplateRule(),
    shard_pages: int = 256,
    shard_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Return the `page_id`, `url`, main `text` and text length `n_chars` for each row of `pages`.

    `repeated_chars` counts characters removed as repeats, and `marked_chars` counts characters of
    unique text removed because of their markup or position. `shard_pages` and `shard_bytes` are
    approximate limits on the page count and HTML size of each shard of a host. They bound task
    memory and do not affect the result.

    Null or empty HTML produces empty text, and long pages are not truncated. Pages whose URL is
    null or has no host are grouped as one host. Duplicate rows each get a result, regardless of
    their ids, but identical pages do not count as repeats of each other. Other columns are dropped,
    and empty input produces empty output.
    """
    spark = pages.sparkSession
    prepare_workers(spark)
    keyed_pages = pages.select(
        "page_id",
        F.make_valid_utf8("url").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
        F.xxhash64(F.lower(F.regexp_substr("url", F.lit("(?<=://)[^/?#]+")))).alias(
            "host"
        ),
        F.xxhash64("page_id", "url", "html").alias("draw"),
        F.xxhash64("html").alias("version"),
    )
    shards_needed = F.greatest(
        F.count("*") / shard_pages, F.sum(F.octet_length("html")) / shard_bytes
    )
    host_bytes = F.sum(F.octet_length("html")) + 1
    # Allow at least four fingerprint values per byte of the host's HTML to keep collisions rare.
    host_sizing = keyed_pages.groupBy("host").agg(
        F.ceil(shards_needed).alias("shards"),
        F.ceil(host_bytes / (_SHARDS_PER_BUCKET * shard_bytes)).alias("buckets"),
        (F.ceil(F.log2(host_bytes)) + 2).alias("bits"),
    )
    version_sizing = keyed_pages.groupBy("host", "version").agg(
        F.ceil(shards_needed).alias("echoes"),
        F.pmod(F.min("draw"), F.ceil(shards_needed)).alias("first"),
    )
    sized_pages = skew_safe_left_join(
        keyed_pages,
        host_sizing.filter(F.col("shards") > 1),
        ["host"],
        spread=F.col("draw"),
    )
    sized_pages = skew_safe_left_join(
        sized_pages,
        version_sizing.filter(F.col("echoes") > 1),
        ["host", "version"],
        F.col("draw"),
    )

    html = F.make_valid_utf8("html")
    record_prefixes = keyed_pages.select(
        "draw", F.substring(_parse_to_records(html), 1, _SAMPLE_BYTES).alias("page")
    )
    sample = [
        bytes(row.page)
        for row in bounded_sample(record_prefixes, _SAMPLE_PAGES, "draw").collect()
    ]
    dictionary = spark.sparkContext.broadcast(compact.train_dictionary(sample))

    # Identical pages hash to the same shard and count once. A page with more copies than fit in a
    # shard is salted across overflow shards, numbered from `shards` up and excluded from counts.
    salt = F.zeroifnull(F.pmod(F.pmod("draw", "echoes") - F.col("first"), "echoes"))
    shard_id = F.pmod(F.xxhash64("page"), "shards") + salt * F.col("shards")
    shards = (
        sized_pages.withColumn("shards", F.coalesce("shards", F.lit(1)))
        .withColumn("page", _parse_to_records(html, dictionary))
        .select(
            "page_id",
            "url",
            "host",
            "shards",
            "buckets",
            "bits",
            shard_id.alias("shard"),
            "page",
        )
        .repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "host", "shard"
        )
        .groupBy("host", "shard")
    )

    def cogroup_with_shards(
        side_input: DataFrame, func: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        return shards.cogroup(side_input.groupBy("host", "shard")).applyInArrow(
            lambda rows, side_rows: func(rule, _Shard(rows, dictionary), side_rows),
            schema,
        )

    candidates = (
        shards.applyInArrow(
            lambda rows: _shard_fingerprints(rule, _Shard(rows, dictionary)),
            _WINDOW_LIST_SCHEMA,
        )
        .groupBy("host", "bucket")
        .applyInArrow(_find_host_candidates, _WINDOW_LIST_SCHEMA)
    )
    window_counts = cogroup_with_shards(
        candidates, _count_candidate_windows, _WINDOW_LIST_SCHEMA
    )
    repeats = window_counts.groupBy("host", "bucket").applyInArrow(
        _find_host_repeats, _WINDOW_LIST_SCHEMA
    )
    # A slot's window partition has one row per shard. Each coverage row gets its own partition.
    slot_window = Window.partitionBy(
        "host", "slot", F.when(F.col("slot").isNull(), F.col("shard"))
    )
    novelty = F.sum("unique_words").over(slot_window) / F.sum("words").over(slot_window)
    slot_stats = cogroup_with_shards(
        repeats, _compute_slot_stats, _SLOT_STATS_SCHEMA
    ).select("host", "shard", "slot", novelty.alias("novelty"), "covers")

    id_type = pages.schema["page_id"].dataType.simpleString()
    output_schema = f"page_id {id_type}, url string, text string, repeated_chars long, marked_chars long"
    return (
        cogroup_with_shards(slot_stats, _extract_shard, output_schema)
        .withColumn("n_chars", F.length("text").cast("long"))
        .select("page_id", "url", "text", "n_chars", "repeated_chars", "marked_chars")
    )


def _parse_to_records(
    html: Column, dictionary: Broadcast[bytes] | None = None
) -> Column:
    """Parse HTML into serialised page records, compressing them if `dictionary` is given."""

    @F.arrow_udf("binary")
    def parse_batch(html_batch: pa.Array) -> pa.Array:
        records = (_serialise_page(parse_page(page.as_py())) for page in html_batch)
        if dictionary is not None:
            records = map(compact.make_compressor(dictionary.value).compress, records)
        return pa.array(list(records), pa.binary())

    return parse_batch(html)


def _serialise_page(page: Page) -> bytes:
    """Serialise `page` as one JSON line of structure followed by its `_serialise_blocks` output."""
    structure = [
        page.elements,
        [(block.element, block.linked) for block in page.blocks],
    ]
    return (
        json.dumps(structure, separators=(",", ":")).encode()
        + b"\n"
        + _serialise_blocks(page)
    )


def _serialise_blocks(page: Page) -> bytes:
    """Serialise each block's markup and text, then the trailing markup, one value per line.

    None of these values contains a newline.
    """
    return "".join(
        [*(f"{b.markup}\n{b.text}\n" for b in page.blocks), page.ending]
    ).encode()


def _deserialise_page(record: bytes) -> Page:
    structure, *lines, trailing_markup = record.decode().split("\n")
    elements, block_metadata = json.loads(structure)
    blocks = map(Block, lines[::2], lines[1::2], *zip(*block_metadata))
    return Page(list(starmap(Element, elements)), list(blocks), trailing_markup)


def _block_slots(structure: bytes) -> list[int]:
    elements, block_metadata = json.loads(structure)
    slot_field = Element._fields.index("slot")
    return [elements[element_index][slot_field] for element_index, _ in block_metadata]


def _shard_fingerprints(rule: BoilerplateRule, shard: _Shard) -> pa.Table:
    """Return a shard's fingerprints (leading key bits) and starting rank for each bucket.

    Single-shard hosts produce no rows.
    """
    if shard["shards"] == 1:
        return _encode_window_lists([])
    keys = _distinct_keys(shard.read(rule.min_tokens)[1])
    fingerprints = keys >> 64 - shard["bits"]
    return _encode_window_lists(
        (routing_key, np.array([span.start]), fingerprints[span], None)
        for routing_key, span in shard.by_bucket(keys)
    )


def _find_host_candidates(bucket: pa.Table) -> pa.Table:
    """Return, per shard, the ranks of windows whose fingerprint occurs more than once in `bucket`."""
    fingerprints = _decode_list_column(bucket, "keys")
    sorted_fingerprints = np.sort(np.concatenate(fingerprints))
    duplicates = pa.array(
        sorted_fingerprints[1:][sorted_fingerprints[1:] == sorted_fingerprints[:-1]]
    )
    is_candidate = pc.is_in(pa.chunked_array(fingerprints), duplicates).to_numpy()
    return _encode_window_lists(
        (routing_key, int(start_rank[0]) + np.flatnonzero(mask), None, None)
        for routing_key, start_rank, mask in _split_replies(
            bucket, fingerprints, is_candidate
        )
    )


def _count_candidate_windows(
    rule: BoilerplateRule, shard: _Shard, suspects: pa.Table
) -> pa.Table:
    """Return full keys and page counts for windows that repeat in `shard` or may repeat across shards."""
    if shard["shards"] == 1:
        return _encode_window_lists([])
    keys, counts = _count_windows(shard.read(rule.min_tokens)[1], rule.min_tokens)
    is_candidate = counts >= 2
    is_candidate[_flatten_list_column(suspects, "ranks")] = True
    ranks, keys, counts = (
        np.flatnonzero(is_candidate),
        keys[is_candidate],
        counts[is_candidate] * shard.weight,
    )
    return _encode_window_lists(
        (routing_key, ranks[span], keys[span], counts[span])
        for routing_key, span in shard.by_bucket(keys)
    )


def _find_host_repeats(bucket: pa.Table) -> pa.Table:
    """Return, per shard, the ranks and host-wide counts of windows found on multiple pages."""
    keys = _decode_list_column(bucket, "keys")
    window_ids = pa.array(np.concatenate(keys)).dictionary_encode().indices.to_numpy()
    totals = np.bincount(window_ids, _flatten_list_column(bucket, "counts"))[window_ids]
    return _encode_window_lists(
        (routing_key, ranks[counts >= 2], None, counts[counts >= 2])
        for routing_key, ranks, counts in _split_replies(bucket, keys, totals)
    )


def _split_replies(
    bucket: pa.Table, keys: Sequence[np.ndarray], results: np.ndarray
) -> Iterator[tuple[dict[str, int], np.ndarray, np.ndarray]]:
    """Split the per-key `results` into one (routing key, ranks, results) tuple per row of `bucket`."""
    routing_keys = bucket.select(["host", "shard", "bucket"]).to_pylist()
    boundaries = np.cumsum([len(row_keys) for row_keys in keys[:-1]], dtype=np.intp)
    return zip(
        routing_keys,
        _decode_list_column(bucket, "ranks"),
        np.split(results, boundaries),
    )


def _encode_window_lists(window_lists: Iterable[tuple]) -> pa.Table:
    """Encode each (routing key, ranks, keys, counts) tuple as a row, skipping those with no ranks."""
    rows = [
        {
            **routing_key,
            "ranks": compact.elias_fano_encode(ranks),
            "keys": None if keys is None else compact.elias_fano_encode(keys),
            "counts": None if counts is None else compact.encode_counts(counts),
        }
        for routing_key, ranks, keys, counts in window_lists
        if len(ranks)
    ]
    return pa.Table.from_pylist(rows, _WINDOW_LIST_ARROW_SCHEMA)


def _decode_list_column(table: pa.Table, column: str) -> list[np.ndarray]:
    decode = compact.decode_counts if column == "counts" else compact.elias_fano_decode
    return list(map(decode, table[column].to_pylist()))


def _flatten_list_column(table: pa.Table, column: str) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, np.intp), *_decode_list_column(table, column)], dtype=np.intp
    )


def _compute_slot_stats(
    rule: BoilerplateRule, shard: _Shard, repeats: pa.Table
) -> pa.Table:
    """Compute a shard's block coverage and per-slot word counts from the host-wide `repeats`."""
    if shard["shards"] == 1:
        return _SLOT_STATS_ARROW_SCHEMA.empty_table()
    structures, stream = shard.read(rule.min_tokens)
    keys = _distinct_keys(stream)[_flatten_list_column(repeats, "ranks")]
    coverage = _compute_block_coverage(
        stream, rule, WindowCounts(keys, _flatten_list_column(repeats, "counts"))
    )
    slots = [slot for structure in structures for slot in _block_slots(structure)]
    shard_key = shard.sender
    rows = [
        shard_key | {"slot": slot, "words": words, "unique_words": unique_words}
        for slot, words, unique_words in _count_slot_words(
            slots, coverage * shard.weight
        )
    ]
    rows.append(shard_key | {"covers": compact.encode_counts(coverage.ravel())})
    return pa.Table.from_pylist(rows, _SLOT_STATS_ARROW_SCHEMA)


def _extract_shard(
    rule: BoilerplateRule, shard: _Shard, evidence: pa.Table
) -> pa.Table:
    rows, (records, record_indices) = shard.rows, shard.records()
    pages = list(map(_deserialise_page, records))
    coverage = None
    novelty = None
    if shard["shards"] > 1:
        coverage = compact.decode_counts(
            evidence["covers"].drop_null()[0].as_py()
        ).reshape(3, -1)
        slot_stats = evidence.select(["slot", "novelty"]).drop_null().to_pydict()
        coverage = _group_by_page(coverage, pages)
        novelty = dict(zip(slot_stats["slot"], slot_stats["novelty"]))
    texts = _extract_page_texts(pages, rule, coverage, novelty)
    result = pa.table(
        list(map(list, zip(*texts))), schema=_MAIN_TEXT_ARROW_SCHEMA
    ).take(record_indices)
    return result.add_column(0, "url", rows["url"]).add_column(
        0, "page_id", rows["page_id"]
    )


def _extract_page_texts(
    pages: Sequence[Page],
    rule: BoilerplateRule,
    coverage: list[list[BlockCoverage]] | None = None,
    novelty: dict[int, float] | None = None,
) -> Iterator[tuple[str, int, int]]:
    """Yield (text, repeated_chars, marked_chars) for each of a host's distinct `pages`.

    If `pages` is only a subset of the host, pass `coverage` and `novelty` computed host-wide.
    """
    if coverage is None:
        coverage = compute_repeat_coverage(pages, rule)
        slots = [
            page.elements[block.element].slot for page in pages for block in page.blocks
        ]
        coverage_matrix = (
            np.array([counts for page in coverage for counts in page]).reshape(-1, 3).T
        )
        novelty = {
            slot: unique / words
            for slot, words, unique in _count_slot_words(slots, coverage_matrix)
        }

    for page, page_coverage in zip(pages, coverage):
        repeated_mask = [
            counts.repeated >= rule.min_cover * counts.words for counts in page_coverage
        ]
        keep_mask = _select_content_blocks(
            page, page_coverage, repeated_mask, novelty, rule
        )
        removed_chars = [0, 0]
        for block, is_repeated, is_kept in zip(page.blocks, repeated_mask, keep_mask):
            removed_chars[is_repeated] += 0 if is_kept else len(block.text)
        text = " ".join(
            block.text for block, is_kept in zip(page.blocks, keep_mask) if is_kept
        )
        yield text, removed_chars[True], removed_chars[False]


def _count_slot_words(
    slots: Sequence[int], coverage: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Aggregate block coverage by slot into (slot, total words, non-repeated words) tuples."""
    distinct_slots, slot_indices = np.unique(slots, return_inverse=True)
    words, repeated_words = (
        np.bincount(slot_indices, row).astype(np.int64) for row in coverage[:2]
    )
    return zip(
        distinct_slots.tolist(), words.tolist(), (words - repeated_words).tolist()
    )


def compute_repeat_coverage(
    pages: Sequence[Page], rule: BoilerplateRule
) -> list[list[BlockCoverage]]:
    """Compute how much of each block is covered by repeats across `pages`, grouped by page."""
    stream = _tokenise_pages(list(map(_serialise_blocks, pages)), rule.min_tokens)
    return _group_by_page(
        _compute_block_coverage(stream, rule, _count_windows(stream, rule.min_tokens)),
        pages,
    )


def _group_by_page(
    coverage: np.ndarray, pages: Sequence[Page]
) -> list[list[BlockCoverage]]:
    block_coverage = map(BlockCoverage, *coverage.tolist())
    return [list(islice(block_coverage, len(page.blocks))) for page in pages]


def _compute_block_coverage(
    stream: _TokenStream, rule: BoilerplateRule, host_windows: WindowCounts
) -> np.ndarray:
    """Return a coverage matrix with one row per `BlockCoverage` field and one column per block."""
    keys, counts = host_windows
    is_shared = counts >= 2
    # Unmatched windows occur only on their own page, so index -1 maps them to a count of 1.
    key_indices = pc.index_in(
        np.append(stream.keys, _EVERY_PAGE), pa.array(keys[is_shared])
    ).fill_null(-1)
    page_counts = np.append(counts[is_shared], 1)[key_indices.to_numpy()]
    window_page_counts = page_counts[:-1]
    host_page_count = page_counts[-1]

    def count_covered_words(min_pages: float) -> np.ndarray:
        positions = np.arange(len(window_page_counts))
        covered_until = np.maximum.accumulate(
            (positions + rule.min_tokens) * (window_page_counts >= min_pages)
        )
        prefix_sums = np.concatenate([[0], np.cumsum(covered_until > positions)])
        return prefix_sums[stream.stops] - prefix_sums[stream.starts]

    template_threshold = max(rule.template_pages, rule.template_share * host_page_count)
    return np.stack(
        [
            stream.stops - stream.starts,
            count_covered_words(2),
            count_covered_words(template_threshold),
        ]
    )


def _tokenise_pages(pages: Sequence[bytes], min_tokens: int) -> _TokenStream:
    """Tokenise `pages`, given in `_serialise_blocks` format, into one concatenated stream."""
    # An empty line terminates each page. Its sentinel token is never part of a complete window.
    text = np.frombuffer(b"\n\n".join([*pages, bytes(8)]), np.uint8)
    token_ends = np.flatnonzero((text == ord(" ")) | (text == ord("\n")))
    tokens = _token_hashes(text, token_ends)
    line_stops = np.flatnonzero(text[token_ends] == ord("\n")) + 1
    page_stops = np.searchsorted(
        token_ends, np.cumsum([len(page) + 2 for page in pages])
    )
    page_indices = np.repeat(
        np.arange(len(pages), dtype=np.int32), np.diff(page_stops, prepend=0)
    )

    keys = np.zeros(len(tokens), np.uint64)
    for offset in range(min(min_tokens, len(tokens))):
        keys *= _HASH_MULTIPLIER
        keys[: len(keys) - offset] += tokens[offset:]
    keys[np.arange(min_tokens, len(keys) + min_tokens) >= page_stops[page_indices]] = (
        _CUT_OFF
    )

    # Every second line is either a block's text or a page terminator.
    starts, stops = line_stops[::2], line_stops[1::2]
    is_text = stops != page_stops[page_indices[starts]]
    return _TokenStream(tokens, page_indices, keys, starts[is_text], stops[is_text])


def _token_hashes(text: np.ndarray, token_ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each token in `text`, given the separator offsets in `token_ends`.

    Tokens are read in 8-byte chunks, so `text` must be padded by 8 bytes after the last token.
    """
    lengths = np.diff(token_ends, prepend=-1) - 1
    chunk_counts = (lengths >> 3) + 1
    chunk_stops = np.cumsum(chunk_counts)
    offsets = (
        np.arange(chunk_stops[-1]) - np.repeat(chunk_stops - chunk_counts, chunk_counts)
        << 3
    )
    uint64_view = np.ndarray(len(text) - 7, "<u8", text, strides=1)
    chunks = uint64_view[np.repeat(token_ends - lengths, chunk_counts) + offsets]
    # A sentinel bit marks the end of the token within its last chunk.
    end_bit = np.uint64(1) << ((lengths & 7) << 3).view(np.uint64)
    chunks[chunk_stops - 1] = chunks[chunk_stops - 1] & end_bit - 1 | end_bit
    # Mix each chunk with its offset using SplitMix64 (Steele, Lea and Flood, 2014).
    chunks += (offsets + 1).view(np.uint64) * _HASH_MULTIPLIER
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        chunks ^= chunks >> shift
        chunks *= multiplier
    chunks ^= chunks >> 31
    return np.diff(np.cumsum(chunks)[chunk_stops - 1], prepend=np.uint64(0))


def _distinct_keys(stream: _TokenStream) -> np.ndarray:
    """Return the same sorted keys as `_count_windows` without computing the counts."""
    keys = np.sort(np.append(stream.keys, [_CUT_OFF, _EVERY_PAGE]))
    return keys[1:][keys[1:] != keys[:-1]]


def _count_windows(stream: _TokenStream, min_tokens: int) -> WindowCounts:
    """Count the pages containing each distinct window of `stream`, in ascending key order."""
    codes = (
        pa.array(stream.tokens).dictionary_encode().indices.to_numpy().astype(np.int64)
    )
    # Give each page terminator a unique code so that repeats cannot cross page boundaries.
    terminators = np.flatnonzero(np.diff(stream.page_of, append=-1))
    codes[terminators] = len(codes) + np.arange(len(terminators))
    # Suffixes sharing a prefix of `min_tokens` are adjacent, and ordered by page within each group.
    order, is_new_prefix = suffix_array(codes, min_tokens)
    is_new_page = is_new_prefix | (np.diff(stream.page_of[order], prepend=-1) != 0)
    keys = stream.keys[order[is_new_prefix]]
    counts = np.bincount(np.cumsum(is_new_prefix)[is_new_page] - 1)
    is_complete = keys != _CUT_OFF
    keys, ranks = np.unique(
        np.append(keys[is_complete], _EVERY_PAGE), return_inverse=True
    )
    counts = np.bincount(ranks, np.append(counts[is_complete], len(terminators)))
    return WindowCounts(keys, counts.astype(np.int64))


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of `tokens` and a mask of suffixes that differ from their predecessor.

    Uses prefix doubling (Manber and Myers, 1993). Only the first `depth` tokens are compared, and
    ties are broken by position. This is enough to find every repeat of at least `depth` tokens,
    because a longer repeat is a chain of overlapping repeats of that length.
    """
    ranks = tokens.astype(np.int64) + 1
    prefix_length = 1
    while True:
        step = min(prefix_length, depth - prefix_length)
        keys = ranks * (ranks.max(initial=0) + 1)
        keys[: max(len(keys) - step, 0)] += ranks[step:]
        order = np.argsort(keys)
        is_new_prefix = np.diff(keys[order], prepend=-1) != 0
        ranks[order] = np.cumsum(is_new_prefix)
        prefix_length += step
        if prefix_length == depth or is_new_prefix.all():
            return (
                np.sort(ranks[order] * len(order) + order) % max(len(order), 1),
                is_new_prefix,
            )


def _select_content_blocks(
    page: Page,
    coverage: Sequence[BlockCoverage],
    repeated_mask: Sequence[bool],
    novelty: dict[int, float],
    rule: BoilerplateRule,
) -> list[bool]:
    """Return a mask of the main-text blocks. `novelty` maps each slot to its fraction of unique words."""
    elements, blocks = page.elements, page.blocks
    article = _find_article_element(page, coverage, novelty)
    article_wrapper = elements[article].furniture
    has_semantic_tag = elements[article].tag in ("article", "main")

    # An article may span several elements with the same slot. An inset is a styled element inside it.
    in_article, in_inset = [], []
    for index, element in enumerate(elements):
        parent_in_article = index > 0 and in_article[element.parent]
        in_article.append(parent_in_article or element.slot == elements[article].slot)
        in_inset.append(
            parent_in_article and (element.styled or in_inset[element.parent])
        )

    keep_mask = []
    template_indices = []
    body_indices = []
    for i, (block, counts) in enumerate(zip(blocks, coverage)):
        element = elements[block.element]
        is_unmarked = element.furniture in (0, article_wrapper)
        is_template_text = (
            repeated_mask[i] and novelty[element.slot] < rule.template_novelty
        )
        if in_article[block.element] and is_unmarked:
            body_indices.append(i)
            if (
                is_template_text
                and in_inset[block.element]
                or counts.pervasive >= rule.min_cover * counts.words
            ):
                template_indices.append(i)
            keep_mask.append(
                not (in_inset[block.element] and block.linked and element.tag != "h1")
            )
        else:
            is_boilerplate = (
                is_template_text
                if element.tag == "h1"
                else repeated_mask[i] or block.linked
            )
            keep_mask.append(is_unmarked and not is_boilerplate)

    # If most of the article repeats, treat the page as a near-duplicate and keep those blocks.
    if 2 * sum(coverage[i].words for i in template_indices) < sum(
        coverage[i].words for i in body_indices
    ):
        for i in template_indices:
            keep_mask[i] = False

    # Without an explicit <article> or <main> tag, extend the article to adjacent unique blocks.
    attached_mask = [in_article[block.element] for block in blocks]
    for scan_range in (range(1, len(blocks)), range(len(blocks) - 2, -1, -1)):
        for i in scan_range:
            neighbour = i - scan_range.step
            attached_mask[i] |= (
                not has_semantic_tag
                and attached_mask[neighbour]
                and keep_mask[neighbour]
            )
    headline_indices = [
        i for i, block in enumerate(blocks) if elements[block.element].tag == "h1"
    ]
    if not any(attached_mask[i] for i in headline_indices):
        for i in headline_indices:
            attached_mask[i] = True
    return [
        is_kept and is_attached
        for is_kept, is_attached in zip(keep_mask, attached_mask)
    ]


def _find_article_element(
    page: Page, coverage: Sequence[BlockCoverage], novelty: dict[int, float]
) -> int:
    """Return the index of the element whose paragraphs have the highest novelty-weighted word count.

    If that element is inside an `article`, return the enclosing `article` instead. Elements marked
    as boilerplate are skipped unless they contain the headline or `main`, as when the whole page is
    wrapped in a form or in a class like "sidebar-left".
    """
    elements = page.elements
    scores = Counter({0: 0.0})
    wrappers = {
        0,
        *(element.furniture for element in elements if element.tag in ("h1", "main")),
    }
    wrappers = {
        i
        for i in wrappers
        if elements[i].tag not in ("aside", "footer", "header", "nav")
    }
    for block, counts in zip(page.blocks, coverage):
        element = elements[block.element]
        if element.furniture in wrappers and not block.linked:
            is_paragraph = element.tag not in (
                "article",
                "body",
                "div",
                "main",
                "section",
                "td",
            )
            container = element.parent if is_paragraph else block.element
            # The smoothing constant lets word count decide when all pages are near-duplicates.
            scores[container] += counts.words * (novelty[element.slot] + 0.02)
    ancestor = container = max(scores, key=scores.get)
    while ancestor and elements[ancestor].tag != "article":
        ancestor = elements[ancestor].parent
    return (
        ancestor
        if ancestor and elements[ancestor].furniture == elements[container].furniture
        else container
    )
