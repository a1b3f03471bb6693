"""Test SimHash near-duplicate groups against brute-force pairwise fingerprint comparison."""

from __future__ import annotations

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from lapledger.llm import near_dedup
from tests.comparing import assert_same_rows, create_df, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text
from tests.plans import count_shuffled_rows


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64(" ".join(s).encode(), seed=42).intdigest() for s in shingles]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    return sum(
        1 << bit
        for bit, votes in enumerate(bits.sum(axis=0))
        if 2 * votes > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_pairs(fingerprints):
    pairs = itertools.combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= 3]


def brute_force_dedup(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    distinct = {value for _, value in fingerprints}
    components = reference_connected_components(
        distinct, find_near_duplicate_pairs(distinct)
    )
    return [
        (
            n,
            fingerprint,
            min(
                (
                    m
                    for m, v in fingerprints
                    if v in components[fingerprint] and m is not None
                ),
                default=None,
            ),
        )
        for n, fingerprint in fingerprints
    ]


def assert_share_a_key(left, right, distance):
    layouts = near_dedup.key_layouts(distance)
    (left_rows, left_keys), (right_rows, right_keys) = (
        near_dedup.fuzzy_keys(fingerprints.view(np.int64), layouts)
        for fingerprints in (left, right)
    )
    shared_keys = np.intersect1d(
        left_rows << 40 | left_keys, right_rows << 40 | right_keys, True
    )
    assert set((shared_keys >> 40).tolist()) == set(range(len(left)))


def test_golay_decode_finds_codeword_within_three_bits():
    words = np.random.default_rng(0).integers(2**23, size=100_000)

    decoded = near_dedup.golay_decode(words)

    assert np.bitwise_count(words ^ decoded).max() == 3
    assert len(set(decoded.tolist())) == 4096
    assert set(np.bitwise_count(decoded).tolist()) == {0, 7, 8, 11, 12, 15, 16, 23}


def test_fingerprints_within_hamming_distance_three_share_a_key():
    flipped_bits = itertools.chain(
        *(itertools.combinations(range(64), n) for n in range(4))
    )
    flip_masks = np.array(
        [sum(1 << bit for bit in bits) for bits in flipped_bits], np.uint64
    )
    fingerprints = np.random.default_rng(1).integers(
        2**64, size=len(flip_masks), dtype=np.uint64
    )

    assert_share_a_key(fingerprints, fingerprints ^ flip_masks, 3)


@pytest.mark.parametrize("distance", range(9))
def test_fingerprints_at_configured_hamming_distance_share_a_key(distance):
    rng = random.Random(distance)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), distance)) for _ in range(2000)
    ]
    fingerprints = np.array([rng.getrandbits(64) for _ in flip_masks], np.uint64)

    assert_share_a_key(
        fingerprints, fingerprints ^ np.array(flip_masks, np.uint64), distance
    )


def test_finds_edges_when_tile_spans_multiple_arrow_batches(cluster_like):
    cluster_like.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    fingerprints = {0, 0b111, 0b111111, 0b1111 << 30, -1, -8}
    fingerprints_df = create_df(
        cluster_like, "fingerprint bigint", [(value,) for value in fingerprints]
    )

    edges = collect_sorted_rows(
        near_dedup.find_near_duplicate_edges(fingerprints_df, 3)
    )

    assert set(edges) == {(0b111, 0), (0b111111, 0b111), (-1, -8)}


def test_chunking_skewed_keys_preserves_connected_components(spark):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) - 2**63 for _ in range(2)]
    flipped_bits = (rng.sample(range(0, 63, 3), rng.randint(0, 6)) for _ in range(500))
    fingerprints = {
        rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in flipped_bits
    }
    fingerprints_df = create_df(
        spark, "fingerprint bigint", [(value,) for value in fingerprints]
    )

    edges = collect_sorted_rows(
        near_dedup.find_near_duplicate_edges(fingerprints_df, 3, chunk_rows=20)
    )

    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    assert len(edges) < len(find_near_duplicate_pairs(fingerprints))


def test_job_matches_brute_force(spark, sample_dir, tmp_path):
    rows = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    # Each text is slightly shorter than the previous one, forming chains of near-duplicates.
    rows += [
        (10**6 + n * 37 % 101, generate_text(n % 2, 900)[20 * n :]) for n in range(100)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (n, f"{value:016x}", component)
        for n, value, component in brute_force_dedup(rows)
    ]

    assert_same_rows(
        collect_sorted_rows(near_dedup.near_duplicates(spark, str(tmp_path))), expected
    )
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})


def test_groups_edge_case_rows_and_keeps_one_per_group(odd_docs):
    groups = collect_sorted_rows(near_dedup.near_duplicate_groups(odd_docs))
    deduplicated_df = near_dedup.drop_near_duplicates(odd_docs)

    assert_same_rows(
        [(n, value % 2**64, c) for n, value, c in groups],
        brute_force_dedup(EDGE_CASE_ROWS),
    )
    assert [n for (n,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        -7,
        1,
        4,
        5,
        6,
        6,
        9,
        None,
    ]
    assert deduplicated_df.dtypes == odd_docs.dtypes


@pytest.mark.parametrize("broadcast_rows", [100, 0])
def test_shuffles_text_only_when_duplicates_exceed_broadcast_limit(
    cluster_like, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(near_dedup, "BROADCAST_ROWS", broadcast_rows)
    originals = [
        *((n, generate_text(n, 30)) for n in range(200)),
        (None, generate_text(200, 30)),
    ]
    duplicates = [(1000 + n, text.upper()) for n, text in originals[:20]]
    docs = documents(
        cluster_like, [*originals, *duplicates, *originals[-2:], duplicates[0]]
    )

    deduplicated_df = near_dedup.drop_near_duplicates(docs)

    assert_same_rows(collect_sorted_rows(deduplicated_df, "doc_id", "text"), originals)
    assert (sum(count_shuffled_rows(deduplicated_df)) <= 4) == bool(broadcast_rows)


def test_empty_input_returns_no_groups(no_docs):
    assert collect_sorted_rows(near_dedup.near_duplicate_groups(no_docs)) == []
    assert collect_sorted_rows(near_dedup.drop_near_duplicates(no_docs)) == []
