"""Tests for packing and encoding, compared with a naive best-two-fit and the reference tokenizer."""

from __future__ import annotations

import itertools
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from lapledger.llm import packing
from tests.comparing import assert_same_rows, create_df, collect_sorted_rows
from tests.llm.corpora import EDGE_CASE_ROWS


def reference_bin_packing(lengths, capacity):
    remaining, sequences = sorted(lengths, reverse=True), []
    while remaining:
        sequence = []
        for length in list(remaining):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                remaining.remove(length)
        available = capacity - sum(sequence[:-1])
        pairs = [
            pair
            for pair in itertools.combinations(remaining, 2)
            if sequence[-1] < sum(pair) <= available
        ]
        if pairs and len(sequence) > 1:
            remaining = sorted([*remaining, sequence.pop()], reverse=True)
            for length in max(pairs, key=lambda pair: (sum(pair), min(pair))):
                sequence.append(length)
                remaining.remove(length)
        sequences.append(Counter(sequence))
    return sequences


def expected_pieces(rows, tokenizer_file, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    pieces = []
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        boundaries = [0, *reversed(range(len(ids), 0, -capacity))]
        for piece, (start, stop) in enumerate(itertools.pairwise(boundaries)):
            pieces.append(
                (doc_id, piece, start, stop - start, ids[start:stop].tobytes())
            )
    return pieces


def sequence_sizes(packed):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = Counter()
    for sequence_id, offset, length in collect_sorted_rows(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    return list(token_counts.values())


@settings(max_examples=300, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 9), max_size=8))
def test_histogram_packing_matches_reference(counts):
    patterns = packing.best_two_fit(counts, 30)

    expanded = [
        pieces for pieces, num_sequences in patterns for _ in range(num_sequences)
    ]
    assert expanded == reference_bin_packing(Counter(counts).elements(), 30)


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert packing.best_two_fit({4: 2, 3: 4}, 10) == [
        ({4: 1, 3: 2}, 1),
        ({4: 1, 3: 2}, 1),
    ]


def test_pattern_count_does_not_grow_with_corpus_size():
    rng = random.Random(0)
    counts = {length: rng.randint(1, 10**11) // length for length in range(1, 256)}

    assert len(packing.best_two_fit(counts, 256)) < 4 * 256


@pytest.mark.parametrize("name", [packing.TOKENIZER_FILENAME, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(tokenizer_file, name):
    path = Path(tokenizer_file).with_name(name)
    rng = random.Random(5)
    fragments = [*"   \n\t\xa0\x1c\x85\u2003'sA1.é🏁", "the", "'ll", "\r\n", "  "]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(4000)]
    texts += ["a <|endoftext|> b", " " * 1_100_000 + "a"]
    # Pre-tokenizer splits depend on whether a character is a letter, a digit or whitespace.
    texts.append("".join(f"{chr(codepoint)}'s\n\n" for codepoint in range(0xD800)))
    tokenizer = Tokenizer.from_file(str(path))

    encoded = map(packing.make_text_encoder(path.read_bytes()), texts)

    assert [ids.tolist() for ids in encoded] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encoder_skips_tokens_unreachable_by_bpe_merges():
    # "b" and "c" merge first, so the ("ab", "c") merge never applies although "abc" is a token.
    merges = [("b", "c"), ("a", "b"), ("ab", "c")]
    tokens = [*sorted(pre_tokenizers.ByteLevel.alphabet()), "bc", "ab", "abc"]
    tokenizer = Tokenizer(
        models.BPE({token: n for n, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)

    ids = packing.make_text_encoder(tokenizer.to_str().encode())("abc")

    assert [tokens[n] for n in ids] == ["a", "bc"]


def test_job_packs_all_documents_with_high_utilisation(
    spark, sample_dir, tokenizer_file
):
    rows = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    expected = [
        (*p[:4], zlib.crc32(p[4])) for p in expected_pieces(rows, tokenizer_file, 1024)
    ]

    packed = packing.packed_pieces(spark, sample_dir)

    assert_same_rows(
        collect_sorted_rows(packed.drop("sequence_id", "offset")), expected
    )
    sizes = sequence_sizes(packed)
    assert max(sizes) <= 1024 and np.mean(sizes) > 0.99 * 1024


def test_edge_case_rows_round_trip_through_sequences(odd_docs, tokenizer_file):
    pieces = packing.tokenise_into_pieces(
        odd_docs, tokenizer_file, end_id=2, capacity=100
    )

    sequences = packing.assemble_sequences(packing.pack_pieces(pieces, 100)).collect()

    unpacked = [
        (doc_id, row.token_ids[4 * (stop - length) : 4 * stop])
        for row in sequences
        for doc_id, length, stop in zip(
            row.doc_ids, row.lengths, itertools.accumulate(row.lengths)
        )
    ]
    assert_same_rows(
        unpacked, [p[::4] for p in expected_pieces(EDGE_CASE_ROWS, tokenizer_file, 100)]
    )
    assert max(len(row.token_ids) for row in sequences) == 400


def test_skewed_piece_length_is_spread_across_partitions(cluster_like):
    pieces = create_df(
        cluster_like, "length int, offset string, row int", [(3, "theirs", 1)] * 3000
    )

    packed = packing.pack_pieces(pieces, 10)

    assert sequence_sizes(packed) == [9] * 1000
    assert (
        max(
            Counter(collect_sorted_rows(packed.select(F.spark_partition_id()))).values()
        )
        < 1600
    )


def test_handles_empty_input_and_rejects_invalid_lengths(
    spark, no_docs, tokenizer_file
):
    assert (
        collect_sorted_rows(
            packing.pack_pieces(
                packing.tokenise_into_pieces(no_docs, tokenizer_file, 2, 8), 8
            )
        )
        == []
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        packing.pack_pieces(create_df(spark, "length int", [(9,), (None,)]), 8)
