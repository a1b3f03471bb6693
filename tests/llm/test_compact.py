"""Round-trip tests for the compact encodings. All records are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapledger.llm import compact
from tests.llm.corpora import generate_text


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1), min_size=1).map(sorted))
def test_elias_fano_round_trip(values):
    encoded = compact.elias_fano_encode(np.array(values, np.uint64))

    assert compact.elias_fano_decode(encoded).tolist() == values


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.sort(np.random.default_rng(1).integers(0, 10_000 * 2**10, 10_000))

    assert 8 * len(compact.elias_fano_encode(values)) < 12.1 * len(values)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**63 - 1)))
def test_count_encoding_round_trip(counts):
    assert (
        compact.decode_counts(
            compact.encode_counts(np.array(counts, np.int64))
        ).tolist()
        == counts
    )


@pytest.mark.parametrize(
    "sample",
    [
        [],
        [b""] * 200,
        [b"same"] * 200,
        [generate_text(n, 50).encode() for n in range(200)],
    ],
)
def test_compression_round_trip_with_any_dictionary(sample):
    dictionary = compact.train_dictionary(sample)
    compressor = compact.make_compressor(dictionary)
    decompressor = compact.make_decompressor(dictionary)

    for record in (b"", bytes(range(256)), generate_text(999, 5_000).encode()):
        assert decompressor.decompress(compressor.compress(record)) == record
