"""Lossless codecs for shuffle data: sorted integers, counts and small records."""

from __future__ import annotations

import struct
from collections.abc import Sequence

import numpy as np
import zstandard

# Elias-Fano header: value count, first value, and number of low bits stored per value.
_HEADER = struct.Struct("<IQB")

_DICTIONARY_BYTES = 2**19
_MIN_TRAINING_RECORDS = 100


def elias_fano_encode(values: np.ndarray) -> bytes:
    """Encode one or more non-decreasing uint64 `values` in about 2 + log2(mean gap) bits each.

    Low bits are stored verbatim, and high bits as unary-coded gaps (Elias, 1974; Fano, 1971).
    """
    base = int(values[0])
    offsets = values.astype("<u8") - base
    width = max(int(offsets[-1]) // len(offsets), 1).bit_length() - 1
    low = np.unpackbits(offsets.view(np.uint8).reshape(-1, 8), 1, width, "little")
    bit_positions = (offsets >> width).astype(np.intp) + np.arange(len(offsets))
    high = np.zeros(bit_positions[-1] + 1, np.uint8)
    high[bit_positions] = 1
    return (
        _HEADER.pack(len(offsets), base, width)
        + np.packbits(np.append(low, high)).tobytes()
    )


def elias_fano_decode(packed: bytes) -> np.ndarray:
    """Decode the output of `elias_fano_encode`."""
    size, base, width = _HEADER.unpack_from(packed)
    bits = np.unpackbits(np.frombuffer(packed, np.uint8, offset=_HEADER.size))
    low = np.zeros((size, 8), np.uint8)
    low[:, : (width + 7) // 8] = np.packbits(
        bits[: size * width].reshape(size, width), 1, "little"
    )
    high = np.flatnonzero(bits[size * width :].view(bool)) - np.arange(size)
    return (high.astype(np.uint64) << width) + low.view("<u8").ravel() + base


def encode_counts(counts: np.ndarray) -> bytes:
    """Compress mostly small `counts`, splitting them into byte planes to group the zero bytes."""
    return zstandard.compress(
        counts.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
    )


def decode_counts(packed: bytes) -> np.ndarray:
    """Decode the output of `encode_counts`."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1)
    return byte_planes.T.ravel().view("<i8")


def train_dictionary(records: Sequence[bytes]) -> bytes:
    """Train a Zstandard dictionary on `records`, for compressing similar records individually.

    Returns empty bytes if there is too little training data. Compression is lossless with any
    dictionary.
    """
    if len(records) < _MIN_TRAINING_RECORDS:
        return b""
    try:
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, list(records), k=200, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def make_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Create a Zstandard compressor for individual records, using `dictionary`."""
    return zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))


def make_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    """Create the decompressor that matches `make_compressor` for the same `dictionary`."""
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
