"""Compression of many narrow rows into one block, for shuffles where Spark's per-row overhead would dominate."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import zstandard

_compressor = zstandard.ZstdCompressor(level=1)
_decompressor = zstandard.ZstdDecompressor()


def pack_bytes(data: bytes) -> bytes:
    """Compress bytes with Zstandard."""
    return _compressor.compress(data)


def unpack_bytes(block: bytes) -> bytes:
    """Decompress a block produced by ``pack_bytes``."""
    return _decompressor.decompressobj().decompress(block)


def pack_integers(*columns: Sequence[int]) -> bytes:
    """Compress equal-length int64 columns one byte plane at a time, so unused high bytes take almost no space."""
    writer = _compressor.compressobj()
    chunks = []
    for column in columns:
        for plane in (
            np.ascontiguousarray(column, dtype="<i8").view(np.uint8).reshape(-1, 8).T
        ):
            chunks += writer.compress(plane.tobytes()), writer.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*chunks, writer.flush()])


def unpack_integers(block: bytes, num_columns: int) -> np.ndarray:
    """Decompress a block produced by ``pack_integers`` into an array with one row per input column."""
    planes = np.frombuffer(unpack_bytes(block), np.uint8).reshape(num_columns, 8, -1)
    values = np.empty((num_columns, planes.shape[2], 8), np.uint8)
    for byte_index in range(8):
        values[:, :, byte_index] = planes[:, byte_index]
    return values.view("<i8")[:, :, 0]
