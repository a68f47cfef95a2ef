"""Arrays of numbers as compact bytes, without loss.

The first bytes of all numbers are compressed together, then the second ones, and so on. That finds what the codec of a
shuffle misses: the unused high bytes of integers, and the similar exponents of floating-point numbers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_CODEC = "zstd"
_SIZE = np.dtype("<u4")


def compress_array(values: np.ndarray, dtype: type) -> bytes:
    """``values`` of any shape, flattened and taken as ``dtype``. No values take no bytes."""
    flat = np.ascontiguousarray(values, dtype).ravel()
    if not len(flat):
        return b""
    planes = [
        pa.compress(plane.copy(), _CODEC)
        for plane in flat.view(np.uint8).reshape(len(flat), -1).T
    ]
    return b"".join([np.array([len(flat), *map(len, planes)], _SIZE), *planes])


def decompress_array(packed: bytes | pa.Buffer | None, dtype: type) -> np.ndarray:
    """The flat array that :func:`pack` was given. Null counts as no values."""
    if not packed:
        return np.empty(0, dtype)
    header = np.frombuffer(packed, _SIZE, 1 + np.dtype(dtype).itemsize)
    (count, *sizes), rest = header.tolist(), memoryview(packed)[header.nbytes :]
    values = np.empty(count, dtype)
    for plane, size in zip(values.view(np.uint8).reshape(count, -1).T, sizes):
        plane[:], rest = (
            np.frombuffer(pa.decompress(rest[:size], count, _CODEC), np.uint8),
            rest[size:],
        )
    return values
