"""Golomb-Rice coding of non-negative integers (Golomb coding with a power-of-two divisor).

Quotients are encoded in unary and remainders in binary. Storing them in separate sections takes no extra space and
allows vectorised encoding and decoding. Gaps between sorted random hashes follow a geometric distribution, for which
this code is nearly optimal.
"""

from __future__ import annotations

import math
import struct

import numpy as np

# Header fields: number of values, remainder width in bits.
_HEADER = "<IB"


def encode(values: np.ndarray) -> bytes:
    width = round(math.log2(max(values.mean() * math.log(2), 1))) if len(values) else 0
    remainders = [np.packbits((values & (1 << bit)) != 0) for bit in range(width)]
    unary_ends = ((values >> width) + 1).cumsum()
    quotients = np.zeros(unary_ends.max(initial=0), bool)
    quotients[unary_ends - 1] = True
    return b"".join(
        [struct.pack(_HEADER, len(values), width), *remainders, np.packbits(quotients)]
    )


def decode(encoded: bytes) -> np.ndarray:
    count, width = struct.unpack_from(_HEADER, encoded)
    body = np.frombuffer(encoded, np.uint8)[struct.calcsize(_HEADER) :]
    plane_bytes = math.ceil(count / 8)
    stop_positions = np.flatnonzero(
        np.unpackbits(body[width * plane_bytes :]).view(bool)
    )
    values = np.diff(stop_positions, prepend=-1) - 1
    for bit in reversed(range(width)):
        values <<= 1
        values |= np.unpackbits(
            body[bit * plane_bytes : (bit + 1) * plane_bytes], count=count
        )
    return values
