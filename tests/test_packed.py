"""Tests that numeric array compression is lossless and reduces size."""

import numpy as np
import pytest

from playlens.functions.packed import compress_array, decompress_array


@pytest.mark.parametrize(
    "values",
    [
        np.empty(0),
        np.array([np.nan, -np.inf, -0.0, 5e-324]),
        np.array([-(2**63), 2**63 - 1]),
        np.arange(12, dtype=np.int32).reshape(3, 4).T,
    ],
)
def test_compression_round_trip_is_lossless(values):
    assert (
        decompress_array(compress_array(values, values.dtype), values.dtype).tobytes()
        == values.tobytes()
    )


def test_compression_reduces_size_of_random_factors():
    factors = np.random.default_rng(1).normal(size=10_000)
    assert len(compress_array(factors, np.float64)) < 0.9 * factors.nbytes
