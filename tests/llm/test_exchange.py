"""Test single-hop and multi-hop fingerprint exchanges against brute-force counts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from playlens.llm import exchange
from playlens.llm.blocks import cogroup_by_block
from playlens.llm.exchange import Exchange
from tests.support import get_physical_plan


@pytest.mark.parametrize(("fan_out", "n_hops"), [(25, 1), (5, 2), (3, 3)])
def test_quantized_counts_match_brute_force_for_each_hop_count(
    spark, monkeypatch, fan_out, n_hops
):
    monkeypatch.setattr(exchange, "HASHES_PER_OWNER", 120)
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", fan_out)
    rng = np.random.default_rng(1)
    hashes = rng.choice(rng.integers(2**64, size=2000, dtype=np.uint64), 3000)
    hashes[::3], hashes[1], hashes[2] = hashes[0], 0, 2**64 - 1
    hashes_df = spark.createDataFrame(
        pa.table(
            {"block": rng.integers(30, size=3000) << 16, "hash": hashes.view(np.int64)}
        )
    )
    hash_exchange = Exchange.sized_for(spark, len(hashes))
    blocks_read = spark.sparkContext.accumulator(0)
    assert len(hash_exchange.hops) == n_hops

    def extract_hashes(block):
        blocks_read.add(1)
        return block["hash"].to_numpy().view(np.uint64)

    def get_quantized_counts(responses, block):
        quantized_counts = hash_exchange.grades(
            block["hash"].to_numpy().view(np.uint64), responses
        ).astype(np.int64)
        return pa.table(
            {
                "hash": block["hash"],
                "grade": quantized_counts,
                "n_messages": [len(responses)] * len(block),
            }
        )

    result_df = cogroup_by_block(
        hash_exchange.answers(hashes_df, extract_hashes),
        hashes_df,
        get_quantized_counts,
        "hash bigint, grade bigint, n_messages bigint",
    )
    actual = result_df.collect()
    _, inverse, counts = np.unique(
        hashes >> (64 - hash_exchange.bits), return_inverse=True, return_counts=True
    )
    expected = zip(
        hashes.view(np.int64).tolist(),
        (int(4 * math.log2(count)) for count in counts[inverse]),
    )
    assert Counter(row[:2] for row in actual) == Counter(expected)
    assert max(row.n_messages for row in actual) <= fan_out
    assert (
        blocks_read.value == 30
        and get_physical_plan(result_df).count("ReusedExchange") >= n_hops - 1
    )


@pytest.mark.parametrize("n_hashes", [0, 10**6, 10**10, 2 * 10**13])
def test_fan_out_and_partition_size_are_bounded_for_any_corpus_size(spark, n_hashes):
    hash_exchange = Exchange.sized_for(spark, n_hashes)
    prev_span = 2**hash_exchange.bits
    for hop in hash_exchange.hops:
        assert prev_span <= exchange.MAX_FAN_OUT * hop.span
        assert (
            n_hashes * hop.span / 2**hash_exchange.bits / hop.lanes
            <= 1.01 * exchange.HASHES_PER_OWNER
        )
        prev_span = hop.span
    assert hash_exchange.hops[-1].lanes == 1
