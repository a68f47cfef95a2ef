"""Prefilter rows that cannot match in a join, using a size-bounded Bloom filter over the other side's join keys."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each key sets a few bits in a single 64-bit word. These values give a false positive rate of about 3%.
BITS_PER_KEY = 4
KEYS_PER_WORD = 8

# The filter is broadcast, so its size is capped. Above this many keys per word, it is too saturated to be selective.
MAX_WORDS = 2**20
MAX_KEYS_PER_WORD = 32


def prefilter_by_keys(
    rows: DataFrame, table: DataFrame, n_table_rows: int, keys: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches in ``table`` on ``keys``. Key types must match."""
    if n_table_rows > MAX_WORDS * MAX_KEYS_PER_WORD:
        return rows, rows.limit(0)
    key_hash = F.xxhash64(*keys)
    n_words = min(max(math.ceil(n_table_rows / KEYS_PER_WORD), 1), MAX_WORDS)
    word_index = F.pmod(F.shiftright(key_hash, 6 * BITS_PER_KEY), F.lit(n_words))
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = table.groupBy(word_index.alias("sieve_no")).agg(
        F.bit_or(key_mask).alias("sieve_word")
    )
    joined = rows.join(
        F.broadcast(bloom_filter), word_index == F.col("sieve_no"), "left"
    )
    may_match = F.col("sieve_word").bitwiseAND(key_mask).eqNullSafe(key_mask)
    return joined.filter(may_match).select(rows.columns), joined.filter(
        ~may_match
    ).select(rows.columns)
