"""Distributed detection of duplicate hashes across blocks, shuffling only a few bytes per hash.

Each block truncates its hashes to fingerprints, sorts them, and sends them Golomb-coded to the owner of each range.
Owners respond with bitmaps of the duplicates (Sanders, Schlag and Müller, 2013). A block sends each fingerprint once,
with its count, so even a hot hash shared by a third of all rows does not overload its owner. There are no false
negatives; false positives occur when fingerprints collide.

The numbers of blocks and owners both grow with the corpus, so all-to-all messaging would grow quadratically. With many
owners, requests are therefore routed through relays. A relay merges the requests of a few senders for a wide range,
forwards them by subrange, and passes the responses back. The results do not depend on the route.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from xxhash import xxh3_64_intdigest

from playlens.llm import golomb
from playlens.llm.batches import sizes_to_offsets, run_starts
from playlens.session import parallelism

HASHES_PER_OWNER = 2_000_000

# Maximum number of messages sent by a single block or relay.
MAX_FAN_OUT = 512

# Extra fingerprint bits beyond log2 of the hash count. They limit each fingerprint's collision probability to 1 in 256.
SPARE_BITS = 8

# Counts are returned as grades: one-byte frequency buckets on a logarithmic scale.
_GRADES_PER_DOUBLING = 4

# A relay appears as ``owner`` in the requests it receives and as ``block`` in those it sends.
_QUESTIONS = "owner bigint, block bigint, gaps binary, repeats binary"
_ANSWERS = "block bigint, owner bigint, n_asked int, duplicates binary, grades binary"


@dataclass(frozen=True)
class Hop:
    """One routing step. Each range of ``span`` fingerprints has ``lanes`` receivers, and a sender uses one of them."""

    span: int
    lanes: int

    def questions(
        self,
        sender: int,
        routing_key: int,
        fingerprints: np.ndarray,
        counts: np.ndarray,
    ) -> pa.Table:
        """Build the requests for ``fingerprints``, which must be ascending. ``routing_key`` selects the lane."""
        requests = []
        for start, stop in pairwise(
            [*run_starts(fingerprints // self.span), len(fingerprints)]
        ):
            owner = (
                int(fingerprints[start]) // self.span * self.lanes
                + routing_key % self.lanes
            )
            gaps = golomb.encode(
                np.diff(fingerprints[start:stop], prepend=self.range_start(owner))
            )
            repeats = golomb.encode(counts[start:stop] - 1)
            requests.append(
                {"owner": owner, "block": sender, "gaps": gaps, "repeats": repeats}
            )
        return pa.Table.from_pylist(requests)

    def range_start(self, owner: int) -> int:
        return owner // self.lanes * self.span


@dataclass(frozen=True)
class Exchange:
    """Routes fingerprints of ``bits`` bits through ``hops``, the last of which delivers them to their owners."""

    bits: int
    hops: tuple[Hop, ...]

    @classmethod
    def sized_for(cls, spark: SparkSession, n_hashes: int) -> Exchange:
        """Create an exchange sized for ``n_hashes``.

        An estimate is enough: it affects only shuffle volume, memory use and the false positive rate.
        """
        bits = min(max(n_hashes.bit_length() + SPARE_BITS, 1), 62)
        n_owners = max(parallelism(spark), math.ceil(n_hashes / HASHES_PER_OWNER))
        n_hops = next(n for n in count(1) if MAX_FAN_OUT**n >= n_owners)
        fan_out = next(n for n in count(1) if n**n_hops >= n_owners)
        span = -(-(2**bits) // n_owners)
        return cls(
            bits,
            tuple(
                Hop(span * fan_out**hops_left, fan_out**hops_left)
                for hops_left in reversed(range(n_hops))
            ),
        )

    def answers(
        self, rows: DataFrame, get_hashes: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Return the responses for each ``block`` of ``rows``. ``get_hashes`` extracts a block's ``uint64`` hashes."""

        def build_requests(block: pa.Table) -> pa.Table:
            sender = block["block"][0].as_py()
            fingerprints, counts = np.unique(
                self._fingerprints(get_hashes(block)), return_counts=True
            )
            return self.hops[0].questions(
                sender, xxh3_64_intdigest(sender.to_bytes(8)), fingerprints, counts
            )

        return _resolve_requests(
            rows.groupBy("block").applyInArrow(build_requests, _QUESTIONS), self.hops
        )

    def grades(self, hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return the frequency grade of each hash in a block: 0 if unique, otherwise increasing with its count."""
        _, inverse = np.unique(self._fingerprints(hashes), return_inverse=True)
        return _extract_grades(responses)[inverse]

    def _fingerprints(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self.bits)).view(np.int64)


class _MergedRequests:
    """One receiver's requests, merged into distinct ``fingerprints`` (relative to its range start) and ``counts``."""

    def __init__(self, requests: pa.Table) -> None:
        requested = [
            golomb.decode(encoded).cumsum() for encoded in requests["gaps"].to_pylist()
        ]
        counts = np.concatenate(
            [golomb.decode(encoded) + 1 for encoded in requests["repeats"].to_pylist()]
        )
        self._questions = requests
        self._n_asked = np.array(
            [len(fingerprints) for fingerprints in requested], np.int32
        )
        self.fingerprints, self._which = np.unique(
            np.concatenate(requested), return_inverse=True
        )
        self.counts = np.bincount(self._which, counts).astype(np.int64)

    def answers(self, grades: np.ndarray) -> pa.Table:
        """Build one response per request from the grades of the merged fingerprints."""
        by_sender = np.split(grades[self._which], sizes_to_offsets(self._n_asked)[1:-1])
        return pa.table(
            {
                "block": self._questions["block"],
                "owner": self._questions["owner"],
                "n_asked": self._n_asked,
                "duplicates": [
                    np.packbits(sender_grades).tobytes() for sender_grades in by_sender
                ],
                "grades": [
                    sender_grades[sender_grades > 0].tobytes()
                    for sender_grades in by_sender
                ],
            }
        )


def _resolve_requests(requests: DataFrame, hops: Sequence[Hop]) -> DataFrame:
    """Return the responses to ``requests``, which are already addressed to the receivers of the first hop."""
    current_hop, *remaining_hops = hops
    if not remaining_hops:
        return requests.groupBy("owner").applyInArrow(_grade_fingerprints, _ANSWERS)

    def forward_requests(received: pa.Table) -> pa.Table:
        relay = received["owner"][0].as_py()
        merged = _MergedRequests(received)
        return remaining_hops[0].questions(
            relay,
            relay,
            current_hop.range_start(relay) + merged.fingerprints,
            merged.counts,
        )

    # Reuse one shuffle for both forwarding the requests and returning the responses.
    relay_requests = requests.repartition("owner")
    replies = _resolve_requests(
        relay_requests.groupBy("owner").applyInArrow(forward_requests, _QUESTIONS),
        remaining_hops,
    )
    pending_requests = relay_requests.toDF(*relay_requests.columns).groupBy("owner")
    return (
        replies.groupBy("block")
        .cogroup(pending_requests)
        .applyInArrow(_relay_responses, _ANSWERS)
    )


def _grade_fingerprints(received: pa.Table) -> pa.Table:
    merged = _MergedRequests(received)
    return merged.answers(
        (_GRADES_PER_DOUBLING * np.log2(merged.counts)).astype(np.uint8)
    )


def _relay_responses(replies: pa.Table, received: pa.Table) -> pa.Table:
    return _MergedRequests(received).answers(_extract_grades(replies))


def _extract_grades(responses: pa.Table) -> np.ndarray:
    """Decode the responses to one sender into grades, in ascending fingerprint order."""
    chunks = [np.zeros(0, np.uint8)]
    for response in responses.sort_by("owner").to_pylist():
        grades = np.unpackbits(
            np.frombuffer(response["duplicates"], np.uint8), count=response["n_asked"]
        )
        grades[grades == 1] = np.frombuffer(response["grades"], np.uint8)
        chunks.append(grades)
    return np.concatenate(chunks)
