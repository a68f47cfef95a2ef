"""Distance and similarity measures, with lower bounds for pruning bounding boxes.

A measure assigns each pair of vectors a *score*, which is reported, and a *cost*, where lower is better. Its
``bound`` is a lower bound on the costs in a box, expressed over the query's components ``x<j>`` and the box's
``low<j>``, ``high<j>`` and ``reach``. Bounds either sum their terms in the same order as scores or include a
tolerance, so that rounding error cannot push them above a true cost.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

COSINE_DECIMALS = 9

_ROUNDING_TOLERANCE = 1e-12
_UNDERFLOW_TOLERANCE = 1e-150


class Measure(ABC):
    """Base class for measures. ``queries`` and ``songs`` hold one vector per row, with ``songs`` sorted by name."""

    # Scores that differ by less than this may have equal costs.
    tie_width = 0.0

    # Whether the best matches lie far from the catalogue's centre rather than near the query.
    favours_outliers = False

    # Approximation factor. Values above 1 inflate the bounds and make the search approximate.
    slack = 1.0

    def scores(self, queries: np.ndarray, songs: np.ndarray) -> np.ndarray:
        """Score each query against the song in the same row."""
        return sum((queries * songs).T)

    def costs(self, scores: np.ndarray) -> np.ndarray:
        return -scores

    def as_product(
        self, queries: np.ndarray, songs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Transform the vectors so that their dot products rank each query's songs by cost, up to rounding error."""
        return queries, -songs

    def term_sizes(self, queries: np.ndarray, songs: np.ndarray) -> np.ndarray:
        """Bound the magnitude of the terms that can cancel in each query's :meth:`as_product` dot products.

        The rounding error of these terms remains after cancellation.
        """
        return abs(queries).sum(axis=1) * abs(songs).max()

    def squared_radius(self, costs: np.ndarray) -> np.ndarray:
        """Return the maximum squared distance from a query to any song within the given cost."""
        return np.full_like(costs, np.inf)

    @abstractmethod
    def bound(self, centre: Sequence[float]) -> Column:
        """Return a lower bound on the costs in a box. The box's ``reach`` is a radius measured from ``centre``."""


@dataclass(frozen=True)
class Distance(Measure):
    """Squared Euclidean distance, ranked in ascending order.

    A ``slack`` above 1 makes the search approximate and faster: the squared distance at each rank is then at most
    ``slack`` times that of the true neighbour at that rank. Reported distances are always exact.
    """

    slack: float = 1.0

    def scores(self, queries: np.ndarray, songs: np.ndarray) -> np.ndarray:
        return sum(np.square(queries - songs).T)

    def costs(self, scores: np.ndarray) -> np.ndarray:
        return scores

    def as_product(
        self, queries: np.ndarray, songs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return (
            np.c_[queries, np.ones(len(queries))],
            np.c_[-2 * songs, np.square(songs).sum(axis=1)],
        )

    def term_sizes(self, queries: np.ndarray, songs: np.ndarray) -> np.ndarray:
        """Bound the terms using the query's norm, since cancellation only occurs for songs with a similar norm."""
        return np.square(2 * queries).sum(axis=1)

    def squared_radius(self, costs: np.ndarray) -> np.ndarray:
        return costs

    def bound(self, centre: Sequence[float]) -> Column:
        axis_distance = "greatest(low{j} - x{j}, x{j} - high{j}, 0D)"
        return (
            _sum_over_components(f"{axis_distance} * {axis_distance}", len(centre))
            * self.slack
        )


class DotProduct(Measure):
    """Dot product, ranked in descending order."""

    favours_outliers = True

    def as_product(
        self, queries: np.ndarray, songs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Append a tie-breaking component that orders songs by name for zero queries, which score all songs equally."""
        return (
            np.c_[queries, ~queries.any(axis=1)],
            np.c_[-songs, np.arange(len(songs))],
        )

    def bound(self, centre: Sequence[float]) -> Column:
        """Return the tighter of the bounds from the box's best corner and the ball of radius ``reach`` at ``centre``."""
        box_bound = _sum_over_components(
            "x{j} * if(x{j} > 0, high{j}, low{j})", len(centre)
        )
        centre_score = sum(F.col(f"x{j}") * value for j, value in enumerate(centre))
        radius = F.col("reach") + _ROUNDING_TOLERANCE * math.hypot(*centre)
        ball_bound = (
            centre_score
            + sqrt_upper_bound(_sum_over_components("x{j} * x{j}", len(centre)))
            * radius
        )
        return -F.least(box_bound, ball_bound, F.lit(math.inf))


class Cosine(Measure):
    """Cosine similarity of unit vectors, in descending order. Ranking uses rounded scores so parallel vectors tie."""

    tie_width = 10.0**-COSINE_DECIMALS

    def costs(self, scores: np.ndarray) -> np.ndarray:
        return -np.round(scores, COSINE_DECIMALS)

    def squared_radius(self, costs: np.ndarray) -> np.ndarray:
        return 2 * (1 + costs + self.tie_width)

    def bound(self, centre: Sequence[float]) -> Column:
        return Distance().bound(centre) / 2 - 1 - self.tie_width


def sqrt_upper_bound(squared_length: Column) -> Column:
    """Return an upper bound on the square root, allowing for rounding error and underflow."""
    return F.sqrt(squared_length) * (1 + _ROUNDING_TOLERANCE) + _UNDERFLOW_TOLERANCE


def _sum_over_components(term_template: str, rank: int) -> Column:
    return F.expr(" + ".join(term_template.format(j=j) for j in range(rank)))
