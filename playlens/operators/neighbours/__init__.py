"""Exact top-k search over song vectors, without comparing every query with every song.

Spark partitions the catalogue into cells of bounded size and joins each query with the cells' bounding boxes
(:mod:`.cells`). It shuffles each query only to the cells that may contain a match (:mod:`.visits`) and merges
the per-cell results (:mod:`.index`). Python workers only rank songs within a single cell (:mod:`.block`).
"""

from playlens.operators.neighbours.index import SongIndex
from playlens.operators.neighbours.measures import Cosine, Distance, DotProduct

__all__ = ["Cosine", "Distance", "DotProduct", "SongIndex"]
