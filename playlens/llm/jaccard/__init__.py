"""Near-duplicate detection: an exact Jaccard similarity self-join on word shingles, using T-occurrence search.

:mod:`.shingles` builds the shingle sets, :mod:`.divide_skip` searches one shard's inverted index, :mod:`.shards` routes
each query to the shards that may contain a match, and :mod:`.join` groups the matches into connected components.
:mod:`.parity` prunes documents that provably cannot meet the threshold.
"""

from playlens.llm.jaccard.join import deduplicate, near_copy_groups
from playlens.llm.jaccard.shingles import Similarity

__all__ = ["Similarity", "deduplicate", "near_copy_groups"]
