"""Dense integer ids for users and songs, stored in lookup tables and applied with joins."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.operators.ordering import number_rows
from playlens.operators.skew import Salting, fits_broadcast, hash_join


class KeyDictionary:
    """Maps the distinct non-null values of ``key`` to zero-based ids, in code-point order for determinism.

    ``table`` holds the key, its id ``ix`` and its row count ``n_rows``. The job fails if an id
    overflows ``id_type``.
    """

    def __init__(self, rows: DataFrame, key: str, id_type: str = "int") -> None:
        key_counts = (
            rows.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count("*").alias("n_rows"))
        )
        overflow_error = F.raise_error(
            f"more distinct values of {key} than {id_type} ids can number"
        )
        ix = F.coalesce(F.col("ix").try_cast(id_type), overflow_error).alias("ix")
        self.key = key
        self.table = number_rows(key_counts, [key], "ix", start=0).select(
            key, ix, "n_rows"
        )

    def encode(self, rows: DataFrame, row_id: str, output_col: str) -> DataFrame:
        """Add the id of each row's key as ``output_col``. Rows whose key is not in the dictionary are dropped."""
        lookup = self.table.select(self.key, F.col("ix").alias(output_col))
        n_keys, avg_key_bytes = lookup.agg(
            F.count("*"), F.avg(F.octet_length(F.col(self.key).cast("string")))
        ).first()
        # The hash table stores each value twice: once as the key and once in the row.
        if fits_broadcast(n_keys, 2 * (avg_key_bytes or 0)):
            joined = rows.join(F.broadcast(lookup), self.key)
        else:
            salting = Salting.from_counts(self.table, self.key)
            joined = hash_join(
                salting.spread(rows, row_id),
                salting.copy(lookup),
                n_keys,
                salting.columns,
                "inner",
            )
        return joined.select(*rows.columns, output_col)


class RatingIds(NamedTuple):
    users: KeyDictionary
    songs: KeyDictionary

    @classmethod
    def of(cls, rows: DataFrame) -> RatingIds:
        return cls(KeyDictionary(rows, "user_id"), KeyDictionary(rows, "song"))

    def encode(self, ratings: DataFrame) -> DataFrame:
        """Add ``user_ix`` and ``song_ix``. Songs are encoded first so their long names can be pruned early if unused."""
        encoded = self.users.encode(
            self.songs.encode(ratings, "triplet_id", "song_ix"), "triplet_id", "user_ix"
        )
        return encoded.select(*ratings.columns, "user_ix", "song_ix")
