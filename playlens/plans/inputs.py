"""Cleaned views of stored tables, used as inputs by multiple jobs."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from playlens import schemas
from playlens.operators import gate, listens, model, triplets
from playlens.sources.files import create_small_df
from playlens.sources.store import Store
from playlens.sources.tables import ParquetTable
from playlens.streaming.server import LiveModel

# Store directory that holds one marker subdirectory per full load of the play counts.
_LOADS = "loads"


class ModelMetadata(NamedTuple):
    """The rank of the served model, and whether the user factors come from the same training run."""

    rank: int = model.RANK
    users_match: bool = True

    def save(self, store: Store) -> None:
        store.table(schemas.MODEL_METADATA).replace(
            create_small_df(store.spark, [self], schemas.MODEL_METADATA.schema)
        )


def replace_play_counts(store: Store, records: DataFrame) -> None:
    """Overwrite the stored play counts, invalidating any merged totals based on the old ones."""
    store.table(schemas.TRIPLETS).replace(records)
    loads_dir = store.root / _LOADS
    (loads_dir / str(len(loads_dir.children()))).create()


def play_totals(store: Store) -> ParquetTable:
    """Return the table of current play counts plus merged listens. It is not written until the first merge."""
    spec = schemas.PLAY_TOTALS
    n_loads = len((store.root / _LOADS).children())
    return store.folder_table(
        replace(spec, name=f"{spec.name}_{n_loads}") if n_loads else spec
    )


def read_play_counts(store: Store) -> DataFrame:
    """Read the stored play counts or, once listens have been merged, the totals per user and song."""
    totals = play_totals(store)
    return (
        listens.as_triplets(totals.read())
        if totals.version()
        else store.read(schemas.TRIPLETS)
    )


def read_ratings(store: Store) -> DataFrame:
    """Read the play counts that are valid for model training."""
    totals = play_totals(store)
    return (
        listens.as_ratings(totals.read())
        if totals.version()
        else triplets.get_valid_ratings(store.read(schemas.TRIPLETS))
    )


def read_model_metadata(store: Store) -> ModelMetadata:
    """Read the last training run's metadata, falling back to the defaults for a model in the data directory."""
    table = store.table(schemas.MODEL_METADATA)
    row = table.read().first() if table.version() else None
    return ModelMetadata(*row) if row else ModelMetadata()


def model_rank(store: Store) -> int:
    """Return the number of factors in the served model."""
    return read_model_metadata(store).rank


def read_song_model(store: Store) -> DataFrame:
    """Read the stored song factors that are valid for serving."""
    return model.filter_servable(store.read(schemas.SONG_VECTORS), model_rank(store))


def user_model(store: Store) -> DataFrame:
    """Read the stored user factors that are valid for serving. Raise ``ValueError`` if they predate the song model."""
    rank, users_match = read_model_metadata(store)
    if not users_match:
        raise ValueError(
            "the stored user factors do not belong to the song model; train both with als_varied_start"
        )
    return model.filter_servable(store.read(schemas.USER_VECTORS), rank)


def create_live_model(store: Store) -> LiveModel:
    """Create a song model for serving that reloads when the stored model is replaced."""
    return LiveModel(
        store.table(schemas.SONG_VECTORS, required=True), lambda: model_rank(store)
    )


def requests(store: Store) -> DataFrame:
    """Read and decode the archived request messages."""
    return gate.decode(store.source(schemas.SONG_REQUESTS))
