"""Deploy the full service from a raw listening log, with configurable database and table names."""

from __future__ import annotations

import re
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens import app
from playlens.functions.chance import DEFAULT_SEED
from playlens.functions.vectors import squared_distance
from playlens.operators.ingest import LengthLimits
from playlens.operators.model import RANK
from playlens.plans.inputs import read_ratings
from playlens.plans.loading import load_listen_log
from playlens.plans.sampling import DEVELOPMENT_SHARE, store_sample
from playlens.plans.training import retrain
from playlens.schemas import (
    REQUEST_HISTORY,
    SAMPLED_TRIPLETS,
    SONG_VECTORS,
    STARTUP_SONGS,
    TRIPLETS,
)
from playlens.sources.store import Store


@dataclass(frozen=True)
class StorageLayout:
    """Names of the service's two databases and three tables. In a file-based store, each database is a directory."""

    database: str = "music"
    sample_database: str = "music_sample"
    counts: str = TRIPLETS.name
    model: str = SONG_VECTORS.name
    history: str = REQUEST_HISTORY.name

    def __post_init__(self) -> None:
        if not all(
            re.fullmatch("[A-Za-z0-9][A-Za-z0-9_-]*", name) for name in astuple(self)
        ):
            raise ValueError(
                "a name begins with a letter or digit, and may go on with those, '_' and '-'"
            )
        if len(set(self.names().values())) < len(self.names()):
            raise ValueError(
                "the databases must differ, and so must the tables, or one would overwrite another"
            )

    def names(self) -> dict[str, str]:
        """Map logical table names to storage paths, for :meth:`playlens.sources.store.Store.name_tables`."""
        return {
            TRIPLETS.name: f"{self.database}/{self.counts}",
            SAMPLED_TRIPLETS.name: f"{self.sample_database}/{self.counts}",
            SONG_VECTORS.name: f"{self.database}/{self.model}",
            REQUEST_HISTORY.name: f"{self.database}/{self.history}",
        }


STAGING = StorageLayout(
    "staging", "staging_sample", counts="plays", model="factors", history="answers"
)


def deploy_from_listen_log(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    layout: StorageLayout = STAGING,
    limits: LengthLimits = LengthLimits(),
    share: float = DEVELOPMENT_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Load the raw log, sample it into a second database, train the model and serve the startup songs.

    The store persists ``layout``, so later jobs and the application use the same tables. Returns a per-song summary
    read back from those tables: loaded and sampled row counts, the first factor and, for startup songs, the distance
    to the last recommended song.
    """
    store = Store(spark, data_dir, store_dir)
    store.name_tables(layout.names())
    load_listen_log(store, limits)
    store_sample(store, share, seed)
    retrain(store, read_ratings(store))
    app.serve_requests(store, pause_seconds=0)
    return _summarize_deployment(store)


def _summarize_deployment(store: Store) -> DataFrame:
    loaded = store.read(TRIPLETS)
    sampled = store.read(SAMPLED_TRIPLETS)
    model = store.read(SONG_VECTORS)
    records = loaded.selectExpr("song", "true AS is_main").union(
        sampled.selectExpr("song", "false")
    )
    is_main = F.col("is_main")
    counts = records.groupBy("song").agg(
        F.count_if(is_main).alias("n_loaded"), F.count_if(~is_main).alias("n_sampled")
    )
    startup_history = store.read(REQUEST_HISTORY).join(
        store.source(STARTUP_SONGS), "song", "left_semi"
    )
    last_songs = startup_history.select(
        "song", F.try_element_at("songs", F.lit(-1)).alias("last_song")
    )
    last_song_vectors = last_songs.join(
        model.toDF("last_song", "last_vectors"), "last_song"
    )
    distance = squared_distance(F.col("vectors"), F.col("last_vectors"), RANK)
    summary = counts.join(model, "song").join(last_song_vectors, "song", "left")
    return summary.select(
        *counts.columns,
        F.col("vectors")[0].alias("factor"),
        distance.alias("last_distance"),
    )
