"""Random sampling and splitting jobs. Results are deterministic for a given ``seed``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.functions.chance import DEFAULT_SEED
from playlens.operators import sampling
from playlens.plans.inputs import read_play_counts
from playlens.schemas import LISTEN_LINES, SAMPLED_TRIPLETS, SONG_VECTORS
from playlens.sources.store import Store

DEVELOPMENT_SHARE = 0.1
SONGS_TO_REQUEST = 5
SPLITS = 10


def sample_triplets_to_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    share: float = DEVELOPMENT_SHARE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Overwrite the development table with a random sample of the play counts, including invalid records."""
    return store_sample(Store(spark, data_dir, store_dir), share, seed)


def sample_listen_lines(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    one_in: int = 100,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Take an exact-size sample of the raw listening log's lines, for a trial run of known size."""
    lines = Store(spark, data_dir, store_dir).source(LISTEN_LINES)
    return lines.filter(
        sampling.build_exact_sample_filter(
            lines, "line_no", lines.count() // one_in, seed
        )
    )


def sample_model_songs(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    wanted: int = SONGS_TO_REQUEST,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample approximately ``wanted`` songs from the stored model to use in requests."""
    songs = Store(spark, data_dir, store_dir).read(SONG_VECTORS).select("song")
    return sampling.about(songs, "song", wanted, seed, "n_songs")


def split_triplets_ten_ways(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each record to one of ten cross-validation folds."""
    return sampling.with_split(
        read_play_counts(Store(spark, data_dir, store_dir)), "triplet_id", SPLITS, seed
    )


def split_play_totals(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sum plays per split and overall, to check that the ten splits are balanced and complete."""
    return sampling.aggregate_split_totals(
        read_play_counts(Store(spark, data_dir, store_dir)), SPLITS, seed
    )


def store_sample(store: Store, share: float, seed: int) -> DataFrame:
    """Overwrite the development table with a new sample and return the saved table."""
    return store.save(
        SAMPLED_TRIPLETS,
        sampling.sample_bernoulli(read_play_counts(store), "triplet_id", share, seed),
    )
