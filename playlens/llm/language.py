"""Language identification with a byte-level bidirectional GRU.

The network is trained on a bounded sample of labelled documents. At inference, each full text is split into windows,
the windows are scored in batches, and the per-byte probabilities are mean-pooled for each document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions import chance
from playlens.functions.evaluation import prevent_pushdown
from playlens.llm import gru
from playlens.llm.batches import (
    limit_batch_size,
    positions_within_groups,
    run_starts,
    to_utf8_buffers,
)
from playlens.llm.corpus import text_or_empty

UNDETERMINED = "und"
MIN_SCORE = 0.5

WINDOW_BYTES = 256
WINDOWS_PER_BATCH = 1024

# Lookup table from byte to input symbol that lowercases A-Z.
_SYMBOLS = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.intp)


@dataclass(frozen=True)
class TrainingSettings:
    """Sampling settings and training hyperparameters.

    The sample holds at most ``sample_size`` excerpts of ``excerpt_characters``, balanced across languages. Each of the
    ``steps`` trains on ``batch_size`` random windows of ``window_bytes``.
    """

    sample_size: int = 4096
    excerpt_characters: int = 512
    max_languages: int = 256
    width: int = 16
    steps: int = 250
    batch_size: int = 64
    window_bytes: int = 48
    rate: float = 0.03
    seed: int = chance.DEFAULT_SEED


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its class labels. Both are unset if there was no training data."""

    languages: Sequence[str] = ()
    network: gru.BidirectionalGru | None = None

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return the language probabilities of each text, averaged over its bytes."""
        data, offsets = to_utf8_buffers(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        for text_indices, valid_mask, probabilities in self._labelled_windows(
            data, offsets
        ):
            np.add.at(
                sums, text_indices, (probabilities * valid_mask[:, None]).sum(axis=0).T
            )
        return sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-9)

    def byte_labels(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the predicted language index for each byte of the texts delimited by ``offsets``."""
        labels = (
            scores.argmax(axis=1).T[valid_mask.T]
            for _, valid_mask, scores in self._labelled_windows(data, offsets)
        )
        return np.concatenate([np.zeros(0, np.intp), *labels])

    def _labelled_windows(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        n_windows = -(-np.diff(offsets) // WINDOW_BYTES)
        text_indices = np.arange(len(n_windows)).repeat(n_windows)
        starts = offsets[text_indices] + WINDOW_BYTES * positions_within_groups(
            n_windows
        )
        for batch_start in range(0, len(starts), WINDOWS_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
            symbols = _extract_windows(
                data,
                starts[batch_slice],
                offsets[text_indices[batch_slice] + 1],
                WINDOW_BYTES,
            )
            yield text_indices[
                batch_slice
            ], symbols != gru.PAD, self.network.probabilities(symbols)


def fit(
    documents: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train on rows with a ``lang`` label and at least one letter in ``text``. ``doc_id`` only seeds the sampling."""
    sample = _stratified_sample(
        documents.filter(F.col("lang").isNotNull() & _has_letter()), settings
    )
    if not sample:
        return LanguageModel()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, offsets = to_utf8_buffers(sample["excerpt"].combine_chunks())
    rng = np.random.default_rng(settings.seed)

    def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        while True:
            indices = rng.integers(len(labels), size=settings.batch_size)
            text_starts = offsets[indices]
            text_ends = offsets[indices + 1]
            starts = rng.integers(
                text_starts,
                np.maximum(text_ends - settings.window_bytes // 4, text_starts + 1),
            )
            yield _extract_windows(
                data, starts, text_ends, settings.window_bytes
            ), labels[indices]

    initial_network = gru.BidirectionalGru.random(len(languages), settings.width, rng)
    learning_rates = np.linspace(
        settings.rate, 0, settings.steps, endpoint=False
    ).tolist()
    return LanguageModel(
        languages.tolist(),
        gru.train(initial_network, generate_batches(), learning_rates),
    )


def detect_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, replacing any existing columns with those names.

    The prediction uses the full text and no other column. A text that is null or has no letters gets ``und`` with
    score 0, as does every text if the model is untrained. Ties are broken alphabetically. Rows are scored
    independently: duplicate rows get the same language, and empty input gives empty output.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        names = pa.array([UNDETERMINED, *model.languages])
        scores = np.zeros((len(texts), 1))
        if model.languages:
            scores = np.hstack([scores, model.pooled(texts)])
        predictions = {
            "lang_pred": names.take(scores.argmax(axis=1)),
            "score": scores.max(axis=1),
        }
        return pa.record_batch(predictions).to_struct_array()

    scored = documents.withColumn(
        "score",
        prevent_pushdown(predict_language(F.when(_has_letter(), F.col("text")))),
    )
    return scored.withColumns(
        {"lang_pred": F.col("score.lang_pred"), "score": F.col("score.score")}
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return rows scoring at least ``min_score``, unchanged. An untrained model keeps every text with a letter."""
    if not model.languages:
        return documents.filter(_has_letter())
    scored = detect_language(
        documents.select(F.struct("*").alias("document"), "text"), model
    )
    return scored.filter((F.col("score") > 0) & (F.col("score") >= min_score)).select(
        "document.*"
    )


def segment_by_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, start, end, lang_pred`` for each same-language run of UTF-8 bytes. Requires a trained model."""

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_size(batches):
            data, offsets = to_utf8_buffers(batch["text"])
            labels = model.byte_labels(data, offsets)
            boundaries = np.union1d(run_starts(labels), offsets)
            text_indices = offsets.searchsorted(boundaries[:-1], side="right") - 1
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_indices),
                    "start": boundaries[:-1] - offsets[text_indices],
                    "end": boundaries[1:] - offsets[text_indices],
                    "lang_pred": pc.take(model.languages, labels[boundaries[:-1]]),
                }
            )

    texts = documents.select(F.col("doc_id").cast("bigint"), "text")
    return texts.mapInArrow(
        segment_batches, "doc_id bigint, start bigint, end bigint, lang_pred string"
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    positions = np.arange(length)[:, None] + starts
    return np.where(
        positions < ends, _SYMBOLS.take(data.take(positions, mode="clip")), gru.PAD
    )


def _stratified_sample(
    labelled: DataFrame, settings: TrainingSettings
) -> pa.Table | None:
    """Sample evenly across languages: give each row a random key in [0, its language's count) and keep the lowest."""
    counts = (
        labelled.groupBy("lang").count().limit(settings.max_languages + 1).collect()
    )
    if len(counts) > settings.max_languages:
        raise ValueError(
            f"lang has more than {settings.max_languages} values; raise max_languages if that is meant"
        )
    if not counts:
        return None
    count_by_lang = F.create_map(*map(F.lit, chain.from_iterable(counts)))
    row_hash = F.xxhash64("doc_id", "text")
    n_starts = F.greatest(F.length("text") - settings.excerpt_characters + 1, F.lit(1))
    excerpt = F.substr(
        "text",
        chance.random_index(n_starts, row_hash, settings.seed + 1) + 1,
        F.lit(settings.excerpt_characters),
    )
    keyed = labelled.select("doc_id", "lang", "text").withColumn(
        "turn", chance.uniform(row_hash, settings.seed) * count_by_lang[F.col("lang")]
    )
    candidates = keyed.filter(F.col("turn") < settings.sample_size).select(
        "turn", "lang", excerpt.alias("excerpt")
    )
    return candidates.orderBy(*candidates.columns).limit(settings.sample_size).toArrow()
