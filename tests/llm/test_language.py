"""Test GRU gradients against finite differences and language identification on held-out documents."""

import zlib

import numpy as np
import pytest

from playlens.llm import gru, language, queries
from playlens.llm.corpus import read_documents
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    add_conflicting_columns,
    write_documents,
)
from tests.support import read_input_rows


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return language.fit(
        read_documents(spark, small_dir), language.TrainingSettings(sample_size=400)
    )


@pytest.fixture(scope="module")
def text_in(small_dir):
    rows = read_input_rows(small_dir, "documents")
    return {
        lang: " ".join(row["text"][:200] for row in rows if row["lang"] == lang)
        for lang in ("de", "es", "fr")
    }


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = gru.BidirectionalGru(
        *(param.astype(np.float64) for param in gru.BidirectionalGru.random(3, 4, rng))
    )
    symbols = rng.integers(5, size=(7, 6))
    labels = rng.integers(3, size=6)
    symbols[4:, :2] = gru.PAD
    _, gradients = network.gradient(symbols, labels)
    for name, param in network._asdict().items():
        delta = 1e-6 * rng.normal(size=param.shape)
        loss_plus, loss_minus = (
            network._replace(**{name: param + step}).gradient(symbols, labels)[0]
            for step in (delta, -delta)
        )
        assert (getattr(gradients, name) * delta).sum() == pytest.approx(
            (loss_plus - loss_minus) / 2, rel=1e-5, abs=0
        )


def test_gru_uses_bidirectional_context_and_ignores_padding():
    network = gru.BidirectionalGru.random(2, 8, np.random.default_rng(2))

    def score_second_position(*symbols):
        return network.probabilities(np.array(symbols)[:, None])[1, 0, 0]

    assert (
        score_second_position(9, 2, 3)
        != score_second_position(1, 2, 3)
        != score_second_position(1, 2, 9)
    )
    assert score_second_position(1, 2, 3, gru.PAD, gru.PAD) == pytest.approx(
        score_second_position(1, 2, 3)
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, small_dir, tmp_path
):
    rows = read_input_rows(small_dir, "documents")
    masked_rows = [
        (
            row["doc_id"],
            row["text"],
            "hidden" if is_held_out(row["doc_id"]) else row["lang"],
        )
        for row in rows
    ]
    report = {
        row.doc_id: row
        for row in queries.language_report(
            spark, write_documents(tmp_path, masked_rows)
        ).collect()
    }
    assert [report[row["doc_id"]].held_out for row in rows] == [
        is_held_out(row["doc_id"]) for row in rows
    ]
    assert all(
        row.lang_pred != "hidden" and 0 <= row.score <= 1 for row in report.values()
    )
    assert (
        np.mean(
            [
                report[r["doc_id"]].lang_pred == r["lang"]
                for r in rows
                if is_held_out(r["doc_id"])
            ]
        )
        >= 0.98
    )


def test_edge_case_texts_are_undetermined_only_without_letters(spark, model):
    predictions = language.detect_language(
        add_conflicting_columns(documents(spark, EDGE_CASE_ROWS)), model
    ).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(EDGE_CASE_ROWS)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0.25 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_predicts_from_full_text_and_filters_ambiguous_language_mixtures(
    spark, model, text_in
):
    mixed_text = " ".join(text[:3000] for text in text_in.values())
    rows = [
        (1, text_in["fr"][:3000] + text_in["de"][:15000]),
        (2, mixed_text),
        (3, "1234"),
        (4, None),
    ]
    input_df = add_conflicting_columns(documents(spark, rows))
    assert (
        language.detect_language(input_df, model).filter("doc_id = 1").first().lang_pred
        == "de"
    )
    assert to_multiset(
        language.filter_by_language_score(input_df, model)
    ) == to_multiset(input_df.filter("doc_id = 1"))


def test_segmentation_labels_every_byte_once(spark, model, text_in):
    french = text_in["fr"][:3000].encode()
    german = text_in["de"][:3000].encode()
    segments = sorted(
        language.segment_by_language(
            documents(spark, [(1, None), (2, (french + german).decode())]), model
        ).collect()
    )
    assert [segment.start for segment in segments] == [
        0,
        *(segment.end for segment in segments[:-1]),
    ]
    labels = np.array(
        [
            segment.lang_pred
            for segment in segments
            for _ in range(segment.start, segment.end)
        ]
    )
    assert np.mean(labels == ["fr"] * len(french) + ["de"] * len(german)) >= 0.9


def test_model_fit_without_labels_predicts_und_and_drops_only_rows_without_letters(
    spark,
):
    unlabelled_df = documents(spark, [(1, "words"), (2, "1234")])
    untrained_model = language.fit(unlabelled_df)
    assert {
        row.lang_pred
        for row in language.detect_language(unlabelled_df, untrained_model).collect()
    } == {"und"}
    assert [
        row.doc_id
        for row in language.filter_by_language_score(
            unlabelled_df, untrained_model
        ).collect()
    ] == [1]


def test_small_training_sample_includes_rare_language(spark):
    input_df = documents(
        spark, [*((n, f"common {n}", "aa") for n in range(2000)), (-1, "rare", "zz")]
    )
    assert language.fit(
        input_df, language.TrainingSettings(sample_size=10, steps=1)
    ).languages == ["aa", "zz"]
    with pytest.raises(ValueError, match="max_languages"):
        language.fit(input_df, language.TrainingSettings(max_languages=1))
