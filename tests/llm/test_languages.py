"""Tests for the GRU's gradients and language identification accuracy on held-out documents."""

import zlib

import numpy as np
import pytest

from framewise.llm import gru, queries
from framewise.llm.languages import train_language_model
from framewise.llm.tables import read_corpus_table
from tests.building import frame
from tests.comparing import assert_rows_equal
from tests.llm.corpus import documents, prose, with_conflicting_columns

ALPHABETS = {"xa": "aeiklmnpstu", "xb": "aeobdgrvzñ", "xc": "αβγδεικλμ"}


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        k: v.astype(np.float64) for k, v in gru.initial_weights(3, 4, rng).items()
    }
    symbols = rng.integers(5, size=(7, 3))
    labels = np.array([0, 3, 1])
    symbols[4:, 1] = gru.PAD

    def loss(name: str, delta: np.ndarray) -> float:
        probs = gru.label_probabilities(
            weights | {name: weights[name] + delta}, symbols
        )
        return -np.log(probs[labels, :, range(3)].T[symbols != gru.PAD]).mean()

    for name, gradient in gru.gradients(weights, symbols, labels).items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        central_difference = (loss(name, delta) - loss(name, -delta)) / 2
        assert (gradient * delta).sum() == pytest.approx(central_difference, rel=1e-5)


def test_gru_is_bidirectional_and_ignores_padding():
    weights = gru.initial_weights(4, 2, np.random.default_rng(1))

    def predict_second_byte(*symbols: int) -> float:
        return gru.label_probabilities(weights, np.array(symbols)[:, None])[0, 1, 0]

    assert (
        len(
            {
                predict_second_byte(1, 2, 3),
                predict_second_byte(9, 2, 3),
                predict_second_byte(1, 2, 9),
            }
        )
        == 3
    )
    assert predict_second_byte(1, 2, 3, gru.PAD, gru.PAD) == pytest.approx(
        predict_second_byte(1, 2, 3)
    )


def test_language_id_accuracy_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "lang")
    rows = queries.language_id(spark, data_dir).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98


def test_handles_edge_case_rows_and_scores_full_text(spark):
    rows = [
        (prose(30, n, letters=x), lang)
        for lang, x in ALPHABETS.items()
        for n in range(20)
    ]
    rows += [rows[0], (None, "xa"), ("", "xb"), ("123", "digits"), ("unlabelled", None)]
    model = train_language_model(
        with_conflicting_columns(frame(spark, rows, "text string, lang string"))
    )
    assert model.languages == list(ALPHABETS)

    # The dominant language (90% of the text) starts after a long prefix in another language.
    mixed_text = prose(3000, 0, letters=ALPHABETS["xa"]) + prose(
        27_000, 0, letters=ALPHABETS["xb"]
    )
    docs = documents(
        spark,
        [(1, mixed_text), (None, "καλά"), (2, None), (3, ""), (4, "1 + 1 = 2 🙂")],
    )
    predictions = [row[0] for row in docs.select(model.identify("text")).collect()]
    assert [row.lang_pred for row in predictions] == ["xb", "xc", "und", "und", "und"]
    assert [row.score for row in predictions] == pytest.approx(
        [0.9, 1, 0, 0, 0], abs=0.05
    )


def test_model_trained_without_labels_predicts_undetermined(spark):
    docs = frame(spark, [("some text", None)], "text string, lang string")
    predictions = docs.select(
        train_language_model(docs).identify("text").alias("found")
    )
    assert_rows_equal(predictions.select("found.*"), [("und", 0.0)])
