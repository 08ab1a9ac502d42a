"""Tests for word vectors, calibration, and quality classifier accuracy on held-out labels."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from framewise.llm import queries
from framewise.llm.network import fit_temperature, train_network
from framewise.llm.quality import train_quality_model
from framewise.llm.tables import read_corpus_table
from framewise.llm.word_vectors import learn_word_vectors
from tests.building import frame
from tests.llm.corpus import documents, prose, with_conflicting_columns

LABEL_SCHEMA = "doc_id long, quality int"


def test_similar_contexts_yield_similar_vectors_regardless_of_partitioning(spark):
    texts = [
        "the cat sleeps",
        "the dog sleeps",
        "add seven now",
        "add nine now",
        None,
        "",
    ]
    docs = documents(spark, enumerate(texts + [prose(50, n) for n in range(20)]))
    vectors = learn_word_vectors(docs)
    cat, dog, seven = vectors.pool(pa.array([b"cat", b"dog", b"seven"]))[
        :, : vectors.table.shape[1]
    ]
    assert cat @ dog == pytest.approx(1) and cat @ seven < 0.5
    assert (learn_word_vectors(docs.repartition(7)).table == vectors.table).all()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.07)


def test_network_learns_calibrated_probabilities_for_noisy_xor():
    rng = np.random.default_rng(1)
    points = rng.choice([-1.0, 1.0], (4000, 2)) + rng.normal(0, 0.1, (4000, 2))
    true_probs = np.where(points.prod(axis=1) > 0, 0.9, 0.2)
    network = train_network(
        points[:3000], (rng.random(3000) < true_probs[:3000]).astype(float), 16
    )
    assert (
        np.abs(network.probabilities(points[3000:]) - true_probs[3000:]).mean() < 0.04
    )


def test_classifier_accuracy_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = queries.quality_classifier(spark, data_dir)
    rows = scores.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id", "left"
    ).collect()
    assert len(rows) == read_corpus_table(spark, data_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [row for row in rows if row.held_out and row.quality == label]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.95


def test_handles_edge_case_rows(spark):
    def make_spam(n_words: int, seed: object) -> str:
        return " ".join(
            word + random.Random(word).choice(["$$$", "###"])
            for word in prose(n_words, seed).split()
        )

    rows = [(n, (make_spam, prose)[n % 2](20 + 7 * n, n)) for n in range(60)]
    # In the last text, the spam starts only after a long high-quality prefix.
    edge_cases = [
        rows[1],
        (None, prose(80, "a")),
        (70, None),
        (71, ""),
        (72, prose(900, "b") + make_spam(30_000, "c")),
    ]
    labels = [(n, n % 2) for n in range(60)] + [
        (1, 1),
        (3, 0),
        (5, None),
        (None, 0),
        (999, 0),
    ]
    docs = documents(spark, rows + edge_cases)
    model = train_quality_model(
        docs, with_conflicting_columns(frame(spark, labels, LABEL_SCHEMA))
    )
    scores = [
        row[0]
        for row in documents(spark, edge_cases).select(model.score("text")).collect()
    ]
    assert min(scores[:2]) > 0.5 > scores[4] and 0 <= scores[2] == scores[3] <= 1

    no_labels_model = train_quality_model(
        docs, frame(spark, [], LABEL_SCHEMA), model.vectors
    )
    assert {row[0] for row in docs.select(no_labels_model.score("text")).collect()} == {
        0.5
    }
