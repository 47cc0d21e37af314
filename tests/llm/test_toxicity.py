"""Test the toxicity classifier with held-out accuracy and gradient checks. The insults are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    collect_by_id,
    documents,
    edge_case_rows,
    random_text,
    deduplicate_texts,
)
from tillbook.llm import queries
from tillbook.llm.convolution import ConvolutionalClassifier, TrainingConfig
from tillbook.llm.toxicity import (
    calibrate_thresholds,
    classify_toxicity,
    train_toxicity,
)

INSULTS = ["grumblewort", "snarfle", "dölt", "blatherskate"]


def make_text(doc_id: int) -> str:
    words = random_text(doc_id, 40, vocabulary=300).split()
    if doc_id % 4 == 0:
        words[10:10] = random.Random(doc_id).sample(INSULTS, 2)
    return " ".join(words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_classifies_unlabelled_documents_using_full_text(spark):
    rows = [*((doc_id, make_text(doc_id)) for doc_id in range(300)), *edge_case_rows()]
    rows.append((400, f"{random_text(1, 50_000, vocabulary=300)} SNARFLE,DÖLT!"))
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
    labels += [(0, 1), (4, 0), (None, 1), (201, None), (777, 1)]
    predictions = collect_by_id(
        classify_toxicity(documents(spark, rows), make_labels_df(spark, labels))
    )
    assert predictions.keys() == deduplicate_texts(rows).keys()
    assert {doc_id for doc_id, row in predictions.items() if row["rejected"]} == {
        *range(0, 300, 4),
        400,
    }
    assert all(0 <= row["score"] <= 1 for row in predictions.values())
    assert predictions[9001]["score"] == pytest.approx(predictions[9002]["score"])


def test_rejects_nothing_without_labels(spark):
    assert (
        classify_toxicity(documents(spark, edge_case_rows()), make_labels_df(spark, []))
        .where("rejected")
        .isEmpty()
    )


def test_corpus_without_lang_column_uses_single_threshold(spark):
    docs_df = documents(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(240)]
    ).select("doc_id", "text")
    predictions = collect_by_id(
        classify_toxicity(
            docs_df,
            make_labels_df(
                spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)]
            ),
        )
    )
    assert len({(row["lang"], row["threshold"]) for row in predictions.values()}) == 1
    assert {doc_id for doc_id, row in predictions.items() if row["rejected"]} == set(
        range(0, 240, 4)
    )


def test_training_sample_respects_size_limits(spark):
    rows = [(doc_id, f"word{doc_id:03}") for doc_id in range(300)]
    labels_df = make_labels_df(spark, [(doc_id, doc_id % 2) for doc_id in range(300)])
    config = TrainingConfig(steps=1, min_documents=1)
    assert (
        len(
            train_toxicity(
                documents(spark, rows), labels_df, max_examples=30, training=config
            ).buckets
        )
        == 30
    )
    assert (
        len(
            train_toxicity(
                documents(spark, rows), labels_df, max_bytes=7 * 12, training=config
            ).buckets
        )
        == 12
    )


def test_calibrates_threshold_per_language(spark):
    cases = [
        ("shy", 0.105, 0),
        ("shy", 0.305, 1),
        (None, 0.705, 0),
        (None, 1.0, 1),
    ] * 20 + [("rare", 0.905, 0)]
    score_rows = [(n, *case[:2]) for n, case in enumerate(cases)]
    scores_df = spark.createDataFrame(
        score_rows, "doc_id long, lang string, score double"
    )
    labels_df = make_labels_df(spark, [(n, case[2]) for n, case in enumerate(cases)])
    assert dict(calibrate_thresholds(scores_df, labels_df).collect()) == {
        "shy": 0.3,
        None: 0.71,
        "rare": 0.5,
    }


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [(9, 4), (5, 12), (5,), (5,), (1,)]
    network = ConvolutionalClassifier(
        np.arange(1, 9), *(rng.normal(0, 0.5, shape) for shape in shapes)
    )
    words = rng.integers(1, 9, 20)
    counts = np.array([7, 0, 13])
    labels = np.array([True, False, False])

    def compute_loss() -> float:
        scores = network.predict(words, counts)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    gradients, row_indices, row_gradients = network.gradients(
        words, counts, labels, np.zeros((2, 9))
    )
    embedding_gradients = np.zeros_like(network.embeddings)
    np.add.at(embedding_gradients, row_indices, row_gradients)
    weights = [
        network.filters,
        network.filter_bias,
        network.output,
        network.output_bias,
        network.embeddings,
    ]
    for weight, gradient in zip(weights, [*gradients, embedding_gradients]):
        perturbation = rng.normal(0, 1e-7, weight.shape)
        loss_before = compute_loss()
        weight += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_held_out_accuracy_on_sample_tables(spark, data_root):
    folder = data_root / "sf0.1"
    predictions = collect_by_id(queries.toxicity(spark, str(folder)))
    labels = [
        row
        for row in pq.read_table(folder / "labels.parquet").to_pylist()
        if predictions[row["doc_id"]]["held_out"]
    ]
    y_true = np.array([row["toxic"] for row in labels], bool)
    y_pred = np.array([predictions[row["doc_id"]]["predicted"] for row in labels], bool)
    assert y_pred[y_true].mean() > 0.85
    assert y_pred[~y_true].mean() < 0.01
