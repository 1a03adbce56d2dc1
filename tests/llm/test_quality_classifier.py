"""Tests for the quality classifier's components and its predictions on held-out labels."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tableferry.llm import queries
from tableferry.llm.quality_classifier import (
    MlpModel,
    QualityClassifier,
    calibrate_temperature,
)
from tableferry.llm.word_vectors import DIMENSIONS, build_context_vectors, pool_features
from tableferry.session import create_small_df
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text
from tests.support import to_multiset

LABEL_SCHEMA = "doc_id bigint, label int"


def test_predicts_held_out_labels_without_leakage(spark, medium_data, tmp_path):
    labels = pq.read_table(f"{medium_data}/labels.parquet").to_pydict()
    true_labels = dict(zip(labels["doc_id"], labels["quality"]))
    scores = queries.quality_scores(spark, medium_data).collect()
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in scores
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0

    flipped_labels = [
        label if crc32(str(doc_id).encode()) % 5 else 1 - label
        for doc_id, label in true_labels.items()
    ]
    pq.write_table(
        pa.table({"doc_id": list(true_labels), "quality": flipped_labels}),
        tmp_path / "labels.parquet",
    )
    queries.read_documents(spark, medium_data).repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert to_multiset(queries.quality_scores(spark, str(tmp_path))) == to_multiset(
        scores
    )


def test_words_with_same_context_have_similar_vectors(spark):
    contexts = {"tea": "drink hot", "coffee": "drink hot", "stone": "throw far"}
    texts = [
        context.replace(" ", f" {word} ") for word, context in contexts.items()
    ] * 20 + [generate_text(1, 200)]
    vectors = pool_features(
        pa.array(list(contexts)),
        build_context_vectors(make_documents_df(spark, enumerate(texts))),
    )[:, :DIMENSIONS]
    assert vectors[0] @ vectors[1] > 0.95 and vectors[0] @ vectors[2] < 0.6


def test_mlp_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(1).normal(size=(900, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(float)
    assert (
        (MlpModel.fitted(features[:600], labels[:600]).logits(features[600:]) > 0)
        == labels[600:]
    ).mean() > 0.9


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(2)
    logits = rng.normal(0, 2, 5000)
    assert calibrate_temperature(
        3 * logits, rng.random(5000) < 1 / (1 + np.exp(-logits))
    ) == pytest.approx(3, rel=0.1)


def test_edge_case_documents_and_labels(spark, odd):
    labels = [
        (6, 1),
        (6, 1),
        (9, 1),
        (12, 1),
        (14, 0),
        (15, 0),
        (7, 0),
        (7, 1),
        (8, None),
        (None, 0),
        (99, 0),
        (4, 7),
    ]
    classifier = QualityClassifier.trained(
        odd, create_small_df(spark, labels, LABEL_SCHEMA)
    )
    scored_rows = classifier.score(odd).select("doc_id", "score").collect()
    scores = dict(scored_rows)
    assert to_multiset(row[:1] for row in scored_rows) == to_multiset(
        row[:1] for row in EDGE_CASE_DOCUMENTS
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    assert (
        scores[1] == scores[2] == scores[3]
        and scores[14] < 0.5 < scores[9] == scores[10]
    )


def test_empty_training_set_gives_neutral_score(spark, nothing):
    classifier = QualityClassifier.trained(
        nothing, create_small_df(spark, [], LABEL_SCHEMA)
    )
    assert classifier.score(nothing).collect() == []
    assert (
        classifier.score(make_documents_df(spark, [(1, "text")])).first().score == 0.5
    )
