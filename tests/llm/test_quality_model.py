"""Tests that the additive model learns shape functions and interactions, and generalizes to held-out documents."""

import zlib

import numpy as np
import pyarrow as pa

from tests.llm.corpora import (
    create_documents_df,
    create_df,
    read_table_rows,
    make_edge_case_rows,
    prose,
)
from tillroll.llm import quality_model
from tillroll.llm.additive import fit_additive
from tillroll.llm.quality_model import (
    score_quality,
    extract_text_features,
    train_quality_model,
)
from tillroll.llm.queries import quality_scores


def labels(spark, rows):
    return create_df(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def test_learning_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).random((6000, 4))
    y_true = (features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)
    main_effects_model, pairwise_model = (
        fit_additive(features[:4000], y_true[:4000], pairs=pairs) for pairs in (0, 1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    accuracy = [
        np.mean((model.probability(features[4000:]) > 0.5) == y_true[4000:])
        for model in (main_effects_model, pairwise_model)
    ]
    assert accuracy[0] < 0.6 and accuracy[1] > 0.95


def test_held_out_accuracy(spark, medium_dir):
    scored_by_id = {
        row.doc_id: row for row in quality_scores(spark, medium_dir).collect()
    }
    assert len(scored_by_id) == 1000
    for doc_id, row in scored_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    held_out = [
        row
        for row in read_table_rows(medium_dir, "labels", "doc_id", "quality")
        if scored_by_id[row[0]].held_out
    ]
    assert (
        np.mean(
            [scored_by_id[doc_id].predicted == quality for doc_id, quality in held_out]
        )
        >= 0.93
    )


def test_handles_edge_case_rows_and_labels_with_capped_training_set(spark, monkeypatch):
    fit_calls = []
    monkeypatch.setattr(
        quality_model,
        "fit_additive",
        lambda *args: fit_calls.append(args) or fit_additive(*args),
    )
    rows = [
        (n, prose(n, 50 + n) if n % 2 else prose(n, 50 + n).replace(" ", "$$$ "))
        for n in range(200)
    ] + make_edge_case_rows()
    label_rows = [(n, n % 2) for n in range(180)] + [
        (1, 1),
        (3, 0),
        (5, None),
        (None, 1),
        (5000, 0),
        (900, 0),
    ]
    features_df = extract_text_features(create_documents_df(spark, rows))
    scored_rows = score_quality(
        features_df,
        train_quality_model(features_df, labels(spark, label_rows), max_rows=100),
    ).collect()
    assert 80 <= len(fit_calls[0][1]) <= 100
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    scores = dict(scored_rows)
    assert all((scores[n] > 0.5) == n % 2 for n in range(180, 200))
    assert scores[900] == scores[901] and scores[904] > 0.5


def test_handles_empty_inputs(spark):
    features_df = extract_text_features(create_documents_df(spark, [(1, "text")]))
    model = train_quality_model(features_df, labels(spark, []))
    assert score_quality(features_df, model).collect() == [(1, 0.5)]
    assert score_quality(
        extract_text_features(create_documents_df(spark, [])), model
    ).isEmpty()
