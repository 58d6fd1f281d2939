"""Tests that the classifier follows the published FTRL update and generalizes to held-out data."""

from collections import Counter, defaultdict
from math import copysign, exp, sqrt
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelmart.llm.classifier import (
    FtrlOptimizer,
    HashedNgrams,
    QualityClassifier,
    train_classifier,
)
from reelmart.llm.queries import quality_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_documents_df,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, label int"


def test_ftrl_update_matches_per_coordinate_reference():
    optimizer = FtrlOptimizer(alpha=0.3, beta=1.0, l1=0.2, l2=0.5)
    state = np.zeros((2, 6))
    z = defaultdict(float)
    n = defaultdict(float)
    rng = np.random.default_rng(0)

    def compute_weight(i):
        denominator = (1.0 + sqrt(n[i])) / 0.3 + 0.5
        return 0 if abs(z[i]) <= 0.2 else -(z[i] - copysign(0.2, z[i])) / denominator

    for label in rng.integers(0, 2, 50):
        indices, values = rng.choice(5, 3, replace=False), rng.random(3)
        optimizer.update(state, indices, values, label)
        error = (
            1 / (1 + exp(-sum(compute_weight(i) * x for i, x in zip(indices, values))))
            - label
        )
        for i, gradient in zip(indices, error * values):
            z[i] += gradient - (
                sqrt(n[i] + gradient**2) - sqrt(n[i])
            ) / 0.3 * compute_weight(i)
            n[i] += gradient**2
    assert optimizer.weights(state).tolist() == pytest.approx(
        [compute_weight(i) for i in range(6)]
    )


def test_score_is_sigmoid_of_per_document_dot_product():
    features = HashedNgrams(order=3, bits=10)
    model = QualityClassifier(features, np.random.default_rng(0).normal(0, 0.01, 2**10))
    texts = pa.array(EDGE_CASE_TEXTS.values())
    for index, score in enumerate(model.score_block(texts).to_pylist()):
        (feature_indices,), (values,) = features.vectors(texts[index : index + 1])
        assert score == pytest.approx(
            1 / (1 + exp(-model.weights[feature_indices] @ values))
        )


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels = [
        (7, 0),
        (7, 1),
        (8, 0),
        (9, 1),
        (10, 1),
        (-7, 1),
        (2, None),
        (None, 1),
        (404, 0),
    ]
    model = train_classifier(odd_docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    rows = odd_docs.select("doc_id", model.score(spark, F.col("text"))).collect()
    scores = dict(rows)
    assert len(rows) == odd_docs.count() and all(0 <= score <= 1 for _, score in rows)
    assert scores[-7] == scores[0] and scores[8] < 0.5 < scores[10]


def test_handles_empty_training_and_scoring_input(spark, odd_docs):
    model = train_classifier(odd_docs, spark.createDataFrame([], LABELS_SCHEMA))
    score = model.score(spark, F.col("text"))
    assert {row[0] for row in odd_docs.select(score).collect()} == {0.5}
    assert odd_docs.limit(0).select(score).collect() == []


def test_capped_training_sample_is_independent_of_partitioning(spark):
    docs_df = create_documents_df(
        spark,
        [
            generate_text(n, 60) if n % 3 else generate_text(n, 60).upper()
            for n in range(90)
        ],
    )
    labels_df = docs_df.select("doc_id", (F.col("doc_id") % 3 > 0).alias("label"))
    model_a, model_b = (
        train_classifier(docs_df.repartition(n), labels_df, 40, epochs=1)
        for n in (1, 4)
    )
    assert np.allclose(model_a.weights, model_b.weights)
    good_score, bad_score = model_a.score_block(
        pa.array([generate_text(99, 60), generate_text(99, 60).upper()])
    ).to_pylist()
    assert bad_score < 0.3 < good_score


def test_predicts_held_out_labels_without_leakage(spark, source_dir, tmp_path):
    labels_df = spark.read.parquet(f"{source_dir}/labels.parquet")
    scores = collect_by_doc_id(
        quality_scores(spark, source_dir), "held_out", "score", "predicted"
    )
    assert all(
        row[0] == (crc32(b"%d" % doc_id) % 5 == 0) for doc_id, row in scores.items()
    )
    true_labels = collect_by_doc_id(labels_df, "quality")
    match_counts = Counter(
        scores[i][2] == quality for i, (quality,) in true_labels.items() if scores[i][0]
    )
    assert match_counts[True] >= 0.97 * match_counts.total()

    is_held_out = F.col("doc_id").isin(
        [doc_id for doc_id, row in scores.items() if row[0]]
    )
    flipped_labels_df = labels_df.withColumn(
        "quality", F.col("quality").bitwiseXOR(is_held_out.cast("int"))
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{source_dir}/documents.parquet")
    retrained_scores = collect_by_doc_id(quality_scores(spark, str(tmp_path)), "score")
    assert [retrained_scores[i][0] for i in scores] == pytest.approx(
        [row[1] for row in scores.values()]
    )
