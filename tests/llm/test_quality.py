import math

import numpy as np
import pyarrow as pa
import pytest

from loadlens.llm import queries
from loadlens.llm.quality import (
    FeatureHasher,
    FtrlOptimizer,
    fit_quality,
    score_quality,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words,
)

LABEL_SCHEMA = "doc_id long, label int"


def make_low_quality_text(seed):
    return (
        " $$$ ".join(words(seed, 40))
        if seed % 4
        else " ".join(f"{word} " * 8 for word in words(seed, 6))
    )


def test_ftrl_update_matches_manual_calculation():
    ftrl = FtrlOptimizer(alpha=0.5, beta=1, l1=0.1, l2=0)
    state = np.array([[0.0, -1.1, 0.05], [0.0, 1.0, 4.0]])
    assert ftrl.weights(*state) == pytest.approx([0, 0.25, 0])
    ftrl.learn(state, np.array([1]), np.array([2.0]), label=0)
    gradient = 2 / (1 + math.exp(-0.5))
    z = -1.1 + gradient - (math.hypot(1, gradient) - 1) / 0.5 * 0.25
    assert state == pytest.approx(np.array([[0, z, 0.05], [0, 1 + gradient**2, 4]]))


def test_ngram_features_are_computed_independently_per_text():
    rows, features, values = FeatureHasher().of(pa.array(["x y", "a b, a", None]))
    _, single_text_features, _ = FeatureHasher().of(pa.array(["a b, a"]))
    assert features[rows == 1].tolist() == single_text_features.tolist() and features[
        rows == 2
    ].tolist() == [0]
    assert sorted(values[rows == 1] ** 2) == pytest.approx([1 / 7] * 5 + [2 / 7, 1])


def test_sharded_model_is_independent_of_partitioning_and_scores_edge_case_rows(spark):
    rows = [
        (n, generate_text(n, 60) if n % 2 else make_low_quality_text(n))
        for n in range(300)
    ] + make_edge_case_rows()
    docs_df = with_conflicting_columns(documents(spark, rows))
    edge_case_labels = [
        (1, 1),
        (None, 0),
        (250, None),
        (1000, 0),
        (1050, 1),
        (1051, 1),
        (77_777, 1),
    ]
    labels_df = spark.createDataFrame(
        [(n, n % 2) for n in range(200)] + edge_case_labels, LABEL_SCHEMA
    )
    model = fit_quality(docs_df, labels_df, epochs=2, shard_examples=70)
    repartitioned_model = fit_quality(
        docs_df.repartition(3), labels_df.repartition(5), epochs=2, shard_examples=70
    )
    assert np.array_equal(model.weights, repartitioned_model.weights)
    scores = score_quality(docs_df, model).collect()
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert all(
        (row.score >= 0.5) == row.doc_id % 2
        for row in scores
        if row.doc_id in range(200, 300)
    )


def test_score_is_one_half_without_training_examples(spark):
    model = fit_quality(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA), epochs=1
    )
    assert score_quality(documents(spark, [(1, "any text")]), model).collect() == [
        (1, 0.5)
    ]
    assert score_quality(documents(spark, []), model).collect() == []


def test_predicts_held_out_sample_labels(spark, corpus_dir):
    scored_df = queries.quality_scores(spark, corpus_dir).join(
        queries.read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    is_correct = [
        row.predicted == row.quality for row in scored_df.filter("held_out").collect()
    ]
    assert sum(is_correct) >= 0.96 * len(is_correct) > 0
