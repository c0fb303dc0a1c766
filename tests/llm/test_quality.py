"""Test the quality classifier on held-out labels, and its components against hand-computed values."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from dunlake.llm import queries
from dunlake.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    pool_adjacent_violators,
)
from dunlake.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.support import EDGE_CASE_TEXTS, documents, read_sample_rows
from tests.support import frame, collect_sorted_tuples, values


@pytest.fixture(scope="module")
def scores(spark, large_sample_dir):
    return {
        row["doc_id"]: row
        for row in queries.quality_scores(spark, large_sample_dir).toArrow().to_pylist()
    }


def test_held_out_labels_are_predicted_with_calibrated_scores(scores, large_sample_dir):
    held_out = [
        row
        for row in read_sample_rows(large_sample_dir, "labels")
        if scores[row["doc_id"]]["held_out"]
    ]
    labels = np.array([row["quality"] for row in held_out])
    score, predicted = (
        np.array([scores[row["doc_id"]][name] for row in held_out])
        for name in ("score", "predicted")
    )
    assert (predicted == (score >= 0.3)).all()
    assert (predicted == labels).mean() >= 0.95
    assert (
        predicted[labels == 1].mean() >= 0.98 and predicted[labels == 0].mean() <= 0.25
    )
    assert (
        abs(score.mean() - labels.mean()) < 0.02
        and ((score - labels) ** 2).mean() < labels.var() / 3
    )


def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, scores, large_sample_dir, tmp_path
):
    labels = [
        (
            row | {"quality": 1 - row["quality"]}
            if scores[row["doc_id"]]["held_out"]
            else row
        )
        for row in read_sample_rows(large_sample_dir, "labels")
    ]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    texts = pq.read_table(
        f"{large_sample_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(texts, tmp_path / "documents.parquet")
    rescored = dict(
        collect_sorted_tuples(
            queries.quality_scores(spark, str(tmp_path)), "doc_id", "score"
        )
    )
    assert rescored == pytest.approx(
        {doc_id: row["score"] for doc_id, row in scores.items()}, abs=1e-6
    )


def test_text_statistics_match_hand_computed_values(spark):
    docs = documents(spark, ["Go go go go!\n$12 x.\n$12 x.", None])
    actual = dict(collect_sorted_tuples(docs.select("doc_id", text_statistics("text"))))
    assert dict(zip(STATISTICS, actual[0])) == pytest.approx(
        {
            "capitals": 1 / 31,
            "digits": 4 / 31,
            "blanks": 7 / 31,
            "stops": 2 / 31,
            "exclamations": 1 / 31,
            "symbols": 2 / 31,
            "log_words": math.log(9),
            "log_word_length": math.log1p(19 / 8),
            "short_words": 3 / 13,
            "letter_words": 3 / 13,
            "top_word": 2 / 13,
            "stutters": 2 / 13,
            "repeated_triples": 0,
            "log_line_length": math.log(9),
            "finished_lines": 1,
            "repeated_lines": 1 / 8,
        }
    )
    assert not any(actual[1])


def test_features_approximate_the_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = FourierFeatures(np.zeros(3), np.ones(3), rng.normal(size=(3, 20_000)))(
        np.sinh(points)
    )
    assert features @ features.T == pytest.approx(
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 2), abs=0.03
    )


def test_non_monotonic_bins_are_pooled_by_weight():
    knots, levels = pool_adjacent_violators(
        np.array([[1, 0.0, 0], [1, 0.2, 1], [3, 1.8, 1], [2, 2.0, 2]])
    )
    assert knots.tolist() == [0, 0.5, 1] and levels.tolist() == [0, 0.5, 1]


def test_edge_case_texts_and_labels(spark):
    labels = [None, 0, 1, 7, 1] * len(EDGE_CASE_TEXTS)
    examples = frame(spark, "text string, label int", zip(2 * EDGE_CASE_TEXTS, labels))
    model = fit_quality_model(
        examples.withColumn("statistics", text_statistics("text"))
    )
    docs = documents(spark, EDGE_CASE_TEXTS)
    actual = dict(
        collect_sorted_tuples(
            docs.select("doc_id", model.score(text_statistics("text")))
        )
    )
    assert all(0 <= score <= 1 for score in actual.values()) and actual[
        0
    ] == pytest.approx(actual[1])
    assert collect_sorted_tuples(model.accepted(docs, 0)) == collect_sorted_tuples(docs)


@pytest.mark.parametrize("labels, score", [([], 0.5), ([1, 1], 1), ([0], 0)])
def test_too_few_labels_give_constant_score(spark, labels, score):
    examples = frame(
        spark, "text string, label int", [("some text", label) for label in labels]
    )
    model = fit_quality_model(
        examples.withColumn("statistics", text_statistics("text"))
    )
    scored = documents(spark, ["other", None]).select(
        model.score(text_statistics("text")).alias("score")
    )
    assert values(scored, "score") == [score, score]
    assert collect_sorted_tuples(model.accepted(documents(spark, []), 0.3)) == []
