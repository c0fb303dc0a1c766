"""A quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so the fit needs only the normal
equations, which are accumulated per partition. Isotonic regression then maps ridge scores to probabilities. It is fit
on leave-one-out scores, so both steps can use all examples without leaking labels into the calibration.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    greatest,
    lit,
    stddev_pop,
    zeroifnull,
)

from dunlake.llm.batches import as_matrix, sum_over_rows
from dunlake.llm.text_statistics import STATISTICS, text_statistics
from dunlake.sources.scratch import stage_as_parquet

# Floor on the standard deviation, so that a near-constant statistic cannot turn a small change into a large distance.
_MIN_SCALE = 0.05
_SCORE_BINS = np.linspace(-0.5, 1.5, 1025)


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose dot products approximate a Gaussian kernel on the standardised statistics.

    The tails are compressed logarithmically. Otherwise low-quality outliers more extreme than any training example
    would have near-zero kernel similarity to all of them, and get the score of an average text.
    """

    means: np.ndarray
    spreads: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        angles = np.arcsinh((statistics - self.means) / self.spreads) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier. ``knots`` and ``levels`` define its increasing, piecewise linear calibration curve."""

    features: FourierFeatures
    base_rate: float
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def score(self, statistics: Column | str) -> Column:
        """Predict the probability of label 1, in [0, 1], from the output of :func:`text_statistics`."""

        def predict_proba(batch: pa.Array) -> pa.Array:
            ridge_scores = (
                self.base_rate + self.features(as_matrix(batch)) @ self.weights
            )
            return pa.array(np.interp(ridge_scores, self.knots, self.levels))

        return arrow_udf(predict_proba, "double")(statistics)

    def accepted(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Return the rows whose ``text`` scores at least ``min_score``, unchanged and without a shuffle.

        Each row is scored independently on its full text. Null text is treated as empty.
        """
        return docs.filter(self.score(text_statistics("text")) >= min_score)


def fit_quality_model(
    examples: DataFrame,
    n_frequencies: int = 192,
    bandwidth: float = 4.0,
    ridge: float = 0.3,
    seed: int = 0,
) -> QualityModel:
    """Fit on all rows of ``statistics`` and ``label``. ``bandwidth`` is the kernel's width in standard deviations.

    Rows with null statistics or a label other than 0 or 1 are dropped, duplicate rows each count, and other columns
    are ignored. If all examples have the same label, every text scores that label; with no examples, it scores 0.5.
    """
    valid = examples.filter(col("label").isin(0, 1) & col("statistics").isNotNull())
    train_df = stage_as_parquet(valid.select("statistics", col("label").cast("double")))
    stat_cols = [col("statistics")[i] for i in range(len(STATISTICS))]
    base_rate, means, scales = train_df.agg(
        coalesce(avg("label"), lit(0.5)),
        array(*(zeroifnull(avg(column)) for column in stat_cols)),
        array(*(greatest(stddev_pop(column), lit(_MIN_SCALE)) for column in stat_cols)),
    ).first()
    frequencies = np.random.default_rng(seed).normal(
        scale=1 / bandwidth, size=(len(STATISTICS), n_frequencies)
    )
    feature_map = FourierFeatures(np.array(means), np.array(scales), frequencies)
    n_features = 2 * n_frequencies

    def compute_normal_equations(batch: pa.RecordBatch) -> np.ndarray:
        features = feature_map(as_matrix(batch["statistics"]))
        return np.column_stack(
            [
                features.T @ features,
                features.T @ (batch["label"].to_numpy() - base_rate),
            ]
        )

    equations = sum_over_rows(
        train_df, compute_normal_equations, (n_features, n_features + 1)
    )
    inverse = np.linalg.inv(equations[:, :-1] + ridge * np.eye(n_features))
    weights = inverse @ equations[:, -1]

    def compute_score_histogram(batch: pa.RecordBatch) -> np.ndarray:
        features = feature_map(as_matrix(batch["statistics"]))
        labels = batch["label"].to_numpy()
        leverage = np.einsum("ij,ij->i", features @ inverse, features)
        loo_scores = labels - (labels - base_rate - features @ weights) / (1 - leverage)
        bins = np.searchsorted(_SCORE_BINS, loo_scores)
        return np.column_stack(
            [
                np.bincount(bins, vals, len(_SCORE_BINS) + 1)
                for vals in (None, loo_scores, labels)
            ]
        )

    histogram = sum_over_rows(
        train_df, compute_score_histogram, (len(_SCORE_BINS) + 1, 3)
    )
    nonempty_bins = (
        histogram[histogram[:, 0] > 0]
        if histogram.any()
        else np.array([[1, base_rate, base_rate]])
    )
    return QualityModel(
        feature_map, base_rate, weights, *pool_adjacent_violators(nonempty_bins)
    )


def pool_adjacent_violators(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit isotonic regression on (count, score sum, label sum) rows; return each pool's mean score and mean label."""
    pools: list[np.ndarray] = []
    for pool in bins:
        while pools and pools[-1][2] / pools[-1][0] >= pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, label_sums = np.transpose(pools)
    return score_sums / counts, label_sums / counts
