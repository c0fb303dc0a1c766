"""Logistic regression models, fitted with MLlib and scored with a plain column expression."""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, lit, zeroifnull

from dunlake.operators.actions import collect_bounded
from dunlake.sources.scratch import truncate_lineage
from dunlake.sources.store import TableStore
from dunlake.sources.tables import create_literal_dataframe

# Numeric or boolean columns keyed by feature name. Nulls are treated as 0.
Features = Mapping[str, Column]

_INTERCEPT = "(intercept)"
_PRIOR = "(prior log odds)"
_MAX_WEIGHTS = 4096


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression model, with weights keyed by feature name."""

    weights: Mapping[str, float]

    def chance(self, features: Features, prior: Column | None = None) -> Column:
        """Return the predicted probability. ``features`` and ``prior`` must match those used to fit the model."""
        terms = {**features, _INTERCEPT: lit(1), _PRIOR: prior}
        log_odds = sum(
            weight * _cast_to_double_or_zero(terms[name])
            for name, weight in sorted(self.weights.items())
        )
        return 1 / (1 + exp(-log_odds))

    def save(self, store: TableStore, name: str) -> None:
        """Save the weights as a human-readable table."""
        store.replace(
            name,
            create_literal_dataframe(
                store.spark, ["feature", "weight"], self.weights.items()
            ),
        )
        store.commit()

    @classmethod
    def load(cls, store: TableStore, name: str) -> "LogisticModel":
        """Load the model most recently saved under ``name``."""
        return cls(
            dict(collect_bounded(store.read(name), _MAX_WEIGHTS, "model weights"))
        )


def fit_logistic(
    examples: DataFrame,
    features: Features,
    label: Column,
    sample_weight: Column | None = None,
    prior: Column | None = None,
    ridge: float = 10.0,
) -> LogisticModel:
    """Fit a logistic regression on a ``label`` between 0 and 1.

    ``sample_weight`` is the number of samples a row represents. ``prior`` is a fixed log-odds offset that the features
    only adjust. ``ridge`` is the L2 penalty, which shrinks the weights of rare features towards 0; it takes a few dozen
    examples to outweigh the default. With no examples, or only one class, the model predicts a constant probability.
    """
    training_df = truncate_lineage(
        examples.select(
            array_to_vector(
                array(*map(_cast_to_double_or_zero, features.values()))
            ).alias("features"),
            _cast_to_double_or_zero(label).alias("label"),
            _cast_to_double_or_zero(
                lit(1) if sample_weight is None else sample_weight
            ).alias("weight"),
            _cast_to_double_or_zero(lit(0) if prior is None else prior).alias("prior"),
        )
    )
    totals = training_df.agg(
        F.sum("weight"), F.sum(col("weight") * col("label"))
    ).fillna(0)
    n_samples, n_positives = totals.first()
    if n_positives in (0, n_samples):
        return LogisticModel(
            {_INTERCEPT: math.log((n_positives + 1) / (n_samples - n_positives + 1))}
        )

    glm = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        offsetCol="prior",
        regParam=ridge / n_samples,
    ).fit(training_df)
    weights = {_INTERCEPT: glm.intercept, **dict(zip(features, glm.coefficients))}
    # Round so that scores are reproducible: the trailing digits depend on the order in which tasks finish.
    rounded_weights = {name: float(f"{value:.6f}") for name, value in weights.items()}
    return LogisticModel(
        rounded_weights if prior is None else rounded_weights | {_PRIOR: 1.0}
    )


def one_hot_encode(
    column_name: str, categories: Iterable[str | int]
) -> dict[str, Column]:
    """Return an indicator feature for each category of a column."""
    return {f"{column_name}={value}": col(column_name) == value for value in categories}


def _cast_to_double_or_zero(value: Column) -> Column:
    return zeroifnull(value.cast("double"))
