"""Predict the probability that a call is answered from its hour, its product and the phone's history on prior days."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, log, when

from dunlake.operators.skew import LookupTable
from dunlake.plans.dialer.calls import enrich_calls, deduplicate_calls
from dunlake.plans.models.logistic import (
    Features,
    LogisticModel,
    fit_logistic,
    one_hot_encode,
)
from dunlake.rules import PRODUCT_LABELS
from dunlake.sources.scratch import stage_as_parquet

MODEL_NAME = "call_answer_model"

_HISTORY_COLUMNS = ["earlier_calls", "earlier_answers"]


def build_call_examples(calls: DataFrame) -> DataFrame:
    """Return each call with its label and its phone's call history as of the start of that day."""
    columns = ["phone_number", "call_day", "hour", "title", "effective"]
    unique_calls = stage_as_parquet(
        deduplicate_calls(
            enrich_calls(calls).withColumn("hour", F.hour("call_time")), *columns
        )
    )
    daily_counts = _count_calls_and_answers(unique_calls, "phone_number", "call_day")
    prior_days_window = (
        Window.partitionBy("phone_number")
        .orderBy("call_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    history = daily_counts.withColumns(
        {name: F.sum(name).over(prior_days_window) for name in _HISTORY_COLUMNS}
    ).dropna()
    return (
        LookupTable(history, ["phone_number", "call_day"])
        .join(unique_calls, "left")
        .fillna(0, _HISTORY_COLUMNS)
    )


def train(examples: DataFrame, before: date) -> LogisticModel:
    """Train on :func:`build_call_examples` rows before a cutoff. Calls with equal features become one weighted row."""
    feature_groups = examples.filter(col("call_day") < lit(before)).groupBy(
        *_HISTORY_COLUMNS, "hour", "title"
    )
    weighted_examples = feature_groups.agg(
        count("*").alias("n"), count_if("effective").alias("answered")
    )
    return fit_logistic(
        weighted_examples,
        _build_features(),
        col("answered") / col("n"),
        col("n"),
        _compute_smoothed_log_odds(),
    )


def predict_answer_probability(model: LogisticModel) -> Column:
    """Return the predicted answer probability for a row of :func:`build_call_examples`."""
    return model.chance(_build_features(), _compute_smoothed_log_odds())


def score_leads(
    model: LogisticModel, leads: DataFrame, calls: DataFrame, day: date, hour: int
) -> DataFrame:
    """Add each phone's answer probability at ``hour`` to a dialer list as ``score``. ``title`` is an origin or product."""
    prior_calls = enrich_calls(calls).filter(col("call_day") < lit(day))
    history = _count_calls_and_answers(
        deduplicate_calls(prior_calls, "phone_number", "effective"), "phone_number"
    )
    enriched_leads = (
        LookupTable(history, ["phone_number"])
        .join(leads, "left")
        .fillna(0, _HISTORY_COLUMNS)
        .withColumn("hour", lit(hour))
    )
    return enriched_leads.select(
        *leads.columns, predict_answer_probability(model).alias("score")
    )


def _count_calls_and_answers(calls: DataFrame, *keys: str) -> DataFrame:
    groups = calls.filter(col("phone_number") != "").groupBy(*keys)
    return groups.agg(
        count("*").alias("earlier_calls"),
        count_if("effective").alias("earlier_answers"),
    )


def _compute_smoothed_log_odds() -> Column:
    """Return the log odds of the phone's historical answer rate, smoothed with a prior of one answer in four calls."""
    return log(
        (col("earlier_answers") + 1)
        / (col("earlier_calls") - col("earlier_answers") + 3)
    )


def _build_features() -> Features:
    # Adjustments to a phone's historical log odds decay with its call count, so they stay bounded at high call volumes.
    uncertainty = 4 / (col("earlier_calls") + 4)
    return {
        "doubt": uncertainty,
        "doubted_record": uncertainty * _compute_smoothed_log_odds(),
        "never_dialed": col("earlier_calls") == 0,
        "never_answered": when(col("earlier_answers") == 0, 1 - uncertainty),
        **one_hot_encode("hour", range(24)),
        **{
            label: col("title").isin(origin, label)
            for origin, label in PRODUCT_LABELS.items()
        },
    }
