"""Predict the probability that an assigned account pays within the next two weeks."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    sequence,
    when,
)

from dunlake.functions.text import read_integer
from dunlake.plans.dialer.calls import enrich_calls
from dunlake.plans.history.states import (
    STATE_KEY,
    get_latest_records,
    build_snapshot_calendar,
    snapshot_rows,
)
from dunlake.plans.models.logistic import (
    Features,
    LogisticModel,
    fit_logistic,
    one_hot_encode,
)
from dunlake.rules import ORIGINS, WRITTEN_OFF
from dunlake.schemas import RawColumns
from dunlake.sources.tables import create_literal_dataframe

MODEL = "payment_propensity"

_HORIZON = timedelta(days=14)


def get_training_days(snapshots: DataFrame, as_of_date: date) -> list[date]:
    """Return the snapshot days whose label window has closed by ``as_of_date``."""
    labelled_days = build_snapshot_calendar(snapshots).filter(
        col("snapshot_day") <= lit(as_of_date - _HORIZON)
    )
    return sorted(
        row.snapshot_day for row in labelled_days.select("snapshot_day").collect()
    )


def build_account_examples(
    snapshots: DataFrame, calls: DataFrame, ledger: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return the accounts assigned on each of ``days``, with point-in-time features and a future ``paid`` label."""
    rows = snapshot_rows(snapshots).filter(col("snapshot_day").isin(list(days)))
    states = get_latest_records(rows).withColumn(
        "age", read_integer(col(RawColumns.DEBT_AGE))
    )
    days_ago = col("days_ago")
    payments = _group_events_in_lookback(
        days, ledger.filter(col("amount") > 0), "paid_on", -_HORIZON.days, 55
    ).agg(
        bool_or(days_ago < 0).alias("paid"),
        bool_or(days_ago.between(0, 13)).alias("paid_lately"),
        count_if(days_ago >= 0).alias("n_payments"),
    )
    answer_recency = _group_events_in_lookback(
        days, enrich_calls(calls).filter("effective"), "call_day", 0, 13
    ).agg(F.min(days_ago).alias("silence"))
    account_features = states.select(*STATE_KEY, "origen", "stage", "debt", "age").join(
        answer_recency, STATE_KEY, "left"
    )
    return account_features.join(payments, STATE_KEY, "left").fillna({"paid": False})


def train(examples: DataFrame, as_of_date: date) -> LogisticModel:
    """Train on the :func:`build_account_examples` rows whose two-week label window has closed by ``as_of_date``."""
    return fit_logistic(
        examples.filter(col("snapshot_day") <= lit(as_of_date - _HORIZON)),
        _build_features(),
        col("paid"),
    )


def payment_probability(model: LogisticModel) -> Column:
    """Return the predicted payment probability for a row of :func:`build_account_examples`."""
    return model.chance(_build_features())


def score_accounts(
    model: LogisticModel,
    snapshots: DataFrame,
    calls: DataFrame,
    ledger: DataFrame,
    day: date,
) -> DataFrame:
    """Return the ``score`` of each account assigned on ``day``, using a previously trained model."""
    return build_account_examples(snapshots, calls, ledger, [day]).select(
        "account", payment_probability(model).alias("score")
    )


def _group_events_in_lookback(
    days: Sequence[date],
    events: DataFrame,
    date_column: str,
    min_days_ago: int,
    max_days_ago: int,
) -> GroupedData:
    """Group events by account and by each snapshot day for which their ``days_ago`` falls in the inclusive range.

    Only a small calendar is broadcast, covering a few weeks around each snapshot day.
    """
    calendar = (
        create_literal_dataframe(events.sparkSession, ["snapshot_day"], zip(days))
        .withColumn("days_ago", explode(sequence(lit(min_days_ago), lit(max_days_ago))))
        .withColumn(date_column, date_sub("snapshot_day", "days_ago"))
    )
    return events.join(broadcast(calendar), date_column).groupBy(*STATE_KEY)


def _build_features() -> Features:
    has_debt = col("debt") > 0
    return {
        "age_in_months": greatest(least("age", lit(360)), lit(0)) / 30,
        "age_unknown": col("age").isNull(),
        "written_off": col("stage") == WRITTEN_OFF,
        "log_debt": when(has_debt, log(col("debt") / 100_000)),
        "no_debt": ~has_debt.eqNullSafe(True),
        "paid_lately": col("paid_lately"),
        "log_payments": log1p("n_payments"),
        "answered_lately": col("silence").isNotNull(),
        "just_answered": col("silence") <= 3,
        **one_hot_encode("origen", ORIGINS),
    }
