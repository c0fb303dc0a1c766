"""Streaming dialer monitoring: effectiveness metrics and alerts for calls made shortly after a payment."""

import math
from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, window
from pyspark.sql.streaming import StreamingQuery

from dunlake.functions.dates import month_start
from dunlake.operators.time_joins import time_range_join
from dunlake.plans.dialer.calls import enrich_calls, get_product_calls
from dunlake.plans.payments.feeds import normalise_feeds
from dunlake.sources.store import TableStore
from dunlake.streaming.runner import StreamTarget, start_incremental_query

EFFECTIVENESS = "hourly_effectiveness"
ALERTS = "calls_after_payment"
_CALLS = "calls"
_PAYMENTS = "payments"


def start_effectiveness(calls: DataFrame, target: StreamTarget) -> StreamingQuery:
    """Maintain ``EFFECTIVENESS``: total and effective calls per product in one-hour windows sliding by 15 minutes."""
    sums = [F.sum(name).alias(name) for name in ("n_calls", "n_effective")]

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("period_start", "title").agg(*sums)

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        new_calls = store.append_unseen(
            _CALLS, batch, ["call_id"], target.period_of("call_time")
        ).rows
        per_call = new_calls.withColumns(
            {"n_calls": lit(1), "n_effective": col("effective").cast("int")}
        )
        # Pre-aggregate by 15 minutes so the four overlapping windows replicate buckets rather than individual calls.
        buckets = per_call.groupBy(
            window("call_time", "15 minutes")["start"].alias("quarter"), "title"
        ).agg(*sums)
        windows = buckets.withColumn(
            "period_start", window("quarter", "1 hour", "15 minutes")["start"]
        )
        store.fold_in(
            EFFECTIVENESS,
            windows.drop("quarter"),
            sum_counts,
            month_start(col("period_start").cast("date")),
        )

    return start_incremental_query(
        get_product_calls(calls).select("call_id", "call_time", "title", "effective"),
        target,
        process_batch,
    )


def start_payment_alerts(
    calls: DataFrame,
    feeds: DataFrame,
    target: StreamTarget,
    quiet: timedelta = timedelta(hours=72),
) -> StreamingQuery:
    """Alert on calls made to an account within the ``quiet`` period after a payment record for it was received.

    Each payment-call pair is appended to ``ALERTS`` exactly once.
    """
    payment_cols = ["payment_row_id", "account", "received_at"]
    call_cols = ["call_id", "account", "call_time"]
    payment_events = (
        normalise_feeds(feeds)
        .filter(col("amount") > 0)
        .withColumnRenamed("row_id", "payment_row_id")
        .select(*payment_cols)
    )
    events = payment_events.unionByName(
        enrich_calls(calls).select(*call_cols), allowMissingColumns=True
    ).dropna(subset="account")
    max_offset = math.ceil(quiet / target.period)

    def process_batch(store: TableStore, batch: DataFrame) -> None:
        payment_period = target.period_of("received_at")
        call_period = target.period_of("call_time")
        new_payments = store.append_unseen(
            _PAYMENTS,
            batch.select(*payment_cols).dropna(),
            ["payment_row_id"],
            payment_period,
        )
        existing_calls = None
        if store.has(_CALLS):
            existing_calls = store.read(
                _CALLS, _shift_periods(new_payments.partitions, range(max_offset + 1))
            )
        new_calls = store.append_unseen(
            _CALLS, batch.select(*call_cols).dropna(), ["call_id"], call_period
        )

        # Each payment-call pair is emitted only in the batch where the second of its two records arrives.
        payments = store.read(
            _PAYMENTS, _shift_periods(new_calls.partitions, range(-max_offset, 1))
        )
        alerts = _find_calls_after_payment(payments, new_calls.rows, quiet)
        if existing_calls is not None:
            alerts = alerts.unionByName(
                _find_calls_after_payment(new_payments.rows, existing_calls, quiet)
            )
        store.append(ALERTS, alerts, call_period)

    return start_incremental_query(events, target, process_batch)


def _find_calls_after_payment(
    payments: DataFrame, calls: DataFrame, quiet: timedelta
) -> DataFrame:
    joined = time_range_join(
        payments,
        calls,
        ["account"],
        "received_at",
        "call_time",
        after=quiet,
        skewed=True,
    )
    calls_after_payment = joined.filter(col("call_time") > col("received_at"))
    return calls_after_payment.select(
        "payment_row_id", "call_id", "account", "received_at", "call_time"
    )


def _shift_periods(periods: Iterable[str], offsets: range) -> set[str]:
    return {str(int(period) + offset) for period in periods for offset in offsets}
