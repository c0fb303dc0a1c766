"""Entry points for the streaming jobs over a directory of input tables.

Each job processes the available data, stops, and returns its stored table. A rerun with the same ``store_dir`` reads
only new files. Set ``every`` to a trigger interval, such as ``"5 minutes"``, to keep the job running instead.
``period_hours`` is the time span of the log partitions that a batch rereads. Use a smaller value for larger logs,
and do not change it for an existing store.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dunlake.sources.scratch import create_scratch_folder
from dunlake.sources.store import TableStore
from dunlake.sources.tables import read_table, stream_table
from dunlake.streaming import calls, deliveries, dial_sessions, payments, snapshots
from dunlake.streaming.runner import StreamTarget


def stream_call_effectiveness(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
    period_hours: int = 168,
) -> DataFrame:
    """Count total and effective calls per product in one-hour windows that slide every 15 minutes."""
    call_log = stream_table(spark, data_dir, "call_results")
    return _run_stream(
        calls.start_effectiveness, [call_log], store_dir, every, period_hours
    ).read(calls.EFFECTIVENESS)


def stream_dial_sessions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
    period_hours: int = 168,
) -> DataFrame:
    """Sessionise calls by phone number and count the attempts each session took to connect."""
    call_log = stream_table(spark, data_dir, "call_results")
    return dial_sessions.read_sessions(
        _run_stream(
            dial_sessions.start_dial_sessions,
            [call_log],
            store_dir,
            every,
            period_hours,
        )
    )


def stream_calls_after_payment(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
    period_hours: int = 168,
) -> DataFrame:
    """Generate alerts for accounts that were dialed shortly after their payment was received."""
    inputs = [
        stream_table(spark, data_dir, "call_results"),
        stream_table(spark, data_dir, "payment_feeds"),
    ]
    return _run_stream(
        calls.start_payment_alerts, inputs, store_dir, every, period_hours
    ).read(calls.ALERTS)


def stream_payment_totals(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute daily collection totals per feed."""
    feeds = stream_table(spark, data_dir, "payment_feeds")
    return _run_stream(payments.start_payment_totals, [feeds], store_dir, every).read(
        payments.TOTALS
    )


def stream_settled_accounts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Build the stop list of campaign accounts whose payments cover the amount due."""
    inputs = [
        stream_table(spark, data_dir, "payment_feeds"),
        read_table(spark, data_dir, "portfolio"),
    ]
    return payments.read_stop_list(
        _run_stream(payments.start_stop_list, inputs, store_dir, every)
    )


def stream_new_accounts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Find assigned accounts that are not yet in the portfolio."""
    inputs = [
        stream_table(spark, data_dir, "assignment_snapshots"),
        read_table(spark, data_dir, "portfolio"),
    ]
    return snapshots.read_new_accounts(
        _run_stream(snapshots.start_new_accounts, inputs, store_dir, every)
    )


def stream_monthly_tenure(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Build each account's monthly calendar of assigned days."""
    snapshots_df = stream_table(spark, data_dir, "assignment_snapshots")
    return snapshots.read_tenure(
        _run_stream(snapshots.start_tenure, [snapshots_df], store_dir, every)
    )


def stream_delivery_status(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    every: str | None = None,
    period_hours: int = 168,
) -> DataFrame:
    """Track the outcome of every message and bot call, including unmatched sends and receipts."""
    inputs = [
        stream_table(spark, data_dir, "message_sends"),
        stream_table(spark, data_dir, "delivery_receipts"),
    ]
    return deliveries.read_outcomes(
        _run_stream(deliveries.start_outcomes, inputs, store_dir, every, period_hours)
    )


def _run_stream(
    start: Callable[..., StreamingQuery],
    inputs: Sequence[DataFrame],
    store_dir: str | None,
    every: str | None,
    period_hours: int = 168,
) -> TableStore:
    spark = inputs[0].sparkSession
    target = StreamTarget(
        store_dir or create_scratch_folder(spark, "stream"),
        every,
        timedelta(hours=period_hours),
    )
    start(*inputs, target).awaitTermination()
    return TableStore(spark, target.store_dir)
