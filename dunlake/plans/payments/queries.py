"""Query entry points for the payment jobs, reading from a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dunlake.plans import DEFAULT_RUN_TIME
from dunlake.plans.payments import balances, feeds, ledger, recovery
from dunlake.sources.store import open_store
from dunlake.sources.tables import split_backlog_and_latest, read_table


def payment_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all four payment feeds in a common schema."""
    return feeds.consolidate_feeds(read_table(spark, data_dir, "payment_feeds"))


def payment_feed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each payment file, flagging numeric types that would drop leading zeros."""
    return feeds.infer_column_types(read_table(spark, data_dir, "payment_feeds"))


def payment_ledger(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill earlier payment files, load the latest file incrementally, and return the stored ledger."""
    store = open_store(spark, store_dir)
    for batch in split_backlog_and_latest(
        read_table(spark, data_dir, "payment_feeds"), "file_path"
    ):
        ledger.load_files(store, batch)
    return ledger.read_ledger(store)


def balances_after_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the remaining balance of each portfolio account."""
    return balances.compute_remaining_balances(
        read_table(spark, data_dir, "portfolio"),
        _build_ledger_from_feeds(spark, data_dir),
    )


def unapplied_payments(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return payments not reflected in the portfolio, so that collection can stop for people who have paid."""
    return balances.find_unapplied_payments(
        read_table(spark, data_dir, "portfolio"),
        _build_ledger_from_feeds(spark, data_dir),
        run_time.date(),
    )


def promise_outcomes(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Classify each promise to pay as kept, broken or open."""
    return balances.evaluate_promises(
        read_table(spark, data_dir, "portfolio"),
        _build_ledger_from_feeds(spark, data_dir),
        run_time.date(),
    )


def recovery_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by the stage their account was in at the time."""
    return recovery.aggregate_by_stage(
        read_table(spark, data_dir, "assignment_snapshots"),
        _build_ledger_from_feeds(spark, data_dir),
    )


def call_payment_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute payments to the latest effective call within the lookback window."""
    return recovery.attribute_to_calls(
        read_table(spark, data_dir, "call_results"),
        _build_ledger_from_feeds(spark, data_dir),
    )


def vintage_recovery_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of debt recovered by week for each weekly assignment cohort."""
    return recovery.build_vintage_curves(
        read_table(spark, data_dir, "assignment_snapshots"),
        _build_ledger_from_feeds(spark, data_dir),
    )


def _build_ledger_from_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger.build_ledger(read_table(spark, data_dir, "payment_feeds"))
