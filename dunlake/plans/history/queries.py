"""Account history queries that read from a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dunlake.plans import DEFAULT_RUN_TIME
from dunlake.plans.history import (
    audit,
    flow,
    master,
    monthly,
    quantiles,
    roll_rates,
    states,
)
from dunlake.sources.store import open_store
from dunlake.sources.tables import split_backlog_and_latest, read_table


def daily_account_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one classified state per account and snapshot day."""
    return states.get_daily_states(_read_snapshots(spark, data_dir))


def monthly_assignment_control(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Report monthly days assigned, entry and withdrawal dates, and days overdue for accounts not written off."""
    return monthly.monthly_control(_read_snapshots(spark, data_dir), run_time.date())


def monthly_written_off_control(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build the monthly control report for accounts whose first state in the month is written off."""
    return monthly.monthly_control(
        _read_snapshots(spark, data_dir), run_time.date(), written_off=True
    )


def daily_assignment_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assigned, new, returning and withdrawn accounts per snapshot day."""
    return flow.daily_flow(_read_snapshots(spark, data_dir))


def assignment_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's continuous assignment periods."""
    return flow.spells(_read_snapshots(spark, data_dir))


def assigned_debt_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's opening and closing debt through entries, withdrawals and balance changes."""
    return flow.compute_debt_bridge(_read_snapshots(spark, data_dir))


def snapshot_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unusable, late and replaced rows per snapshot file, for reporting to the creditor."""
    return audit.audit_snapshot_files(_read_snapshots(spark, data_dir))


def stage_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stage transition rates between consecutive month ends."""
    return roll_rates.compute_roll_rates(_read_snapshots(spark, data_dir))


def write_off_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability of write-off or withdrawal within a year for each stage."""
    return roll_rates.compute_absorption_probabilities(
        stage_roll_rates(spark, data_dir)
    )


def approx_debt_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of assigned debt by month and origin."""
    return quantiles.compute_debt_quantiles(_read_snapshots(spark, data_dir))


def account_master_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the snapshot backlog and then the latest file, and return the account master table."""
    store = open_store(spark, store_dir)
    for batch in split_backlog_and_latest(
        _read_snapshots(spark, data_dir), "file_name"
    ):
        master.load_master(store, batch)
    return master.read_master(store)


def account_state_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the snapshot backlog and then the latest file, and return the SCD Type 2 history of stage and debt."""
    store = open_store(spark, store_dir)
    for batch in split_backlog_and_latest(
        _read_snapshots(spark, data_dir), "file_name"
    ):
        master.load_history(store, batch)
    return master.read_history(store)


def _read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "assignment_snapshots")
