"""Dialer and time-clock queries that read from a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dunlake.plans import DEFAULT_RUN_TIME
from dunlake.plans.campaigns.ivr import build_ivr_list
from dunlake.plans.dialer import agents, calls, coverage, phones, workload
from dunlake.plans.payments.ledger import build_ledger
from dunlake.sources.tables import read_table


def call_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily effective call rate for each product."""
    return calls.compute_daily_effectiveness(
        read_table(spark, data_dir, "call_results")
    )


def approx_dialer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each day, the distinct phones and accounts dialed in a rolling 28-day window."""
    return calls.estimate_rolling_reach(read_table(spark, data_dir, "call_results"))


def best_phones_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three phones on which each person was reached most often."""
    return phones.get_top_phones_per_person(read_table(spark, data_dir, "call_results"))


def dead_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unresponsive phones that the dialer should exclude."""
    return phones.find_unresponsive_phones(read_table(spark, data_dir, "call_results"))


def approx_overdialed_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phones that account for at least 0.1% of all call records."""
    return phones.find_overdialed_phones(read_table(spark, data_dir, "call_results"))


def redial_list(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build the run date's dialer list, excluding recently reached or overdialed phones and recently paid accounts."""
    return coverage.build_redial_list(
        build_ivr_list(read_table(spark, data_dir, "portfolio")),
        read_table(spark, data_dir, "call_results"),
        build_ledger(read_table(spark, data_dir, "payment_feeds")),
        run_time.date(),
    )


def contact_frequency_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people who were dialed more than seven times in any rolling seven-day window."""
    return coverage.find_frequency_breaches(read_table(spark, data_dir, "call_results"))


def calls_outside_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calls made on Sundays or outside permitted calling hours."""
    return coverage.find_calls_outside_hours(
        read_table(spark, data_dir, "call_results")
    )


def unworked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that were never dialed during a month in which they were assigned."""
    snapshots = read_table(spark, data_dir, "assignment_snapshots")
    return coverage.find_unworked_accounts(
        snapshots, read_table(spark, data_dir, "call_results")
    )


def login_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date, first clock-in and last clock-out from each time-clock record."""
    return agents.clean_logins(read_table(spark, data_dir, "agent_logins"))


def agent_worked_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agent's logged-in time per day, merging overlapping sessions."""
    return agents.compute_worked_time(read_table(spark, data_dir, "agent_logins"))


def agent_staffing_by_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged-in agents and calls routed to agents for each hour."""
    logins = read_table(spark, data_dir, "agent_logins")
    return agents.compute_hourly_staffing(
        logins, read_table(spark, data_dir, "call_results")
    )


def agent_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each agent's worked time, calls and collected payments per month."""
    logins = read_table(spark, data_dir, "agent_logins")
    call_log = read_table(spark, data_dir, "call_results")
    return workload.compute_agent_productivity(
        logins, call_log, build_ledger(read_table(spark, data_dir, "payment_feeds"))
    )


def agent_worklists(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Assign debtors to agents active in the previous seven days, balancing debtor count and debt."""
    active_agents = workload.get_active_agents(
        read_table(spark, data_dir, "agent_logins"), run_time.date()
    )
    return workload.assign_worklists(
        read_table(spark, data_dir, "portfolio"), active_agents
    )
