"""Entry points that run the portfolio jobs against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from dunlake.plans.portfolio import debtors, quality, rosters
from dunlake.sources.tables import read_table


def phone_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's valid phones packed into 13 slots, with its mobile and landline coverage."""
    return rosters.build_phone_roster(read_table(spark, data_dir, "portfolio"))


def account_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per debtor listing their accounts."""
    return rosters.build_account_roster(read_table(spark, data_dir, "portfolio"))


def contact_cleaner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person ids with clean names and scrubbed addresses."""
    return rosters.clean_contacts(read_table(spark, data_dir, "portfolio"))


def portfolio_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each data quality check."""
    return quality.build_quality_profile(read_table(spark, data_dir, "portfolio"))


def portfolio_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that fail any data quality check, with the names of the failed checks."""
    return quality.find_failing_rows(read_table(spark, data_dir, "portfolio"))


def duplicate_account_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with a duplicate (account, person) key, numbered within each key."""
    return quality.find_duplicate_account_rows(read_table(spark, data_dir, "portfolio"))


def portfolio_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the portfolio with the creditor's file, flagging unmatched accounts and debt mismatches."""
    return quality.reconcile_accounts(
        read_table(spark, data_dir, "portfolio"),
        read_table(spark, data_dir, "raw_assignment"),
    )


def debt_band_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio's distribution across the ten debt bands."""
    return quality.aggregate_by_debt_band(read_table(spark, data_dir, "portfolio"))


def debt_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank debtors by collectable debt and assign tiers by cumulative share of the total."""
    return debtors.compute_debt_concentration(read_table(spark, data_dir, "portfolio"))


def shared_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return phone numbers shared by multiple debtors."""
    return debtors.find_shared_phones(read_table(spark, data_dir, "portfolio"))


def debtor_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group debtors into households by shared phones to avoid duplicate collection effort."""
    return debtors.assign_households(read_table(spark, data_dir, "portfolio"))


def similar_debtor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return near-duplicate names, which may indicate one debtor recorded under two IDs."""
    return debtors.find_similar_names(read_table(spark, data_dir, "portfolio"))
