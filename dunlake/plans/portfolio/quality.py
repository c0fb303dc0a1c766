"""Portfolio data quality: rule validation, duplicate detection and reconciliation with the creditor's file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_distinct,
    count_if,
    floor,
    lit,
    when,
)

from dunlake.functions.accounts import account_key, clean_account, composite_key
from dunlake.functions.money import MONEY_TOTAL, debt_band
from dunlake.functions.text import any_of, read_amount, read_date
from dunlake.operators.columns import require_columns
from dunlake.operators.contacts import has_usable_phone
from dunlake.operators.ranking import running_sums
from dunlake.operators.skew import LookupTable, get_hot_key_threshold
from dunlake.rules import MAX_BALANCE, MIN_BALANCE, ORIGINS, STAGES
from dunlake.schemas import EMAIL_SLOTS, SLOTS_AND_OWN_LINE, RawColumns
from dunlake.sources.delimited import get_source_layout
from dunlake.sources.exports import Destination, ExportResult, write_export
from dunlake.sources.scratch import truncate_lineage

QUALITY_CHECK_INPUT = (
    "row_id",
    "identificacion",
    "cuenta",
    "marca",
    "origen",
    "mod_init_cta",
    "fecha_vencimiento",
    *SLOTS_AND_OWN_LINE,
    *EMAIL_SLOTS,
)

_DUPLICATE_ACCOUNT_CHECK = "repeated_account"


def build_quality_profile(portfolio: DataFrame) -> DataFrame:
    """Count the rows that fail each check. Checks are independent, so one row may fail several."""
    require_columns(portfolio, QUALITY_CHECK_INPUT)
    account = account_key(col("cuenta"))
    failure_counts = {
        name: count_if(condition) for name, condition in _build_row_checks().items()
    }
    counts = portfolio.agg(
        *(count.alias(name) for name, count in failure_counts.items()),
        F.count("*").alias("n_rows"),
    )
    # Duplicates are rows with an account minus distinct accounts, so only the keys need to be shuffled.
    n_accounts = portfolio.select(count_distinct(account)).scalar()
    counts = counts.withColumn(
        _DUPLICATE_ACCOUNT_CHECK, col("n_rows") - col("missing_account") - n_accounts
    )
    return counts.unpivot("n_rows", None, "check_name", "n_failed").select(
        "check_name", "n_failed", "n_rows"
    )


def find_failing_rows(portfolio: DataFrame) -> DataFrame:
    """Return each failing row once, with the names of the checks it fails in ``failed_checks``."""
    require_columns(portfolio, QUALITY_CHECK_INPUT)
    keyed = portfolio.withColumn("_account", account_key(col("cuenta")))
    by_account = keyed.filter(col("_account").isNotNull()).groupBy("_account")
    duplicate_accounts = by_account.agg(
        when(F.count("*") > 1, F.min("row_id")).alias("_first")
    ).dropna()
    checks = _build_row_checks() | {
        _DUPLICATE_ACCOUNT_CHECK: col("row_id") > col("_first")
    }
    failed_checks = concat_ws(
        ",", *(when(condition, name) for name, condition in checks.items())
    ).alias("failed_checks")
    checked_rows = (
        LookupTable(duplicate_accounts, ["_account"])
        .join(keyed, "left")
        .select("*", failed_checks)
    )
    return checked_rows.filter(col("failed_checks") != "").drop("_account", "_first")


def export_failing_rows(portfolio: DataFrame, destination: Destination) -> ExportResult:
    """Write the failing rows to a quarantine export for the creditor to correct."""
    layout = {
        "row_id": "row_id",
        **get_source_layout(portfolio),
        "failed_checks": "failed_checks",
    }
    return write_export(
        find_failing_rows(portfolio),
        destination,
        "CARTERA_Cuarentena_",
        layout,
        separator=";",
    )


def find_duplicate_account_rows(portfolio: DataFrame) -> DataFrame:
    """Return rows with a duplicate (account, person) key, numbered in source order and flagged if balances differ."""
    key_columns = ["cuenta", "identificacion"]
    keyed = portfolio.withColumn("cuenta", clean_account(col("cuenta")))
    keyed = keyed.filter((col("cuenta") != "") & (col("identificacion") != ""))
    duplicate_keys = (
        keyed.withColumn("balance", read_amount(col("mod_init_cta")))
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("n_copies"),
            (F.min("balance") < F.max("balance"))
            .eqNullSafe(True)
            .alias("balances_differ"),
            (F.max("row_id").cast("double") - F.min("row_id")).alias("id_span"),
        )
        .filter(col("n_copies") > 1)
    )
    duplicate_rows = truncate_lineage(
        LookupTable(duplicate_keys, key_columns).join(
            keyed.select("row_id", *key_columns)
        )
    )
    n_buckets = col("n_copies") / get_hot_key_threshold(portfolio.sparkSession)
    bucket_id = when(
        n_buckets > 1, floor(col("row_id") / (col("id_span") + 1) * n_buckets)
    )
    return running_sums(
        duplicate_rows, key_columns, ["row_id"], {"ordinal": lit(1)}, bucket_id
    ).select(
        "row_id",
        *key_columns,
        composite_key(*map(col, key_columns)).alias("cruce_docs"),
        "ordinal",
        "n_copies",
        "balances_differ",
    )


def reconcile_accounts(portfolio: DataFrame, raw_assignment: DataFrame) -> DataFrame:
    """Compare each account's maximum debt in the portfolio and the creditor's file, including unmatched accounts."""

    def normalize_source(
        df: DataFrame, account_column: str, debt_column: str, source: str
    ) -> DataFrame:
        key = account_key(col(account_column)).alias("account")
        amount = read_amount(col(debt_column)).alias(f"{source}_debt")
        return df.select(key, amount, lit(True).alias(f"in_{source}")).filter(
            col("account").isNotNull()
        )

    portfolio_debts = normalize_source(portfolio, "cuenta", "mod_init_cta", "portfolio")
    creditor_debts = normalize_source(
        raw_assignment, RawColumns.ACCOUNT, RawColumns.DEBT, "creditor"
    )
    combined = portfolio_debts.unionByName(creditor_debts, allowMissingColumns=True)
    accounts = combined.groupBy("account").agg(
        *(F.max(name).alias(name) for name in combined.columns[1:])
    )
    difference = (col("creditor_debt") - col("portfolio_debt")).cast("decimal(18,2)")
    outcome = (
        when(col("in_creditor").isNull(), "only_portfolio")
        .when(col("in_portfolio").isNull(), "only_creditor")
        .when(difference.isNull(), "unreadable")
        .when(difference == 0, "same")
        .otherwise("differs")
    )
    comparison_columns = difference.alias("difference"), outcome.alias("outcome")
    return accounts.select(
        "account", "portfolio_debt", "creditor_debt", *comparison_columns
    )


def aggregate_by_debt_band(portfolio: DataFrame) -> DataFrame:
    """Count rows and sum balances per debt band. Unparseable balances are grouped under a null band."""
    balances = portfolio.select(read_amount(col("mod_init_cta")).alias("balance"))
    by_band = balances.groupBy(debt_band(col("balance")).alias("band"))
    return by_band.agg(
        F.count("*").alias("n_rows"),
        F.sum("balance").cast(MONEY_TOTAL).alias("total_balance"),
    )


def _build_row_checks() -> dict[str, Column]:
    """Return the failure condition of each row-level check, keyed by check name."""
    pass_conditions = {
        "missing_person": col("identificacion") != "",
        "missing_account": account_key(col("cuenta")).isNotNull(),
        "unknown_stage": col("marca").isin(*STAGES),
        "unknown_origin": col("origen").isin(*ORIGINS),
        "bad_balance": read_amount(col("mod_init_cta")).between(
            MIN_BALANCE, MAX_BALANCE
        ),
        "bad_due_date": read_date(col("fecha_vencimiento")).isNotNull(),
        "no_phone": has_usable_phone(SLOTS_AND_OWN_LINE),
        "no_email": any_of(col(slot).contains("@") for slot in EMAIL_SLOTS),
    }
    return {
        name: ~condition.eqNullSafe(True) for name, condition in pass_conditions.items()
    }
