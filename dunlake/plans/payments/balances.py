"""Reconcile the ledger with the portfolio: remaining balances, unapplied payments and promise-to-pay outcomes."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, datediff, lit, when, zeroifnull

from dunlake.functions.accounts import account_key
from dunlake.functions.money import MONEY_TOTAL, total
from dunlake.functions.text import is_blank, read_amount, read_date
from dunlake.operators.columns import with_columns_no_pushdown
from dunlake.operators.ranking import first_row_per_key
from dunlake.operators.skew import LookupTable
from dunlake.operators.time_joins import time_range_join
from dunlake.plans.campaigns.eligibility import build_balance_ordering
from dunlake.plans.payments.ledger import aggregate_daily_totals

# How long before or after the promised date a payment still counts towards the promise.
_EARLY_PAYMENT_WINDOW = timedelta(days=10)
_GRACE_PERIOD = timedelta(days=3)


def compute_remaining_balances(portfolio: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each account's balance minus payments since its assignment date, or all payments if that is unknown."""
    balances = with_columns_no_pushdown(
        _with_account_key(portfolio), balance=read_amount(col("mod_init_cta"))
    ).dropna(subset="balance")
    accounts = first_row_per_key(balances, ["account"], build_balance_ordering())
    accounts = accounts.select(
        "account", "balance", read_date(col("fecha_asignacion")).alias("assigned_on")
    )
    daily_totals = aggregate_daily_totals(ledger).withColumnRenamed("account", "payer")
    since_assigned = col("assigned_on").isNull() | (
        col("paid_on") >= col("assigned_on")
    )
    account_totals = (
        accounts.join(
            daily_totals, (col("account") == col("payer")) & since_assigned, "left"
        )
        .groupBy("account", "balance")
        .agg(
            zeroifnull(F.sum("n_payments")).alias("n_payments"),
            total(col("amount")).alias("paid"),
            (col("balance") - total(col("amount")))
            .cast(MONEY_TOTAL)
            .alias("remaining"),
            F.max(when(col("has_positive"), col("paid_on"))).alias("last_paid_on"),
        )
    )
    state = (
        when(col("remaining") <= 0, "settled")
        .when(col("paid") > 0, "partial")
        .otherwise("unpaid")
    )
    return account_totals.withColumn("state", state)


def find_unapplied_payments(
    portfolio: DataFrame, ledger: DataFrame, run_date: date
) -> DataFrame:
    """Return positive payments whose account is missing from the portfolio or has no row marked as paid."""
    accounts = (
        _with_account_key(portfolio)
        .groupBy("account")
        .agg(bool_and(is_blank(col("tipo_pago"))).alias("is_unmarked"))
    )
    payments = ledger.filter(col("amount") > 0).select(
        "account", "paid_on", "amount", "archivo"
    )
    reason = when(col("is_unmarked").isNull(), "unknown_account").when(
        col("is_unmarked"), "not_marked"
    )
    days_waiting = datediff(lit(run_date), "paid_on")
    joined = LookupTable(accounts, ["account"]).join(payments, "left")
    with_reason = joined.select(
        *payments.columns, reason.alias("reason"), days_waiting.alias("days_waiting")
    )
    return with_reason.dropna(subset="reason")


def evaluate_promises(
    portfolio: DataFrame, ledger: DataFrame, run_date: date
) -> DataFrame:
    """Classify each promise to pay as ``kept``, ``broken`` or ``open`` from the net amount paid around its date."""
    promise_key = ["account", "promised_on"]
    with_promise_date = with_columns_no_pushdown(
        _with_account_key(portfolio), promised_on=read_date(col("fechapromesa"))
    )
    promises = with_promise_date.select(*promise_key).dropna().distinct()
    payments_in_window = time_range_join(
        promises,
        aggregate_daily_totals(ledger),
        ["account"],
        "promised_on",
        "paid_on",
        before=_EARLY_PAYMENT_WINDOW,
        after=_GRACE_PERIOD,
    )
    paid = total(col("amount")).alias("paid")
    totals = (
        promises.unionByName(payments_in_window, allowMissingColumns=True)
        .groupBy(*promise_key)
        .agg(paid)
    )
    within_grace = col("promised_on") >= lit(run_date - _GRACE_PERIOD)
    return totals.withColumn(
        "outcome",
        when(col("paid") > 0, "kept").when(within_grace, "open").otherwise("broken"),
    )


def _with_account_key(portfolio: DataFrame) -> DataFrame:
    return portfolio.withColumn("account", account_key(col("cuenta"))).filter(
        col("account").isNotNull()
    )
