"""Payment attribution by delinquency stage, preceding call and assignment cohort."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from dunlake.functions.dates import format_month, week_start
from dunlake.functions.money import total
from dunlake.functions.text import if_blank
from dunlake.operators.skew import LookupTable
from dunlake.operators.time_joins import time_range_join
from dunlake.plans.dialer.calls import enrich_calls, deduplicate_calls
from dunlake.plans.history.states import (
    aggregate_first_state,
    deduplicate_hot_accounts,
    aggregate_last_state,
    snapshot_rows,
)
from dunlake.plans.payments.feeds import PAYMENT_KEY
from dunlake.plans.payments.ledger import aggregate_daily_totals
from dunlake.rules import NO_STAGE

UNASSIGNED = "Sin asignar"

# Maximum age of a snapshot or call that a payment can be attributed to.
_LOOKBACK_WINDOW = timedelta(days=7)
_ACCOUNT_DAY_KEY = ["account", "paid_on"]


def aggregate_by_stage(snapshots: DataFrame, ledger: DataFrame) -> DataFrame:
    """Aggregate payments, paying accounts and net recovery by month, origin and stage, as the basis for commission.

    Each payment is attributed to its account's latest state within the 7-day lookback window. Unmatched payments
    are labeled ``Sin asignar``, so the totals reconcile with the ledger.
    """
    daily_totals = aggregate_daily_totals(ledger)
    states = deduplicate_hot_accounts(snapshots).withColumn(
        "stage", if_blank(col("stage"), NO_STAGE)
    )
    recent_states = time_range_join(
        daily_totals.select(*_ACCOUNT_DAY_KEY),
        states,
        ["account"],
        "paid_on",
        "snapshot_day",
        before=_LOOKBACK_WINDOW,
    )
    latest_states = (
        recent_states.groupBy(*_ACCOUNT_DAY_KEY)
        .agg(aggregate_last_state("origen", "stage").alias("state"))
        .select(*_ACCOUNT_DAY_KEY, "state.*")
    )
    attributed = daily_totals.join(latest_states, _ACCOUNT_DAY_KEY, "left").fillna(
        UNASSIGNED, ["origen", "stage"]
    )
    return attributed.groupBy(
        format_month(col("paid_on")).alias("mes"), "origen", "stage"
    ).agg(
        F.sum("n_payments").alias("n_payments"),
        count_distinct("account").alias("n_accounts"),
        total(col("amount")).alias("recovered"),
    )


def attribute_to_calls(calls: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each positive payment with its account's call count and last effective call, from 0 to 7 days prior."""
    payments = ledger.filter(col("amount") > 0).select(*PAYMENT_KEY)
    account_calls = enrich_calls(calls).filter(col("account").isNotNull())
    effective_call = when(col("effective"), struct("call_time", "call_id", "agent_id"))
    daily_calls = (
        deduplicate_calls(
            account_calls, "account", "call_day", "call_time", "effective", "agent_id"
        )
        .groupBy("account", "call_day")
        .agg(count("*").alias("n_calls"), F.max(effective_call).alias("last"))
    )
    payment_days = payments.select(*_ACCOUNT_DAY_KEY).distinct()
    recent_calls = time_range_join(
        payment_days,
        daily_calls,
        ["account"],
        "paid_on",
        "call_day",
        before=_LOOKBACK_WINDOW,
    )
    call_summary = recent_calls.groupBy(*_ACCOUNT_DAY_KEY).agg(
        F.sum("n_calls").alias("n_calls"), F.max("last").alias("last")
    )
    return (
        LookupTable(call_summary, _ACCOUNT_DAY_KEY)
        .join(payments, "left")
        .select(
            *PAYMENT_KEY,
            zeroifnull("n_calls").alias("n_calls"),
            "last.call_id",
            "last.agent_id",
            datediff("paid_on", col("last.call_time").cast("date")).alias(
                "days_after_call"
            ),
        )
    )


def build_vintage_curves(
    snapshots: DataFrame, ledger: DataFrame, weeks: int = 8
) -> DataFrame:
    """Compute each weekly cohort's cumulative recovery within 1 to ``weeks`` weeks of an account's first snapshot."""
    first_states = (
        snapshot_rows(snapshots)
        .groupBy("account")
        .agg(aggregate_first_state("snapshot_day", "debt").alias("entry"))
    )
    first_states = first_states.select("account", "entry.*").filter(col("debt") > 0)
    days_since_entry = datediff("paid_on", "snapshot_day")
    horizons = {
        f"week{week}": days_since_entry.between(0, 7 * week - 1)
        for week in range(1, weeks + 1)
    }
    account_recovery = (
        first_states.join(aggregate_daily_totals(ledger), "account", "left")
        .groupBy("account", "snapshot_day", "debt")
        .agg(
            *(
                F.sum(when(in_horizon, col("amount"))).alias(name)
                for name, in_horizon in horizons.items()
            )
        )
    )
    cohorts = account_recovery.groupBy(
        week_start(col("snapshot_day")).alias("cohort_week")
    ).agg(
        count("*").alias("n_accounts"),
        total(col("debt")).alias("assigned_debt"),
        array(*(total(col(name)) for name in horizons)).alias("curve"),
    )
    curve_points = cohorts.select(
        "*", posexplode("curve").alias("earlier_weeks", "recovered")
    )
    return curve_points.select(
        "cohort_week",
        (col("earlier_weeks") + 1).alias("week_no"),
        "n_accounts",
        "assigned_debt",
        "recovered",
        (col("recovered").cast("double") / col("assigned_debt").cast("double")).alias(
            "recovery_rate"
        ),
    )
