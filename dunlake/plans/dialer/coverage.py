"""Dialing coverage and compliance: redial lists, frequency and calling-hours breaches, and unworked accounts."""

from calendar import SATURDAY, SUNDAY
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from dunlake.functions.accounts import account_key
from dunlake.functions.dates import (
    day_bit,
    interval_literal,
    format_month,
    month_start,
    period_number,
)
from dunlake.operators.ranking import running_sums
from dunlake.operators.skew import LookupTable, detect_hot_keys
from dunlake.plans.dialer.calls import enrich_calls, deduplicate_calls
from dunlake.plans.history.states import aggregate_last_state, snapshot_rows
from dunlake.rules import SATURDAY_CALLING_HOURS, WEEKDAY_CALLING_HOURS

_WEEK = timedelta(days=7)
_TIME_BUCKET_SIZE = timedelta(minutes=15)


def build_redial_list(
    leads: DataFrame,
    calls: DataFrame,
    ledger: DataFrame,
    run_date: date,
    max_calls: int = 5,
) -> DataFrame:
    """Return the leads to redial, based on activity in the seven days before ``run_date``.

    Excludes phones that answered or were called more than ``max_calls`` times, and accounts that made a payment.
    """
    lookback_bounds = lit(run_date - _WEEK), lit(run_date - timedelta(days=1))
    is_recent = col("call_day").between(*lookback_bounds)
    phone_stats_df = (
        enrich_calls(calls)
        .groupBy("phone_number")
        .agg(
            count_distinct(when(is_recent, col("call_id"))).alias("recent_calls"),
            F.max("call_time").alias("last_call_time"),
            bool_or(is_recent & col("effective")).alias("was_reached"),
        )
    )
    lead_columns = ["phone_number", "vendor_lead_code", "source_id", "monto_inicial"]
    enriched_df = (
        leads.select(*lead_columns)
        .join(phone_stats_df, "phone_number", "left")
        .fillna({"recent_calls": 0, "was_reached": False})
    )
    candidates_df = enriched_df.filter(
        ~col("was_reached") & (col("recent_calls") <= max_calls)
    )

    payers_df = (
        ledger.filter((col("amount") > 0) & col("paid_on").between(*lookback_bounds))
        .select("account")
        .distinct()
    )
    unpaid_df = LookupTable(payers_df, ["account"]).join(
        candidates_df.withColumn("account", account_key(col("source_id"))), "left_anti"
    )
    return unpaid_df.select(*lead_columns, "recent_calls", "last_call_time")


def find_frequency_breaches(
    calls: DataFrame, max_calls: int = 7, period: timedelta = _WEEK
) -> DataFrame:
    """Find people who were dialed more than ``max_calls`` times within any rolling ``period``.

    Each call emits a +1 event at call time and a -1 event one period later, so the rolling call count (``load``) is
    a running sum. Unlike a sliding window, this can be split into time buckets to handle hot keys.
    """
    person_key = "identificacion"
    person_calls_df = calls.withColumnRenamed("vendor_lead_code", person_key).filter(
        col(person_key) != ""
    )
    deltas = [
        struct(event_time.alias("time"), lit(delta).alias("change"))
        for event_time, delta in (
            (col("call_time"), 1),
            (col("call_time") + interval_literal(period), -1),
        )
    ]
    events_df = deduplicate_calls(person_calls_df, person_key, "call_time").select(
        person_key, inline(array(*deltas))
    )
    time_bucket = when(
        detect_hot_keys(person_calls_df, [person_key]),
        period_number(col("time"), _TIME_BUCKET_SIZE),
    )
    rolling_counts_df = running_sums(
        events_df, [person_key], ["time"], {"load": col("change")}, time_bucket
    )
    is_breach = col("load") > max_calls
    person_stats_df = (
        rolling_counts_df.filter(col("change") == 1)
        .groupBy(person_key)
        .agg(
            count("*").alias("n_calls"),
            count_if(is_breach).alias("n_breaches"),
            F.max("load").alias("peak_load"),
            F.min(when(is_breach, col("time"))).alias("first_breach_time"),
        )
    )
    return person_stats_df.filter(col("n_breaches") > 0)


def find_calls_outside_hours(
    calls: DataFrame, holidays: Sequence[date] = ()
) -> DataFrame:
    """Find calls made ``too_early``, ``too_late`` or on a ``rest_day`` (a Sunday or one of ``holidays``)."""
    weekday = F.weekday("call_day")
    hour = F.hour("call_time")
    start_hour, end_hour = (
        when(weekday == int(SATURDAY), saturday_hour).otherwise(weekday_hour)
        for saturday_hour, weekday_hour in zip(
            SATURDAY_CALLING_HOURS, WEEKDAY_CALLING_HOURS
        )
    )
    is_rest_day = (weekday == int(SUNDAY)) | col("call_day").isin(list(holidays))
    reason = (
        when(is_rest_day, "rest_day")
        .when(hour < start_hour, "too_early")
        .when(hour >= end_hour, "too_late")
    )
    breaches_df = (
        enrich_calls(calls).withColumn("reason", reason).dropna(subset="reason")
    )
    return deduplicate_calls(
        breaches_df,
        "call_time",
        "vendor_lead_code",
        "phone_number",
        "effective",
        "reason",
    )


def find_unworked_accounts(snapshots: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each month in which an account was assigned but not dialed, with its closing state and latest prior call."""
    snapshot_day = col("snapshot_day")
    assigned_df = (
        snapshot_rows(snapshots)
        .groupBy("account", month_start(snapshot_day).alias("month"))
        .agg(
            bit_count(bit_or(day_bit(snapshot_day))).alias("n_days"),
            aggregate_last_state("stage", "debt").alias("closing"),
        )
    )
    account_calls_df = enrich_calls(calls).filter(col("account").isNotNull())
    dialed_df = account_calls_df.groupBy(
        "account", month_start(col("call_day")).alias("month")
    ).agg(F.max("call_time").alias("time"))
    # The default range frame includes all rows for the current month, so it covers that month's calls too.
    last_call_time = F.max("time").over(Window.partitionBy("account").orderBy("month"))
    monthly_df = assigned_df.unionByName(
        dialed_df, allowMissingColumns=True
    ).withColumn("last_call_time", last_call_time)
    was_dialed = (col("last_call_time").cast("date") >= col("month")).eqNullSafe(True)
    return monthly_df.filter(col("n_days").isNotNull() & ~was_dialed).select(
        "account",
        format_month(col("month")).alias("mes"),
        "n_days",
        "closing.*",
        "last_call_time",
    )
