"""Combine messages and calls into debtor contact attempts, with their cost and attributed payments."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    lit,
    lower,
    to_date,
    trim,
    when,
    zeroifnull,
)

from dunlake.functions.accounts import account_key
from dunlake.functions.dates import format_month
from dunlake.functions.money import total
from dunlake.functions.text import blank_to_null, read_amount
from dunlake.operators.ranking import first_row_per_key
from dunlake.operators.time_joins import time_range_join
from dunlake.plans.dialer.calls import enrich_calls
from dunlake.rules import Channel
from dunlake.sources.exports import Destination, ExportResult, write_export

# Provider receipt statuses for a delivered or read message.
REACHED_STATUSES = ("ENTREGADO", "LEIDO")
UNATTRIBUTED = "NONE"

_MESSAGE_CHANNELS = (Channel.SMS.value, Channel.EMAIL.value, Channel.BOT.value)


def contact_key(contact: Column) -> Column:
    """Trim and lowercase a phone number or email address, returning null if it is blank."""
    return blank_to_null(lower(trim(contact)))


def build_contact_attempts(
    sends: DataFrame, receipts: DataFrame, calls: DataFrame, minute_price: int = 45
) -> DataFrame:
    """Return deduplicated sends and calls with a ``reached`` flag. Calls cost ``minute_price`` per started minute."""
    delivered_ids = receipts.filter(col("status").isin(*REACHED_STATUSES)).select(
        "send_id"
    )
    # Deduplicating on send_id alone leaves the receipts partitioned and sorted by the join key.
    delivered = first_row_per_key(delivered_ids, ["send_id"], ["send_id"]).withColumn(
        "reached", lit(True)
    )
    distinct_sends = first_row_per_key(
        sends.filter(col("channel").isin(*_MESSAGE_CHANNELS)), ["send_id"], ["sent_at"]
    )
    message_attempts = distinct_sends.join(delivered, "send_id", "left").select(
        "channel",
        col("send_id").alias("attempt_id"),
        col("sent_at").alias("attempt_time"),
        "identificacion",
        account_key(col("cuenta")).alias("account"),
        contact_key(col("dato_contacto")).alias("contact"),
        "template_name",
        zeroifnull(read_amount(col("cost"))).alias("cost"),
        col("reached").isNotNull().alias("reached"),
    )
    billed_minutes = ceil(greatest("length_sec", lit(0)) / 60)
    call_attempts = first_row_per_key(
        enrich_calls(calls), ["call_id"], ["call_time"]
    ).select(
        lit(Channel.IVR.value).alias("channel"),
        col("call_id").alias("attempt_id"),
        col("call_time").alias("attempt_time"),
        col("vendor_lead_code").alias("identificacion"),
        "account",
        contact_key(col("phone_number")).alias("contact"),
        (billed_minutes * minute_price).alias("cost"),
        col("effective").alias("reached"),
    )
    return message_attempts.unionByName(call_attempts, allowMissingColumns=True)


def attribute_payments(
    attempts: DataFrame, ledger: DataFrame, days_back: int = 7
) -> DataFrame:
    """Attribute each account's daily positive payments to its latest successful attempt (last-touch attribution).

    The attempt must fall on the payment date or up to ``days_back`` days earlier. Both sides are reduced to one row
    per account and day before the join to avoid skew.
    """
    latest_first = [desc("attempt_time"), "channel", desc("attempt_id")]
    reached = attempts.filter(col("reached") & col("account").isNotNull())
    touches = reached.select(
        "account",
        "channel",
        "attempt_id",
        "attempt_time",
        to_date("attempt_time").alias("day"),
    )
    daily_payments = (
        ledger.filter(col("amount") > 0)
        .groupBy("account", "paid_on")
        .agg(count("*").alias("n_payments"), F.sum("amount").alias("recovered"))
    )
    matched = time_range_join(
        daily_payments,
        first_row_per_key(touches, ["account", "day"], latest_first),
        ["account"],
        "paid_on",
        "day",
        before=timedelta(days=days_back),
        after=timedelta(hours=1),
    )
    # The fallback row has no attempt and sorts last, so it is kept only when no attempt matched.
    return first_row_per_key(
        matched.unionByName(daily_payments, allowMissingColumns=True),
        ["account", "paid_on"],
        latest_first,
    )


def aggregate_by_channel(attempts: DataFrame, attributions: DataFrame) -> DataFrame:
    """Aggregate attempts, reach, cost and recovery by month and channel. Unmatched payments go to ``UNATTRIBUTED``."""
    attempt_stats = attempts.groupBy(
        format_month(col("attempt_time")).alias("mes"), "channel"
    ).agg(
        count("*").alias("n_attempts"),
        count_if("reached").alias("n_reached"),
        count_distinct("account").alias("n_accounts"),
        F.sum("cost").alias("cost"),
    )
    month = format_month(coalesce(to_date("attempt_time"), "paid_on")).alias("mes")
    payments = attributions.fillna(UNATTRIBUTED, "channel").select(
        month, "channel", "n_payments", "recovered"
    )
    totals = (
        attempt_stats.unionByName(payments, allowMissingColumns=True)
        .groupBy("mes", "channel")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("n_attempts", "n_reached", "n_accounts")
            ),
            total(col("cost")).alias("cost"),
            zeroifnull(F.sum("n_payments")).alias("n_payments"),
            total(col("recovered")).alias("recovered"),
        )
    )
    return totals.withColumn(
        "recovered_per_peso",
        when(totals.cost > 0, totals.recovered / totals.cost.cast("double")),
    )


def export_attempts(
    attempts: DataFrame, attributions: DataFrame, destination: Destination
) -> ExportResult:
    """Export every attempt with its attributed payment amount in ``credited``."""
    credited = attributions.groupBy("channel", "attempt_id").agg(
        F.sum("recovered").alias("credited")
    )
    export_df = attempts.join(credited, ["channel", "attempt_id"], "left").withColumn(
        "credited", zeroifnull("credited")
    )
    return write_export(export_df, destination, "GESTIONES_")
