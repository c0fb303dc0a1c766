"""Daily outreach plan: one contact per person, on their least recently used channel."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bool_or,
    col,
    desc,
    get,
    lit,
    to_date,
    when,
)

from dunlake.functions.accounts import account_key, clean_account
from dunlake.functions.emails import email_channel
from dunlake.operators.actions import run_concurrently
from dunlake.operators.columns import require_columns
from dunlake.operators.ranking import first_row_per_key
from dunlake.operators.skew import LookupTable, repartition_by_key, detect_hot_keys
from dunlake.plans.campaigns.channels import (
    CHANNEL_INPUT,
    DEFAULT_MESSAGE_OPTIONS,
    MessageOptions,
    get_channel_contacts,
    staged_contacts,
    write_contacts,
)
from dunlake.plans.campaigns.eligibility import DEFAULT_CAMPAIGN_SPEC, CampaignSpec
from dunlake.plans.outreach.attempts import build_contact_attempts, contact_key
from dunlake.plans.outreach.suppression import build_suppression_list
from dunlake.plans.payments.feeds import get_valid_payments
from dunlake.rules import Channel
from dunlake.sources.exports import Destination, ExportResult
from dunlake.sources.scratch import truncate_lineage
from dunlake.sources.tables import read_table

# Ordered from cheapest to most expensive.
_CHANNEL_PRIORITY = (Channel.EMAIL, Channel.SMS, Channel.IVR, Channel.BOT)
# Channels whose lists have one row per account and phone number.
_ACCOUNT_PHONE_CHANNELS = (Channel.SMS, Channel.BOT)
_COOLDOWN_PERIOD = timedelta(days=7)
_PERSON = "identificacion"
# Join key from a candidate back to its row in the channel's contact list. Only needed for exports.
_LIST_ROW_KEY = ("row_id", "listed_contact")


@dataclass(frozen=True)
class Logs:
    """History of message sends, delivery receipts, calls and payments."""

    sends: DataFrame
    receipts: DataFrame
    calls: DataFrame
    feeds: DataFrame

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Logs":
        """Load the logs from the tables in ``data_dir``."""
        table_names = (
            "message_sends",
            "delivery_receipts",
            "call_results",
            "payment_feeds",
        )
        return cls(*(read_table(spark, data_dir, name) for name in table_names))


def build_daily_plan(
    portfolio: DataFrame,
    logs: Logs,
    run_date: date,
    spec: CampaignSpec = DEFAULT_CAMPAIGN_SPEC,
    options: MessageOptions = DEFAULT_MESSAGE_OPTIONS,
) -> DataFrame:
    """Return the selected channel, contact and account for each person without writing any exports.

    Excludes suppressed contacts, as well as people reached and accounts that paid in the last seven days.
    """
    return _select_best_contacts(
        _build_channel_lists(portfolio, spec, options), logs, run_date
    ).drop(*_LIST_ROW_KEY)


def export_daily_plan(
    portfolio: DataFrame,
    logs: Logs,
    destination: Destination,
    spec: CampaignSpec = DEFAULT_CAMPAIGN_SPEC,
    options: MessageOptions = DEFAULT_MESSAGE_OPTIONS,
) -> list[ExportResult]:
    """Export the rows that :func:`build_daily_plan` selects, using each channel's campaign layout and sort order."""
    spark = portfolio.sparkSession
    staged = run_concurrently(
        spark,
        lambda channel: staged_contacts(portfolio, channel, spec, options),
        _CHANNEL_PRIORITY,
    )
    channel_lists = dict(zip(_CHANNEL_PRIORITY, staged))
    plan = truncate_lineage(
        _select_best_contacts(
            channel_lists, logs, destination.run_time.date(), ties=_LIST_ROW_KEY
        )
    )

    def write_channel(channel: Channel) -> ExportResult:
        channel_plan = plan.filter(col("channel") == channel.value)
        selected_keys = channel_plan.select(
            "row_id", col("listed_contact").alias("contact")
        )
        return write_contacts(
            channel_lists[channel].join(
                selected_keys, selected_keys.columns, "left_semi"
            ),
            channel,
            destination,
            options,
        )

    return run_concurrently(spark, write_channel, _CHANNEL_PRIORITY)


def _build_channel_lists(
    portfolio: DataFrame, spec: CampaignSpec, options: MessageOptions
) -> dict[Channel, DataFrame]:
    """Build the contact list for each channel.

    Channels that deduplicate within an account are pre-partitioned by account, so each row is shuffled once rather
    than once per phone. Hot accounts, such as placeholder numbers, skip this step and are distributed by phone instead.
    """
    require_columns(portfolio, chain(spec.input_columns, *CHANNEL_INPUT.values()))
    account = clean_account(col("cuenta"))
    keyed = portfolio.withColumn("_key", account)
    is_hot = detect_hot_keys(keyed.filter(col("_key") != ""), ["_key"])
    hot_rows, non_hot_rows = (
        keyed.filter(condition).drop("_key") for condition in (is_hot, ~is_hot)
    )

    def build_contact_list(channel: Channel) -> DataFrame:
        subsets = (
            (repartition_by_key(non_hot_rows, account), hot_rows)
            if channel in _ACCOUNT_PHONE_CHANNELS
            else (portfolio,)
        )
        contact_dfs = (
            get_channel_contacts(subset, channel, spec, options) for subset in subsets
        )
        return reduce(lambda acc, df: acc.union(df), contact_dfs)

    return {channel: build_contact_list(channel) for channel in _CHANNEL_PRIORITY}


def _select_candidates(channel: Channel, contacts: DataFrame) -> DataFrame:
    if channel == Channel.EMAIL:
        contacts = contacts.filter(email_channel(col("contact")) == channel.value)
    return contacts.select(
        _PERSON,
        lit(channel.value).alias("channel"),
        contact_key(col("contact")).alias("contact"),
        account_key(col("cuenta")).alias("account"),
        "amount_due",
        "row_id",
        col("contact").alias("listed_contact"),
    ).filter(
        (col(_PERSON) != "") & col("account").isNotNull() & (col("amount_due") != 0)
    )


def _select_best_contacts(
    channel_lists: Mapping[Channel, DataFrame],
    logs: Logs,
    run_date: date,
    ties: Sequence[str] = (),
) -> DataFrame:
    cooldown_start = lit(run_date - _COOLDOWN_PERIOD)
    channels = [channel.value for channel in _CHANNEL_PRIORITY]
    recent_payments = get_valid_payments(logs.feeds).filter(
        (col("amount") > 0) & (col("paid_on") >= cooldown_start)
    )
    person_history = (
        build_contact_attempts(logs.sends, logs.receipts, logs.calls)
        .groupBy(_PERSON)
        .agg(
            bool_or(col("reached") & (to_date("attempt_time") >= cooldown_start)).alias(
                "just_reached"
            ),
            *(
                F.max(when(col("channel") == channel, col("attempt_time"))).alias(
                    channel
                )
                for channel in channels
            ),
        )
    )
    suppressed = LookupTable(
        build_suppression_list(logs.sends, logs.receipts).select("contact"), ["contact"]
    )
    recent_payers = LookupTable(
        recent_payments.select("account").distinct(), ["account"]
    )

    candidates = reduce(
        lambda acc, df: acc.union(df),
        (_select_candidates(*item) for item in channel_lists.items()),
    )
    eligible = recent_payers.join(suppressed.join(candidates, "left_anti"), "left_anti")
    candidate_order = [desc("amount_due"), "account", "contact", *ties]
    # Keep one candidate per person and channel before the join to avoid skew.
    with_history = first_row_per_key(
        eligible, [_PERSON, "channel"], candidate_order
    ).join(person_history, _PERSON, "left")
    channel_rank = array_position(lit(channels), col("channel")).cast("int")
    with_last_tried = with_history.withColumn(
        "last_tried", get(array(*channels), channel_rank - 1)
    )
    best_contacts = first_row_per_key(
        with_last_tried.filter(~col("just_reached").eqNullSafe(True)),
        [_PERSON],
        ["last_tried", channel_rank],
    )
    return best_contacts.drop("just_reached", *channels)
