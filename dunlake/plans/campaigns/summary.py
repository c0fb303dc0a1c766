"""Campaign size and reach metrics, computed before export. This module does not write files."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    count,
    count_distinct,
    lit,
    lower,
    row_number,
    struct,
    when,
    zeroifnull,
)

from dunlake.functions.emails import is_usable_email
from dunlake.functions.money import currency, format_thousands, truncate_to_pesos
from dunlake.operators.contacts import has_usable_phone
from dunlake.plans.campaigns.channels import get_channel_contacts
from dunlake.plans.campaigns.eligibility import (
    DEFAULT_CAMPAIGN_SPEC,
    CampaignSpec,
    filter_eligible_rows,
)
from dunlake.plans.campaigns.ivr import IVR_INPUT, ivr_contacts
from dunlake.rules import ORIGINS, STAGES, Channel, PhoneKind
from dunlake.schemas import MOBILE_SLOTS
from dunlake.sources.tables import create_literal_dataframe

TOTAL = "Total"

_MEASURES = ("accounts", "debt", "records")


def campaign_size(contacts: DataFrame) -> DataFrame:
    """Aggregate a channel's contacts into one row: row count, distinct account count and total amount due."""
    return contacts.agg(
        count("*").alias("n_rows"),
        count_distinct("account").alias("n_accounts"),
        zeroifnull(F.sum("amount_due")).alias("total_due"),
    )


def summarize_campaign(
    portfolio: DataFrame, channel: Channel, spec: CampaignSpec = DEFAULT_CAMPAIGN_SPEC
) -> DataFrame:
    """Aggregate accounts, undiscounted debt and contact rows by stage and origin, including ``Total`` rows.

    Missing combinations are zero-filled. An account that spans several groups is counted in the one where its
    debt is highest.
    """
    dimensions = ["stage", "origin"]
    contacts_df = get_channel_contacts(portfolio, channel, spec).withColumnsRenamed(
        {"marca": "stage", "origen": "origin"}
    )
    max_debt_key = F.min(
        struct((-truncate_to_pesos(col("balance"))).alias("minus_debt"), "contact")
    )
    # Pre-aggregate to one row per account, stage and origin, regardless of how many contacts the account has.
    grouped_df = contacts_df.groupBy("account", *dimensions).agg(
        count("*").alias("records"), max_debt_key.alias("largest")
    )
    is_primary_group = (
        row_number().over(Window.partitionBy("account").orderBy("largest")) == 1
    ).cast("int")
    measures_df = grouped_df.withColumns(
        {
            "accounts": is_primary_group,
            "debt": -col("largest.minus_debt") * is_primary_group,
        }
    )
    combinations_df = create_literal_dataframe(
        portfolio.sparkSession, dimensions, product(STAGES, ORIGINS)
    )
    densified_df = measures_df.select(*dimensions, *_MEASURES).unionByName(
        combinations_df, allowMissingColumns=True
    )
    return (
        densified_df.cube(*dimensions)
        .agg(*(zeroifnull(F.sum(name)).alias(name) for name in _MEASURES))
        .fillna(TOTAL)
    )


def pivot_to_grids(summary: DataFrame) -> DataFrame:
    """Pivot a summary into one grid per measure, with a column per origin and Colombian number formatting."""
    unpivoted_df = summary.unpivot(
        ["stage", "origin"], list(_MEASURES), "grid", "value"
    )
    origins = [*ORIGINS, TOTAL]
    pivoted_df = unpivoted_df.groupBy("grid", "stage").agg(
        *(
            zeroifnull(F.sum(when(col("origin") == origin, col("value")))).alias(origin)
            for origin in origins
        )
    )
    is_debt = col("grid") == "debt"
    formatted_columns = (
        when(is_debt, currency(col(o), ".")).otherwise(format_thousands(col(o), "."))
        for o in origins
    )
    return pivoted_df.select(
        "grid",
        "stage",
        *(
            column.alias(origin.lower())
            for origin, column in zip(origins, formatted_columns)
        )
    )


def sort_grids(grids: DataFrame) -> DataFrame:
    """Sort the result of :func:`pivot_to_grids` by grid, then by stage from earliest to latest, with the total last."""
    return grids.orderBy("grid", array_position(lit([*STAGES, TOTAL]), col("stage")))


def compute_channel_reach(
    portfolio: DataFrame, spec: CampaignSpec = DEFAULT_CAMPAIGN_SPEC
) -> DataFrame:
    """Aggregate eligible accounts and their debt by the combination of channels that reaches them, including none.

    A mobile number or email address counts for every account that lists it, but IVR assigns each phone to one account.
    """
    channel_flags = ["by_sms", "by_email", "by_ivr"]
    messaging_df = filter_eligible_rows(portfolio, spec, (*IVR_INPUT, "email1")).select(
        "account",
        "deuda_real",
        has_usable_phone(
            MOBILE_SLOTS, lambda phone: spec.may_use(phone, PhoneKind.MOBILE)
        ).alias("by_sms"),
        is_usable_email(lower("email1")).alias("by_email"),
    )
    ivr_df = ivr_contacts(portfolio, spec).select("account", lit(True).alias("by_ivr"))
    accounts_df = (
        messaging_df.unionByName(ivr_df, allowMissingColumns=True)
        .groupBy("account")
        .agg(
            F.max("deuda_real").alias("debt"),
            *(bool_or(flag).eqNullSafe(True).alias(flag) for flag in channel_flags)
        )
    )
    combinations_df = create_literal_dataframe(
        portfolio.sparkSession,
        channel_flags,
        product([False, True], repeat=len(channel_flags)),
    )
    return (
        accounts_df.unionByName(combinations_df, allowMissingColumns=True)
        .groupBy(*channel_flags)
        .agg(
            count("account").alias("n_accounts"),
            zeroifnull(F.sum("debt")).alias("debt"),
        )
    )
