"""Channel-independent views of the audience selected by a campaign's filters."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col

from dunlake.functions.text import read_date
from dunlake.operators.contacts import unpivot_phones
from dunlake.operators.ranking import first_row_per_key
from dunlake.plans.campaigns.eligibility import (
    DEFAULT_CAMPAIGN_SPEC,
    CampaignSpec,
    filter_eligible_rows,
    build_balance_ordering,
)
from dunlake.schemas import PHONE_SLOTS


def audience(portfolio: DataFrame, spec: CampaignSpec) -> DataFrame:
    """Return the eligible row with the highest balance for each account, including the savings from its discount."""
    eligible = filter_eligible_rows(portfolio, spec, ["fecha_asignacion"])
    return first_row_per_key(eligible, ["account"], build_balance_ordering()).select(
        col("account").alias("cuenta"),
        "identificacion",
        "marca",
        "origen",
        read_date(col("fecha_asignacion")).alias("assigned_on"),
        "descuento",
        "deuda_real",
        "amount_due",
        (col("deuda_real") - col("amount_due")).alias("saving"),
    )


def get_own_line_phones(
    portfolio: DataFrame, spec: CampaignSpec = DEFAULT_CAMPAIGN_SPEC
) -> DataFrame:
    """Return each account's usable phones, restricting mobile accounts to their own line."""
    spec = replace(spec, own_line_only=True)
    contacts = unpivot_phones(
        filter_eligible_rows(portfolio, spec, PHONE_SLOTS), PHONE_SLOTS, spec.may_use
    )
    is_own_line = bool_or(col("contact").eqNullSafe(col("linea_min"))).alias(
        "is_own_line"
    )
    return contacts.groupBy(
        col("account").alias("cuenta"), col("contact").alias("phone")
    ).agg(is_own_line)
