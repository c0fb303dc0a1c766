"""Email campaign: select the primary email address of each eligible account, excluding placeholders."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lower

from dunlake.functions.emails import email_channel, is_usable_email
from dunlake.functions.money import format_thousands
from dunlake.functions.names import clean_name
from dunlake.operators.columns import layout_from_headers, with_columns_no_pushdown
from dunlake.operators.ranking import first_row_per_key
from dunlake.plans.campaigns.eligibility import (
    DEFAULT_CAMPAIGN_SPEC,
    CampaignSpec,
    filter_eligible_rows,
    build_balance_ordering,
)
from dunlake.plans.campaigns.written import (
    LEADING_LAYOUT,
    MESSAGING_INPUT,
    build_leading_columns,
)
from dunlake.sources.exports import Destination, ExportResult, write_export

EMAIL_INPUT = (*MESSAGING_INPUT, "email1")

_LAYOUT = LEADING_LAYOUT | layout_from_headers(["descuento", "DEUDA_REAL", "FLP"])


def get_email_contacts(
    portfolio: DataFrame,
    spec: CampaignSpec = DEFAULT_CAMPAIGN_SPEC,
    placeholders: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate eligible rows by account and lowercased email address, keeping the highest balance.

    ``placeholders`` lists additional strings that exclude an address, such as the creditor's own domain.
    """
    eligible_df = with_columns_no_pushdown(
        filter_eligible_rows(portfolio, spec, EMAIL_INPUT), contact=lower("email1")
    )
    valid_df = eligible_df.filter(is_usable_email(col("contact"), placeholders))
    return first_row_per_key(valid_df, ["account", "contact"], build_balance_ordering())


def build_email_list(
    portfolio: DataFrame,
    run_time: datetime,
    spec: CampaignSpec = DEFAULT_CAMPAIGN_SPEC,
    placeholders: Sequence[str] = (),
) -> DataFrame:
    """Build the email recipient list with amounts due. ``canal`` flags fields containing multiple addresses."""
    return _format_recipients(
        get_email_contacts(portfolio, spec, placeholders), run_time
    )


def export_email(
    portfolio: DataFrame,
    destination: Destination,
    spec: CampaignSpec = DEFAULT_CAMPAIGN_SPEC,
    placeholders: Sequence[str] = (),
) -> ExportResult:
    """Build and export the full email list."""
    return write_email(get_email_contacts(portfolio, spec, placeholders), destination)


def write_email(contacts: DataFrame, destination: Destination) -> ExportResult:
    """Write contacts sorted by product line and email address."""
    sort_columns = ["crm", "dato_contacto", "edad_mora", "canal", "cuenta_next"]
    recipients_df = _format_recipients(contacts, destination.run_time)
    return write_export(
        recipients_df, destination, "EMAIL_Multimarca_", _LAYOUT, order=sort_columns
    )


def _format_recipients(contacts: DataFrame, run_time: datetime) -> DataFrame:
    return contacts.withColumn("full_name", clean_name(col("nombrecompleto"))).select(
        *build_leading_columns(email_channel(col("contact")), run_time),
        "descuento",
        format_thousands(col("deuda_real")).alias("deuda_real"),
        col("fecha_vencimiento").alias("flp"),
    )
