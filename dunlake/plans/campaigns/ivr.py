"""IVR dialer campaign: one lead per phone number, using the account with the highest balance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc

from dunlake.functions.text import if_blank
from dunlake.operators.columns import BLANK, apply_layout, layout_from_headers
from dunlake.operators.contacts import unpivot_phones
from dunlake.operators.ranking import first_row_per_key, with_global_row_number
from dunlake.plans.campaigns.eligibility import (
    ELIGIBILITY_INPUT,
    DEFAULT_CAMPAIGN_SPEC,
    CampaignSpec,
    filter_eligible_rows,
    build_balance_ordering,
)
from dunlake.schemas import SLOTS_AND_OWN_LINE
from dunlake.sources.exports import Destination, ExportResult, write_export

IVR_INPUT = (
    *ELIGIBILITY_INPUT,
    "fecha_asignacion",
    "fecha_vencimiento",
    "fechagestion_contactodirecto",
    *SLOTS_AND_OWN_LINE,
)

# Headers expected by the current dialer and the legacy 14-column dialer.
_TRAILING_HEADERS = layout_from_headers(
    ["FECHA_ASIGNACION", "FECHA_CONTACTO", "MONTO_INICIAL", "DESCUENTO"]
)
_LAYOUT = {
    **layout_from_headers(
        ["VENDOR LEAD CODE", "SOURCE ID", "PHONE NUMBER", "TITLE", "FIRST NAME"]
    ),
    "**": BLANK,
    "LAST NAME": "last_name",
    **_TRAILING_HEADERS,
}
_LEGACY_LAYOUT = {
    "Telefono 1": "phone_number",
    "Telefono 2": BLANK,
    "Telefono 3": BLANK,
    "**": BLANK,
    "cc": "vendor_lead_code",
    "CRM Origen": "title",
    "**2": BLANK,
    "CUENTA": "source_id",
    "MARCA": "first_name",
    "FLP": "last_name",
    **_TRAILING_HEADERS,
}


def ivr_contacts(
    portfolio: DataFrame, spec: CampaignSpec = DEFAULT_CAMPAIGN_SPEC
) -> DataFrame:
    """Deduplicate eligible rows by phone across all accounts, keeping the highest balance, then the lowest account."""
    contacts = unpivot_phones(
        filter_eligible_rows(portfolio, spec, IVR_INPUT),
        SLOTS_AND_OWN_LINE,
        spec.may_use,
    )
    return first_row_per_key(contacts, ["contact"], build_balance_ordering("cuenta"))


def build_ivr_list(
    portfolio: DataFrame, spec: CampaignSpec = DEFAULT_CAMPAIGN_SPEC
) -> DataFrame:
    """Build leads in the dialer's fixed schema, repurposing its fields for the product line, stage and due date.

    Account numbers keep their punctuation because agents search for them in the source format.
    """
    return _format_leads(ivr_contacts(portfolio, spec))


def build_legacy_ivr_list(
    portfolio: DataFrame, spec: CampaignSpec = DEFAULT_CAMPAIGN_SPEC
) -> DataFrame:
    """Build the IVR list with the legacy dialer's column names, omitting its blank columns."""
    non_blank_layout = {
        header: source
        for header, source in _LEGACY_LAYOUT.items()
        if source is not BLANK
    }
    return apply_layout(build_ivr_list(portfolio, spec), non_blank_layout).toDF(
        *layout_from_headers(non_blank_layout).values()
    )


def assign_dial_order(leads: DataFrame) -> DataFrame:
    """Assign each row from :func:`build_ivr_list` its position in the dial order."""
    output_columns = ["phone_number", "source_id", "fecha_contacto", "first_name"]
    return with_global_row_number(
        leads.select(*output_columns), _build_dial_ordering()
    ).select("position", *output_columns)


def export_ivr(
    portfolio: DataFrame,
    destination: Destination,
    spec: CampaignSpec = DEFAULT_CAMPAIGN_SPEC,
    legacy: bool = False,
    by_phone: bool = False,
) -> ExportResult:
    """Build and export the full IVR list."""
    return write_ivr(ivr_contacts(portfolio, spec), destination, legacy, by_phone)


def write_ivr(
    contacts: DataFrame,
    destination: Destination,
    legacy: bool = False,
    by_phone: bool = False,
) -> ExportResult:
    """Write contacts in the current or ``legacy`` layout, in dial order or, if ``by_phone``, ascending phone order."""
    layout = _LEGACY_LAYOUT if legacy else _LAYOUT
    sort_columns = ["phone_number"] if by_phone else _build_dial_ordering()
    return write_export(
        _format_leads(contacts), destination, "IVR_", layout, order=sort_columns
    )


def _format_leads(contacts: DataFrame) -> DataFrame:
    column_mapping = {
        "vendor_lead_code": "identificacion",
        "source_id": "cuenta",
        "phone_number": "contact",
        "title": "origen",
        "first_name": "marca",
        "last_name": "fecha_vencimiento",
        "fecha_asignacion": "fecha_asignacion",
        "fecha_contacto": if_blank(col("fechagestion_contactodirecto"), "0"),
        "monto_inicial": "amount_due",
        "descuento": "descuento",
    }
    return apply_layout(contacts, column_mapping)


def _build_dial_ordering() -> list[Column]:
    """Return descending sort expressions for last contact date, stage and phone, all compared as strings."""
    return [desc("fecha_contacto"), desc("first_name"), desc("phone_number")]
