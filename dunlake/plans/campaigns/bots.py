"""Build voice-bot contact lists: single-phone (one phone per row) and multi-phone (up to three per row)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, desc, length

from dunlake.functions.names import clean_name
from dunlake.functions.text import recode
from dunlake.operators.columns import BLANK, apply_layout, layout_from_headers
from dunlake.operators.contacts import chunk_rows, phone_slots, unpivot_phones
from dunlake.operators.ranking import first_row_per_key
from dunlake.plans.campaigns.eligibility import (
    ELIGIBILITY_INPUT,
    DEFAULT_CAMPAIGN_SPEC,
    CampaignSpec,
    filter_eligible_rows,
    select_first_account_per_person,
    build_balance_ordering,
)
from dunlake.rules import SPOKEN_PRODUCT_LABELS
from dunlake.schemas import PHONE_SLOTS
from dunlake.sources.exports import Destination, ExportResult, write_export

BOT_INPUT = (*ELIGIBILITY_INPUT, "nombrecompleto", "fecha_vencimiento", *PHONE_SLOTS)

_PHONES_PER_PERSON = 9
_PHONE_COLUMNS = ("phone_number", "phone_number_2", "phone_number_3")

# Headers must match the exact spelling that the two bots expect.
_SINGLE_PHONE_LAYOUT = {
    **layout_from_headers(["NOMBRE CAMPANA", "IDENTIFICACION", "NOMBRE COMPLETO"]),
    "APELLIDO COMPLETO": BLANK,
    **layout_from_headers(["CELULAR", "MONTO"]),
    **dict.fromkeys(
        [
            "VENCIMIENTO",
            "PRODUCTO",
            "FIJO",
            "TELEFONO3",
            "DEMOGRAFICOS1",
            "DEMORAFICOS2",
        ],
        BLANK,
    ),
    **layout_from_headers(["MARCA", "FLP"]),
    "Producto_": "producto",
    "cuenta": "cuenta",
    "DCTO_": "dcto",
}
_MULTI_PHONE_LAYOUT = {
    **layout_from_headers(
        ["identificacion", *_PHONE_COLUMNS, "full_name", "saldo", "fecha_pago"]
    ),
    **layout_from_headers(["CUENTA", "PRODUCTO", "Edad_Mora", "DCTO", "order_filter"]),
}


def bot_contacts(
    portfolio: DataFrame, spec: CampaignSpec = DEFAULT_CAMPAIGN_SPEC
) -> DataFrame:
    """Return the eligible row with the highest balance for each account and phone."""
    eligible = filter_eligible_rows(portfolio, spec, BOT_INPUT).withColumn(
        "full_name", clean_name(col("nombrecompleto"))
    )
    return first_row_per_key(
        unpivot_phones(eligible, PHONE_SLOTS, spec.may_use),
        ["contact", "account"],
        build_balance_ordering(),
    )


def build_single_phone_list(
    portfolio: DataFrame, spec: CampaignSpec = DEFAULT_CAMPAIGN_SPEC
) -> DataFrame:
    """Build a list with one row per account and phone. A shared phone appears once for each account."""
    return _format_single_phone_rows(bot_contacts(portfolio, spec))


def build_multi_phone_list(
    portfolio: DataFrame, spec: CampaignSpec = DEFAULT_CAMPAIGN_SPEC
) -> DataFrame:
    """Build a list with one account per person and up to nine of its phones, three per row."""
    persons = select_first_account_per_person(
        filter_eligible_rows(portfolio, spec, BOT_INPUT),
        spec.may_use,
        _PHONES_PER_PERSON,
    )
    phones = col("phones")
    fields = {
        "identificacion": "identificacion",
        **dict(zip(_PHONE_COLUMNS, phone_slots(phones, len(_PHONE_COLUMNS)))),
        "full_name": clean_name(col("nombrecompleto")),
        "saldo": "amount_due",
        "fecha_pago": "fecha_vencimiento",
        "cuenta": "account",
        "producto": recode(col("origen"), SPOKEN_PRODUCT_LABELS),
        "edad_mora": "marca",
        "dcto": "descuento",
        "order_filter": concat_ws("", "identificacion", phones),
    }
    return apply_layout(chunk_rows(persons, "phones", len(_PHONE_COLUMNS)), fields)


def export_single_phone(
    portfolio: DataFrame,
    destination: Destination,
    spec: CampaignSpec = DEFAULT_CAMPAIGN_SPEC,
) -> ExportResult:
    """Write the full single-phone list."""
    return write_single_phone(bot_contacts(portfolio, spec), destination)


def write_single_phone(contacts: DataFrame, destination: Destination) -> ExportResult:
    """Write contacts for the single-phone bot, sorted by person, account and phone."""
    sort_keys = ["identificacion", "cuenta", "celular"]
    df = _format_single_phone_rows(contacts)
    return write_export(
        df, destination, "BOT_SinglePhone_", _SINGLE_PHONE_LAYOUT, order=sort_keys
    )


def export_multi_phone(
    portfolio: DataFrame,
    destination: Destination,
    spec: CampaignSpec = DEFAULT_CAMPAIGN_SPEC,
) -> ExportResult:
    """Write the multi-phone list, sorted so that rows with the most phones come first.

    ``order_filter`` would overflow a numeric type; sorting by length and then lexicographically gives the same order.
    """
    sort_keys = [length("order_filter").desc(), desc("order_filter")]
    df = build_multi_phone_list(portfolio, spec)
    return write_export(
        df, destination, "BOT_MultiPhone_", _MULTI_PHONE_LAYOUT, order=sort_keys
    )


def _format_single_phone_rows(contacts: DataFrame) -> DataFrame:
    fields = {
        "nombre_campana": "marca",
        "identificacion": "identificacion",
        "nombre_completo": "full_name",
        "celular": "contact",
        "monto": "amount_due",
        "marca": recode(col("origen"), SPOKEN_PRODUCT_LABELS),
        "flp": "fecha_vencimiento",
        "producto": "origen",
        "cuenta": "account",
        "dcto": "descuento",
    }
    return apply_layout(contacts, fields)
