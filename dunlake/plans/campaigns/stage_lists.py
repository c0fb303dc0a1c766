"""Simplified single-stage lists with no product line or balance filter. Phones are validated against the wide range."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    min_by,
    sort_array,
    struct,
    substring,
    when,
)

from dunlake.functions.accounts import account_key, clean_account
from dunlake.functions.names import clean_name
from dunlake.functions.phones import is_wide_phone
from dunlake.functions.text import read_amount
from dunlake.operators.columns import layout_from_headers, require_columns
from dunlake.operators.contacts import (
    collect_smallest_values,
    phone_slots,
    unpivot_phones,
)
from dunlake.operators.ranking import first_row_per_key, running_sums, top_n_per_key
from dunlake.operators.skew import LookupTable, detect_hot_keys
from dunlake.plans.campaigns.eligibility import (
    NO_DATE_FILTERS,
    ELIGIBILITY_INPUT,
    DateFilters,
    select_first_account_per_person,
    build_balance_ordering,
    is_unpaid,
    add_pricing_columns,
)
from dunlake.rules import STAGE_WORDS
from dunlake.schemas import MOBILE_SLOTS, PHONE_SLOTS
from dunlake.sources.exports import Destination, ExportResult, write_export
from dunlake.sources.scratch import truncate_lineage

_THREE_PHONE_PASSTHROUGH_COLUMNS = (
    "nombrecompleto",
    "origen",
    "fecha_asignacion",
    "referencia",
    "marca",
)

SIX_SLOT_INPUT = (*ELIGIBILITY_INPUT, "cuenta2", "nombrecompleto", *PHONE_SLOTS)
PERSON_PHONE_INPUT = (*ELIGIBILITY_INPUT, *MOBILE_SLOTS)
THREE_PHONE_INPUT = (
    "row_id",
    "cuenta",
    "mod_init_cta",
    *_THREE_PHONE_PASSTHROUGH_COLUMNS,
    *MOBILE_SLOTS,
)

_BOT_SLOTS = 6
_SMS_SLOTS = 3

_SIX_SLOT_LAYOUT = {
    **layout_from_headers(
        [
            "Identificacion",
            "Cuenta_Next",
            "Cuenta",
            "phone1",
            "phone2",
            "phone3",
            "phone4",
            "phone5",
            "phone6",
        ]
    ),
    **layout_from_headers(
        ["Edad_Mora", "CRM", "Saldo_Asignado", "Nombre_Completo", "Referencia", "DCTO"]
    ),
}


def build_six_slot_list(
    portfolio: DataFrame, stage: str, date_filters: DateFilters = NO_DATE_FILTERS
) -> DataFrame:
    """Return one row per person in the stage: their lowest-numbered account that has a phone, with up to six phones."""
    require_columns(portfolio, SIX_SLOT_INPUT)
    callable_df = _filter_callable_rows(date_filters.narrow(portfolio), stage)
    return select_first_account_per_person(
        callable_df, is_wide_phone, _BOT_SLOTS
    ).select(
        "identificacion",
        col("account").alias("cuenta_next"),
        clean_account(col("cuenta2")).alias("cuenta"),
        *phone_slots(col("phones"), _BOT_SLOTS),
        col("marca").alias("edad_mora"),
        col("origen").alias("crm"),
        col("amount_due").alias("saldo_asignado"),
        clean_name(col("nombrecompleto")).alias("nombre_completo"),
        "referencia",
        col("descuento").alias("dcto"),
    )


def build_person_phone_list(
    portfolio: DataFrame, stage: str, date_filters: DateFilters = NO_DATE_FILTERS
) -> DataFrame:
    """Return one row per person, account and phone in the stage, each with the person's six lowest phone numbers.

    ``filtro`` is the phone's rank among all the person's phones, so operators can dial every first phone, then
    every second one, and so on.
    """
    require_columns(portfolio, PERSON_PHONE_INPUT)
    person_key = "identificacion"
    unpivoted_df = unpivot_phones(
        _filter_callable_rows(date_filters.narrow(portfolio), stage),
        MOBILE_SLOTS,
        is_wide_phone,
    )
    deduplicated_df = first_row_per_key(
        unpivoted_df, ["contact", person_key, "account"], build_balance_ordering()
    )
    contacts_df = truncate_lineage(
        deduplicated_df.select(
            person_key, "account", "contact", "origen", "amount_due", "referencia"
        )
    )

    phones_df = contacts_df.select(person_key, "contact").distinct()
    prefix_bucket = when(
        detect_hot_keys(contacts_df, [person_key]), substring("contact", 1, 5)
    )
    ranked_df = running_sums(
        phones_df, [person_key], ["contact"], {"filtro": lit(1)}, prefix_bucket
    )
    lowest_phones_df = collect_smallest_values(
        phones_df, person_key, col("contact"), _BOT_SLOTS, "phones"
    )

    enriched_df = LookupTable(lowest_phones_df, [person_key]).join(
        LookupTable(ranked_df, [person_key, "contact"]).join(contacts_df)
    )
    return enriched_df.select(
        person_key,
        col("account").alias("cuenta_next"),
        col("contact").alias("dato_contacto"),
        "filtro",
        *phone_slots(col("phones"), _BOT_SLOTS),
        col("origen").alias("crm"),
        col("amount_due").alias("saldo_asignado"),
        "referencia",
    )


def build_three_phone_list(
    portfolio: DataFrame, stage: str, date_filters: DateFilters = NO_DATE_FILTERS
) -> DataFrame:
    """Return up to three phones per account in the stage, regardless of payment status.

    A phone shared by several accounts is assigned only to the one with the highest balance.
    """
    require_columns(portfolio, THREE_PHONE_INPUT)
    stage_df = (
        date_filters.narrow(portfolio)
        .filter(col("marca") == stage)
        .withColumns(
            {
                "cuenta": account_key(col("cuenta")),
                "balance": read_amount(col("mod_init_cta")),
            }
        )
    )
    unpivoted_df = unpivot_phones(
        stage_df.filter(col("cuenta").isNotNull()), MOBILE_SLOTS, is_wide_phone
    )
    deduplicated_df = first_row_per_key(
        unpivoted_df, ["contact"], build_balance_ordering("cuenta")
    )
    return (
        top_n_per_key(deduplicated_df, ["cuenta"], ["contact"], _SMS_SLOTS, "slot")
        .groupBy("cuenta")
        .agg(
            min_by(struct(*_THREE_PHONE_PASSTHROUGH_COLUMNS), "slot").alias("owner"),
            sort_array(collect_list("contact")).alias("phones"),
        )
        .select(
            "cuenta", "owner.*", *phone_slots(col("phones"), _SMS_SLOTS, unused=None)
        )
    )


def export_six_slot(
    portfolio: DataFrame,
    destination: Destination,
    stage: str,
    date_filters: DateFilters = NO_DATE_FILTERS,
) -> ExportResult:
    """Export the result of :func:`build_six_slot_list`, sorted by person."""
    export_df = build_six_slot_list(portfolio, stage, date_filters)
    return write_export(
        export_df,
        destination,
        _build_file_prefix("BOT", stage),
        _SIX_SLOT_LAYOUT,
        order=["identificacion"],
    )


def export_person_phones(
    portfolio: DataFrame,
    destination: Destination,
    stage: str,
    date_filters: DateFilters = NO_DATE_FILTERS,
) -> ExportResult:
    """Export the result of :func:`build_person_phone_list`, sorted by person and phone."""
    sort_columns = ["identificacion", "filtro", "cuenta_next"]
    export_df = build_person_phone_list(portfolio, stage, date_filters)
    return write_export(
        export_df,
        destination,
        _build_file_prefix("BOT_Personas", stage),
        order=sort_columns,
    )


def export_three_phones(
    portfolio: DataFrame,
    destination: Destination,
    stage: str,
    date_filters: DateFilters = NO_DATE_FILTERS,
) -> ExportResult:
    """Export the result of :func:`build_three_phone_list`."""
    return write_export(
        build_three_phone_list(portfolio, stage, date_filters),
        destination,
        _build_file_prefix("SMS", stage),
    )


def _filter_callable_rows(portfolio: DataFrame, stage: str) -> DataFrame:
    has_identifiers = (
        (col("identificacion") != "")
        & (col("account") != "")
        & (col("referencia") != "")
    )
    return add_pricing_columns(portfolio).filter(
        (col("marca") == stage) & is_unpaid() & has_identifiers
    )


def _build_file_prefix(list_name: str, stage: str) -> str:
    return f"{list_name}_Marca_{STAGE_WORDS.get(stage, stage.upper())}_"
