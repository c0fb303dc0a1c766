"""IVR dialer campaign for a second creditor's store credits."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import StrEnum
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from dunlake.functions.money import total
from dunlake.functions.names import is_garbled, speakable_name
from dunlake.functions.phones import is_phone
from dunlake.functions.text import if_blank, read_amount, read_integer
from dunlake.operators.columns import (
    BLANK,
    apply_layout,
    layout_from_headers,
    require_columns,
    with_columns_no_pushdown,
)
from dunlake.operators.contacts import unpivot_phones
from dunlake.operators.ranking import first_row_per_key
from dunlake.rules import MAX_BALANCE, MIN_BALANCE, Discount, PhoneKind
from dunlake.schemas import RETAIL_COLUMNS
from dunlake.sources.exports import Destination, ExportResult, write_export

RETAIL_INPUT = ("row_id", *RETAIL_COLUMNS)

# Contact dispositions that exclude a credit holder from further calls.
_WRONG_PERSON = "USUARIO NO ES TITULAR"
_DO_NOT_CALL_PROFILES = (
    "Dificultad de Pago",
    "No Asume Deuda",
    "Numero Errado",
    "Reclamacion",
)

# Days-overdue thresholds at which a credit leaves fee-based collection and moves to the recovery brigade, respectively.
_UNCLASSIFIED_MIN_DAYS = 361
_BRIGADE_MIN_DAYS = 366


class ClientType(StrEnum):
    """Client type filter: recovery brigade credits, all other credits, or both."""

    BRIGADE = "Brigada"
    FEES = "Honorarios"
    ANY = "Todo"


@dataclass(frozen=True)
class RetailSpec:
    """Filters for a store-credit campaign. Each entry in ``groups`` is a credit type, brand or aging bucket."""

    groups: Sequence[str]
    client_type: ClientType = ClientType.ANY
    benefit: Discount = Discount.ANY
    phone_kind: PhoneKind = PhoneKind.ANY
    min_fee: int = MIN_BALANCE
    max_fee: int = MAX_BALANCE

    def __post_init__(self) -> None:
        if isinstance(self.groups, str):
            raise TypeError("groups is a list, even of one value")
        if self.min_fee >= self.max_fee:
            raise ValueError("min_fee must be below max_fee")


def build_retail_list(credits: DataFrame, spec: RetailSpec) -> DataFrame:
    """Build leads for unpaid credits whose holders may be called, keeping the highest-fee credit per phone number."""
    require_columns(credits, RETAIL_INPUT)
    days_overdue = read_integer(col("dias_mora"))
    eligible_df = credits.filter(_is_callable() & _in_groups(spec.groups)).withColumn(
        "days", days_overdue
    )
    eligible_df = eligible_df.filter(
        _is_brigade(col("days")).isin(
            _get_allowed_brigade_flags(spec.client_type, spec.benefit)
        )
    )
    eligible_df = with_columns_no_pushdown(
        eligible_df, fee=read_amount(col("honorario_real"))
    )
    contacts_df = unpivot_phones(
        eligible_df.filter(col("fee").between(spec.min_fee, spec.max_fee)),
        ["telefono1", "telefono2"],
        lambda phone: is_phone(phone, spec.phone_kind),
    )
    column_mapping = {
        "vendor_lead_code": "identificacion",
        "source_id": "marca",
        "phone_number": "contact",
        "first_name": "credito",
        "last_name": "franja",
        "nombre": speakable_name(col("nombre")),
        "tipo_de_cliente": _classify_client_type(col("days")),
        "dias_mora": "days",
        "beneficio": when(_is_brigade(col("days")), Discount.WITH.value).otherwise(
            Discount.WITHOUT.value
        ),
        "honorarios": "fee",
    }
    return apply_layout(
        first_row_per_key(
            contacts_df, ["contact"], [desc("fee"), asc_nulls_last("llave"), "row_id"]
        ),
        column_mapping,
    )


def export_retail(
    credits: DataFrame, destination: Destination, spec: RetailSpec
) -> ExportResult:
    """Export the dialer leads, sorted by phone number in descending order."""
    layout = {
        **layout_from_headers(["VENDOR LEAD CODE", "SOURCE ID", "PHONE NUMBER"]),
        "TITLE": BLANK,
        "FIRST NAME": "first_name",
        "**": BLANK,
        **layout_from_headers(
            [
                "LAST NAME",
                "NOMBRE",
                "Tipo de Cliente",
                "Dias_Mora",
                "Beneficio",
                "Honorarios",
            ]
        ),
    }
    leads_df = build_retail_list(credits, spec)
    return write_export(
        leads_df,
        destination,
        "IVR_Retail_",
        layout,
        separator=";",
        order=[desc("phone_number")],
    )


def repair_names(credits: DataFrame) -> DataFrame:
    """Clean each holder's name for text-to-speech and flag names that were garbled in the source."""
    name = col("nombre")
    return credits.select(
        "row_id",
        speakable_name(name).alias("nombre"),
        is_garbled(name).alias("was_garbled"),
    )


def compute_audience_sizes(credits: DataFrame) -> DataFrame:
    """Compute credit counts, person counts and total fees for all nine combinations of client type and benefit.

    Each combination selects brigade credits, non-brigade credits, both or neither, so a single per-person
    aggregation covers all nine.
    """
    parsed_df = credits.select(
        "identificacion",
        _is_brigade(read_integer(col("dias_mora"))).alias("is_brigade"),
        read_amount(col("honorario_real")).alias("fee"),
    )
    flags_by_choice = {
        choice: tuple(_get_allowed_brigade_flags(*choice))
        for choice in product(ClientType, Discount)
    }
    audience_columns = {
        flags: f"audience{index}"
        for index, flags in enumerate(dict.fromkeys(flags_by_choice.values()))
    }

    def build_person_metrics(flags: tuple[bool, ...]) -> Column:
        in_audience = col("is_brigade").isin(list(flags))
        return struct(
            count_if(in_audience).alias("credits"),
            F.sum(when(in_audience, col("fee"))).alias("fees"),
        )

    def build_audience_metrics(
        client_type: ClientType, benefit: Discount, audience: Column
    ) -> Column:
        return struct(
            lit(client_type.value).alias("type_choice"),
            lit(benefit.value).alias("benefit_choice"),
            zeroifnull(F.sum(audience["credits"])).alias("n_credits"),
            count_if((audience["credits"] > 0) & (col("identificacion") != "")).alias(
                "n_persons"
            ),
            total(audience["fees"]).alias("total_fees"),
        )

    per_person_df = parsed_df.groupBy("identificacion").agg(
        *(
            build_person_metrics(flags).alias(name)
            for flags, name in audience_columns.items()
        )
    )
    audience_metrics = [
        build_audience_metrics(*choice, col(audience_columns[flags]))
        for choice, flags in flags_by_choice.items()
    ]
    return per_person_df.agg(array(*audience_metrics).alias("sizes")).select(
        inline("sizes")
    )


def _is_callable() -> Column:
    # Credits with blank dispositions have not been screened yet, so they are also excluded.
    return (
        (col("pago_real") == "No ha pagado")
        & ~col("estado_intermedio_bot").isin("", _WRONG_PERSON)
        & ~col("ultimo_perfil_mes").isin("", *_DO_NOT_CALL_PROFILES)
        & if_blank(col("tipo_pago"), "Sin Pago").isin("Sin Pago", "Pago Parcial")
    )


def _in_groups(groups: Sequence[str]) -> Column:
    uppercase_groups = [group.upper() for group in groups]
    return (
        col("franja").isin(list(groups))
        | col("credito").isin(uppercase_groups)
        | col("marca").isin(uppercase_groups)
    )


def _is_brigade(days_overdue: Column) -> Column:
    return coalesce(days_overdue >= _BRIGADE_MIN_DAYS, lit(False))


def _classify_client_type(days_overdue: Column) -> Column:
    brigade_case = when(days_overdue >= _BRIGADE_MIN_DAYS, ClientType.BRIGADE.value)
    return brigade_case.when(
        days_overdue >= _UNCLASSIFIED_MIN_DAYS, "Sin clasificar"
    ).otherwise(ClientType.FEES.value)


def _get_allowed_brigade_flags(
    client_type: ClientType, benefit: Discount
) -> list[bool]:
    """Return the ``is_brigade`` values allowed by both filters. Only brigade credits have a discount."""
    flags_by_type = {
        ClientType.BRIGADE: {True},
        ClientType.FEES: {False},
        ClientType.ANY: {False, True},
    }
    flags_by_benefit = {
        Discount.WITH: {True},
        Discount.WITHOUT: {False},
        Discount.ANY: {False, True},
    }
    return sorted(flags_by_type[client_type] & flags_by_benefit[benefit])
