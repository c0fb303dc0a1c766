"""Portfolio exports for the collection system: phones per account, accounts per debtor, and cleaned contacts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    collect_set,
    concat,
    dense_rank,
    lit,
    repeat,
    rpad,
    size,
    sort_array,
    struct,
    when,
)

from dunlake.functions.accounts import clean_account
from dunlake.functions.emails import scrub_email
from dunlake.functions.names import clean_name
from dunlake.functions.phones import is_phone
from dunlake.operators.columns import require_columns
from dunlake.operators.contacts import (
    has_usable_phone,
    collect_smallest_values,
    phone_slots,
    unpivot_phones,
)
from dunlake.operators.ranking import (
    RANGE_ID,
    first_row_per_key,
    partition_by_range,
    number_rows_across_blocks,
)
from dunlake.operators.skew import detect_hot_keys
from dunlake.plans.campaigns.eligibility import (
    build_balance_ordering,
    is_unpaid,
    add_pricing_columns,
)
from dunlake.rules import ROSTER_PHONES
from dunlake.schemas import EMAIL_SLOTS, PHONE_SLOTS
from dunlake.sources.exports import Destination, ExportResult, write_export

PHONE_ROSTER_INPUT = (
    "row_id",
    "identificacion",
    "cuenta",
    "cuenta2",
    "nombrecompleto",
    "marca",
    "origen",
    "mod_init_cta",
    "descuento",
    "referencia",
    *PHONE_SLOTS,
)
ACCOUNT_ROSTER_INPUT = ("identificacion", "cuenta", "marca")
CLEAN_CONTACTS_INPUT = (
    "row_id",
    "identificacion",
    "nombrecompleto",
    *EMAIL_SLOTS,
    "marca",
)

# Stages that the collection system handles at debtor level.
_ROSTER_STAGES = ("30", "potencial", "prechurn", "castigo")
_PERSON = "identificacion"


def build_phone_roster(portfolio: DataFrame, payable_only: bool = False) -> DataFrame:
    """Return each account that has a valid phone, with its 13 lowest numbers packed into slots and its coverage.

    ``signature`` has one digit per slot: 1 for a mobile, 2 for a landline, 3 if unused. Sorting by it puts the
    most contactable accounts first. ``payable_only`` excludes rows that are paid or have no payment reference.
    """
    require_columns(portfolio, PHONE_ROSTER_INPUT)
    n_slots = len(PHONE_SLOTS)
    priced_rows = add_pricing_columns(portfolio).filter(col("account") != "")
    if payable_only:
        require_columns(portfolio, ["tipo_pago"])
        priced_rows = priced_rows.filter(is_unpaid() & (col("referencia") != ""))
    accounts = first_row_per_key(
        priced_rows.filter(has_usable_phone(PHONE_SLOTS, _is_roster_phone)),
        ["account"],
        build_balance_ordering(),
    )
    phone_rows = unpivot_phones(priced_rows, PHONE_SLOTS, _is_roster_phone)
    phones = collect_smallest_values(
        phone_rows, "account", col("contact"), n_slots, "phones"
    )

    # Mobile numbers sort before landlines, so they fill the first slots.
    mobile_count_expr = size(
        F.filter("phones", lambda phone: phone < str(ROSTER_PHONES.landline[0]))
    )
    n_mobiles = col("n_movil")
    n_landlines = size("phones") - col("n_movil")
    signature = rpad(
        concat(repeat(lit("1"), n_mobiles), repeat(lit("2"), n_landlines)), n_slots, "3"
    )
    return accounts.join(
        phones.withColumn("n_movil", mobile_count_expr).hint("merge"), "account"
    ).select(
        "identificacion",
        col("account").alias("cuenta"),
        clean_account(col("cuenta2")).alias("cuenta2"),
        *phone_slots(col("phones"), n_slots),
        "marca",
        "origen",
        col("amount_due").alias("mod_init_cta"),
        clean_name(col("nombrecompleto")).alias("nombrecompleto"),
        "referencia",
        "descuento",
        _coverage_label(n_mobiles).alias("movil"),
        n_mobiles,
        _coverage_label(n_landlines).alias("fijo"),
        n_landlines.alias("n_fijo"),
        signature.alias("signature"),
    )


def build_account_roster(portfolio: DataFrame) -> DataFrame:
    """Return one row per debtor, with their distinct accounts as a sorted list like ``0071_;52_``.

    To handle skew, a hot key's list is sorted and concatenated in parallel chunks, which are then merged into one row.
    """
    regular_entries, hot_entries = _split_entries_by_skew(portfolio)
    chunks = hot_entries.groupBy(_PERSON, RANGE_ID).agg(_collect_account_list())
    merged_list = array_join(
        sort_array(collect_list(struct(RANGE_ID, "cuentas")))["cuentas"], ";"
    )
    return (
        regular_entries.groupBy(_PERSON)
        .agg(_collect_account_list())
        .union(chunks.groupBy(_PERSON).agg(merged_list))
    )


def build_chunked_account_roster(
    portfolio: DataFrame, accounts_per_row: int
) -> DataFrame:
    """Split each debtor's account list into rows of at most ``accounts_per_row``, numbered from 1 in ``piece``."""
    if accounts_per_row < 1:
        raise ValueError("A row holds at least one account")
    regular_entries, hot_entries = _split_entries_by_skew(portfolio)
    rank = dense_rank().over(Window.partitionBy(_PERSON).orderBy("entry"))
    ranked_hot_entries = number_rows_across_blocks(
        hot_entries, [RANGE_ID], "place", [_PERSON]
    ).drop(RANGE_ID)
    ranked = regular_entries.withColumn("place", rank).unionByName(ranked_hot_entries)
    return ranked.groupBy(
        _PERSON, ceil(col("place") / accounts_per_row).alias("piece")
    ).agg(_collect_account_list())


def clean_contacts(portfolio: DataFrame) -> DataFrame:
    """Every row's person, clean name and three scrubbed addresses."""
    require_columns(portfolio, CLEAN_CONTACTS_INPUT)
    email_columns = {slot: scrub_email(col(slot)) for slot in EMAIL_SLOTS}
    cleaned_columns = email_columns | {
        "nombrecompleto": clean_name(col("nombrecompleto"))
    }
    return portfolio.select(*CLEAN_CONTACTS_INPUT).withColumns(cleaned_columns)


def export_phone_roster(
    portfolio: DataFrame, destination: Destination, payable_only: bool = False
) -> ExportResult:
    """Export the result of :func:`build_phone_roster`, with the most contactable accounts first."""
    roster = build_phone_roster(portfolio, payable_only)
    headers = {
        "movil": "MOVIL",
        "n_movil": "No.Movil",
        "fijo": "FIJO",
        "n_fijo": "No.Fijo",
    }
    layout = {
        headers.get(name, name): name for name in roster.columns if name != "signature"
    }
    return write_export(
        roster,
        destination,
        "REORDENACION_Numeros_Contacto_",
        layout,
        order=["signature", "cuenta"],
    )


def export_account_roster(
    portfolio: DataFrame, destination: Destination, accounts_per_row: int | None = None
) -> ExportResult:
    """Export the account roster. If ``accounts_per_row`` is set, split longer lists into rows numbered by ``Fila``."""
    layout = {"Identificacion": _PERSON, "Cuentas": "cuentas"}
    if accounts_per_row is None:
        return write_export(
            build_account_roster(portfolio),
            destination,
            "REORDENACION_Cuentas_",
            layout,
        )
    chunks = build_chunked_account_roster(portfolio, accounts_per_row)
    return write_export(
        chunks, destination, "REORDENACION_Cuentas_", layout | {"Fila": "piece"}
    )


def export_clean_contacts(
    portfolio: DataFrame, destination: Destination
) -> ExportResult:
    """Export the result of :func:`clean_contacts`."""
    return write_export(
        clean_contacts(portfolio).drop("row_id"), destination, "Reporte_Contactos_"
    )


def _split_entries_by_skew(portfolio: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the entries of regular and hot person keys. Only the latter are deduplicated and range-partitioned."""
    require_columns(portfolio, ACCOUNT_ROSTER_INPUT)
    account = clean_account(col("cuenta"))
    roster_rows = portfolio.filter(
        col("marca").isin(*_ROSTER_STAGES) & (col(_PERSON) != "") & (account != "")
    )
    entries = roster_rows.select(_PERSON, concat(account, lit("_")).alias("entry"))
    is_hot_key = detect_hot_keys(entries, [_PERSON])
    return entries.filter(~is_hot_key), partition_by_range(
        entries.filter(is_hot_key).distinct(), [_PERSON, "entry"]
    )


def _collect_account_list() -> Column:
    return array_join(sort_array(collect_set("entry")), ";").alias("cuentas")


def _is_roster_phone(number: Column) -> Column:
    return is_phone(number, ranges=ROSTER_PHONES)


def _coverage_label(count: Column) -> Column:
    return when(count > 0, "SI TIENE").otherwise("NO TIENE")
