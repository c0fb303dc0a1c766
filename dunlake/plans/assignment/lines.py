"""Extract valid phones and repair legacy landlines from the creditor's file for upload as contacts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc_nulls_last,
    explode,
    lit,
    upper,
)

from dunlake.functions.accounts import strip_letters
from dunlake.functions.phones import (
    area_digit,
    is_old_landline,
    is_wide_phone,
    normalize_landline,
)
from dunlake.functions.text import read_amount, remove_chars
from dunlake.operators.columns import require_columns, with_columns_no_pushdown
from dunlake.operators.ranking import first_row_per_key
from dunlake.rules import DEFAULT_PLACE
from dunlake.schemas import RawColumns
from dunlake.sources.exports import Destination, ExportResult, write_export

_PHONE_COLUMNS = (RawColumns.OWN_LINE, *RawColumns.PHONES, *RawColumns.ACTIVE_LINES)

VALID_PHONES_INPUT = (
    "row_id",
    RawColumns.PERSON,
    RawColumns.ACCOUNT,
    RawColumns.DEBT,
    *_PHONE_COLUMNS,
)
REPAIRED_LANDLINES_INPUT = (*VALID_PHONES_INPUT, RawColumns.PLACE)


def extract_valid_phones(raw: DataFrame) -> DataFrame:
    """Return each phone (``dato``) that is valid after stripping its tags, along with its account (``cuenta``)."""
    require_columns(raw, VALID_PHONES_INPUT)
    return (
        _extract_phone_candidates(raw)
        .filter(is_wide_phone(col("number")))
        .withColumnRenamed("number", "dato")
    )


def repair_legacy_landlines(raw: DataFrame) -> DataFrame:
    """Return legacy landlines normalized to ten digits in ``dato``. Rows without a known area code are dropped."""
    require_columns(raw, REPAIRED_LANDLINES_INPUT)
    with_area_code = with_columns_no_pushdown(
        raw, area=area_digit(col(RawColumns.PLACE))
    ).filter(col("area").isNotNull())
    digits = remove_chars(col("number"), " ")
    legacy_landlines = _extract_phone_candidates(with_area_code).filter(
        is_old_landline(digits)
    )
    return legacy_landlines.withColumn("dato", normalize_landline(digits, col("area")))


def build_contact_upload(phones: DataFrame) -> DataFrame:
    """Deduplicate by account and phone, keeping the person from the row with the highest debt.

    The upload requires a location but accepts any value, so a default is used.
    """
    return first_row_per_key(
        phones, ["dato", "cuenta"], [desc_nulls_last("debt"), "row_id"]
    ).select(
        "identificacion",
        "cuenta",
        lit(DEFAULT_PLACE).alias("ciudad"),
        lit(DEFAULT_PLACE).alias("depto"),
        "dato",
        lit("telefono").alias("tipodato"),
        concat("cuenta", "dato").alias("cruice"),
    )


def export_valid_phones(raw: DataFrame, destination: Destination) -> ExportResult:
    """Write the contact upload for valid phones."""
    return write_export(
        build_contact_upload(extract_valid_phones(raw)),
        destination,
        "ACTIVE_LINES_valido_",
    )


def export_repaired_landlines(raw: DataFrame, destination: Destination) -> ExportResult:
    """Write the contact upload for repaired landlines."""
    return write_export(
        build_contact_upload(repair_legacy_landlines(raw)),
        destination,
        "ACTIVE_LINES_NO_valido_",
    )


def _extract_phone_candidates(raw: DataFrame) -> DataFrame:
    accounts = with_columns_no_pushdown(
        raw, cuenta=remove_chars(strip_letters(col(RawColumns.ACCOUNT)), ".-")
    ).filter(col("cuenta") != "")
    account_holders = accounts.withColumns(
        {
            "identificacion": remove_chars(
                strip_letters(upper(RawColumns.PERSON)), ".-"
            ),
            "debt": read_amount(col(RawColumns.DEBT)),
        }
    )
    candidates = account_holders.withColumn(
        "listed", explode(array(*_PHONE_COLUMNS))
    ).filter(col("listed").isNotNull())
    return with_columns_no_pushdown(candidates, number=strip_letters(col("listed")))
