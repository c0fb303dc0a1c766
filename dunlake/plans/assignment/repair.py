"""Realign malformed rows in the creditor's file and build the upload sheet from the result."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, regexp_replace, split, trim, when

from dunlake.functions.text import blank_to_null, is_blank
from dunlake.operators.columns import BLANK, apply_layout, require_columns
from dunlake.schemas import (
    RAW_COLUMNS,
    RawColumns,
    positional_layout,
    positional_columns,
)
from dunlake.sources.exports import Destination, ExportResult, write_export

_ACCEPTED_STATUSES = ("ACTIVADA", "DESACTIVADA")

# Upload sheet columns. Phone columns are left blank because phones are uploaded separately as contacts.
_UPLOAD_SHEET_LAYOUT = {
    **{name: name for name in (*positional_columns(1, 18), RawColumns.EMAIL)},
    **dict.fromkeys([*RawColumns.PHONES, "valor_scoring"], BLANK),
    **{name: name for name in positional_columns(19, 43)},
    "c44": BLANK,
    "cuenta_copia": RawColumns.ACCOUNT,
}
_SHEET_HEADERS = {"valor_scoring": "Valor Scoring", "cuenta_copia": "Cuenta"}


def repair_rows(raw: DataFrame) -> DataFrame:
    """Return all rows, with malformed ones realigned and flagged in ``was_broken``.

    An unescaped quote in an address makes the CSV parser read the rest of the line into that field and leave the
    next one blank. These rows are re-split. Comma-separated active lines are then split into their five columns.
    """
    require_columns(raw, RAW_COLUMNS)
    is_malformed = is_blank(col(RawColumns.DISTRICT)) & col(
        RawColumns.ADDRESS
    ).contains(";").eqNullSafe(True)
    realigned = split_into_columns(
        raw.withColumn("was_broken", is_malformed),
        col("was_broken"),
        positional_columns(17, 52),
        ";",
    )
    return split_into_columns(
        realigned,
        col(RawColumns.ACTIVE_LINES[0]).contains(","),
        RawColumns.ACTIVE_LINES,
        ",",
        trim,
    )


def split_into_columns(
    df: DataFrame,
    condition: Column,
    columns: Sequence[str],
    separator: str,
    clean_token: Callable[[Column], Column] = lambda token: token,
) -> DataFrame:
    """For rows matching ``condition``, split ``columns[0]`` and overwrite all ``columns`` with the tokens in order.

    Empty or missing tokens become null; extra tokens are dropped.
    """
    tokens = col("_pieces")
    column_exprs = {
        name: when(tokens.isNull(), col(name)).otherwise(
            blank_to_null(clean_token(get(tokens, index)))
        )
        for index, name in enumerate(columns)
    }
    tokenized = df.withColumn("_pieces", when(condition, split(columns[0], separator)))
    return tokenized.withColumns(column_exprs).drop("_pieces")


def build_upload_sheet(raw: DataFrame) -> DataFrame:
    """Return ``row_id`` and the collection system's 51 columns for repaired rows with an accepted status."""
    accepted = repair_rows(raw).filter(col(RawColumns.STATUS).isin(*_ACCEPTED_STATUSES))
    return apply_layout(accepted, {"row_id": "row_id"} | _UPLOAD_SHEET_LAYOUT)


def export_repaired_rows(raw: DataFrame, destination: Destination) -> ExportResult:
    """Write the repaired rows in the creditor's own format, so that every assignment job can read them.

    The format does not support multiline records, so line breaks within a field are replaced with a space.
    """
    columns = positional_layout(RAW_COLUMNS)
    layout = {
        header: regexp_replace(name, r"[\r\n]+", " ")
        for header, name in columns.items()
    }
    return write_export(
        repair_rows(raw), destination, "BASE_Reparada_", layout, separator=";"
    )


def export_upload_sheet(raw: DataFrame, destination: Destination) -> ExportResult:
    """Write the upload sheet, sorted by status."""
    layout = {
        _SHEET_HEADERS.get(name, f"{name[1:]}_"): name for name in _UPLOAD_SHEET_LAYOUT
    }
    sort_keys = [RawColumns.STATUS, "row_id"]
    return write_export(
        build_upload_sheet(raw),
        destination,
        "BASE_Cargue_",
        layout,
        separator=";",
        order=sort_keys,
    )
