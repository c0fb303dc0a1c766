"""Merge historical portfolio exports into a common schema, and find accounts that appear in none of them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dunlake.operators.columns import require_columns
from dunlake.operators.records import parse_records
from dunlake.operators.skew import LookupTable
from dunlake.sources.delimited import get_source_layout
from dunlake.sources.exports import Destination, ExportResult, write_export

EXPORTS_FOLDER = "historico"
EXPORT_FIELDS = (
    "identificacion",
    "cuenta",
    "nombrecompleto",
    "marca",
    "origen",
    "mod_init_cta",
    "celular1",
    "email1",
)


def parse_export_records(lines: DataFrame) -> DataFrame:
    """Parse the data lines of all ``.csv`` files into a common schema, with ``damage`` set on malformed records."""
    csv_lines = lines.filter(col("file_path").endswith(".csv"))
    return parse_records(csv_lines, ";", {field: field for field in EXPORT_FIELDS})


def export_merged(lines: DataFrame, destination: Destination) -> list[ExportResult]:
    """Export valid records in a common schema, and quarantine malformed lines with their location and error reason."""
    records = parse_export_records(lines)
    valid = records.filter(col("damage").isNull()).select(*EXPORT_FIELDS)
    malformed = records.filter(col("damage").isNotNull()).select(
        "file_path", "line_no", "damage", "line"
    )
    return [
        write_export(valid, destination, "HISTORICO_", separator=";"),
        write_export(malformed, destination, "HISTORICO_Cuarentena_", separator=";"),
    ]


def filter_new_accounts(portfolio: DataFrame, lines: DataFrame) -> DataFrame:
    """Return portfolio rows whose account has no exact match in any historical export. Blank accounts count as new."""
    require_columns(portfolio, ["cuenta"])
    known_accounts = parse_export_records(lines).select("cuenta").distinct()
    return LookupTable(known_accounts, ["cuenta"]).join(portfolio, "left_anti")


def export_new_rows(
    portfolio: DataFrame, lines: DataFrame, destination: Destination
) -> ExportResult:
    """Export the portfolio rows of new accounts, keeping all columns."""
    return write_export(
        filter_new_accounts(portfolio, lines),
        destination,
        "CUENTAS_Nuevas_",
        get_source_layout(portfolio),
    )
