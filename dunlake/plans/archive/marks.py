"""Parse and export the creditor's space-delimited account flag extracts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dunlake.operators.columns import layout_from_headers
from dunlake.operators.records import parse_records
from dunlake.sources.exports import Destination, ExportResult, write_export

ACCOUNT_FLAGS_FOLDER = "marcas"

# The seven headers to extract, spelled as in the creditor's files.
_LAYOUT = layout_from_headers(
    [
        "CUENTA",
        "CRM Origen",
        "Edad de Deuda",
        "POTENCIAL_MARK",
        "PREPOTENCIAL_MARK",
        "WRITE_MARK",
        "TYPE_ID",
    ]
)


def extract_account_flags(lines: DataFrame) -> DataFrame:
    """Extract the account, origin, debt age, three flags and customer type from each valid record."""
    records = parse_records(
        lines, " ", {column: header for header, column in _LAYOUT.items()}
    )
    return records.filter(col("damage").isNull()).select(
        "file_path", "line_no", *_LAYOUT.values()
    )


def export_account_flags(lines: DataFrame, destination: Destination) -> ExportResult:
    """Export the seven fields with their original headers."""
    return write_export(
        extract_account_flags(lines), destination, "DTO_Base_General", _LAYOUT
    )
