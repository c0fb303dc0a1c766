"""Parse the four payment feeds. Each is identified by file name and has its own account, amount and date columns."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, coalesce, col, count, when

from dunlake.functions.accounts import account_key
from dunlake.functions.text import any_of, is_amount, last_token, read_amount, read_date
from dunlake.operators.columns import with_columns_no_pushdown
from dunlake.operators.records import parse_records
from dunlake.schemas import PAYMENT_COLUMNS
from dunlake.sources.exports import Destination, ExportResult, write_partitioned_exports
from dunlake.sources.lines import read_lines

PAYMENT_KEY = ["account", "paid_on", "amount"]


class FeedColumns(NamedTuple):
    """Source column names for a feed's payment fields."""

    account: str
    amount: str
    date: str


FEEDS = {
    "FO": FeedColumns("cuenta", "pago", "fecha_aplicacion"),
    "RR": FeedColumns("cuenta", "pago", "fecha"),
    "PYR": FeedColumns("custcode", "cachkamt", "fecha"),
    "PYR_ASC": FeedColumns("numero_credito", "monto_pago", "fecha"),
}
SEPARATORS = {".csv": ",", ".txt": "\t"}


def read_payment_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the ``.csv`` and ``.txt`` files under ``folder`` into the ``payment_feeds`` schema."""
    return parse_payment_records(
        read_lines(spark, folder, tuple(SEPARATORS), per_file=False)
    )


def parse_payment_records(lines: DataFrame) -> DataFrame:
    """Parse payment records from lines numbered globally across all files.

    Each file is parsed using its own header, so column order and extra columns do not matter. A malformed line yields
    a row of nulls, which the ledger load quarantines.
    """
    csv_records, tsv_records = (
        parse_records(
            lines.filter(col("file_path").endswith(extension)),
            separator,
            {c: c for c in PAYMENT_COLUMNS},
        )
        for extension, separator in SEPARATORS.items()
    )
    records = csv_records.unionByName(tsv_records)
    return records.select(
        col("line_no").alias("row_id"), "file_path", "received_at", *PAYMENT_COLUMNS
    )


def extract_feed_name(path: Column) -> Column:
    """Extract the feed name from the file name, ignoring parent directories. Return null for unrecognised files."""
    file_name = last_token(path, "/")
    feed = (
        when(file_name.contains("FO"), "FO")
        .when(file_name.contains("RR"), "RR")
        .when(file_name.contains("PYR") & ~file_name.contains("ASC"), "PYR")
        .when(file_name.contains("PYR_ASC"), "PYR_ASC")
    )
    return when(any_of(path.endswith(extension) for extension in SEPARATORS), feed)


def normalise_feeds(feeds: DataFrame) -> DataFrame:
    """Map rows from all recognised feeds to a common schema, keeping duplicates and unparseable values.

    ``cuenta``, ``amount_text`` and ``date_text`` hold the raw values. ``account``, ``amount`` and ``paid_on`` hold the
    parsed values, or null if parsing fails.
    """
    account, amount, date = (
        coalesce(
            *(
                when(col("archivo") == feed, col(column))
                for feed, column in zip(FEEDS, columns)
            )
        )
        for columns in zip(*FEEDS.values())
    )
    tagged = with_columns_no_pushdown(
        feeds, archivo=extract_feed_name(col("file_path"))
    ).filter(col("archivo").isNotNull())
    raw_columns = (
        account.alias("cuenta"),
        amount.alias("amount_text"),
        date.alias("date_text"),
    )
    return with_columns_no_pushdown(
        tagged.select("row_id", "file_path", "received_at", "archivo", *raw_columns),
        account=account_key(col("cuenta")),
        paid_on=read_date(col("date_text")),
        amount=read_amount(col("amount_text")),
    )


def get_valid_payments(feeds: DataFrame) -> DataFrame:
    """Return the normalised rows with a non-null account, date and amount."""
    return normalise_feeds(feeds).dropna(subset=PAYMENT_KEY)


def consolidate_feeds(feeds: DataFrame) -> DataFrame:
    """Return the normalised rows with back-office column names and raw account numbers."""
    normalised = normalise_feeds(feeds).withColumnsRenamed(
        {"amount": "pago", "paid_on": "fecha_aplicacion"}
    )
    return normalised.select("row_id", "archivo", "cuenta", "pago", "fecha_aplicacion")


def export_by_feed(feeds: DataFrame, destination: Destination) -> list[ExportResult]:
    """Write one export for each feed."""
    layout = {
        name.upper(): name for name in ("cuenta", "pago", "fecha_aplicacion", "archivo")
    }
    return write_partitioned_exports(
        consolidate_feeds(feeds),
        "archivo",
        {feed: f"PAGOS_{feed}_" for feed in FEEDS},
        destination,
        layout,
    )


def infer_column_types(feeds: DataFrame) -> DataFrame:
    """Infer the narrowest type for each non-empty column of each file, flagging types that would drop leading zeros."""
    value = col("value")
    values = feeds.unpivot(
        "file_path", list(PAYMENT_COLUMNS), "column_name", "value"
    ).filter(value != "")
    value_type = (
        when(value.rlike(r"^ *-?[0-9]{1,18} *\z"), "integer")
        .when(is_amount(value), "decimal")
        .when(read_date(value).isNotNull(), "date")
        .otherwise("string")
    )

    def all_types_in(*type_names: str) -> Column:
        return bool_and(col("kind").isin(*type_names))

    is_numeric = all_types_in("integer", "decimal")
    inferred_type = (
        when(all_types_in("integer"), "integer")
        .when(is_numeric, "decimal")
        .when(all_types_in("date"), "date")
    )
    return (
        values.withColumn("kind", value_type)
        .groupBy("file_path", "column_name")
        .agg(
            inferred_type.otherwise("string").alias("inferred_type"),
            count("*").alias("n_values"),
            (is_numeric & bool_or(value.rlike("^ *0[0-9]"))).alias("loses_zeros"),
        )
    )
