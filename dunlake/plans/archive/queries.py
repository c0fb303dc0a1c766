"""Archive queries that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dunlake.plans.archive import counts, earlier_exports, marks
from dunlake.plans.landing import LOG_TABLE_SPECS, FileRegistry
from dunlake.sources.scratch import create_scratch_folder
from dunlake.sources.tables import (
    split_backlog_and_latest,
    read_archive_folder,
    read_table,
)


def file_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoding and the line, record and byte counts of each file in the shared folder."""
    return counts.count_records(read_table(spark, data_dir, "archive_lines"))


def merge_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the valid records of all historical exports into a common schema."""
    records = earlier_exports.parse_export_records(
        read_archive_folder(spark, data_dir, earlier_exports.EXPORTS_FOLDER)
    )
    return records.filter(col("damage").isNull()).select(
        "file_path", "line_no", *earlier_exports.EXPORT_FIELDS
    )


def damaged_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed historical export lines excluded from the merge, with their rejection reasons."""
    records = earlier_exports.parse_export_records(
        read_archive_folder(spark, data_dir, earlier_exports.EXPORTS_FOLDER)
    )
    return records.filter(col("damage").isNotNull()).select(
        "file_path", "line_no", "damage", "line"
    )


def new_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio rows whose account does not appear in any historical export."""
    history = read_archive_folder(spark, data_dir, earlier_exports.EXPORTS_FOLDER)
    return earlier_exports.filter_new_accounts(
        read_table(spark, data_dir, "portfolio"), history
    ).select(
        "row_id",
        "cuenta",
        "identificacion",
        "nombrecompleto",
        "marca",
        "origen",
        "mod_init_cta",
        "fecha_asignacion",
    )


def account_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the account flags from the creditor's space-delimited extracts."""
    return marks.extract_account_flags(
        read_archive_folder(spark, data_dir, marks.ACCOUNT_FLAGS_FOLDER)
    )


def landed_file_register(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest the payment, snapshot and archive backlogs, rerun with all files, and return the file registry."""
    registry = FileRegistry(spark, store_dir or create_scratch_folder(spark, "landed"))
    for table in ("payment_feeds", "assignment_snapshots", "archive_lines"):
        df = read_table(spark, data_dir, table)
        backlog, _ = split_backlog_and_latest(df, LOG_TABLE_SPECS[table].file_column)
        for batch in (backlog, df):
            registry.land_rows(table, batch)
    return registry.files()
