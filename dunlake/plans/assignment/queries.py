"""Assignment queries that run against a directory of input tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dunlake.plans import DEFAULT_RUN_TIME
from dunlake.plans.assignment import base, contact_book, lines, repair, split
from dunlake.schemas import RawColumns
from dunlake.sources.exports import Destination
from dunlake.sources.scratch import create_scratch_folder
from dunlake.sources.store import open_store
from dunlake.sources.tables import read_table


def assignment_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage, segment, debt band and export route for each row of the creditor's file."""
    classified = base.classify_assignments(
        read_table(spark, data_dir, "raw_assignment")
    )
    return classified.select(
        "row_id",
        RawColumns.PERSON,
        RawColumns.ACCOUNT,
        RawColumns.ORIGIN,
        *base.ADDED_COLUMNS,
        "route"
    )


def written_off_split(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Export current and written-off rows separately and return their control totals."""
    raw = read_table(spark, data_dir, "raw_assignment")
    base.export_written_off_split(
        raw, Destination(out_dir or create_scratch_folder(spark, "base"), run_time)
    )
    return base.compute_split_control_totals(raw)


def valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid phones for each account in the creditor's file, formatted for upload."""
    return lines.build_contact_upload(
        lines.extract_valid_phones(read_table(spark, data_dir, "raw_assignment"))
    )


def repaired_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the legacy landlines in the creditor's file, normalized to ten digits and formatted for upload."""
    return lines.build_contact_upload(
        lines.repair_legacy_landlines(read_table(spark, data_dir, "raw_assignment"))
    )


def assignment_row_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creditor's file with malformed rows realigned and lists of active lines split into columns."""
    return repair.repair_rows(read_table(spark, data_dir, "raw_assignment"))


def load_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily upload sheet for the collection system."""
    return repair.build_upload_sheet(read_table(spark, data_dir, "raw_assignment"))


def split_file_contiguous(
    spark: SparkSession, data_dir: str, n_files: int = 7
) -> DataFrame:
    """Assign each row of the creditor's file to one of ``n_files`` contiguous chunks."""
    return split.assign_chunks(
        read_table(spark, data_dir, "raw_assignment").select("row_id"), n_files
    )


def contact_book_merge(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the portfolio's phones, upsert the creditor's phones, and return the resulting contact book."""
    store = open_store(spark, store_dir)
    contact_book.add_portfolio_phones(store, read_table(spark, data_dir, "portfolio"))
    contact_book.upsert_creditor_phones(
        store, read_table(spark, data_dir, "raw_assignment")
    )
    return contact_book.read_contact_book(store)
