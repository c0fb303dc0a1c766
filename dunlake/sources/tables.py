"""Readers for the input tables, which are stored in one folder as ``<name>.parquet`` files or folders."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, inline, lit

from dunlake.operators.columns import require_columns
from dunlake.schemas import TABLE_SCHEMAS
from dunlake.sources.files import Folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job. See :func:`validate_table_schemas`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_archive_folder(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Read the ``archive_lines`` rows for files under one of the archive's top-level folders."""
    return read_table(spark, data_dir, "archive_lines").filter(
        col("file_path").startswith(f"{folder}/")
    )


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir``."""
    return Folder(spark, data_dir).holds(f"{name}.parquet")


def validate_table_schemas(spark: SparkSession, data_dir: str) -> None:
    """Fail if a table in the folder lacks declared columns, which would otherwise read as null."""
    for name in TABLE_SCHEMAS:
        if has_table(spark, data_dir, name):
            require_columns(
                spark.read.parquet(table_path(data_dir, name)),
                read_table(spark, data_dir, name).columns,
            )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 1 << 40
) -> DataFrame:
    """Read a table as a stream that picks up newly added Parquet files.

    A large backlog is split into several micro-batches, so an interruption loses at most one batch of work.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # Streaming sources reject a plain path to a single file; a single-alternative glob works for files and folders.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def split_backlog_and_latest(df: DataFrame, file_column: str) -> list[DataFrame]:
    """Split rows into two loads by file name: all earlier files, then the last file."""
    latest_file = df.select(file_column).distinct().agg(F.max(file_column)).first()[0]
    return [
        df.filter(col(file_column) < latest_file),
        df.filter(col(file_column) == latest_file),
    ]


def table_path(data_dir: str, name: str) -> str:
    """Return the table's Parquet path."""
    return f"{data_dir}/{name}.parquet"


def create_literal_dataframe(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from literal values, such as report cells, without starting Python workers."""
    values = [lit(list(column)) for column in zip(*rows)]
    return (
        spark.range(1, numPartitions=1)
        .select(inline(arrays_zip(*values)))
        .toDF(*columns)
    )
