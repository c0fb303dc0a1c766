"""Split a file into contiguous chunks for systems that cannot load it all at once."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import call_function, col, count, least, lit

from dunlake.operators.columns import apply_layout
from dunlake.operators.ranking import with_global_row_number
from dunlake.sources.delimited import get_source_layout
from dunlake.sources.exports import (
    Destination,
    ExportResult,
    validate_file_count,
    csv_writer,
)


def assign_chunks(df: DataFrame, n_files: int) -> DataFrame:
    """Add ``position``, ``file_no`` and ``position_in_file``, assigned in ``row_id`` order.

    Chunks are equal in size, except that the last includes the remainder. For example, splitting 20 rows into
    7 files gives six chunks of 2 rows and one of 8.
    """
    validate_file_count(n_files)
    chunk_size = df.count() // n_files
    chunk_index = lit(n_files - 1)
    if chunk_size:
        chunk_index = least(
            chunk_index, call_function("div", col("position") - 1, lit(chunk_size))
        )
    return with_global_row_number(df, ["row_id"]).withColumns(
        {
            "file_no": (chunk_index + 1).cast("int"),
            "position_in_file": col("position") - chunk_index * chunk_size,
        }
    )


def export_chunks(df: DataFrame, destination: Destination) -> ExportResult:
    """Write each non-empty chunk as a single file with a header, in the partition directory ``file_no=<n>``."""
    if destination.n_files is None:
        raise ValueError("Splitting needs a number of files")
    chunked = assign_chunks(df, destination.n_files)
    ordered = chunked.repartitionByRange(
        destination.n_files, "file_no"
    ).sortWithinPartitions("file_no", "position")
    layout = get_source_layout(df) | {"file_no": "file_no"}
    path = destination.folder("BASE_Partes_")
    observation = Observation()
    observed = apply_layout(ordered, layout).observe(
        observation, count("*").alias("n_rows")
    )
    csv_writer(observed, ";").partitionBy("file_no").save(path)
    return ExportResult(path, observation.get["n_rows"])
