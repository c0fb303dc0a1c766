"""Read files with no common schema or encoding as numbered, undecoded lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, monotonically_increasing_id, when

from dunlake.operators.ranking import SEQUENCE, number_rows_across_blocks
from dunlake.operators.records import BYTE_ORDER_MARK
from dunlake.sources.listing import SOURCE, FileSource, FileScan, list_files
from dunlake.sources.scratch import stage_as_parquet


def read_lines(
    spark: SparkSession,
    source: FileSource,
    extensions: Sequence[str] = ("",),
    *,
    per_file: bool = True
) -> DataFrame:
    """Read a file, or all files in a folder tree with a matching extension, into the ``archive_lines`` schema.

    ``file_path`` is relative to the folder, and ``received_at`` is the file's modification time. With ``per_file``,
    ``line_no`` restarts at 1 in each file and any byte order mark is preserved; otherwise numbering continues across
    files. Large files are split across tasks, and bytes are not decoded, so encoding errors cannot fail the read.
    """
    scan = FileScan(spark, list_files(spark, source, extensions))
    lines = spark.read.text(scan.paths).select(
        col("_metadata.file_path").alias(SOURCE),
        col("_metadata.file_block_start").alias("_offset"),
        monotonically_increasing_id().alias(SEQUENCE),
        col("value").cast("binary").alias("raw_line"),
    )
    partition_keys, block_keys = (
        (["file_path"], ["_offset"]) if per_file else ([], ["file_path", "_offset"])
    )
    numbered = number_rows_across_blocks(
        scan.identify(stage_as_parquet(lines)), block_keys, "line_no", partition_keys
    )
    bom = when(
        col("has_mark") & (col("line_no") == 1) & per_file, BYTE_ORDER_MARK
    ).otherwise(b"")
    return numbered.select(
        "file_path", "line_no", concat(bom, "raw_line").alias("raw_line"), "received_at"
    )
