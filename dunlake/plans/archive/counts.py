"""Profile raw files before any job processes them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    min_by,
    octet_length,
    when,
)

from dunlake.operators.records import LATIN_1, UTF_8, is_utf8


def count_records(lines: DataFrame) -> DataFrame:
    """Return each file's encoding and its line, record and byte counts. Records are non-empty lines after the header."""
    with_size = lines.withColumn("size", octet_length("raw_line"))
    is_non_empty = col("size") > 0
    return with_size.groupBy("file_path").agg(
        when(bool_and(is_utf8(col("raw_line"))), UTF_8)
        .otherwise(LATIN_1)
        .alias("encoding"),
        count("*").alias("n_lines"),
        (count_if(is_non_empty) - min_by(is_non_empty.cast("int"), "line_no")).alias(
            "n_records"
        ),
        F.sum("size").alias("n_bytes"),
    )
