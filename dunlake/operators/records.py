"""Parse records from the lines of delimited files with differing headers and encodings.

Spark's CSV reader requires the same header and encoding for all files. Here both are detected per file by an
aggregation and joined back to its lines, so one job reads any number of files and no file has to fit in one task.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    array_size,
    col,
    collect_set,
    concat,
    decode,
    get,
    is_valid_utf8,
    length,
    lit,
    lower,
    ltrim,
    min_by,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    substring,
    transform,
    when,
)

from dunlake.functions.text import blank_to_null
from dunlake.operators.columns import with_columns_no_pushdown
from dunlake.operators.skew import LookupTable

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"
BYTE_ORDER_MARK = b"\xef\xbb\xbf"


def is_utf8(line: Column) -> Column:
    """Return true if the bytes are valid UTF-8. A file is read as UTF-8 if all its lines are, otherwise as Latin-1."""
    return is_valid_utf8(line.cast("string"))


def parse_records(
    lines: DataFrame, separator: str, columns: Mapping[str, str]
) -> DataFrame:
    """Parse each file's data lines, selecting the fields in ``columns`` by case-insensitive header name.

    A file's header is its lowest-numbered line. The header, repeats of it and empty lines are dropped. Fields that are
    empty or missing from the header are null. ``line`` holds the decoded text. ``damage`` is null for a valid record;
    for a malformed record it holds the error reason, and all fields are null.
    """
    joined = LookupTable(_parse_headers(lines, separator, columns), ["file_path"]).join(
        lines
    )
    line = col("line")
    decoded = joined.filter(col("line_no") > col("_header_no")).withColumn(
        "line", _decode(col("raw_line"))
    )
    parsed = with_columns_no_pushdown(
        decoded.filter((line != "") & (line != col("_header"))),
        _fields=_fields(line, separator),
    )
    parse_error = (
        when(col("_n_fields").isNull(), "bad_header")
        .when(col("_fields").isNull(), "bad_quotes")
        .when(size("_fields") != col("_n_fields"), "wrong_field_count")
    )
    raw_fields = {name: get("_fields", col(f"_at_{name}")) for name in columns}
    values = [
        when(col("damage").isNull(), blank_to_null(_unquote(col(name)))).alias(name)
        for name in columns
    ]
    return parsed.withColumns(raw_fields | {"damage": parse_error}).select(
        *lines.columns, "line", "damage", *values
    )


def count_fields(line: Column, separator: str) -> Column:
    """Count the fields in a delimited line. An unterminated quoted field extends to the end of the line."""
    sep_pattern = re.escape(separator)
    stripped = regexp_replace(line, f'(?<=^|{sep_pattern})"(?:[^"]++|"")*+"?', "")
    return regexp_count(stripped, lit(sep_pattern)) + 1


def surplus_lines(lines: DataFrame, separator: str) -> DataFrame:
    """Return ``file_path``, the per-file ``line_no`` and ``line`` for lines with more fields than their header."""
    raw = col("raw_line")
    decoded = lines.withColumn(
        "line", when(is_utf8(raw), raw.cast("string")).otherwise(decode(raw, LATIN_1))
    )
    counted = decoded.withColumn(
        "_n_fields", count_fields(ltrim("line", lit("\ufeff")), separator)
    )
    file_metadata = counted.groupBy("file_path").agg(
        F.min("line_no").alias("_first_no"),
        min_by("_n_fields", when(col("line") != "", col("line_no"))).alias(
            "_n_headers"
        ),
    )
    malformed = (
        LookupTable(file_metadata, ["file_path"])
        .join(counted)
        .filter(col("_n_fields") > col("_n_headers"))
    )
    return malformed.select(
        "file_path", (col("line_no") - col("_first_no") + 1).alias("line_no"), "line"
    )


def _parse_headers(
    lines: DataFrame, separator: str, columns: Mapping[str, str]
) -> DataFrame:
    file_metadata = lines.groupBy("file_path").agg(
        F.min("line_no").alias("_header_no"),
        min_by("raw_line", "line_no").alias("_first"),
        # The set has at most two values. Unlike bool_and, it lets Spark use hash aggregation instead of sorting lines.
        array_min(collect_set(is_utf8(col("raw_line")))).alias("_is_utf8"),
    )
    raw = col("_first")
    without_bom = when(
        substring(raw, 1, 3) == lit(BYTE_ORDER_MARK), substr(raw, lit(4))
    ).otherwise(raw)
    header_names = transform(
        _fields(col("_header"), separator), lambda name: lower(_unquote(name))
    )
    return (
        file_metadata.withColumn("_header", _decode(without_bom))
        .withColumn("_names", header_names)
        .select(
            "file_path",
            "_header_no",
            "_header",
            "_is_utf8",
            array_size("_names").alias("_n_fields"),
            *(
                (array_position("_names", header.lower()) - 1)
                .cast("int")
                .alias(f"_at_{name}")
                for name, header in columns.items()
            ),
        )
    )


def _decode(raw: Column) -> Column:
    return when(col("_is_utf8"), raw.cast("string")).otherwise(decode(raw, LATIN_1))


def _fields(line: Column, separator: str) -> Column:
    """Split a line into fields, keeping their quotes. Return null if the quoting is malformed."""
    sep_pattern = re.escape(separator)
    field_pattern = f'"(?:[^"]++|"")*+"|[^"{sep_pattern}]*+'
    is_well_formed = line.rlike(
        rf"^(?:{field_pattern})(?:{sep_pattern}(?:{field_pattern}))*+\z"
    )
    quoted_fields = regexp_extract_all(
        concat(line, lit(separator)), lit(f"({field_pattern}){sep_pattern}"), 1
    )
    return when(~line.contains('"'), split(line, sep_pattern)).when(
        is_well_formed, quoted_fields
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
