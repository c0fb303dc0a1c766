"""Readers for delimited input files that share one header, such as the portfolio and the creditor's assignment."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    decode,
    is_valid_utf8,
    length,
    lit,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    octet_length,
    substring_index,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from dunlake.functions.text import remove_chars
from dunlake.operators.columns import MissingColumnsError, cast_to_strings, named
from dunlake.operators.ranking import SEQUENCE, number_rows_across_blocks
from dunlake.operators.records import LATIN_1, UTF_8, count_fields, surplus_lines
from dunlake.operators.skew import LookupTable
from dunlake.schemas import column_name, file_header
from dunlake.sources.lines import read_lines
from dunlake.sources.listing import SOURCE, FileSource, FileScan, list_files
from dunlake.sources.scratch import stage_as_parquet

DELIMITED_ENDINGS = (".csv", ".CSV", ".csv.gz")

_MISFIT = "_misfit_line"
_HAS_SURPLUS = "_has_surplus"
_LINES_NAMED = 20


def scan_delimited(
    spark: SparkSession,
    path: str,
    separator: str = ";",
    *,
    encoding: str | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Read a file, or every ``.csv`` file in a folder, taking column names from the header.

    A first pass over the raw lines detects the encoding, unless specified, and fails if the files have different
    encodings or headers. A second pass fails if any lines have more fields than the header, and reports their
    locations. All columns are strings unless ``infer_types`` is set, which costs another pass and strips leading
    zeros from account numbers.
    """
    scan = _scan(spark, path)
    encoding = _agreed_encoding(spark, scan, encoding)
    _report_extra_fields(
        scan,
        _parse_files(spark, scan, separator, encoding),
        separator,
        _raise_on_extra_fields,
    )
    return _csv_reader(spark, separator, encoding).csv(
        scan.paths, inferSchema=infer_types
    )


def read_delivery(
    spark: SparkSession,
    delivery: FileSource,
    required: Sequence[str] = (),
    separator: str = ";",
    *,
    encoding: str | None = None,
    keep_others: bool = False,
    set_aside: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Read delivered files as an input table: string columns with normalised names, plus a ``row_id``.

    Headers are lower-cased, and positional ones like ``12_`` become ``c12``. ``row_id`` numbers the rows in file
    order. ``required`` columns are validated against the header alone; ``file_name`` is always available. If
    ``required`` is given, other columns are dropped unless ``keep_others`` is set. The text is parsed once and staged
    as Parquet, so later scans do not reparse it. A path that ends in ``.parquet`` is read as a typed extract.

    Short lines are padded with nulls. Lines with extra fields may have misaligned values, so they fail the read
    unless a ``set_aside`` callback is given to quarantine them. It receives them as ``file_path``, ``line_no`` and
    ``line``, and they are excluded from the result.
    """
    if isinstance(delivery, str) and delivery.rstrip("/").endswith(".parquet"):
        extract = cast_to_strings(spark.read.parquet(delivery))
        _require_headers(extract.columns, required, delivery)
        df = _stage_rows(
            _with_file_metadata(extract), extract.columns, required, keep_others
        )
        return _assign_row_ids(
            df.withColumn("_path", url_decode(substring_index(SOURCE, "/", -1))),
            required,
            SOURCE,
        )

    scan = _scan(spark, delivery)
    first_file = next(iter(scan.files.values()))
    _require_headers(
        _csv_reader(spark, separator, encoding).csv(scan.paths[0]).columns,
        required,
        first_file.address,
    )
    parsed = _parse_files(
        spark, scan, separator, _agreed_encoding(spark, scan, encoding)
    )
    df = _stage_rows(
        parsed,
        parsed.columns[: parsed.columns.index(_HAS_SURPLUS)],
        required,
        keep_others,
    )
    _report_extra_fields(scan, df, separator, set_aside or _raise_on_extra_fields)
    paths_df = scan.identify(
        df.select(SOURCE, col(SOURCE).alias("_read")).distinct()
    ).select("_read", "file_path")
    numbered = _assign_row_ids(
        LookupTable(paths_df.toDF(SOURCE, "_path"), [SOURCE]).join(df),
        required,
        "_path",
    )
    return numbered.filter(~col(_HAS_SURPLUS)).drop(_HAS_SURPLUS)


def describe_extra_fields(surplus: DataFrame) -> str:
    """Return a message with the count and first locations of lines with extra fields; empty if there are none."""
    samples = (
        surplus.select("file_path", "line_no")
        .orderBy("file_path", "line_no")
        .take(_LINES_NAMED)
    )
    locations = ", ".join(f"{path}:{line_no}" for path, line_no in samples)
    return (
        locations
        and f"{surplus.count()} lines have more fields than their header: {locations}"
    )


def get_source_layout(df: DataFrame) -> dict[str, str]:
    """Return a layout that maps source headers to column names, for every column except ``row_id``."""
    fields = (field for field in df.schema if field.name != "row_id")
    return {
        field.metadata.get("header", file_header(field.name)): field.name
        for field in fields
    }


def _scan(spark: SparkSession, delivery: FileSource) -> FileScan:
    files = list_files(spark, delivery, DELIMITED_ENDINGS)
    if isinstance(delivery, str):
        files = [file for file in files if "/" not in file.path]
    if not files:
        raise FileNotFoundError(f"No delimited file with a header lies at {delivery}")
    return FileScan(spark, files)


def _csv_reader(
    spark: SparkSession, separator: str, encoding: str | None
) -> DataFrameReader:
    return spark.read.options(
        sep=separator, header=True, escape='"', encoding=encoding or UTF_8
    )


def _require_headers(
    headers: Sequence[str], required: Sequence[str], path: str
) -> None:
    available = {"row_id", "file_name", *map(column_name, headers)}
    if missing := [name for name in dict.fromkeys(required) if name not in available]:
        raise MissingColumnsError(f"Missing columns: {', '.join(missing)} (in {path})")


def _parse_files(
    spark: SparkSession, scan: FileScan, separator: str, encoding: str
) -> DataFrame:
    """Parse the files, flag lines with extra fields and add file metadata.

    Column pruning is disabled because Spark only detects extra fields when it parses the whole line.
    """
    schema = _csv_reader(spark, separator, encoding).csv(scan.paths[0]).schema
    reader = _csv_reader(spark, separator, encoding).options(
        columnPruning=False, columnNameOfCorruptRecord=_MISFIT
    )
    df = reader.csv(scan.paths, StructType(list(schema)).add(_MISFIT, "string"))
    has_extra_fields = (count_fields(col(_MISFIT), separator) > len(schema)).eqNullSafe(
        True
    )
    return _with_file_metadata(df.withColumn(_HAS_SURPLUS, has_extra_fields)).drop(
        _MISFIT
    )


def _with_file_metadata(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            SOURCE: col("_metadata.file_path"),
            "_offset": col("_metadata.file_block_start"),
        }
    )


def _stage_rows(
    df: DataFrame, headers: Sequence[str], required: Sequence[str], keep_others: bool
) -> DataFrame:
    columns = {column_name(header): header for header in headers}
    selected = [
        name
        for name in columns
        if name != "row_id" and (name in required or keep_others or not required)
    ]
    fields = (
        named(columns[name]).alias(name, metadata={"header": columns[name]})
        for name in selected
    )
    metadata_columns = df.columns[len(headers) :]
    return stage_as_parquet(
        df.select(
            *fields, *metadata_columns, monotonically_increasing_id().alias(SEQUENCE)
        )
    )


def _assign_row_ids(
    df: DataFrame, required: Sequence[str], file_column: str
) -> DataFrame:
    numbered = number_rows_across_blocks(df, [file_column, "_offset"], "row_id")
    if "file_name" in required:
        numbered = numbered.withColumn("file_name", col("_path"))
    return numbered.select(
        "row_id",
        *map(named, numbered.drop("row_id", SOURCE, "_path", "_offset").columns),
    )


def _report_extra_fields(
    scan: FileScan,
    df: DataFrame,
    separator: str,
    handler: Callable[[DataFrame], object],
) -> None:
    """Pass any lines with extra fields to ``handler``, rereading the affected files to get their line numbers."""
    # Count a data column, because Spark rejects queries that reference only the corrupt record column.
    bad_files = (
        df.filter(col(_HAS_SURPLUS))
        .groupBy(SOURCE)
        .agg(count(named(df.columns[0])))
        .collect()
    )
    if bad_files:
        handler(
            surplus_lines(
                read_lines(
                    df.sparkSession, [scan.files[source] for source, _ in bad_files]
                ),
                separator,
            )
        )


def _raise_on_extra_fields(surplus: DataFrame) -> None:
    raise ValueError(describe_extra_fields(surplus))


def _agreed_encoding(spark: SparkSession, scan: FileScan, given: str | None) -> str:
    """Validate that the files share a header and encoding, and return the encoding. ``given`` overrides detection.

    Spark's reader maps columns by position and uses one encoding for all files, so both must be consistent.
    """
    line = col("value")
    is_utf8 = is_valid_utf8("value")
    normalised = lower(
        remove_chars(
            when(is_utf8, line).otherwise(decode(line.cast("binary"), LATIN_1)), '"'
        )
    )
    position = when(
        (col("_metadata.file_block_start") == 0) & (line != ""),
        monotonically_increasing_id(),
    )
    has_multibyte = bool_or(length(line) < octet_length(line))
    lines = spark.read.text(scan.paths).select(
        line, position.alias("place"), "_metadata.file_path"
    )
    files = lines.groupBy("file_path").agg(
        min_by(xxhash64(normalised), "place").alias("header"),
        coalesce(
            lit(given), when(~bool_and(is_utf8), LATIN_1).when(has_multibyte, UTF_8)
        ).alias("encoding"),
    )
    mismatches = {
        attr: when(
            F.min(attr) < F.max(attr),
            array(min_by("file_path", attr), max_by("file_path", attr)),
        )
        for attr in ("header", "encoding")
    }
    encoding, *examples = files.agg(F.min("encoding"), *mismatches.values()).first()
    for attr, paths in zip(mismatches, examples):
        if paths:
            first_path, second_path = sorted(scan.files[path].address for path in paths)
            raise ValueError(f"Files differ in {attr}: {first_path} and {second_path}")
    return encoding or UTF_8
