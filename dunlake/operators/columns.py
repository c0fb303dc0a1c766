"""Helpers for validating, adding and projecting columns."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, regexp_replace, struct
from pyspark.sql.types import DoubleType, FloatType, StructField

# Ordered mapping from output header to its source: a column name, an expression or BLANK.
Layout = Mapping[str, str | Column | None]
BLANK = None


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, required: Iterable[str]) -> None:
    """Fail fast with an error listing every missing column. Matching is case-insensitive, as in Spark."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in dict.fromkeys(required) if name.lower() not in present]
    if missing:
        raise MissingColumnsError(f"Missing columns: {', '.join(missing)}")


def named(name: str) -> Column:
    """Reference a column by its literal name, quoted so that it may contain dots or spaces."""
    return col("`" + name.replace("`", "``") + "`")


def cast_to_strings(df: DataFrame) -> DataFrame:
    """Cast every column to string, as jobs expect, for inputs from a typed source such as a database.

    Floating-point values are formatted as decimal amounts, since ``3.1E9`` is not a valid amount or phone number.
    """

    def to_string(field: StructField) -> Column:
        if not isinstance(field.dataType, (DoubleType, FloatType)):
            return named(field.name).cast("string")
        return regexp_replace(
            named(field.name).try_cast("decimal(38,2)").cast("string"), r"\.00\z", ""
        )

    return df.select(*(to_string(field).alias(field.name) for field in df.schema))


def apply_layout(df: DataFrame, layout: Layout) -> DataFrame:
    """Select, order and rename output columns in a single projection, so headers may reuse input column names."""

    def to_column(source: str | Column | None) -> Column:
        if source is BLANK:
            return lit("")
        return named(source) if isinstance(source, str) else source

    return df.select(
        *(to_column(source).alias(header) for header, source in layout.items())
    )


def layout_from_headers(headers: Iterable[str]) -> dict[str, str]:
    """Build a layout that maps each header to its lowercase form, with spaces replaced by underscores."""
    return {header: header.lower().replace(" ", "_") for header in headers}


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while blocking predicate pushdown on them.

    The optimizer inlines a projected expression into each predicate that it pushes below the projection, so the
    expression would be evaluated several times per row. Predicates on a generator's output are not pushed down, while
    those on other columns still reach the scan.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))
