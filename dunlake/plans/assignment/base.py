"""Build the daily base: enrich the creditor's file with stage, segment and debt band, and route rows to teams."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit, when

from dunlake.functions.accounts import account_key
from dunlake.functions.money import (
    debt_band,
    format_thousands,
    total,
    truncate_to_pesos,
)
from dunlake.functions.stages import assignment_segment, assignment_stage
from dunlake.functions.text import blank_to_null, concat_non_blank, read_amount
from dunlake.operators.columns import require_columns
from dunlake.rules import WRITTEN_OFF
from dunlake.schemas import (
    RAW_COLUMNS,
    RawColumns,
    positional_layout,
    positional_columns,
)
from dunlake.sources.exports import (
    Destination,
    ExportResult,
    write_export,
    write_partitioned_exports,
)

ADDED_COLUMNS = ("active_lines", "stage", "account", "debt_text", "segment", "band")

# Route labels, as they appear in export names.
CURRENT_ROUTE = "MULTIMARCA"
WRITTEN_OFF_DEVICES_ROUTE = "Castigo_ASCARD"
WRITTEN_OFF_SERVICES_ROUTE = "Castigo_multiorigen"
ALL_WRITTEN_OFF_ROUTE = "castigo"

_LAYOUT = positional_layout([*positional_columns(1, 51), *ADDED_COLUMNS])


def classify_assignments(raw: DataFrame) -> DataFrame:
    """Add ``ADDED_COLUMNS``, ``debt`` and ``route``. Rows without a stage default to the current route."""
    require_columns(raw, RAW_COLUMNS)
    df = raw.withColumns(
        {"stage": assignment_stage(), "debt": read_amount(col(RawColumns.DEBT))}
    )
    written_off_route = when(
        col(RawColumns.ORIGIN) == "ASCARD", WRITTEN_OFF_DEVICES_ROUTE
    ).otherwise(WRITTEN_OFF_SERVICES_ROUTE)
    return df.withColumns(
        {
            "active_lines": concat_non_blank(",", map(col, RawColumns.ACTIVE_LINES)),
            "account": account_key(col(RawColumns.ACCOUNT)),
            "debt_text": format_thousands(truncate_to_pesos(col("debt"))),
            "segment": assignment_segment(col(RawColumns.CUSTOMER_TYPE)),
            "band": debt_band(col("debt")),
            "route": _build_route_column(written_off_route),
        }
    )


def export_base(raw: DataFrame, destination: Destination) -> list[ExportResult]:
    """Write each row to one of three exports: current, written-off devices or other written-off accounts."""
    prefixes = {
        route: f"BASE_Planilla_{route}_"
        for route in (
            CURRENT_ROUTE,
            WRITTEN_OFF_DEVICES_ROUTE,
            WRITTEN_OFF_SERVICES_ROUTE,
        )
    }
    return write_partitioned_exports(
        classify_assignments(raw),
        "route",
        prefixes,
        destination,
        _LAYOUT,
        separator=";",
    )


def export_written_off_split(
    raw: DataFrame, destination: Destination
) -> list[ExportResult]:
    """Write each row to one of two exports: current or written off."""
    prefixes = {
        route: f"BASE_Planilla_{route}"
        for route in (CURRENT_ROUTE, ALL_WRITTEN_OFF_ROUTE)
    }
    return write_partitioned_exports(
        _classify_by_write_off(raw), "route", prefixes, destination, _LAYOUT
    )


def compute_split_control_totals(raw: DataFrame) -> DataFrame:
    """Total the rows, accounts and debt of the two split exports by origin and stage, for downstream reconciliation."""
    group_keys = [
        "route",
        blank_to_null(col(RawColumns.ORIGIN)).alias("origen"),
        blank_to_null(col("stage")).alias("stage"),
    ]
    return (
        _classify_by_write_off(raw)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("n_rows"),
            count_distinct("account").alias("n_accounts"),
            total(col("debt")).alias("debt"),
        )
    )


def export_split_totals(raw: DataFrame, destination: Destination) -> ExportResult:
    """Write the output of :func:`compute_split_control_totals` alongside the two split exports."""
    totals = compute_split_control_totals(raw)
    sort_keys = ["route", "origen", "stage"]
    return write_export(
        totals, replace(destination, n_files=None), "BASE_Totales_", order=sort_keys
    )


def _classify_by_write_off(raw: DataFrame) -> DataFrame:
    return classify_assignments(raw).withColumn(
        "route", _build_route_column(lit(ALL_WRITTEN_OFF_ROUTE))
    )


def _build_route_column(written_off_route: Column) -> Column:
    return when(col("stage") == WRITTEN_OFF, written_off_route).otherwise(CURRENT_ROUTE)
