"""Monthly control report showing the days on which each account was assigned to the agency."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    concat,
    date_add,
    datediff,
    dayofmonth,
    get,
    lit,
    shiftleft,
    transform,
    when,
)

from dunlake.functions.accounts import payment_reference, reference_label
from dunlake.functions.dates import (
    day_bit,
    has_day,
    format_month,
    month_start,
    format_short_date,
)
from dunlake.functions.money import debt_band, decimal_comma
from dunlake.functions.text import if_blank, read_amount, read_date
from dunlake.operators.columns import apply_layout, layout_from_headers
from dunlake.plans.history.states import (
    aggregate_first_state,
    get_month_ends,
    snapshot_rows,
)
from dunlake.rules import WITHDRAWN, WRITTEN_OFF
from dunlake.schemas import RawColumns
from dunlake.sources.exports import Destination, ExportResult, write_export

ASSIGNED = "Asignada"

_DAYS = list(range(1, 32))


def monthly_control(
    snapshots: DataFrame, run_date: date, written_off: bool = False
) -> DataFrame:
    """Return one row per account and month, with attributes from the account's first state in that month.

    Accounts whose first state is written off go in a separate report, selected by ``written_off``. An account that is
    missing on the month's last snapshot day counts as withdrawn from the day after it was last seen. Earlier gaps
    are left blank.
    """
    account_months = _aggregate_account_months(snapshots).filter(
        col("stage").eqNullSafe(WRITTEN_OFF) == written_off
    )
    last_day = col("last_day")
    month_end = col("month_end")
    reference = payment_reference(
        col("origen"), col(RawColumns.ACCOUNT), col(RawColumns.REFERENCE)
    )
    enriched = account_months.join(
        broadcast(get_month_ends(snapshots)), "month"
    ).withColumns(
        {
            "debt": read_amount(col(RawColumns.DEBT)),
            "due_date": read_date(col(RawColumns.DUE_DATE)),
            "reference": if_blank(reference, "0"),
            # Subtracting the bits gives a bitmask for [last_day, month_end); the shift makes it (last_day, month_end].
            "withdrawn_days": shiftleft(day_bit(month_end) - day_bit(last_day), 1),
        }
    )
    summary_columns = {
        "mes": format_month(col("month")),
        "documento": "identificacion",
        "cuenta": _format_as_spreadsheet_text(RawColumns.ACCOUNT),
        "cuenta_next": _format_as_spreadsheet_text("account"),
        "marca": "stage",
        "crm": "origen",
        "rango_deuda": debt_band(col("debt")),
        "valor_deuda": "debt",
        "fecha_ingreso": "first_day",
        "fecha_retiro": when(last_day < month_end, date_add(last_day, 1)),
        "fecha_vencimiento": "due_date",
        "dias_de_mora": datediff(lit(run_date), "due_date"),
        "dias_asignada": bit_count("assigned_days"),
        "dias_retirada": bit_count("withdrawn_days"),
        "referencia": "reference",
        "filtro_referencia": reference_label(col("reference")),
    }
    day_columns = {f"dia_{day}": get("cells", day - 1) for day in _DAYS}
    return apply_layout(
        enriched.withColumn("cells", transform(lit(_DAYS), _build_calendar_cell)),
        summary_columns | day_columns,
    )


def export_monthly_control(
    snapshots: DataFrame, destination: Destination, written_off: bool = False
) -> ExportResult:
    """Export the monthly control report, formatted for Spanish-locale spreadsheets."""
    layout = {
        **layout_from_headers(
            ["MES", "DOCUMENTO", "CUENTA", "CUENTA_NEXT", "MARCA", "CRM", "RANGO DEUDA"]
        ),
        "VALOR DEUDA": decimal_comma(col("valor_deuda")),
        "FECHA INGRESO": format_short_date(col("fecha_ingreso")),
        "FECHA RETIRO": format_short_date(col("fecha_retiro")),
        **layout_from_headers(
            ["FECHA VENCIMIENTO", "DIAS DE MORA", "DIAS ASIGNADA", "DIAS RETIRADA"]
        ),
        **layout_from_headers(["REFERENCIA", "FILTRO REFERENCIA"]),
        "Date_min": dayofmonth("fecha_ingreso"),
        **layout_from_headers(f"Dia_{day}" for day in _DAYS),
    }
    report = monthly_control(snapshots, destination.run_time.date(), written_off)
    prefix = "BD_Castigo_Resumen_" if written_off else "BD_Multimarca_Resumen_"
    return write_export(report, destination, prefix, layout, separator=";")


def _aggregate_account_months(snapshots: DataFrame) -> DataFrame:
    # Defer parsing amounts and due dates until after aggregation: only the first row per account and month needs it.
    first_state = aggregate_first_state(
        "identificacion",
        "origen",
        "stage",
        RawColumns.ACCOUNT,
        RawColumns.DEBT,
        RawColumns.DUE_DATE,
        RawColumns.REFERENCE,
    )
    day = col("snapshot_day")
    grouped = snapshot_rows(snapshots).groupBy(
        "account", month_start(day).alias("month")
    )
    return grouped.agg(
        first_state.alias("entry"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        bit_or(day_bit(day)).alias("assigned_days"),
    ).select("account", "month", "first_day", "last_day", "assigned_days", "entry.*")


def _format_as_spreadsheet_text(column: str) -> Column:
    """Append a hyphen so that spreadsheets treat the account number as text."""
    return concat(column, lit("-"))


def _build_calendar_cell(day: Column) -> Column:
    status = when(has_day(col("assigned_days"), day), ASSIGNED)
    return status.when(has_day(col("withdrawn_days"), day), WITHDRAWN).otherwise("")
