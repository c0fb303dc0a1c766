"""Input table schemas. Source values stay strings until a job parses them, so IDs keep their leading zeros."""

import re
from collections.abc import Iterable

# Source headers that are renamed on ingestion because they are SQL keywords.
_RENAMED_HEADERS = {"min": "linea_min", "plan": "nombre_plan", "status": "call_status"}


def positional_columns(first: int, last: int) -> tuple[str, ...]:
    """Return the column names for an inclusive range of positions in the creditor's file."""
    return tuple(f"c{position}" for position in range(first, last + 1))


def positional_layout(columns: Iterable[str]) -> dict[str, str]:
    """Build a layout that maps the creditor's positional headers (``1_``, ``2_``, ...) to ``columns``."""
    return {f"{position}_": column for position, column in enumerate(columns, start=1)}


def column_name(header: str) -> str:
    """Convert a source header to its lowercase column name. A positional header like ``12_`` becomes ``c12``."""
    if re.fullmatch("[0-9]+_", header):
        return f"c{header[:-1]}"
    return _RENAMED_HEADERS.get(header.lower(), header.lower())


def file_header(column: str) -> str:
    """Return the source file header for a table column."""
    if re.fullmatch("c[0-9]+", column):
        return f"{column[1:]}_"
    return next(
        (header for header, name in _RENAMED_HEADERS.items() if name == column), column
    )


class RawColumns:
    """Aliases for the positional columns in the creditor's file whose meaning is known."""

    PERSON = "c1"
    ACCOUNT = "c2"
    ORIGIN = "c3"
    POTENTIAL = "c5"
    PRE_POTENTIAL = "c6"
    WRITTEN_OFF = "c7"
    DEBT = "c9"
    CAMPAIGN = "c12"
    DEBT_AGE = "c13"
    ADDRESS = "c17"
    DISTRICT = "c18"
    STATUS = "c21"
    PLACE = "c22"
    DUE_DATE = "c26"
    REFERENCE = "c27"
    OWN_LINE = "c28"
    CUSTOMER_TYPE = "c42"
    DUE_FOR_WRITE_OFF = "c43"
    PHONES = positional_columns(47, 50)
    EMAIL = "c51"
    ACTIVE_LINES = positional_columns(52, 56)
    SNAPSHOT_DATE = "c57"


MOBILE_SLOTS = tuple(f"celular{slot}" for slot in range(1, 11))
PHONE_SLOTS = (*MOBILE_SLOTS, "fijo1", "fijo2", "fijo3")
SLOTS_AND_OWN_LINE = (*PHONE_SLOTS, "linea_min")
EMAIL_SLOTS = ("email", "email1", "email2")

PORTFOLIO_COLUMNS = (
    "identificacion",
    "cuenta",
    "cuenta2",
    "nombrecompleto",
    "marca",
    "origen",
    "mod_init_cta",
    "descuento",
    "tipo_pago",
    "referencia",
    "customer_type_id",
    "nombre_plan",
    "fecha_asignacion",
    "fecha_vencimiento",
    "fechapromesa",
    "fechagestion_contactodirecto",
    *SLOTS_AND_OWN_LINE,
    *EMAIL_SLOTS,
)
RAW_COLUMNS = positional_columns(1, 56)
SNAPSHOT_COLUMNS = (
    RawColumns.PERSON,
    RawColumns.ACCOUNT,
    RawColumns.ORIGIN,
    RawColumns.POTENTIAL,
    RawColumns.PRE_POTENTIAL,
    RawColumns.WRITTEN_OFF,
    RawColumns.DEBT,
    RawColumns.CAMPAIGN,
    RawColumns.DEBT_AGE,
    RawColumns.DUE_DATE,
    RawColumns.REFERENCE,
    RawColumns.CUSTOMER_TYPE,
    RawColumns.DUE_FOR_WRITE_OFF,
    RawColumns.SNAPSHOT_DATE,
)
RETAIL_COLUMNS = (
    "identificacion",
    "llave",
    "nombre",
    "telefono1",
    "telefono2",
    "credito",
    "marca",
    "franja",
    "dias_mora",
    "honorario_real",
    "tipo_pago",
    "pago_real",
    "estado_intermedio_bot",
    "ultimo_perfil_mes",
)
PAYMENT_COLUMNS = (
    "cuenta",
    "pago",
    "fecha_aplicacion",
    "fecha",
    "custcode",
    "cachkamt",
    "numero_credito",
    "monto_pago",
)


def _texts(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{column} string" for column in columns)


# row_id is a row's position in source order. Jobs use it as a tiebreaker, so results never depend on partitioning.
TABLE_SCHEMAS = {
    "portfolio": f"row_id bigint, {_texts(PORTFOLIO_COLUMNS)}",
    "raw_assignment": f"row_id bigint, {_texts(RAW_COLUMNS)}",
    "assignment_snapshots": f"row_id bigint, file_name string, {_texts(SNAPSHOT_COLUMNS)}",
    "retail_credits": f"row_id bigint, {_texts(RETAIL_COLUMNS)}",
    "payment_feeds": f"row_id bigint, file_path string, received_at timestamp_ntz, {_texts(PAYMENT_COLUMNS)}",
    "call_results": (
        "call_id bigint, call_time timestamp_ntz, vendor_lead_code string, source_id string, phone_number string, "
        "title string, call_status string, length_sec int, agent_id bigint"
    ),
    "archive_lines": "file_path string, line_no bigint, raw_line binary",
    "agent_logins": "agent_id bigint, sede string, fecha string, usuhoraentrada string, usuhorasalida string",
    "message_sends": (
        "send_id bigint, sent_at timestamp_ntz, channel string, identificacion string, cuenta string, "
        "dato_contacto string, template_name string, cost string"
    ),
    "delivery_receipts": "row_id bigint, send_id bigint, event_time timestamp_ntz, status string",
    "sms_templates": "template_name string, service_text string, device_text string",
    "campaign_requests": (
        "request_id bigint, channel string, stages array<string>, origins array<string>, benefits string, "
        "phone_kind string, min_amount string, max_amount string, n_files int"
    ),
}
