"""Independent DuckDB SQL reference implementations of the assignment queries, used in tests."""

from dunlake.functions.sql import (
    ASSIGNMENT_STAGE,
    PHONE_SLOTS,
    amount,
    band,
    format_thousands,
    integer,
    key,
    total,
    is_phone_in_wide_range,
)

_CLASSIFIED = f"""
SELECT *, {ASSIGNMENT_STAGE} AS stage, {key("c2")} AS account, {amount("c9")} AS debt FROM raw_assignment"""

ASSIGNMENT_BASE = f"""
SELECT row_id, c1, c2, c3,
    concat_ws(',', nullif(c52, ''), nullif(c53, ''), nullif(c54, ''), nullif(c55, ''), nullif(c56, '')) AS active_lines,
    stage, account, {format_thousands("trunc(debt)")} AS debt_text,
    CASE WHEN {integer("c42")} & 1 = 0 THEN 'Personas' ELSE 'Negocios' END AS segment, {band("debt")} AS band,
    CASE WHEN stage = 'Castigo' AND c3 = 'ASCARD' THEN 'Castigo_ASCARD'
        WHEN stage = 'Castigo' THEN 'Castigo_multiorigen' ELSE 'MULTIMARCA' END AS route
FROM ({_CLASSIFIED})"""

WRITTEN_OFF_SPLIT = f"""
SELECT CASE WHEN stage = 'Castigo' THEN 'castigo' ELSE 'MULTIMARCA' END AS route, nullif(c3, '') AS origen,
    nullif(stage, '') AS stage, count(*) AS n_rows, count(DISTINCT account) AS n_accounts, {total("debt")} AS debt
FROM ({_CLASSIFIED}) GROUP BY 1, 2, 3"""

_PHONE_CANDIDATES = f"""
SELECT row_id, regexp_replace(upper(c1), '[A-Z*.-]', '', 'g') AS identificacion,
    regexp_replace(c2, '[A-Z*.-]', '', 'g') AS cuenta, {amount("c9")} AS debt,
    CASE WHEN c22 <> '' THEN split_part(c22, '/', 1) ELSE 'BOGOTA' END AS place,
    regexp_replace(unnest([c28, c47, c48, c49, c50, c52, c53, c54, c55, c56]), '[A-Z*]', '', 'g') AS candidate
FROM raw_assignment WHERE cuenta <> ''"""

_LEGACY_LANDLINES = f"""
SELECT *, replace(candidate, ' ', '') AS digits,
    CASE WHEN place = 'BOGOTA' THEN '1' WHEN place IN ('CAUCA', 'NARIÑO', 'VALLE') THEN '2'
        WHEN place IN ('ANTIOQUIA', 'CHOCO', 'CORDOBA', 'MEDELLIN', 'MEDELLÍN') THEN '4'
        WHEN place IN ('ATLANTICO', 'BOLIVAR', 'CESAR', 'LA GUAJIRA', 'MAGDALENA', 'SUCRE') THEN '5'
        WHEN place IN ('CALDAS', 'QUINDIO', 'RISARALDA') THEN '6'
        WHEN place IN ('ARAUCA', 'NORTE DE SANTANDER', 'SANTANDER') THEN '7'
        WHEN place IN ('AMAZONAS', 'BOYACA', 'CAQUETA', 'CASANARE', 'GUAINIA', 'GUAVIARE', 'HUILA', 'META',
            'PUTUMAYO', 'SAN ANDRES', 'TOLIMA', 'VAUPES', 'VICHADA') THEN '8' END AS area,
    '60' || right(area || digits, 8) AS dato
FROM ({_PHONE_CANDIDATES}) WHERE area IS NOT NULL AND regexp_full_match(digits, '[0-9]{{7,8}}')"""


def _build_contact_upload_sql(phones_sql: str) -> str:
    return f"""
    SELECT identificacion, cuenta, 'BOGOTA' AS ciudad, 'BOGOTA' AS depto, dato, 'telefono' AS tipodato,
        cuenta || dato AS cruice
    FROM ({phones_sql}) QUALIFY row_number() OVER (PARTITION BY cuenta, dato ORDER BY debt DESC NULLS LAST, row_id) = 1"""


VALID_LINES = _build_contact_upload_sql(
    f"SELECT *, candidate AS dato FROM ({_PHONE_CANDIDATES}) WHERE {is_phone_in_wide_range('candidate')}"
)

REPAIRED_LINES = _build_contact_upload_sql(_LEGACY_LANDLINES)


def _build_column_list_sql(first: int, last: int) -> str:
    return ", ".join(f"c{position}" for position in range(first, last + 1))


_REALIGNED_COLUMNS = ", ".join(
    f"CASE WHEN was_broken THEN nullif(split_part(c17, ';', {n - 16}), '') ELSE c{n} END AS c{n}"
    for n in range(17, 53)
)
_SPLIT_ACTIVE_LINE_COLUMNS = ", ".join(
    f"CASE WHEN contains(c52, ',') THEN nullif(trim(split_part(c52, ',', {n - 51}), ' '), '') ELSE c{n} END AS c{n}"
    for n in range(52, 57)
)

ASSIGNMENT_ROW_REPAIR = f"""
SELECT * REPLACE ({_SPLIT_ACTIVE_LINE_COLUMNS}) FROM (
    SELECT * REPLACE ({_REALIGNED_COLUMNS})
    FROM (SELECT *, coalesce(c18, '') = '' AND contains(coalesce(c17, ''), ';') AS was_broken FROM raw_assignment)
)"""

LOAD_SHEET = f"""
SELECT row_id, {_build_column_list_sql(1, 18)}, c51, '' AS c47, '' AS c48, '' AS c49, '' AS c50, '' AS valor_scoring,
    {_build_column_list_sql(19, 43)}, '' AS c44, c2 AS cuenta_copia
FROM ({ASSIGNMENT_ROW_REPAIR}) WHERE c21 IN ('ACTIVADA', 'DESACTIVADA')"""

SPLIT_FILE_CONTIGUOUS = """
SELECT *, row_number() OVER (PARTITION BY file_no ORDER BY row_id) AS position_in_file
FROM (
    SELECT row_id, position, CAST(CASE WHEN position > 6 * size THEN 7 ELSE ceil(position / size) END AS INTEGER)
        AS file_no
    FROM (SELECT row_id, row_number() OVER (ORDER BY row_id) AS position, count(*) OVER () // 7 AS size
        FROM raw_assignment)
)"""

CONTACT_BOOK_MERGE = f"""
SELECT account, phone, arg_min(source, turn) AS first_source, max(turn) > 1 AS confirmed
FROM (
    SELECT *, 'portfolio' AS source, 1 AS turn
    FROM (SELECT {key("cuenta")} AS account, unnest([{PHONE_SLOTS}, linea_min]) AS phone FROM portfolio)
    WHERE account IS NOT NULL AND {is_phone_in_wide_range("phone")}
    UNION ALL SELECT cuenta, dato, 'valid', 2 FROM ({VALID_LINES})
    UNION ALL SELECT cuenta, dato, 'repaired', 3 FROM ({REPAIRED_LINES})
) GROUP BY account, phone"""
