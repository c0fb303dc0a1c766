"""Independent DuckDB SQL reference implementations of the archive queries, used in tests."""

FILE_RECORD_COUNTS = """
SELECT file_path, CASE WHEN count(try(decode(raw_line))) = count(*) THEN 'UTF-8' ELSE 'ISO-8859-1' END AS encoding,
    count(*) AS n_lines, count(*) FILTER (line_no > header_no AND octet_length(raw_line) > 0) AS n_records,
    CAST(sum(octet_length(raw_line)) AS BIGINT) AS n_bytes
FROM (SELECT *, min(line_no) OVER (PARTITION BY file_path) AS header_no FROM archive_lines)
GROUP BY file_path"""


def _build_parsed_lines_sql(file_predicate: str, separator: str) -> str:
    """Build SQL that parses data lines into ``fields`` and their header into ``names``; either is null if misquoted."""
    field_pattern = f'("([^"]|"")*"|[^"{separator}]*){separator}'
    return f"""
    WITH encoded AS (
        SELECT file_path, line_no, line_no = min(line_no) OVER own AS is_header,
            bool_and(try(decode(raw_line)) IS NOT NULL) OVER own AS is_utf8,
            CASE WHEN is_header THEN regexp_replace(hex(raw_line), '^EFBBBF', '') ELSE hex(raw_line) END AS bytes
        FROM archive_lines WHERE {file_predicate} WINDOW own AS (PARTITION BY file_path)
    ), decoded AS (
        SELECT *, CASE WHEN is_utf8 OR bytes = '' THEN decode(unhex(bytes)) ELSE array_to_string(
            list_transform(regexp_extract_all(bytes, '..'), lambda pair: chr(CAST('0x' || pair AS INTEGER))), '') END
            AS line
        FROM encoded
    ), cut AS (
        SELECT *, CASE WHEN regexp_full_match(line || '{separator}', '({field_pattern})+') THEN list_transform(
            regexp_extract_all(line || '{separator}', '{field_pattern}', 1),
            lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END) END AS fields
        FROM decoded
    )
    SELECT file_path, body.line_no, body.line, body.fields, list_transform(head.fields, lambda f: lower(f)) AS names
    FROM cut AS body JOIN cut AS head USING (file_path)
    WHERE head.is_header AND NOT body.is_header AND body.line NOT IN ('', head.line)"""


def _build_valid_records_sql(lines_sql: str, *headers: str) -> str:
    select_exprs = (
        f"nullif(fields[list_position(names, '{name}')], '') AS {name.replace(' ', '_')}"
        for name in headers
    )
    return f"SELECT file_path, line_no, {', '.join(select_exprs)} FROM ({lines_sql}) WHERE len(fields) = len(names)"


_EXPORT_LINES = _build_parsed_lines_sql(
    "starts_with(file_path, 'historico/') AND ends_with(file_path, '.csv')", ";"
)

MERGE_EXPORT_FILES = _build_valid_records_sql(
    _EXPORT_LINES,
    "identificacion",
    "cuenta",
    "nombrecompleto",
    "marca",
    "origen",
    "mod_init_cta",
    "celular1",
    "email1",
)

DAMAGED_EXPORT_LINES = f"""
SELECT file_path, line_no,
    CASE WHEN names IS NULL THEN 'bad_header' WHEN fields IS NULL THEN 'bad_quotes' ELSE 'wrong_field_count' END
        AS damage, line
FROM ({_EXPORT_LINES}) WHERE (len(fields) = len(names)) IS NOT TRUE"""

NEW_ACCOUNTS = f"""
SELECT row_id, cuenta, identificacion, nombrecompleto, marca, origen, mod_init_cta, fecha_asignacion
FROM portfolio ANTI JOIN ({MERGE_EXPORT_FILES}) USING (cuenta)"""

ACCOUNT_MARKS = _build_valid_records_sql(
    _build_parsed_lines_sql("starts_with(file_path, 'marcas/')", " "),
    "cuenta",
    "crm origen",
    "edad de deuda",
    "potencial_mark",
    "prepotencial_mark",
    "write_mark",
    "type_id",
)

LANDED_FILE_REGISTER = """
WITH contents AS (
    SELECT 'payments' AS source, file_path AS path,
        [cuenta, pago, fecha_aplicacion, fecha, custcode, cachkamt, numero_credito, monto_pago] AS fields
    FROM payment_feeds
    UNION ALL SELECT 'snapshots', file_name, [c1, c2, c3, c5, c6, c7, c9, c12, c13, c26, c27, c42, c43, c57]
    FROM assignment_snapshots
    UNION ALL SELECT 'archive', file_path, [hex(raw_line)] FROM archive_lines
)
SELECT source, path, n_rows, nullif(min(path) OVER (PARTITION BY source, all_rows), path) AS copy_of
FROM (SELECT source, path, count(*) AS n_rows, list(fields ORDER BY fields) AS all_rows FROM contents GROUP BY 1, 2)"""
