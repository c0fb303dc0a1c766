"""Independent DuckDB SQL reference implementations of the campaign queries, used by the tests."""

from dunlake.functions.sql import (
    MOBILE_SLOTS,
    ORIGINS,
    PHONE_SLOTS,
    STAGES,
    amount,
    band,
    clean_name,
    day,
    format_thousands,
    integer,
    key,
    landline,
    mobile,
    phone,
    phone_slot_columns,
    total,
    sum_integers,
    is_phone_in_wide_range,
    strip_titles,
)

PRICED_ROWS = f"""
SELECT *, CAST(trunc(balance) AS BIGINT) AS deuda_real,
    CAST(CAST(balance * 100 AS HUGEINT) * CAST(10000 - discount_pct * 100 AS HUGEINT) // 1000000 AS BIGINT)
        AS amount_due
FROM (
    SELECT *, replace(cuenta, '-', '') AS account, {amount("mod_init_cta")} AS balance,
        {amount("regexp_replace(descuento, '%$', '')")} AS typed_pct,
        CAST(CASE WHEN coalesce(descuento, '') IN ('', 'N/A') THEN 0 WHEN typed_pct BETWEEN 0 AND 100 THEN typed_pct END
            AS DECIMAL(5, 2)) AS discount_pct,
        coalesce(descuento, '') NOT IN ('', '0', '0%', 'N/A') AS has_discount,
        coalesce(tipo_pago, '') IN ('', 'Pago Parcial') AS is_unpaid
    FROM portfolio
)"""

_PAYABLE_ROWS = f"""
SELECT * FROM (SELECT * REPLACE (CASE WHEN origen = 'RR' THEN account ELSE referencia END AS referencia)
    FROM ({PRICED_ROWS}))
WHERE account <> '' AND referencia <> '' AND is_unpaid"""

ELIGIBLE_ROWS = f"""
SELECT * FROM ({_PAYABLE_ROWS}) WHERE marca IN {STAGES} AND origen IN {ORIGINS} AND balance BETWEEN 1 AND 999999999"""

ELIGIBLE_ACCOUNTS = f"""
SELECT row_id, identificacion, account AS cuenta, marca, origen, referencia, balance, discount_pct, amount_due,
    deuda_real
FROM ({ELIGIBLE_ROWS})"""


def contacts(source_sql: str, columns: str, condition: str) -> str:
    """Build SQL that unpivots ``columns`` into a ``contact`` column and filters the rows by ``condition``."""
    return f"SELECT * FROM (SELECT *, unnest([{columns}]) AS contact FROM ({source_sql})) WHERE {condition}"


def build_dedup_sql(
    source_sql: str,
    partition_by: str,
    order_by: str = "balance DESC NULLS LAST, row_id",
) -> str:
    """Build SQL that deduplicates on ``partition_by``, keeping the first row according to ``order_by``."""
    return f"SELECT * FROM ({source_sql}) QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by}) = 1"


def _build_product_label_sql(mobile_label: str) -> str:
    return f"CASE origen WHEN 'BSCS' THEN '{mobile_label}' {_OTHER_PRODUCTS} END"


def _build_messaging_columns_sql(channel_expr: str) -> str:
    return f"""identificacion, account AS cuenta_next, replace(cuenta2, '-', '') AS cuenta, fecha_asignacion,
        marca AS edad_mora, origen AS crm, amount_due AS saldo_asignado, customer_type_id AS segmento,
        '$ ' || {format_thousands("amount_due")} AS form_moneda, {clean_name("nombrecompleto")} AS nombre_completo,
        {band("amount_due")} AS rango, referencia, linea_min, contact AS dato_contacto, {channel_expr} AS canal,
        '09' AS hora_envio, '09:30' AS hora_real, '01/02/2024' AS fecha_envio"""


def _build_summary_sql(contacts_sql: str) -> str:
    return f"""
    WITH listed AS (
        SELECT *, row_number() OVER (PARTITION BY account ORDER BY deuda_real DESC, contact) = 1 AS counts FROM ({contacts_sql})
    ), cells AS (
        SELECT stage, unnest(['Total', {ORIGINS[1:-1]}]) AS origin FROM unnest(['Total', {STAGES[1:-1]}]) AS s(stage)
    )
    SELECT stage, origin, count(*) FILTER (counts) AS accounts,
        {sum_integers("CASE WHEN counts THEN deuda_real END")} AS debt, count(contact) AS records
    FROM cells LEFT JOIN listed ON stage IN ('Total', marca) AND origin IN ('Total', origen)
    GROUP BY stage, origin"""


_OTHER_PRODUCTS = (
    "WHEN 'ASCARD' THEN 'Equipo' WHEN 'RR' THEN 'Hogar' WHEN 'SGA' THEN 'Negocios'"
)
_VALID_EMAIL_CONDITION = """contains(contact, '@') AND NOT regexp_matches(contact,
    '000@00[.]com[.]co|@gamil|nobrinda|nocorreo|nohay|noindic|nolegust|nolorecuerda|nomanej|noposee|nosirve|'
    || 'notengo|notien|nousa|noutili|pendienteconfirmar|sincorreo')"""
_DIALER_SLOTS = f"{PHONE_SLOTS}, linea_min"
_DIALER_ORDER = "balance DESC, cuenta, row_id"
_LAST_CONTACT = (
    "coalesce(nullif(fechagestion_contactodirecto, ''), '0') AS fecha_contacto"
)

_SMS_ROWS = build_dedup_sql(
    contacts(ELIGIBLE_ROWS, MOBILE_SLOTS, mobile("contact")), "account, contact"
)
_EMAIL_ROWS = build_dedup_sql(
    contacts(ELIGIBLE_ROWS, "lower(email1)", _VALID_EMAIL_CONDITION), "account, contact"
)
_IVR_ROWS = build_dedup_sql(
    contacts(ELIGIBLE_ROWS, _DIALER_SLOTS, phone("contact")), "contact", _DIALER_ORDER
)

SMS_CAMPAIGN = f"""
SELECT {_build_messaging_columns_sql("'SMS_NORMAL'")}, descuento AS dcto, deuda_real, fecha_vencimiento AS flp,
    {_build_product_label_sql("Postpago")} AS producto, nombre_plan, fechapromesa, tipo_pago
FROM ({_SMS_ROWS})"""

SMS_MESSAGES = f"""
SELECT cuenta_next, dato_contacto, template_name,
    list_reduce(list_transform(tokens, lambda token: CASE token
        WHEN '{{producto}}' THEN producto WHEN '{{referencia}}' THEN referencia WHEN '{{form_moneda}}' THEN form_moneda
        WHEN '{{dcto}}' THEN dcto WHEN '{{fecha_envio}}' THEN fecha_envio ELSE token END),
        lambda message, piece: message || piece, '') AS message
FROM (
    SELECT *, regexp_extract_all(CASE WHEN crm = 'ASCARD' THEN device_text ELSE service_text END,
        '[{{][a-z_]+[}}]|[^{{]+|[{{]') AS tokens
    FROM (SELECT *, unnest((SELECT list(t) FROM sms_templates t), recursive := true) FROM ({SMS_CAMPAIGN}))
)"""

SMS_TEMPLATE_COSTS = rf"""
SELECT template_name, count(message) AS n_messages, count(*) - count(message) AS n_unfilled,
    count(*) FILTER (is_unicode) AS n_unicode, {sum_integers("parts")} AS n_parts
FROM (
    SELECT *, NOT regexp_full_match(message, '[ -_a-~\n\r\f£¥èéùìòÇØøÅåΔΦΓΛΩΠΨΣΘΞÆæßÉ¤¡ÄÖÑÜ§¿äöñüà€]*') AS is_unicode,
        length(regexp_replace(message, '[\f^{{}}\\~|€\[\]]', '..', 'g')) AS septets,
        length(regexp_replace(message, '[^\x00-\x{{FFFF}}]', '..', 'g')) AS units,
        CASE WHEN is_unicode THEN if(units <= 70, 1, (units + 66) // 67)
            ELSE if(septets <= 160, 1, (septets + 152) // 153) END AS parts
    FROM ({SMS_MESSAGES})
) GROUP BY template_name"""

CAMPAIGN_PREVIEW = f"""
SELECT CAST(row_number() OVER (ORDER BY saldo_asignado DESC NULLS LAST, cuenta_next, dato_contacto) AS INTEGER)
    AS position, cuenta_next, dato_contacto, nombre_completo, saldo_asignado, form_moneda
FROM ({SMS_CAMPAIGN}) QUALIFY position <= 20"""

EMAIL_CAMPAIGN = f"""
SELECT {_build_messaging_columns_sql("CASE WHEN len(string_split(contact, '@')) = 2 THEN 'EMAIL' ELSE 'DELIMITAR' END")},
    descuento, {format_thousands("deuda_real")} AS deuda_real, fecha_vencimiento AS flp
FROM ({_EMAIL_ROWS})"""

IVR_CAMPAIGN = f"""
SELECT identificacion AS vendor_lead_code, cuenta AS source_id, contact AS phone_number, origen AS title,
    marca AS first_name, fecha_vencimiento AS last_name, fecha_asignacion, {_LAST_CONTACT},
    amount_due AS monto_inicial, descuento
FROM ({_IVR_ROWS})"""

_UNDISCOUNTED_LANDLINES = contacts(
    f"{ELIGIBLE_ROWS} AND NOT has_discount", _DIALER_SLOTS, landline("contact")
)

IVR_LEGACY_CAMPAIGN = f"""
SELECT contact AS telefono_1, identificacion AS cc, origen AS crm_origen, cuenta, marca, fecha_vencimiento AS flp,
    fecha_asignacion, {_LAST_CONTACT}, deuda_real AS monto_inicial, descuento
FROM ({build_dedup_sql(_UNDISCOUNTED_LANDLINES, "contact", _DIALER_ORDER)})"""

IVR_DIAL_ORDER = f"""
SELECT row_number() OVER (ORDER BY fecha_contacto DESC, first_name DESC, phone_number DESC) AS position,
    phone_number, source_id, fecha_contacto, first_name
FROM ({IVR_CAMPAIGN})"""

BOT_SINGLE_PHONE_CAMPAIGN = f"""
SELECT marca AS nombre_campana, identificacion, {clean_name("nombrecompleto")} AS nombre_completo, contact AS celular,
    amount_due AS monto, {_build_product_label_sql("Linea Movil")} AS marca, fecha_vencimiento AS flp, origen AS producto,
    account AS cuenta, descuento AS dcto
FROM ({build_dedup_sql(contacts(ELIGIBLE_ROWS, PHONE_SLOTS, phone("contact")), "account, contact")})"""


def _build_first_accounts_sql(contacts_sql: str) -> str:
    with_phones_sql = f"""
        SELECT *, list_sort(list(DISTINCT contact) OVER (PARTITION BY identificacion, account)) AS phones
        FROM ({contacts_sql}) WHERE identificacion <> ''"""
    return build_dedup_sql(
        with_phones_sql, "identificacion", "account, balance DESC NULLS LAST, row_id"
    )


BOT_MULTI_PHONE_CAMPAIGN = f"""
SELECT identificacion, phones[place] AS phone_number, coalesce(phones[place + 1], '') AS phone_number_2,
    coalesce(phones[place + 2], '') AS phone_number_3, {clean_name("nombrecompleto")} AS full_name, amount_due AS saldo,
    fecha_vencimiento AS fecha_pago, account AS cuenta, {_build_product_label_sql("Linea Movil")} AS producto, marca AS edad_mora,
    descuento AS dcto, identificacion || phone_number || phone_number_2 || phone_number_3 AS order_filter
FROM (
    SELECT *, unnest([1, 4, 7]) AS place
    FROM ({_build_first_accounts_sql(contacts(ELIGIBLE_ROWS, PHONE_SLOTS, phone("contact")))})
) WHERE place <= len(phones)"""

_STAGE_ROWS = f"""
SELECT * FROM ({PRICED_ROWS})
WHERE marca = '30' AND is_unpaid AND identificacion <> '' AND referencia <> '' AND account <> ''"""

BOT_SIX_SLOT_CAMPAIGN = f"""
SELECT identificacion, account AS cuenta_next, replace(cuenta2, '-', '') AS cuenta, {phone_slot_columns("phones", 6)},
    marca AS edad_mora, origen AS crm, amount_due AS saldo_asignado, {clean_name("nombrecompleto")} AS nombre_completo,
    referencia, descuento AS dcto
FROM ({_build_first_accounts_sql(contacts(_STAGE_ROWS, PHONE_SLOTS, is_phone_in_wide_range("contact")))})"""

BOT_PERSON_PHONE_LIST = f"""
WITH listed AS (
    {build_dedup_sql(contacts(_STAGE_ROWS, MOBILE_SLOTS, is_phone_in_wide_range("contact")), "identificacion, account, contact")}
), persons AS (
    SELECT identificacion, list_sort(list(DISTINCT contact))[1:6] AS phones FROM listed GROUP BY identificacion
)
SELECT identificacion, account AS cuenta_next, contact AS dato_contacto,
    dense_rank() OVER (PARTITION BY identificacion ORDER BY contact) AS filtro, {phone_slot_columns("phones", 6)},
    origen AS crm, amount_due AS saldo_asignado, referencia
FROM listed JOIN persons USING (identificacion)"""

_KEYED_STAGE_ROWS = f"SELECT *, {key('cuenta')} AS owner FROM ({PRICED_ROWS}) WHERE marca = '30' AND owner IS NOT NULL"
_KEYED_STAGE_PHONES = contacts(
    _KEYED_STAGE_ROWS, MOBILE_SLOTS, is_phone_in_wide_range("contact")
)

SMS_THREE_PHONE_LIST = f"""
SELECT owner AS cuenta, nombrecompleto, origen, fecha_asignacion, referencia, marca, contact AS phone1,
    lead(contact, 1) OVER lowest AS phone2, lead(contact, 2) OVER lowest AS phone3
FROM ({build_dedup_sql(_KEYED_STAGE_PHONES, "contact", "balance DESC NULLS LAST, owner, row_id")})
WINDOW lowest AS (PARTITION BY owner ORDER BY contact) QUALIFY row_number() OVER lowest = 1"""

_MOJIBAKE_N = r"\x{C3}\x{192}\x{C2}\x{2018}|\x{C3}\x{201A}\x{C2}\x{A6}|\x{C3}\x{2018}"
_MOJIBAKE_A = r"\x{C3}\x{2021}"
_MOJIBAKE_I = r"\x{C3}\x{192}\x{C2}\x{8D}"
_REPAIRED_NAME = f"""regexp_replace(regexp_replace(regexp_replace(nombre,
    '{_MOJIBAKE_N}', 'N', 'g'), '{_MOJIBAKE_A}', 'A', 'g'), '{_MOJIBAKE_I}', 'I', 'g')"""
_TTS_NAME = strip_titles(
    f"translate(upper({_REPAIRED_NAME}), 'Ñ0123456789.#$/<>*¡!?¿_-{{}}+', 'N')",
    "SR|SRA|SRSRA|SR[(]A[)]|SENOR|SENORA|SENORES|SENOR[(]A[)]",
)

RETAIL_NAME_REPAIR = f"""
SELECT row_id, {_TTS_NAME} AS nombre,
    coalesce(regexp_matches(nombre, '{_MOJIBAKE_N}|{_MOJIBAKE_A}|{_MOJIBAKE_I}'), false) AS was_garbled
FROM retail_credits"""

_CREDITS = f"SELECT *, {amount('honorario_real')} AS fee, {integer('dias_mora')} AS overdue FROM retail_credits"
_CALLABLE_CREDITS = f"""{_CREDITS}
WHERE pago_real = 'No ha pagado' AND estado_intermedio_bot NOT IN ('', 'USUARIO NO ES TITULAR')
    AND ultimo_perfil_mes NOT IN ('', 'Dificultad de Pago', 'No Asume Deuda', 'Numero Errado', 'Reclamacion')
    AND coalesce(tipo_pago, '') IN ('', 'Pago Parcial', 'Sin Pago') AND fee BETWEEN 1 AND 999999999
    AND (franja IN ('Rotativo', 'Paso Firme', 'Mayor a 360')
        OR list_has_any([credito, marca], ['ROTATIVO', 'PASO FIRME', 'MAYOR A 360']))"""
_CREDIT_PHONES = contacts(_CALLABLE_CREDITS, "telefono1, telefono2", phone("contact"))

RETAIL_IVR_CAMPAIGN = f"""
SELECT identificacion AS vendor_lead_code, marca AS source_id, contact AS phone_number, credito AS first_name,
    franja AS last_name, {_TTS_NAME} AS nombre,
    CASE WHEN overdue >= 366 THEN 'Brigada' WHEN overdue >= 361 THEN 'Sin clasificar' ELSE 'Honorarios' END
        AS tipo_de_cliente,
    overdue AS dias_mora, CASE WHEN overdue >= 366 THEN 'Con Descuento' ELSE 'Sin Descuento' END AS beneficio,
    fee AS honorarios
FROM ({build_dedup_sql(_CREDIT_PHONES, "contact", "fee DESC, llave NULLS LAST, row_id")})"""

RETAIL_CHOICE_SIZES = f"""
SELECT type_choice, benefit_choice, count(row_id) AS n_credits, count(DISTINCT nullif(identificacion, '')) AS n_persons,
    {total("fee")} AS total_fees
FROM (
    SELECT type_choice, unnest(['Con Descuento', 'Sin Descuento', 'Todo']) AS benefit_choice
    FROM unnest(['Brigada', 'Honorarios', 'Todo']) AS t(type_choice)
) LEFT JOIN ({_CREDITS})
    ON type_choice IN ('Todo', CASE WHEN overdue >= 366 THEN 'Brigada' ELSE 'Honorarios' END)
    AND benefit_choice IN ('Todo', CASE WHEN overdue >= 366 THEN 'Con Descuento' ELSE 'Sin Descuento' END)
GROUP BY type_choice, benefit_choice"""

CAMPAIGN_SUMMARY = _build_summary_sql(_SMS_ROWS)

CAMPAIGN_SUMMARY_GRIDS = f"""
SELECT grid, stage, max(cell) FILTER (origin = 'ASCARD') AS ascard, max(cell) FILTER (origin = 'BSCS') AS bscs,
    max(cell) FILTER (origin = 'RR') AS rr, max(cell) FILTER (origin = 'SGA') AS sga,
    max(cell) FILTER (origin = 'Total') AS total
FROM (
    SELECT *, CASE grid WHEN 'debt' THEN '$ ' ELSE '' END || replace({format_thousands("number")}, ',', '.') AS cell
    FROM (
        SELECT stage, origin, unnest(['accounts', 'debt', 'records']) AS grid,
            unnest([accounts, debt, records]) AS number
        FROM ({_build_summary_sql(_EMAIL_ROWS)})
    )
) GROUP BY grid, stage"""

CHANNEL_REACH = f"""
SELECT by_sms, by_email, by_ivr, count(account) AS n_accounts, {sum_integers("debt")} AS debt
FROM (SELECT mix & 1 > 0 AS by_sms, mix & 2 > 0 AS by_email, mix & 4 > 0 AS by_ivr FROM range(8) AS r(mix))
LEFT JOIN (
    SELECT *, account IN (SELECT account FROM ({_SMS_ROWS})) AS by_sms,
        account IN (SELECT account FROM ({_EMAIL_ROWS})) AS by_email,
        account IN (SELECT account FROM ({_IVR_ROWS})) AS by_ivr
    FROM (SELECT account, max(deuda_real) AS debt FROM ({ELIGIBLE_ROWS}) GROUP BY account)
) USING (by_sms, by_email, by_ivr)
GROUP BY by_sms, by_email, by_ivr"""

PLAN_DISCOUNT_AUDIENCE = f"""
SELECT account AS cuenta, identificacion, descuento, deuda_real, amount_due, deuda_real - amount_due AS saving
FROM ({build_dedup_sql(f"{ELIGIBLE_ROWS} AND nombre_plan = 'Equipo' AND has_discount", "account")})"""

_BILLING_DAY_ROWS = f"""{ELIGIBLE_ROWS}
    AND {day("fecha_vencimiento")} = DATE '2023-11-15' AND {day("fecha_asignacion")} < DATE '2024-01-01'"""

DUE_DATE_AUDIENCE = f"""
SELECT account AS cuenta, identificacion, marca, origen, {day("fecha_asignacion")} AS assigned_on, amount_due
FROM ({build_dedup_sql(_BILLING_DAY_ROWS, "account")})"""

OWN_LINE_CONTACTS = f"""
SELECT account AS cuenta, contact AS phone, coalesce(bool_or(contact = linea_min), false) AS is_own_line
FROM ({contacts(ELIGIBLE_ROWS, PHONE_SLOTS, phone("contact"))})
WHERE CASE WHEN origen = 'BSCS' AND linea_min <> '' THEN contact = linea_min ELSE true END
GROUP BY account, contact"""

_VALIDATED_FORMS = """
SELECT *, CASE
    WHEN coalesce(len(stages), 0) = 0 OR coalesce(len(origins), 0) = 0 THEN 'no_selection'
    WHEN (channel IN ('SMS', 'EMAIL', 'IVR', 'BOT') AND benefits IN ('Con Descuento', 'Sin Descuento', 'Todo')
        AND phone_kind IN ('Celular', 'Fijo', 'Todos')) IS NOT TRUE THEN 'bad_option'
    WHEN NOT (regexp_full_match(low, '[0-9]{1,18}') AND regexp_full_match(high, '[0-9]{1,18}')) THEN 'bad_amount'
    WHEN TRY_CAST(low AS BIGINT) >= TRY_CAST(high AS BIGINT) THEN 'bad_range'
    WHEN (n_files BETWEEN 1 AND 50) IS NOT TRUE THEN 'bad_files'
    ELSE 'ok' END AS verdict,
    CASE WHEN verdict = 'ok' THEN TRY_CAST(low AS BIGINT) END AS min_value,
    CASE WHEN verdict = 'ok' THEN TRY_CAST(high AS BIGINT) END AS max_value
FROM (
    SELECT *, CASE WHEN trim(min_amount, ' ') <> '' THEN min_amount ELSE '1' END AS low,
        CASE WHEN trim(max_amount, ' ') <> '' THEN max_amount ELSE '999999999' END AS high
    FROM campaign_requests
)"""

CAMPAIGN_REQUEST_VALIDATION = (
    f"SELECT request_id, verdict, min_value, max_value FROM ({_VALIDATED_FORMS})"
)

CAMPAIGN_REQUEST_RUNS = f"""
WITH forms AS (
    SELECT *, list_transform(stages, lambda stage: lower(stage)) AS wanted FROM ({_VALIDATED_FORMS}) WHERE verdict = 'ok'
), listed AS (
    SELECT *, unnest(CASE channel WHEN 'SMS' THEN [{MOBILE_SLOTS}] WHEN 'EMAIL' THEN [lower(email1)]
        WHEN 'IVR' THEN [{_DIALER_SLOTS}] ELSE [{PHONE_SLOTS}] END) AS contact
    FROM forms JOIN ({_PAYABLE_ROWS})
        ON list_contains(wanted, marca) AND list_contains(origins, origen) AND balance BETWEEN min_value AND max_value
        AND (benefits = 'Todo' OR has_discount = (benefits = 'Con Descuento'))
), exported AS (
    SELECT request_id, account, amount_due FROM listed
    WHERE CASE WHEN channel = 'EMAIL' THEN {_VALID_EMAIL_CONDITION}
        WHEN channel = 'SMS' OR phone_kind = 'Celular' THEN {mobile("contact")}
        WHEN phone_kind = 'Fijo' THEN {landline("contact")} ELSE {phone("contact")} END
    QUALIFY row_number() OVER (
        PARTITION BY request_id, contact, CASE WHEN channel <> 'IVR' THEN account END
        ORDER BY balance DESC, CASE WHEN channel = 'IVR' THEN cuenta END, row_id) = 1
)
SELECT request_id, channel, count(account) AS n_rows, count(DISTINCT account) AS n_accounts,
    {sum_integers("amount_due")} AS total_due
FROM forms LEFT JOIN exported USING (request_id) GROUP BY request_id, channel"""
