"""Independent DuckDB SQL reference implementations of the history queries, used by the tests."""

from dunlake.functions.sql import (
    ASSIGNMENT_STAGE,
    ORIGINS,
    amount,
    band,
    day,
    key,
    total,
)

DATED_ROWS = f"""
SELECT *, {key("c2")} AS account, {day("c57")} AS snapshot_day, strftime(snapshot_day, '%Y-%m') AS mes
FROM assignment_snapshots WHERE account IS NOT NULL AND snapshot_day IS NOT NULL"""

STATES = f"""
SELECT *, c1 AS identificacion, c3 AS origen, {ASSIGNMENT_STAGE} AS plain_stage,
    CASE WHEN plain_stage IN ('120', '150', '180') THEN '120 - 180'
        WHEN plain_stage = 'Prepotencial' AND c3 = 'BSCS'
            AND c12 IN ('PrePotencial Convergente Masivo_2', 'PrePotencial Convergente Pyme_2')
            THEN 'Prepotencial Especial'
        ELSE plain_stage END AS stage,
    coalesce(nullif(stage, ''), 'Sin marca') AS named_stage,
    CASE WHEN c42 IN ('81', '84', '87') THEN 'Personas' ELSE 'Negocios' END AS segment, {amount("c9")} AS debt
FROM ({DATED_ROWS}) WHERE c3 IN {ORIGINS}
QUALIFY row_id = max(row_id) OVER (PARTITION BY account, snapshot_day)"""

DAILY_ACCOUNT_STATES = f"""
SELECT account, snapshot_day, row_id, identificacion, origen, stage, segment, debt FROM ({STATES})"""

_CALENDAR_CELLS = ", ".join(
    f"""CASE WHEN list_contains(days, {n}) THEN 'Asignada'
        WHEN {n} > day(last_seen) AND {n} <= day(month_end) THEN 'Retirada' ELSE '' END AS dia_{n}"""
    for n in range(1, 32)
)

_ACCOUNT_MONTHS = f"""
SELECT mes, c1 AS documento, c2 || '-' AS cuenta, account || '-' AS cuenta_next, stage AS marca, origen AS crm,
    {band("debt")} AS rango_deuda, debt AS valor_deuda, snapshot_day AS fecha_ingreso,
    CASE WHEN last_seen < month_end THEN last_seen + 1 END AS fecha_retiro, {day("c26")} AS fecha_vencimiento,
    CAST(DATE '2024-02-01' - fecha_vencimiento AS INTEGER) AS dias_de_mora, CAST(len(days) AS INTEGER) AS dias_asignada,
    CAST(month_end - last_seen AS INTEGER) AS dias_retirada,
    coalesce(nullif(CASE WHEN origen = 'RR' THEN c2 ELSE c27 END, ''), '0') AS referencia,
    CASE WHEN length(referencia) > 3 THEN 'Con referencia' ELSE 'Sin Referencia' END AS filtro_referencia,
    {_CALENDAR_CELLS}
FROM (
    SELECT *, list(day(snapshot_day)) OVER own AS days, max(snapshot_day) OVER own AS last_seen,
        max(snapshot_day) OVER (PARTITION BY mes) AS month_end
    FROM ({STATES}) WINDOW own AS (PARTITION BY account, mes) QUALIFY snapshot_day = min(snapshot_day) OVER own
)"""

MONTHLY_ASSIGNMENT_CONTROL = f"{_ACCOUNT_MONTHS} WHERE stage IS DISTINCT FROM 'Castigo'"

MONTHLY_WRITTEN_OFF_CONTROL = f"{_ACCOUNT_MONTHS} WHERE stage = 'Castigo'"

_NUMBERED_STATES = f"""
SELECT *, lag(day_no) OVER own AS day_before, lead(day_no) OVER own AS day_after
FROM (SELECT *, dense_rank() OVER (ORDER BY snapshot_day) AS day_no FROM ({STATES}))
WINDOW own AS (PARTITION BY account ORDER BY day_no)"""

DAILY_ASSIGNMENT_FLOW = f"""
WITH states AS ({_NUMBERED_STATES})
SELECT snapshot_day, count(*) AS n_accounts, {total("debt")} AS debt, count(*) FILTER (day_before IS NULL) AS n_new,
    count(*) FILTER (day_before < day_no - 1) AS n_returned,
    (SELECT count(*) FROM states AS earlier
        WHERE earlier.day_no = today.day_no - 1 AND earlier.day_after IS DISTINCT FROM today.day_no) AS n_left
FROM states AS today GROUP BY snapshot_day, day_no"""

ASSIGNMENT_SPELLS = f"""
SELECT account, spell_no, min(snapshot_day) AS first_day, max(snapshot_day) AS last_day,
    CAST(count(*) AS INTEGER) AS n_days, first(debt ORDER BY day_no) AS opening_debt,
    last(debt ORDER BY day_no) AS closing_debt, bool_or(is_last_day) AS is_open
FROM (
    SELECT *, day_no = max(day_no) OVER () AS is_last_day,
        CAST(count(*) FILTER (day_before IS DISTINCT FROM day_no - 1) OVER (PARTITION BY account ORDER BY day_no)
            AS INTEGER) AS spell_no
    FROM ({_NUMBERED_STATES})
) GROUP BY account, spell_no"""

ASSIGNED_DEBT_BRIDGE = f"""
WITH ends AS (
    SELECT *, dense_rank() OVER (ORDER BY mes) AS month_no FROM ({STATES})
    QUALIFY snapshot_day = max(snapshot_day) OVER (PARTITION BY mes)
), opened AS (
    SELECT account, origen, month_no + 1 AS month_no, debt AS was FROM ends
), closed AS (
    SELECT account, origen, month_no, debt AS now FROM ends
)
SELECT mes, origen, {total("was")} AS opening_debt,
    {total("CASE WHEN opened.account IS NULL THEN now END")} AS entered,
    {total("CASE WHEN closed.account IS NULL THEN was END")} AS withdrawn,
    {total("greatest(now - was, 0)")} AS raised, {total("greatest(was - now, 0)")} AS lowered,
    CAST({total("now")} - opening_debt - entered + withdrawn - raised + lowered AS DECIMAL(28, 2)) AS unexplained,
    {total("now")} AS closing_debt
FROM opened FULL JOIN closed USING (account, origen, month_no)
JOIN (SELECT DISTINCT month_no, mes FROM ends) USING (month_no) GROUP BY mes, origen"""

SNAPSHOT_FILE_AUDIT = f"""
SELECT file_name, min(snapshot_day) AS first_day, max(snapshot_day) AS last_day, count(*) AS n_rows,
    count(*) FILTER (snapshot_day IS NULL) AS n_unusable, count(*) FILTER (is_late) AS n_late,
    count(snapshot_day) FILTER (row_id NOT IN (SELECT row_id FROM ({STATES}))) AS n_replaced
FROM (
    SELECT *, snapshot_day < max(snapshot_day) OVER (PARTITION BY file_name) AS is_late FROM assignment_snapshots
    LEFT JOIN (SELECT row_id, snapshot_day FROM ({DATED_ROWS}) WHERE c3 IN {ORIGINS}) USING (row_id)
) GROUP BY file_name"""

STAGE_ROLL_RATES = f"""
WITH ends AS (
    SELECT *, strftime(snapshot_day + INTERVAL 1 MONTH, '%Y-%m') AS next_mes FROM ({STATES})
    QUALIFY snapshot_day = max(snapshot_day) OVER (PARTITION BY mes)
), moves AS (
    SELECT earlier.mes, earlier.named_stage AS from_stage, coalesce(later.named_stage, 'Retirada') AS to_stage,
        count(*) AS n_accounts, {total("earlier.debt")} AS debt
    FROM ends AS earlier LEFT JOIN ends AS later ON later.account = earlier.account AND later.mes = earlier.next_mes
    WHERE earlier.next_mes IN (SELECT mes FROM ends) GROUP BY 1, 2, 3
)
SELECT *, n_accounts / sum(n_accounts) OVER (PARTITION BY mes, from_stage) AS roll_rate FROM moves"""

WRITE_OFF_OUTLOOK = f"""
WITH RECURSIVE moves AS (
    SELECT from_stage, to_stage, sum(n_accounts) / sum(sum(n_accounts)) OVER (PARTITION BY from_stage) AS chance
    FROM ({STAGE_ROLL_RATES}) GROUP BY from_stage, to_stage
), spread(stage, months_ahead, now_in, share) AS (
    SELECT DISTINCT from_stage, 0, from_stage, CAST(1 AS DOUBLE) FROM moves
    UNION ALL
    SELECT stage, months_ahead + 1, coalesce(to_stage, now_in), sum(share * coalesce(chance, 1))
    FROM spread LEFT JOIN moves ON from_stage = now_in AND now_in NOT IN ('Castigo', 'Retirada')
    WHERE months_ahead < 12 GROUP BY 1, 2, 3
)
SELECT stage, months_ahead, coalesce(sum(share) FILTER (now_in = 'Castigo'), 0) AS p_written_off,
    coalesce(sum(share) FILTER (now_in = 'Retirada'), 0) AS p_withdrawn
FROM spread WHERE months_ahead > 0 GROUP BY stage, months_ahead"""

ACCOUNT_MASTER_UPSERT = f"""
SELECT account, identificacion, origen, stage, debt, min(snapshot_day) OVER own AS first_day, snapshot_day AS last_day,
    snapshot_day = max(snapshot_day) OVER () AS is_assigned
FROM ({STATES}) WINDOW own AS (PARTITION BY account) QUALIFY snapshot_day = max(snapshot_day) OVER own"""

ACCOUNT_STATE_HISTORY = f"""
SELECT account, version_no, stage, debt, min(snapshot_day) AS valid_from,
    lead(min(snapshot_day)) OVER (PARTITION BY account ORDER BY version_no) AS valid_to,
    CAST(count(*) AS INTEGER) AS n_days
FROM (
    SELECT *, CAST(count(*) FILTER (changed) OVER (PARTITION BY account ORDER BY snapshot_day) AS INTEGER) AS version_no
    FROM (
        SELECT *, row_number() OVER own = 1 OR stage IS DISTINCT FROM lag(stage) OVER own
            OR debt IS DISTINCT FROM lag(debt) OVER own AS changed
        FROM ({STATES}) WINDOW own AS (PARTITION BY account ORDER BY snapshot_day)
    )
) GROUP BY account, version_no, stage, debt"""
