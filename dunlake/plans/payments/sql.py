"""Independent DuckDB SQL reference implementations of the payment queries, used by the tests."""

from dunlake.functions.sql import CALLS, amount, day, key, total
from dunlake.plans.history.sql import STATES

FEED_ROWS = f"""
SELECT row_id, received_at, archivo, account_text, {key("account_text")} AS account,
    {amount("amount_text")} AS amount, {day("date_text")} AS paid_on
FROM (
    SELECT *, string_split(file_path, '/')[-1] AS name,
        CASE WHEN contains(name, 'FO') THEN 'FO' WHEN contains(name, 'RR') THEN 'RR'
            WHEN contains(name, 'PYR') AND NOT contains(name, 'ASC') THEN 'PYR'
            WHEN contains(name, 'PYR_ASC') THEN 'PYR_ASC' END AS archivo,
        CASE archivo WHEN 'PYR' THEN custcode WHEN 'PYR_ASC' THEN numero_credito ELSE cuenta END AS account_text,
        CASE archivo WHEN 'PYR' THEN cachkamt WHEN 'PYR_ASC' THEN monto_pago ELSE pago END AS amount_text,
        CASE archivo WHEN 'FO' THEN fecha_aplicacion ELSE fecha END AS date_text
    FROM payment_feeds
) WHERE archivo IS NOT NULL AND right(name, 4) IN ('.csv', '.txt')"""

VALID_PAYMENT_ROWS = f"""
SELECT * FROM ({FEED_ROWS}) WHERE account IS NOT NULL AND amount IS NOT NULL AND paid_on IS NOT NULL"""

PAYMENT_CONSOLIDATION = f"""
SELECT row_id, archivo, account_text AS cuenta, amount AS pago, paid_on AS fecha_aplicacion FROM ({FEED_ROWS})"""

PAYMENT_FEED_TYPES = f"""
SELECT file_path, column_name,
    CASE WHEN bool_and(is_integer) THEN 'integer' WHEN bool_and(is_integer OR is_amount) THEN 'decimal'
        WHEN bool_and(is_date) THEN 'date' ELSE 'string' END AS inferred_type,
    count(*) AS n_values, inferred_type IN ('integer', 'decimal') AND bool_or(is_padded) AS loses_zeros
FROM (
    SELECT *, regexp_full_match(trim(text, ' '), '-?[0-9]{{1,18}}') AS is_integer,
        {amount("text")} IS NOT NULL AS is_amount, {day("text")} IS NOT NULL AS is_date,
        regexp_matches(trim(text, ' '), '^0[0-9]') AS is_padded
    FROM payment_feeds UNPIVOT (
        text FOR column_name IN (cuenta, pago, fecha_aplicacion, fecha, custcode, cachkamt, numero_credito, monto_pago))
    WHERE text <> ''
) GROUP BY file_path, column_name"""

PAYMENT_LEDGER = f"""
SELECT account, paid_on, amount, first(archivo ORDER BY received_at, row_id) AS archivo,
    min(received_at) AS first_received_at, count(*) AS n_deliveries
FROM ({VALID_PAYMENT_ROWS}) GROUP BY account, paid_on, amount"""

_ACCOUNT_ROWS = f"""
SELECT *, {key("cuenta")} AS holder, {amount("mod_init_cta")} AS balance FROM portfolio WHERE holder IS NOT NULL"""

BALANCES_AFTER_PAYMENTS = f"""
SELECT holder AS account, balance, count(amount) AS n_payments, {total("amount")} AS paid,
    CAST(balance - paid AS DECIMAL(28, 2)) AS remaining, max(paid_on) FILTER (amount > 0) AS last_paid_on,
    CASE WHEN remaining <= 0 THEN 'settled' WHEN paid > 0 THEN 'partial' ELSE 'unpaid' END AS state
FROM (
    SELECT holder, balance, coalesce({day("fecha_asignacion")}, DATE '1900-01-01') AS since FROM ({_ACCOUNT_ROWS})
    WHERE balance IS NOT NULL QUALIFY row_number() OVER (PARTITION BY holder ORDER BY balance DESC, row_id) = 1
) LEFT JOIN ({PAYMENT_LEDGER}) AS ledger ON ledger.account = holder AND paid_on >= since
GROUP BY holder, balance"""

UNAPPLIED_PAYMENTS = f"""
WITH accounts AS ({_ACCOUNT_ROWS})
SELECT account, paid_on, amount, archivo,
    CASE WHEN account IN (SELECT holder FROM accounts) THEN 'not_marked' ELSE 'unknown_account' END AS reason,
    CAST(DATE '2024-02-01' - paid_on AS INTEGER) AS days_waiting
FROM ({PAYMENT_LEDGER}) WHERE amount > 0 AND account NOT IN (SELECT holder FROM accounts WHERE tipo_pago <> '')"""

PROMISE_OUTCOMES = f"""
SELECT holder AS account, promised_on, {total("amount")} AS paid,
    CASE WHEN paid > 0 THEN 'kept' WHEN promised_on + 3 >= DATE '2024-02-01' THEN 'open' ELSE 'broken' END AS outcome
FROM (SELECT DISTINCT holder, {day("fechapromesa")} AS promised_on FROM ({_ACCOUNT_ROWS}) WHERE promised_on IS NOT NULL)
LEFT JOIN ({PAYMENT_LEDGER}) AS ledger
    ON ledger.account = holder AND paid_on BETWEEN promised_on - 10 AND promised_on + 3
GROUP BY holder, promised_on"""

RECOVERY_BY_STAGE = f"""
SELECT strftime(paid_on, '%Y-%m') AS mes,
    CASE WHEN paid_on - snapshot_day <= 7 THEN origen ELSE 'Sin asignar' END AS origen,
    CASE WHEN paid_on - snapshot_day <= 7 THEN named_stage ELSE 'Sin asignar' END AS stage,
    count(*) AS n_payments, count(DISTINCT ledger.account) AS n_accounts, {total("amount")} AS recovered
FROM ({PAYMENT_LEDGER}) AS ledger
ASOF LEFT JOIN ({STATES}) AS states ON states.account = ledger.account AND paid_on >= snapshot_day
GROUP BY 1, 2, 3"""

CALL_PAYMENT_ATTRIBUTION = f"""
SELECT account, paid_on, amount, n_calls, credited.call_id, credited.agent_id,
    CAST(paid_on - credited.call_day AS INTEGER) AS days_after_call
FROM (
    SELECT ledger.account, paid_on, amount, count(call_id) AS n_calls,
        last(calls ORDER BY call_time, call_id) FILTER (effective) AS credited
    FROM ({PAYMENT_LEDGER}) AS ledger
    LEFT JOIN ({CALLS}) AS calls ON calls.account = ledger.account AND call_day BETWEEN paid_on - 7 AND paid_on
    WHERE amount > 0 GROUP BY 1, 2, 3
)"""

VINTAGE_RECOVERY_CURVES = f"""
SELECT CAST(date_trunc('week', snapshot_day) AS DATE) AS cohort_week, CAST(week_no AS INTEGER) AS week_no,
    count(*) AS n_accounts, {total("debt")} AS assigned_debt, {total("paid")} AS recovered,
    CAST(recovered AS DOUBLE) / CAST(assigned_debt AS DOUBLE) AS recovery_rate
FROM (
    SELECT *, (SELECT sum(amount) FROM ({PAYMENT_LEDGER}) AS ledger WHERE ledger.account = entries.account
        AND paid_on >= snapshot_day AND paid_on - snapshot_day < 7 * week_no) AS paid
    FROM (
        SELECT account, snapshot_day, debt, unnest(range(1, 9)) AS week_no FROM ({STATES})
        QUALIFY snapshot_day = min(snapshot_day) OVER (PARTITION BY account) AND debt > 0
    ) AS entries
) GROUP BY 1, 2"""
