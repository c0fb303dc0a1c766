"""Independent DuckDB SQL reference implementations of the portfolio queries, used by the tests."""

from dunlake.functions.sql import (
    ORIGINS,
    PHONE_SLOTS,
    STAGES,
    amount,
    band,
    clean_name,
    day,
    key,
    landline,
    mobile,
    phone,
    phone_slot_columns,
)
from dunlake.plans.campaigns.sql import (
    ELIGIBLE_ROWS,
    PRICED_ROWS,
    contacts,
    build_dedup_sql,
)

_ROSTER_PHONES = f"""
SELECT *, list_sort(list(DISTINCT contact) OVER (PARTITION BY account))[1:13] AS phones
FROM ({contacts(PRICED_ROWS, PHONE_SLOTS, mobile("contact") + " OR " + landline("contact", 6010000000))})
WHERE account <> ''"""

PHONE_ROSTER = f"""
SELECT identificacion, account AS cuenta, replace(cuenta2, '-', '') AS cuenta2, {phone_slot_columns("phones", 13)}, marca, origen,
    amount_due AS mod_init_cta, {clean_name("nombrecompleto")} AS nombrecompleto, referencia, descuento,
    CASE WHEN contains(kinds, '1') THEN 'SI TIENE' ELSE 'NO TIENE' END AS movil,
    CAST(length(replace(kinds, '2', '')) AS INTEGER) AS n_movil,
    CASE WHEN contains(kinds, '2') THEN 'SI TIENE' ELSE 'NO TIENE' END AS fijo,
    CAST(length(replace(kinds, '1', '')) AS INTEGER) AS n_fijo, rpad(kinds, 13, '3') AS signature
FROM (
    SELECT *, array_to_string(list_transform(phones, lambda p: CASE WHEN p[1] = '3' THEN 1 ELSE 2 END), '') AS kinds
    FROM ({build_dedup_sql(_ROSTER_PHONES, "account")})
)"""

ACCOUNT_ROSTER = """
SELECT identificacion, string_agg(DISTINCT entry, ';' ORDER BY entry) AS cuentas
FROM (SELECT *, replace(cuenta, '-', '') || '_' AS entry FROM portfolio)
WHERE marca IN ('30', 'potencial', 'prechurn', 'castigo') AND identificacion <> '' AND entry <> '_'
GROUP BY identificacion"""

_SCRUBBED_ADDRESSES = ", ".join(
    f"""CASE WHEN regexp_matches(lower({slot}), 'notiene|nousa|nobrinda') THEN '0'
        ELSE translate(regexp_replace(lower({slot}), '[1-9][.] ', '', 'g'), '#$&";,/<>*', '') END AS {slot}"""
    for slot in ("email", "email1", "email2")
)

CONTACT_CLEANER = f"""
SELECT row_id, identificacion, {clean_name("nombrecompleto")} AS nombrecompleto, {_SCRUBBED_ADDRESSES}, marca
FROM portfolio"""

_PASSES = {
    "missing_person": "identificacion <> ''",
    "missing_account": f"{key('cuenta')} IS NOT NULL",
    "unknown_stage": f"marca IN {STAGES}",
    "unknown_origin": f"origen IN {ORIGINS}",
    "bad_balance": f"{amount('mod_init_cta')} BETWEEN 1 AND 999999999",
    "bad_due_date": f"{day('fecha_vencimiento')} IS NOT NULL",
    "no_phone": f"len(list_filter([{PHONE_SLOTS}, linea_min], lambda p: {phone('p')})) > 0",
    "no_email": "contains(concat(email, email1, email2), '@')",
    "repeated_account": f"{key('cuenta')} IS NULL OR row_id = min(row_id) OVER (PARTITION BY {key('cuenta')})",
}
_FAILED = ", ".join(
    f"CASE WHEN ({condition}) IS NOT TRUE THEN '{name}' END"
    for name, condition in _PASSES.items()
)

PORTFOLIO_QUARANTINE = f"""
SELECT *, concat_ws(',', {_FAILED}) AS failed_checks FROM portfolio QUALIFY failed_checks <> ''"""

PORTFOLIO_QUALITY_PROFILE = f"""
SELECT check_name, count(row_id) AS n_failed, (SELECT count(*) FROM portfolio) AS n_rows
FROM unnest({list(_PASSES)}) AS c(check_name)
LEFT JOIN (SELECT row_id, unnest(string_split(failed_checks, ',')) AS check_name FROM ({PORTFOLIO_QUARANTINE}))
    USING (check_name)
GROUP BY check_name"""

DUPLICATE_ACCOUNT_ROWS = f"""
SELECT row_id, account AS cuenta, identificacion, account || '-' || identificacion AS cruce_docs,
    row_number() OVER (pair ORDER BY row_id) AS ordinal, count(*) OVER pair AS n_copies,
    count(DISTINCT balance) OVER pair > 1 AS balances_differ
FROM ({PRICED_ROWS}) WHERE account <> '' AND identificacion <> ''
WINDOW pair AS (PARTITION BY account, identificacion) QUALIFY n_copies > 1"""

PORTFOLIO_RECONCILIATION = f"""
WITH ours AS (SELECT {key("cuenta")} AS account, max({amount("mod_init_cta")}) AS debt FROM portfolio GROUP BY 1),
    theirs AS (SELECT {key("c2")} AS account, max({amount("c9")}) AS debt FROM raw_assignment GROUP BY 1)
SELECT account, ours.debt AS portfolio_debt, theirs.debt AS creditor_debt,
    CAST(theirs.debt - ours.debt AS DECIMAL(18, 2)) AS difference,
    CASE WHEN theirs.account IS NULL THEN 'only_portfolio' WHEN ours.account IS NULL THEN 'only_creditor'
        WHEN ours.debt = theirs.debt THEN 'same' WHEN ours.debt <> theirs.debt THEN 'differs' ELSE 'unreadable' END
        AS outcome
FROM ours FULL JOIN theirs USING (account) WHERE account IS NOT NULL"""

DEBT_BAND_TOTALS = f"""
SELECT {band("balance")} AS band, count(*) AS n_rows, CAST(sum(balance) AS DECIMAL(28, 2)) AS total_balance
FROM ({PRICED_ROWS}) GROUP BY 1"""

COLLECTABLE_DEBTS = f"""
SELECT identificacion, count(*) AS n_accounts, CAST(sum(deuda_real) AS BIGINT) AS debt
FROM ({build_dedup_sql(ELIGIBLE_ROWS + " AND identificacion <> ''", "account")}) GROUP BY identificacion"""

DEBT_CONCENTRATION = f"""
SELECT *, row_number() OVER largest AS position, CAST(sum(debt) OVER largest AS BIGINT) AS running_debt,
    CASE WHEN (running_debt - debt) * 100 < sum(debt) OVER () * 80 THEN 'A'
        WHEN (running_debt - debt) * 100 < sum(debt) OVER () * 95 THEN 'B' ELSE 'C' END AS tier
FROM ({COLLECTABLE_DEBTS}) WINDOW largest AS (ORDER BY debt DESC, identificacion)"""

_IDENTIFIED_ROWS = "SELECT * FROM portfolio WHERE identificacion <> ''"

SHARED_PHONES = f"""
SELECT contact AS phone, count(DISTINCT identificacion) AS n_persons, count(DISTINCT {key("cuenta")}) AS n_accounts,
    CASE WHEN n_persons <= 5 THEN 'family' ELSE 'suspect' END AS kind
FROM ({contacts(_IDENTIFIED_ROWS, PHONE_SLOTS + ", linea_min", phone("contact"))})
GROUP BY contact HAVING n_persons > 1"""

DEBTOR_HOUSEHOLDS = f"""
WITH RECURSIVE holders AS (
    SELECT * FROM (
        SELECT DISTINCT identificacion AS holder, contact
        FROM ({contacts(_IDENTIFIED_ROWS, PHONE_SLOTS, phone("contact"))})
    ) QUALIFY count(*) OVER (PARTITION BY contact) BETWEEN 2 AND 5
), reach(identificacion, relative) AS (
    SELECT DISTINCT identificacion, identificacion FROM ({_IDENTIFIED_ROWS})
    UNION
    SELECT identificacion, other.holder
    FROM reach JOIN holders AS own ON own.holder = relative JOIN holders AS other USING (contact)
)
SELECT identificacion, min(relative) AS household_id, count(*) AS household_size FROM reach GROUP BY identificacion"""
