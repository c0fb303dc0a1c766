"""DuckDB SQL equivalents of the column functions, used to build the queries that cross-check job output.

Values are deliberately hardcoded rather than imported, so that an error in a rule table shows up as a mismatch.
"""

STAGES = "('0', '30', '60', '90', '120', '150', '180', '210', 'prechurn', 'potencial', 'castigo')"
ORIGINS = "('ASCARD', 'BSCS', 'RR', 'SGA')"
MOBILE_SLOTS = ", ".join(f"celular{slot}" for slot in range(1, 11))
PHONE_SLOTS = f"{MOBILE_SLOTS}, fijo1, fijo2, fijo3"

ASSIGNMENT_STAGE = """CASE
    WHEN c5 = 'Y' AND c3 = 'BSCS' THEN 'Potencial'
    WHEN c5 = 'Y' AND c3 IN ('RR', 'SGA') THEN 'Churn'
    WHEN c5 = 'Y' AND c3 = 'ASCARD' THEN 'Provision'
    WHEN c6 = 'Y' AND c3 = 'BSCS' THEN 'Prepotencial'
    WHEN c6 = 'Y' AND c3 IN ('RR', 'SGA') THEN 'Prechurn'
    WHEN c6 = 'Y' AND c3 = 'ASCARD' THEN 'Preprovision'
    WHEN c7 = 'Y' THEN 'Castigo'
    WHEN c5 = 'N' AND c6 = 'N' AND c7 = 'N' AND c43 = 'Y' THEN 'Potencial a Castigar'
    ELSE c13 END"""


def amount(text: str) -> str:
    """Return SQL that parses a string as a decimal amount."""
    trimmed = f"trim({text}, ' ')"
    is_valid = f"regexp_full_match({trimmed}, '-?[0-9]{{1,12}}([.][0-9]{{1,2}})?')"
    return f"(CASE WHEN {is_valid} THEN TRY_CAST({trimmed} AS DECIMAL(18, 2)) END)"


def integer(text: str) -> str:
    """Return SQL that parses a string as an integer."""
    trimmed = f"trim({text}, ' ')"
    return f"(CASE WHEN regexp_full_match({trimmed}, '-?[0-9]{{1,9}}') THEN TRY_CAST({trimmed} AS INTEGER) END)"


def day(text: str) -> str:
    """Return SQL that parses a string as a date."""
    date = f"split_part(trim({text}, ' '), ' ', 1)"
    return f"""CAST(CASE
        WHEN regexp_full_match({date}, '(19|20)[0-9][0-9]-[0-9][0-9]-[0-9][0-9]') THEN try_strptime({date}, '%Y-%m-%d')
        WHEN regexp_full_match({date}, '([0-9][0-9]?/){{2}}(19|20)[0-9][0-9]') THEN try_strptime({date}, '%d/%m/%Y')
        END AS DATE)"""


def key(account: str) -> str:
    """Return SQL that normalizes an account number into a join key."""
    return f"nullif(translate({account}, '.-', ''), '')"


def mobile(number: str, lower_bound: int = 3000000009) -> str:
    """Return a SQL predicate for a valid mobile number."""
    return _is_ten_digits_in_range(number, lower_bound, 3599999999)


def landline(number: str, lower_bound: int = 6010000009) -> str:
    """Return a SQL predicate for a valid landline number."""
    return _is_ten_digits_in_range(number, lower_bound, 6089999999)


def phone(number: str) -> str:
    """Return a SQL predicate for a valid mobile or landline number."""
    return f"({mobile(number)} OR {landline(number)})"


def is_phone_in_wide_range(number: str) -> str:
    """Return a SQL predicate for a phone number within the wide bounds."""
    return f"({mobile(number, 3000000000)} OR {landline(number, 6010000000)})"


def strip_titles(name: str, titles: str) -> str:
    """Return SQL that collapses spaces in a name and strips its leading honorifics."""
    single_spaced = f"regexp_replace(trim({name}, ' ') || ' ', ' +', ' ', 'g')"
    return f"trim(regexp_replace({single_spaced}, '^(({titles}) )*', ''), ' ')"


def clean_name(name: str) -> str:
    """Return SQL that normalizes a debtor name."""
    titles = "SR|SRA|SRSRA|SR[(]A[)]|SEÑOR|SEÑORA|SEÑORES|SEÑOR[(]A[)]"
    return strip_titles(f"translate(upper({name}), '.#$/<>*', '')", titles)


def band(value: str) -> str:
    """Return SQL that buckets an amount into a debt band."""
    return f"""CASE
        WHEN {value} <= 20000 THEN '1 Menos a 20 mil'
        WHEN {value} <= 50000 THEN '2 Entre 20 a 50 mil'
        WHEN {value} <= 100000 THEN '3 Entre 50 a 100 mil'
        WHEN {value} <= 150000 THEN '4 Entre 100 a 150 mil'
        WHEN {value} <= 200000 THEN '5 Entre 150 mil a 200 mil'
        WHEN {value} <= 300000 THEN '6 Entre 200 mil a 300 mil'
        WHEN {value} <= 500000 THEN '7 Entre 300 mil a 500 mil'
        WHEN {value} <= 1000000 THEN '8 Entre 500 mil a 1 Millón'
        WHEN {value} <= 2000000 THEN '9 Entre 1 a 2 millones'
        WHEN {value} > 2000000 THEN '9.1 Mayor a 2 millones' END"""


def format_thousands(number: str) -> str:
    """Return SQL that formats an integer with commas as thousands separators."""
    return f"format('{{:,}}', CAST({number} AS BIGINT))"


def total(value: str) -> str:
    """Return SQL that sums decimal amounts, defaulting to 0."""
    return f"CAST(coalesce(sum({value}), 0) AS DECIMAL(28, 2))"


def sum_integers(value: str) -> str:
    """Return SQL that sums integers, defaulting to 0."""
    return f"CAST(coalesce(sum({value}), 0) AS BIGINT)"


def phone_slot_columns(phones: str, n_slots: int, fill_value: str = "''") -> str:
    """Return SQL that expands a phone list into the columns ``phone1`` to ``phone<n_slots>``."""
    return ", ".join(
        f"coalesce({phones}[{slot}], {fill_value}) AS phone{slot}"
        for slot in range(1, n_slots + 1)
    )


def _is_ten_digits_in_range(number: str, lower_bound: int, upper_bound: int) -> str:
    in_range = f"TRY_CAST({number} AS BIGINT) BETWEEN {lower_bound} AND {upper_bound}"
    return f"(regexp_full_match({number}, '[0-9]{{10}}') AND {in_range})"


CALLS = f"""
SELECT DISTINCT *, CAST(call_time AS DATE) AS call_day, {key("source_id")} AS account,
    coalesce(call_status, '') IN ('Mensaje reproducido', 'Enrutamiento saliente', 'Llamada contestada',
        'Llamada transferida') AS effective
FROM call_results"""

PRODUCT_CALLS = f"{CALLS} WHERE title IN ('Postpago', 'Equipo', 'Hogar', 'Negocios')"
