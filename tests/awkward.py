"""Generate small input tables of boundary and malformed values. All values, including garbled text, are synthetic.

Keys have low cardinality so that duplicates and ties are common. They are also skewed: one account, one person and
one phone number each appear in a third of the rows.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from random import Random

from dunlake.rules import EFFECTIVE_STATUSES, ORIGINS, STAGES
from dunlake.schemas import EMAIL_SLOTS, RAW_COLUMNS, SLOTS_AND_OWN_LINE

_BLANKS = (None, "", " ")
_AMOUNTS = (
    "1",
    "90",
    "90.00",
    "1000.75",
    " 20000 ",
    "20000.01",
    "50000",
    "2000000",
    "2000000.5",
    "999999999",
)
_EDGE_CASE_AMOUNTS = (
    "0",
    "-0",
    "0.99",
    "-1500.50",
    "999999999.01",
    "999999999999.99",
    "1000000000000",
    "007",
    "1.234,50",
    "$ 90000",
    "1.2E+07",
    "+5",
    "5.",
    ".5",
    "5.123",
    "5\n",
    "\t5",
    "٥",
    "NaN",
)
_EDGE_CASE_DATES = (
    "31/02/2024",
    "29/02/2023",
    "2024-13-01",
    "2024-1-5",
    "1/1/24",
    "0/1/2024",
    "31/12/1899",
    "2100-01-01",
    "20240105",
    "2024-01-05T08:00",
    "2024-01-05\n",
    "1900-01-01",
    "31/12/2099",
    "29/2/2024",
    "ayer",
)
_EDGE_CASE_PHONES = (
    "3000000000",
    "3000000008",
    "3000000009",
    "3599999999",
    "3600000000",
    "6010000000",
    "6010000009",
    "6089999999",
    "6090000000",
    " 3100000001",
    "3100000001\n",
    "310000000",
    "31000000011",
    "310000000A",
    "+310000000",
    "2345678",
    "٣١٠٠٠٠٠٠٠١",
    "SIN DATO",
)
_NAMES = (
    "Sr. Israel Rojas",
    "SEÑORA  Ana Muñoz ",
    "sr/sra señor(a) Luis $Paz*",
    "SRA",
    "Sr Sra",
    "Ana Sr. Gil",
    "srana",
    "MUÃ‘OZ PEÃƒÂ‘A",
    "GARCÃƒÂ\u008dA NIÃ‚Â¦O Ã‡LVAREZ",
    "¿José 2 {Pérez}?",
    "Eva\tGil",
    "# . *",
    'Tienda "La; Una"',
)
_ADDRESSES = (
    "ana@example.com",
    "ANA@Example.com",
    " ana@example.com",
    "a@example.com b@example.com",
    "NoTiene@example.com",
    "ana@gamil.example",
    "000@00.com.co",
    "000@00xcom.co",
    "sin arroba",
    "1. a@example.com; 2. <b@example.com>",
    "11. . a@example.com",
    "0. nousa",
    "@",
    "0",
)
_FEED_FILES = {
    "in/FO_1.csv": ("cuenta", "pago", "fecha_aplicacion"),
    "in/INFORME_RR.txt": ("cuenta", "pago", "fecha_aplicacion"),
    "FO/RR_1.txt": ("cuenta", "pago", "fecha"),
    "RR_2.csv": ("cuenta", "pago", "fecha"),
    "in/PYR_1.csv": ("custcode", "cachkamt", "fecha"),
    "in/PYR_ASC_1.csv": ("numero_credito", "monto_pago", "fecha"),
    "in/ASC_PYR.csv": ("custcode", "cachkamt", "fecha"),
    "in/FO_2.CSV": ("cuenta", "pago", "fecha_aplicacion"),
}
_EDGE_CASE_DISCOUNTS = (
    "100",
    "100.01",
    "-5",
    "-0",
    "33.33%",
    " 15 %",
    "15% ",
    "15%%",
    "%",
    "0.0",
    "n/a",
    "15%\n",
)
_TEMPLATES = [
    {
        "template_name": "SMS_1",
        "service_text": "{producto}: {form_moneda} {form_moneda}",
        "device_text": "",
    },
    {
        "template_name": "SMS_2",
        "service_text": "{{referencia}} {otro} 5% %s $1",
        "device_text": "{dcto}{fecha_envio}",
    },
    {
        "template_name": "SMS 3.b",
        "service_text": "'{ __WHATSAPP__ \\",
        "device_text": "{referencia}",
    },
]
_FORM = {
    "channel": "SMS",
    "stages": ["30", "CASTIGO", None],
    "origins": list(ORIGINS),
    "benefits": "Todo",
    "phone_kind": "Todos",
    "n_files": 2,
}
_FORM_OVERRIDES = [
    {"phone_kind": "Fijo", "min_amount": "0", "max_amount": "9" * 18},
    {
        "channel": "EMAIL",
        "benefits": "Con Descuento",
        "min_amount": "  ",
        "max_amount": "",
    },
    {
        "channel": "IVR",
        "benefits": "Sin Descuento",
        "phone_kind": "Fijo",
        "min_amount": "90",
        "max_amount": "100000",
    },
    {"channel": "BOT", "phone_kind": "Celular", "origins": ["OTRO", "RR"]},
    {"channel": "IVR", "stages": [None]},
    {"stages": []},
    {"origins": None, "channel": None},
    {"channel": "sms"},
    {"benefits": None},
    {"min_amount": " 5"},
    {"max_amount": "9" * 19},
    {"min_amount": "100", "max_amount": "100"},
    {"min_amount": "999999999"},
    {"n_files": 51},
    {"n_files": None},
]


class _ValueGenerator(Random):
    """Generate random field values that are mostly valid, with occasional edge cases and blanks."""

    def mostly(
        self, typical_value: object, edge_cases: Sequence = (), odds: float = 0.12
    ) -> object:
        return (
            self.choice([*edge_cases, *_BLANKS])
            if self.random() < odds
            else typical_value
        )

    def skewed(self, n_keys: int) -> int:
        return 0 if self.random() < 1 / 3 else self.randrange(n_keys)

    def person(self) -> object:
        return self.mostly(
            str(95 + self.skewed(60)), ["095", " 95", "cc9.5", "Ｚ", "😀"]
        )

    def account(self, n_accounts: int = 60) -> object:
        template = self.choice(["1{}", "1{}", "1{}-", "1.{}-", "1-{}"])
        return self.mostly(
            template.format(self.skewed(n_accounts)),
            ["-", ".", ".-", "010", "10 ", "A*10", "1_", "1;0"],
        )

    def phone(self, n_phones: int = 500) -> object:
        offset = self.skewed(n_phones)
        return self.mostly(
            str((6012000000 if offset % 3 == 1 else 3100000000) + offset),
            _EDGE_CASE_PHONES,
            0.2,
        )

    def amount(self) -> object:
        return self.mostly(self.choice(_AMOUNTS), _EDGE_CASE_AMOUNTS, 0.2)

    def day(self, start_date: date, n_days: int) -> object:
        day = start_date + timedelta(days=self.randrange(n_days))
        date_strings = [
            f"{day}",
            f" {day} 08:00",
            f"{day.day}/{day.month}/{day.year}",
            f"{day:%d/%m/%Y} 0:00 ",
        ]
        return self.mostly(self.choice(date_strings), _EDGE_CASE_DATES)

    def origin(self) -> object:
        return self.mostly(self.choice(ORIGINS), ["bscs", "OTRO", "RR "])

    def time(self) -> datetime:
        day = datetime(2023, 12, 21, 7, 45) + timedelta(
            days=self.choice([0, 2, 3, 7, 10, 11, 14, 18, 34, 35, 41, 42])
        )
        return day + timedelta(
            minutes=15 * self.randrange(30), microseconds=self.choice([0, 0, 0, 1, -1])
        )


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    draw = _ValueGenerator(seed)

    def make_rows_with_ids(
        make_row: Callable[[_ValueGenerator], dict], n_rows: int, id_col: str = "row_id"
    ) -> list[dict]:
        return [
            {id_col: row_id, **make_row(draw)}
            for row_id in draw.sample(range(-5, 3 * n_rows), n_rows)
        ]

    calls = make_rows_with_ids(_make_call_row, 900, "call_id")
    logins = [_make_login_row(draw) for _ in range(120)]
    tables = {
        "portfolio": make_rows_with_ids(_make_portfolio_row, 450),
        "raw_assignment": make_rows_with_ids(_make_assignment_row, 250),
        "assignment_snapshots": make_rows_with_ids(_make_snapshot_row, 1500),
        "payment_feeds": make_rows_with_ids(_make_payment_row, 700),
        "call_results": calls + draw.choices(calls, k=200),
        "retail_credits": make_rows_with_ids(_make_credit_row, 250),
        "archive_lines": _make_archive_lines(draw),
        "agent_logins": logins + logins[:10],
        "sms_templates": _TEMPLATES,
        "campaign_requests": [
            {"request_id": request_id, **_FORM, **overrides}
            for request_id, overrides in enumerate(_FORM_OVERRIDES)
        ],
    }
    sends = [{"send_id": send_id, **_make_send_row(draw)} for send_id in range(300)]
    return tables | {
        "message_sends": sends + draw.choices(sends, k=60),
        "delivery_receipts": make_rows_with_ids(_make_receipt_row, 700),
    }


def _make_portfolio_row(draw: _ValueGenerator) -> dict:
    fill_rate = draw.choice([0, 0.1, 0.1, 0.3, 1])
    phone_slots = {
        slot: draw.phone() for slot in SLOTS_AND_OWN_LINE if draw.random() < fill_rate
    }
    return {
        "identificacion": draw.person(),
        "cuenta": draw.account(),
        "cuenta2": draw.account(),
        "nombrecompleto": draw.mostly(draw.choice(_NAMES)),
        "marca": draw.mostly(
            draw.choice(["30", draw.choice(STAGES)]), ["CASTIGO", "30 ", "Total"]
        ),
        "origen": draw.origin(),
        "mod_init_cta": draw.amount(),
        "descuento": draw.mostly(
            draw.choice(["0", "0%", "N/A", "30", "15%"]), _EDGE_CASE_DISCOUNTS, 0.4
        ),
        "tipo_pago": draw.mostly("Pago Parcial", ["Pago Total"], 0.4),
        "referencia": draw.mostly("9000", ["{dcto}", "$1 \\ %s"]),
        "customer_type_id": draw.mostly("81"),
        "nombre_plan": draw.mostly("Equipo", ["equipo"]),
        "fecha_asignacion": draw.day(date(2023, 12, 29), 5),
        "fecha_vencimiento": draw.day(date(2023, 11, 14), 3),
        "fechapromesa": draw.day(date(2024, 1, 10), 25),
        "fechagestion_contactodirecto": draw.day(date(2024, 1, 10), 2),
        **{
            slot: draw.mostly(draw.choice(_ADDRESSES), odds=0.3) for slot in EMAIL_SLOTS
        },
        **phone_slots,
    }


def _make_creditor_fields(draw: _ValueGenerator) -> dict:
    return {
        "c1": draw.person(),
        "c2": draw.account(70),
        "c3": draw.origin(),
        **{
            flag: draw.mostly("N", ["Y", "Y", "Y", "y"], 0.2)
            for flag in ("c5", "c6", "c7", "c43")
        },
        "c9": draw.choice(["90", draw.amount()]),
        "c12": draw.mostly("PrePotencial Convergente Pyme_2", ["General"], 0.5),
        "c13": draw.mostly(
            draw.choice(["30", "30", "120", "150"]),
            ["Castigo", "Retirada", "Prepotencial", "-7"],
        ),
        "c26": draw.day(date(2024, 1, 25), 14),
        "c27": draw.mostly("9000", ["900"], 0.3),
        "c42": draw.mostly(
            draw.choice(["81", "82", "84"]),
            [" 84", "-3", "-2", "8.0", "2222222222"],
            0.3,
        ),
    }


def _make_assignment_row(draw: _ValueGenerator) -> dict:
    legacy_phones = [
        "2345678",
        "42345678",
        "234 56 78",
        "T2345678*",
        "t2345678",
        "M3100000001",
        "123",
    ]
    row = dict.fromkeys(RAW_COLUMNS, "x") | _make_creditor_fields(draw)
    row |= {
        f"c{n}": draw.mostly(draw.phone(30), legacy_phones, 0.7)
        for n in (28, 47, 48, 49, 50, 53, 54, 55, 56)
    }
    row["c21"] = draw.mostly(
        draw.choice(["ACTIVADA", "DESACTIVADA"]), ["activada", "ACTIVADA "], 0.3
    )
    row["c22"] = draw.mostly(
        draw.choice(["VALLE/CALI", "NARIÑO", "META/A/B"]),
        ["/CALI", "valle", "OTRO"],
        0.4,
    )
    row["c52"] = draw.mostly(
        draw.phone(30), ["3100000001, 3100000002", ",1,, ,", "1,2,3,4,5,6,7"], 0.5
    )
    if draw.random() < 0.3:
        trailing_fields = [
            row[f"c{n}"] or "" for n in range(17, draw.choice([19, 30, 53, 53, 57]))
        ]
        row |= {
            "c17": ";".join(trailing_fields),
            "c18": draw.choice([None, "", " ", "x"]),
        }
    return row


def _make_snapshot_row(draw: _ValueGenerator) -> dict:
    start_date = draw.choice(
        [date(2023, 9, 30), date(2023, 11, 29), date(2023, 12, 29), date(2024, 1, 14)]
    )
    return _make_creditor_fields(draw) | {
        "file_name": f"{draw.randrange(5)}.csv",
        "c57": draw.day(start_date, 4),
    }


def _make_payment_row(draw: _ValueGenerator) -> dict:
    path = draw.choice(list(_FEED_FILES))
    amount = draw.choice(["90", "-90", draw.amount(), draw.amount()])
    payment = draw.account(75), amount, draw.day(date(2023, 12, 25), 42)
    return {
        "file_path": path,
        "received_at": draw.time(),
        "pago": "7",
        **dict(zip(_FEED_FILES[path], payment)),
    }


def _make_call_row(draw: _ValueGenerator) -> dict:
    return {
        "call_time": draw.time(),
        "vendor_lead_code": draw.person(),
        "source_id": draw.account(),
        "phone_number": draw.phone(25),
        "title": draw.mostly(
            draw.choice(["Postpago", "Equipo", "Hogar", "Negocios"]),
            ["PRUEBA", "hogar"],
        ),
        "call_status": draw.mostly(
            "Ocupado", [*EFFECTIVE_STATUSES, "llamada contestada"], 0.3
        ),
        "length_sec": draw.choice([None, -1, 0, 45, 2_000_000_000]),
        "agent_id": draw.choice([None, None, 1, 2, 3, 9]),
    }


def _make_send_row(draw: _ValueGenerator) -> dict:
    return {
        "sent_at": draw.time(),
        "channel": draw.mostly(
            draw.choice(["SMS", "EMAIL", "BOT"]), ["IVR", "sms", "NONE"]
        ),
        "identificacion": draw.person(),
        "cuenta": draw.account(),
        "dato_contacto": draw.mostly(draw.phone(120), _ADDRESSES, 0.3),
        "template_name": draw.mostly("SMS_1"),
        "cost": draw.amount(),
    }


def _make_receipt_row(draw: _ValueGenerator) -> dict:
    statuses = [
        "ACEPTADO",
        "ENTREGADO",
        "LEIDO",
        "FALLIDO",
        "INVALIDO",
        "INVALIDO",
        "INVALIDO",
        "BAJA",
        "ALTA",
    ]
    return {
        "send_id": draw.choice([None, *(draw.skewed(330) for _ in range(20))]),
        "event_time": draw.time(),
        "status": draw.mostly(draw.choice(statuses), ["leido", "BAJA "]),
    }


def _make_credit_row(draw: _ValueGenerator) -> dict:
    return {
        "identificacion": draw.person(),
        "llave": draw.mostly(draw.choice(["K1", "K10", "K2"]), odds=0.3),
        "nombre": draw.mostly(draw.choice(_NAMES)),
        "telefono1": draw.phone(60),
        "telefono2": draw.phone(60),
        "credito": draw.mostly(draw.choice(["ROTATIVO", "Rotativo", "CUOTAS"])),
        "marca": draw.mostly(draw.choice(["PASO FIRME", "OTRA"])),
        "franja": draw.mostly(draw.choice(["Mayor a 360", "MAYOR A 360"])),
        "dias_mora": draw.mostly(
            draw.choice(["360", "361", "365", " 366 "]), ["-1", "400.0", "4000000000"]
        ),
        "honorario_real": draw.amount(),
        "tipo_pago": draw.mostly("Sin Pago", ["Pago Parcial", "Pago Total"], 0.3),
        "pago_real": draw.mostly("No ha pagado", ["Pagó"]),
        "estado_intermedio_bot": draw.mostly("SIN CONTACTO", ["USUARIO NO ES TITULAR"]),
        "ultimo_perfil_mes": draw.mostly("Promesa", ["Reclamacion", "Numero Errado"]),
    }


def _make_login_row(draw: _ValueGenerator) -> dict:
    times = [
        "00:00",
        "09:00",
        "09:45",
        " 10:00",
        "11:15 ",
        "12:00",
        "14:30",
        "23:59",
        "24:00",
        "9:00",
        "10:60",
        "",
    ]
    return {
        "agent_id": draw.choice([1, 1, 2, 3, None]),
        "sede": draw.mostly("Norte"),
        "fecha": draw.day(draw.choice([date(2023, 12, 30), date(2024, 1, 23)]), 4),
        "usuhoraentrada": draw.mostly(
            ",".join(draw.choices(times, k=draw.randint(1, 3)))
        ),
        "usuhorasalida": draw.mostly(
            ",".join(draw.choices(times, k=draw.randint(1, 3)))
        ),
    }


def _make_archive_lines(draw: _ValueGenerator) -> list[dict]:
    headers = {
        "historico/a.csv": ("\ufeffCUENTA;Marca;nombrecompleto", "utf-8"),
        "historico/sub/b.csv": ('"origen";cuenta;"CUENTA"', "latin-1"),
        "historico/sin_cuenta.csv": ("identificacion;;email1", "utf-8"),
        "historico/rota.csv": ('cuenta;"marca;x', "utf-8"),
        "historico/borrador.txt": ("cuenta;marca;x", "utf-8"),
        "marcas/a.txt": ('CUENTA "CRM Origen" type_id', "latin-1"),
        "marcas/b": ('\ufeff"Edad de Deuda"  WRITE_MARK', "utf-8"),
        "otros/historico/c.csv": ("cuenta;marca;x", "utf-8"),
    }
    fields = [
        "",
        '""',
        "Muñoz",
        '"a;b c"',
        '"di ""sí"""',
        '""""',
        'a"b',
        '"a"b',
        '"a',
        "30",
        "30",
        "30",
        "30",
    ]
    lines = [{"file_path": "historico/vacia.csv", "line_no": 3, "raw_line": b""}]
    for path, (header, encoding) in headers.items():
        separator = " " if path.startswith("marcas") else ";"
        records = [
            [
                draw.account() or "",
                *draw.choices(fields, k=draw.choice([1, 2, 2, 2, 2, 3])),
            ]
            for _ in range(50)
        ]
        texts = [
            header,
            *map(separator.join, records),
            "",
            header,
            header.removeprefix("\ufeff"),
        ]
        first_line_no = draw.randrange(-2, 3)
        lines += [
            {
                "file_path": path,
                "line_no": first_line_no + 2 * index,
                "raw_line": text.encode(encoding),
            }
            for index, text in enumerate(texts)
        ]
    return draw.sample(lines, len(lines))
