"""Business constants and rule tables. Labels are in Spanish because downstream systems expect them."""

from enum import StrEnum
from typing import NamedTuple

# Delinquency stages of the portfolio, earliest first; "castigo" means written off.
STAGES = (
    "0",
    "30",
    "60",
    "90",
    "120",
    "150",
    "180",
    "210",
    "prechurn",
    "potencial",
    "castigo",
)

# Stage labels used in export directory names.
STAGE_WORDS = {"0": "CERO", "30": "TREINTA", "60": "SESENTA", "90": "NOVENTA"}

# Product lines: financed device, mobile, home and business.
ORIGINS = ("ASCARD", "BSCS", "RR", "SGA")
SERVICE_ORIGINS = ("BSCS", "RR", "SGA")

# Debtor-facing product names for written messages and the voice bot.
PRODUCT_LABELS = {
    "BSCS": "Postpago",
    "ASCARD": "Equipo",
    "RR": "Hogar",
    "SGA": "Negocios",
}
SPOKEN_PRODUCT_LABELS = PRODUCT_LABELS | {"BSCS": "Linea Movil"}

# Stage labels used in the creditor's files and the reports derived from them.
WRITTEN_OFF = "Castigo"
WITHDRAWN = "Retirada"
NO_STAGE = "Sin marca"

# Default range of collectable balances, in pesos. A campaign may narrow it.
MIN_BALANCE = 1
MAX_BALANCE = 999_999_999

# Debt bands keyed by inclusive upper bound in pesos, followed by the unbounded top band.
DEBT_BANDS = {
    20_000: "1 Menos a 20 mil",
    50_000: "2 Entre 20 a 50 mil",
    100_000: "3 Entre 50 a 100 mil",
    150_000: "4 Entre 100 a 150 mil",
    200_000: "5 Entre 150 mil a 200 mil",
    300_000: "6 Entre 200 mil a 300 mil",
    500_000: "7 Entre 300 mil a 500 mil",
    1_000_000: "8 Entre 500 mil a 1 Millón",
    2_000_000: "9 Entre 1 a 2 millones",
}
TOP_DEBT_BAND = "9.1 Mayor a 2 millones"

# Colombian landline area codes and the locations they cover.
AREA_PLACES = {
    "1": ("BOGOTA",),
    "2": ("CAUCA", "NARIÑO", "VALLE"),
    "4": ("ANTIOQUIA", "CHOCO", "CORDOBA", "MEDELLIN", "MEDELLÍN"),
    "5": ("ATLANTICO", "BOLIVAR", "CESAR", "LA GUAJIRA", "MAGDALENA", "SUCRE"),
    "6": ("CALDAS", "QUINDIO", "RISARALDA"),
    "7": ("ARAUCA", "NORTE DE SANTANDER", "SANTANDER"),
    "8": (
        "AMAZONAS",
        "BOYACA",
        "CAQUETA",
        "CASANARE",
        "GUAINIA",
        "GUAVIARE",
        "HUILA",
        "META",
        "PUTUMAYO",
        "SAN ANDRES",
        "TOLIMA",
        "VAUPES",
        "VICHADA",
    ),
}
DEFAULT_PLACE = "BOGOTA"

# Titles that precede a name, as they appear after punctuation is stripped.
HONORIFICS = ("SR", "SRA", "SRSRA", "SR(A)", "SEÑOR", "SEÑORA", "SEÑORES", "SEÑOR(A)")

# Accented letters decoded with the wrong character set, mapped to their ASCII replacements.
MOJIBAKE_REPLACEMENTS = {
    "ÃƒÂ‘": "N",
    "Ã‚Â¦": "N",
    "Ã‘": "N",
    "Ã‡": "A",
    "ÃƒÂ\u008d": "I",
}

# Placeholders that agents enter when a debtor provides no email address.
EMAIL_PLACEHOLDERS = (
    "000@00.com.co",
    "@gamil",
    "nobrinda",
    "nocorreo",
    "nohay",
    "noindic",
    "nolegust",
    "nolorecuerda",
    "nomanej",
    "noposee",
    "nosirve",
    "notengo",
    "notien",
    "nousa",
    "noutili",
    "pendienteconfirmar",
    "sincorreo",
)

# Dialer statuses that count as a successful contact.
EFFECTIVE_STATUSES = (
    "Mensaje reproducido",
    "Enrutamiento saliente",
    "Llamada contestada",
    "Llamada transferida",
)

# Start and end hours for collection calls under Colombian law (Ley 2300 de 2023). Sunday calls are not allowed.
WEEKDAY_CALLING_HOURS = (7, 19)
SATURDAY_CALLING_HOURS = (8, 15)

# Maximum number of files a user can split an export into.
MAX_FILES = 50


class PhoneRanges(NamedTuple):
    """Inclusive bounds of valid ten-digit phone numbers."""

    mobile: tuple[int, int]
    landline: tuple[int, int]


# Campaigns exclude the first nine numbers of each range, line extraction includes them, and the roster mixes both.
CAMPAIGN_PHONES = PhoneRanges(
    mobile=(3000000009, 3599999999), landline=(6010000009, 6089999999)
)
WIDE_PHONES = PhoneRanges(
    mobile=(3000000000, 3599999999), landline=(6010000000, 6089999999)
)
ROSTER_PHONES = PhoneRanges(
    mobile=CAMPAIGN_PHONES.mobile, landline=WIDE_PHONES.landline
)


class PhoneKind(StrEnum):
    """Type of phone number that a voice campaign dials."""

    MOBILE = "Celular"
    LANDLINE = "Fijo"
    ANY = "Todos"


class Discount(StrEnum):
    """Campaign filter on whether a debt has a discount offer."""

    WITH = "Con Descuento"
    WITHOUT = "Sin Descuento"
    ANY = "Todo"


class Channel(StrEnum):
    """Channel that a campaign uses to contact debtors."""

    SMS = "SMS"
    EMAIL = "EMAIL"
    IVR = "IVR"
    BOT = "BOT"
