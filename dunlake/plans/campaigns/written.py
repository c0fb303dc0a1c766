"""Columns and export layout shared by the SMS and email channels."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col

from dunlake.functions.accounts import clean_account
from dunlake.functions.dates import send_time_columns
from dunlake.functions.money import currency, debt_band
from dunlake.operators.columns import layout_from_headers
from dunlake.plans.campaigns.eligibility import ELIGIBILITY_INPUT

MESSAGING_INPUT = (
    *ELIGIBILITY_INPUT,
    "cuenta2",
    "nombrecompleto",
    "customer_type_id",
    "fecha_asignacion",
    "fecha_vencimiento",
    "linea_min",
)

# Leading headers shared by the SMS and email exports.
LEADING_LAYOUT = {
    **layout_from_headers(
        [
            "Identificacion",
            "Cuenta_Next",
            "Cuenta",
            "Fecha_Asignacion",
            "Edad_Mora",
            "CRM",
            "Saldo_Asignado",
        ]
    ),
    **layout_from_headers(
        ["Segmento", "Form_Moneda", "Nombre_Completo", "Rango", "Referencia"]
    ),
    "Min": "linea_min",
    **layout_from_headers(
        ["Dato_Contacto", "Canal", "Hora_Envio", "Hora_Real", "Fecha_Envio"]
    ),
}


def build_leading_columns(
    channel_tag: Column, run_time: datetime
) -> list[Column | str]:
    """Return the leading columns of the SMS and email lists: debtor details, amount due, contact and send time."""
    amount_due = col("amount_due")
    return [
        "identificacion",
        col("account").alias("cuenta_next"),
        clean_account(col("cuenta2")).alias("cuenta"),
        "fecha_asignacion",
        col("marca").alias("edad_mora"),
        col("origen").alias("crm"),
        amount_due.alias("saldo_asignado"),
        col("customer_type_id").alias("segmento"),
        currency(amount_due).alias("form_moneda"),
        col("full_name").alias("nombre_completo"),
        debt_band(amount_due).alias("rango"),
        "referencia",
        "linea_min",
        col("contact").alias("dato_contacto"),
        channel_tag.alias("canal"),
        *send_time_columns(run_time),
    ]
