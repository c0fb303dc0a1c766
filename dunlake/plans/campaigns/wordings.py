"""SMS templates: a neutral default set and a loader for an agency's own template table."""

from pyspark.sql import DataFrame

from dunlake.functions.messages import Template
from dunlake.operators.columns import require_columns

_SERVICE_OPENING = "Servicio {producto}, ref. {referencia}: adeuda {form_moneda}."
_DEVICE_OPENING = "Compra financiada, ref. {referencia}: adeuda {form_moneda}."
_CLOSINGS = (
    "Sin un abono habrá corte esta semana.",
    "El atraso puede quedar en su historial.",
    "Usted suele estar al día; no pierda la costumbre.",
    "El corte está programado. Consultas: __WHATSAPP__",
    "Un abono hoy protege su calificación.",
    "Aún está a tiempo de evitar el bloqueo.",
    "Su abono no figura en nuestros registros.",
    "El caso pasará al área legal si sigue abierto.",
    "Las centrales de riesgo se actualizan a fin de mes.",
    "Con un solo abono queda a paz y salvo.",
    "El valor ya incluye su rebaja ({dcto}), vigente el {fecha_envio}.",
    "Un buen historial le facilita nuevos créditos.",
    "Evite una anotación negativa.",
    "El cobro legal añadiría gastos a la deuda.",
    "Acordemos una salida antes del cobro legal: __WHATSAPP__",
    "Al ponerse al día recupera el acceso.",
    "Gracias por su puntualidad habitual; solo falta este saldo.",
    "Le avisamos antes de informar el atraso.",
    "Es nuestro último aviso antes del trámite legal.",
    "La fecha límite ya pasó.",
    "Cierre el mes sin saldos pendientes.",
)

DEFAULT_TEMPLATES = tuple(
    Template(
        f"SMS_{number}", f"{_SERVICE_OPENING} {closing}", f"{_DEVICE_OPENING} {closing}"
    )
    for number, closing in enumerate(_CLOSINGS, start=1)
)


def load_templates(df: DataFrame) -> list[Template]:
    """Load all templates from a manually maintained table with the ``sms_templates`` schema.

    Templates are sorted by name length, then name, so ``SMS_2`` comes before ``SMS_10``.
    """
    require_columns(df, Template._fields)
    rows = df.select(*Template._fields).collect()
    return sorted(
        map(Template._make, rows),
        key=lambda template: (len(template.template_name), template),
    )
