"""SMS campaign: one row per eligible account and mobile number."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lit,
    regexp_replace,
    row_number,
    zeroifnull,
)

from dunlake.functions.messages import (
    MESSAGE_FIELDS,
    Template,
    billed_parts,
    render_messages,
    message,
    needs_unicode,
)
from dunlake.functions.names import clean_name
from dunlake.functions.text import recode
from dunlake.operators.columns import BLANK, layout_from_headers
from dunlake.operators.contacts import unpivot_phones
from dunlake.operators.ranking import first_row_per_key
from dunlake.plans.campaigns.eligibility import (
    DEFAULT_CAMPAIGN_SPEC,
    CampaignSpec,
    filter_eligible_rows,
    build_balance_ordering,
)
from dunlake.plans.campaigns.wordings import DEFAULT_TEMPLATES
from dunlake.plans.campaigns.written import (
    LEADING_LAYOUT,
    MESSAGING_INPUT,
    build_leading_columns,
)
from dunlake.rules import PRODUCT_LABELS, PhoneKind
from dunlake.schemas import MOBILE_SLOTS
from dunlake.sources.exports import Destination, ExportResult, write_export

SMS_INPUT = (*MESSAGING_INPUT, "nombre_plan", "fechapromesa", *MOBILE_SLOTS)

_LAYOUT = {
    **LEADING_LAYOUT,
    **layout_from_headers(["DCTO", "DEUDA_REAL", "FLP", "PRODUCTO"]),
    "plan": "nombre_plan",
    **layout_from_headers(["fechapromesa", "TIPO_PAGO"]),
    "SMS_0": BLANK,
}


def sms_contacts(
    portfolio: DataFrame, spec: CampaignSpec = DEFAULT_CAMPAIGN_SPEC
) -> DataFrame:
    """Deduplicate eligible rows by account and mobile number, keeping the highest balance."""
    eligible_df = filter_eligible_rows(portfolio, spec, SMS_INPUT).withColumn(
        "full_name", clean_name(col("nombrecompleto"))
    )
    contacts_df = unpivot_phones(
        eligible_df, MOBILE_SLOTS, lambda phone: spec.may_use(phone, PhoneKind.MOBILE)
    )
    return first_row_per_key(
        contacts_df, ["contact", "account"], build_balance_ordering()
    )


def build_sms_list(
    portfolio: DataFrame,
    run_time: datetime,
    spec: CampaignSpec = DEFAULT_CAMPAIGN_SPEC,
    flash: bool = False,
) -> DataFrame:
    """Build the SMS recipient list with amounts due. ``flash`` selects flash SMS, which opens on screen automatically."""
    return _format_recipients(sms_contacts(portfolio, spec), run_time, flash)


def export_sms(
    portfolio: DataFrame,
    destination: Destination,
    spec: CampaignSpec = DEFAULT_CAMPAIGN_SPEC,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    flash: bool = False,
) -> ExportResult:
    """Build and export the full SMS list."""
    return write_sms(sms_contacts(portfolio, spec), destination, templates, flash)


def write_sms(
    contacts: DataFrame,
    destination: Destination,
    templates: Sequence[Template],
    flash: bool,
) -> ExportResult:
    """Write contacts with one column per rendered template, after a blank ``SMS_0`` for the operator's custom message."""
    message_columns = {
        template.template_name: message(template) for template in templates
    }
    recipients_df = _format_recipients(contacts, destination.run_time, flash)
    return write_export(
        recipients_df, destination, "SMS_MULTIMARCA_", _LAYOUT | message_columns
    )


def fill_messages(recipients: DataFrame, templates: Sequence[Template]) -> DataFrame:
    """Render each template for each row from :func:`build_sms_list`, for gateways that expect one message per row."""
    return render_messages(recipients, templates).select(
        "cuenta_next", "dato_contacto", "template_name", "message"
    )


def compute_template_costs(
    recipients: DataFrame, templates: Sequence[Template]
) -> DataFrame:
    """Count the messages and billable segments needed to send each template to all rows from :func:`build_sms_list`.

    All ASCII letters and digits cost the same, so they are masked and messages are rendered once per distinct
    combination of masked values.
    """
    masked_columns = (
        regexp_replace(field, "[A-Za-z0-9]", "0").alias(field)
        for field in MESSAGE_FIELDS
    )
    messages_df = render_messages(
        recipients.groupBy("crm", *masked_columns).count(), templates
    )
    text = col("message")
    message_metrics = {
        "n_messages": text.isNotNull(),
        "n_unfilled": text.isNull(),
        "n_unicode": needs_unicode(text),
        "n_parts": billed_parts(text),
    }
    return messages_df.groupBy("template_name").agg(
        *(
            zeroifnull(F.sum(col("count") * metric.cast("int"))).alias(name)
            for name, metric in message_metrics.items()
        )
    )


def get_top_recipients_by_amount(recipients: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` rows from :func:`build_sms_list` by amount due, to help spot incorrectly parsed balances."""
    sort_columns = [desc_nulls_last("saldo_asignado"), "cuenta_next", "dato_contacto"]
    preview_df = recipients.select(
        "cuenta_next",
        "dato_contacto",
        "nombre_completo",
        "saldo_asignado",
        "form_moneda",
    )
    return (
        preview_df.orderBy(*sort_columns)
        .limit(n)
        .select(row_number().over(Window.orderBy(*sort_columns)).alias("position"), "*")
    )


def _format_recipients(
    contacts: DataFrame, run_time: datetime, flash: bool
) -> DataFrame:
    return contacts.select(
        *build_leading_columns(lit("SMS_FLASH" if flash else "SMS_NORMAL"), run_time),
        col("descuento").alias("dcto"),
        "deuda_real",
        col("fecha_vencimiento").alias("flp"),
        recode(col("origen"), PRODUCT_LABELS).alias("producto"),
        "nombre_plan",
        "fechapromesa",
        "tipo_pago",
    )
