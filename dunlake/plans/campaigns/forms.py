"""Validate operator-submitted campaign forms and export the lists requested by valid forms."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size, trim, when

from dunlake.functions.text import is_blank
from dunlake.operators.actions import run_concurrently
from dunlake.plans.campaigns.bots import export_multi_phone
from dunlake.plans.campaigns.channels import (
    CHANNEL_INPUT,
    DEFAULT_MESSAGE_OPTIONS,
    MessageOptions,
    get_channel_contacts,
    staged_contacts,
    write_contacts,
)
from dunlake.plans.campaigns.eligibility import (
    NO_DATE_FILTERS,
    CampaignSpec,
    DateFilters,
)
from dunlake.plans.campaigns.summary import campaign_size
from dunlake.rules import (
    MAX_BALANCE,
    MAX_FILES,
    MIN_BALANCE,
    Channel,
    Discount,
    PhoneKind,
)
from dunlake.schemas import TABLE_SCHEMAS
from dunlake.sources.delimited import read_delivery
from dunlake.sources.exports import Destination, ExportResult
from dunlake.sources.tables import create_literal_dataframe

OK = "ok"


@dataclass(frozen=True)
class CampaignForm:
    """An unvalidated form with amounts as raw strings. If ``n_files`` is unset, Spark determines the file count."""

    channel: str | None = None
    stages: Sequence[str] | None = None
    origins: Sequence[str] | None = None
    benefits: str | None = Discount.ANY.value
    phone_kind: str | None = PhoneKind.ANY.value
    min_amount: str | None = None
    max_amount: str | None = None
    n_files: int | None = None


class FormResult(NamedTuple):
    """A form's validation status and, if the status is ``ok``, its export results."""

    verdict: str
    exports: list[ExportResult]


def validate_forms(forms: DataFrame) -> DataFrame:
    """Add a ``verdict`` column (the first validation error, or ``ok``) and the parsed amounts for valid forms."""
    min_amount = _parse_amount_or_default("min_amount", MIN_BALANCE)
    max_amount = _parse_amount_or_default("max_amount", MAX_BALANCE)
    options = {"channel": Channel, "benefits": Discount, "phone_kind": PhoneKind}
    option_checks = [
        col(field).isin([choice.value for choice in choices])
        for field, choices in options.items()
    ]
    validation_rules = {
        "no_selection": (size("stages") > 0) & (size("origins") > 0),
        "bad_option": option_checks[0] & option_checks[1] & option_checks[2],
        "bad_amount": min_amount.isNotNull() & max_amount.isNotNull(),
        "bad_range": min_amount < max_amount,
        "bad_files": col("n_files").between(1, MAX_FILES),
    }
    verdict = coalesce(
        *(
            when(~rule.eqNullSafe(True), error_code)
            for error_code, rule in validation_rules.items()
        ),
        lit(OK),
    )
    is_valid = col("verdict") == OK
    amount_columns = {
        "min_value": when(is_valid, min_amount),
        "max_value": when(is_valid, max_amount),
    }
    return forms.withColumn("verdict", verdict).withColumns(amount_columns)


def export_channel(
    portfolio: DataFrame,
    channel: Channel,
    destination: Destination,
    spec: CampaignSpec,
    options: MessageOptions = DEFAULT_MESSAGE_OPTIONS,
) -> list[ExportResult]:
    """Export a channel's contact list. The bot channel exports two lists, one per bot."""
    result = write_contacts(
        get_channel_contacts(portfolio, channel, spec, options),
        channel,
        destination,
        options,
    )
    return (
        [result, export_multi_phone(portfolio, destination, spec)]
        if channel == Channel.BOT
        else [result]
    )


def run_form(
    spark: SparkSession,
    portfolio_path: str,
    out_dir: str,
    run_time: datetime,
    form: CampaignForm,
    options: MessageOptions = DEFAULT_MESSAGE_OPTIONS,
    dates: DateFilters = NO_DATE_FILTERS,
) -> FormResult:
    """Validate a form and export its lists from a portfolio file. Nothing is read or written if it is invalid."""
    form_with_defaults = (
        replace(form, n_files=MAX_FILES) if form.n_files is None else form
    )
    validated_form = validate_forms(
        spark.createDataFrame(
            [(0, *astuple(form_with_defaults))], TABLE_SCHEMAS["campaign_requests"]
        )
    ).first()
    if validated_form.verdict != OK:
        return FormResult(validated_form.verdict, [])
    portfolio = read_delivery(
        spark,
        portfolio_path,
        (*CHANNEL_INPUT[validated_form.channel], *dates.input_columns),
    )
    destination = Destination(out_dir, run_time, form.n_files)
    return FormResult(
        OK,
        export_channel(
            portfolio,
            validated_form.channel,
            destination,
            _build_campaign_spec(validated_form, dates),
            options,
        ),
    )


def run_forms(
    forms: DataFrame,
    portfolio: DataFrame,
    out_dir: str,
    run_time: datetime,
    options: MessageOptions = DEFAULT_MESSAGE_OPTIONS,
    dates: DateFilters = NO_DATE_FILTERS,
) -> DataFrame:
    """Export each valid form to ``<out_dir>/request_<id>`` and return every form's validation status and list size.

    Forms are entered manually, and each valid one is collected to the driver to run its own Spark jobs. Its list is
    built once and reused for the export and the size metrics. Exports overwrite their own directories, so rerunning
    after an interruption is idempotent.
    """
    validated_df = validate_forms(forms)

    def export_form(form: Row) -> tuple:
        destination = Destination(
            f"{out_dir}/request_{form.request_id}", run_time, form.n_files
        )
        spec = _build_campaign_spec(form, dates)
        contacts_df = staged_contacts(portfolio, form.channel, spec, options)
        write_contacts(contacts_df, form.channel, destination, options)
        if form.channel == Channel.BOT:
            export_multi_phone(portfolio, destination, spec)
        return form.request_id, form.channel, OK, *campaign_size(contacts_df).first()

    size_rows = run_concurrently(
        forms.sparkSession,
        export_form,
        validated_df.filter(col("verdict") == OK).collect(),
    )
    null_metrics = (
        lit(None).cast("bigint").alias(name)
        for name in ("n_rows", "n_accounts", "total_due")
    )
    invalid_df = validated_df.filter(col("verdict") != OK).select(
        "request_id", "channel", "verdict", *null_metrics
    )
    return (
        invalid_df.union(
            create_literal_dataframe(forms.sparkSession, invalid_df.columns, size_rows)
        )
        if size_rows
        else invalid_df
    )


def _parse_amount_or_default(column_name: str, default: int) -> Column:
    raw_amount = col(column_name)
    return when(is_blank(trim(raw_amount)), default).when(
        raw_amount.rlike(r"^[0-9]{1,18}\z"), raw_amount.try_cast("bigint")
    )


def _build_campaign_spec(form: Row, dates: DateFilters) -> CampaignSpec:
    return CampaignSpec(
        stages=[stage.lower() for stage in form.stages if stage is not None],
        origins=[origin for origin in form.origins if origin is not None],
        discount=Discount(form.benefits),
        phone_kind=PhoneKind(form.phone_kind),
        min_amount=form.min_value,
        max_amount=form.max_value,
        due_on=dates.due_on,
        assigned_before=dates.assigned_before,
    )
