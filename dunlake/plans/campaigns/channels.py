"""Common interface for selecting and exporting contacts for the SMS, email, IVR and bot channels."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dunlake.functions.messages import Template
from dunlake.operators.columns import require_columns
from dunlake.plans.campaigns.bots import BOT_INPUT, bot_contacts, write_single_phone
from dunlake.plans.campaigns.eligibility import CampaignSpec
from dunlake.plans.campaigns.email import EMAIL_INPUT, get_email_contacts, write_email
from dunlake.plans.campaigns.ivr import IVR_INPUT, ivr_contacts, write_ivr
from dunlake.plans.campaigns.sms import SMS_INPUT, sms_contacts, write_sms
from dunlake.plans.campaigns.wordings import DEFAULT_TEMPLATES
from dunlake.rules import Channel
from dunlake.schemas import PHONE_SLOTS
from dunlake.sources.exports import Destination, ExportResult
from dunlake.sources.scratch import stage_as_parquet

CHANNEL_INPUT = {
    Channel.SMS: SMS_INPUT,
    Channel.EMAIL: EMAIL_INPUT,
    Channel.IVR: IVR_INPUT,
    Channel.BOT: BOT_INPUT,
}


@dataclass(frozen=True)
class MessageOptions:
    """SMS and email options that do not depend on the audience.

    ``flash`` marks messages as flash SMS, which open on screen automatically. ``placeholders`` lists additional
    strings that exclude an email address, such as the creditor's own domain.
    """

    templates: Sequence[Template] = DEFAULT_TEMPLATES
    flash: bool = False
    placeholders: Sequence[str] = ()


DEFAULT_MESSAGE_OPTIONS = MessageOptions()


def get_channel_contacts(
    portfolio: DataFrame,
    channel: Channel,
    spec: CampaignSpec,
    options: MessageOptions = DEFAULT_MESSAGE_OPTIONS,
) -> DataFrame:
    """Return each ``contact`` for the channel with its top-ranked eligible row, before the export layout is applied."""
    if channel == Channel.EMAIL:
        return get_email_contacts(portfolio, spec, options.placeholders)
    return {
        Channel.SMS: sms_contacts,
        Channel.IVR: ivr_contacts,
        Channel.BOT: bot_contacts,
    }[channel](portfolio, spec)


def staged_contacts(
    portfolio: DataFrame, channel: Channel, spec: CampaignSpec, options: MessageOptions
) -> DataFrame:
    """Materialize the channel's contacts as Parquet for jobs that use them more than once."""
    columns = list(dict.fromkeys([*CHANNEL_INPUT[channel], *spec.input_columns]))
    require_columns(portfolio, columns)
    return stage_as_parquet(
        get_channel_contacts(portfolio.select(*columns), channel, spec, options).drop(
            *PHONE_SLOTS
        )
    )


def write_contacts(
    contacts: DataFrame,
    channel: Channel,
    destination: Destination,
    options: MessageOptions,
) -> ExportResult:
    """Write a full or partial contact list using the channel's layout and sort order."""
    if channel == Channel.SMS:
        return write_sms(contacts, destination, options.templates, options.flash)
    write = {
        Channel.EMAIL: write_email,
        Channel.IVR: write_ivr,
        Channel.BOT: write_single_phone,
    }[channel]
    return write(contacts, destination)
