"""Campaign jobs that read from a directory of input tables. Only ``campaign_request_runs`` writes files."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dunlake.plans import DEFAULT_RUN_TIME
from dunlake.plans.campaigns import (
    audiences,
    bots,
    email,
    forms,
    ivr,
    retail,
    sms,
    stage_lists,
    summary,
)
from dunlake.plans.campaigns.channels import MessageOptions
from dunlake.plans.campaigns.eligibility import CampaignSpec, filter_eligible_rows
from dunlake.plans.campaigns.wordings import load_templates
from dunlake.rules import Channel, Discount, PhoneKind
from dunlake.sources.scratch import create_scratch_folder
from dunlake.sources.tables import read_table


def eligible_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the portfolio rows eligible for collection, with discounts and amounts due."""
    return filter_eligible_rows(read_table(spark, data_dir, "portfolio")).select(
        "row_id",
        "identificacion",
        col("account").alias("cuenta"),
        "marca",
        "origen",
        "referencia",
        "balance",
        "discount_pct",
        "amount_due",
        "deuda_real",
    )


def sms_campaign(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Build the SMS list: one row per eligible account and mobile number, with the amount due."""
    return sms.build_sms_list(read_table(spark, data_dir, "portfolio"), run_time)


def sms_messages(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Render every template for each recipient in the SMS list."""
    templates = load_templates(read_table(spark, data_dir, "sms_templates"))
    return sms.fill_messages(sms_campaign(spark, data_dir, run_time), templates)


def sms_template_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the billable segments needed to send each template to the full SMS list."""
    templates = load_templates(read_table(spark, data_dir, "sms_templates"))
    return sms.compute_template_costs(sms_campaign(spark, data_dir), templates)


def campaign_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 SMS recipients by amount due, for review before sending."""
    return sms.get_top_recipients_by_amount(sms_campaign(spark, data_dir))


def email_campaign(
    spark: SparkSession, data_dir: str, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """The e-mail list: every collectable account with a usable address."""
    return email.build_email_list(read_table(spark, data_dir, "portfolio"), run_time)


def ivr_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the IVR list, deduplicated by phone number."""
    return ivr.build_ivr_list(read_table(spark, data_dir, "portfolio"))


def ivr_legacy_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy IVR list for the landlines of accounts without a discount."""
    spec = CampaignSpec(discount=Discount.WITHOUT, phone_kind=PhoneKind.LANDLINE)
    return ivr.build_legacy_ivr_list(read_table(spark, data_dir, "portfolio"), spec)


def ivr_dial_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each phone number in the IVR list its position in the dial order."""
    return ivr.assign_dial_order(ivr_campaign(spark, data_dir))


def bot_single_phone_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the voice-bot list with one row per eligible account and phone number."""
    return bots.build_single_phone_list(read_table(spark, data_dir, "portfolio"))


def bot_multi_phone_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the voice-bot list with one account per person and three phone slots per row."""
    return bots.build_multi_phone_list(read_table(spark, data_dir, "portfolio"))


def bot_six_slot_campaign(
    spark: SparkSession, data_dir: str, stage: str = "30"
) -> DataFrame:
    """Build the voice-bot list for a stage, with one row per person and six phone slots."""
    return stage_lists.build_six_slot_list(
        read_table(spark, data_dir, "portfolio"), stage
    )


def bot_person_phone_list(
    spark: SparkSession, data_dir: str, stage: str = "30"
) -> DataFrame:
    """List each account and phone pair in a stage, with the account holder's first six phone numbers."""
    return stage_lists.build_person_phone_list(
        read_table(spark, data_dir, "portfolio"), stage
    )


def sms_three_phone_list(
    spark: SparkSession, data_dir: str, stage: str = "30"
) -> DataFrame:
    """List up to three phone numbers per account in a stage, deduplicated across accounts."""
    return stage_lists.build_three_phone_list(
        read_table(spark, data_dir, "portfolio"), stage
    )


def retail_ivr_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the IVR list for store credits that are revolving, from the Paso Firme brand or over 360 days overdue."""
    spec = retail.RetailSpec(groups=("Rotativo", "Paso Firme", "Mayor a 360"))
    return retail.build_retail_list(read_table(spark, data_dir, "retail_credits"), spec)


def retail_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the names of store-credit holders for text-to-speech."""
    return retail.repair_names(read_table(spark, data_dir, "retail_credits"))


def retail_choice_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the store-credit audience size for each combination of client type and benefit."""
    return retail.compute_audience_sizes(read_table(spark, data_dir, "retail_credits"))


def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the SMS list's account count, debt and row count by stage and origin, with totals."""
    return summary.summarize_campaign(
        read_table(spark, data_dir, "portfolio"), Channel.SMS
    )


def campaign_summary_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the email campaign summary into three stage-by-origin grids for display."""
    return summary.pivot_to_grids(
        summary.summarize_campaign(
            read_table(spark, data_dir, "portfolio"), Channel.EMAIL
        )
    )


def channel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accounts and debt reached by each combination of channels."""
    return summary.compute_channel_reach(read_table(spark, data_dir, "portfolio"))


def plan_discount_audience(
    spark: SparkSession, data_dir: str, plan: str = "Equipo"
) -> DataFrame:
    """Return the accounts on a plan that have a discount offer, with the savings for each."""
    spec = CampaignSpec(plan=plan, discount=Discount.WITH)
    accounts_df = audiences.audience(read_table(spark, data_dir, "portfolio"), spec)
    return accounts_df.select(
        "cuenta", "identificacion", "descuento", "deuda_real", "amount_due", "saving"
    )


def due_date_audience(
    spark: SparkSession,
    data_dir: str,
    due_on: date = date(2023, 11, 15),
    assigned_before: date = date(2024, 1, 1),
) -> DataFrame:
    """Return the accounts with the given due date that were assigned before the cutoff date."""
    spec = CampaignSpec(due_on=due_on, assigned_before=assigned_before)
    accounts_df = audiences.audience(read_table(spark, data_dir, "portfolio"), spec)
    return accounts_df.select(
        "cuenta", "identificacion", "marca", "origen", "assigned_on", "amount_due"
    )


def own_line_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return contact phone numbers, restricting mobile accounts to their own line."""
    return audiences.get_own_line_phones(read_table(spark, data_dir, "portfolio"))


def campaign_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each campaign form, with default amounts applied."""
    validated_df = forms.validate_forms(
        read_table(spark, data_dir, "campaign_requests")
    )
    return validated_df.select("request_id", "verdict", "min_value", "max_value")


def campaign_request_runs(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = DEFAULT_RUN_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Export the lists for each valid campaign form and report their sizes."""
    report_df = forms.run_forms(
        read_table(spark, data_dir, "campaign_requests"),
        read_table(spark, data_dir, "portfolio"),
        out_dir or create_scratch_folder(spark, "campaigns"),
        run_time,
        MessageOptions(load_templates(read_table(spark, data_dir, "sms_templates"))),
    )
    return report_df.filter(col("verdict") == forms.OK).drop("verdict")
