"""``dunlake export``: jobs that each transform one type of source file into files for a downstream system."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from dunlake.cli import options
from dunlake.cli.options import (
    load_campaign_inputs,
    read_input,
    get_destination,
    print_export_summary,
    build_spec_from_args,
)
from dunlake.plans.archive import earlier_exports, marks
from dunlake.plans.assignment import base, lines, repair, split
from dunlake.plans.campaigns import email, forms, ivr, retail, sms, stage_lists
from dunlake.plans.campaigns.eligibility import DateFilters
from dunlake.plans.dialer import agents, calls
from dunlake.plans.history import monthly
from dunlake.plans.payments import feeds
from dunlake.plans.portfolio import quality, rosters
from dunlake.rules import STAGES, Channel, Discount, PhoneKind
from dunlake.schemas import RAW_COLUMNS, SNAPSHOT_COLUMNS
from dunlake.sources.lines import read_lines


def add_commands(subparsers: Any) -> None:
    """Register ``export`` with a subcommand for each job."""
    jobs = subparsers.add_parser("export", help="Turn delivered files into an export.")
    jobs = jobs.add_subparsers(required=True, metavar="JOB")

    def add_job(
        name: str, handler: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        parser = options.add_command(jobs, name, handler)
        for add_options in (options.add_input, options.add_destination, *option_groups):
            add_options(parser)
        return parser

    format_options = options.add_format
    campaign_options = format_options, options.add_campaign_choices
    add_job("sms", _export_sms, *campaign_options, options.add_templates).add_argument(
        "--flash", action="store_true"
    )
    add_job("email", _export_email, *campaign_options).add_argument(
        "--placeholders", nargs="+", default=(), metavar="TEXT"
    )
    add_job("ivr", _export_ivr, *campaign_options, _add_dialer_options)
    add_job("bots", _export_bot_lists, *campaign_options)
    add_job("six-slots", _export_six_phone_list, format_options, _add_stage_options)
    add_job("person-phones", _export_person_phones, format_options, _add_stage_options)
    add_job(
        "three-phones", _export_three_phone_list, format_options, _add_stage_options
    )
    add_job("retail", _export_retail, format_options, _add_retail_options)
    add_job("phone-roster", _export_phone_roster, format_options).add_argument(
        "--payable-only", action="store_true"
    )
    add_job("account-roster", _export_account_roster, format_options).add_argument(
        "--accounts-per-row", type=int, metavar="N"
    )
    add_job("contacts", _export_contacts, format_options)
    add_job("quarantine", _export_quarantine, format_options)
    add_job("new-accounts", _export_new_accounts, format_options).add_argument(
        "--history", required=True, metavar="DIR"
    )
    add_job("base", _export_classified_base, format_options)
    add_job("written-off", _export_written_off, format_options)
    add_job("lines", _export_phone_uploads, format_options)
    add_job("repaired-rows", _export_repaired_rows, format_options)
    add_job("load-sheet", _export_daily_upload, format_options)
    add_job("pieces", _pieces, format_options)
    add_job("monthly-control", _export_monthly_control, format_options).add_argument(
        "--written-off", action="store_true"
    )
    add_job("logins", _export_logins, format_options)
    add_job("tagged-calls", _export_tagged_calls, format_options)
    add_job("payments", _export_payments)
    add_job("merged", _merge_exports)
    add_job("marks", _export_account_flags)


def _add_dialer_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--legacy", action="store_true", help="for the 14-column dialer"
    )
    parser.add_argument(
        "--by-phone",
        action="store_true",
        help="ascending by phone instead of in calling order",
    )


def _add_stage_options(parser: ArgumentParser) -> None:
    parser.add_argument("--stage", required=True, type=str.lower, choices=STAGES)
    options.add_date_options(parser)


def _add_retail_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--groups",
        nargs="+",
        required=True,
        help="kinds of credit, brands or overdue bands",
    )
    parser.add_argument(
        "--client-type", type=retail.ClientType, choices=list(retail.ClientType)
    )
    parser.add_argument("--benefit", type=Discount, choices=list(Discount))
    parser.add_argument("--phone-kind", type=PhoneKind, choices=list(PhoneKind))
    parser.add_argument("--min-fee", type=int, metavar="PESOS")
    parser.add_argument("--max-fee", type=int, metavar="PESOS")


def _export_sms(spark: SparkSession, args: Namespace) -> None:
    """Export the SMS list from the portfolio."""
    portfolio_df, spec = load_campaign_inputs(spark, args, Channel.SMS)
    print_export_summary(
        sms.export_sms(
            portfolio_df,
            get_destination(args),
            spec,
            options.templates(spark, args),
            args.flash,
        )
    )


def _export_email(spark: SparkSession, args: Namespace) -> None:
    """Export the email list from the portfolio."""
    portfolio_df, spec = load_campaign_inputs(spark, args, Channel.EMAIL)
    print_export_summary(
        email.export_email(portfolio_df, get_destination(args), spec, args.placeholders)
    )


def _export_ivr(spark: SparkSession, args: Namespace) -> None:
    """Export the IVR dialer list from the portfolio."""
    portfolio_df, spec = load_campaign_inputs(spark, args, Channel.IVR)
    print_export_summary(
        ivr.export_ivr(
            portfolio_df, get_destination(args), spec, args.legacy, args.by_phone
        )
    )


def _export_bot_lists(spark: SparkSession, args: Namespace) -> None:
    """Export the single-phone and multi-phone bot lists from the portfolio."""
    portfolio_df, spec = load_campaign_inputs(spark, args, Channel.BOT)
    print_export_summary(
        *forms.export_channel(portfolio_df, Channel.BOT, get_destination(args), spec)
    )


def _export_six_phone_list(spark: SparkSession, args: Namespace) -> None:
    """Export one collection stage of the portfolio as a bot list with six phones per person."""
    date_filters = build_spec_from_args(args, DateFilters)
    portfolio_df = read_input(
        spark, args, (*stage_lists.SIX_SLOT_INPUT, *date_filters.input_columns)
    )
    print_export_summary(
        stage_lists.export_six_slot(
            portfolio_df, get_destination(args), args.stage, date_filters
        )
    )


def _export_person_phones(spark: SparkSession, args: Namespace) -> None:
    """Export one collection stage of the portfolio as a bot list of numbered phones."""
    date_filters = build_spec_from_args(args, DateFilters)
    portfolio_df = read_input(
        spark, args, (*stage_lists.PERSON_PHONE_INPUT, *date_filters.input_columns)
    )
    print_export_summary(
        stage_lists.export_person_phones(
            portfolio_df, get_destination(args), args.stage, date_filters
        )
    )


def _export_three_phone_list(spark: SparkSession, args: Namespace) -> None:
    """Export three phones per account for one collection stage of a comma-separated portfolio."""
    date_filters = build_spec_from_args(args, DateFilters)
    portfolio_df = read_input(
        spark, args, (*stage_lists.THREE_PHONE_INPUT, *date_filters.input_columns), ","
    )
    print_export_summary(
        stage_lists.export_three_phones(
            portfolio_df, get_destination(args), args.stage, date_filters
        )
    )


def _export_retail(spark: SparkSession, args: Namespace) -> None:
    """Export the dialer list for retail credit accounts."""
    destination = get_destination(args)
    spec = build_spec_from_args(args, retail.RetailSpec)
    print_export_summary(
        retail.export_retail(
            read_input(spark, args, retail.RETAIL_INPUT), destination, spec
        )
    )


def _export_phone_roster(spark: SparkSession, args: Namespace) -> None:
    """Export each portfolio account's phone numbers in consecutive columns, without gaps."""
    portfolio_df = read_input(
        spark,
        args,
        (*rosters.PHONE_ROSTER_INPUT, *(["tipo_pago"] if args.payable_only else [])),
    )
    print_export_summary(
        rosters.export_phone_roster(
            portfolio_df, get_destination(args), args.payable_only
        )
    )


def _export_account_roster(spark: SparkSession, args: Namespace) -> None:
    """Export each person's list of accounts from the portfolio."""
    portfolio_df = read_input(spark, args, rosters.ACCOUNT_ROSTER_INPUT)
    print_export_summary(
        rosters.export_account_roster(
            portfolio_df, get_destination(args), args.accounts_per_row
        )
    )


def _export_contacts(spark: SparkSession, args: Namespace) -> None:
    """Export cleaned names and addresses from the portfolio."""
    print_export_summary(
        rosters.export_clean_contacts(
            read_input(spark, args, rosters.CLEAN_CONTACTS_INPUT), get_destination(args)
        )
    )


def _export_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Export portfolio rows that fail data quality rules and print the failure count per rule."""
    portfolio_df = read_input(
        spark, args, quality.QUALITY_CHECK_INPUT, keep_others=True
    )
    print_export_summary(
        quality.export_failing_rows(portfolio_df, get_destination(args))
    )
    quality.build_quality_profile(portfolio_df).show()


def _export_new_accounts(spark: SparkSession, args: Namespace) -> None:
    """Export portfolio rows whose account does not appear in any previous export."""
    portfolio_df = read_input(spark, args, ["cuenta"], keep_others=True)
    history_df = read_lines(spark, args.history, [".csv"])
    print_export_summary(
        earlier_exports.export_new_rows(portfolio_df, history_df, get_destination(args))
    )


def _export_classified_base(spark: SparkSession, args: Namespace) -> None:
    """Classify the accounts in the creditor's file and export them split across three routes."""
    print_export_summary(
        *base.export_base(read_input(spark, args, RAW_COLUMNS), get_destination(args))
    )


def _export_written_off(spark: SparkSession, args: Namespace) -> None:
    """Classify the accounts in the creditor's file and export them by write-off status, with control totals."""
    raw_df = read_input(spark, args, RAW_COLUMNS)
    destination = get_destination(args)
    print_export_summary(
        *base.export_written_off_split(raw_df, destination),
        base.export_split_totals(raw_df, destination)
    )


def _export_phone_uploads(spark: SparkSession, args: Namespace) -> None:
    """Export upload files of valid phones and repaired landlines from the creditor's file."""
    raw_df = read_input(spark, args, lines.REPAIRED_LANDLINES_INPUT)
    destination = get_destination(args)
    print_export_summary(
        lines.export_valid_phones(raw_df, destination),
        lines.export_repaired_landlines(raw_df, destination),
    )


def _export_repaired_rows(spark: SparkSession, args: Namespace) -> None:
    """Export the creditor's file with malformed rows realigned."""
    print_export_summary(
        repair.export_repaired_rows(
            read_input(spark, args, RAW_COLUMNS), get_destination(args)
        )
    )


def _export_daily_upload(spark: SparkSession, args: Namespace) -> None:
    """Export the collection system's daily upload from the creditor's file."""
    print_export_summary(
        repair.export_upload_sheet(
            read_input(spark, args, RAW_COLUMNS), get_destination(args)
        )
    )


def _pieces(spark: SparkSession, args: Namespace) -> None:
    """Split any delimited file into consecutive chunks."""
    print_export_summary(
        split.export_chunks(read_input(spark, args), get_destination(args))
    )


def _export_monthly_control(spark: SparkSession, args: Namespace) -> None:
    """Export each account's monthly calendar from a directory of daily snapshots."""
    snapshots_df = read_input(spark, args, SNAPSHOT_COLUMNS)
    print_export_summary(
        monthly.export_monthly_control(
            snapshots_df, get_destination(args), args.written_off
        )
    )


def _export_logins(spark: SparkSession, args: Namespace) -> None:
    """Export first clock-ins and last clock-outs from the time clock log."""
    logins_df = read_input(spark, args, agents.TIME_CLOCK_INPUT, ",", keep_others=True)
    print_export_summary(agents.export_logins(logins_df, get_destination(args)))


def _export_tagged_calls(spark: SparkSession, args: Namespace) -> None:
    """Export product calls from the dialer log, tagged as effective or ineffective."""
    call_log_df = read_input(spark, args, calls.TAGGING_INPUT, ",", keep_others=True)
    print_export_summary(calls.export_tagged_calls(call_log_df, get_destination(args)))


def _export_payments(spark: SparkSession, args: Namespace) -> None:
    """Read a directory of payment files recursively and write one export per feed."""
    print_export_summary(
        *feeds.export_by_feed(
            feeds.read_payment_files(spark, args.input), get_destination(args)
        )
    )


def _merge_exports(spark: SparkSession, args: Namespace) -> None:
    """Merge a directory of previous exports into a common format, quarantining malformed lines."""
    print_export_summary(
        *earlier_exports.export_merged(
            read_lines(spark, args.input, [".csv"]), get_destination(args)
        )
    )


def _export_account_flags(spark: SparkSession, args: Namespace) -> None:
    """Export seven columns of account flags from a directory of space-separated extracts."""
    print_export_summary(
        marks.export_account_flags(read_lines(spark, args.input), get_destination(args))
    )
