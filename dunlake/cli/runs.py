"""Commands for daily operations: record counts, campaign previews and forms, morning exports and contact planning."""

from argparse import Namespace
from typing import Any

from pyspark.sql import SparkSession

from dunlake.cli import options
from dunlake.plans.archive.counts import count_records
from dunlake.plans.campaigns import forms, summary
from dunlake.plans.campaigns.eligibility import CampaignSpec, DateFilters
from dunlake.plans.campaigns.wordings import load_templates
from dunlake.plans.morning.run import (
    STEPS,
    MorningInputs,
    read_completed_steps,
    run_morning,
)
from dunlake.plans.outreach.daily_plan import Logs, export_daily_plan, build_daily_plan
from dunlake.rules import Channel
from dunlake.schemas import PORTFOLIO_COLUMNS, RAW_COLUMNS
from dunlake.sources.delimited import read_delivery
from dunlake.sources.lines import read_lines
from dunlake.sources.tables import validate_table_schemas, read_table


def add_commands(subparsers: Any) -> None:
    """Register the ``count``, ``preview``, ``form``, ``forms``, ``morning`` and ``plan`` commands."""
    count_parser = options.add_command(subparsers, "count", _run_record_count)
    options.add_input(count_parser)
    options.add_output_options(count_parser)

    preview_parser = options.add_command(subparsers, "preview", _preview_campaign)
    preview_parser.add_argument("channel", type=str.upper, choices=list(Channel))
    options.add_input(preview_parser)
    options.add_format(preview_parser)
    options.add_campaign_choices(preview_parser)

    form_parser = options.add_command(subparsers, "form", _run_campaign_form)
    options.add_input(form_parser)
    options.add_destination(form_parser, files=False)
    options.add_templates(form_parser)
    for single_value_flag in (
        "--channel",
        "--benefits",
        "--phone-kind",
        "--min-amount",
        "--max-amount",
    ):
        form_parser.add_argument(single_value_flag)
    for multi_value_flag in ("--stages", "--origins"):
        form_parser.add_argument(multi_value_flag, nargs="*")
    form_parser.add_argument("--files", dest="n_files", type=int, metavar="N")

    all_forms_parser = options.add_command(subparsers, "forms", _run_campaign_forms)
    all_forms_parser.add_argument("--tables", required=True, metavar="DIR")
    options.add_destination(all_forms_parser, files=False)
    options.add_output_options(all_forms_parser)

    morning_parser = options.add_command(subparsers, "morning", _run_daily_exports)
    morning_parser.add_argument(
        "--assignment", required=True, metavar="PATH", help="the creditor's file"
    )
    morning_parser.add_argument(
        "--portfolio", required=True, metavar="PATH", help="the agency's export"
    )
    morning_parser.add_argument(
        "--history", required=True, metavar="DIR", help="its earlier exports"
    )
    morning_parser.add_argument("--stop-after", choices=list(STEPS))
    options.add_encoding_option(morning_parser)
    options.add_destination(morning_parser)
    options.add_templates(morning_parser)
    options.add_bad_records_option(morning_parser)

    plan_parser = options.add_command(subparsers, "plan", _run_contact_plan)
    plan_parser.add_argument("--tables", required=True, metavar="DIR")
    plan_parser.add_argument(
        "--preview",
        action="store_true",
        help="print the number of persons by channel; write nothing",
    )
    options.add_destination(plan_parser)

    for parser in (form_parser, all_forms_parser):
        options.add_date_options(parser)
    for parser in (morning_parser, plan_parser):
        options.add_campaign_choices(parser)
    for parser in (form_parser, all_forms_parser, morning_parser, plan_parser):
        options.add_message_options(parser)


def _run_record_count(spark: SparkSession, args: Namespace) -> None:
    """Report the record count and encoding of each file."""
    options.output_result(
        count_records(read_lines(spark, args.input)).orderBy("file_path"), args
    )


def _preview_campaign(spark: SparkSession, args: Namespace) -> None:
    """Show a campaign's size by stage and origin without exporting it."""
    portfolio_df, spec = options.load_campaign_inputs(spark, args, args.channel)
    pivoted_df = summary.pivot_to_grids(
        summary.summarize_campaign(portfolio_df, args.channel, spec)
    )
    summary.sort_grids(pivoted_df).show(100, truncate=False)


def _run_campaign_form(spark: SparkSession, args: Namespace) -> None:
    """Validate a submitted campaign form and export its lists if it is valid."""
    form = options.build_spec_from_args(args, forms.CampaignForm)
    date_filters = options.build_spec_from_args(args, DateFilters)
    message_options = options.get_message_options(args, options.templates(spark, args))
    result = forms.run_form(
        spark, args.input, args.out, args.run_time, form, message_options, date_filters
    )
    if result.verdict != forms.OK:
        raise ValueError(f"The form was refused: {result.verdict}")
    options.print_export_summary(*result.exports)


def _run_campaign_forms(spark: SparkSession, args: Namespace) -> None:
    """Run all forms in the campaign_requests table and report each one's validation status and size."""
    validate_table_schemas(spark, args.tables)
    requests_df, portfolio_df = (
        read_table(spark, args.tables, name)
        for name in ("campaign_requests", "portfolio")
    )
    message_options = options.get_message_options(
        args, load_templates(read_table(spark, args.tables, "sms_templates"))
    )
    date_filters = options.build_spec_from_args(args, DateFilters)
    report_df = forms.run_forms(
        requests_df,
        portfolio_df,
        args.out,
        args.run_time,
        message_options,
        date_filters,
    )
    options.output_result(report_df.sort("request_id"), args)


def _run_daily_exports(spark: SparkSession, args: Namespace) -> None:
    """Run the seven daily exports. To resume an interrupted run, pass the same --run-time."""
    inputs = MorningInputs(
        raw=read_delivery(
            spark, args.assignment, RAW_COLUMNS, **options.get_read_options(args)
        ),
        portfolio=read_delivery(
            spark,
            args.portfolio,
            PORTFOLIO_COLUMNS,
            keep_others=True,
            **options.get_read_options(args),
        ),
        history=read_lines(spark, args.history, [".csv"]),
        options=options.get_message_options(args, options.templates(spark, args)),
        spec=options.build_spec_from_args(args, CampaignSpec),
    )
    run_morning(inputs, options.get_destination(args), args.stop_after)
    read_completed_steps(spark, options.get_destination(args)).drop("paths").orderBy(
        "step_no"
    ).show()


def _run_contact_plan(spark: SparkSession, args: Namespace) -> None:
    """Select one contact per person across all four channels and export the contacts for each channel."""
    validate_table_schemas(spark, args.tables)
    portfolio_df = read_table(spark, args.tables, "portfolio")
    logs = Logs.from_tables(spark, args.tables)
    message_options = options.get_message_options(
        args, load_templates(read_table(spark, args.tables, "sms_templates"))
    )
    spec = options.build_spec_from_args(args, CampaignSpec)
    if args.preview:
        build_daily_plan(
            portfolio_df, logs, args.run_time.date(), spec, message_options
        ).groupBy("channel").count().show()
    else:
        options.print_export_summary(
            *export_daily_plan(
                portfolio_df, logs, options.get_destination(args), spec, message_options
            )
        )
