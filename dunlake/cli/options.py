"""Shared CLI options and helpers for interpreting them."""

import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from dunlake.functions.messages import Template
from dunlake.operators.records import LATIN_1, UTF_8
from dunlake.plans.campaigns.channels import CHANNEL_INPUT, MessageOptions
from dunlake.plans.campaigns.eligibility import CampaignSpec
from dunlake.plans.campaigns.wordings import DEFAULT_TEMPLATES, load_templates
from dunlake.rules import ORIGINS, STAGES, Channel, Discount, PhoneKind
from dunlake.sources.delimited import (
    describe_extra_fields,
    read_delivery,
    scan_delimited,
)
from dunlake.sources.exports import Destination, ExportResult, csv_writer

Spec = TypeVar("Spec")


def add_command(
    subparsers: Any, name: str, handler: Callable[..., Any], summary: str | None = None
) -> ArgumentParser:
    """Register a subcommand, using the first line of ``summary`` or the handler's docstring as its help text."""
    description = summary or handler.__doc__
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(run=handler)
    return parser


def setting(text: str) -> tuple[str, str]:
    """Parse a ``KEY=VALUE`` argument into a (key, value) tuple."""
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def add_input(parser: ArgumentParser) -> None:
    """Add the argument for the input file or directory."""
    parser.add_argument("input", help="a delivered file, or a folder of them")


def add_format(parser: ArgumentParser) -> None:
    """Add read options for delimited files that share a fixed header."""
    parser.add_argument(
        "--separator", help="field separator, if not the one usual for this input"
    )
    add_encoding_option(parser)
    add_bad_records_option(parser)


def add_bad_records_option(parser: ArgumentParser) -> None:
    """Add the option to quarantine lines with extra fields instead of failing the job."""
    parser.add_argument(
        "--set-aside",
        metavar="DIR",
        help="add lines with surplus fields to this folder and go on",
    )


def add_encoding_option(parser: ArgumentParser) -> None:
    """Add the option for the character encoding of input files."""
    parser.add_argument(
        "--encoding", choices=[UTF_8, LATIN_1], help="detected if not given"
    )


def add_destination(parser: ArgumentParser, files: bool = True) -> None:
    """Add the export destination options."""
    parser.add_argument(
        "--out",
        required=True,
        metavar="DIR",
        help="each export gets a folder below this one",
    )
    now = datetime.now().replace(second=0, microsecond=0)
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=now,
        help="stamps the folders; default now",
    )
    if files:
        parser.add_argument(
            "--files",
            type=int,
            metavar="N",
            help="files per export; by default as many as needed",
        )


def add_templates(parser: ArgumentParser) -> None:
    """Add the option for a file of custom message templates."""
    parser.add_argument(
        "--templates", metavar="FILE", help="template_name;service_text;device_text"
    )


def add_message_options(parser: ArgumentParser) -> None:
    """Add the SMS and email options other than templates."""
    parser.add_argument(
        "--flash",
        action="store_true",
        help="text messages that open on the screen by themselves",
    )
    parser.add_argument(
        "--placeholders",
        nargs="+",
        default=(),
        metavar="TEXT",
        help="texts that rule an address out",
    )


def add_date_options(parser: Any) -> None:
    """Add an option for each ``DateFilters`` field."""
    parser.add_argument("--due-on", type=date.fromisoformat, metavar="DAY")
    parser.add_argument("--assigned-before", type=date.fromisoformat, metavar="DAY")


def add_campaign_choices(parser: ArgumentParser) -> None:
    """Add an option for each ``CampaignSpec`` field."""
    group = parser.add_argument_group(
        "audience", "Each choice that is left out keeps all collectable accounts."
    )
    group.add_argument(
        "--stages",
        nargs="+",
        type=str.lower,
        choices=STAGES,
        metavar="STAGE",
        help="%(choices)s",
    )
    group.add_argument(
        "--origins",
        nargs="+",
        type=str.upper,
        choices=ORIGINS,
        metavar="ORIGIN",
        help="%(choices)s",
    )
    group.add_argument("--discount", type=Discount, choices=list(Discount))
    group.add_argument(
        "--phone-kind",
        type=PhoneKind,
        choices=list(PhoneKind),
        help="voice channels only",
    )
    group.add_argument(
        "--min-amount", type=int, metavar="PESOS", help="lowest balance before discount"
    )
    group.add_argument(
        "--max-amount",
        type=int,
        metavar="PESOS",
        help="highest balance before discount",
    )
    add_date_options(group)
    group.add_argument("--plan")
    group.add_argument(
        "--own-line-only",
        action="store_true",
        help="reach mobile accounts on their own line only",
    )


def add_output_options(parser: ArgumentParser) -> None:
    """Add options to save or print a command's result."""
    parser.add_argument(
        "--save", metavar="PATH", help="write all rows to this new Parquet folder"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="N",
        help="otherwise print this many; default 20",
    )


def build_spec_from_args(args: Namespace, spec_cls: type[Spec]) -> Spec:
    """Build a dataclass from the arguments matching its field names. Unset arguments use the field defaults."""
    field_values = {field.name: getattr(args, field.name) for field in fields(spec_cls)}
    return spec_cls(
        **{name: value for name, value in field_values.items() if value is not None}
    )


def read_input(
    spark: SparkSession,
    args: Namespace,
    required_columns: Sequence[str] = (),
    separator: str = ";",
    keep_others: bool = False,
) -> DataFrame:
    """Read the command's delimited input into a DataFrame."""
    separator = args.separator or separator
    return read_delivery(
        spark,
        args.input,
        required_columns,
        separator,
        keep_others=keep_others,
        **get_read_options(args),
    )


def get_read_options(args: Namespace) -> dict[str, Any]:
    """Return the ``read_delivery`` keyword arguments for the encoding and for handling lines with extra fields."""

    def quarantine_records(bad_records_df: DataFrame) -> None:
        csv_writer(bad_records_df, ",").mode("append").save(args.set_aside)
        print(
            f"dunlake: set aside in {args.set_aside}: {describe_extra_fields(bad_records_df)}",
            file=sys.stderr,
        )

    return {
        "encoding": args.encoding,
        "set_aside": quarantine_records if args.set_aside else None,
    }


def load_campaign_inputs(
    spark: SparkSession, args: Namespace, channel: Channel
) -> tuple[DataFrame, CampaignSpec]:
    """Return the portfolio columns required by the channel and audience filters, along with the campaign spec."""
    spec = build_spec_from_args(args, CampaignSpec)
    return read_input(spark, args, (*CHANNEL_INPUT[channel], *spec.input_columns)), spec


def get_destination(args: Namespace) -> Destination:
    """Build the export destination from the parsed arguments."""
    return Destination(args.out, args.run_time, args.files)


def templates(spark: SparkSession, args: Namespace) -> Sequence[Template]:
    """Load message templates from ``--templates``, or return the defaults if it is not set."""
    return (
        load_templates(scan_delimited(spark, args.templates))
        if args.templates
        else DEFAULT_TEMPLATES
    )


def get_message_options(
    args: Namespace, message_templates: Sequence[Template]
) -> MessageOptions:
    """Build the SMS and email options from the parsed arguments and templates."""
    return MessageOptions(message_templates, args.flash, args.placeholders)


def output_result(df: DataFrame, args: Namespace) -> None:
    """Write the result to Parquet if ``--save`` is set; otherwise print it."""
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(args.show, truncate=False)


def print_export_summary(*exports: ExportResult) -> None:
    """Print one line per export with its row count and output path."""
    for export in exports:
        print(f"{export.n_rows}\t{export.path}")
