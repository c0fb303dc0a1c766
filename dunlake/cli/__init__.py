"""Run debt-collection jobs: export contact lists, ingest source files, and maintain and query stored tables."""

import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.errors import AnalysisException

from dunlake.cli import exports, runs, tables
from dunlake.cli.options import setting
from dunlake.session import get_or_create_session


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each command sets ``run`` to a handler that takes the session and parsed arguments."""
    parser = ArgumentParser(prog="dunlake", description=__doc__)
    parser.add_argument(
        "--conf",
        type=setting,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (exports, runs, tables):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. If it rejects its arguments or inputs, print a one-line error and return exit status 1."""
    args = build_parser().parse_args(argv)
    try:
        args.run(get_or_create_session(dict(args.conf)), args)
    except (ValueError, FileExistsError, FileNotFoundError) as exc:
        print(f"dunlake: {exc}", file=sys.stderr)
        return 1
    except AnalysisException as exc:
        if exc.getCondition() not in (
            "PATH_NOT_FOUND",
            "PATH_ALREADY_EXISTS",
            "UNABLE_TO_INFER_SCHEMA",
        ):
            raise
        print(f"dunlake: {exc.getMessage()}", file=sys.stderr)
        return 1
    return 0
