"""Commands that ingest files into input tables, query those tables and update stored tables from them."""

import inspect
from argparse import ArgumentParser, Namespace
from datetime import date, datetime
from functools import partial
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, zeroifnull

from dunlake.catalog import Query, get_all_queries
from dunlake.cli import options
from dunlake.plans.campaigns.ivr import build_ivr_list
from dunlake.plans.history import master
from dunlake.plans.landing import LANDED_TABLES, land
from dunlake.plans.models import answering, propensity
from dunlake.plans.models.logistic import LogisticModel
from dunlake.plans.payments import ledger
from dunlake.sources.store import TableStore
from dunlake.sources.tables import validate_table_schemas, read_table

# Maps each batch-loaded stored table to its source table and load function.
_LOADS = {
    "ledger": ("payment_feeds", ledger.load_files),
    "master": ("assignment_snapshots", master.load_master),
    "history": ("assignment_snapshots", master.load_history),
}
_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def add_commands(subparsers: Any) -> None:
    """Register the ``land``, ``query``, ``load``, ``score`` and ``unused`` commands."""
    land_parser = _add_tables_option(
        options.add_command(subparsers, "land", _ingest_files)
    )
    land_parser.add_argument("table", choices=LANDED_TABLES)
    options.add_input(land_parser)
    options.add_encoding_option(land_parser)

    queries = subparsers.add_parser(
        "query", help="Run a report, model or continuous job over the tables."
    )
    queries = queries.add_subparsers(required=True, metavar="NAME")
    for name, query in get_all_queries().items():
        parser = _add_tables_option(
            options.add_command(
                queries, name, partial(_run_query, query), query.__doc__
            )
        )
        options.add_output_options(parser)
        for param in _get_query_parameters(query):
            flag = f"--{param.name.replace('_', '-')}"
            parse_value = _PARSERS.get(param.annotation, str)
            default = datetime.now() if param.name == "run_time" else param.default
            parser.add_argument(
                flag, type=parse_value, default=default, help="default %(default)s"
            )

    load_parser = _add_store_option(
        _add_tables_option(options.add_command(subparsers, "load", _merge_landed_files))
    )
    load_parser.add_argument("stored_table", choices=list(_LOADS))
    load_parser.add_argument(
        "--after-row",
        type=int,
        metavar="ROW_ID",
        help="skip the rows up to here, as loaded before",
    )

    score_parser = _add_store_option(
        _add_tables_option(options.add_command(subparsers, "score", _run_scoring))
    )
    score_parser.add_argument("subject", choices=["leads", "accounts"])
    score_parser.add_argument(
        "--at",
        type=datetime.fromisoformat,
        default=datetime.now(),
        metavar="TIME",
        help="default now",
    )
    options.add_output_options(score_parser)

    _add_store_option(options.add_command(subparsers, "unused", _list_unused_folders))


def _add_tables_option(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--tables", required=True, metavar="DIR", help="the folder of input tables"
    )
    return parser


def _add_store_option(parser: ArgumentParser) -> ArgumentParser:
    parser.add_argument(
        "--store-dir", required=True, metavar="DIR", help="the folder of stored tables"
    )
    return parser


def _get_query_parameters(query: Query) -> list[inspect.Parameter]:
    """Return a query's parameters, excluding the Spark session and data directory."""
    return list(inspect.signature(query).parameters.values())[2:]


def _ingest_files(spark: SparkSession, args: Namespace) -> None:
    """Ingest source files into an input table."""
    print(
        f"{land(spark, args.table, args.input, args.tables, args.encoding)}\t{args.table}"
    )


def _run_query(query: Query, spark: SparkSession, args: Namespace) -> None:
    validate_table_schemas(spark, args.tables)
    query_kwargs = {
        param.name: getattr(args, param.name) for param in _get_query_parameters(query)
    }
    options.output_result(query(spark, args.tables, **query_kwargs), args)


def _merge_landed_files(spark: SparkSession, args: Namespace) -> None:
    """Merge ingested files into the payment ledger, the account master or the account history."""
    validate_table_schemas(spark, args.tables)
    source_table, load_fn = _LOADS[args.stored_table]
    source_df = read_table(spark, args.tables, source_table)
    new_rows_df = (
        source_df
        if args.after_row is None
        else source_df.filter(col("row_id") > args.after_row)
    )
    load_fn(TableStore(spark, args.store_dir), new_rows_df)
    print(
        f"loaded up to row {source_df.select(zeroifnull(F.max('row_id'))).first()[0]}"
    )


def _run_scoring(spark: SparkSession, args: Namespace) -> None:
    """Score dialer leads or a day's assigned accounts with a saved model."""
    validate_table_schemas(spark, args.tables)
    store = TableStore(spark, args.store_dir)
    read_input_table = partial(read_table, spark, args.tables)
    if args.subject == "leads":
        model = LogisticModel.load(store, answering.MODEL_NAME)
        leads_df = build_ivr_list(read_input_table("portfolio"))
        scored_df = answering.score_leads(
            model,
            leads_df,
            read_input_table("call_results"),
            args.at.date(),
            args.at.hour,
        )
    else:
        input_dfs = (
            read_input_table("assignment_snapshots"),
            read_input_table("call_results"),
            ledger.build_ledger(read_input_table("payment_feeds")),
        )
        scored_df = propensity.score_accounts(
            LogisticModel.load(store, propensity.MODEL), *input_dfs, args.at.date()
        )
    options.output_result(scored_df, args)


def _list_unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the table store directories that are safe to delete while no job is using the store."""
    for folder in TableStore(spark, args.store_dir).unused_folders():
        print(folder)
