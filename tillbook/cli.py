"""Command-line interface. See ``python -m tillbook --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.end_to_end import run_end_to_end
from tillbook.jobs.layouts import compact_tables
from tillbook.jobs.report_pack import sort_for_display
from tillbook.plans.sql_functions import register_sql_functions
from tillbook.plans.views import register_views
from tillbook.registry import find_queries
from tillbook.schema import ANALYSIS_DATE, STORED_TABLES
from tillbook.session import build_session
from tillbook.sources.csv_reports import write_report
from tillbook.sources.warehouse import Warehouse


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    return options.command(spark or build_session(), options)


def _run_command(spark: SparkSession, options: argparse.Namespace) -> int:
    log_df = run_end_to_end(
        spark, options.input, output_dir=options.output, as_of=options.as_of
    )
    log_df.show(log_df.count(), truncate=False)
    for name, export_dir in sorted(Warehouse(spark, options.output).exports.items()):
        print(f"{name}: {export_dir}")
    return 0 if log_df.where("status = 'FAIL'").isEmpty() else 1


def _query_command(spark: SparkSession, options: argparse.Namespace) -> int:
    parameters = {
        parameter.name: getattr(options, parameter.name)
        for parameter in _get_query_parameters(options.query)
    }
    return _output_result(
        sort_for_display(
            options.query, options.query(spark, options.input, **parameters)
        ),
        options,
    )


def _sql_command(spark: SparkSession, options: argparse.Namespace) -> int:
    tables = Warehouse(spark, options.input)
    for name in STORED_TABLES:
        tables.read(name).createOrReplaceTempView(name)
    register_views(spark, tables, as_of=options.as_of)
    register_sql_functions(spark, tables)
    return _output_result(spark.sql(options.statement), options)


def _compact_command(spark: SparkSession, options: argparse.Namespace) -> int:
    for name in compact_tables(spark, options.output):
        print(f"compacted {name}")
    for path in Warehouse(spark, options.output).superseded_paths():
        print(f"superseded {path}")
    return 0


def _output_result(df: DataFrame, options: argparse.Namespace) -> int:
    if options.csv:
        write_report(df, options.csv)
    elif options.parquet:
        df.write.parquet(options.parquet)
    else:
        df.show(options.show, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    input_parser, output_parser, as_of_parser, result_parser = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    input_parser.add_argument(
        "--input",
        required=True,
        help="folder of Parquet tables, or the output of an earlier job",
    )
    output_parser.add_argument(
        "--output", required=True, help="folder that the jobs publish their tables in"
    )
    as_of_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=ANALYSIS_DATE,
        help="default: %(default)s",
    )
    format_group = result_parser.add_mutually_exclusive_group()
    format_group.add_argument(
        "--show",
        type=int,
        default=40,
        metavar="ROWS",
        help="print this many rows (default: 40)",
    )
    format_group.add_argument(
        "--csv", metavar="FOLDER", help="write the whole result to a new folder as CSV"
    )
    format_group.add_argument(
        "--parquet",
        metavar="FOLDER",
        help="write the whole result to a new folder as Parquet",
    )

    parser = argparse.ArgumentParser(
        prog="tillbook", description="Order analytics and processing on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    run_parser = subparsers.add_parser(
        "run",
        parents=[input_parser, output_parser, as_of_parser],
        help="load, check and export the reports",
    )
    run_parser.set_defaults(command=_run_command)
    sql_parser = subparsers.add_parser(
        "sql",
        parents=[input_parser, as_of_parser, result_parser],
        help="run SQL on the tables and views",
    )
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(command=_sql_command)
    compact_parser = subparsers.add_parser(
        "compact",
        parents=[output_parser],
        help="fold patches in and list unused folders",
    )
    compact_parser.set_defaults(command=_compact_command)

    query_subparsers = subparsers.add_parser(
        "query", help="run one query or job"
    ).add_subparsers(required=True, metavar="NAME")
    for name, query in sorted(find_queries().items()):
        description = inspect.getdoc(query)
        summary = description.splitlines()[0].replace("%", "%%")
        query_parser = query_subparsers.add_parser(
            name,
            parents=[input_parser, result_parser],
            help=summary,
            description=description,
        )
        query_parser.set_defaults(command=_query_command, query=query)
        _add_parameters(query_parser, query)
    return parser


def _get_query_parameters(query: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    return list(inspect.signature(query, eval_str=True).parameters.values())[2:]


def _add_parameters(
    parser: argparse.ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    """Add a CLI option for each of the query's keyword parameters, using its annotated type."""
    for parameter in _get_query_parameters(query):
        arg_type = (*typing.get_args(parameter.annotation), parameter.annotation)[0]
        parser.add_argument(
            (
                "--output"
                if parameter.name == "output_dir"
                else f"--{parameter.name.replace('_', '-')}"
            ),
            dest=parameter.name,
            type=arg_type.fromisoformat if issubclass(arg_type, date) else arg_type,
            nargs="+" if typing.get_origin(parameter.annotation) is Sequence else None,
            default=parameter.default,
            help="default: %(default)s",
        )
