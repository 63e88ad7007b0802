"""Command-line interface. See ``python -m marketloom --help``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from marketloom.jobs import all_jobs
from marketloom.plans.ingestion.batch import load_landed_feeds
from marketloom.plans.ingestion.feeds import FEEDS_BY_NAME
from marketloom.session import build_session
from marketloom.sources.catalog import run_query, run_statements
from marketloom.sources.warehouse import Warehouse
from marketloom.streaming.arrivals import FileStream
from marketloom.streaming.bars import start_latest_quotes, start_monthly_bars
from marketloom.streaming.filings import start_filing_index
from marketloom.streaming.responses import (
    start_feed_health,
    start_ingestion,
    start_json_ingestion,
)

_STREAMS = {
    "ingestion": start_ingestion,
    "json_ingestion": start_json_ingestion,
    "feed_health": start_feed_health,
    "monthly_bars": start_monthly_bars,
    "latest_quotes": start_latest_quotes,
    "filing_index": start_filing_index,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the command-line arguments."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("marketloom").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    arguments.action(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="marketloom", description="Market data and filings on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    job_options = argparse.ArgumentParser(add_help=False)
    sql_options = argparse.ArgumentParser(add_help=False)
    for parent in (job_options, sql_options):
        parent.add_argument(
            "--data-dir",
            required=parent is job_options,
            help="the folder of the input tables",
        )
        parent.add_argument(
            "--output-dir",
            help="the warehouse folder, which holds the published tables",
        )
        parent.add_argument(
            "--set",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a value, as JSON or text",
        )
    result_options = argparse.ArgumentParser(add_help=False)
    result_options.add_argument(
        "--result-dir",
        help="write all result rows to this new folder, instead of showing some",
    )
    warehouse_options = argparse.ArgumentParser(add_help=False)
    warehouse_options.add_argument(
        "--output-dir", required=True, help="the warehouse folder"
    )

    add_command("list", _list_jobs)
    run = add_command("run", _run_job, job_options, result_options)
    run.add_argument("job", choices=list(all_jobs()), metavar="JOB")

    load = add_command("load", _load_feeds, warehouse_options, result_options)
    load.add_argument("--landing-dir", required=True)
    load.add_argument(
        "--feeds", nargs="+", choices=list(FEEDS_BY_NAME), default=list(FEEDS_BY_NAME)
    )
    load.add_argument(
        "--stored-dir",
        help="the folder of the stored tables that new raw tables start from",
    )

    watch = add_command("watch", _run_stream, warehouse_options)
    watch.add_argument("stream", choices=list(_STREAMS))
    watch.add_argument("--landing-dir", required=True)
    watch.add_argument(
        "--checkpoint-dir", required=True, help="where the stream saves its progress"
    )
    watch.add_argument(
        "--interval",
        help="keep running at an interval such as '1 minute', instead of stopping",
    )

    query = add_command("query", _run_query, sql_options, result_options)
    execute = add_command("execute", _execute_statements, sql_options)
    query.add_argument("sql")
    execute.add_argument("statements", nargs="+")
    execute.add_argument("--database", help="the database of unqualified table names")
    return parser


def _parse_setting(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    for parse in (json.loads, date.fromisoformat):
        try:
            return name, parse(value)
        except ValueError:
            continue
    return name, value


def _output_result(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.result_dir:
        df.write.parquet(arguments.result_dir)
    else:
        df.show(truncate=40)


def _list_jobs(_: argparse.Namespace) -> None:
    """List the jobs."""
    for name, job in all_jobs().items():
        print(f"{name:31} {inspect.getdoc(job).splitlines()[0].replace('``', '')}")


def _run_job(arguments: argparse.Namespace) -> None:
    """Run one job over the input tables."""
    job = all_jobs()[arguments.job]
    options = dict(arguments.set)
    if arguments.output_dir:
        options["output_dir"] = arguments.output_dir
    parameters = inspect.signature(job).parameters
    accepted = list(parameters)[2:]
    if unknown := sorted(options.keys() - accepted):
        raise SystemExit(
            f"{arguments.job} doesn't take {', '.join(unknown)}; it takes: {', '.join(accepted) or '-'}"
        )
    for name, value in options.items():
        if parameters[name].annotation in (
            Sequence[str],
            Sequence[str] | None,
        ) and not isinstance(value, list):
            options[name] = str(value).split(",")
    _output_result(job(build_session(), arguments.data_dir, **options), arguments)


def _load_feeds(arguments: argparse.Namespace) -> None:
    """Load feeds from a landing folder of JSON lines."""
    dirs = (arguments.landing_dir, arguments.output_dir)
    _output_result(
        load_landed_feeds(
            build_session(), *dirs, arguments.feeds, arguments.stored_dir
        ),
        arguments,
    )


def _run_stream(arguments: argparse.Namespace) -> None:
    """Keep tables up to date from the files that arrive in a landing folder."""
    spark = build_session()
    stream = FileStream(
        spark,
        arguments.landing_dir,
        arguments.checkpoint_dir,
        interval=arguments.interval,
    )
    _STREAMS[arguments.stream](
        stream, Warehouse(spark, arguments.output_dir)
    ).awaitTermination()


def _run_query(arguments: argparse.Namespace) -> None:
    """Run a SQL query over the input and the published tables; --set fills its :name markers."""
    parameters = dict(arguments.set)
    _output_result(
        run_query(
            build_session(),
            arguments.data_dir,
            arguments.sql,
            parameters,
            arguments.output_dir,
        ),
        arguments,
    )


def _execute_statements(arguments: argparse.Namespace) -> None:
    """Run SQL statements in order, stopping at the first that fails."""
    script_args = (arguments.statements, arguments.database, dict(arguments.set))
    run_statements(
        build_session(), arguments.data_dir, *script_args, arguments.output_dir
    )
