"""Command-line interface to run the nightly refresh, a quote request, or any job by name."""

import inspect
import json
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pricepact.functions.dates import checked_day
from pricepact.plans.insights import queries as insights
from pricepact.plans.models import queries as models
from pricepact.plans.nightly import queries as nightly
from pricepact.plans.nightly.tables import LiveTables, open_tables
from pricepact.plans.quotes import queries as quotes
from pricepact.plans.quotes.reports import generate_reports
from pricepact.plans.quotes.requests import OK, Requests, Submission
from pricepact.rules import HOME_ORGANIZATION
from pricepact.session import build_session
from pricepact.sources.csv_files import with_lookup_files
from pricepact.sources.extracts import Extracts
from pricepact.sources.publishing import NotPublished, TableStore
from pricepact.streaming import queries as streams
from pricepact.streaming.runner import open_stream

EXIT_REJECTED, EXIT_NOT_PUBLISHED = 3, 4


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. Each takes a Spark session and the extracts directory."""
    return {
        name: job
        for module in (nightly, quotes, insights, models, streams)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_job_options(job: Callable[..., DataFrame]) -> dict[str, inspect.Parameter]:
    """Return the job's optional parameters, including those it forwards."""
    funcs = [open_tables, job]
    if job.__module__ == streams.__name__:
        funcs.append(open_stream)
    param_lists = (inspect.signature(func).parameters.values() for func in funcs)
    return {
        p.name: p for params in param_lists for p in params if p.default is not p.empty
    }


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit code."""
    parser = _parser()
    args = parser.parse_args(arguments)
    if args.command == "run":
        job_options = get_job_options(get_jobs()[args.job])
        if unknown := sorted(_get_run_options(args).keys() - job_options):
            parser.error(
                f"{args.job} takes no {unknown[0]}; it takes {', '.join(sorted(job_options))}"
            )
    if args.command == "list":
        for name, job in get_jobs().items():
            print(f"{name:32}{job.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pricepact").setLevel(logging.INFO)
    try:
        spark = spark or build_session(
            f"pricepact {args.command}", _get_spark_conf(args)
        )
        return args.handler(spark, args)
    except NotPublished as error:
        print(f"{error}; run the refresh first", file=sys.stderr)
        return EXIT_NOT_PUBLISHED


def _refresh(spark: SparkSession, given: Namespace) -> int:
    table_sizes = nightly.nightly_refresh(
        spark,
        given.input,
        output_dir=given.output,
        catalog_table=given.catalog_table,
        view_database=given.views,
        rebuild=given.rebuild,
        **_get_table_options(given),
    )
    _print_rows(table_sizes)
    return 0


def _quote(spark: SparkSession, given: Namespace) -> int:
    submission = Submission(*(getattr(given, name) for name in Submission._fields))
    code_texts = with_lookup_files(
        Extracts(spark, given.input)["code_texts"], dict(given.lookup)
    )
    requests = Requests.from_submission(spark, submission)
    tables = LiveTables(TableStore(spark, given.published), given.organization)
    rows = _print_rows(generate_reports(requests, tables, code_texts, given.output))
    return 0 if all(row["status"] == OK for row in rows) else EXIT_REJECTED


def _load(spark: SparkSession, given: Namespace) -> int:
    _print_rows(nightly.erp_catalog_load(spark, given.input, given.database))
    return 0


def _run(spark: SparkSession, given: Namespace) -> int:
    result = get_jobs()[given.job](spark, given.input, **_get_run_options(given))
    if given.result:
        result.write.parquet(given.result)
    else:
        result.show()
    return 0


def _get_spark_conf(given: Namespace) -> dict[str, str]:
    catalog_conf = (
        {"spark.sql.catalogImplementation": given.catalog} if given.catalog else {}
    )
    return catalog_conf | dict(given.conf)


def _get_run_options(given: Namespace) -> dict:
    job_options = get_job_options(get_jobs()[given.job])
    dirs = {"published_dir": given.published, "output_dir": given.output}
    overrides = {
        name: _cast_option_value(value, job_options.get(name))
        for name, value in given.option
    }
    return (
        _get_table_options(given)
        | overrides
        | {name: path for name, path in dirs.items() if path}
    )


def _get_table_options(given: Namespace) -> dict:
    return {
        "run_day": given.run_day,
        "organization": given.organization,
        "text_files": dict(given.texts),
        "conditions_dir": given.conditions,
    }


def _print_rows(summary: DataFrame) -> list:
    """Collect a small summary DataFrame, print it as JSON Lines and return the rows."""
    rows = summary.collect()
    for row in rows:
        print(json.dumps(row.asDict()))
    return rows


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _cast_option_value(
    value: str, parameter: inspect.Parameter | None
) -> str | int | bool:
    """Cast the value to the type of the parameter's default, so YYYYMMDD dates stay strings."""
    target_type = type(parameter.default) if parameter else str
    return (
        value == "true"
        if target_type is bool
        else int(value) if target_type is int else value
    )


def _parser() -> ArgumentParser:
    kv_kwargs = {"type": _pair, "action": "append", "default": []}
    source = ArgumentParser(add_help=False)
    source.add_argument(
        "--input", required=True, help="FOLDER, catalog:DATABASE or erp:DATABASE"
    )
    source.add_argument(
        "--organization", default=HOME_ORGANIZATION, help="sales organization"
    )
    source.add_argument(
        "--catalog", choices=("hive", "in-memory"), help="hive outlasts the job"
    )
    source.add_argument(
        "--conf", **kv_kwargs, metavar="KEY=VALUE", help="any Spark setting"
    )
    tables = ArgumentParser(add_help=False, parents=[source])
    today = f"{date.today():%Y%m%d}"
    tables.add_argument(
        "--run-day", type=checked_day, default=today, help="YYYYMMDD; else today"
    )
    tables.add_argument(
        "--texts", **kv_kwargs, metavar="KIND=CSV", help="codes and descriptions"
    )
    tables.add_argument(
        "--conditions", help="folder of the nine separate condition tables"
    )

    parser = ArgumentParser(prog="pricepact", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name all jobs")

    refresh = commands.add_parser(
        "refresh", parents=[tables], help="publish the nightly tables"
    )
    refresh.add_argument(
        "--output", required=True, help="folder of the published tables"
    )
    refresh.add_argument(
        "--catalog-table", help="managed table for the invoice extract"
    )
    refresh.add_argument(
        "--views", metavar="DATABASE", help="keep a view of each table there"
    )
    refresh.add_argument(
        "--rebuild", action="store_true", help="redo tables done for this day"
    )
    refresh.set_defaults(handler=_refresh)

    quote = commands.add_parser("quote", parents=[source], help="answer one request")
    for name in Submission._fields:
        quote.add_argument(name)
    quote.add_argument(
        "--published", required=True, help="folder of the published tables"
    )
    quote.add_argument("--output", required=True, help="folder for the reports")
    quote.add_argument(
        "--lookup", **kv_kwargs, metavar="KIND=CSV", help="names and values of a code"
    )
    quote.set_defaults(handler=_quote)

    load = commands.add_parser(
        "load", parents=[source], help="fill a database with the ERP tables"
    )
    load.add_argument(
        "--database", required=True, help="NAME or CATALOG.NAME; created if missing"
    )
    load.set_defaults(handler=_load)

    run = commands.add_parser("run", parents=[tables], help="run any job of the list")
    run.add_argument("job", choices=get_jobs(), metavar="JOB")
    run.add_argument(
        "--published", help="folder of published tables to read instead of building"
    )
    run.add_argument(
        "--output", help="folder for the job's own tables, reports or stream state"
    )
    run.add_argument(
        "--option", **kv_kwargs, metavar="NAME=VALUE", help="an argument of the job"
    )
    run.add_argument(
        "--result", help="new Parquet folder for the result; else it is shown"
    )
    run.set_defaults(handler=_run)
    return parser
