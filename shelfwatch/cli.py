"""Vendor catalog change reporting on Apache Spark."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

from shelfwatch import schemas
from shelfwatch.errors import InputError
from shelfwatch.feed.workbooks import REJECTED_FILES, ingest_workbooks
from shelfwatch.labels.classify import Labeller
from shelfwatch.labels.report import build_report
from shelfwatch.plans import backfill, daily
from shelfwatch.routing.configs import load_routes
from shelfwatch.routing.delivery import publish_store_report, read_store_report
from shelfwatch.session import build_session
from shelfwatch.settings import Settings
from shelfwatch.sources.database import ItemDatabase
from shelfwatch.sources.folders import list_files, stream_files, stream_table
from shelfwatch.sources.tables import Tables
from shelfwatch.storage.datasets import Dataset
from shelfwatch.streaming import history, items, mail, reports

# Packages that have a ``queries`` module.
_QUERY_PACKAGES = "catalog feed history labels mail matching models plans pricing routing sketches".split()
_STREAMS = "workbooks store-reports updates item-master prices item-state daily-counts mail".split()
_PARSERS = {date: date.fromisoformat, int: int, float: float, Sequence[str]: str.split}


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions in the ``queries`` modules, by name."""
    modules = [
        import_module(f"shelfwatch.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            options = "".join(f" [{option}]" for option in _get_query_options(query))
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}{options}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfwatch").setLevel(logging.INFO)
    spark = build_session(f"shelfwatch {args.command}", args.local)
    try:
        database = args.database and ItemDatabase.from_dict(
            json.loads(args.database.read_text())
        )
        args.run(
            Tables(spark, args.data, database, args.config_dir, args.state_dir), args
        )
    except InputError as error:
        print(f"shelfwatch: {error}", file=sys.stderr)
        return 1
    return 0


def _daily(tables: Tables, args: argparse.Namespace) -> None:
    resume = not args.fresh
    run = daily.run_daily(
        tables, args.run_date, args.config, args.output, _settings(args), resume
    )
    _print_run_summary(run)


def _trial(tables: Tables, args: argparse.Namespace) -> None:
    run = daily.run_on_folder(
        tables, args.input, args.run_date, args.config, args.output, _settings(args)
    )
    _print_run_summary(run)


def _print_run_summary(run: daily.Run) -> None:
    _print_preview("Unusable files", run.unusable_files())
    _print_preview("Routes without rows", run.empty_routes())
    _print_preview("Queued messages", run.summary())
    print(f"Outbox: {run.outbox_folder.uri}")


def _print_preview(title: str, df: DataFrame) -> None:
    """Print the row count and show the first rows."""
    row_count = df.count()
    print(f"{title}: {row_count}")
    if row_count:
        df.show(truncate=False)


def _ingest(tables: Tables, args: argparse.Namespace) -> None:
    feed = ingest_workbooks(
        list_files(tables.spark, args.input), args.output, args.feed_sheet
    )
    _print_preview(
        "Unusable files", Dataset(tables.spark, args.output).read(REJECTED_FILES)
    )
    print(f"wrote {feed.count()} feed rows to {args.output}")


def _routes(tables: Tables, args: argparse.Namespace) -> None:
    routes = load_routes(tables.routing_configs, args.output)
    print(f"wrote {routes.count()} routes to {args.output}")


def _publish(tables: Tables, args: argparse.Namespace) -> None:
    labeller = Labeller.of(tables, args.prefixes, tables.feed)
    report = build_report(tables.feed, labeller, args.run_date)
    publish_store_report(report, tables.stores, args.output)
    print(
        f"wrote {read_store_report(tables.spark, args.output).count()} rows to {args.output}"
    )


def _backfill(tables: Tables, args: argparse.Namespace) -> None:
    written_dates = backfill.backfill_reports(
        tables,
        args.first,
        args.last,
        args.output,
        args.id,
        args.days_per_scan,
        args.prefixes,
    )
    print(f"wrote {len(written_dates)} run dates to {args.output}")


def _follow(tables: Tables, args: argparse.Namespace) -> None:
    spark = tables.spark
    source = args.input
    output = args.output
    build_labeller = partial(Labeller.of, tables, args.prefixes)
    stream_feed = partial(stream_table, spark, source, schemas.VENDOR_FEED)
    stream_history = partial(stream_table, spark, source, schemas.ITEM_HISTORY)
    match args.stream:
        case "workbooks":
            files = stream_files(spark, source, output)
            reports.stream_to_workbook_report(
                files, build_labeller(), args.run_date, output, args.feed_sheet
            )
        case "store-reports":
            reports.stream_to_store_reports(
                stream_feed(), build_labeller(), tables.stores, args.run_date, output
            )
        case "updates":
            reports.stream_to_distinct_updates(stream_feed(), output)
        case "item-master":
            items.stream_to_item_master(stream_feed(), output)
        case "prices":
            items.stream_to_price_history(stream_feed(), output)
        case "item-state":
            history.follow_item_state(stream_history(), output)
        case "daily-counts":
            history.follow_daily_counts(stream_history(), output)
        case "mail":
            messages = stream_table(spark, f"{source}/messages", schemas.MAIL_MESSAGES)
            attachments = stream_table(
                spark, f"{source}/attachments", schemas.MAIL_ATTACHMENTS
            )
            mail.stream_to_mail_landing(messages, attachments, output, args.subject)


def _query(tables: Tables, args: argparse.Namespace) -> None:
    query = discover_queries()[args.name]
    parsers = _get_query_options(query)
    query_kwargs = {}
    for name, _, raw_value in (setting.partition("=") for setting in args.set):
        try:
            query_kwargs[name] = parsers[name](raw_value)
        except (KeyError, ValueError) as error:
            raise InputError(f"{args.name} cannot take {name}={raw_value}") from error
    result = query(tables.spark, tables.data_dir, **query_kwargs)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _get_query_options(
    query: Callable[..., DataFrame],
) -> dict[str, Callable[[str], object]]:
    """Map each query parameter after ``spark`` and ``data_dir`` to a parser for its type."""
    parameters = list(inspect.signature(query).parameters.values())[2:]
    return {
        parameter.name: _PARSERS.get(parameter.annotation, str)
        for parameter in parameters
    }


def _settings(args: argparse.Namespace) -> Settings:
    return Settings(
        tuple(args.prefixes),
        args.subject,
        args.feed_sheet,
        args.report_sheet,
        args.report_header,
    )


def _build_parser() -> argparse.ArgumentParser:
    session_opts = argparse.ArgumentParser(add_help=False)
    session_opts.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )

    common_opts = argparse.ArgumentParser(add_help=False, parents=[session_opts])
    common_opts.add_argument("--data", required=True, help="the folder of input tables")

    defaults = Settings()
    job_opts = argparse.ArgumentParser(add_help=False, parents=[common_opts])
    job_opts.add_argument(
        "--output", required=True, help="the job's folder on shared storage"
    )
    job_opts.add_argument(
        "--database", type=Path, help="a JSON file of item database settings"
    )
    job_opts.add_argument(
        "--config-dir", help="a folder of routing files, instead of the table"
    )
    job_opts.add_argument(
        "--state-dir", help="the output of 'follow item-state', to label from"
    )
    job_opts.add_argument(
        "--prefixes", nargs="+", default=defaults.tracked_prefixes, metavar="PREFIX"
    )

    run_opts = argparse.ArgumentParser(add_help=False, parents=[job_opts])
    run_opts.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    run_opts.add_argument(
        "--subject", default=defaults.mail_subject, help="what marks vendor mail"
    )
    run_opts.add_argument("--feed-sheet", default=defaults.feed_sheet)

    report_opts = argparse.ArgumentParser(add_help=False, parents=[run_opts])
    report_opts.add_argument("--report-sheet", default=defaults.report_sheet)
    report_opts.add_argument(
        "--report-header", action="store_true", help="write a header row"
    )

    parser = argparse.ArgumentParser(prog="shelfwatch", description=__doc__)
    parser.set_defaults(data=None, database=None, config_dir=None, state_dir=None)
    commands = parser.add_subparsers(dest="command", required=True)

    command = commands.add_parser(
        "daily", parents=[report_opts], help="run or resume the daily job"
    )
    command.add_argument("--config", default="active", help="the routing config")
    command.add_argument(
        "--fresh", action="store_true", help="start over instead of resuming"
    )
    command.set_defaults(run=_daily)

    command = commands.add_parser(
        "trial", parents=[report_opts], help="run the job on a folder"
    )
    command.add_argument("--input", required=True, help="the folder of workbooks")
    command.add_argument("--config", default="test", help="the routing config")
    command.set_defaults(run=_trial)

    command = commands.add_parser(
        "ingest", parents=[session_opts], help="read a folder of workbooks"
    )
    command.add_argument("--input", required=True, help="the folder of workbooks")
    command.add_argument(
        "--output", required=True, help="the folder for the feed table"
    )
    command.add_argument("--feed-sheet", default=defaults.feed_sheet)
    command.set_defaults(run=_ingest)

    command = commands.add_parser(
        "routes", parents=[session_opts], help="load all valid routing files"
    )
    command.add_argument(
        "--config-dir", required=True, help="the folder of routing files"
    )
    command.add_argument(
        "--output", required=True, help="the folder for the table of routes"
    )
    command.set_defaults(run=_routes)

    command = commands.add_parser(
        "publish", parents=[run_opts], help="store the report by store"
    )
    command.set_defaults(run=_publish)

    command = commands.add_parser(
        "backfill", parents=[job_opts], help="build reports of past days"
    )
    command.add_argument("--first", type=date.fromisoformat, required=True)
    command.add_argument("--last", type=date.fromisoformat, required=True)
    command.add_argument("--id", help="a name under which no date is ever built twice")
    command.add_argument("--days-per-scan", type=int, default=backfill.DAYS_PER_SCAN)
    command.set_defaults(run=_backfill)

    command = commands.add_parser(
        "follow", parents=[run_opts], help="process what has newly arrived"
    )
    command.add_argument("stream", choices=_STREAMS)
    command.add_argument("--input", required=True, help="the watched folder")
    command.set_defaults(run=_follow)

    command = commands.add_parser(
        "query", parents=[common_opts], help="run a ready-made query"
    )
    command.add_argument("name", choices=discover_queries(), metavar="NAME")
    command.add_argument(
        "--set", nargs="+", default=[], metavar="OPTION=VALUE", help="see 'list'"
    )
    command.add_argument("--output", help="a new folder for the result as Parquet")
    command.set_defaults(run=_query)

    commands.add_parser("list", help="list the ready-made queries")
    return parser
