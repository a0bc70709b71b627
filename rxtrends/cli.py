"""Command-line interface: ``python -m rxtrends <command>``."""

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date

from rxtrends import commands
from rxtrends.operators.population import ASSUMED_POPULATION
from rxtrends.plans.ingest import FIRST_MONTH
from rxtrends.session import build_session


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_population(text: str) -> tuple[int, int]:
    year, population = _parse_setting(text)
    return int(year), int(population)


def _add_output_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--output", required=True, help="the folder of the stored tables"
    )


def _add_landing_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--landing", required=True, help="the folder of the EPD_YYYYMM extracts"
    )


def _add_data_args(command: ArgumentParser) -> None:
    command.add_argument("--data", required=True, help="the folder of the input tables")


def _add_month_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--first", type=_parse_month, default=FIRST_MONTH, metavar="YYYY-MM"
    )
    command.add_argument(
        "--last", type=_parse_month, metavar="YYYY-MM", help="else the latest landed"
    )


def _add_reload_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--reload", action="store_true", help="also load the stored months"
    )


def _population(command: ArgumentParser) -> None:
    command.add_argument(
        "--population", help="a CSV file of estimates, else the stored ones stay"
    )
    command.add_argument(
        "--assume",
        type=_parse_population,
        nargs="*",
        default=list(ASSUMED_POPULATION.items()),
        metavar="YEAR=PEOPLE",
        help="the years to append to the estimates, by default 2022 and 2023",
    )


def _add_interval_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--every", metavar="INTERVAL", help="keep running: '10 minutes'"
    )


def _add_result_args(command: ArgumentParser) -> None:
    command.add_argument(
        "--save", metavar="FOLDER", help="write all rows to a new Parquet folder"
    )
    command.add_argument(
        "--show", type=int, default=50, metavar="ROWS", help="rows to print"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="rxtrends", description="Prescribing trends on Apache Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting, such as spark.checkpoint.dir",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(action=handler)
        for add_options in option_groups:
            add_options(command)
        return command

    run = add_command(
        "run",
        commands.monthly_run,
        _add_landing_args,
        _population,
        _add_output_args,
        _add_month_args,
    )
    run.add_argument(
        "--publish", dest="to", metavar="FOLDER", help="also publish the fact table"
    )

    add_command(
        "refresh",
        commands.refresh_facts,
        _add_landing_args,
        _population,
        _add_output_args,
        _add_month_args,
    )
    add_command(
        "backfill",
        commands.backfill,
        _add_landing_args,
        _add_output_args,
        _add_month_args,
        _add_reload_args,
    )
    add_command("rebuild", commands.rebuild, _population, _add_output_args)
    add_command("reissue", commands.take_reissues, _add_data_args, _add_output_args)
    add_command(
        "watch", commands.watch, _add_landing_args, _add_output_args, _add_interval_args
    )

    ingest = add_command(
        "ingest",
        commands.ingest_month,
        _add_landing_args,
        _add_output_args,
        _add_reload_args,
    )
    ingest.add_argument("year", type=int)
    ingest.add_argument("month", type=int, choices=range(1, 13), metavar="month")

    extract = add_command("extract", commands.extract, _add_output_args)
    extract.add_argument(
        "--definitions", help="a Parquet table of cohorts to save, as SQL filters"
    )

    publish = add_command("publish", commands.publish, _add_output_args)
    publish.add_argument(
        "to", metavar="FOLDER", help="where other tools read the Parquet files"
    )

    superseded = add_command("superseded", commands.superseded, _add_output_args)
    superseded.add_argument(
        "--published", dest="to", metavar="FOLDER", help="also a publication's"
    )

    release = add_command(
        "release", commands.take_release, _add_output_args, _add_result_args
    )
    release.add_argument("release", help="the CSV file of the new population estimates")

    follow = add_command(
        "follow",
        commands.follow,
        _add_data_args,
        _add_output_args,
        _add_interval_args,
        _add_result_args,
    )
    follow.add_argument("name", choices=commands.discover_queries("streaming"))

    matrix = add_command("matrix", commands.matrix, _add_output_args, _add_result_args)
    matrix.add_argument("cohort", help="a cohort's id, such as spending-0501")
    matrix.add_argument(
        "--value", choices=["items", "items_per_1000"], default="items_per_1000"
    )

    sql = add_command("sql", commands.sql, _add_output_args, _add_result_args)
    sql.add_argument(
        "statement", help="Spark SQL over prescriptions, spending_0501 and the like"
    )
    sql.add_argument(
        "--param",
        type=_parse_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )

    query = add_command("query", commands.query, _add_data_args, _add_result_args)
    query.add_argument(
        "name", choices=commands.discover_queries(), metavar="name", help="see 'list'"
    )

    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in commands.discover_queries().items():
            print(f"{name:31}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(levelname)s %(message)s")
    return args.action(build_session(args.master, dict(args.conf)), args)
