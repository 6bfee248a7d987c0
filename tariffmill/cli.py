"""Charge, load and audit consumption records."""

import logging
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from tariffmill import commands
from tariffmill.loading.batches import DEFAULT_BATCH_SIZE
from tariffmill.loading.resumable import DEFAULT_WAVES
from tariffmill.plans.catalogue import get_all_plans
from tariffmill.quality.files import DEFAULT_TOLERATED_PERCENT
from tariffmill.session import build_session
from tariffmill.sources.inbox import DEFAULT_PATTERN
from tariffmill.sources.sheets import SHEET_FILES
from tariffmill.storage.scratch import scratch_scope


def main(arguments: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(arguments)
    logging.basicConfig(
        filename=options.log_file, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session(options.master, dict(options.conf))
    with scratch_scope(spark):
        result = options.command(spark, options)
        if result is not None and options.output:
            result.write.parquet(options.output)
        elif result is not None:
            result.show(options.rows, truncate=False)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog=__package__, description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        own = subparsers.add_parser(name, help=purpose, description=purpose)
        own.set_defaults(command=command)
        for add_options in option_groups:
            add_options(own)
        return own

    load = (_inbox, _warehouse, _common)
    upkeep = (_warehouse, _common)
    refresh = add(commands.refresh, *load, _batches, _jdbc_driver)
    refresh.add_argument(
        "--database", metavar="JDBC_URL", help="store the facts there too"
    )
    add(commands.load_new, *load).set_defaults(pattern="*")
    add(commands.prepare, *upkeep)
    add(commands.append, *load, _pricing)
    add(commands.append_database, *load, _database)
    add(commands.report_database, _database, _common)
    add(commands.extract, _database, *upkeep)
    add(commands.onboard, *load)
    add(commands.close, _landing, *upkeep)
    add(commands.admit, *load, _gate)
    add(commands.recover, *load, _pricing)
    add(commands.merge, *load, _pricing)
    add(commands.reload_year, *load, _pricing).add_argument("year", type=int)
    add(commands.withdraw, *load, _pricing).add_argument(
        "files", type=int, nargs="+", help="numbers of the files"
    )
    add(commands.rerate, *load)
    add(commands.load_batches, *load, _batches)
    add(commands.replay, *load)
    add(commands.resume, *load, _batches, _waves)
    add(commands.watch, *load, _stream)
    add(commands.publish_rules, *load).add_argument(
        "edition", help="a name for the edition"
    )
    add(commands.follow, _landing, *upkeep, _stream).add_argument(
        "table", choices=commands.STREAMING_TABLES
    )
    add(commands.publish, *upkeep).add_argument("target", help="folder to publish in")
    add(commands.report, *upkeep).add_argument(
        "--script", help="file with one SQL query"
    )
    add(commands.show, *upkeep).add_argument("table")
    add(commands.compact, *upkeep)
    add(commands.unused, *upkeep)
    add(commands.snapshot, *load, _dataset).add_argument(
        "--proposals", metavar="CSV", help="draft tariff sheets"
    )
    add(commands.plan, _plans)
    return parser


def _common(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has set one"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        metavar="NAME=VALUE",
        help="a setting",
    )
    parser.add_argument(
        "--log-file", help="write the run log here instead of to the console"
    )
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="rows to print if there is no --output (%(default)s)",
    )


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _inbox(parser: ArgumentParser) -> None:
    parser.add_argument("inbox", help="folder of the deliveries and rule sheets")
    parser.add_argument(
        "--pattern",
        default=DEFAULT_PATTERN,
        help="names of the deliveries (%(default)s)",
    )
    for sheet, name in SHEET_FILES.items():
        parser.add_argument(
            f"--{sheet}",
            metavar="CSV",
            help=f"the sheet of {sheet}, if it is not INBOX/{name}",
        )


def _landing(parser: ArgumentParser) -> None:
    parser.add_argument(
        "landing", help="folder in which typed records arrive as Parquet files"
    )


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument("warehouse", help="folder of the warehouse")


def _database(parser: ArgumentParser) -> None:
    parser.add_argument("database", help="JDBC URL of the database")
    _jdbc_driver(parser)


def _jdbc_driver(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--jdbc-driver",
        metavar="CLASS",
        help="the JDBC class, if not the usual one for the URL",
    )


def _dataset(parser: ArgumentParser) -> None:
    parser.add_argument(
        "data_dir", help="folder that holds the tables as <name>.parquet"
    )


def _batches(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--batch-size",
        type=int,
        default=DEFAULT_BATCH_SIZE,
        help="records per batch (%(default)s)",
    )


def _waves(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--waves",
        type=int,
        default=DEFAULT_WAVES,
        help="how often to commit (%(default)s)",
    )


def _pricing(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--pricing",
        choices=commands.PRICING_STRATEGIES,
        default="billing",
        help="how to charge (%(default)s)",
    )


def _gate(parser: ArgumentParser) -> None:
    purpose = "share of bad records above which a file is held (%(default)s)"
    parser.add_argument(
        "--tolerated-percent",
        type=float,
        default=DEFAULT_TOLERATED_PERCENT,
        help=purpose,
    )


def _stream(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--interval", help="keep watching and look this often, such as '5 minutes'"
    )
    parser.add_argument(
        "--max-bytes",
        type=int,
        help="work a backlog off in increments of about this size",
    )


def _plans(parser: ArgumentParser) -> None:
    plans = parser.add_subparsers(required=True, dest="name", metavar="name")
    for name, job in get_all_plans().items():
        named = plans.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        _dataset(named)
        _common(named)
