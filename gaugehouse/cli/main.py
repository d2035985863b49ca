"""Argument parsing and command dispatch for the CLI."""

import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

import gaugehouse
from gaugehouse.cli import commands
from gaugehouse.maintenance.housekeeping import MaintenancePolicy
from gaugehouse.maintenance.retention import RETENTION
from gaugehouse.operators.dead_letters import MAX_ATTEMPTS
from gaugehouse.operators.metrics import DEFAULT_WINDOW, WINDOWS
from gaugehouse.plans.catalog import discover_queries
from gaugehouse.plans.common import AS_OF
from gaugehouse.session import build_session
from gaugehouse.sources.topics import EARLIEST, LATEST
from gaugehouse.sources.warehouse import EVENT_TABLE, Warehouse
from gaugehouse.streaming.consumer import EventConsumer


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return its exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(gaugehouse.__name__).setLevel(logging.INFO)
    if options.command is None:
        for name, query in sorted(discover_queries().items()):
            print(f"{name:30}{query.__doc__.splitlines()[0]}")
        return 0
    spark = build_session(master=options.master, settings=dict(options.conf))
    return options.command(spark, options) or 0


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog=gaugehouse.__name__, description=gaugehouse.__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        type=setting,
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Name the ready-made runs.").set_defaults(
        command=None
    )
    for command, option_groups in _OPTIONS_BY_COMMAND.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__.splitlines()[0],
            description=command.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
    return parser


def setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def days(text: str) -> timedelta:
    return timedelta(days=float(text))


def _option(*names: str, **kwargs: object) -> Callable[[ArgumentParser], object]:
    return lambda parser: parser.add_argument(*names, **kwargs)


def _warehouse(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--warehouse", required=True, help="folder that holds the databases"
    )
    parser.add_argument(
        "--database", default=Warehouse.database, help="name of the database"
    )
    parser.add_argument(
        "--table-format", default=Warehouse.table_format, help="of new tables"
    )
    parser.add_argument(
        "--history", action="store_true", help="record the commits of new tables"
    )


def _topic(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--topic", required=True, help="Kafka topic, or folder of message files"
    )
    parser.add_argument(
        "--kafka", metavar="SERVERS", help="bootstrap servers of a Kafka topic"
    )
    parser.add_argument(
        "--kafka-option", action="append", type=setting, default=[], help="as KEY=VALUE"
    )


def _schedule(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoints", required=True, help="folder that keeps the progress"
    )
    parser.add_argument(
        "--start",
        choices=(EARLIEST, LATEST),
        default=LATEST,
        help="position at the first start",
    )
    parser.add_argument(
        "--trigger",
        type=seconds,
        default=EventConsumer.table_trigger,
        help="seconds per batch",
    )
    parser.add_argument(
        "--once", action="store_true", help="work off the backlog, then end"
    )


def _consumer(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--dead-letter-trigger",
        type=seconds,
        default=EventConsumer.dead_letter_trigger,
        help="seconds per batch of dead letters",
    )
    parser.add_argument(
        "--upgraded", action="store_true", help="read model version and GPU load"
    )
    parser.add_argument(
        "--health-every", type=seconds, help="seconds between health exports"
    )


def _ingest_period(parser: ArgumentParser) -> None:
    parse_datetime = datetime.fromisoformat
    parser.add_argument(
        "--since",
        type=parse_datetime,
        required=True,
        help="first ingest time, inclusive",
    )
    parser.add_argument(
        "--until",
        type=parse_datetime,
        required=True,
        help="last ingest time, exclusive",
    )


def _as_of(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="the time of 'now'",
    )


def _upkeep(parser: ArgumentParser) -> None:
    defaults = MaintenancePolicy()
    for flag, arg_type, default, help_text in (
        (
            "--target-bytes",
            int,
            defaults.compaction.target_bytes,
            "size of merged files",
        ),
        (
            "--min-files",
            int,
            defaults.compaction.min_input_files,
            "small files worth merging",
        ),
        (
            "--snapshot-days",
            days,
            defaults.expiry.max_age,
            "age at which snapshots expire",
        ),
        (
            "--retain-last",
            int,
            defaults.expiry.retain_last,
            "snapshots that never expire",
        ),
        (
            "--orphan-days",
            days,
            defaults.orphan_age,
            "age at which untracked files are orphans",
        ),
    ):
        parser.add_argument(flag, type=arg_type, default=default, help=help_text)


_OUTPUT_OPTION = _option(
    "--output", help="new folder for the whole result; else the first rows are shown"
)
_TABLE_OPTIONS = (
    _warehouse,
    _option("--table", default=EVENT_TABLE, help="name of the table"),
)

_OPTIONS_BY_COMMAND = {
    commands.run: (
        _option(
            "query",
            choices=sorted(discover_queries()),
            metavar="NAME",
            help="see 'list'",
        ),
        _option("folder", help="folder of exported tables"),
        _option(
            "--as-of", type=datetime.fromisoformat, help=f"'now', if not {AS_OF.date()}"
        ),
        _OUTPUT_OPTION,
    ),
    commands.consume: (_topic, _warehouse, _schedule, _consumer),
    commands.stream: (
        _option("job", choices=commands.STREAM_JOBS),
        _topic,
        _warehouse,
        _schedule,
    ),
    commands.publish: (*_TABLE_OPTIONS, _topic, _ingest_period),
    commands.metric: (
        _option("metric", choices=commands.METRICS),
        _option("--name", help="one model or application; else all of them"),
        _option(
            "--window",
            choices=WINDOWS,
            default=DEFAULT_WINDOW,
            help="how far to look back",
        ),
        *_TABLE_OPTIONS,
        _as_of,
        _OUTPUT_OPTION,
    ),
    commands.dashboard: (*_TABLE_OPTIONS, _OUTPUT_OPTION),
    commands.verify: (*_TABLE_OPTIONS, _OUTPUT_OPTION),
    commands.state: (_warehouse, _OUTPUT_OPTION),
    commands.upgrade: _TABLE_OPTIONS,
    commands.roll_up: (*_TABLE_OPTIONS, _ingest_period),
    commands.merge: (*_TABLE_OPTIONS, _topic),
    commands.replay: (
        *_TABLE_OPTIONS,
        _option(
            "--output", required=True, help="new folder for the status of every letter"
        ),
        _option(
            "--max-attempts", type=int, default=MAX_ATTEMPTS, help="attempts per letter"
        ),
    ),
    commands.backfill: (
        _option("day", type=date.fromisoformat),
        *_TABLE_OPTIONS,
        _topic,
    ),
    commands.retain: (
        *_TABLE_OPTIONS,
        _option(
            "--days", type=days, default=RETENTION, help="how long events are kept"
        ),
        _as_of,
    ),
    commands.maintain: (*_TABLE_OPTIONS, _upkeep, _as_of),
}
