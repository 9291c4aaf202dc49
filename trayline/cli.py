"""Command-line interface: ``python -m trayline <command> [options]``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import date, datetime

from trayline import catalog
from trayline.commands import COMMANDS, STREAMS
from trayline.plans.attendance.consolidation import MergeRule
from trayline.session import build_session, temporary_scratch
from trayline.sources.delimited import Records
from trayline.sources.store import Snapshot


def numbered_path(text: str) -> tuple[int, str]:
    """Parse a value like ``3=/data/feed.txt`` into a feed number and path."""
    feed, path = text.split("=", 1)
    return int(feed), path


def merge_rule(text: str) -> MergeRule:
    """Read ``3:Middle School:College Prep`` as a feed's number and two name endings."""
    feed, old_suffix, new_suffix = text.split(":")
    return MergeRule(int(feed), f" {old_suffix}", f" {new_suffix}")


_DATE_OPTION = {"type": date.fromisoformat, "metavar": "DATE"}
_TIME_OPTION = {"type": datetime.fromisoformat, "metavar": "TIME"}

OPTIONS = {
    "data": {"help": "the folder of Parquet tables"},
    "output": {"help": "the folder in which results are published"},
    "sales": {"help": "the comma-separated sales file or folder"},
    "contacts": {"help": "the comma-separated manager directory"},
    "feed": {
        "type": numbered_path,
        "action": "append",
        "metavar": "N=PATH",
        "help": "a tab-separated attendance feed; repeat for each. Low numbers count first",
    },
    "merge": {
        "type": merge_rule,
        "metavar": "N:OLD:NEW",
        "help": "in feed N, count schools whose name ends in OLD with those ending in NEW",
    },
    "merge_list": {
        "help": "a comma-separated file of feed, school_name and merged_name, instead of --merge"
    },
    "records": {
        "type": Records,
        "metavar": "multi-line",
        "help": "say so if quoted cells hold line breaks; each file is then read by one task",
    },
    "file": {"help": "a delimited file with a header, or a folder of them"},
    "separator": {"help": "the character between its cells; a comma if left out"},
    "date_column": {"help": "the name of its date column"},
    "date_format": {
        "action": "append",
        "help": "a further date pattern, such as dd.MM.yyyy",
    },
    "run_date": {**_DATE_OPTION, "help": "the day from which the deadline is counted"},
    "run_time": {
        **_TIME_OPTION,
        "help": "the time with which changed users are stamped",
    },
    "start": {**_DATE_OPTION, "help": "the first serving day"},
    "end": {**_DATE_OPTION, "help": "the last serving day"},
    "region": {"help": "a region's short name; all regions if left out"},
    "posted_from": {**_TIME_OPTION, "help": "where the previous load ended"},
    "posted_before": {**_TIME_OPTION, "help": "where this load ends"},
    "week": {
        **_DATE_OPTION,
        "action": "append",
        "help": "the Monday of a week to redo; repeat for each",
    },
    "previous": {
        "help": "the output of an earlier sync, to start from instead of the tables"
    },
    "load": {"help": "a name for this load, under which it is never added twice"},
    "name": {"help": "a name that the command 'list' shows"},
    "job": {"choices": STREAMS, "help": "the streaming job"},
    "inbox": {"help": "the folder in which files arrive"},
    "interval": {
        "help": "such as '5 minutes' to keep running; otherwise end when caught up"
    },
    "table": {"help": "a published table"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build one subcommand per command function. Parameters with no default are required options."""
    parser = argparse.ArgumentParser(
        prog="trayline", description="School meal data jobs on Spark"
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    subcommands.add_parser("list", help="List the reports and steps.").set_defaults(
        command=None
    )
    for command in COMMANDS:
        subparser = subcommands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            subparser.add_argument(
                "--" + parameter.name.replace("_", "-"),
                required=parameter.default is parameter.empty,
                **OPTIONS[parameter.name],
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its output locations and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, query in (catalog.reports() | catalog.steps()).items():
            print(f"{name:32}{query.__doc__.splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("trayline").setLevel(logging.INFO)
    spark = build_session()
    try:
        with temporary_scratch(spark):
            command(spark, **options)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        print(f"trayline: {error}", file=sys.stderr)
        return 1
    snapshot = Snapshot(spark, options["output"])
    for name in snapshot:
        paths = snapshot.folders(name)
        print(f"{name}: {paths[0] if len(paths) == 1 else f'{len(paths)} folders'}")
    return 0
