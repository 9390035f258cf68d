"""Load, check, publish and query supply-chain tables.

A failed check ends with status 1, and a missing file, lake or table with status 2.
"""

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from dockledger.cli import loading, reporting, streams, upkeep
from dockledger.cli.common import Command, write_or_show
from dockledger.model.star import MissingTableError
from dockledger.session import build_session

COMMANDS = [
    value
    for module in (loading, upkeep, streams, reporting)
    for value in vars(module).values()
    if isinstance(value, Command)
]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dockledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        help_text = command.handler.__doc__
        subparser = subparsers.add_parser(
            command.name, help=help_text, description=help_text
        )
        subparser.set_defaults(handler=command.handler)
        for flag, kwargs in command.arguments:
            subparser.add_argument(flag, **kwargs)
    return parser
