"""Shared CLI helpers for declaring commands, defining arguments and writing output."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dockledger.sources.lake import Lake

MAX_DISPLAY_ROWS = 100

Argument = tuple[str, dict]
Handler = Callable[[SparkSession, Namespace], int | None]


@dataclass(frozen=True)
class Command:
    """A CLI subcommand.

    The handler's docstring is the help text, and its return value, if any, is the exit status.
    """

    handler: Handler
    arguments: tuple[Argument, ...]

    @property
    def name(self) -> str:
        return self.handler.__name__.replace("_", "-")


def command(*arguments: Argument) -> Callable[[Handler], Command]:
    """Return a decorator that turns a function into a subcommand named after it."""
    return lambda handler: Command(handler, arguments)


def argument(flag: str, help_text: str, **kwargs: object) -> Argument:
    """Define an option or positional argument. ``kwargs`` are passed to ``add_argument``."""
    return flag, {"help": help_text, **kwargs}


def folder(flag: str, help_text: str) -> Argument:
    """Define a required option that takes a folder path."""
    return argument(flag, help_text, required=True, metavar="FOLDER")


def open_existing_lake(spark: SparkSession, root: str) -> Lake:
    """Open the lake at ``root``. Raise if it is empty, since that indicates a wrong path."""
    lake = Lake(spark, root)
    if not lake:
        raise FileNotFoundError(f"There is no lake at {lake.root}")
    return lake


def write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    """Write ``df`` to ``output_path`` as Parquet, or show its first rows if no path is given."""
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


LAKE_ARG = folder("--lake", "the lake to work on")
OUTPUT_ARG = argument(
    "--output", "write all rows as Parquet to this new folder", metavar="FOLDER"
)
