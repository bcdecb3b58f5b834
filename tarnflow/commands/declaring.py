"""Declaring a command together with its arguments."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession

from tarnflow.sources.sheets import SHEET_FORMATS

Run = Callable[[SparkSession, Namespace], None]
Argument = tuple[str, dict[str, Any]]


@dataclass(frozen=True)
class Command:
    """A job that the command line offers. Its function's name and docstring describe it."""

    run: Run
    arguments: tuple[Argument, ...]
    details: str | None = None

    @property
    def name(self) -> str:
        return self.run.__name__.replace("_", "-")


def define_argument(name: str, meaning: str, **options: Any) -> Argument:
    """Describe an argument, with the options that ``argparse`` takes."""
    return name, {"help": meaning, **options}


def timestamp_argument(name: str, meaning: str, required: bool = False) -> Argument:
    """Describe an argument that is a point in time."""
    meaning += "; an ISO time, in UTC unless it has a zone"
    return define_argument(
        name, meaning, type=datetime.fromisoformat, required=required
    )


def command(
    *arguments: Argument, details: str | None = None
) -> Callable[[Run], Command]:
    """Turn a function of a session and parsed arguments into a command. Details end its help."""
    return lambda run: Command(run, arguments, details)


ARCHIVE_ARG = define_argument("archive", "the raw archive's folder")
HISTORY_ARG = define_argument("history", "the folder of the samples' revision history")
SHEET_ARG = define_argument(
    "sheet", "the exported sample sheet: a file or a folder of files"
)
SHEET_FORMAT_ARG = define_argument(
    "--format", "the sheets' file format", choices=SHEET_FORMATS, default="csv"
)
SITES_ARG = define_argument("sites", "the stored site catalog")
TARGET_ARG = define_argument("target", "the folder to write")
TOPIC_ARG = define_argument(
    "topic", "kafka://host:port/name, or a folder that stands in for a topic"
)
RUN_TIME_ARG = timestamp_argument(
    "--run-time", "when the run counts as made, by default now"
)
LATENESS_ARG = define_argument(
    "--lateness-minutes", "how long a past hour stays open", type=float, default=60
)
SHOW_ROWS_ARG = define_argument("--rows", "how many rows to show", type=int, default=50)
OUTPUT_ARG = define_argument(
    "--output", "a new folder for the whole result as Parquet, instead of showing it"
)
