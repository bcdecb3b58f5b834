"""Command-line interface with one subcommand per job. Paths can use any Spark-supported storage."""

import argparse
import logging
from collections.abc import Sequence

from tarnflow.commands import loading, reports, streams, versions
from tarnflow.commands.declaring import Command
from tarnflow.session import build_session

log = logging.getLogger(__name__)

COMMANDS = [
    member
    for module in (loading, streams, versions, reports)
    for member in vars(module).values()
    if isinstance(member, Command)
]


def build_parser(
    commands: Sequence[Command] = COMMANDS,
    name: str = "tarnflow",
    description: str = __doc__,
) -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(prog=name, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in commands:
        subparser = subparsers.add_parser(
            command.name,
            help=command.run.__doc__,
            description=command.run.__doc__,
            epilog=command.details,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for name, options in command.arguments:
            subparser.add_argument(name, **options)
    return parser


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> int:
    """Run a command and return the process exit code."""
    args = (parser or build_parser()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tarnflow").setLevel(logging.INFO)
    try:
        args.command.run(build_session(f"tarnflow {args.command.name}"), args)
    except Exception:
        log.exception("the job failed")
        return 1
    return 0
