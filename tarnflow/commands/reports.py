"""Commands that run analyses and display or write the results."""

import importlib
import inspect
import pkgutil
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tarnflow import queries
from tarnflow.commands.declaring import (
    HISTORY_ARG,
    OUTPUT_ARG,
    SHEET_ARG,
    SHEET_FORMAT_ARG,
    SHOW_ROWS_ARG,
    TARGET_ARG,
    define_argument,
    command,
    timestamp_argument,
)
from tarnflow.operators.revisions import get_revisions_as_of
from tarnflow.plans import exploration
from tarnflow.sources.snapshots import SnapshotTable
from tarnflow.sources.storage import write_parquet

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public ``(spark, data_dir)`` functions in ``tarnflow.queries``, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        )
        for name, func in functions:
            is_exported = func.__module__ == module_info.name and not name.startswith(
                "_"
            )
            if is_exported and list(inspect.signature(func).parameters)[:2] == [
                "spark",
                "data_dir",
            ]:
                queries_by_name[name] = func
    return queries_by_name


def _format_query_list() -> str:
    entries = [
        f"  {name}\n      {inspect.getdoc(func).splitlines()[0]}"
        for name, func in sorted(discover_queries().items())
    ]
    return "\n".join(["queries:", *entries])


def write_or_show(df: DataFrame, args: Namespace) -> None:
    """Write the DataFrame as Parquet if ``--output`` is set; otherwise show its first rows."""
    if args.output:
        write_parquet(df, args.output, mode="errorifexists")
    else:
        df.show(args.rows, truncate=False)


@command(
    SHEET_ARG,
    define_argument("site_sheet", "the exported site sheet"),
    define_argument("method_sheet", "the exported method sheet"),
    TARGET_ARG,
    SHEET_FORMAT_ARG,
    OUTPUT_ARG,
    SHOW_ROWS_ARG,
)
def explore(spark: SparkSession, args: Namespace) -> None:
    """Write the exploration report and typed copies of the three sheets."""
    sheet_paths = (args.sheet, args.site_sheet, args.method_sheet)
    report_df = exploration.explore(spark, *sheet_paths, args.target, args.format)
    write_or_show(report_df.orderBy("section", "item"), args)


@command(
    HISTORY_ARG,
    timestamp_argument("--at", "the moment to look back to", required=True),
    OUTPUT_ARG,
    SHOW_ROWS_ARG,
)
def samples_as_of(spark: SparkSession, args: Namespace) -> None:
    """Query the revision history for each sample's values as of a given timestamp."""
    write_or_show(
        get_revisions_as_of(SnapshotTable(spark, args.history).read(), args.at), args
    )


@command(
    define_argument(
        "name",
        "one of the queries below",
        choices=sorted(discover_queries()),
        metavar="name",
    ),
    define_argument("data_dir", "the folder that holds the tables"),
    OUTPUT_ARG,
    SHOW_ROWS_ARG,
    details=_format_query_list(),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query against a data directory."""
    write_or_show(discover_queries()[args.name](spark, args.data_dir), args)
