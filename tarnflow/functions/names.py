"""Helpers for normalizing workbook headers into column names."""

from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def tidy_name(header: str) -> str:
    """Trim a header and replace spaces and dots with underscores, preserving case."""
    return header.strip().translate(str.maketrans(" .", "__"))


def archive_name(header: str) -> str:
    """Return the uppercase column name used to store a converted sheet."""
    return tidy_name(header).upper()


def working_name(header: str) -> str:
    """Return the lowercase column name used by the operators."""
    return tidy_name(header).lower()


def rename_headers(
    headers: Sequence[str], normalize: Callable[[str], str]
) -> list[str]:
    """Normalize headers, raising on case-insensitive collisions, which are ambiguous in Spark."""
    names = [normalize(header) for header in headers]
    name_counts = Counter(name.lower() for name in names)
    collisions = [
        header for header, name in zip(headers, names) if name_counts[name.lower()] > 1
    ]
    if collisions:
        raise ValueError(f"column names collide: {collisions}")
    return names


def rename_columns(df: DataFrame, normalize: Callable[[str], str]) -> DataFrame:
    """Rename a DataFrame's columns using ``rename_headers``."""
    return df.toDF(*rename_headers(df.columns, normalize))


def quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, safe for names with special characters."""
    return F.col("`" + name.replace("`", "``") + "`")
