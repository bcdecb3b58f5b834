"""Histograms with equal-width bins."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.measures import finite
from tarnflow.schemas import MEASURE_COLUMNS
from tarnflow.sources.tables import create_small_df

BIN_COUNT = 30

# Values this close to a bin edge are treated as on it, to allow for floating-point error.
_EDGE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class _Bins:
    """``count`` bins of equal ``width``, starting at ``low``."""

    low: float
    width: float
    count: int

    @classmethod
    def spanning(cls, min_value: float, max_value: float, count: int) -> "_Bins":
        padding = 0.5 if min_value == max_value else 0.0
        return cls(
            min_value - padding, (max_value - min_value + 2 * padding) / count, count
        )

    def edge(self, index: Column | int) -> Column | float:
        return index * self.width + self.low

    def number_of(self, value: Column) -> Column:
        position = (value - self.low) / self.width
        edge_index = F.rint(position)
        is_on_edge = F.abs(value - self.edge(edge_index)) <= _EDGE_TOLERANCE
        index = F.least(
            F.when(is_on_edge, edge_index).otherwise(position), F.lit(self.count - 1)
        )
        return F.when(value.isNotNull(), index.cast("int"))


def compute_histograms(
    df: DataFrame,
    columns: Sequence[str],
    bins: int = BIN_COUNT,
    weight: str | None = None,
) -> DataFrame:
    """Bin each column's finite values over its own range, with the column name in ``series``.

    Returns all bins, including empty ones, with the row count or sum of weights as ``total``. Bins
    include their lower edge, and the last also includes its upper edge. A constant column uses a
    range of 1 centered on its value. Takes two passes: one for the ranges and one for the counts.
    """
    if bins < 1:
        raise ValueError(f"a histogram has at least one bin, not {bins}")
    finite_df = df.withColumns({name: finite(name) for name in columns})
    ranges = finite_df.agg(
        *(F.array(F.min(name), F.max(name)) for name in columns)
    ).first()

    # Each bin gets an index that is unique across all series and serves as the grouping key.
    bin_rows, bin_index_cols = [], []
    for name, (min_value, max_value) in zip(columns, ranges):
        if min_value is None:
            continue
        bin_spec, offset = _Bins.spanning(min_value, max_value, bins), len(bin_rows)
        bin_rows += [
            (offset + i, name, i, bin_spec.edge(i), bin_spec.edge(i + 1))
            for i in range(bins)
        ]
        bin_index_cols.append(bin_spec.number_of(F.col(name)) + offset)
    totals = (
        finite_df.withColumn(
            "slot", F.explode(F.array(*bin_index_cols).cast("array<int>"))
        )
        .groupBy("slot")
        .agg(F.sum(weight or F.lit(1)).alias("total"))
    )
    schema = "slot int, series string, bin_no int, bin_low double, bin_high double"
    bins_df = create_small_df(df.sparkSession, bin_rows, schema)
    return bins_df.join(totals, "slot", "left").drop("slot").fillna({"total": 0})


def measure_histograms(samples: DataFrame, bins: int = BIN_COUNT) -> DataFrame:
    """Return the histogram of each measure's finite values."""
    renames = {"series": "measure_name", "total": "value_count"}
    return compute_histograms(samples, MEASURE_COLUMNS, bins).withColumnsRenamed(
        renames
    )
