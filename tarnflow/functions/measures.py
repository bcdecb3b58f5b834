"""Column expressions for the four chemical measures."""

import math
from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.schemas import MEASURE_COLUMNS


def is_finite(value: Column | str) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null input."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.abs(value) < math.inf


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    column = F.col(value) if isinstance(value, str) else value
    return F.when(is_finite(column), column)


def all_finite(columns: Iterable[str] = MEASURE_COLUMNS) -> Column:
    """Return whether a row has a finite value in all the given columns."""
    return reduce(and_, map(is_finite, columns))


def nullify_non_finite_measures(samples: DataFrame) -> DataFrame:
    """Replace NaN and infinite measures with null so that aggregates skip them."""
    return samples.withColumns(
        {measure: finite(measure) for measure in MEASURE_COLUMNS}
    )


def unpivot_measures(samples: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot to ``id_cols``, ``measure_name`` and ``measure_value``, one row per finite value."""
    long_df = samples.unpivot(
        list(id_cols), list(MEASURE_COLUMNS), "measure_name", "measure_value"
    )
    return long_df.filter(is_finite("measure_value"))


def build_measure_structs(**fields: Callable[[str], Column]) -> Column:
    """Build an array with one struct per measure: its ``measure_name`` and the given fields.

    When the fields are aggregates, all measures are aggregated in a single pass in wide format, and
    ``F.inline`` explodes only the aggregated results into one row per measure.
    """
    return F.array(
        *(
            F.struct(
                F.lit(measure).alias("measure_name"),
                *(
                    build_field(measure).alias(name)
                    for name, build_field in fields.items()
                ),
            )
            for measure in MEASURE_COLUMNS
        )
    )
