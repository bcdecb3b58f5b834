"""Pairwise correlations between measures, using the rows where both values are finite."""

from collections.abc import Mapping
from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.measures import unpivot_measures, nullify_non_finite_measures
from tarnflow.functions.moments import pearson
from tarnflow.operators.joins import join_lookup
from tarnflow.operators.ordering import with_preceding_sums
from tarnflow.schemas import MEASURE_COLUMNS
from tarnflow.sources.scratch import materialize
from tarnflow.sources.tables import create_small_df

MeasurePair = tuple[str, str]


def _pairwise_correlations(
    df: DataFrame, column_pairs: Mapping[MeasurePair, MeasurePair]
) -> DataFrame:
    """Return one row per measure pair, with Pearson's r of the two columns it maps to.

    The pairs are stacked into rows because aggregating them as separate columns would be too wide
    for Spark's code generation.
    """
    unique_pairs = list(dict.fromkeys(column_pairs.values()))
    stack_args = [
        arg for index, pair in enumerate(unique_pairs) for arg in (F.lit(index), *pair)
    ]
    correlations = (
        df.select(
            F.stack(F.lit(len(unique_pairs)), *stack_args).alias("pair_no", "x", "y")
        )
        .dropna()
        .groupBy("pair_no")
        .agg(F.count("*").alias("pair_count"), pearson("x", "y").alias("correlation"))
    )
    pairs = create_small_df(
        df.sparkSession,
        [
            (*measures, unique_pairs.index(pair))
            for measures, pair in column_pairs.items()
        ],
        "measure_a string, measure_b string, pair_no int",
    )
    return (
        pairs.join(correlations, "pair_no", "left")
        .drop("pair_no")
        .fillna({"pair_count": 0})
    )


def correlation_matrix(samples: DataFrame) -> DataFrame:
    """Return Pearson's r for every ordered pair of measures."""
    column_pairs = {
        (a, b): (min(a, b), max(a, b)) for a, b in product(MEASURE_COLUMNS, repeat=2)
    }
    matrix = _pairwise_correlations(nullify_non_finite_measures(samples), column_pairs)
    diagonal_value = F.when(
        F.col("measure_a") == F.col("measure_b"), F.rint("correlation")
    )
    return matrix.withColumn("correlation", F.coalesce(diagonal_value, "correlation"))


def _mid_ranks(df: DataFrame) -> DataFrame:
    """Rank each measure's distinct values per paired measure, over rows where both are non-null.

    Returns ``measure_name``, ``measure_value`` and one ``beside_<measure>`` column per measure.
    """
    non_null_flags = {
        f"has_{measure}": F.col(measure).isNotNull() for measure in MEASURE_COLUMNS
    }
    counts = materialize(
        unpivot_measures(df.withColumns(non_null_flags), *non_null_flags)
        .groupBy("measure_name", "measure_value")
        .agg(*(F.count_if(f"has_{m}").alias(f"copies_{m}") for m in MEASURE_COLUMNS))
    )
    sum_cols = {
        f"below_{measure}": F.col(f"copies_{measure}") for measure in MEASURE_COLUMNS
    }
    cumulative_counts = with_preceding_sums(
        counts, sum_cols, ["measure_value"], ["measure_name"]
    )
    rank_cols = [
        (F.col(f"below_{m}") + (F.col(f"copies_{m}") + 1) / 2).alias(f"beside_{m}")
        for m in MEASURE_COLUMNS
    ]
    return materialize(
        cumulative_counts.select("measure_name", "measure_value", *rank_cols)
    )


def rank_correlations(samples: DataFrame) -> DataFrame:
    """Return Spearman's correlation for each pair of measures; ties get their average rank.

    Only the distinct values are sorted. Their ranks are then joined back to the rows.
    """
    ranked = values = nullify_non_finite_measures(samples).select(*MEASURE_COLUMNS)
    ranks = _mid_ranks(values)
    for measure in MEASURE_COLUMNS:
        measure_ranks = ranks.filter(F.col("measure_name") == measure).select(
            F.col("measure_value").alias(measure),
            *(
                F.col(f"beside_{other_measure}").alias(
                    f"{measure}_beside_{other_measure}"
                )
                for other_measure in MEASURE_COLUMNS
                if other_measure != measure
            ),
        )
        ranked = join_lookup(ranked, measure_ranks, measure, same_keys=values)
    column_pairs = {
        (a, b): (f"{a}_beside_{b}", f"{b}_beside_{a}")
        for a, b in combinations(MEASURE_COLUMNS, 2)
    }
    return _pairwise_correlations(ranked, column_pairs).withColumnRenamed(
        "correlation", "rank_correlation"
    )
