"""Exact similarity joins on shingle sets, and connected components of the resulting graph.

``shingle_sets`` has one row per ``node``, with the ``size``, ``shingles`` and ``parity`` of its
set. Pair and edge DataFrames have the columns ``a`` and ``b``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarnflow.llm.dedup.sketches import PARITY_CELLS
from tarnflow.llm.support.blocks import Columns, map_batches
from tarnflow.llm.support.workspace import SaveFn
from tarnflow.operators.components import connected_components
from tarnflow.operators.joins import join_lookup

# 16 MB of edges. At this size, merging in one task is faster than several shuffle rounds.
EDGES_PER_TASK = 1_000_000


def verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Filter materialized pairs to those whose exact Jaccard similarity meets ``min_percent``."""
    joined = pairs
    for side in ("a", "b"):
        side_sets = shingle_sets.select(
            F.col("node").alias(side), F.col("shingles").alias(f"set_{side}")
        )
        joined = join_lookup(joined, side_sets, side, "inner", same_keys=pairs)
    intersection_size = F.size(F.array_intersect("set_a", "set_b")).cast("bigint")
    total_size = F.size("set_a").cast("bigint") + F.size("set_b")
    return joined.filter(
        (100 + min_percent) * intersection_size >= min_percent * total_size
    ).select("a", "b")


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Label components using union-find with path compression. The edges must fit in memory."""
    edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    roots = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        endpoints = roots[endpoints]
    yield {"node": nodes, "label": nodes[roots]}


def label_connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign each ``node`` in the materialized edges its component's representative as ``label``.

    Each task reduces its partition to star graphs, which are merged if there are multiple tasks.
    """
    num_partitions = edges.count() // edges_per_task + 1
    local_labels = map_batches(
        edges.repartition(num_partitions), _union_find, "node bigint, label bigint"
    )
    return (
        local_labels
        if num_partitions == 1
        else connected_components(local_labels.toDF("a", "b"))
    )


def _build_prefix_index(
    shingle_sets: DataFrame, min_percent: int, save: SaveFn
) -> DataFrame:
    """Return each set's prefix: shingles that could be the rarest it shares with a similar set.

    ``reach`` is the maximum size of that similar set, given how many more frequent shingles remain.
    """
    shingles = shingle_sets.select(
        "node", "label", "size", F.explode("shingles").alias("shingle")
    )
    cross_component_shingles = save(
        shingles.groupBy("shingle")
        .agg(
            F.count("*").alias("holders"),
            (F.min("label") < F.max("label")).alias("crosses"),
        )
        .filter("crosses")
        .drop("crosses")
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    return (
        join_lookup(shingles, cross_component_shingles, "shingle", "inner")
        .withColumn("remaining", F.row_number().over(frequency_window).cast("bigint"))
        .filter(100 * F.col("remaining") >= min_percent * F.col("size"))
        .withColumn(
            "reach", F.expr(f"remaining * {100 + min_percent} div {min_percent} - size")
        )
        .select("shingle", "node", "label", "size", "reach")
    )


def find_cross_component_pairs(
    shingle_sets: DataFrame, min_percent: int, save: SaveFn
) -> DataFrame:
    """Return candidates covering every similar pair of materialized sets with different labels.

    Pruning has no false negatives. It uses the prefix and positional filters of Xiao et al.,
    "Efficient similarity joins for near duplicate detection" (WWW 2008), and the parity bitmaps.
    Variants of one template are paired only if they have few enough unique shingles to match.
    Members of the component in which a shingle is most frequent are never joined with each other.
    """
    prefix_index = save(_build_prefix_index(shingle_sets, min_percent, save))
    cross_component_shingles = save(
        prefix_index.groupBy("shingle", "label")
        .agg(
            F.count("*").alias("n"),
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
        )
        .groupBy("shingle")
        .agg(
            F.max_by("label", "n").alias("main_label"),
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            F.count("*").alias("labels"),
        )
        .filter(F.col("labels") > 1)
    )
    entries = save(
        join_lookup(prefix_index, cross_component_shingles, "shingle", "inner")
        .filter("least_size <= reach AND size <= most_reach")
        .join(shingle_sets.select("node", "parity"), "node")
        .select(
            "shingle",
            "main_label",
            F.struct("node", "label", "size", "reach", "parity"),
        )
        .toDF("shingle", "main_label", "one")
    )
    minority_entries = entries.filter("one.label != main_label").selectExpr(
        "shingle", "one AS other"
    )
    hamming_distance = sum(
        F.expr(f"bit_count(one.parity[{cell}] ^ other.parity[{cell}])")
        for cell in range(PARITY_CELLS)
    )
    total_size = F.col("one.size") + F.col("other.size")
    return (
        join_lookup(entries, minority_entries, "shingle", "inner")
        .filter("one.label = main_label OR one.label < other.label")
        .filter("one.size <= other.reach AND other.size <= one.reach")
        .filter(
            (100 + min_percent) * hamming_distance <= (100 - min_percent) * total_size
        )
        .selectExpr("other.node AS a", "one.node AS b")
        .distinct()
    )
