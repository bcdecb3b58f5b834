"""Connected components of a graph, by randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration shrinks the graph by a constant factor, so even a long chain takes O(log n) iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.sources.scratch import materialize


def _label_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Label each node with whichever of itself and its neighbors has the lowest seeded hash."""
    endpoints = F.array("a", "b")
    return (
        edges.withColumn("node", F.explode(endpoints))
        .withColumn("other", F.explode(endpoints))
        .groupBy("node")
        .agg(F.min_by("other", F.xxhash64(F.lit(seed), "other")).alias("label"))
    )


def _contract_edges(edges: DataFrame, node_labels: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(node_labels.toDF(endpoint, f"{endpoint}_label"), endpoint)
    label_cols = ("a_label", "b_label")
    cross_edges = edges.filter(F.col("a_label") != F.col("b_label"))
    return (
        cross_edges.select(F.least(*label_cols), F.greatest(*label_cols))
        .toDF("a", "b")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the ``a``-``b`` edges to ``label``, its component's representative."""
    edges = materialize(edges)
    label_history = [materialize(_label_nodes(edges, 0))]
    while not (
        edges := materialize(_contract_edges(edges, label_history[-1]))
    ).isEmpty():
        label_history.append(materialize(_label_nodes(edges, len(label_history))))

    labels = label_history.pop()
    for prev_labels in reversed(label_history):
        labels = prev_labels.join(
            labels.toDF("label", "final"), "label", "left"
        ).select("node", F.coalesce("final", "label").alias("label"))
    return labels
