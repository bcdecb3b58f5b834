"""Cluster sites by water chemistry with k-means.

Lloyd's algorithm is initialized from equal-sized groups ordered by acid neutralizing capacity, the
standard ranking of waters by acid sensitivity. The result is deterministic and never fits worse
than that grouping, which MLlib's random initialization cannot guarantee.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.arrays import evaluate_once
from tarnflow.functions.measures import finite
from tarnflow.operators.ordering import with_row_index
from tarnflow.schemas import AVG_COLUMN_NAMES
from tarnflow.sources.scratch import materialize

_MEAN_COLUMNS = tuple(AVG_COLUMN_NAMES.values())
_SCORE_COLUMNS = tuple(f"{name}_score" for name in _MEAN_COLUMNS)
_CONVERGENCE_THRESHOLD = 0.01

# Site means with a relative standard deviation this small differ only by rounding error.
_CONSTANT_TOLERANCE = 1e-12

Centroid = Sequence[float]


def _standardize(profiles: DataFrame) -> DataFrame:
    moments = profiles.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in _MEAN_COLUMNS)
    ).first()
    z_scores = {}
    for score_col, mean_col, (mean, stddev) in zip(
        _SCORE_COLUMNS, _MEAN_COLUMNS, moments
    ):
        is_constant = stddev <= _CONSTANT_TOLERANCE * abs(mean)
        z_scores[score_col] = (
            F.lit(0.0) if is_constant else (F.col(mean_col) - mean) / stddev
        )
    return profiles.withColumns(z_scores)


def _squared_distances(centroids: Sequence[Centroid]) -> Column:
    """Return a site's squared Euclidean distance to each centroid."""

    def squared_distance(centroid: Column) -> Column:
        diffs = [
            F.col(score_col) - centroid[axis]
            for axis, score_col in enumerate(_SCORE_COLUMNS)
        ]
        return sum(diff * diff for diff in diffs)

    return F.transform(
        F.lit([list(centroid) for centroid in centroids]), squared_distance
    )


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    position = evaluate_once(
        _squared_distances(centroids),
        lambda dists: F.array_position(dists, F.array_min(dists)),
    )
    return position.cast("int") - 1


def _update_centroids(
    sites: DataFrame, cluster: Column, prev_cluster: Column
) -> tuple[list[Centroid], int]:
    """Return the centroids of the non-empty clusters and the number of reassigned sites."""
    clusters = (
        sites.withColumn("cluster_no", cluster)
        .groupBy("cluster_no")
        .agg(
            F.array(*map(F.avg, _SCORE_COLUMNS)),
            F.count_if(F.col("cluster_no") != prev_cluster),
        )
        .collect()
    )
    return [centroid for _, centroid, _ in sorted(clusters)], sum(
        num_reassigned for *_, num_reassigned in clusters
    )


def _init_centroids(
    sites: DataFrame, num_sites: int, num_clusters: int
) -> list[Centroid]:
    group_size, remainder = divmod(num_sites, num_clusters)
    start_ranks = [
        group * group_size + min(group, remainder) for group in range(num_clusters)
    ]
    group = sum((F.col("rank") >= start).cast("int") for start in start_ranks)
    return _update_centroids(
        with_row_index(sites, "rank", ["avg_anc", "site_id"]), group, group
    )[0]


def _find_farthest_site(sites: DataFrame, centroids: Sequence[Centroid]) -> Centroid:
    candidate = F.struct(
        F.array_min(_squared_distances(centroids)),
        F.array(*_SCORE_COLUMNS).alias("scores"),
    )
    return sites.agg(F.max(candidate)).first()[0]["scores"]


def _fit_kmeans(sites: DataFrame, num_sites: int, num_clusters: int) -> Column:
    centroids = _init_centroids(sites, num_sites, num_clusters)
    max_clusters = sites.select(*_SCORE_COLUMNS).distinct().limit(num_clusters).count()
    cluster = unassigned = F.lit(-1)
    seen_counts = Counter()
    # Every iteration improves the fit, so centroids can cycle only because of rounding error.
    while seen_counts[repr(centroids)] < 2:
        seen_counts[repr(centroids)] += 1
        nearest = _nearest_centroid(centroids)
        centroids, num_reassigned = _update_centroids(sites, nearest, cluster)
        if num_reassigned <= _CONVERGENCE_THRESHOLD * num_sites:
            return cluster
        cluster = nearest
        if len(centroids) < max_clusters:
            centroids.append(_find_farthest_site(sites, centroids))
            cluster = unassigned
    raise ArithmeticError("the clusters go round in a circle instead of settling")


def cluster_sites(samples: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Return the four means and a zero-based ``cluster_no`` for each site that has all four.

    Distances are computed on standardized means. At convergence, at least 99% of the sites are
    assigned to their nearest centroid.
    """
    profiles = materialize(
        samples.groupBy("site_id")
        .agg(
            *(
                F.avg(finite(measure)).alias(name)
                for measure, name in AVG_COLUMN_NAMES.items()
            )
        )
        .dropna()
    )
    num_sites = profiles.count()
    if num_sites == 0:
        return profiles.withColumn("cluster_no", F.lit(0))
    sites = _standardize(profiles)
    cluster = _fit_kmeans(sites, num_sites, num_clusters)
    return sites.select(*profiles.columns, cluster.alias("cluster_no"))
