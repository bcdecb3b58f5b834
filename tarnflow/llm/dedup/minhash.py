"""Near-duplicate document detection using MinHash LSH and star-graph candidate edges.

Each text is represented by its set of word shingles (words are split on ASCII whitespace, with A-Z
lowercased); a text shorter than the shingle size forms one shingle. Documents share an edge if
their Jaccard similarity meets the threshold, and each connected component is a duplicate group.

1. Documents with identical sets collapse into one node, so exact duplicates cost a single row.
2. Each bucket forms a star graph: members are compared only with the most central one (the hub),
   using their full sets. A node therefore has at most one candidate edge per band.
3. A star graph can miss an edge between two leaves. Members of buckets that still span multiple
   components go through an exact similarity join to recover those edges.

Null and empty texts have an empty set and never match; long texts are not truncated. Duplicate rows
get the same result. Rows with the same id but different text are separate documents. A null id is
never used as the group id if any member has a non-null id. Other columns are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnflow.llm.dedup.set_links import (
    label_connected_components,
    verify_candidate_pairs,
    find_cross_component_pairs,
)
from tarnflow.llm.dedup.sketches import (
    MinHashConfig,
    compute_shingles_with_parity,
    compute_sketches,
)
from tarnflow.llm.support.lookups import (
    document_key,
    might_contain,
    join_document_results,
    join_document_text,
)
from tarnflow.llm.support.workspace import SaveFn, workspace
from tarnflow.operators.joins import join_lookup
from tarnflow.sources.scratch import materialize

_MIN_KEY_EXPR = "min_by(key, struct(key.doc_id IS NULL, key))"


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    """Return one node per distinct non-empty set, with its minimum document key and row count."""
    return (
        sketches.filter(F.col("size") > 0)
        .groupBy("digest", "size")
        .agg(
            F.expr(_MIN_KEY_EXPR).alias("key"),
            F.count("*").alias("copies"),
            F.first("buckets").alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _find_lsh_candidates(nodes: DataFrame, save: SaveFn) -> DataFrame:
    """Return the nodes that share buckets, with those buckets and their total size."""
    node_buckets = nodes.select(
        "node", "key", "size", F.explode("buckets").alias("bucket")
    )
    shared_buckets = save(
        node_buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    return (
        join_lookup(
            node_buckets.filter(might_contain(shared_buckets, "bucket")),
            shared_buckets,
            "bucket",
            "inner",
            node_buckets,
        )
        .groupBy("node", "key", "size")
        .agg(
            F.collect_list("bucket").alias("buckets"),
            F.sum("count").alias("centrality"),
        )
    )


def build_star_edges(
    candidates: DataFrame, min_percent: int, save: SaveFn
) -> DataFrame:
    """Pair each bucket member ``a`` with its hub ``b``, if their set sizes allow a match."""
    member = F.struct("centrality", "key", "node", "size").alias("member")
    members = candidates.select(member, F.explode("buckets").alias("bucket"))
    hubs = save(members.groupBy("bucket").agg(F.max("member").alias("hub")))
    size_cols = ("member.size", "hub.size")
    return (
        join_lookup(members, hubs, "bucket", "inner")
        .filter(F.col("member.node") != F.col("hub.node"))
        .filter(100 * F.least(*size_cols) >= min_percent * F.greatest(*size_cols))
        .selectExpr("member.node AS a", "hub.node AS b")
        .distinct()
    )


def _find_unresolved_members(
    candidates: DataFrame, labels: DataFrame, save: SaveFn
) -> DataFrame:
    """Return the labeled members of all buckets that span more than one component."""
    labeled = save(candidates.select("node", "buckets").join(labels, "node", "left"))
    label = F.coalesce("label", "node").alias("label")
    members = labeled.select("node", label, F.explode("buckets").alias("bucket"))
    unresolved_buckets = save(
        members.groupBy("bucket")
        .agg((F.min("label") < F.max("label")).alias("divided"))
        .filter("divided")
    )
    return (
        join_lookup(members, unresolved_buckets, "bucket", "left_semi")
        .select("node", "label")
        .distinct()
    )


def _build_similarity_edges(
    docs: DataFrame, nodes: DataFrame, config: MinHashConfig, save: SaveFn
) -> DataFrame:
    min_percent = config.min_percent
    candidates = save(_find_lsh_candidates(nodes, save))
    texts = join_document_text(candidates.select("key", "node", "size"), docs)
    shingle_sets = save(compute_shingles_with_parity(texts.drop("key"), config))
    star_edges = save(
        verify_candidate_pairs(
            save(build_star_edges(candidates, min_percent, save)),
            shingle_sets,
            min_percent,
        )
    )

    unresolved_sets = save(
        shingle_sets.join(
            _find_unresolved_members(
                candidates, label_connected_components(star_edges), save
            ),
            "node",
        )
    )
    cross_component_pairs = save(
        find_cross_component_pairs(unresolved_sets, min_percent, save)
    )
    return star_edges.union(
        save(
            verify_candidate_pairs(cross_component_pairs, unresolved_sets, min_percent)
        )
    )


def _assign_duplicate_groups(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each row's ``key``, ``size`` and canonical key ``first`` (null if no duplicates)."""
    with workspace(docs.sparkSession, "near-duplicates") as save:
        sketches = save(compute_sketches(docs.select(document_key(), "text"), config))
        nodes = save(_deduplicate_sketches(sketches))
        labels = label_connected_components(
            _build_similarity_edges(docs, nodes, config, save)
        )
        duplicate_nodes = save(
            nodes.join(labels, "node", "left")
            .filter(F.col("label").isNotNull() | (F.col("copies") > 1))
            .select("digest", "key", F.coalesce("label", "node").alias("label"))
        )
        canonical_keys = save(
            duplicate_nodes.groupBy("label").agg(F.expr(_MIN_KEY_EXPR).alias("first"))
        )
        canonical_by_digest = save(
            join_lookup(duplicate_nodes, canonical_keys, "label").select(
                "digest", "first"
            )
        )
        assignments = join_lookup(
            sketches.select("key", "size", "digest"), canonical_by_digest, "digest"
        )
        return materialize(assignments.drop("digest"))


def near_duplicate_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the document's group; ``kept`` flags rows with that id.
    """
    component_id = F.coalesce("first.doc_id", "key.doc_id")
    return _assign_duplicate_groups(docs, config).select(
        "key.doc_id",
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("key.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the row with the smallest id in each group, unchanged.

    Ties are broken by row content, so the result is deterministic.
    """
    duplicates = _assign_duplicate_groups(docs, config).filter(
        F.col("first").isNotNull()
    )
    key_counts = duplicates.groupBy(
        "key", (F.col("key") == F.col("first")).alias("stays")
    ).count()
    duplicate_keys = materialize(
        key_counts.filter(~F.col("stays") | (F.col("count") > 1)).drop("count")
    )
    deduplicated = (
        join_document_results(docs, duplicate_keys)
        .filter(F.col("stays").isNull())
        .select("row")
    )
    if not (tied_keys := duplicate_keys.filter("stays")).isEmpty():
        tied_groups = (
            join_document_results(docs, tied_keys).filter("stays").groupBy("key")
        )
        deduplicated = deduplicated.union(
            tied_groups.agg(F.min_by("row", F.to_json("row"))).drop("key")
        )
    return deduplicated.select("row.*")
