"""Test MinHash near-duplicate detection against a brute-force pairwise comparison."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarnflow.llm import queries
from tarnflow.llm.dedup.minhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    build_star_edges,
)
from tarnflow.llm.dedup.set_links import (
    label_connected_components,
    find_cross_component_pairs,
)
from tarnflow.llm.dedup.sketches import (
    MinHashConfig,
    compute_shingles_with_parity,
    build_probe_order,
    compute_shingle_sets,
    compute_minhash_signatures,
)
from tarnflow.sources.scratch import materialize
from tarnflow.sources.tables import read_table, create_small_df
from tests.llm.corpora import (
    documents,
    generate_words,
    collect_sorted_tuples,
    with_conflicting_columns,
)

SIMILARITY_CONFIG = MinHashConfig(min_percent=85)


def get_shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_near_duplicates(docs):
    shingles = {doc_id: get_shingles(text) for doc_id, text in docs}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 85 * (len(left) + len(right) - overlap):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in shingles
    )


def apply_random_edits(words, rng, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice([[], [f"new{rng.randrange(10**9)}"]])
    return words


def test_variants_without_original_match_brute_force(spark, either_join):
    rng = random.Random(3)
    original = generate_words(1, 110)
    docs_df = documents(
        spark,
        [(n, apply_random_edits(original, rng, rng.randint(1, 3))) for n in range(300)],
    )
    expected = brute_force_near_duplicates(collect_sorted_tuples(docs_df))
    assert 20 < sum(is_canonical for *_, is_canonical in expected) < 280
    assert (
        collect_sorted_tuples(near_duplicate_groups(docs_df, SIMILARITY_CONFIG))
        == expected
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    short_doc = generate_words(1, 24)
    long_doc = generate_words(2, 400)
    rows = [
        (1, short_doc),
        (2, short_doc[:21]),
        (3, generate_words(3, 24)),
        (4, generate_words(3, 24)[:20]),
    ]
    rows += [(100 - n, long_doc[5 * n : 5 * n + 100]) for n in range(50)]
    actual = collect_sorted_tuples(
        near_duplicate_groups(documents(spark, rows), SIMILARITY_CONFIG),
        "doc_id",
        "component_id",
    )
    assert actual == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
        *((n, 51) for n in range(51, 101)),
    ]


def test_handles_edge_case_rows(spark):
    long_doc = generate_words(1, 150_000)
    rows = [
        (1, None),
        (2, None),
        (3, " \n"),
        (4, "Two  Words"),
        (4, "Two  Words"),
        (4, "other"),
    ]
    rows += [(5, "two\twords"), (None, "two words"), (None, "É"), (6, "é")]
    rows += [(7, long_doc), (8, long_doc[9:])]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert collect_sorted_tuples(near_duplicate_groups(docs_df)) == [
        (None, 1, None, True),
        (None, 1, 4, False),
        (1, 0, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        *[(4, 1, 4, True)] * 3,
        (5, 1, 4, False),
        (6, 1, 6, True),
        (7, 149_996, 7, True),
        (8, 149_987, 7, False),
    ]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert [doc_id for doc_id, in collect_sorted_tuples(deduped_df, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        4,
        6,
        7,
    ]


def test_lsh_band_size_depends_on_threshold():
    assert [MinHashConfig(percent).band_rows for percent in (60, 80, 85)] == [2, 6, 8]
    with pytest.raises(ValueError, match="bands"):
        MinHashConfig(min_percent=10)


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "count", [14, 104, 3004], ids=["sparse", "half-filled", "full"]
)
def test_signatures_estimate_jaccard_similarity(count):
    shift = (count - 4) // 5
    word_lists = [generate_words(seed, count + shift) for seed in range(100)]
    texts = [
        " ".join(part)
        for words in word_lists
        for part in (words[:count], words[shift:])
    ]
    signatures = compute_minhash_signatures(
        *compute_shingle_sets(pa.array(texts), 5), build_probe_order(256)
    )
    assert signatures.all()
    assert np.mean(signatures[0::2] == signatures[1::2]) == pytest.approx(
        2 / 3, abs=0.02
    )


def test_skewed_bucket_produces_linear_edge_count(spark):
    members_df = spark.range(2000).selectExpr(
        "id AS node",
        "id AS key",
        "100 AS size",
        "array(7L, 8L) AS buckets",
        "-id AS centrality",
    )
    assert collect_sorted_tuples(build_star_edges(members_df, 85, materialize)) == [
        (n, 0) for n in range(1, 2000)
    ]


def test_dissimilar_template_variants_are_not_paired(spark):
    template = generate_words(1, 100)
    docs_df = documents(
        spark, [(n, [*template, *generate_words(n + 2, 12, 10**9)]) for n in range(500)]
    )
    shingles_df = compute_shingles_with_parity(
        docs_df.selectExpr("doc_id AS node", "doc_id AS label", "text"),
        SIMILARITY_CONFIG,
    )
    shingles_df = materialize(shingles_df.withColumn("size", F.size("shingles")))
    assert find_cross_component_pairs(shingles_df, 85, materialize).isEmpty()


@pytest.mark.parametrize("links_per_task", [1000, 40])
def test_connected_components_are_independent_of_edge_partitioning(
    spark, links_per_task
):
    shuffled_nodes = random.Random(1).sample(range(120), 120)
    chains = [shuffled_nodes[:90], shuffled_nodes[90:]]
    edges_df = create_small_df(
        spark,
        [edge for chain in chains for edge in zip(chain, chain[1:])],
        "a long, b long",
    )
    components = defaultdict(set)
    for node, label in label_connected_components(edges_df, links_per_task).collect():
        components[label].add(node)
    assert sorted(components.values(), key=len, reverse=True) == [
        set(chain) for chain in chains
    ]


def test_query_matches_brute_force(spark, small_data):
    expected = brute_force_near_duplicates(
        collect_sorted_tuples(
            read_table(spark, small_data, "documents"), "doc_id", "text"
        )
    )
    assert not all(is_canonical for *_, is_canonical in expected)
    assert collect_sorted_tuples(queries.near_duplicates(spark, small_data)) == expected
