"""Test winnowing-based benchmark decontamination against a brute-force sliding-window search."""

import hashlib
import random
import re

import pytest

from tarnflow.llm import queries
from tarnflow.llm.decontamination import (
    WinnowingConfig,
    measure_contamination,
    drop_contaminated,
    find_contaminated_spans,
)
from tarnflow.sources.tables import read_table, create_small_df
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_words,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(docs, items, window_words=10):
    item_ids_by_window = {}
    for item_id, text in items:
        words = split_words(text)
        size = min(len(words), window_words)
        for start in range(len(words) - size + 1 if words else 0):
            item_ids_by_window.setdefault(
                tuple(words[start : start + size]), set()
            ).add(item_id)
    window_sizes = set(map(len, item_ids_by_window))
    rows = []
    for doc_id, text in docs:
        words = split_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in window_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_window.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_ids - {None}),
                bool(matched_positions),
            )
        )
    return sort_rows(rows)


def benchmark(spark, items):
    return create_small_df(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize(
    "rule", [WinnowingConfig(), WinnowingConfig(8, 1), WinnowingConfig(9, 9)], ids=str
)
def test_matches_brute_force_on_small_vocabulary(spark, rule):
    rng = random.Random(1)
    docs = [
        (n, " ".join(generate_words(n, rng.randrange(80), vocabulary=2)))
        for n in range(80)
    ]
    items = [
        (n, " ".join(generate_words(-n, rng.randrange(7, 20), vocabulary=2)))
        for n in range(100, 112)
    ]
    result_df = measure_contamination(
        documents(spark, docs), benchmark(spark, items), rule
    )
    assert collect_sorted_tuples(result_df) == brute_force_contamination(
        docs, items, rule.window_words
    )


def test_handles_edge_case_rows(spark, either_join):
    passage = " ".join(generate_words(1, 14))
    items = [
        (1, passage),
        (1, passage),
        (2, "Élan, VITAL"),
        (3, None),
        (4, "?!"),
        (None, "solo"),
    ]
    docs = [
        (1, None),
        (2, ""),
        (3, f"start {passage.upper().replace(' ', ' -- ')} end"),
        (4, " ".join(passage.split()[:9])),
        (5, "Élan vital"),
        (5, "Élan vital"),
        (5, "élan vital"),
        (None, "a solo"),
        (6, " ".join([*generate_words(2, 200_000), passage])),
    ]
    docs_df = with_conflicting_columns(documents(spark, docs))
    assert collect_sorted_tuples(
        measure_contamination(docs_df, benchmark(spark, items))
    ) == brute_force_contamination(docs, items)
    clean_df = drop_contaminated(
        docs_df, with_conflicting_columns(benchmark(spark, items))
    )
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == [
        docs[0],
        docs[1],
        docs[3],
        docs[6],
    ]


def test_matches_extend_to_full_overlapping_span(spark):
    item_words = generate_words(1, 60)
    docs_df = documents(
        spark,
        [
            (
                1,
                [
                    *generate_words(2, 7),
                    *item_words[5:45],
                    *generate_words(3, 4),
                    *item_words[:10],
                ],
            )
        ],
    )
    spans_df = find_contaminated_spans(
        docs_df, benchmark(spark, [(9, " ".join(item_words))])
    )
    assert collect_sorted_tuples(spans_df) == [(1, 9, 7, 47), (1, 9, 51, 61)]


def test_handles_empty_inputs(spark):
    docs_df = documents(spark, [(1, "some words")])
    benchmark_df = benchmark(spark, [(1, "some words")])
    assert collect_sorted_tuples(
        measure_contamination(docs_df, benchmark_df.limit(0))
    ) == [(1, 2, 0, [], False)]
    assert measure_contamination(docs_df.limit(0), benchmark_df).isEmpty()


def test_rejects_ngram_longer_than_window():
    with pytest.raises(ValueError, match="gram"):
        WinnowingConfig(window_words=5, gram_words=6)


def test_query_hashes_item_ids_in_lexicographic_order(spark, medium_data):
    docs = collect_sorted_tuples(
        read_table(spark, medium_data, "documents"), "doc_id", "text"
    )
    expected = []
    for *id_and_counts, item_ids, is_contaminated in brute_force_contamination(
        docs, collect_sorted_tuples(read_table(spark, medium_data, "benchmark"))
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append((*id_and_counts, len(item_ids), digest, is_contaminated))
    assert any(is_contaminated for *_, is_contaminated in expected)
    assert (
        collect_sorted_tuples(queries.benchmark_contamination(spark, medium_data))
        == expected
    )
