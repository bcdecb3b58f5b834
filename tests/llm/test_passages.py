"""Test sparse suffix array passage deduplication against a brute-force sliding-window search."""

import random
import re
from collections import Counter

import pytest

from tarnflow.llm import queries
from tarnflow.llm.dedup.passages import remove_duplicate_passages, repeated_passages
from tarnflow.llm.dedup.suffixes import PassageDedupConfig
from tarnflow.session import settings
from tarnflow.sources.tables import read_table
from tests.llm.corpora import (
    documents,
    generate_words,
    collect_sorted_tuples,
    with_conflicting_columns,
)

COMPARED_COLUMNS = ("doc_id", "n_repeated_words", "n_removed_words", "text")


def brute_force_passage_dedup(docs, window_words=50):
    def get_windows(text):
        words = re.findall(r"\S+", text, re.ASCII)
        return [
            " ".join(words[start : start + window_words])
            for start in range(len(words) - window_words + 1)
        ]

    window_counts = Counter(window for _, text in docs for window in get_windows(text))
    seen, rows = set(), []
    for doc_id, text in sorted(docs):
        repeated_positions, removed_positions = set(), set()
        for start, window in enumerate(get_windows(text)):
            if window_counts[window] > 1:
                repeated_positions.update(range(start, start + window_words))
            if window in seen:
                removed_positions.update(range(start, start + window_words))
            seen.add(window)
        leading_whitespace, *words = re.split(r"(?<!\S)(?=\S)", text, flags=re.ASCII)
        deduped_text = leading_whitespace + "".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        rows.append(
            (doc_id, len(repeated_positions), len(removed_positions), deduped_text)
        )
    return rows


@pytest.mark.parametrize(
    "rule",
    [PassageDedupConfig(14, 4), PassageDedupConfig(14, 9, piece_rows=3)],
    ids=str,
)
def test_matches_brute_force_on_small_vocabulary(spark, rule):
    rng = random.Random(1)
    rows = [(n, generate_words(n, rng.randrange(120), vocabulary=2)) for n in range(60)]
    rows += [(60, ["é"] * 90), (61, ["é"] * 20), (62, ["x", "y", "z"] * 30)]
    docs_df = documents(spark, rows)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        actual = collect_sorted_tuples(
            repeated_passages(docs_df, rule), *COMPARED_COLUMNS
        )
    assert actual == brute_force_passage_dedup(
        collect_sorted_tuples(docs_df), rule.min_words
    )


def test_keeps_only_first_occurrence_of_shared_passage(spark, either_join):
    passage = generate_words(-1, 50, 10**8)
    short_passage = generate_words(-2, 49, 10**7)
    rows = [
        (n, [f"a{n}", *passage, f"b{n}", *short_passage, f"c{n}"]) for n in range(300)
    ]
    result_df = repeated_passages(
        documents(spark, rows), PassageDedupConfig(piece_rows=40)
    )
    assert collect_sorted_tuples(result_df, "doc_id", "n_repeated_words", "cuts") == [
        (n, 50, [(1, 51)] if n else []) for n in range(300)
    ]


def test_handles_edge_case_rows(spark):
    passage = " ".join(generate_words(1, 60))
    long_text = " ".join(generate_words(2, 150_000))
    rows = [
        (1, None),
        (2, ""),
        (None, passage),
        (3, f" é {passage}\nend"),
        (4, f" {passage}\n"),
    ]
    rows += [
        (5, long_text),
        (5, long_text),
        (6, f"{long_text} tail"),
        (7, passage.upper()),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows).selectExpr("*", "-1L AS n_chars")
    )
    deduped_df = remove_duplicate_passages(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", "n_chars", "cuts") == [
        (None, passage, -1, "theirs"),
        (1, None, -1, "theirs"),
        (2, "", -1, "theirs"),
        (3, " é end", 6, "theirs"),
        *[(5, long_text, -1, "theirs")] * 2,
        (6, "tail", 4, "theirs"),
        (7, passage.upper(), -1, "theirs"),
    ]


def test_handles_empty_input(spark):
    assert repeated_passages(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, medium_data):
    expected = brute_force_passage_dedup(
        collect_sorted_tuples(
            read_table(spark, medium_data, "documents"), "doc_id", "text"
        )
    )
    assert any(n_removed for _, _, n_removed, _ in expected)
    assert (
        collect_sorted_tuples(
            queries.passage_duplicates(spark, medium_data), *COMPARED_COLUMNS
        )
        == expected
    )
