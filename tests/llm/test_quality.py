"""Test text statistics against a Python reference and both quality models on held-out labels."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarnflow.llm import queries
from tarnflow.llm.quality.classifier import (
    build_classifier_from_moments,
    fit_quality_classifier,
)
from tarnflow.llm.quality.rules import fit_quality_rules
from tarnflow.llm.quality.statistics import count_statistics
from tarnflow.llm.quality.trees import BoostingConfig, fit_forest
from tarnflow.sources.tables import read_table, create_small_df
from tests.llm.corpora import (
    documents,
    generate_words,
    collect_sorted_tuples,
    with_conflicting_columns,
)

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
TEXT_FRAGMENTS = [
    "a ",
    "a ",
    "A ",
    "b ",
    "a b a b a ",
    "\n",
    "\r",
    "é#",
    "\xa0",
    "\0",
    "abcdefghi",
    "😀|",
]


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (n, [word + "###" * (n % 2) for word in generate_words(n, 40 + n)])
        for n in range(40)
    ]
    labels = [(n, 1 - n % 2) for n in range(40)] + [
        (0, 1),
        (1, None),
        (None, 1),
        (2, 7),
    ]
    labels = create_small_df(spark, labels, "doc_id int, quality int")
    return with_conflicting_columns(documents(spark, rows)), with_conflicting_columns(
        labels
    )


@pytest.fixture(scope="module")
def odd_docs(spark):
    noisy_words = [word + "###" for word in generate_words(1, 50)]
    rows = [
        (1, None),
        (2, ""),
        (3, generate_words(1, 50)),
        (3, generate_words(1, 50)),
        (None, noisy_words),
    ]
    return with_conflicting_columns(
        documents(spark, [*rows, (4, generate_words(2, 200_000))])
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_counts_match_python_reference(texts):
    counts = count_statistics(pa.array(texts, pa.string()))
    assert list(zip(*(counts[name] for name in BASE_METRIC_COLUMNS))) == list(
        map(plain_counts, texts)
    )


def test_classifier_scores_match_gaussian_posteriors():
    rng = np.random.default_rng(1)
    classes = [
        rng.normal(size=(n, 3)) @ rng.normal(size=(3, 3)) + n / 100 for n in (50, 150)
    ]
    augmented = [np.column_stack([np.ones(len(points)), points]) for points in classes]
    model = build_classifier_from_moments(
        np.array([rows.T @ rows for rows in augmented]), 0.2, 0.1
    )

    points = np.vstack(classes)
    class_covs = [np.cov(samples.T, bias=True) for samples in classes]
    pooled_cov = (class_covs[0] + 3 * class_covs[1]) / 4
    weighted = []
    for samples, cov in zip(classes, class_covs):
        shrunk_cov = 0.9 * (0.8 * cov + 0.2 * pooled_cov) + 0.1 * np.diag(
            points.var(axis=0)
        )
        centered = points - samples.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(shrunk_cov), centered
        )
        weighted.append(
            (len(samples) + 1)
            * np.exp(-distances / 2)
            / np.linalg.det(shrunk_cov) ** 0.5
        )
    np.testing.assert_allclose(model.probabilities(points), weighted[1] / sum(weighted))


def test_boosted_trees_enforce_monotonic_constraints():
    rng = np.random.default_rng(1)
    points = rng.uniform(size=(3000, 3))
    signal = np.sin(12 * points) @ [1, 1, 1] + points @ [3, -3, 0]
    labels = (signal + rng.normal(size=3000) / 2 > 0).astype(int)

    def get_score_deltas(forest, feature):
        sweeps = np.repeat(points[:40], 100, axis=0)
        sweeps[:, feature] = np.tile(np.linspace(0, 1, 100), 40)
        return np.diff(forest.probabilities(sweeps).reshape(40, 100))

    unconstrained, constrained = (
        fit_forest(points, labels, signs, BoostingConfig())
        for signs in ([0] * 3, [1, -1, 0])
    )
    assert (
        get_score_deltas(unconstrained, 0).min()
        < 0
        < get_score_deltas(unconstrained, 1).max()
    )
    assert (
        get_score_deltas(constrained, 0).min()
        >= 0
        >= get_score_deltas(constrained, 1).max()
    )
    assert (
        get_score_deltas(constrained, 2).min()
        < 0
        < get_score_deltas(constrained, 2).max()
    )
    assert np.mean((unconstrained.probabilities(points) >= 0.5) == labels) > 0.88
    assert np.mean((constrained.probabilities(points) >= 0.5) == labels) > 0.75


def test_classifier_handles_edge_case_rows(examples, odd_docs):
    model = fit_quality_classifier(*examples)
    noisy, null, empty, good, duplicate, long = collect_sorted_tuples(
        model.score(odd_docs)
    )
    assert (noisy[2], good[2], duplicate, null[1:]) == (0, 1, good, empty[1:])
    assert null[1:] == (0, 0) and 0 <= long[1] <= 1
    filtered_df = model.keep_good(odd_docs)
    assert filtered_df.columns == odd_docs.columns
    assert collect_sorted_tuples(filtered_df, "doc_id") == collect_sorted_tuples(
        model.score(odd_docs).filter("predicted = 1"), "doc_id"
    )


def test_rules_handle_edge_case_rows(examples, odd_docs):
    verdicts_df = fit_quality_rules(*examples, max_examples=30).judge(odd_docs)
    assert collect_sorted_tuples(
        verdicts_df, "doc_id", "n_words", "base_failed", "kept"
    ) == [
        (None, 50, False, False),
        (1, 0, True, False),
        (2, 0, True, False),
        *[(3, 50, False, True)] * 2,
        (4, 200_000, False, True),
    ]


def test_scores_fall_back_to_smoothed_prior_when_a_class_is_missing(examples):
    docs, labels = examples
    for label_subset, prior in (
        (labels.limit(0), 0.5),
        (labels.filter("quality = 1"), 21 / 22),
    ):
        scores = collect_sorted_tuples(
            fit_quality_classifier(docs, label_subset).score(docs), "score"
        )
        assert scores == [(pytest.approx(prior),)] * 40
    rules = fit_quality_rules(docs.limit(0), labels)
    assert set(collect_sorted_tuples(rules.judge(docs), "score", "kept")) == {
        (0.5, True)
    }
    assert rules.judge(docs.limit(0)).isEmpty()
    assert fit_quality_classifier(docs.limit(0), labels).score(docs.limit(0)).isEmpty()


def test_classifier_is_accurate_on_held_out_documents(spark, medium_data):
    labels = dict(
        collect_sorted_tuples(
            read_table(spark, medium_data, "labels"), "doc_id", "quality"
        )
    )
    train_ids = {
        row.doc_id for row in queries.read_training_labels(spark, medium_data).collect()
    }
    rows = queries.quality_scores(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    assert train_ids.isdisjoint(row.doc_id for row in held_out)
    for label in (0, 1):
        assert (
            np.mean(
                [r.predicted == label for r in held_out if labels[r.doc_id] == label]
            )
            > 0.9
        )


def test_rules_compute_exact_counts_and_reject_low_quality_held_out_documents(
    spark, medium_data
):
    texts = dict(
        collect_sorted_tuples(
            read_table(spark, medium_data, "documents"), "doc_id", "text"
        )
    )
    held_out_df = read_table(spark, medium_data, "labels").filter(queries.is_held_out())
    rows = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, medium_data).collect()
    }
    assert {n: row[1:6] for n, row in rows.items()} == {
        n: plain_counts(texts[n]) for n in texts
    }
    for row in rows.values():
        assert row.base_failed == (
            row.n_words < 10 or 5 * row.n_repeat_words > row.n_words
        )
    labeled = [
        (rows[n], label)
        for n, label in collect_sorted_tuples(held_out_df, "doc_id", "quality")
    ]
    assert (
        np.mean([row.kept == (label and not row.base_failed) for row, label in labeled])
        > 0.97
    )
