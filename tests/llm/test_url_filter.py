"""Test URL parsing, rule matching and model generalization to unseen hosts."""

import random

import numpy as np
import pytest

from tarnflow.llm.web.descent import minimize
from tarnflow.llm.web.url_filter import UrlModel, UrlRule, fit_url_model, classify_urls
from tarnflow.sources.tables import create_small_df
from tests.llm.corpora import collect_sorted_tuples, with_conflicting_columns

BLOCK_ALL_MODEL = UrlModel(np.array([0.0, 0.0, 1.0]))


def pages(spark, urls):
    return with_conflicting_columns(
        create_small_df(spark, enumerate(urls), "page_id long, url string")
    )


def generate_labeled_urls(seed, count):
    """Yield synthetic (url, blocked) pairs; blocked URLs have a spam keyword in the host or path."""
    rng = random.Random(seed)
    for _ in range(count):
        blocked = rng.random() < 0.4
        name = "".join(rng.choices("bcdfglmnprst", k=6))
        word = rng.choice(
            ["casino", "pills"] if blocked else ["library", "garden", "news"]
        )
        yield rng.choice(
            [f"http://{word}{name}.test/", f"http://{name}.test/{word}/7"]
        ), blocked


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    rules = [
        UrlRule("allow", "org"),
        *(UrlRule(action, "a.org", "/x") for action in ("block", "allow")),
    ]
    cases = {
        "http://A.org/xy?q=/z": ("a.org", "/xy", "a.org/x", "block"),
        "http://b.a.org/x#top": ("b.a.org", "/x", "a.org/x", "block"),
        "http://ba.org/x": ("ba.org", "/x", "org/", "allow"),
        "http://a.org/X": ("a.org", "/X", "org/", "allow"),
        "http://a.org?next=http://b.org/": ("a.org", "", None, "block"),
        "://ÉA.org:80/\n": ("Éa.org:80", "/\n", None, "block"),
        "a.org/x": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
        "x://org/" + "é" * 200_000: ("org", "/" + "é" * 200_000, "org/", "allow"),
    }
    rows = collect_sorted_tuples(
        classify_urls(pages(spark, [*cases] * 2), BLOCK_ALL_MODEL, rules)
    )
    assert [row[1:5] for row in rows] == [*cases.values()] * 2


def test_ngram_model_generalizes_to_unseen_urls(spark):
    examples = [
        *generate_labeled_urls(1, 300),
        (None, False),
        ("http://casino.test/", None),
    ]
    model = fit_url_model(
        create_small_df(spark, examples, "url string, blocked boolean")
    )
    urls, labels = zip(*generate_labeled_urls(2, 200))
    classified_df = classify_urls(pages(spark, urls), model)
    predictions = [
        verdict == "block"
        for _, verdict in collect_sorted_tuples(classified_df, "page_id", "verdict")
    ]
    assert np.mean(np.equal(predictions, labels)) > 0.97


def test_classification_runs_in_jvm_without_shuffle_or_join(spark, capsys):
    urls = spark.range(5).selectExpr("id AS page_id", "concat('x://', id) AS url")
    classify_urls(urls, BLOCK_ALL_MODEL, [UrlRule("allow", "org")]).explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Exchange", "Join")
    )


def test_handles_empty_input_and_conflicting_labels(spark):
    for examples in ([], [("x://a/", True), ("x://a/", False)]):
        model = fit_url_model(
            create_small_df(spark, examples, "url string, blocked boolean")
        )
        classified_df = classify_urls(pages(spark, ["x://a/"]), model)
        assert collect_sorted_tuples(classified_df, "verdict", "block_score") == [
            ("allow", 0.5)
        ]
    assert classify_urls(pages(spark, []), model).isEmpty()


def test_minimize_converges_on_ill_conditioned_quadratic():
    scales = np.array([1.0, 30.0, 1000.0])
    optimum = np.array([3.0, -2.0, 0.5])
    solution = minimize(
        lambda x: (1 + scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)),
        np.zeros(3),
        1e-12,
    )
    assert solution == pytest.approx(optimum, abs=1e-4)
