"""Classify URLs as allowed or blocked using rules, with a trained model as the fallback.

The model is a logistic regression on hashed character n-grams of the host and path. Features,
gradients and scores are all Spark SQL expressions, so rows never leave the JVM. The weights are a
fixed-size array, and inference is a single projection with no join or shuffle.

The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased; the
path runs from there to ``?`` or ``#``. A null URL, or one without ``://``, has an empty host and
path. Long URLs are not truncated. Duplicate rows get the same verdict, and each counts as a
training example. A score of exactly 0.5 is allowed, so a model trained on no examples allows every
URL. Other columns are ignored.
"""

import string
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.functions.arrays import evaluate_once
from tarnflow.llm.support.sampling import hash_sample
from tarnflow.llm.web.descent import minimize
from tarnflow.sources.scratch import materialize

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_NGRAM_SIZES = (3, 4, 5)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @classmethod
    def parse(cls, verdict: str, text: str) -> "UrlRule":
        """Parse a rule such as ``example.org/docs/``."""
        host, _, path = text.partition("/")
        return cls(verdict, host.lower(), f"/{path}")

    def __str__(self) -> str:
        return self.host + self.path


def _extract_host_and_path() -> tuple[Column, Column]:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, n)
        for n in (1, 2)
    )
    lowercase_host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return lowercase_host.alias("host"), path.alias("path")


def _build_hashed_features(num_features: int) -> Column:
    """Return a URL's sparse features as ``slot``/``value`` structs; the last slot is the intercept.

    Host and path are each scaled to roughly unit norm, so a long path cannot dominate the host.
    """

    def ngram_features(col_name: str) -> Column:
        padded = F.concat(F.lit("^"), col_name, F.lit("$"))
        ngrams = (
            F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))."))
            for n in _NGRAM_SIZES
        )
        value = F.pow(len(_NGRAM_SIZES) * F.octet_length(col_name), -0.5).alias("value")

        def hash_ngram(ngram: Column) -> Column:
            slot = F.pmod(F.hash(F.lit(col_name), ngram), F.lit(num_features))
            return F.struct(slot.alias("slot"), value)

        return F.transform(F.concat(*ngrams), hash_ngram)

    intercept = F.struct(F.lit(num_features).alias("slot"), F.lit(1.0).alias("value"))
    return F.concat(ngram_features("host"), ngram_features("path"), F.array(intercept))


def _log_odds(features: Column, weights: np.ndarray) -> Column:
    def weighted_sum(weight_array: Column) -> Column:
        return F.aggregate(
            features, F.lit(0.0), lambda acc, x: acc + weight_array[x.slot] * x.value
        )

    # One string literal, constant-folded into an array, is far cheaper than a literal per weight.
    # In-memory rows are evaluated before constant folding, so avoid reparsing it for each n-gram.
    weight_strings = F.split(F.lit(",".join(map(repr, weights.tolist()))), ",")
    return evaluate_once(weight_strings.cast("array<double>"), weighted_sum)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression weights: one per n-gram hash bucket, followed by the intercept."""

    weights: np.ndarray

    def block_score(self) -> Column:
        """Return the probability that a URL should be blocked, given its ``host`` and ``path``."""
        return _sigmoid(
            _log_odds(_build_hashed_features(len(self.weights) - 1), self.weights)
        )


def fit_url_model(
    examples: DataFrame,
    num_features: int = 2**14,
    l2_penalty: float = 0.1,
    max_examples: int = 20_000,
) -> UrlModel:
    """Fit an L2-regularized model on at most ``max_examples`` rows of ``url`` and ``blocked``.

    Rows are sampled deterministically by hash. Unlabeled rows are ignored.
    """
    labeled = examples.select("url", F.col("blocked").cast("int").alias("label"))
    sample = hash_sample(labeled.dropna(subset="label"), max_examples)
    sample = sample.select("label", *_extract_host_and_path())
    # The sample size is bounded, so each pass runs as one small task without a shuffle.
    sample = materialize(
        sample.select("label", _build_hashed_features(num_features).alias("x"))
    ).coalesce(1)
    margin, label = F.col("margin"), F.col("label")
    log_loss = (
        F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin))) - label * margin
    )
    terms = (log_loss.alias("loss"), (_sigmoid(margin) - label).alias("error"), "x")

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        slot_totals = (
            sample.withColumn("margin", _log_odds(F.col("x"), weights))
            .select(*terms)
            .select("loss", "error", F.inline("x"))
            .groupBy("slot")
            .agg(F.sum(F.col("error") * F.col("value")), F.sum("loss"))
        )
        loss = l2_penalty * (weights @ weights) / 2
        gradient = l2_penalty * weights
        for slot, slot_gradient, slot_loss in slot_totals.collect():
            gradient[slot] += slot_gradient
            if slot == num_features:
                loss += slot_loss
        return loss, gradient

    return UrlModel(minimize(loss_and_gradient, np.zeros(num_features + 1)))


def _longest_matching_rule(rules: Iterable[UrlRule]) -> Column:
    """Return the longest matching rule, breaking ties by longer host, then block over allow."""
    host, matches = F.col("host"), []
    for rule in sorted(
        rules, key=lambda r: (len(str(r)), len(r.host), r.verdict), reverse=True
    ):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(
                f"a rule's verdict is allow or block, not {rule.verdict!r}"
            )
        host_matches = (host == rule.host) | host.endswith(f".{rule.host}")
        rule_struct = F.struct(
            F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        matches.append(
            F.when(host_matches & F.col("path").startswith(rule.path), rule_struct)
        )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Iterable[UrlRule] = ()
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``block_score``."""
    model_verdict = F.when(F.col("block_score") > 0.5, "block").otherwise("allow")
    return (
        pages.select("page_id", *_extract_host_and_path())
        .withColumns(
            {"fit": _longest_matching_rule(rules), "block_score": model.block_score()}
        )
        .withColumn("verdict", F.coalesce("fit.verdict", model_verdict))
        .select("page_id", "host", "path", "fit.rule", "verdict", "block_score")
    )
