"""Test that each pipeline stage removes exactly the synthetic content it targets."""

from functools import partial

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tarnflow.llm import queries
from tarnflow.llm.tokens.vocabulary import tokenizer_file
from tarnflow.sources.storage import store, write_concurrently
from tarnflow.sources.tables import read_table
from tests.llm.corpora import documents, collect_sorted_tuples, with_conflicting_columns


def run_stages(spark, docs_df, data_dir, output_dir):
    """Run each stage on the previous stage's output and yield its result."""
    for name, stage in corpus_pipeline.STAGES:
        docs_df = store(stage(spark, docs_df, data_dir), str(output_dir / name))
        yield docs_df


def test_each_stage_removes_only_targeted_content(spark, small_data, tmp_path):
    benchmark_text = read_table(spark, small_data, "benchmark").first().text
    rng = np.random.default_rng(1)
    syllables = ["ba", "de", "fi", "go", "lu", "me", "ni", "ros"]

    def generate_word():
        return "".join(rng.choice(syllables, rng.integers(1, 4)))

    def generate_text(n_lines):
        """Generate synthetic prose with one sentence per line."""
        sentences = (
            " ".join(generate_word() for _ in range(25)) for _ in range(n_lines)
        )
        return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)

    original = generate_text(12)
    passage = generate_text(3)
    unique_text = generate_text(8)
    low_quality_text = generate_text(8).replace(" ", "### ")
    rows = [
        (1, original),
        (1, original),
        (2, f"{original} More."),
        (3, low_quality_text),
    ]
    rows += [
        (4, f"{generate_text(8)}\n{passage}"),
        (5, f"{passage}\n{unique_text}"),
        (6, f"{generate_text(8)} {benchmark_text}"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (None, generate_text(800))])
    )

    *filtered_dfs, encoded_df = run_stages(spark, docs_df, small_data, tmp_path)
    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)
    assert [
        [doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id")]
        for df in filtered_dfs
    ] == [
        [None, 1, 1, 2, 4, 5, 6],
        [None, 1, 4, 5, 6],
        [None, 1, 4, 5, 6],
        [None, 1, 4, 5],
    ]
    reference = Tokenizer.from_file(tokenizer_file(queries.WORD_VOCABULARY_FILE))
    ids = np.frombuffer(encoded_df.filter("doc_id = 5").first().ids, "<u4")
    assert ids.tolist() == reference.encode(unique_text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "rows", [[], [(None, None), (1, ""), (1, "")]], ids=["none", "blank"]
)
def test_only_classifier_drops_null_or_empty_text(spark, small_data, rows):
    docs_df = documents(spark, rows).selectExpr(
        "*", "string(NULL) AS lang", "bigint(NULL) AS n_chars"
    )
    stages = [
        partial(stage, spark, docs_df, small_data)
        for _, stage in corpus_pipeline.STAGES
    ]
    classified_df, *filtered_dfs, encoded_df = write_concurrently(spark, stages)
    assert classified_df.isEmpty()
    assert all(
        collect_sorted_tuples(df) == collect_sorted_tuples(docs_df)
        for df in filtered_dfs
    )
    assert collect_sorted_tuples(encoded_df, "doc_id", "n_tokens") == [
        (doc_id, 0) for doc_id, _ in rows
    ]


def test_pipeline_deduplicates_and_retains_most_high_quality_documents(
    spark, small_data
):
    digests_by_id = dict(
        collect_sorted_tuples(
            corpus_pipeline.run(spark, small_data), "doc_id", "ids_sha256"
        )
    )
    assert len(set(digests_by_id.values())) == len(digests_by_id)
    labels = collect_sorted_tuples(
        read_table(spark, small_data, "labels"), "doc_id", "quality"
    )
    assert (
        np.mean([doc_id in digests_by_id for doc_id, quality in labels if quality])
        > 0.75
    )
    assert (
        np.mean([doc_id in digests_by_id for doc_id, quality in labels if not quality])
        < 0.15
    )
