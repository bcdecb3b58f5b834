"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the ``labels`` and ``benchmark`` tables. All stages but the last preserve the input schema and pass
extra columns through unchanged, regardless of name. Every stage processes long texts without
truncation, accepts null and duplicate ids, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from tarnflow.llm.decontamination import drop_contaminated
from tarnflow.llm.dedup.minhash import drop_near_duplicates
from tarnflow.llm.dedup.passages import remove_duplicate_passages
from tarnflow.llm.dedup.sketches import MinHashConfig
from tarnflow.llm.quality.classifier import fit_quality_classifier
from tarnflow.llm.queries import (
    read_documents,
    compute_token_digests,
    read_training_labels,
)
from tarnflow.sources.scratch import create_scratch_dir
from tarnflow.sources.storage import store
from tarnflow.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in ``sf_dir``.

    Null and empty texts are dropped. Duplicate rows are kept or dropped together, and the 0.5 score
    threshold is inclusive.
    """
    training_docs = read_documents(spark, sf_dir)
    return fit_quality_classifier(
        training_docs, read_training_labels(spark, sf_dir)
    ).keep_good(docs)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Null and empty texts never count as duplicates and are kept. Identical or tied rows are
    deduplicated to a single row.
    """
    return drop_near_duplicates(docs, MinHashConfig(min_percent=80, shingle_words=5))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of 50 or more words, keeping the first occurrence.

    Documents left with no words are dropped. Null and empty input texts are kept, and duplicate
    rows are edited identically.
    """
    return remove_duplicate_passages(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded text.

    Null and empty texts produce no tokens. Duplicate input rows produce duplicate output rows.
    """
    return compute_token_digests(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", drop_benchmark_text),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    scratch_dir = create_scratch_dir(spark, "corpus-pipeline")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
