"""Predefined queries that run the corpus operators on a data directory.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnflow.llm.decontamination import measure_contamination
from tarnflow.llm.dedup.minhash import near_duplicate_groups
from tarnflow.llm.dedup.passages import repeated_passages
from tarnflow.llm.dedup.sketches import MinHashConfig
from tarnflow.llm.quality.classifier import fit_quality_classifier
from tarnflow.llm.quality.rules import fit_quality_rules
from tarnflow.llm.tokens.bpe import encode_and_decode
from tarnflow.llm.tokens.packing import read_packed, write_packed
from tarnflow.llm.tokens.ranks import RankTokenizer
from tarnflow.llm.tokens.vocabulary import tokenizer_file
from tarnflow.llm.web.warc import extract_archived_pages, read_warc, write_warc
from tarnflow.sources.scratch import create_scratch_dir
from tarnflow.sources.tables import read_table

# Vocabulary files used by the queries, located in TOKENIZER_DIR.
WORD_VOCABULARY_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if there are fewer partitions than cores."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(parallelism)
        if docs.rdd.getNumPartitions() < parallelism
        else docs
    )


def is_held_out() -> Column:
    """Return a predicate matching the one third of documents held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels of the documents that are not held out."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def compute_token_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode documents; return token counts, digests of both results and ``ids``."""
    return encode_and_decode(docs, tokenizer_file(WORD_VOCABULARY_FILE)).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's probability of being good by quadratic discriminant analysis."""
    docs = read_documents(spark, data_dir)
    scored = fit_quality_classifier(docs, read_training_labels(spark, data_dir)).score(
        docs
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed rules and boosted trees."""
    docs = read_documents(spark, data_dir)
    scored = fit_quality_rules(docs, read_training_labels(spark, data_dir)).judge(docs)
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select("doc_id", *count_columns, "base_failed", "kept", "score")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    overlap = measure_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents at a similarity threshold of 0.85 over five-word shingles."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), MinHashConfig(min_percent=85)
    )


def passage_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's passages of 50 or more words that occur earlier in the corpus."""
    return repeated_passages(read_documents(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    return compute_token_digests(read_documents(spark, data_dir)).drop("ids")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and read them back from the shards."""
    output_dir = create_scratch_dir(spark, "packed")
    write_packed(
        read_documents(spark, data_dir),
        output_dir,
        RankTokenizer(tokenizer_file(BYTE_RANKS_FILE)),
    )
    return read_packed(spark, output_dir).select(
        "doc_ids",
        "doc_offsets",
        "cu_seqlens",
        F.element_at("cu_seqlens", -1).alias("n_tokens"),
        F.sha2("input_ids", 256).alias("ids_sha256"),
        F.sha2("position_ids", 256).alias("positions_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives with deduplicated payloads and read them back."""
    output_dir = create_scratch_dir(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), output_dir)
    return extract_archived_pages(read_warc(spark, output_dir))
