"""CLI for the corpus operators. Tables are Parquet and can use any Spark-supported storage."""

import sys
from argparse import Namespace
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tarnflow import cli
from tarnflow.commands.declaring import Command, define_argument, command
from tarnflow.llm.decontamination import WinnowingConfig, drop_contaminated
from tarnflow.llm.dedup.minhash import drop_near_duplicates
from tarnflow.llm.dedup.passages import remove_duplicate_passages
from tarnflow.llm.dedup.sketches import MinHashConfig
from tarnflow.llm.dedup.suffixes import PassageDedupConfig
from tarnflow.llm.quality.classifier import fit_quality_classifier
from tarnflow.llm.quality.rules import fit_quality_rules
from tarnflow.llm.tokens import bpe, ledger
from tarnflow.llm.tokens.packing import write_packed
from tarnflow.llm.tokens.ranks import RankTokenizer
from tarnflow.llm.web import warc
from tarnflow.llm.web.url_filter import UrlRule, fit_url_model, classify_urls
from tarnflow.sources.storage import write_parquet

_DOCUMENTS_ARG = define_argument("documents", "the table of doc_id and text")
_PAGES_ARG = define_argument("pages", "the table of page_id, url and html")
_LABELS_ARG = define_argument(
    "labels", "the table of doc_id and quality, 0 or 1, for some of the documents"
)
_TARGET_ARG = define_argument("target", "a new folder to write")
_VOCABULARY_ARG = define_argument("vocabulary", "a tokenizer's JSON file")
_RANKS_ARG = define_argument("ranks", "a tokenizer's rank file")


def _write(df: DataFrame, args: Namespace) -> None:
    write_parquet(df, args.target, mode="error")


@command(
    _PAGES_ARG,
    define_argument("examples", "the table of url and blocked to learn from"),
    _TARGET_ARG,
    define_argument(
        "--allow", "rules such as example.org/docs/", nargs="*", default=[]
    ),
    define_argument("--block", "rules of the same form", nargs="*", default=[]),
)
def filter_urls(spark: SparkSession, args: Namespace) -> None:
    """Allow or block each page URL by longest matching rule, falling back to a trained model."""
    patterns_by_action = {"allow": args.allow, "block": args.block}
    rules = [
        UrlRule.parse(action, pattern)
        for action, patterns in patterns_by_action.items()
        for pattern in patterns
    ]
    model = fit_url_model(spark.read.parquet(args.examples))
    _write(classify_urls(spark.read.parquet(args.pages), model, rules), args)


@command(_PAGES_ARG, _TARGET_ARG)
def write_warc(spark: SparkSession, args: Namespace) -> None:
    """Write pages as WARC archives, deduplicating identical payloads."""
    warc.write_warc(spark.read.parquet(args.pages), args.target)


@command(define_argument("archives", "a folder of .warc.gz files"), _TARGET_ARG)
def read_warc(spark: SparkSession, args: Namespace) -> None:
    """Unpack WARC archives of any size into a table of records."""
    _write(warc.read_warc(spark, args.archives), args)


@command(
    _DOCUMENTS_ARG,
    _LABELS_ARG,
    _TARGET_ARG,
    define_argument("--min-score", "from 0 to 1", type=float, default=0.5),
)
def keep_good(spark: SparkSession, args: Namespace) -> None:
    """Keep documents that the quality classifier predicts to be prose."""
    docs = spark.read.parquet(args.documents)
    classifier = fit_quality_classifier(docs, spark.read.parquet(args.labels))
    _write(classifier.keep_good(docs, args.min_score), args)


@command(_DOCUMENTS_ARG, _LABELS_ARG, _TARGET_ARG)
def judge_quality(spark: SparkSession, args: Namespace) -> None:
    """Evaluate the quality rules and write each document's statistics and result."""
    docs = spark.read.parquet(args.documents)
    _write(fit_quality_rules(docs, spark.read.parquet(args.labels)).judge(docs), args)


@command(
    _DOCUMENTS_ARG,
    _TARGET_ARG,
    define_argument("--percent", "the least similarity", type=int, default=80),
)
def drop_near_copies(spark: SparkSession, args: Namespace) -> None:
    """Keep one document per cluster of exact and near duplicates."""
    _write(
        drop_near_duplicates(
            spark.read.parquet(args.documents), MinHashConfig(args.percent)
        ),
        args,
    )


@command(
    _DOCUMENTS_ARG,
    _TARGET_ARG,
    define_argument("--words", "the shortest passage", type=int, default=50),
)
def cut_repeats(spark: SparkSession, args: Namespace) -> None:
    """Remove duplicate passages, keeping the first occurrence of each."""
    config = PassageDedupConfig(args.words, gram_words=max(args.words // 3, 1))
    _write(remove_duplicate_passages(spark.read.parquet(args.documents), config), args)


@command(
    _DOCUMENTS_ARG,
    define_argument("benchmark", "the table of item_id and text"),
    _TARGET_ARG,
    define_argument(
        "--words", "how many shared words in a row contaminate", type=int, default=10
    ),
)
def decontaminate(spark: SparkSession, args: Namespace) -> None:
    """Drop documents that contain benchmark text."""
    docs, benchmark = map(spark.read.parquet, (args.documents, args.benchmark))
    _write(
        drop_contaminated(
            docs, benchmark, WinnowingConfig(args.words, args.words // 2 + 1)
        ),
        args,
    )


@command(_DOCUMENTS_ARG, _VOCABULARY_ARG, _TARGET_ARG)
def encode(spark: SparkSession, args: Namespace) -> None:
    """Tokenize documents and write their token ids."""
    _write(
        bpe.encode_documents(spark.read.parquet(args.documents), args.vocabulary), args
    )


@command(
    define_argument("encoded", "the table of doc_id and ids"),
    _VOCABULARY_ARG,
    _TARGET_ARG,
)
def decode(spark: SparkSession, args: Namespace) -> None:
    """Decode token ids into readable text."""
    encoded_docs = spark.read.parquet(args.encoded)
    _write(bpe.decode_documents(encoded_docs, args.vocabulary, readable=True), args)


@command(
    _DOCUMENTS_ARG,
    _RANKS_ARG,
    _TARGET_ARG,
    define_argument("--length", "of a sequence", type=int, default=2048),
)
def pack(spark: SparkSession, args: Namespace) -> None:
    """Pack documents into binary shards of training sequences."""
    docs = spark.read.parquet(args.documents)
    write_packed(docs, args.target, RankTokenizer(args.ranks), args.length)


@command(
    define_argument("ledger", "the folder of the token totals"),
    define_argument(
        "batch_id", "a name for this change, under which it can be repeated"
    ),
    _RANKS_ARG,
    define_argument(
        "--added", "documents that enter the corpus, or their revised versions"
    ),
    define_argument("--removed", "documents that leave it, or their earlier versions"),
)
def count_tokens(spark: SparkSession, args: Namespace) -> None:
    """Apply corpus inserts and deletes, then show the token totals by source and language."""
    token_ledger = ledger.TokenLedger(spark, args.ledger)
    tokenizer = RankTokenizer(args.ranks)
    deltas = [
        to_delta(ledger.count_tokens(spark.read.parquet(path), tokenizer))
        for to_delta, path in (
            (ledger.inserts, args.added),
            (ledger.deletes, args.removed),
        )
        if path
    ]
    if deltas:
        token_ledger.commit(args.batch_id, reduce(DataFrame.union, deltas))
    token_ledger.totals().orderBy("n_tokens", ascending=False).show(50, truncate=False)


COMMANDS = [member for member in list(vars().values()) if isinstance(member, Command)]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a corpus command and return the process exit code."""
    return cli.main(argv, cli.build_parser(COMMANDS, "python -m tarnflow.llm", __doc__))


if __name__ == "__main__":
    sys.exit(main())
