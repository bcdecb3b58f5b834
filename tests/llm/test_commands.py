"""End-to-end tests for the CLI commands, from crawl data to packed sequences."""

import pytest

from tarnflow import cli
from tarnflow.llm import __main__ as commands
from tarnflow.llm import queries
from tarnflow.llm.tokens.ledger import TokenLedger
from tarnflow.llm.tokens.vocabulary import tokenizer_file
from tarnflow.sources.storage import write_parquet
from tarnflow.sources.tables import create_small_df
from tests.llm.corpora import collect_sorted_tuples


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands ``@name`` to ``tmp_path/name`` and asserts success."""
    monkeypatch.setattr(cli, "build_session", lambda _: spark)

    def run_command(command):
        assert commands.main(command.replace("@", f"{tmp_path}/").split()) == 0, command

    return run_command


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: spark.read.parquet(f"{tmp_path}/{name}")


def test_cleans_counts_encodes_and_packs_documents(
    spark, run, table, small_data, tmp_path
):
    docs_path, labels_path, benchmark_path = (
        f"{small_data}/{name}.parquet" for name in ("documents", "labels", "benchmark")
    )
    vocabulary_path, ranks_path = map(
        tokenizer_file, ("byte_bpe_50k.json", queries.BYTE_RANKS_FILE)
    )
    run(f"judge-quality {docs_path} {labels_path} @judged")
    run(f"keep-good {docs_path} {labels_path} @good")
    run("drop-near-copies @good @unique")
    run("cut-repeats @unique @cut")
    run(f"decontaminate @cut {benchmark_path} @clean")
    run(f"count-tokens @ledger load {ranks_path} --added {docs_path}")
    run(f"count-tokens @ledger clean {ranks_path} --removed {docs_path} --added @clean")
    run(f"encode @clean {vocabulary_path} @ids")
    run(f"decode @ids {vocabulary_path} @decoded")
    run(f"pack @clean {ranks_path} @packed")

    row_counts = [table(name).count() for name in ("judged", "good", "unique", "clean")]
    assert row_counts == sorted(set(row_counts), reverse=True)
    assert collect_sorted_tuples(table("decoded")) == collect_sorted_tuples(
        table("clean"), "doc_id", "text"
    )
    totals_df = TokenLedger(spark, f"{tmp_path}/ledger").totals()
    ledger_tokens, encoded_tokens, packed_tokens = (
        df.groupBy().sum("n_tokens").first()[0]
        for df in (totals_df, table("ids"), table("packed/manifest"))
    )
    assert ledger_tokens == encoded_tokens == packed_tokens - row_counts[-1]


def test_archives_pages_and_filters_urls(spark, run, table, small_data, tmp_path):
    examples_df = create_small_df(
        spark, [("http://made-up.test/", True)], "url string, blocked boolean"
    )
    write_parquet(examples_df, f"{tmp_path}/examples")
    run(f"write-warc {small_data}/pages.parquet @archives")
    run("read-warc @archives @records")
    run(
        f"filter-urls {small_data}/pages.parquet @examples @verdicts --allow org com/ --block net"
    )
    assert table("records").count() == table("verdicts").count() > 0
    rule_verdicts = set(collect_sorted_tuples(table("verdicts"), "rule", "verdict"))
    assert rule_verdicts == {("org/", "allow"), ("com/", "allow"), ("net/", "block")}
