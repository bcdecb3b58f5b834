"""Test that token ledger totals stay consistent with the documents currently in the corpus."""

import pytest

from tarnflow.llm import queries
from tarnflow.llm.tokens import ledger as ledger_module
from tarnflow.llm.tokens.ledger import (
    TokenLedger,
    count_tokens,
    deletes,
    inserts,
    compute_revision_deltas,
)
from tarnflow.llm.tokens.ranks import RankTokenizer
from tarnflow.llm.tokens.vocabulary import tokenizer_file
from tarnflow.sources.tables import create_small_df
from tests.llm.corpora import (
    generate_words,
    collect_sorted_tuples,
    with_conflicting_columns,
)


@pytest.fixture
def counts(spark):
    schema = "source string, lang string, tokenizer_version string, n_tokens int"
    return lambda *rows: with_conflicting_columns(create_small_df(spark, rows, schema))


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path))


def test_totals_reflect_inserts_revisions_and_deletes(ledger, counts):
    duplicated = ("web", "en", "v1", 10)
    revised = ("web", "en", "v1", 5)
    relabeled = ("web", "de", "v1", 3)
    assert collect_sorted_tuples(ledger.totals()) == []
    ledger.commit(
        0,
        inserts(
            counts(duplicated, duplicated, revised, relabeled, (None, None, "v2", None))
        ),
    )
    deltas_df = compute_revision_deltas(
        counts(revised, relabeled),
        counts(("web", "en", "v1", 7), ("web", "fr", "v1", 3)),
    )
    ledger.commit(1, deltas_df.union(deletes(counts(duplicated))))
    ledger.commit(2, inserts(counts()))
    assert collect_sorted_tuples(ledger.totals()) == [
        (None, None, "v2", 1, 0),
        ("web", "en", "v1", 2, 17),
        ("web", "fr", "v1", 1, 3),
    ]


def test_commit_is_idempotent_across_compaction(ledger, counts):
    batch_df = inserts(counts(("web", "en", "v1", 10)))
    assert [ledger.commit(batch_id, batch_df) for batch_id in ("a", "b", "a")] == [
        True,
        True,
        False,
    ]
    ledger.compact()
    ledger.compact()
    assert len({path.rsplit("/", 1)[0] for path in ledger.totals().inputFiles()}) == 1
    assert [ledger.commit(batch_id, batch_df) for batch_id in ("b", "c")] == [
        False,
        True,
    ]
    assert collect_sorted_tuples(ledger.totals()) == [("web", "en", "v1", 3, 30)]


def test_batch_without_commit_marker_is_ignored_until_retried(
    ledger, counts, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("the storage is gone")

    batch_df = inserts(counts(("web", "en", "v1", 10)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ledger_module, "write_note", raise_storage_error)
        ledger.commit("a", batch_df)
    assert collect_sorted_tuples(ledger.totals()) == []
    assert ledger.commit("a", batch_df)
    assert collect_sorted_tuples(ledger.totals()) == [("web", "en", "v1", 1, 10)]


def test_rejects_path_traversal_in_batch_id(ledger, counts):
    with pytest.raises(ValueError, match="batch id"):
        ledger.commit("../a", inserts(counts()))


def test_counts_all_tokens_in_edge_case_documents(spark, ledger):
    tokenizer = RankTokenizer(tokenizer_file(queries.BYTE_RANKS_FILE))
    long_text = " ".join(generate_words(1, 100_000))
    rows = [
        (1, None, "a", None),
        (2, "", "a", None),
        *[(None, long_text, "b", "en")] * 2,
    ]
    docs_df = create_small_df(
        spark, rows, "doc_id bigint, text string, source string, lang string"
    )
    ledger.commit(
        "all", inserts(count_tokens(with_conflicting_columns(docs_df), tokenizer))
    )
    ledger.commit("none", inserts(count_tokens(docs_df.limit(0), tokenizer)))
    assert collect_sorted_tuples(ledger.totals()) == [
        ("a", None, tokenizer.version, 2, 0),
        (
            "b",
            "en",
            tokenizer.version,
            2,
            2 * len(tokenizer.encoding().encode_ordinary(long_text)),
        ),
    ]
