"""Test streaming BPE encoding and decoding against the ``tokenizers`` library."""

import hashlib
import json
import random
import tracemalloc
from functools import cache
from itertools import islice, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tarnflow.llm import queries
from tarnflow.llm.tokens.bpe import decode_documents, encode_documents
from tarnflow.llm.tokens.transducer import MergeList
from tarnflow.llm.tokens.vocabulary import WINDOW_BYTES, Vocabulary, tokenizer_file
from tarnflow.sources.tables import read_table, create_small_df
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_words,
    collect_sorted_tuples,
    with_conflicting_columns,
)

WORD_ENDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EDGE_CASE_STRINGS = [
    *" \n\t\x1c\x85\xa0\u2003ΣİßǅÅ\u0301½²😀'_",
    "'s",
    "'LL",
    "  ",
    "12",
    "<|endoftext|>",
]

parametrize_tokenizers = pytest.mark.parametrize("name", [WORD_ENDS, BYTES])
text_strategy = st.lists(
    st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=4) | st.just("Word")
).map("".join)


@cache
def loaded(name):
    path = tokenizer_file(name)
    return Vocabulary(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(path)


def assert_same_ids(name, text, window_bytes=WINDOW_BYTES):
    vocabulary, reference = loaded(name)
    texts = [text, "", text[::-1]]
    ids, counts = vocabulary.encode(pa.array(texts), window_bytes)
    expected = [
        reference.encode(sample, add_special_tokens=False).ids for sample in texts
    ]
    assert (ids.tolist(), counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def run_transducer(merges, word):
    return merges.transduce(np.asarray(word), np.array([0]), np.array([len(word)]))


def collect_streamed_tokens(merges, word):
    return [
        token for _, tokens in run_transducer(merges, word) for token in tokens.tolist()
    ]


@parametrize_tokenizers
@settings(deadline=None, database=None, max_examples=400)
@given(text_strategy)
@example("")
def test_token_ids_match_reference(name, text):
    assert_same_ids(name, text)


@parametrize_tokenizers
@settings(deadline=None, database=None, max_examples=60)
@given(text_strategy, st.integers(1, 24))
@example("no spaces:" + "漢" * 40 + "  \n\n it's <|endoftext|> ", 1)
def test_token_ids_are_independent_of_window_boundaries(name, text, window_bytes):
    assert_same_ids(name, text, window_bytes)


def test_peak_memory_does_not_scale_with_text_length():
    def measure_peak_bytes(n_words):
        texts = pa.array([" ".join(generate_words(1, n_words))])
        vocabulary = loaded(WORD_ENDS)[0]
        tracemalloc.start()
        try:
            assert sum(len(ids) for ids, _ in vocabulary.stream(texts, 2**14)) > n_words
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert 1.5 * measure_peak_bytes(10_000) > measure_peak_bytes(200_000)


@parametrize_tokenizers
def test_latin_unicode_blocks_match_reference(name):
    samples = (f"a{char}b {char}{char} 1{char}" for char in map(chr, range(0x400)))
    assert_same_ids(name, " ".join(samples))


@parametrize_tokenizers
def test_words_longer_than_lookahead_match_reference(name):
    rng = random.Random(1)
    for alphabet in ("a", "ha", "-=", "etaoinshr", "aé漢"):
        assert_same_ids(
            name, "".join(rng.choices(alphabet, k=rng.randrange(9000, 12_000)))
        )
    capacity = loaded(name)[0].merges.capacity
    assert_same_ids(name, " ".join("o" * (capacity + delta) for delta in range(-3, 4)))


def test_very_long_word_is_encoded_incrementally():
    merges = loaded(WORD_ENDS)[0].merges
    long_word = np.broadcast_to(np.int32(64), 10**12)
    chunk_sizes = [
        len(tokens) for _, tokens in islice(run_transducer(merges, long_word), 20)
    ]
    assert (
        len(chunk_sizes) == 20
        and 0 < min(chunk_sizes) <= max(chunk_sizes) <= merges.capacity
    )


def test_lookahead_covers_chained_merges():
    """Each merge consumes the next rule's right symbol, so the last symbol affects the first token."""
    chained_rules = [(left, left + 1, 20 - left) for left in range(8, -1, -1)]
    merges = MergeList(chained_rules, np.arange(21), step_symbols=1)
    assert merges.lookahead == 9
    assert collect_streamed_tokens(merges, range(10)) == [20, 18, 16, 14, 12]
    assert collect_streamed_tokens(merges, range(9)) == [0, 19, 17, 15, 13]
    for offset in range(45):
        assert (
            collect_streamed_tokens(merges, [*[0] * offset, *range(10), *[0] * 50])[
                offset
            ]
            == 20
        )


def test_streaming_matches_whole_word_encoding_for_random_merges():
    rng = random.Random(2)
    for _ in range(150):
        rules = {}
        for merged_id in range(2, rng.randrange(3, 12)):
            unused_pairs = [
                pair
                for pair in product(range(merged_id), repeat=2)
                if pair not in rules
            ]
            rules[rng.choice(unused_pairs)] = merged_id
        word = rng.choices([0, 1], k=400)
        expected = bytes(word)
        for pair, merged_id in rules.items():
            expected = expected.replace(bytes(pair), bytes([merged_id]))
        merges = MergeList(
            [(*pair, token_id) for pair, token_id in rules.items()], np.arange(12), 12
        )
        assert bytes(collect_streamed_tokens(merges, word)) == expected


@parametrize_tokenizers
@settings(deadline=None, database=None, max_examples=15)
@given(st.lists(st.integers(94, 255) | st.integers(49_000, 50_300), min_size=30))
def test_incremental_decoding_matches_reference(name, ids):
    vocabulary, reference = loaded(name)
    decoder = vocabulary.decoder()
    text = (
        "".join(decoder.feed(np.array([token_id])) for token_id in ids)
        + decoder.finish()
    )
    assert text == reference.decode(ids, skip_special_tokens=False)


def test_rejects_unsupported_tokenizer():
    spec = json.loads(loaded(BYTES)[1].to_str()) | {"normalizer": {"type": "NFKC"}}
    with pytest.raises(ValueError, match="not supported"):
        Vocabulary(json.dumps(spec))


def test_edge_case_rows_round_trip(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " é\n😀 "),
        (3, " é\n😀 "),
        (None, " \n".join(generate_words(1, 60_000))),
    ]
    path = tokenizer_file(BYTES)
    docs_df = with_conflicting_columns(documents(spark, rows))
    decoded_df = decode_documents(encode_documents(docs_df, path), path)
    assert collect_sorted_tuples(decoded_df) == sort_rows(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert encode_documents(docs_df.limit(0), path).isEmpty()
    null_ids_df = create_small_df(spark, [(1, None)], "doc_id bigint, ids binary")
    assert collect_sorted_tuples(decode_documents(null_ids_df, path)) == [(1, "")]


def test_readable_decoding_replaces_end_of_word_markers_with_spaces(spark):
    path = tokenizer_file(WORD_ENDS)
    encoded_df = encode_documents(documents(spark, [(1, "Größe,\nça va")]), path)
    assert collect_sorted_tuples(decode_documents(encoded_df, path, readable=True)) == [
        (1, "größe , ça va ")
    ]


def test_query_digests_match_reference(spark, small_data):
    reference, expected = loaded(WORD_ENDS)[1], []
    for doc_id, text in collect_sorted_tuples(
        read_table(spark, small_data, "documents"), "doc_id", "text"
    ):
        ids = reference.encode(text, add_special_tokens=False).ids
        payloads = np.array(ids, "<u4").tobytes(), reference.decode(ids, False).encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(data).hexdigest() for data in payloads))
        )
    assert collect_sorted_tuples(queries.bpe_round_trip(spark, small_data)) == expected
