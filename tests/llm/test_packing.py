"""Test that sequence packing preserves all tokens and matches naive best-fit bin packing."""

import shutil
from collections import defaultdict
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarnflow.llm import queries
from tarnflow.llm.tokens.best_fit import best_fit_decreasing
from tarnflow.llm.tokens.packing import pack, read_packed, write_packed
from tarnflow.llm.tokens.ranks import RankTokenizer
from tarnflow.llm.tokens.vocabulary import tokenizer_file
from tarnflow.sources.tables import read_table
from tests.llm.corpora import (
    documents,
    generate_words,
    collect_sorted_tuples,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" \n\t\xa0\u2003\u3000\x85«…éa1'",
    "  ",
    " the",
    "'s",
    "<|endoftext|>",
]


@cache
def tokenizer():
    return RankTokenizer(tokenizer_file(queries.BYTE_RANKS_FILE))


def test_block_encoding_matches_per_text_encoding():
    rng = np.random.default_rng(1)
    encode_text = tokenizer().encoding().encode_ordinary
    texts = ["".join(rng.choice(TEXT_FRAGMENTS, rng.integers(9))) for _ in range(5000)]
    batches = [
        pa.record_batch({"text": pa.array(values, pa.string())})
        for values in (texts, [None, ""])
    ]
    for block, ids, counts in tokenizer().encode_blocks(batches):
        actual = [part.tolist() for part in np.split(ids, counts.cumsum()[:-1])]
        assert actual == [encode_text(text or "") for text in block["text"].to_pylist()]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16)), st.integers(16, 33))
def test_segment_tree_best_fit_matches_brute_force(sizes, capacity):
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + size <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + size)
    bins, offsets = best_fit_decreasing(np.array(sizes, int), capacity)
    assert sorted(np.bincount(bins, sizes)) == sorted(bin_loads)
    slots = [
        (bin_id, offset + i)
        for bin_id, offset, size in zip(bins, offsets, sizes)
        for i in range(size)
    ]
    assert len(set(slots)) == len(slots) and all(
        offset < capacity for _, offset in slots
    )


def test_pack_returns_expected_shard_arrays():
    shard = pack(
        np.array([7, 8, 9]), np.arange(1, 12), np.array([2, 6, 3]), length=4, pad=0
    )
    assert {name: values.tolist() for name, values in shard.items()} == {
        "input_ids": [[3, 4, 5, 6], [9, 10, 11, 0], [1, 2, 7, 8]],
        "position_ids": [[0, 1, 2, 3], [0, 1, 2, 0], [0, 1, 0, 1]],
        "cu_seqlens": [0, 4, 7, 9, 11],
        "row_segments": [0, 1, 2, 4],
        "doc_ids": [8, 9, 7, 8],
        "doc_offsets": [0, 0, 0, 4],
    }


def test_edge_case_rows_round_trip(spark, tmp_path):
    long_text = " ".join(generate_words(1, 50_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id é"),
        (4, long_text),
    ]
    output_dir = tmp_path / "with space"
    docs_df = with_conflicting_columns(documents(spark, rows))
    manifest_df = write_packed(
        docs_df, str(output_dir), tokenizer(), sequence_length=64
    )
    shutil.copy(
        output_dir / manifest_df.first().shard, output_dir / "of-a-lost-task.npz"
    )

    segments = defaultdict(list)
    for row in read_packed(spark, str(output_dir)).collect():
        ids, positions = (
            np.frombuffer(data, "<u2") for data in (row.input_ids, row.position_ids)
        )
        for doc_id, offset, (start, end) in zip(
            row.doc_ids, row.doc_offsets, pairwise(row.cu_seqlens)
        ):
            assert len(ids) == 64 and positions[start:end].tolist() == list(
                range(end - start)
            )
            segments[doc_id].append((offset, ids[start:end].tolist()))
    expected = defaultdict(list)
    encode_text = tokenizer().encoding().encode_ordinary
    for doc_id, text in rows:
        expected[doc_id] += [*encode_text(text or ""), tokenizer().end_of_text]
    actual = {
        doc_id: [token_id for _, ids in sorted(parts) for token_id in ids]
        for doc_id, parts in segments.items()
    }
    assert actual == expected


def test_handles_empty_input_and_rejects_existing_output(spark, tmp_path):
    assert write_packed(documents(spark, []), str(tmp_path), tokenizer()).isEmpty()
    assert read_packed(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_packed(documents(spark, []), str(tmp_path), tokenizer())


def test_query_packs_all_tokens_with_low_padding(spark, medium_data):
    encode_text = tokenizer().encoding().encode_ordinary
    token_counts = defaultdict(int)
    rows = queries.packed_sequences(spark, medium_data).collect()
    for row in rows:
        for doc_id, size in zip(row.doc_ids, np.diff(row.cu_seqlens)):
            token_counts[doc_id] += size
    docs = collect_sorted_tuples(
        read_table(spark, medium_data, "documents"), "doc_id", "text"
    )
    assert token_counts == {doc_id: len(encode_text(text)) + 1 for doc_id, text in docs}
    assert sum(row.n_tokens for row in rows) > 0.97 * 2048 * len(rows)
