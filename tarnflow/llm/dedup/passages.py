"""Cutting repeated passages out of a corpus, with a sparse suffix array.

The aim is that of Lee et al., "Deduplicating training data makes language models better" (ACL
2022). A word is cut if it lies in a window of ``min_words`` words that also starts earlier in the
corpus: in a document with a lower id, or earlier in its own. Words are runs of anything but ASCII
white space. Their case counts; the white space between them does not.

Only suffixes at minimizer positions are kept, and only those whose first words occur twice are
spelled out and sorted. The suffixes of a passage that very many documents share are sorted in
pieces, whose first occurrences then meet in an aggregate.

Null and empty texts stay as they are; long texts are read whole. Rows that agree in id and text
are one document and get the same result. Null ids come first, and texts that share an id are
ordered by their hash. Other columns play no part.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnflow.llm.dedup.suffixes import (
    MATCH_SCHEMA,
    SELECTED_SUFFIX_SCHEMA,
    ENCODED_SUFFIX_SCHEMA,
    PassageDedupConfig,
    match_adjacent_suffixes,
    select_suffixes,
    encode_suffixes,
    rebatch_by_piece,
)
from tarnflow.llm.support.arrays import lengths_to_offsets
from tarnflow.llm.support.blocks import Columns, map_batches, iter_text_blocks
from tarnflow.llm.support.lookups import (
    document_key,
    might_contain,
    join_document_results,
    join_document_text,
)
from tarnflow.llm.support.spans import merge_spans
from tarnflow.llm.support.words import TokenizedTexts
from tarnflow.llm.support.workspace import SaveFn, workspace
from tarnflow.operators.joins import join_lookup
from tarnflow.sources.scratch import materialize

_SPAN_COLUMNS = ("key", "start", "end", "later")


def _build_sorted_suffixes(
    docs: DataFrame, selected: DataFrame, rule: PassageDedupConfig, save: SaveFn
) -> DataFrame:
    """Spell out and sort the suffixes that start like another one."""
    shared = save(
        selected.groupBy("gram")
        .count()
        .filter(F.col("count") > 1)
        .select("gram", F.ceil(F.col("count") / rule.piece_rows).alias("pieces"))
    )
    place = F.struct("gram", "position", "first_window", "last_window", "pieces")
    wanted = save(
        join_lookup(
            selected.filter(might_contain(shared, "gram")),
            shared,
            "gram",
            "inner",
            selected,
        )
        .groupBy("key")
        .agg(F.collect_set(place).alias("wanted"))
    )

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (encode_suffixes(block, rule) for block in iter_text_blocks(batches))

    return (
        map_batches(
            join_document_text(wanted, docs), spell, ENCODED_SUFFIX_SCHEMA, ["key"]
        )
        .withColumn("piece", F.pmod(F.xxhash64("key", "position"), "pieces"))
        .repartition("gram", "piece")
        .sortWithinPartitions("gram", "piece", "suffix")
    )


def _find_cross_piece_duplicates(firsts: DataFrame, save: SaveFn) -> DataFrame:
    """Return the spans of the windows that came first in more than one piece."""
    place = F.struct("key", "start")
    earliest = save(
        firsts.groupBy("gram", "window")
        .agg(F.min(place).alias("earliest"), F.count("*").alias("pieces"))
        .filter(F.col("pieces") > 1)
    )
    kinds = F.array_distinct(F.array(F.lit(False), place != F.col("earliest")))
    repeated = join_lookup(firsts, earliest, ["gram", "window"], "inner")
    return repeated.withColumn("later", F.explode(kinds)).select(*_SPAN_COLUMNS)


def _find_duplicate_spans(docs: DataFrame, rule: PassageDedupConfig) -> DataFrame:
    """Return the word counts and the ``cuts`` of each document that has a repeated passage."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (select_suffixes(block, rule) for block in iter_text_blocks(batches))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for rows in rebatch_by_piece(batches):
            yield from match_adjacent_suffixes(rows, rule)

    with workspace(docs.sparkSession, "repeated-passages") as save:
        texts = docs.select(document_key(), "text")
        selected = save(map_batches(texts, select, SELECTED_SUFFIX_SCHEMA, ["key"]))
        in_order = _build_sorted_suffixes(docs, selected, rule, save)
        matched = save(map_batches(in_order, match, MATCH_SCHEMA, ["key"]))
        echoed = selected.filter(F.col("echo_end").isNotNull())
        spans = (
            matched.filter(F.col("later").isNotNull())
            .select(*_SPAN_COLUMNS)
            .union(
                _find_cross_piece_duplicates(
                    matched.filter(F.col("later").isNull()), save
                )
            )
            .union(echoed.select("key", "first_window", "echo_end", F.lit(False)))
            .union(echoed.select("key", "echo_start", "echo_end", F.lit(True)))
        )
        later = F.col("later")
        words = F.col("end") - F.col("start")
        return materialize(
            merge_spans(spans.repartition("key"), "key", "later")
            .groupBy("key")
            .agg(
                F.sum(F.when(~later, words)).alias("n_repeated_words"),
                F.sum(F.when(later, words)).alias("n_removed_words"),
                F.sort_array(
                    F.collect_list(F.when(later, F.struct("start", "end")))
                ).alias("cuts"),
            )
        )


def _remove_spans(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """Take ordered, separate spans of words out of texts, each with the white space after it."""
    words = TokenizedTexts(texts)
    text = pc.list_parent_indices(cuts).to_numpy()
    first, after = (
        field.to_numpy() + words.bounds[text] for field in cuts.flatten().flatten()
    )
    text_ends = words.byte_bounds[1:] - 1
    cut_ends = np.minimum(
        np.append(words.starts, len(words.data))[after], text_ends[text]
    )
    edges = np.sort(
        np.concatenate([words.byte_bounds, text_ends, words.starts[first], cut_ends])
    )
    buffers = [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(words.data)]
    kept_and_cut = pa.Array.from_buffers(pa.string(), len(edges) - 1, buffers)
    kept = kept_and_cut.take(np.arange(0, len(kept_and_cut), 2))
    parts = lengths_to_offsets(np.bincount(text, minlength=len(texts)) + 1).astype(
        np.int32
    )
    return pc.binary_join(pa.ListArray.from_arrays(parts, kept), "")


def _deduplicated_text() -> Column:
    """Return ``row.text`` less its ``cuts``. Texts without any never leave the JVM."""

    @F.arrow_udf("string")
    def cut_spans(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        blocks = iter_text_blocks([pa.record_batch({"text": texts, "cuts": cuts})])
        return pa.concat_arrays([_remove_spans(*block.columns) for block in blocks])

    is_cut = F.col("n_removed_words") > 0
    text = F.col("row.text")
    return F.when(is_cut, cut_spans(F.when(is_cut, text), "cuts")).otherwise(text)


def repeated_passages(
    docs: DataFrame, rule: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return per row ``doc_id``, ``n_repeated_words``, ``n_removed_words``, ``cuts`` and ``text``.

    ``n_repeated_words`` includes first occurrences, which stay. ``cuts`` are the removed spans as
    word positions, and ``text`` is what remains.
    """
    return join_document_results(docs, _find_duplicate_spans(docs, rule)).select(
        "row.doc_id",
        F.coalesce("n_repeated_words", F.lit(0)).alias("n_repeated_words"),
        F.coalesce("n_removed_words", F.lit(0)).alias("n_removed_words"),
        F.coalesce("cuts", F.array()).alias("cuts"),
        _deduplicated_text().alias("text"),
    )


def remove_duplicate_passages(
    docs: DataFrame, rule: PassageDedupConfig = PassageDedupConfig()
) -> DataFrame:
    """Return the rows with their remaining ``text``, except those of which every word was cut.

    A numeric ``n_chars`` column follows the cuts. All other columns stay as they are.
    """
    findings = _find_duplicate_spans(docs, rule).filter(F.col("n_removed_words") > 0)
    untouched = F.col("cuts").isNull()
    row = F.col("row").withField("text", F.col("remaining"))
    if (kind := dict(docs.dtypes).get("n_chars")) in ("int", "bigint"):
        length = F.when(untouched, F.col("row.n_chars")).otherwise(
            F.length("remaining")
        )
        row = row.withField("n_chars", length.cast(kind))
    return (
        join_document_results(docs, findings)
        # As a generator's output, the text is cut once rather than again for the filter.
        .withColumn("remaining", F.explode(F.array(_deduplicated_text())))
        .filter(untouched | F.col("remaining").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )
