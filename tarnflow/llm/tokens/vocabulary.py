"""Byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library.

Two kinds are supported: those that preserve whitespace, and those that lowercase the text, drop
whitespace and use an end-of-word suffix instead.
"""

import json
import os
import re
from collections.abc import Iterator
from itertools import count
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from tarnflow.llm.support.arrays import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    dictionary_encode_slices,
    gathered,
    concat_ranges,
    segment_sums,
)
from tarnflow.llm.tokens.transducer import MergeList, TextDecoder

# Bytes of text encoded at a time. Intermediate arrays use about 30x this much memory.
WINDOW_BYTES = 2**20

# Pre-tokenization pattern for vocabularies that preserve whitespace.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Normalization steps for vocabularies that use an end-of-word suffix.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

# Lookup table of bytes that can end a UTF-8 whitespace character.
_MAY_END_SPACE = np.isin(
    np.arange(256),
    [char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()],
)

# Code points below the combining marks are already normalized and stable across Unicode versions.
_STARTS_BEYOND_LATIN = np.arange(256) >= "\u0300".encode()[0]

# A run of these letters is one word in every supported vocabulary and is unchanged by lowercasing.
_LOWERCASE_LETTERS = "".join(
    char for char in map(chr, range(256)) if category(char) == "Ll"
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused one from U+0100."""
    fallback_chars = map(chr, count(256))
    latin1_chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in latin1_chars
    ]


def _get_word_pattern(spec: dict) -> str:
    """Return the pre-tokenization pattern, or raise ``ValueError`` for an unsupported tokenizer."""
    model = spec["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    is_plain_bpe = model["type"] == "BPE" and not any(
        model.get(option) for option in unsupported_options
    )
    if is_plain_bpe and not any(
        token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
    ):
        match spec["normalizer"], spec["pre_tokenizer"]:
            case None, {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "use_regex": True,
            }:
                return WORD_PATTERN
            case {"normalizers": normalizers}, {
                "pretokenizers": [
                    {
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            } if (
                normalizers == _NORMALIZERS and " " not in pattern
            ):
                if regex.findall(pattern, _LOWERCASE_LETTERS) == [_LOWERCASE_LETTERS]:
                    return pattern
    raise ValueError("this kind of tokenizer is not supported")


def _chunk_bounds(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return chunk offsets that never split a word.

    Chunks break at text boundaries and wherever a space or newline follows non-whitespace.
    """
    spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces] = ~_MAY_END_SPACE[data[spaces - 1]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _iter_windows(
    data: np.ndarray, text_offsets: np.ndarray, window_bytes: int
) -> Iterator[np.ndarray]:
    """For each window, yield the offsets of as many whole chunks as fit in ``window_bytes``.

    A window grows only when a single chunk exceeds that size.
    """
    start, size = 0, window_bytes
    while start < len(data):
        text_ends = text_offsets[
            (start < text_offsets) & (text_offsets <= start + size)
        ]
        chunk_offsets = start + _chunk_bounds(
            data[start : start + size], np.append(0, text_ends - start)
        )
        if len(chunk_offsets) == 1:
            size *= 2
        else:
            yield chunk_offsets
            start, size = chunk_offsets[-1], window_bytes


class Vocabulary:
    """A BPE encoder and decoder built from tokenizer JSON, matching the ``tokenizers`` library."""

    def __init__(self, content: str):
        spec = json.loads(content)
        self._words = regex.compile(_get_word_pattern(spec)).findall
        self._folds = spec["normalizer"] is not None
        self._has_decoder = spec["decoder"] is not None
        if self._has_decoder and spec["decoder"]["type"] != "ByteLevel":
            raise ValueError("this kind of decoder is not supported")
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._unicode_rules = Tokenizer.from_str(json.dumps(spec | empty_model))

        vocab = spec["model"]["vocab"]
        self._word_end = spec["model"].get("end_of_word_suffix") or ""
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self._ids = vocab | self._special
        if any(
            len(self._words(token)) < 2 or token.split() != [token]
            for token in self._special
        ):
            raise ValueError(
                "special tokens that are words or hold white space are not supported"
            )
        escaped_tokens = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._special_pattern = re.compile(f"({'|'.join(escaped_tokens) or '(?!)'})")
        special_first_bytes = [token.encode()[0] for token in self._special]
        self._needs_care = _STARTS_BEYOND_LATIN | np.isin(
            np.arange(256), special_first_bytes
        )

        self._symbols = np.array(
            [vocab[char] for char in _bytes_to_unicode()], np.int32
        )
        end_of_word_ids = np.arange(max(self._ids.values()) + 1)
        end_of_word_ids[self._symbols] = [
            vocab[char + self._word_end] for char in _bytes_to_unicode()
        ]
        raw_merges = spec["model"]["merges"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges
        )
        self.merges = MergeList(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], end_of_word_ids
        )

    def _split_with_care(self, chunk: str) -> list[str]:
        """Split off special tokens, then pre-tokenize using the Unicode rules of ``tokenizers``."""
        words = []
        for part in self._special_pattern.split(chunk):
            if part in self._special:
                words.append(part)
                continue
            if self._folds:
                part = self._unicode_rules.normalizer.normalize_str(part)
            pre_tokens = self._unicode_rules.pre_tokenizer.pre_tokenize_str(part)
            words += [part[start:end] for _, (start, end) in pre_tokens]
        return words

    def _split_each(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split chunks into words and special tokens, and return them with per-chunk offsets."""
        data, chunk_offsets = get_bytes_and_offsets(chunks)
        slow_path_flags = segment_sums(self._needs_care[data], chunk_offsets).tolist()
        words, offsets = [], [0]
        for chunk, needs_slow_path in zip(
            chunks.to_numpy(zero_copy_only=False), slow_path_flags
        ):
            if needs_slow_path:
                words += self._split_with_care(chunk)
            else:
                words += self._words(chunk.lower() if self._folds else chunk)
            offsets.append(len(words))
        return pa.array(words, pa.large_string()), np.array(offsets)

    def _split(self, chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split like ``_split_each``, with a fast path for the common case of one lowercase word."""
        chunks = chunks.cast(pa.large_string())
        is_word = pc.match_substring_regex(chunks, f"^ ?[{_LOWERCASE_LETTERS}]+$")
        fallback_indices = np.flatnonzero(pc.invert(is_word))
        words, offsets = self._split_each(chunks.take(fallback_indices))
        starts = np.arange(len(chunks))
        counts = np.ones(len(chunks), np.int64)
        starts[fallback_indices], counts[fallback_indices] = len(chunks) + offsets[
            :-1
        ], np.diff(offsets)
        unsplit_chunks = pc.ascii_ltrim(chunks, " ") if self._folds else chunks
        return pa.concat_arrays([unsplit_chunks, words]).take(
            concat_ranges(starts, counts)
        ), lengths_to_offsets(counts)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words with the transducer and return the token ids with per-word offsets."""
        data, offsets = get_bytes_and_offsets(words)
        symbols = self._symbols[data]
        starts = offsets[:-1]
        ends = offsets[1:].copy()
        for token, token_id in self._special.items():
            if (word_index := pc.index(words, token).as_py()) >= 0:
                symbols[starts[word_index]], ends[word_index] = (
                    token_id,
                    starts[word_index] + 1,
                )
        step_outputs = [
            np.zeros((2, 0), np.int64),
            *self.merges.transduce(symbols, starts, ends),
        ]
        word_indices, ids = np.concatenate(step_outputs, axis=1)
        counts = np.bincount(word_indices, minlength=len(words))
        return ids[word_indices.argsort(kind="stable")].astype(
            "<u4"
        ), lengths_to_offsets(counts)

    def stream(
        self, texts: pa.Array, window_bytes: int = WINDOW_BYTES
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield token ids and per-text token counts, one window at a time.

        Memory use depends on the window size and the longest run without a space or newline, not
        on text length. Within a window, each distinct chunk is split only once and each distinct
        word is encoded only once.
        """
        data, text_offsets = get_bytes_and_offsets(texts)
        for chunk_offsets in _iter_windows(data, text_offsets, window_bytes):
            unique_chunks, chunk_indices = dictionary_encode_slices(data, chunk_offsets)
            words, word_offsets = self._split(unique_chunks)
            dict_array = words.dictionary_encode()
            encoded_words = self._encode_words(dict_array.dictionary)
            ids, counts = gathered(
                *encoded_words, dict_array.indices.to_numpy(), word_offsets
            )
            first_chunk_indices = np.searchsorted(chunk_offsets[:-1], text_offsets)
            yield gathered(
                ids, lengths_to_offsets(counts), chunk_indices, first_chunk_indices
            )

    def encode(
        self, texts: pa.Array, window_bytes: int = WINDOW_BYTES
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts and return the concatenated token ids and per-text token counts."""
        id_buffer = bytearray()
        total_counts = np.zeros(len(texts), np.int64)
        for ids, counts in self.stream(texts, window_bytes):
            id_buffer += ids.data
            total_counts += counts
        return np.frombuffer(id_buffer, "<u4"), total_counts

    def decoder(self, readable: bool = False) -> TextDecoder:
        """Return a decoder that keeps special tokens and skips unknown ids.

        If the tokenizer file defines no decoder, the output is the raw token strings joined by
        spaces. Set ``readable`` to get the underlying text instead, with a space after each word.
        """
        as_bytes = readable or self._has_decoder
        char_to_byte = {char: byte for byte, char in enumerate(_bytes_to_unicode())}
        token_bytes = np.full(max(self._ids.values()) + 1, None, object)
        for token, token_id in self._ids.items():
            if readable and self._word_end and token.endswith(self._word_end):
                stem = token.removesuffix(self._word_end)
                token_bytes[token_id] = bytes(map(char_to_byte.get, stem)) + b" "
            elif as_bytes and char_to_byte.keys() >= set(token):
                token_bytes[token_id] = bytes(map(char_to_byte.get, token))
            else:
                token_bytes[token_id] = token.encode()
        return TextDecoder(token_bytes, b"" if as_bytes else b" ")
