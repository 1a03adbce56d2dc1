"""Shuffle-free byte-pair encoding (BPE) and decoding with a pretrained vocabulary.

No merge can join two bytes that are never adjacent in a token, so a word can safely be split between such
bytes. The fragments are deduplicated per batch and encoded independently, then their token ids are
concatenated. The tokenizers library only normalises and pre-tokenizes, so that Unicode handling matches it.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Container, Iterator
from itertools import pairwise
from string import whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tableferry.llm.arrays import expand_ranges, lengths_to_offsets, run_start_mask
from tableferry.llm.batches import (
    SMALL_ARROW_BATCH_CONF,
    to_binary_array,
    extend_schema,
    flatten_bytes,
    rebatch,
    with_columns,
)
from tableferry.llm.documents import PassthroughColumns
from tableferry.session import set_defaults

BATCH_BYTES = 2**20
WORD_CACHE_BYTES = 8 * 2**20
DECODE_BATCH_ROWS = 256
_NO_MERGE = np.iinfo(np.int32).max
_ASCII_WHITESPACE = list(whitespace.encode())
# U+3000 (ideographic space) is the highest whitespace code point in Unicode.
_WHITESPACE_LAST_BYTES = [
    char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()
]


class WordCache:
    """Per-task cache of words and their token ids, limited to ``size`` bytes in total.

    Entries are never evicted, since frequent words tend to be among the first seen.
    """

    def __init__(self, size: int = WORD_CACHE_BYTES):
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        self._room = size

    def ids_of(
        self, words: pa.Array, encode: Callable[[list[str]], pa.ListArray]
    ) -> pa.ListArray:
        """Return the token ids of distinct words, passing only cache misses to ``encode``."""
        words = words.cast(pa.string())
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(misses))
        ids = pa.concat_arrays([self._ids, encode(misses.to_pylist())])
        extra_bytes = misses.nbytes + ids.nbytes - self._ids.nbytes
        if extra_bytes <= self._room:
            self._words, self._ids, self._room = (
                pa.concat_arrays([self._words, misses]),
                ids,
                self._room - extra_bytes,
            )
        return ids.take(indices)


class BpeTokenizer:
    """Byte-level BPE tokenizer loaded from a tokenizers JSON file.

    The model must either use an end-of-word suffix and drop whitespace, or be *lossless*: whitespace is
    encoded too, and decoding restores the original text.
    """

    def __init__(self, path: str | os.PathLike):
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        model = config["model"]
        suffix = model.get("end_of_word_suffix") or ""
        self.is_lossless = _is_lossless(config)
        unsupported = ("continuing_subword_prefix", "dropout", "ignore_merges")
        has_word_suffix = suffix and not config["decoder"]
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported))
            or not (has_word_suffix or self.is_lossless)
        ):
            raise ValueError(
                f"{path} is not a plain byte-level BPE model, lossless or with word ends"
            )
        vocab = model["vocab"]
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._splitter = json.dumps(
            config | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
        )
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special).items()
        }
        self._tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )

        # Each byte maps to one character. With the end-of-word suffix, it is a separate symbol with its own id.
        alphabet = [token for token in vocab if len(token) == 1]
        self._letter_numbers = np.zeros(max(map(ord, alphabet)) + 1, np.uint16)
        self._letter_numbers[list(map(ord, alphabet))] = range(len(alphabet))
        self._last_shift = len(alphabet) if suffix else 0
        symbols = alphabet + [char + suffix for char in alphabet if suffix]
        self._symbol_ids = np.array([vocab[symbol] for symbol in symbols], np.int32)
        if self.is_lossless:
            self._tokens = _tokens_to_bytes(self._tokens, alphabet, self._special)

        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        merge_ids = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
        ]
        left_ids, right_ids, self._merged = (
            np.array(merge_ids, np.int64).reshape(-1, 3).T
        )
        self._pairs = pa.array(left_ids * len(self._tokens) + right_ids)
        self._joinable = self._neighbours_in_tokens(
            left_ids.tolist(), right_ids.tolist()
        )

    def encode(self, texts: pa.Array, cache: WordCache | None = None) -> pa.ListArray:
        """Return each text's token ids. Sharing a ``cache`` across calls saves work without changing results."""
        words = (
            self._spaced_words(texts)
            if self.is_lossless
            else self._bare_words(texts.fill_null(""))
        )
        distinct = words.flatten().dictionary_encode()
        special_indices = pc.index_in(
            distinct.dictionary, pa.array(self._special, distinct.dictionary.type)
        )
        special_ids = pa.array(
            [[token_id] for token_id in self._special.values()], pa.list_(pa.int32())
        )
        encoded = pa.concat_arrays(
            [
                special_ids,
                (cache or WordCache()).ids_of(distinct.dictionary, self._encode_words),
            ]
        )
        indices = pc.coalesce(
            special_indices, np.arange(len(special_ids), len(encoded), dtype=np.int32)
        )
        return _take_and_concat(
            encoded, indices.take(distinct.indices), words.offsets.to_numpy()
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text; see :func:`decode_documents`."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._tokens))
        in_vocab[in_vocab] = self._tokens.is_valid().to_numpy(zero_copy_only=False)[
            flat_ids[in_vocab]
        ]
        offsets = lengths_to_offsets(in_vocab)[
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        tokens = pa.ListArray.from_arrays(
            offsets, self._tokens.take(flat_ids[in_vocab])
        )
        if not self.is_lossless:
            return pc.binary_join(tokens, " ")
        byte_strings = pc.binary_join(tokens, b"").to_pylist()
        return pa.array(
            [content.decode(errors="replace") for content in byte_strings], pa.string()
        )

    def fragments(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Split byte-level pieces where no merge is possible. Return the flattened symbols and fragment offsets."""
        symbols = self._letter_numbers[
            np.frombuffer("".join(pieces).encode("utf-16-le"), np.uint16)
        ]
        piece_offsets = lengths_to_offsets(np.fromiter(map(len, pieces), np.int64))
        symbols[piece_offsets[1:] - 1] += self._last_shift
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[symbols[:-1], symbols[1:]]
        is_boundary[piece_offsets] = True
        return symbols, np.flatnonzero(is_boundary)

    def _neighbours_in_tokens(
        self, left_ids: list[int], right_ids: list[int]
    ) -> np.ndarray:
        """Build a boolean matrix of the symbol pairs that are adjacent in some token, i.e. joined by a merge."""
        end_symbols = {
            token: (symbol, symbol)
            for symbol, token in enumerate(self._symbol_ids.tolist())
        }
        joinable = np.zeros((len(end_symbols), len(end_symbols)), bool)
        for left, right, merged in zip(left_ids, right_ids, self._merged.tolist()):
            if (
                left not in end_symbols
                or right not in end_symbols
                or merged in end_symbols
            ):
                raise ValueError("Each merge must make a new token of two earlier ones")
            joinable[end_symbols[left][1], end_symbols[right][0]] = True
            end_symbols[merged] = end_symbols[left][0], end_symbols[right][1]
        return joinable

    def _bare_words(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into words and special tokens, dropping ASCII whitespace."""
        for token in self._special:
            texts = pc.replace_substring(texts, token, f" {token} ")
        return pc.ascii_split_whitespace(texts)

    def _spaced_words(self, texts: pa.Array) -> pa.ListArray:
        """Split each text around special tokens and at unambiguous starts of whitespace runs.

        Whitespace is preserved, and no pre-tokenized piece spans one of these boundaries.
        """
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = np.isin(data[1:], _ASCII_WHITESPACE) & ~np.isin(
            data[:-1], _WHITESPACE_LAST_BYTES
        )
        is_boundary[offsets] = True
        if self._special:
            longest_first = sorted(self._special, key=len, reverse=True)
            special_pattern = re.compile(
                b"|".join(re.escape(token.encode()) for token in longest_first)
            )
            for match in (
                m
                for row_span in pairwise(offsets)
                for m in special_pattern.finditer(data, *row_span)
            ):
                is_boundary[match.start() : match.end()] = False
                is_boundary[list(match.span())] = True
        bounds = np.flatnonzero(is_boundary)
        return pa.ListArray.from_arrays(
            np.searchsorted(bounds, offsets),
            to_binary_array(data, bounds).cast(pa.string()),
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        tokenizer = Tokenizer.from_str(self._splitter)
        normalize = (
            str if tokenizer.normalizer is None else tokenizer.normalizer.normalize_str
        )
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        pieces, piece_offsets = [], [0]
        for word in words:
            pieces += [piece for piece, _ in pre_tokenize(normalize(word))]
            piece_offsets.append(len(pieces))
        symbols, fragment_offsets = self.fragments(pieces)
        distinct = to_binary_array(symbols, fragment_offsets).dictionary_encode()
        data, offsets = flatten_bytes(distinct.dictionary)
        encoded = self._merge(
            self._symbol_ids[data.view(np.uint16)], np.diff(offsets) // 2
        )
        word_offsets = lengths_to_offsets(np.fromiter(map(len, pieces), np.int64))[
            piece_offsets
        ]
        return _take_and_concat(
            encoded, distinct.indices, np.searchsorted(fragment_offsets, word_offsets)
        )

    def _merge(self, tokens: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
        """Run vectorised BPE on all fragments. Each iteration applies each unfinished fragment's lowest-rank merge."""
        bounds = lengths_to_offsets(lengths)
        result = np.full(len(tokens), -1, np.int32)
        positions = np.arange(len(tokens), dtype=np.int32)
        ranks = self._ranks(tokens, np.roll(tokens, -1))
        while len(lengths):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            is_finished = min_ranks == _NO_MERGE
            finished_idx = expand_ranges(
                offsets[:-1][is_finished], lengths[is_finished]
            )
            result[positions[finished_idx]] = tokens[finished_idx]

            merge_idx = np.flatnonzero(
                ranks == np.repeat(np.where(is_finished, -1, min_ranks), lengths)
            )
            # Pairs overlap in a run like "aaaa", so merge every other pair, starting from the left.
            steps = np.arange(len(merge_idx))
            merge_idx = merge_idx[
                (
                    steps
                    - np.maximum.accumulate(steps * run_start_mask(merge_idx - steps))
                )
                % 2
                == 0
            ]
            tokens[merge_idx] = self._merged[ranks[merge_idx]]
            lengths = (lengths - np.diff(np.searchsorted(merge_idx, offsets)))[
                ~is_finished
            ]

            keep_mask = np.ones(len(tokens), bool)
            changed = np.zeros(len(tokens), bool)
            keep_mask[finished_idx], keep_mask[merge_idx + 1], changed[merge_idx] = (
                False,
                False,
                True,
            )
            keep_idx = np.flatnonzero(keep_mask)
            tokens = tokens[keep_idx]
            positions = positions[keep_idx]
            ranks = ranks[keep_idx]
            changed = changed[keep_idx]
            stale_idx = np.flatnonzero(changed[:-1] | changed[1:])
            ranks[stale_idx] = self._ranks(tokens[stale_idx], tokens[stale_idx + 1])
        return pa.ListArray.from_arrays(
            lengths_to_offsets(result >= 0)[bounds], result[result >= 0]
        )

    def _ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        ranks = pc.index_in(
            left_ids.astype(np.int64) * len(self._tokens) + right_ids, self._pairs
        )
        return ranks.fill_null(_NO_MERGE).to_numpy().copy()


def encode_documents(docs: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Replace ``text`` with ``ids``, an array of integer token ids. Special tokens are recognised but not added.

    Null text, like empty or blank text, produces no ids. Rows are encoded independently, so duplicates and
    null ids need no special handling. Other columns pass through, and empty input gives an empty result.
    Applies :data:`SMALL_ARROW_BATCH_CONF` unless the session already sets a byte limit for Arrow batches.
    """
    passthrough = PassthroughColumns(docs, "text")
    set_defaults(docs.sparkSession, SMALL_ARROW_BATCH_CONF)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache()
        for batch in rebatch(batches, BATCH_BYTES):
            yield with_columns(
                batch.drop_columns("text"), ids=tokenizer.encode(batch["text"], cache)
            )

    schema = extend_schema(passthrough.rows.drop("text").schema, "ids array<int>")
    return passthrough.restored(passthrough.rows.mapInArrow(encode, schema), "ids")


def decode_documents(encoded_df: DataFrame, tokenizer: BpeTokenizer) -> DataFrame:
    """Decode ``ids`` into a new ``decoded`` column, matching the output of the tokenizers library.

    Models with an end-of-word suffix join tokens with spaces. Lossless models restore the original text, with
    U+FFFD for truncated characters. Null and unknown ids are skipped, and a null array gives an empty string.
    """
    passthrough = PassthroughColumns(encoded_df, "ids")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), DECODE_BATCH_ROWS):
                chunk = batch.slice(start, DECODE_BATCH_ROWS)
                yield with_columns(chunk, decoded=tokenizer.decode(chunk["ids"]))

    return passthrough.restored(
        passthrough.rows.mapInArrow(
            decode, extend_schema(passthrough.rows.schema, "decoded string")
        ),
        "decoded",
    )


def _is_lossless(config: dict) -> bool:
    """Return whether the tokenizer only splits on the standard byte-level regex, without altering the text."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    decoder = config["decoder"] or {}
    transforms = (
        config["normalizer"],
        config["model"].get("end_of_word_suffix"),
        pre_tokenizer.get("add_prefix_space"),
    )
    token_flags = [
        token.get(flag)
        for token in config["added_tokens"]
        for flag in ("lstrip", "rstrip", "single_word")
    ]
    is_byte_level = pre_tokenizer.get("type") == decoder.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    return is_byte_level and not any([*transforms, *token_flags])


def _tokens_to_bytes(
    tokens: pa.Array, alphabet: list[str], special_tokens: Container[str]
) -> pa.Array:
    """Convert byte-level tokens to raw bytes.

    Printable bytes represent themselves; the rest are assigned code points above 255, in order.
    """
    codes = sorted(map(ord, alphabet))
    code_to_byte = dict(
        zip(
            [code for code in codes if code > 255], sorted(set(range(256)) - set(codes))
        )
    )

    def to_bytes(token: str) -> bytes:
        return (
            token.encode()
            if token in special_tokens
            else token.translate(code_to_byte).encode("latin-1")
        )

    return pa.array(
        [token and to_bytes(token) for token in tokens.to_pylist()], pa.binary()
    )


def _take_and_concat(
    lists: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Take the lists at ``indices`` and concatenate each group delimited by ``offsets``."""
    selected = lists.take(indices)
    return pa.ListArray.from_arrays(selected.offsets.take(offsets), selected.values)
