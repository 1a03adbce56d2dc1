"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

from __future__ import annotations

import json
import os
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tableferry.llm import queries
from tableferry.llm.bpe import (
    BpeTokenizer,
    WordCache,
    decode_documents,
    encode_documents,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS
from tests.support import to_multiset

EDGE_CASE_FRAGMENTS = [
    "'s",
    "'LL",
    " ",
    "\n",
    "\u00a0",
    "\u0301",
    "Σ",
    "a",
    "aaaa",
    "1",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
]
WHITESPACE_FRAGMENTS = [
    "  ",
    "\t",
    "\r\n",
    "\n\n",
    "\x0b",
    "\x1c",
    "\x85",
    "\u1680",
    "\u2003",
    "\u2028",
    "\u205f",
    "\u3000",
]


@pytest.fixture(scope="module")
def vocabulary() -> BpeTokenizer:
    return queries.load_default_tokenizer()


@pytest.fixture(scope="module")
def round_trip():
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )

    def encode_and_decode(text: str | None) -> tuple[list[int], str]:
        ids = reference.encode(text or "", add_special_tokens=False).ids
        return ids, reference.decode(ids, skip_special_tokens=False)

    return encode_and_decode


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text(max_size=6) | st.sampled_from(EDGE_CASE_FRAGMENTS)).map(
            "".join
        ),
        max_size=20,
    )
)
def test_arbitrary_text_matches_reference(vocabulary, round_trip, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert list(zip(ids.to_pylist(), vocabulary.decode(ids).to_pylist())) == list(
        map(round_trip, texts)
    )


def test_very_long_words(vocabulary, round_trip):
    texts = ["a" * 50_001, "!?" * 9_000, "thereintheend" * 3_000]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == [
        round_trip(text)[0] for text in texts
    ]


@pytest.mark.parametrize("size", [0, 2_000, 10**7])
def test_cache_size_does_not_affect_token_ids(vocabulary, round_trip, size):
    cache = WordCache(size)
    texts = [*EDGE_CASE_FRAGMENTS, *[row.text for row in EDGE_CASE_DOCUMENTS]] * 2
    actual = [
        vocabulary.encode(pa.array([text], pa.string()), cache)[0].as_py()
        for text in texts
    ]
    assert actual == [round_trip(text)[0] for text in texts]


def test_cache_reuses_encoded_words_and_respects_size_limit():
    cache = WordCache(100)
    cache_misses = []
    long_word = "x" * 200

    def encode_as_lengths(words: list[str]) -> pa.ListArray:
        cache_misses.extend(words)
        return pa.array([[len(word)] for word in words], pa.list_(pa.int32()))

    actual = [
        cache.ids_of(pa.array(words), encode_as_lengths).to_pylist()
        for words in (["a", "bb"], [long_word, "bb"], ["a", long_word])
    ]
    assert actual == [[[1], [2]], [[200], [2]], [[1], [200]]]
    assert cache_misses == ["a", "bb", long_word, long_word]


def test_splits_words_only_between_unmergeable_bytes(vocabulary):
    assert vocabulary.fragments(["hello", "iraqxenon"])[1].tolist() == [0, 5, 9, 14]


def test_edge_case_documents(odd, vocabulary, round_trip):
    result_df = decode_documents(encode_documents(odd, vocabulary), vocabulary)
    expected = [
        (row.doc_id, "a.b", *round_trip(row.text)) for row in EDGE_CASE_DOCUMENTS
    ]
    assert to_multiset(
        result_df.select("doc_id", "`a.b`", "ids", "decoded")
    ) == to_multiset(expected)


def test_decode_skips_invalid_token_ids(vocabulary):
    ids = pa.array([None, [None, -1, 10**6, 49407], []], pa.list_(pa.int32()))
    assert vocabulary.decode(ids).to_pylist() == ["", "<|endoftext|>", ""]


@pytest.fixture(scope="module")
def lossless_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def lossless(lossless_file) -> tuple[BpeTokenizer, Tokenizer]:
    return BpeTokenizer(lossless_file), Tokenizer.from_file(str(lossless_file))


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.text(max_size=4)
            | st.sampled_from(EDGE_CASE_FRAGMENTS + WHITESPACE_FRAGMENTS)
        ).map("".join),
        max_size=20,
    )
)
def test_lossless_tokenizer_round_trips_arbitrary_text(lossless, texts):
    tokenizer, reference = lossless
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.decode(ids).to_pylist() == texts


def test_lossless_tokenizer_round_trips_edge_case_documents(odd, lossless):
    result_df = decode_documents(encode_documents(odd, lossless[0]), lossless[0])
    assert to_multiset(result_df.select("doc_id", "decoded")) == to_multiset(
        (row.doc_id, row.text or "") for row in EDGE_CASE_DOCUMENTS
    )


def test_special_tokens_do_not_span_texts(lossless):
    (tokenizer, reference), texts = lossless, ["a <|endof", "text|> b"]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        reference.encode(text).ids for text in texts
    ]


def test_truncated_utf8_decodes_to_replacement_character(lossless):
    tokenizer, reference = lossless
    ids = reference.encode("a\N{OTTER}").ids[:-1]
    assert (
        tokenizer.decode(pa.array([ids])).to_pylist()
        == [reference.decode(ids)]
        == ["a\ufffd"]
    )


def test_rejects_unsupported_tokenizer(lossless_file, tmp_path):
    unsupported_config = json.loads(lossless_file.read_text(encoding="utf-8")) | {
        "normalizer": {"type": "Strip"}
    }
    (tmp_path / "changed.json").write_text(json.dumps(unsupported_config))
    with pytest.raises(ValueError, match="word ends"):
        BpeTokenizer(tmp_path / "changed.json")


def test_empty_input(nothing, vocabulary):
    assert (
        decode_documents(encode_documents(nothing, vocabulary), vocabulary).collect()
        == []
    )


def test_query_matches_reference(spark, small_data, round_trip):
    def summarize_round_trip(text: str) -> tuple:
        ids, decoded = round_trip(text)
        return len(ids), *[
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), decoded)
        ]

    expected = [
        (row.doc_id, *summarize_round_trip(row.text))
        for row in queries.read_documents(spark, small_data).collect()
    ]
    assert to_multiset(queries.token_round_trip(spark, small_data)) == to_multiset(
        expected
    )
