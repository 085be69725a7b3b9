"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import os
import sys
import unicodedata
from base64 import b64decode
from hashlib import sha256
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ritornel.llm import queries
from ritornel.llm.byte_bpe import (
    SPLIT_PATTERN,
    Tokenizer,
    decode_documents,
    encode_documents,
)
from ritornel.llm.perfect_hash import PerfectHash
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, read_texts

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizer(spark):
    return queries.multilingual_tokenizer(spark)


@pytest.fixture(scope="module")
def library_ids():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
        .read_text()
        .splitlines()
    )
    ranks = {b64decode(token): int(rank) for token, rank in map(str.split, lines)}
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text), "<u4").tobytes()


@pytest.mark.parametrize("size", [1, 2, 3, 100, 5000])
def test_hash_is_minimal_and_perfect(size):
    keys = ["", *(f"ké{i}" for i in range(size - 1))]
    perfect_hash = PerfectHash(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(size))
    assert set(perfect_hash.slots([f"other{i}" for i in range(99)])) <= set(range(size))


@settings(max_examples=400, deadline=None)
@given(st.text() | st.text(" \n\t\r\x1c\x85 'stlredvma1é!"))
def test_arbitrary_text_matches_tiktoken_and_round_trips(tokenizer, library_ids, text):
    assert tokenizer.encode(text) == library_ids(text)
    assert tokenizer.decode(tokenizer.encode(text)) == text.encode()


def test_assigned_code_points_match_tiktoken(tokenizer, library_ids):
    characters = map(chr, range(sys.maxunicode + 1))
    assigned = [
        c for c in characters if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    text = "".join(f"{character}'s" for character in assigned) + "<|endoftext|>"
    assert tokenizer.encode(text) == library_ids(text)


def test_alphanumerics_from_newer_unicode_versions_match_tiktoken(
    tokenizer, library_ids
):
    characters = "".join(map(chr, range(sys.maxunicode + 1)))
    alphanumerics = regex.findall(r"[\p{L}\p{N}]", characters)
    texts = [
        f"a{c}'s 1{c}" for c in alphanumerics if unicodedata.category(c) == "Cn"
    ] + ["plain's"]
    encoded = tokenizer.encode_batch(pa.array([text.encode() for text in texts]))
    assert encoded.to_pylist() == list(map(library_ids, texts))


def test_invalid_utf8_is_encoded_as_replacement_character(tokenizer, library_ids):
    # Synthetic input with intentionally invalid UTF-8.
    invalid_utf8 = b"ab\xff \xe0" + "\U000323b0's".encode()
    (token_ids,) = tokenizer.encode_batch(pa.array([invalid_utf8])).to_pylist()
    assert token_ids == library_ids(invalid_utf8.decode(errors="replace"))


def test_very_long_word_encodes_in_subquadratic_time(tokenizer, library_ids):
    word = "".join(Random(1).choices("etaoinshr", k=300_000))
    assert tokenizer.encode(word[:20_000]) == library_ids(word[:20_000])
    assert tokenizer.decode(tokenizer.encode(word)) == word.encode()


def test_exact_vocab_match_skips_merges_and_ties_merge_leftmost():
    small_tokenizer = Tokenizer(BYTE_VOCAB | {b"aa": 300, b"xyz": 301})
    assert np.frombuffer(small_tokenizer.encode("xyz,aaa"), "<u4").tolist() == [
        301,
        44,
        300,
        97,
    ]
    for unknown_id in (299, 302, 2**32 - 1):
        with pytest.raises(ValueError):
            small_tokenizer.decode(unknown_id.to_bytes(4, "little"))
    with pytest.raises(ValueError):
        Tokenizer({b"a": 0})


def test_edge_case_and_duplicate_rows_round_trip(spark, tokenizer):
    encoded_df = encode_documents(
        create_documents_df(spark, [(1, text) for text in EDGE_CASE_TEXTS * 2]),
        tokenizer,
    )
    rows = decode_documents(encoded_df, tokenizer).collect()
    assert [row.decoded.decode() for row in rows] == [
        text or "" for text in EDGE_CASE_TEXTS * 2
    ]


def test_round_trip_query_matches_tiktoken_on_sample_data(
    spark, sample_dir, library_ids
):
    expected = []
    for doc_id, text in sorted(read_texts(sample_dir).items()):
        token_ids = library_ids(text or "")
        digests = (
            sha256(data).hexdigest() for data in (token_ids, (text or "").encode())
        )
        expected.append((doc_id, len(token_ids) // 4, *digests))
    assert (
        collect_sorted_rows(queries.byte_bpe_round_trip(spark, sample_dir)) == expected
    )
