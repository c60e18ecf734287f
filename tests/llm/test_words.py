"""Tests for vectorised word splitting and hashing against a regex reference."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firmatlas.llm.tasks import iter_text_chunks
from firmatlas.llm.words import (
    ALPHANUMERIC_TABLE,
    NON_SPACE_TABLE,
    WordBatch,
    shingle_hashes,
    split_words,
)

TEXTS = st.lists(
    st.text("aaabBÉé😀0_,.\0\x1c\xa0\v\n  ", max_size=60).map(str.encode),
    min_size=1,
    max_size=5,
)


def is_one_to_one(values, hashes):
    return (
        len(set(values))
        == len(set(hashes))
        == len(set(zip(values, hashes, strict=True)))
    )


@pytest.mark.parametrize(
    ("alphabet", "pattern"),
    [
        (ALPHANUMERIC_TABLE, rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
        (NON_SPACE_TABLE, rb"[^\x20\x09-\x0D]+"),
    ],
    ids=["alphanumeric", "non_space"],
)
@settings(deadline=None)
@given(texts=TEXTS)
def test_words_match_regex_and_hash_without_collisions(alphabet, pattern, texts):
    expected = [re.findall(pattern, text.lower()) for text in texts]
    words = WordBatch(texts, alphabet)
    assert [split_words(text, alphabet) for text in texts] == expected
    assert words.counts.tolist() == list(map(len, expected))
    assert is_one_to_one([word for text in expected for word in text], words.hashes())


@settings(deadline=None)
@given(texts=TEXTS, size=st.integers(1, 5))
def test_shingles_do_not_cross_text_boundaries(texts, size):
    sequences = list(map(split_words, texts))
    expected = [
        [tuple(s[i : i + size]) for i in range(max(len(s) - size + 1, 1)) if s]
        for s in sequences
    ]
    hashes, counts = shingle_hashes(WordBatch(texts), size)
    assert counts.tolist() == list(map(len, expected))
    assert is_one_to_one([shingle for text in expected for shingle in text], hashes)


def test_long_words_are_hashed_in_full():
    words = [
        b"a" * 9000 + b"b",
        b"a" * 9000 + b"c",
        b"a" * 8 + b"b" * 8 + b"c" * 8,
        b"a" * 8 + b"c" * 8 + b"b" * 8,
    ]
    assert len(set(WordBatch(words).hashes())) == 4


def test_chunking_does_not_split_texts():
    texts = pa.array(["skipped", "ab", None, "cdefgh", "é", ""])[1:]
    assert list(iter_text_chunks(texts, chunk_bytes=4)) == [
        [b"ab", b"", b"cdefgh"],
        ["é".encode(), b""],
    ]
