"""Tests that token ids are preserved by the word cache, Re-Pair compression and shard files."""

import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from firmatlas.llm.jobs import EOS_TOKEN_ID, TOKENIZER_FILENAME, token_index
from firmatlas.llm.re_pair import compress, pack_bits, unpack_bits
from firmatlas.llm.token_shards import (
    read_token_shards,
    resolve_tokenizer_path,
    write_token_shards,
)
from firmatlas.llm.tokenizing import TextEncoder
from firmatlas.session import temporary_settings
from tests.helpers import assert_same_rows, sample_tables_dir
from tests.llm.helpers import make_df, random_text, read_sample_rows

EDGE_CASE_FRAGMENTS = [
    *"aAsS'.,!?()1 \t\n\0\x1c\x85\xa0\u2003\u0301éÉİßǅªΣ中😀",
    *("<|endoftext|>", "<|ENDOFTEXT|>", "'ll", "word", "x" * 22),
]


@cache
def library(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def encoder(name):
    return TextEncoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"), cache_slots=64
    )


def get_reference_token_ids(text, name=TOKENIZER_FILENAME):
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILENAME, True), ("byte_bpe_50k.json", False)]
)
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_encoder_matches_reference_tokenizer(name, by_word, texts):
    ids, lengths = encoder(name).encode([text.encode() for text in texts])
    assert [
        text_ids.tolist() for text_ids in np.split(ids, np.cumsum(lengths)[:-1])
    ] == [get_reference_token_ids(text, name) for text in texts]
    assert encoder(name).works_by_word == by_word


@settings(deadline=None)
@given(
    ids=st.lists(st.sampled_from([0, 1, 1, 2, 300, 70_000]), max_size=80),
    copies=st.integers(1, 9),
    data=st.data(),
)
def test_grammar_decodes_any_range_losslessly(ids, copies, data):
    ids = ids * copies
    grammar = compress(np.array(ids, np.uint32), min_uses=2, min_gain=0)
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.decode(0, len(grammar)).tolist() == ids
    assert grammar.decode(start, end).tolist() == ids[start:end]


def test_most_frequent_pair_is_replaced_first():
    grammar = compress(np.array([1, 2, 3] * 4 + [2, 3, 0]))
    assert grammar.rules.tolist() == [[2, 3], [1, 4]]
    assert grammar.expansion_lengths.tolist() == [2, 3]
    assert grammar.sequence.tolist() == [5, 5, 5, 5, 4, 0]


def test_repetitive_input_compresses_to_few_symbols():
    for ids in (
        np.full(100_000, 7),
        np.tile(np.random.default_rng(0).permutation(100), 1000),
        np.arange(100_000) % 100,
    ):
        grammar = compress(ids)
        assert len(grammar.sequence) + grammar.rules.size < 400


@settings(deadline=None)
@given(st.integers(0, 32).flatmap(lambda width: st.lists(st.integers(0, 2**width - 1))))
def test_bit_packing_round_trip(values):
    assert unpack_bits(pack_bits(np.array(values, np.uint32))).tolist() == values


def test_token_index_matches_reference_tokenizer(spark):
    documents = {
        doc_id: [*get_reference_token_ids(text), EOS_TOKEN_ID]
        for doc_id, text, *_ in sorted(read_sample_rows("documents", "sf0.001"))
    }
    offsets = accumulate(map(len, documents.values()), initial=0)
    expected = [
        (doc_id, next(offsets), len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, ids in documents.items()
    ]
    result = token_index(spark, sample_tables_dir("sf0.001"))
    assert result.dtypes == [
        (name, "bigint") for name in ("doc_id", "start", "n_tokens", "ids_crc32")
    ]
    assert_same_rows(result, expected)


def test_edge_case_rows_round_trip_across_partitions_and_shards(spark, out_dir):
    rows = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (3, "twice"),
        (3, "twice"),
        (4, random_text(30_000, seed=0)),
    ]
    rows += [(doc_id, random_text(doc_id % 17, doc_id)) for doc_id in range(10, 400, 3)]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_shards(
            make_df(spark, reversed(rows)),
            out_dir,
            resolve_tokenizer_path(TOKENIZER_FILENAME),
            end_id=0,
            shard_bytes=300,
        )
    shards = spark.read.parquet(f"{out_dir}/shards").select("part").collect()
    assert len(shards) > len(set(shards)) > 2

    encoded = [np.array([*get_reference_token_ids(text), 0], "<u4") for _, text in rows]
    offsets = accumulate(map(len, encoded), initial=0)
    expected = [
        (doc_id, next(offsets), len(ids), ids.tobytes())
        for (doc_id, _), ids in zip(rows, encoded, strict=True)
    ]
    assert_same_rows(read_token_shards(spark, out_dir), expected)
    for min_id, max_id in [(0, 3), (11, 12), (50, 200)]:
        assert_same_rows(
            read_token_shards(spark, out_dir, (min_id, max_id)),
            [r for r in expected[1:] if min_id <= r[0] <= max_id],
        )
