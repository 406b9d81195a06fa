"""Tests for byte-pair encoding, using tiktoken as the reference implementation."""

import base64
import itertools
import random
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from spokewise.llm.byte_bpe import (
    SPLIT_PATTERN,
    Encoder,
    RankQueue,
    decode,
    encode,
    read_ranks,
)
from tests.llm.builders import normalize_rows, edge_case_rows, random_text, table


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


def tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_matches_tiktoken(ranks, texts):
    assert Encoder(ranks).encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(tiktoken_encoder(ranks), texts)
    )


@given(st.lists(st.tuples(st.integers(0, 999), st.integers(0, 9))))
def test_queue_drains_in_rank_then_position_order(entries):
    queue = RankQueue(1000)
    for batch in np.array_split(np.array(entries, np.int32).reshape(-1, 2), 3):
        queue.push(*batch.T)
    assert [
        (rank, position) for rank, positions in queue.drain() for position in positions
    ] == sorted(entries)
    assert not list(queue.drain())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab ", max_size=40), max_size=8),
)
def test_merges_match_tiktoken_for_any_rank_order(tokens, texts):
    vocabulary = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    assert_matches_tiktoken(
        {token: rank for rank, token in enumerate(vocabulary)}, texts
    )


def test_new_lower_rank_pair_merges_before_rest_of_bucket():
    vocabulary = [bytes([byte]) for byte in range(256)] + [b"aba", b"aaa", b"ab", b"aa"]
    texts = [
        "".join(letters)
        for length in range(9)
        for letters in itertools.product("ab", repeat=length)
    ]
    assert_matches_tiktoken(
        {token: rank for rank, token in enumerate(vocabulary)}, texts
    )


def test_unicode_splitting_matches_tiktoken(ranks):
    assigned_chars = [
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(char) not in ("Cs", "Cn")
    ]
    assert_matches_tiktoken(
        ranks,
        [
            f"a{char}'s {char}1 {char}  {char}"
            for char in assigned_chars[:12_500] + assigned_chars[::97]
        ],
    )


def test_very_long_pre_tokens(ranks):
    letters = "".join(random.Random(0).choices("etaoinshr", k=60_000))
    assert_matches_tiktoken(
        ranks, [letters, "a" * 30_001, "=" * 20_000 + " " * 5_000 + "7" * 10_000]
    )


def test_encode_decode_round_trip(spark, ranks):
    rows = [
        (1, "It's <|endoftext|>, 12345!\r\n\r\n"),
        (2, random_text(1, 50_000, 1_000)),
        *edge_case_rows("Hello world"),
    ]
    encoded_df = encode(table(spark, rows), ranks, verify=True)
    reference_encode = tiktoken_encoder(ranks)
    expected = [
        (doc_id, reference_encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert normalize_rows(encoded_df.collect()) == normalize_rows(expected)
    assert normalize_rows(decode(encoded_df, ranks).collect()) == normalize_rows(
        (row[0], row[2]) for row in expected
    )


def test_unknown_ids_decode_to_null(spark, ranks):
    rows = [
        (1, [64, 65]),
        (2, [64, 50_256]),
        (3, [-1]),
        (4, [None]),
        (5, None),
        (6, []),
    ]
    decoded_df = decode(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>").coalesce(1),
        ranks,
    )
    assert dict(decoded_df.collect()) == {
        1: b"ab",
        2: None,
        3: None,
        4: None,
        5: None,
        6: b"",
    }


def test_empty_table(spark, ranks):
    assert decode(encode(table(spark, []), ranks), ranks).count() == 0


def test_vocabulary_must_cover_all_bytes(tmp_path):
    (path := tmp_path / "ranks").write_bytes(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="every single byte"):
        read_ranks(str(path))
