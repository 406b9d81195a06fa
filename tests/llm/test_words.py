"""Splitting and hashing inside tasks."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from spokewise.llm.words import NOT_ALPHANUMERIC, hash_windows, iter_chunks, split_words

TEXTS = st.lists(st.text("ab Z9.é\t\n\x0b\x1c 𝒳", max_size=12), max_size=6)


def words_by_text(words):
    values = words.values.to_pylist()
    return [values[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@given(TEXTS)
def test_words_end_at_ascii_white_space_and_at_the_end_of_their_text(texts):
    sliced = pa.array(["skipped", *texts], pa.string()).slice(1)
    assert words_by_text(split_words(sliced)) == [
        re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts
    ]


@given(TEXTS)
def test_alphanumeric_words_keep_all_that_is_not_ascii(texts):
    words = split_words(pa.array(texts, pa.string()), NOT_ALPHANUMERIC)
    assert words_by_text(words) == [
        re.findall(r"[A-Za-z0-9\x80-\U0010FFFF]+", text) for text in texts
    ]


def test_window_hashes_depend_on_order_but_not_on_position():
    hashes = hash_windows(np.array([1, 2, 3, 1, 2, 1], np.uint64), 2)
    assert hashes[0] == hashes[3] and len(set(hashes)) == 4
    assert len(hash_windows(np.array([1], np.uint64), 3)) == 0


def test_chunks_are_small_and_keep_every_row_whole():
    texts = ["x" * 900_000] * 6 + ["y" * 5_000_000, ""]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks([pa.record_batch({"text": texts})])
    ]
    assert sum(chunks, []) == texts
    assert max(map(len, chunks)) <= 3
