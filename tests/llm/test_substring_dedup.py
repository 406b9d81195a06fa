"""Test the FM-index against a naive search, and substring deduplication against a sliding-window reference."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokewise.llm.fm_index import SEPARATOR, FMIndex, WaveletMatrix
from spokewise.llm.substring_dedup import SubstringDedupConfig, remove_repeated_passages
from tests.compare import physical_plan
from tests.llm.builders import (
    replace_random_words,
    normalize_rows,
    edge_case_rows,
    random_text,
    table,
)

TINY_SHARDS = {"lot_bytes": 2_000, "max_occurrences": 4, "shard_words": 300}


def reference_dedup(rows, window):
    def tokenize_with_ngrams(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        return words, [
            tuple(words[i : i + window]) for i in range(len(words) - window + 1)
        ]

    min_doc_id = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        min_doc_id.update(dict.fromkeys(tokenize_with_ngrams(text)[1], doc_id))
    for doc_id, text in rows:
        words, ngrams = tokenize_with_ngrams(text)
        duplicate_starts = [
            i
            for i, ngram in enumerate(ngrams)
            if doc_id is not None and min_doc_id[ngram] < doc_id
        ]
        removed = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def assert_matches_reference(spark, rows, rules=SubstringDedupConfig()):
    result = (
        remove_repeated_passages(table(spark, rows), rules).drop("removed").collect()
    )
    assert normalize_rows(result) == normalize_rows(reference_dedup(rows, rules.window))
    assert 0 < sum(row.n_removed for row in result) < sum(row.n_words for row in result)


@given(st.lists(st.integers(0, 70), min_size=1, max_size=200), st.data())
def test_wavelet_rank_matches_naive_count(symbols, data):
    symbol = data.draw(st.integers(0, max(symbols)))
    position = data.draw(st.integers(0, len(symbols)))
    rank = WaveletMatrix(np.array(symbols)).rank_in_order(
        np.array([symbol]), np.array([position])
    )
    assert rank[0] == sum(other < symbol for other in symbols) + symbols[
        :position
    ].count(symbol)


@settings(deadline=None, max_examples=300)
@given(
    *[st.lists(st.sampled_from([0, 1, 1, 1, 1, 1, 2, 2, 2, 5]), max_size=120)] * 2,
    st.integers(2, 13),
)
def test_matching_statistics_equal_naive_search(indexed, query, depth):
    passages = bytes(indexed).split(bytes([SEPARATOR]))

    def longest_match_length(start):
        prefixes = (
            bytes(query[start : start + length]) for length in range(depth, -1, -1)
        )
        return next(
            len(prefix)
            for prefix in prefixes
            if any(prefix in passage for passage in passages)
        )

    statistics = FMIndex(np.array([*indexed, SEPARATOR]), depth).matching_statistics(
        np.array(query, int)
    )
    assert statistics.tolist() == [
        longest_match_length(start) for start in range(len(query))
    ]


@pytest.mark.parametrize("bounds", [{}, TINY_SHARDS], ids=["one shard", "tiny shards"])
def test_near_duplicates_and_common_passages(spark, bounds):
    base = random_text(1, 1_200)
    common = random_text(2, 20)
    texts = [
        f"{random_text(10 + i, i % 9)} {common} {random_text(100 + i // 2, 15)}"
        for i in range(60)
    ]
    texts += [
        f"{random_text(200 + i, 3 * i)}\n{replace_random_words(base, i, 5 * i)}"
        for i in range(8)
    ]
    texts += ["ha " * 12, "ha " * 500, "ha " * 13]
    random.Random(0).shuffle(texts)
    assert_matches_reference(
        spark, list(enumerate(texts)), SubstringDedupConfig(**bounds)
    )


@pytest.mark.parametrize(("window", "vocabulary"), [(13, 2), (4, 12)])
def test_random_duplicates_with_small_vocabulary(spark, window, vocabulary):
    rows = [
        (seed * 2**57, random_text(seed, 2 * seed, vocabulary)) for seed in range(60)
    ]
    assert_matches_reference(spark, rows, SubstringDedupConfig(window, **TINY_SHARDS))


def test_removed_intervals_require_a_full_window_match(spark):
    words = random_text(1, 40).split()
    full_window = " ".join(words[:13])
    too_short = " ".join(words[20:32])
    rows = [
        (1, " ".join(words * 2)),
        (2, f"{full_window} x {too_short} y {full_window.upper()} {full_window}"),
        (3, full_window),
    ]
    removed = dict(
        remove_repeated_passages(table(spark, rows))
        .select("doc_id", "removed")
        .collect()
    )
    assert removed == {1: [], 2: [(0, 13), (40, 53)], 3: [(0, 13)]}


def test_edge_case_rows_and_long_texts(spark):
    long_text = random_text(2, 100_000)
    assert_matches_reference(
        spark,
        [
            *edge_case_rows(random_text(1, 20)),
            (1, long_text),
            (2, replace_random_words(long_text, 0, 50)),
            (1, long_text),
        ],
    )


def test_texts_are_shuffled_once(spark):
    result = remove_repeated_passages(
        table(spark, [(1, random_text(1, 20)), (2, random_text(1, 20))])
    )
    result.collect()
    assert physical_plan(result).count("ReusedExchange") == 2


def test_empty_table(spark):
    assert remove_repeated_passages(table(spark, [])).count() == 0
