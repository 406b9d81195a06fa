"""Tests for benchmark leak detection, checked against a brute-force comparison of every window with every item."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from spokewise.llm.decontamination import (
    DecontaminationConfig,
    decontaminate,
    find_leaks,
    find_hamming_pairs,
    mark_leaks,
)
from tests.llm.builders import (
    replace_random_words,
    normalize_rows,
    edge_case_rows,
    random_text,
    table,
)


def benchmark(spark, items):
    return spark.createDataFrame(list(items), "item_id long, text string").withColumn(
        "size", lit("in the way")
    )


def shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def reference_leaks(rows, items):
    item_counts = Counter(
        shingle for _, text in items for shingle in set(shingles(text))
    )
    weights = {
        shingle: round(1000 / (1 + math.log(n))) for shingle, n in item_counts.items()
    }
    best_scores = {}
    for doc_id, text in rows:
        doc_shingles = shingles(text)
        for item_id, item in items:
            item_shingles = Counter(shingles(item))
            for start in range(len(doc_shingles)):
                intersection = (
                    Counter(doc_shingles[start : start + item_shingles.total()])
                    & item_shingles
                )
                union_weight = sum(
                    map(weights.get, item_shingles.elements())
                ) + 1000 * (item_shingles.total() - intersection.total())
                similarity = (
                    sum(map(weights.get, intersection.elements())) / union_weight
                )
                if similarity >= best_scores.get((doc_id, item_id), 0.8):
                    best_scores[doc_id, item_id] = similarity
    return best_scores


def reference_part_leaks(rows, items):
    def extract_passages(text):
        text_shingles = shingles(text)
        return {tuple(text_shingles[i : i + 9]) for i in range(len(text_shingles) - 8)}

    item_counts = Counter(
        passage for _, text in items for passage in extract_passages(text)
    )
    item_by_passage = {
        passage: item_id
        for item_id, text in items
        for passage in extract_passages(text)
        if item_counts[passage] == 1
    }
    return {
        (doc_id, item_by_passage[passage]): 1.0
        for doc_id, text in rows
        for passage in extract_passages(text)
        if passage in item_by_passage
    }


@pytest.mark.parametrize("max_broadcast_rows", [0, 1_000_000])
def test_leaks_match_brute_force_reference(spark, max_broadcast_rows):
    preamble = random_text(99, 12)
    items = [
        (i, f"{preamble} {random_text(100 + i, 8 + 25 * (i % 5))}") for i in range(10)
    ] + [(10, "la di da " * 8)]
    rows = [
        (
            i,
            f"{random_text(i, i % 7)} {replace_random_words(items[i % 11][1], i, i % 3)} {random_text(-i, 9)}",
        )
        for i in range(44)
    ]
    rows += [
        (50, preamble + " " + random_text(50, 40)),
        (51, items[3][1].upper().replace(" ", ",\n")),
    ]
    rows += [(52, items[4][1][:-30])]
    config = DecontaminationConfig(
        min_line_words=10_000, max_broadcast_rows=max_broadcast_rows
    )
    actual = find_leaks(table(spark, rows), benchmark(spark, items), config).collect()
    window_leaks = reference_leaks(rows, items)
    expected = reference_part_leaks(rows, items) | window_leaks
    assert {
        (row.doc_id, row.item_id): row.similarity for row in actual
    } == pytest.approx(expected)
    assert 15 < len(window_leaks) < len(rows) and min(window_leaks.values()) < 0.9


@pytest.mark.parametrize(("radius", "blocks"), [(3, 4), (10, 8), (15, 8)])
def test_blocking_finds_each_pair_within_hamming_radius_once(spark, radius, blocks):
    rng = random.Random(radius)
    targets = [rng.getrandbits(64) for _ in range(20)]
    probes = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), n))
        for value in targets
        for n in range(radius + 3)
    ]

    def build_fingerprint_df(values, id_column):
        rows = [(i, 1, value - (value >> 63 << 64)) for i, value in enumerate(values)]
        return spark.createDataFrame(
            rows, f"{id_column} long, size int, fingerprint long"
        )

    config = DecontaminationConfig(radius=radius, blocks=blocks)
    pairs_df = find_hamming_pairs(
        build_fingerprint_df(probes, "probe"),
        build_fingerprint_df(targets, "entry"),
        config,
    )
    expected = [
        (i, j)
        for i, a in enumerate(probes)
        for j, b in enumerate(targets)
        if (a ^ b).bit_count() <= radius
    ]
    assert sorted(pairs_df.select("probe", "entry").collect()) == expected


def test_flags_long_line_only_if_unique_to_one_item(spark):
    instruction = random_text(1, 10)
    question = random_text(2, 9)
    items = [
        (1, f"{instruction}\n{question}\n{random_text(3, 30)}"),
        (2, f"{instruction}\n{random_text(4, 30)}"),
    ]
    docs = table(spark, [(1, f"{random_text(5, 6)} {question}"), (2, instruction)])
    leaks_df = find_leaks(docs, benchmark(spark, items)).select(
        "doc_id", "item_id", "first_word", "n_words"
    )
    assert leaks_df.collect() == [(1, 1, 6, 9)]


def test_flags_long_passage_only_if_unique_to_one_distinct_item(spark):
    instruction = random_text(1, 15)
    words = random_text(2, 40).split()
    item = " ".join([instruction, *words])
    items = [(1, item), (2, f"{instruction} {random_text(3, 40)}"), (3, item.upper())]
    excerpts = [
        words[:28],
        ["so", *words[7:20]],
        words[7:19],
        [*words[:12], "so", *words[13:]],
        [instruction],
    ]
    leaks_df = find_leaks(
        table(spark, enumerate(map(" ".join, excerpts))), benchmark(spark, items)
    )
    assert sorted(
        leaks_df.select("doc_id", "item_id", "first_word", "n_words").collect()
    ) == [
        (doc_id, item_id, first_word, 13)
        for doc_id, first_word in [(0, 0), (1, 1), (3, 13)]
        for item_id in (1, 3)
    ]


def test_handles_edge_case_rows_and_very_long_text(spark):
    item = random_text(1, 20)
    items = benchmark(
        spark,
        [(1, item), (1, item), (None, item), (2, None), (3, ""), (4, "too short")],
    )
    rows = [
        *edge_case_rows(item),
        (1, f"{random_text(2, 100_000)} {item} {item}"),
        (2, "too short"),
    ]
    docs = table(spark, rows)
    clean_df = decontaminate(docs, items)
    assert clean_df.columns == docs.columns
    assert normalize_rows(
        clean_df.select("doc_id", "text").collect()
    ) == normalize_rows(row for row in rows if item not in (row[1] or ""))
    marked_rows = mark_leaks(docs, items).collect()
    assert len(marked_rows) == len(rows)
    assert next(row.leaks for row in marked_rows if row.doc_id == 1) == [
        (None, 1.0, 100_000, 20),
        (1, 1.0, 100_000, 20),
    ]


def test_empty_tables(spark):
    assert (
        decontaminate(
            table(spark, []), benchmark(spark, [(1, random_text(1, 20))])
        ).count()
        == 0
    )
    assert (
        decontaminate(
            table(spark, [(1, random_text(1, 20))]), benchmark(spark, [])
        ).count()
        == 1
    )
