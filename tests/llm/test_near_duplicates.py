"""Test BagMinHash signatures, and check near-duplicate clusters against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from spokewise.llm.bag_minhash import build_shingle_bags, compute_signatures
from spokewise.llm.near_duplicates import (
    NearDedupConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from spokewise.operators import graph
from spokewise.session import default_setting
from tests.llm.builders import (
    replace_random_words,
    normalize_rows,
    edge_case_rows,
    random_text,
    table,
)


def reference_classes(rows):
    def count_shingles(text):
        words = text.lower().split()
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )

    bags = {doc_id: count_shingles(text) for doc_id, text in rows}
    clusters = {doc_id: doc_id for doc_id in bags}
    for a, b in combinations(bags, 2):
        if (
            clusters[a] != clusters[b]
            and (bags[a] & bags[b]).total() / (bags[a] | bags[b]).total() >= 0.8
        ):
            target, source = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: target if cluster == source else cluster
                for doc_id, cluster in clusters.items()
            }
    return clusters


def signatures_of(*texts, slots=4096):
    return compute_signatures(build_shingle_bags(pa.array(texts), 1), slots)


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ((1, 1, 1, 0), (0, 1, 1, 1)),
        ((1, 0), (2, 0)),
        ((5, 3, 1), (6, 1, 7)),
        ((1000, 2), (700, 40)),
        ((9, 0), (0, 9)),
    ],
)
def test_slot_match_rate_estimates_weighted_jaccard_similarity(first, second):
    a, b = signatures_of(
        *(
            "".join(f"w{i} " * n for i, n in enumerate(weights))
            for weights in (first, second)
        )
    )
    similarity = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    assert (a == b).mean() == pytest.approx(similarity, abs=0.025)


def test_signatures_are_independent_of_batching():
    texts = [
        random_text(seed, n_words, 50)
        for seed, n_words in enumerate([0, 1, 3, 40, 5_000] * 12)
    ]
    batched = signatures_of(*texts, slots=125)
    assert all(
        np.array_equal(signatures_of(text, slots=125)[0], row)
        for text, row in zip(texts, batched)
    )


@pytest.mark.parametrize(
    "block_shingles", [500_000, 4_000], ids=["whole groups", "split groups"]
)
def test_clusters_match_brute_force(spark, block_shingles):
    base = random_text(1, 200)
    passage = random_text(2, 150)
    chain = [random_text(3, 200)]
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 3))
    texts = [f"{passage} {random_text(100 + i, 8 + i)}" for i in range(40)] + [
        replace_random_words(base, i, i % 8) for i in range(1, 60)
    ]
    texts += [
        f"{passage} {random_text(200 + i // 2, 40)} {i}" for i in range(20)
    ] + chain
    texts += [random_text(-i, 30) for i in range(5, 25)] + [
        "ha " * 100,
        "ha " * 110,
        "ha " * 300,
    ]
    rows = list(enumerate(texts))
    clusters = cluster_near_duplicates(
        table(spark, rows), NearDedupConfig(block_shingles=block_shingles)
    )
    expected = reference_classes(rows)
    assert dict(clusters.collect()) == expected
    assert 40 < len(set(expected.values())) < len(rows) - 40


def test_links_pairs_across_blocks(spark):
    passage = random_text(1, 150)
    rows = [(i, f"{passage} {random_text(10 + i // 2, 25)} {i}") for i in range(60)]
    # With one slot per band, the shared passage determines nearly every bucket, and the bucket's
    # representative matches only its own near duplicate.
    config = NearDedupConfig(bands=2, band_slots=1, block_shingles=2_000)
    assert dict(cluster_near_duplicates(table(spark, rows), config).collect()) == {
        i: i - i % 2 for i in range(60)
    }


def test_similarity_threshold_is_inclusive(spark):
    words = random_text(1, 104).split()
    other = random_text(2, 104).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:84]).upper()),
        (3, " ".join(other)),
        (4, " ".join(other[:83])),
    ]
    assert dict(cluster_near_duplicates(table(spark, rows)).collect()) == {
        1: 1,
        2: 1,
        3: 3,
        4: 4,
    }


def test_edge_case_rows_and_long_texts(spark):
    text = random_text(1, 60)
    long_text = random_text(2, 150_000)
    docs = table(
        spark,
        [
            *edge_case_rows(text),
            (1, long_text),
            (2, replace_random_words(long_text, 0, 100)),
            (3, "a b"),
            (4, "a b c"),
        ],
    )
    expected = [
        (900, 900),
        (901, 900),
        (902, 900),
        (None, None),
        (None, None),
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]
    expected += [(903, -905), (903, -905), (904, -905), (904, -905), (-905, -905)]
    assert normalize_rows(cluster_near_duplicates(docs).collect()) == normalize_rows(
        expected
    )


def test_keeps_one_row_per_cluster(spark):
    text = random_text(1, 60)
    docs = table(
        spark,
        [
            (2, text),
            (2, text),
            (3, text + " more"),
            (4, "other"),
            (None, text),
            (None, text),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(2, text), (4, "other"), (None, text)]
    assert normalize_rows(
        deduplicated.select("doc_id", "text").collect()
    ) == normalize_rows(expected)


def test_empty_table(spark):
    assert cluster_near_duplicates(table(spark, [])).count() == 0


@pytest.fixture
def unmerged_partitions(spark):
    with default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


def test_clusters_transitive_matches_across_shuffle_partitions(
    spark, unmerged_partitions
):
    words = random_text(1, 150).split()
    rows = [(i, " ".join(words[6 * i : 6 * i + 100])) for i in range(5)]
    with patch.object(graph, "_large_star", wraps=graph._large_star) as large_star_spy:
        clusters = cluster_near_duplicates(table(spark, rows)).collect()
    assert dict(clusters) == dict.fromkeys(range(5), 0)
    assert large_star_spy.called
