"""Test paragraph multiset fingerprints against a pure Python reference implementation."""

import hashlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from spokewise.llm import multiset_hash as hashing
from tests.llm.builders import normalize_rows, edge_case_rows, random_text, table


def reference_fingerprint(text):
    digests = (
        hashlib.sha512(line).hexdigest()
        for line in (text or "").encode().split(b"\n")
        if line.strip()
    )
    total = sum(
        (np.array([2 * int(digit, 16) - 15 for digit in digest]) for digest in digests),
        np.zeros(128, int),
    )
    return (total % 2**16).tolist()


def paragraphs(seeds):
    return "\n".join(random_text(seed, 4) for seed in seeds)


def test_fingerprints_match_reference(spark):
    rows = [
        (1, "a\nb"),
        (2, "a\n" * 5_000),
        (3, paragraphs(range(2_000))),
        *edge_case_rows("one\n\ntwo"),
    ]
    result = (
        hashing.with_fingerprint(table(spark, rows))
        .select("doc_id", "fingerprint")
        .collect()
    )
    assert normalize_rows(result) == normalize_rows(
        (doc_id, reference_fingerprint(text)) for doc_id, text in rows
    )


def test_fingerprint_ignores_order_but_counts_duplicates(spark):
    rows = enumerate(["a\nb\nb", "b\n\na\nb", "a\nb", "a\na\nb"])
    fingerprints = dict(
        hashing.with_fingerprint(table(spark, rows))
        .select("doc_id", "fingerprint")
        .collect()
    )
    assert (
        fingerprints[0] == fingerprints[1]
        and len({tuple(value) for value in fingerprints.values()}) == 3
    )


def test_incremental_updates_match_full_recompute(spark):
    base = hashing.fingerprint(lit("a\nb\nb"))
    added_text = lit("b\nc")
    updates = spark.range(1).select(
        hashing.insert(base, added_text),
        hashing.merge(base, hashing.fingerprint(added_text)),
        hashing.delete(base, lit("b\na")),
        hashing.update_fingerprint(base, lit("a\nb\nb"), lit("a\nx\nb\ny")),
        hashing.update_fingerprint(base, lit("a\nb\nb"), lit(None)),
        hashing.from_hex(hashing.to_hex(base)),
    )
    expected = ["a\nb\nb\nb\nc", "a\nb\nb\nb\nc", "b", "a\nx\nb\ny", "", "a\nb\nb"]
    assert list(updates.first()) == [reference_fingerprint(text) for text in expected]


@pytest.mark.parametrize("size", [6, 600])
def test_similarity_estimates_paragraph_overlap(spark, size):
    text = paragraphs(range(size))
    versions = {
        "revised": lit(paragraphs(range(size // 3, size + size // 3))),
        "other": lit(random_text(-7, 50)),
    }
    docs = table(spark, [(1, text)]).withColumns(versions)
    row = hashing.compare_versions(docs, "revised", "other").first()
    assert (
        row.near_revised == pytest.approx(0.5, abs=0.15) and 0 <= row.near_other < 0.15
    )


def test_similarity_of_equal_and_empty_texts(spark):
    docs = table(spark, [(1, "a\nb"), (2, None)]).withColumn("other", lit("b\na"))
    result = hashing.compare_versions(docs, "text", "other").select(
        "doc_id", "near_revised", "near_other"
    )
    assert sorted(result.collect()) == [(1, 1.0, 1.0), (2, 1.0, 0.0)]


def test_empty_table(spark):
    assert hashing.with_fingerprint(table(spark, [])).count() == 0
