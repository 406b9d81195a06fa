"""Test line deduplication against a pure Python reference implementation."""

import random
import string
from collections import defaultdict

import pytest

from spokewise.llm.line_dedup import (
    LineDedupConfig,
    drop_repeated_lines,
    build_keep_bitmaps,
)
from spokewise.session import default_setting
from tests.llm.builders import normalize_rows, edge_case_rows, random_text, table

BOILERPLATE_LINE = "Subscribe to our newsletter"


def reference_dedup(rows, rules=LineDedupConfig()):
    def dedup_key(line):
        return line.strip(string.whitespace).encode().lower().decode()

    doc_ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n") if doc_id is not None else ():
            doc_ids_by_key[dedup_key(line)].add(doc_id)

    def should_keep(doc_id, line):
        ids = doc_ids_by_key[dedup_key(line)]
        return (
            doc_id is None
            or len(dedup_key(line)) < rules.min_chars
            or len(ids) < rules.min_docs
            or doc_id == max(ids)
        )

    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc_id, line)]
        yield doc_id, text and "\n".join(kept_lines), len(lines), len(lines) - len(
            kept_lines
        )


def assert_matches_reference(spark, rows, rules=LineDedupConfig()):
    result = (
        drop_repeated_lines(table(spark, rows), rules)
        .select("doc_id", "text", "n_lines", "n_dropped")
        .collect()
    )
    assert normalize_rows(result) == normalize_rows(reference_dedup(rows, rules))


@pytest.mark.parametrize(("batch_rows", "min_docs"), [(2, 3), (10_000, 3), (5, 2)])
def test_deduplicates_across_batches_and_partitions(spark, batch_rows, min_docs):
    rng = random.Random(batch_rows)
    lines = [BOILERPLATE_LINE] * 60 + [random_text(seed, 4) for seed in range(120)]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(1, 8))))
        for doc_id in range(100)
    ]
    with (
        default_setting(
            spark, "spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows
        ),
        default_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        assert_matches_reference(spark, rows, LineDedupConfig(min_docs=min_docs))


def test_length_case_and_whitespace_edge_cases(spark):
    short = "é" * 19
    long = "é" * 20
    accented = "É" * 20
    rows = [
        (1, f"{short}\n{long}\n \t{BOILERPLATE_LINE.upper()}\r\n{accented}\n"),
        (
            2,
            f"{short}\n{long}\n{BOILERPLATE_LINE}\n{BOILERPLATE_LINE} \n{accented}\n{accented}",
        ),
        (3, f"{short}\n{long}\n{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}"),
    ]
    assert [row[3] for row in reference_dedup(rows)] == [2, 2, 0]
    assert_matches_reference(spark, rows)


def test_edge_case_rows_and_long_text(spark):
    long_text = "\n".join(f"{BOILERPLATE_LINE}\nline {i}" for i in range(30_000))
    assert_matches_reference(
        spark,
        [
            *edge_case_rows(f"\n{BOILERPLATE_LINE}"),
            (1, long_text),
            (2, BOILERPLATE_LINE),
        ],
    )


def test_bitmaps_are_run_length_encoded_and_omit_unchanged_documents(spark):
    rows = [
        (1, f"{BOILERPLATE_LINE}\n{BOILERPLATE_LINE}\na\nb\nc\n{BOILERPLATE_LINE}\nd"),
        (2, f"a\n{BOILERPLATE_LINE}"),
        (3, BOILERPLATE_LINE),
    ]
    bitmaps = build_keep_bitmaps(table(spark, rows)).select("doc_id", "keep_bitmap")
    assert dict(bitmaps.collect()) == {1: [0, 2, 3, 1], 2: [1, 1]}


def test_empty_table(spark):
    assert drop_repeated_lines(table(spark, [])).count() == 0
