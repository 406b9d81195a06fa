"""Check reports on the test corpus against SQL or pure Python reference implementations."""

import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, when

from spokewise.llm import queries
from spokewise.llm.byte_bpe import read_ranks
from tests.compare import assert_same_rows, physical_plan
from tests.llm.builders import sha256
from tests.llm.test_byte_bpe import tiktoken_encoder
from tests.llm.test_near_duplicates import reference_classes
from tests.llm.test_sanitization import plain_mentions


@pytest.fixture(scope="module")
def corpus_dir(data_root):
    return f"{data_root}/sf0.01"


def column_by_id(data_dir, table="documents", column="text"):
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(rows.column(0).to_pylist(), rows[column].to_pylist()))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.license_report, queries.LICENSE_PHRASES_SQL),
        (queries.repeated_passage_report, queries.REPEATED_PASSAGES_SQL),
        (queries.repeated_line_report, queries.REPEATED_LINES_SQL),
    ],
    ids=["licenses", "passages", "lines"],
)
def test_report_matches_reference_sql(spark, corpus_dir, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(statement))
    assert_same_rows(query(spark, corpus_dir).select(*expected.column_names), expected)


@pytest.mark.parametrize(
    ("query", "plain_spans"), [(queries.personal_data_report, plain_mentions)]
)
def test_span_report_counts_and_hashes_match_reference(
    spark, corpus_dir, query, plain_spans
):
    texts = column_by_id(corpus_dir)
    rows = query(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in plain_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == sha256(",".join(spans)) and set(spans) <= set(
            row.spans.split(",")
        )
        counts = {
            name[2:]: count
            for name, count in row.asDict().items()
            if name.startswith("n_")
        }
        assert counts == {
            kind: sum(span.startswith(kind) for span in spans) for kind in counts
        }


def test_token_report_matches_tiktoken(spark, corpus_dir):
    texts = column_by_id(corpus_dir)
    encode = tiktoken_encoder(read_ranks())
    token_ids = {doc_id: encode(text) for doc_id, text in texts.items()}
    expected = [
        (
            i,
            len(token_ids[i]),
            sha256(" ".join(map(str, token_ids[i]))),
            sha256(texts[i]),
        )
        for i in sorted(texts)
    ]
    assert sorted(queries.token_report(spark, corpus_dir).collect()) == expected


def test_near_duplicate_report_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    assert dict(
        queries.near_duplicate_report(spark, data_dir).collect()
    ) == reference_classes(column_by_id(data_dir).items())


def test_leak_report_flags_documents_containing_benchmark_items(spark, corpus_dir):
    texts = column_by_id(corpus_dir)
    items = column_by_id(corpus_dir, "benchmark").values()
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in queries.leak_report(spark, corpus_dir)
        .where("contaminated")
        .collect()
    }
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(expected_ids)
    )


def test_toxicity_is_accurate_on_holdout_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    scores = queries.toxicity_scores(spark, corpus_dir)
    toxic = column_by_id(corpus_dir, "labels", "toxic")
    correct = [
        row.predicted == toxic[row.doc_id]
        for row in scores.where("held_out").collect()
        if row.doc_id in toxic
    ]
    assert sum(correct) / len(correct) >= 0.9

    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet").join(scores, "doc_id")
    flipped = when(col("held_out"), 1 - col("toxic")).otherwise(col("toxic"))
    labels.select("doc_id", flipped.alias("toxic")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    assert_same_rows(queries.toxicity_scores(spark, str(tmp_path)), scores)


@pytest.mark.parametrize(
    "query", [queries.secret_report, queries.personal_data_report, queries.leak_report]
)
def test_native_reports_avoid_python_udfs_and_cross_joins(spark, data_root, query):
    plan = physical_plan(query(spark, f"{data_root}/sf0.001"))
    assert not re.search("Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", plan)
