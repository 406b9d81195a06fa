"""Test the corpus pipeline stages on documents with known outcomes. The toxic texts are synthetic."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from spokewise.llm.byte_bpe import decode, read_ranks
from spokewise.llm.corpus import DOCUMENT_COLUMNS
from tests.llm.builders import replace_random_words, edge_case_rows, random_text, table

ITEM = random_text(-1, 30)
BANNER = random_text(-2, 8)
ARTICLE = random_text(-3, 300)
CLEAN_DOCS = {i: random_text(1000 + i, 40) for i in range(100)}
TOXIC_DOCS = {i: f"{random_text(1000 + i, 40)} nitwit" for i in range(100, 130)}
BANNER_DOCS = {i: f"{BANNER}\n{random_text(1000 + i, 20)}" for i in range(200, 203)}
DUPLICATE_DOCS = {300: ARTICLE, 301: ARTICLE, 302: replace_random_words(ARTICLE, 0, 2)}
CONTAMINATED_DOCS = {400: f"{random_text(1400, 50)} {ITEM}"}


def documents(spark, rows):
    metadata = {
        "lang": lit(None).cast("string"),
        "source": lit("test"),
        "n_chars": length("text").cast("long"),
    }
    return table(spark, rows).withColumns(metadata)


@pytest.fixture(scope="module")
def planted_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("planted")
    documents(
        spark,
        (
            CLEAN_DOCS | TOXIC_DOCS | BANNER_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
        ).items(),
    ).write.parquet(f"{data_dir}/documents.parquet")
    label_rows = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in range(120)]
    spark.createDataFrame(label_rows, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_all_stages_and_keeps_clean_documents(spark, planted_dir):
    decoded = decode(corpus_pipeline.run(spark, planted_dir), read_ranks()).collect()
    expected = CLEAN_DOCS | {
        200: random_text(1200, 20),
        201: random_text(1201, 20),
        202: BANNER_DOCS[202],
        300: ARTICLE,
    }
    assert {doc_id: text.decode() for doc_id, text in decoded} == expected


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("toxicity", 10),
        ("line_dedup", 10),
        ("near_dedup", 4),
        ("decontamination", 5),
        ("byte_bpe", 10),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_table(spark, planted_dir, name, n_rows):
    stage = dict(corpus_pipeline.STAGES)[name]
    docs = documents(spark, edge_case_rows(f"\n{ITEM}"))
    result = stage(spark, docs, planted_dir)
    rows = result.collect()
    assert len(rows) == n_rows
    if name != "byte_bpe":
        assert result.dtypes == docs.select(*DOCUMENT_COLUMNS).dtypes
        assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)
    assert stage(spark, documents(spark, []), planted_dir).count() == 0
