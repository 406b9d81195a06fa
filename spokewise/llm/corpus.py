"""Readers for corpus tables and helpers for joining operator findings back to their source rows."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from spokewise.sources.files import Location
from spokewise.workspace import write_through

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Join key between findings and documents. The text hash distinguishes rows that share an id.
DOCUMENT_KEY = ("doc_id", "text_hash")
_MIN_BYTES_PER_CORE = 4 << 20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if the table is too small to provide an input split per core."""
    path = f"{data_dir}/documents.parquet"
    n_cores = spark.sparkContext.defaultParallelism
    docs = spark.read.parquet(path)
    return (
        docs.repartition(n_cores)
        if Location(spark, path).size() < n_cores * _MIN_BYTES_PER_CORE
        else docs
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``quality`` and ``toxic`` labels (0 or 1), which cover a subset of the documents."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items (``item_id`` and ``text``) that must be excluded from training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, so that other columns cannot interfere with an operator."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Apply :func:`select_texts` and add the ``text_hash`` column that completes the document key."""
    return select_texts(docs).withColumn("text_hash", xxhash64("text"))


def with_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``findings``, which must have at most one row per document key; unmatched documents get nulls.

    Its non-key columns replace columns of the same name. Findings grow with the corpus, so they are never
    broadcast. They are much smaller than the texts, so a shuffle hash join is used to avoid sorting the texts.
    """
    value_columns = [name for name in findings.columns if name not in DOCUMENT_KEY]
    return _join_on_document_key(
        docs.drop(*value_columns), findings.hint("shuffle_hash"), "left"
    )


def without(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Anti join ``docs`` with ``findings`` on the document key. Findings are expected to be rare.

    Their keys are materialised first, so that Spark knows their actual size and shuffles the texts only
    if the keys exceed the broadcast threshold.
    """
    return _join_on_document_key(
        docs, write_through(findings.select(*DOCUMENT_KEY).distinct()), "left_anti"
    )


def _join_on_document_key(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join on a temporary key column, so that ``text`` is pruned before the shuffle if it is otherwise unused."""
    join_key = f"key_{uuid.uuid4().hex}"
    doc_key = struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )
    keyed_findings = findings.withColumn(join_key, struct(*DOCUMENT_KEY)).drop(
        *DOCUMENT_KEY
    )
    return (
        docs.withColumn(join_key, doc_key)
        .join(keyed_findings, join_key, how)
        .drop(join_key)
    )
