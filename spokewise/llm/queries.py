"""Reports over a corpus directory. Each applies one operator to all documents and summarizes the result.

Texts and long lists are reported as SHA-256 digests so that two runs can be compared row by row. The SQL
next to a report is a DuckDB reference query for its rule-based columns.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    sha2,
    size,
    sort_array,
)

from spokewise.llm import byte_bpe, personal_data, secret_scan, toxicity
from spokewise.llm.corpus import read_benchmark, read_documents, read_labels
from spokewise.llm.decontamination import mark_leaks
from spokewise.llm.license_scan import scan_licenses
from spokewise.llm.line_dedup import drop_repeated_lines
from spokewise.llm.near_duplicates import cluster_near_duplicates
from spokewise.llm.sanitization import sanitize
from spokewise.llm.spans import listed
from spokewise.llm.substring_dedup import remove_repeated_passages


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding held-out documents."""
    labels = read_labels(spark, data_dir).filter(~toxicity.is_held_out(col("doc_id")))
    return toxicity.train(read_documents(spark, data_dir), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and prediction, and whether it was held out from training."""
    scored = toxicity.score_toxicity(
        read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        toxicity.is_held_out(col("doc_id")).alias("held_out"),
        "score",
        "predicted",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of those matching known patterns, plus all spans."""
    scanned = secret_scan.scan_secrets(read_documents(spark, data_dir))
    return scanned.select(
        "doc_id", *_span_summary(col("secrets"), secret_scan.SECRET_PATTERNS)
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: counts and a digest of pattern matches, plus all spans including identifying terms."""
    sanitized = sanitize(read_documents(spark, data_dir))
    return sanitized.select(
        "doc_id", *_span_summary(col("spans"), personal_data.PATTERNS)
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, identified by the cluster's minimum id."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def token_report(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of the token ids and the decoded bytes."""
    encoded = byte_bpe.encode(
        read_documents(spark, data_dir), byte_bpe.read_ranks(rank_file), verify=True
    )
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact license phrase positions, all its license labels and its top notice score."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.start").alias("first_word"),
        array_max("phrases.start").alias("last_word"),
        format_labels(col("phrases.label")).alias("base_labels"),
        format_labels(concat("phrases.label", "notices.label")).alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


LICENSE_PHRASES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM split
), places AS (
    SELECT doc_id, place, CASE
        WHEN word = 'cc' AND lead(word) OVER text = 'by' THEN 'cc-by'
        WHEN word = 'general' AND lead(word) OVER text = 'public' AND lead(word, 2) OVER text = 'license' THEN 'gpl'
        WHEN word = 'all' AND lead(word) OVER text = 'rights' AND lead(word, 2) OVER text = 'reserved' THEN 'reserved'
    END AS label
    FROM words WINDOW text AS (PARTITION BY doc_id ORDER BY place) QUALIFY label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(place) AS first_word,
    max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id) GROUP BY doc_id
"""


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words removed as duplicates of earlier documents' passages, and a digest of the kept text."""
    deduplicated = remove_repeated_passages(read_documents(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS ahead
    FROM words
), judged AS (
    SELECT *, len(ahead) = 13 AND min(doc_id) OVER (PARTITION BY ahead) < doc_id AS repeats FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""


def leak_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination flag, matched items and maximum similarity."""
    return mark_leaks(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    ).select(
        "doc_id",
        col("leaks").isNotNull().alias("contaminated"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        concat_ws(",", col("leaks.item_id").cast("array<string>")).alias("items"),
    )


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of boilerplate lines dropped from each document, and a digest of the kept text."""
    deduplicated = drop_repeated_lines(read_documents(spark, data_dir)).fillna(
        "", "text"
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


REPEATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines
), judged AS (
    SELECT *, length(line_key) >= 20 AND count(DISTINCT doc_id) OVER holders >= 3
        AND doc_id < max(doc_id) OVER holders AS dropped
    FROM keyed WINDOW holders AS (PARTITION BY line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def _span_summary(spans: Column, base_kinds: Iterable[str]) -> list[Column]:
    """Build summary columns: a count per pattern-matched kind, a digest of those spans, and all spans as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    counts = [
        size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    return [
        *counts,
        sha2(listed(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
    ]
