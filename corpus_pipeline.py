"""Five-stage pipeline from raw documents to training tokens; each stage consumes the previous stage's output.

A stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the labelled documents and the
benchmark. All but the last return the documents table schema. Extra columns are dropped, and nulls in
``lang``, ``source`` and ``n_chars`` do not affect filtering. Null text is treated as empty, text is
never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from spokewise.llm import byte_bpe
from spokewise.llm.corpus import DOCUMENT_COLUMNS, read_benchmark, read_documents
from spokewise.llm.decontamination import decontaminate
from spokewise.llm.line_dedup import drop_repeated_lines
from spokewise.llm.near_duplicates import drop_near_duplicates
from spokewise.llm.queries import train_toxicity_model
from spokewise.llm.toxicity import drop_toxic
from spokewise.workspace import discard, write_through


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic. Only the text is scored, so null and duplicate ids get no special handling."""
    return drop_toxic(
        docs.select(*DOCUMENT_COLUMNS), train_toxicity_model(spark, sf_dir)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars`` where the text changed.

    All rows are kept, even if no lines remain. Rows sharing an id count as one document; rows with a
    null id are unchanged.
    """
    cleaned_df = drop_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
    n_chars = when(col("n_dropped") > 0, length("text")).otherwise(col("n_chars"))
    return cleaned_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster; empty texts form one cluster.

    Duplicate rows are kept once, and rows with a null id are deduplicated by text.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item, including rows with null or duplicate ids."""
    return decontaminate(docs.select(*DOCUMENT_COLUMNS), read_benchmark(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and the SHA-256 of their decoded bytes for every row, even with a null or duplicate id."""
    encoded_df = byte_bpe.encode(docs, byte_bpe.read_ranks(), verify=True)
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "token_ids", n_tokens, sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = write_through(stage(spark, docs, sf_dir))
        discard(previous_docs)
    return docs
