"""Helpers for building small test corpora. All texts are synthetic."""

import hashlib
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Rows = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "block",
    "class_id",
    "fingerprint",
    "keep_bitmap",
    "leaks",
    "lot",
    "n_dropped",
    "n_words",
    "position",
    "score",
    "secrets",
    "size",
    "spans",
    "text_hash",
    "token_ids",
)


def table(spark: SparkSession, rows: Iterable[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus columns that collide with the operators' internal names."""
    docs = spark.createDataFrame(list(rows), "doc_id long, text string").repartition(
        partitions
    )
    return docs.withColumns({name: lit("in the way") for name in CLASHING_COLUMNS})


def random_text(seed: int, n_words: int, vocab_size: int = 100_000) -> str:
    """Generate random alphabetic words; different seeds share no passages unless the vocabulary is tiny."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "bcdfghklmn")
    return " ".join(
        f"wo{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}at{position}"
    return " ".join(words)


def edge_case_rows(text: str) -> Rows:
    """Build edge cases from a sample text: null and empty texts, null IDs, a duplicate row and a duplicate ID."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t "),
        (None, text),
        (None, None),
        (903, text),
        (903, text),
        (904, text),
        (904, random_text(904, 30)),
        (-905, f"𝒳 é 日本 {text}"),
    ]


def normalize_rows(rows: Iterable[tuple]) -> list[str]:
    """Convert rows to sorted strings for a null-safe, order-independent comparison."""
    return sorted(repr(tuple(row)) for row in rows)


def sha256(text: str) -> str:
    """Return the SHA-256 hex digest of a text, as it appears in reports."""
    return hashlib.sha256(text.encode()).hexdigest()
