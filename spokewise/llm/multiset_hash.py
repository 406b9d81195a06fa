"""Column expressions for incremental document fingerprints that are independent of paragraph order.

A paragraph is a non-blank line. Its SHA-512 digest is interpreted as a vector of 128 small integers,
and a fingerprint is the sum of these vectors modulo 2^16: the lattice hash of Bellare and
Micciancio, "A New Paradigm for Collision-free Hashing" (1997). The components are zero-centered, so
the vectors of different paragraphs are nearly orthogonal and the sums also estimate document
similarity. As a result, fingerprints resist accidental collisions but not deliberate forgery.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    coalesce,
    col,
    conv,
    lit,
    lower,
    lpad,
    pmod,
    position,
    regexp_extract_all,
    sha2,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from spokewise.functions.expressions import let
from spokewise.llm.corpus import text_or_empty

LANES = 128
MODULUS = 1 << 16
_HEX_DIGITS = "0123456789abcdef"


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed from each row's text, without a shuffle.

    Null, empty and blank texts get an all-zero fingerprint, and long texts are not truncated.
    Every occurrence of a paragraph counts, modulo 2^16. Rows are processed independently, so null
    ids and duplicate rows are preserved, and empty input gives empty output. Other columns pass
    through; an existing ``fingerprint`` column is replaced.
    """
    return docs.withColumn("fingerprint", fingerprint(text_or_empty()))


def compare_versions(docs: DataFrame, revised_col: str, other_col: str) -> DataFrame:
    """Compare each row's text by fingerprint with its revision in ``revised_col`` and the text in ``other_col``.

    Adds or replaces ``fingerprint``, ``revised_fingerprint`` (updated incrementally rather than
    recomputed) and the similarity scores ``near_revised`` and ``near_other``. Edge cases are handled
    as in :func:`with_fingerprint`.
    """
    base_fp = col("fingerprint")
    versions = with_fingerprint(docs).withColumn(
        "revised_fingerprint",
        update_fingerprint(base_fp, col("text"), col(revised_col)),
    )
    return versions.withColumns(
        {
            "near_revised": fingerprint_similarity(base_fp, col("revised_fingerprint")),
            "near_other": let(
                fingerprint(col(other_col)),
                lambda other_fp: fingerprint_similarity(base_fp, other_fp),
            ),
        }
    )


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of a text: an array of :data:`LANES` integers below :data:`MODULUS`."""
    return insert(array_repeat(lit(0), LANES), text)


def insert(base: Column, text: Column) -> Column:
    """Return the fingerprint after inserting the paragraphs of ``text`` anywhere in the document."""
    return _apply_modulus(_add_paragraphs(base, _split_lines(text), 1))


def delete(base: Column, text: Column) -> Column:
    """Return the fingerprint after deleting the paragraphs of ``text`` from the document."""
    return _apply_modulus(_add_paragraphs(base, _split_lines(text), -1))


def merge(left: Column, right: Column) -> Column:
    """Merge two fingerprints into the fingerprint of both documents' paragraphs."""
    return _apply_modulus(zip_with(left, right, lambda a, b: a + b))


def update_fingerprint(base: Column, old_text: Column, new_text: Column) -> Column:
    """Update a fingerprint from ``old_text`` to ``new_text``, hashing only the lines that changed or moved."""

    def apply_changes(changes: Column) -> Column:
        return _apply_modulus(
            _add_paragraphs(
                _add_paragraphs(base, changes["old"], -1), changes["new"], 1
            )
        )

    pairs = zip_with(
        _split_lines(old_text),
        _split_lines(new_text),
        lambda a, b: struct(a.alias("old"), b.alias("new")),
    )
    return let(
        F.filter(pairs, lambda pair: ~pair["old"].eqNullSafe(pair["new"])),
        apply_changes,
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of shared paragraphs, from 0 to 1. Only identical fingerprints score 1.

    This is the Tanimoto coefficient of the two vectors interpreted as signed integers, and approximates
    Jaccard similarity with an error of about 0.05. Accuracy degrades when lanes overflow, which can
    happen once a paragraph occurs 2,185 times.
    """

    def to_signed(lane: Column) -> Column:
        return (lane + MODULUS // 2) % MODULUS - MODULUS // 2

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    def compute_tanimoto(dot: Column) -> Column:
        squared_distance = sum_array(
            zip_with(left, right, lambda a, b: F.pow(to_signed(a) - to_signed(b), 2))
        )
        return when(dot > 0, dot / (dot + squared_distance)).otherwise(0.0)

    dot_product = sum_array(
        zip_with(left, right, lambda a, b: to_signed(a) * to_signed(b))
    )
    return when(left == right, 1.0).otherwise(let(dot_product, compute_tanimoto))


def to_hex(value: Column) -> Column:
    """Serialize a fingerprint as a string with four lowercase hex digits per lane."""
    return lower(
        array_join(transform(value, lambda lane: lpad(F.hex(lane), 4, "0")), "")
    )


def from_hex(text: Column) -> Column:
    """Parse a fingerprint serialized by :func:`to_hex`."""
    return transform(
        regexp_extract_all(text, lit(".{4}"), 0),
        lambda lane: conv(lane, 16, 10).cast("int"),
    )


def _split_lines(text: Column) -> Column:
    return split(coalesce(text, lit("")), "\n")


def _add_paragraphs(base: Column, lines: Column, sign: int) -> Column:
    def add_paragraph(acc: Column, paragraph: Column) -> Column:
        # Map the hex digits 0-f to the odd integers from -15 to 15.
        digits = split(sha2(paragraph, 512), "")
        return zip_with(
            acc,
            digits,
            lambda lane, d: lane + (position(d, lit(_HEX_DIGITS)) * 2 - 17) * sign,
        )

    return aggregate(
        F.filter(lines, lambda line: line.rlike(r"\S")),
        base.cast("array<bigint>"),
        add_paragraph,
    )


def _apply_modulus(sums: Column) -> Column:
    return transform(sums, lambda lane: pmod(lane, MODULUS).cast("int"))
