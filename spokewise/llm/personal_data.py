"""Column expressions for PII detection: email and IP addresses, card and phone numbers, and protected terms."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from spokewise.functions.expressions import let
from spokewise.llm.spans import split_characters, matches

# PII regexes. Lookbehinds avoid retrying inside a run that has already failed to match, and possessive
# quantifiers stop Java's regex engine from recursing, so long runs take linear time and constant stack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROTECTED_KIND = "protected"


def mentions(text: Column, protected_terms: Sequence[str] = ()) -> Column:
    """Return PII spans (``kind``, ``start``, ``end``, ``entity``), ordered by kind as in :data:`PATTERNS`, then start.

    Matches of the same kind don't overlap, and a match that fails validation is dropped without being
    retried. ``protected_terms`` are matched case-insensitively as whole words and come last. ``entity``
    is a hash of the kind and normalized value, so it is the same however the value is formatted.
    """

    def find_spans(kind: str, pattern: str) -> Column:
        def to_span(match: Column) -> Column:
            normalized = (
                _extract_digits(match["value"])
                if kind in ("card", "phone")
                else lower(match["value"])
            )
            offsets = (match[name].alias(name) for name in ("start", "end"))
            return struct(
                lit(kind).alias("kind"),
                *offsets,
                xxhash64(lit(kind), normalized).alias("entity"),
            )

        return transform(
            F.filter(
                matches(text, pattern), lambda match: _is_valid(kind, match["value"])
            ),
            to_span,
        )

    def find_spans_if(condition: Column, *kinds: str) -> Column:
        return when(
            condition, concat(*(find_spans(kind, PATTERNS[kind]) for kind in kinds))
        ).otherwise(array())

    span_arrays = [
        find_spans_if(text.contains("@"), "email"),
        find_spans_if(text.rlike("[0-9]"), "ip", "card", "phone"),
    ]
    if terms := sorted(filter(None, protected_terms), key=len, reverse=True):
        quoted = "|".join(
            "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E" for term in terms
        )
        span_arrays.append(
            find_spans(
                PROTECTED_KIND,
                rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{quoted})(?![\p{{L}}\p{{N}}])",
            )
        )
    return concat(*span_arrays)


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)
    if kind == "card":
        return let(
            _extract_digits(value),
            lambda digits: length(digits).between(13, 19) & _passes_luhn(digits),
        )
    if kind == "phone":
        return length(_extract_digits(value)).between(9, 15)
    return lit(True)


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def to_checksum_term(digit: Column, index_from_right: Column) -> Column:
        product = digit.cast("int") * (1 + index_from_right % 2)
        return when(product > 9, product - 9).otherwise(product)

    checksum_terms = transform(split_characters(reverse(digits)), to_checksum_term)
    return aggregate(checksum_terms, lit(0), lambda acc, x: acc + x) % 10 == 0
