"""Detect credentials by known patterns and string entropy, using only column expressions."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    concat,
    flatten,
    greatest,
    least,
    length,
    lit,
    log2,
    overlay,
    position,
    regexp_extract,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from spokewise.functions.expressions import let
from spokewise.llm.corpus import text_or_empty
from spokewise.llm.spans import (
    split_characters,
    matches,
    running_max_end,
    replace_spans,
)

# Known patterns: an assignment to a credential keyword, a cloud access key id and a long hexadecimal key.
SECRET_PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
_MIN_ASSIGNED_CHARS = 8

# High-entropy strings that are not secrets. A candidate is ignored if it contains a match.
ALLOW_LIST = (
    # Words, and identifiers or paths made of words and short numbers. Digits alone don't separate words, so this
    # excludes strings with a run of 20 lowercase letters and digits in which a digit precedes a letter.
    r"^(?!.*(?<![a-z0-9])(?=[a-z0-9]{20})[a-z]*+[0-9]++[a-z])"
    r"(?:[A-Z]?[a-z]{2,}+[0-9]{0,4}+|[-_/+][a-z]?[0-9]*+(?![a-z])|[-_/+])++$",
    r"^[A-Z_-]++$",
    # Numbers, dates and UUIDs.
    r"^[0-9/_+-]++$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    # Subresource Integrity hashes.
    r"^sha(?:1|256|384|512)-",
    # Placeholders and alphabets.
    r"(?i)example|placeholder|0123456789|abcdefghij",
)


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule that flags a run of ``alphabet`` if any ``window`` consecutive characters reach ``min_bits``."""

    name: str
    alphabet: str
    window: int
    min_bits: float

    def __post_init__(self) -> None:
        if not (self.alphabet.isascii() and 2 <= self.window < 128):
            raise ValueError(
                "a character class needs an ASCII alphabet and a window of 2 to 127 characters"
            )


# Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("hex", string.hexdigits, window=20, min_bits=3.0),
    CharacterClass(
        "base32", string.ascii_uppercase + "234567", window=20, min_bits=3.4
    ),
    CharacterClass(
        "base36", string.ascii_lowercase + string.digits, window=20, min_bits=3.5
    ),
    CharacterClass(
        "base64", string.ascii_letters + string.digits + "+/_-", window=20, min_bits=3.8
    ),
)


def scan_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add the detected ``secrets`` and the ``redacted`` text to each row, without a shuffle.

    ``secrets`` holds spans (``kind``, ``start``, ``end``, ``bits``) sorted by start, then by kind:
    those in :data:`SECRET_PATTERNS` first, then ``entropy_<class>`` with the peak entropy in
    ``bits``. The allow list applies only to entropy spans, and an entropy span that is fully covered
    by an earlier one is dropped.

    Null text is treated as empty and has no secrets; long texts are not truncated. Rows are scanned
    independently, so null ids and duplicate rows are preserved, and empty input produces empty output.
    Other columns pass through, but existing ``secrets`` and ``redacted`` columns are overwritten.
    """
    kinds = lit(
        [*SECRET_PATTERNS, *(f"entropy_{char_class.name}" for char_class in classes)]
    )

    def drop_covered_spans(spans: Column) -> Column:
        def filter_by_end(max_ends: Column) -> Column:
            return F.filter(spans, lambda span, i: span["end"] > max_ends[i])

        return when(
            size(spans) > 1, let(running_max_end(spans), filter_by_end)
        ).otherwise(spans)

    def resolve_kind(span: Column) -> Column:
        fields = (span[name].alias(name) for name in ("start", "end", "bits"))
        return struct(kinds[span["order"]].alias("kind"), *fields)

    def find_secrets(text: Column) -> Column:
        entropy_spans = (
            [
                let(
                    sort_array(_find_high_entropy_spans(text, classes, allow_list)),
                    drop_covered_spans,
                )
            ]
            if classes
            else []
        )
        return transform(
            sort_array(concat(_find_pattern_spans(text), *entropy_spans)), resolve_kind
        )

    redacted = replace_spans(
        text_or_empty(), col("secrets"), lambda *_: lit("[SECRET]")
    )
    return docs.withColumn("secrets", let(text_or_empty(), find_secrets)).withColumn(
        "redacted", redacted
    )


def peak_entropy(candidate: Column, character_class: CharacterClass) -> Column:
    """Return the maximum sliding-window Shannon entropy, in bits per character, of a string in the class's alphabet.

    With ``n`` as each symbol's count in the window, entropy is ``log2(window) - sum(n log2 n) / window``.
    Each step updates two counts, and therefore two terms of that sum. The counts are encoded as the
    characters of a string, since Spark can replace one character without iterating over the others.
    """
    window = character_class.window
    alphabet = character_class.alphabet

    def n_log_n(count: Column) -> Column:
        return count * log2(greatest(count, lit(1)))

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def update_count(
        state: Column, symbol: Column, delta: int, is_window_full: Column
    ) -> Column:
        def apply_delta(count: Column) -> Column:
            total = state["total"] + n_log_n(count + delta) - n_log_n(count)
            min_total = least(state["least"], when(is_window_full, total))
            return make_state(
                overlay(state["counts"], F.char(count + delta), symbol, 1),
                total,
                min_total,
            )

        return let(F.ascii(substr(state["counts"], symbol, lit(1))), apply_delta)

    def find_min_total(symbols: Column) -> Column:
        def advance_window(acc: Column, i: Column) -> Column:
            after_eviction = when(i < window, acc).otherwise(
                update_count(acc, symbols[i - window], -1, lit(False))
            )
            return let(
                after_eviction,
                lambda state: update_count(state, symbols[i], 1, i >= window - 1),
            )

        initial_state = make_state(
            lit("\0" * len(alphabet)), lit(0.0), lit(None).cast("double")
        )
        return aggregate(
            sequence(lit(0), size(symbols) - 1), initial_state, advance_window
        )["least"]

    min_window_total = let(
        transform(
            split_characters(candidate), lambda char: position(char, lit(alphabet))
        ),
        find_min_total,
    )
    return F.round(log2(lit(window)) - min_window_total / window, 6)


def _make_span(order: int, start: Column, end: Column, bits: Column) -> Column:
    return struct(
        start.alias("start"),
        lit(order).alias("order"),
        end.alias("end"),
        bits.alias("bits"),
    )


def _find_pattern_spans(text: Column) -> Column:
    def match_pattern(order: int, kind: str) -> Column:
        hits = matches(text, SECRET_PATTERNS[kind])
        if kind == "assign":
            hits = F.filter(
                hits,
                lambda match: length(
                    regexp_extract(match["value"], SECRET_PATTERNS[kind], 2)
                )
                >= _MIN_ASSIGNED_CHARS,
            )
        return transform(
            hits,
            lambda match: _make_span(
                order, match["start"], match["end"], lit(None).cast("double")
            ),
        )

    return concat(
        *(match_pattern(order, kind) for order, kind in enumerate(SECRET_PATTERNS))
    )


def _find_high_entropy_spans(
    text: Column, classes: Sequence[CharacterClass], allow_list: Sequence[str]
) -> Column:
    """Extract candidates in one pass using the union of all alphabets, then scan them with each character class."""
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)

    def find_candidates(source: Column, alphabet: str, min_length: int) -> Column:
        runs = matches(source, f"{_to_regex_char_class(alphabet)}{{{min_length},}}")
        return (
            F.filter(runs, lambda run: ~run["value"].rlike(allow_pattern))
            if allow_list
            else runs
        )

    def scan_class(candidate: Column, order: int, char_class: CharacterClass) -> Column:
        def score_run(run: Column) -> Column:
            offset = candidate["start"]
            return _make_span(
                order,
                offset + run["start"],
                offset + run["end"],
                peak_entropy(run["value"], char_class),
            )

        spans = transform(
            find_candidates(candidate["value"], char_class.alphabet, char_class.window),
            score_run,
        )
        return F.filter(spans, lambda span: span["bits"] >= char_class.min_bits)

    def scan_all_classes(candidate: Column) -> Column:
        return concat(
            *(
                scan_class(candidate, order, char_class)
                for order, char_class in enumerate(classes, len(SECRET_PATTERNS))
            )
        )

    candidates = find_candidates(
        text, "".join(c.alphabet for c in classes), min(c.window for c in classes)
    )
    return flatten(transform(candidates, scan_all_classes))


def _to_regex_char_class(alphabet: str) -> str:
    return (
        "["
        + "".join(
            char if char.isalnum() else f"\\{char}" for char in sorted(set(alphabet))
        )
        + "]"
    )
