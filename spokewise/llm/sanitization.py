"""Redact personal data and the terms that disclose it, using only DataFrame operations.

Follows Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization"
(2016). An entity ``c`` has information content ``-log p(c)``, of which a term ``t`` discloses the
pointwise mutual information ``log p(c, t) / (p(c) p(t))``. Probabilities are estimated from
document frequencies in the corpus.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    format_string,
    least,
    left,
    lit,
    log,
    lower,
    map_from_arrays,
    map_from_entries,
    regexp_extract_all,
    repeat,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from spokewise.functions.expressions import evaluate_once
from spokewise.llm.corpus import select_texts
from spokewise.llm.personal_data import mentions
from spokewise.llm.spans import matches, replace_spans
from spokewise.operators.skew import skew_join
from spokewise.workspace import write_through

TERM_KIND = "term"
REMOVED_PLACEHOLDER = "[REMOVED]"
_TERM_PATTERN = r"\p{L}{3,}+"


def initials(term: Column) -> Column:
    """Generalize a term to its first two letters, as in ``ab*``. This is the default generalizer."""
    return concat(left(term, lit(2)), lit("*"))


def make_taxonomy_generalizer(
    broader_terms: Mapping[str, str],
) -> Callable[[Column], Column]:
    """Return a generalizer that looks up lowercase terms in a taxonomy and leaves unknown terms unchanged."""

    def generalize(term: Column) -> Column:
        taxonomy = map_from_arrays(
            lit(list(broader_terms)), lit(list(broader_terms.values()))
        )
        return coalesce(try_element_at(taxonomy, term), term)

    return generalize


@dataclass(frozen=True)
class SanitizationConfig:
    """Settings for detecting and replacing terms that disclose an entity."""

    # A term is redacted if it discloses at least this fraction of an entity's information content.
    max_disclosure: float = 0.9
    generalize: Callable[[Column], Column] = initials
    # Additional terms to protect, such as names or diagnoses.
    protected_terms: Sequence[str] = ()


def sanitize(
    docs: DataFrame, rules: SanitizationConfig = SanitizationConfig()
) -> DataFrame:
    """Return the ``doc_id``, redacted ``spans`` and ``sanitized`` text for each row.

    ``spans`` (``kind``, ``start``, ``end``, ``replacement``) lists the personal data mentions first,
    then, with kind ``term``, each occurrence of a term that discloses an entity mentioned in the
    document. Such a term is replaced by its generalization if that is safe, and removed otherwise.
    Co-occurrence is counted per document, regardless of position. A document without mentions
    is never changed.

    Null text is treated as empty, and long texts are not truncated. Every row is counted and
    returned, including duplicates and rows with a null id. The threshold is inclusive. An entity
    that appears in only one document gets no special handling, so that document loses its rarest
    words. An entity mentioned in every document has zero information content, so no term discloses
    it. Other columns are ignored, and empty input produces empty output.
    """
    corpus = select_texts(docs)
    scanned = corpus.withColumn(
        "mentions", evaluate_once(mentions(col("text"), rules.protected_terms))
    )
    # Mask mentions with spaces so that their words are not extracted as terms and all offsets are preserved.
    masked_text = replace_spans(
        col("text"), col("mentions"), lambda _, width: repeat(lit(" "), width)
    )
    row_key = xxhash64("doc_id", "text").alias("row")
    with_mentions = scanned.filter(size("mentions") > 0)
    pii_docs = write_through(
        with_mentions.select("doc_id", "mentions", masked_text.alias("text"), row_key)
    )
    # Rescan for the documents without mentions to avoid shuffling their text.
    clean_docs = scanned.filter(size("mentions") == 0).select(
        "doc_id", "text", _mention_spans().alias("spans")
    )

    terms = (
        pii_docs.select("text")
        .unionByName(clean_docs.select("text"))
        .select(_explode_terms())
    )
    term_counts = write_through(
        terms.groupBy("term").agg(count("*").alias("term_docs"))
    )
    disclosing_terms = _find_disclosing_terms(
        pii_docs, term_counts, corpus.count(), rules
    )
    with_replacements = pii_docs.join(
        _replacements_by_row(disclosing_terms), "row", "left"
    )
    with_spans = with_replacements.select(
        "doc_id", "text", concat(_mention_spans(), _term_spans()).alias("spans")
    )
    sanitized = replace_spans(
        col("text"), col("spans"), lambda span, _: span["replacement"]
    )
    return with_spans.unionByName(clean_docs).select(
        "doc_id", "spans", sanitized.alias("sanitized")
    )


def _find_disclosing_terms(
    pii_docs: DataFrame, term_counts: DataFrame, n_docs: int, rules: SanitizationConfig
) -> DataFrame:
    """Return each ``term`` that discloses an entity in its ``row``, with its ``generalization`` (null if unsafe)."""

    def discloses(pair_docs: Column, doc_freq_col: str) -> Column:
        information = log(float(n_docs) / col("entity_docs"))
        return (
            try_divide(information + log(pair_docs / col(doc_freq_col)), information)
            >= rules.max_disclosure
        )

    def may_disclose(doc_freq_col: str) -> Column:
        return discloses(least("entity_docs", doc_freq_col), doc_freq_col)

    # Co-occurrence is bounded by the smaller document frequency, which prunes most pairs during the join.
    row_terms = skew_join(
        pii_docs.select("row", _explode_terms()), term_counts, ["term"]
    )
    pairs = write_through(
        skew_join(row_terms, _entities_by_row(pii_docs), ["row"]).filter(
            may_disclose("term_docs")
        )
    )
    pair_counts = pairs.groupBy("entity", "term", "entity_docs", "term_docs").agg(
        count("*").alias("pair_docs")
    )

    broader_term = coalesce(rules.generalize(col("term")), "term").alias("broader")
    broader_counts = term_counts.groupBy(broader_term).agg(
        F.max("term_docs").alias("broader_docs")
    )
    unsafe_pairs = pair_counts.filter(discloses(col("pair_docs"), "term_docs")).select(
        "*", broader_term
    )
    # Worst case: a broader term is only as frequent as its most frequent member and co-occurs with every mention.
    generalization = when(~may_disclose("broader_docs"), col("broader")).alias(
        "generalization"
    )
    generalized_pairs = skew_join(unsafe_pairs, broader_counts, ["broader"]).select(
        "entity", "term", generalization
    )
    return skew_join(pairs, generalized_pairs, ["entity", "term"]).select(
        "row", "term", "generalization"
    )


def _entities_by_row(pii_docs: DataFrame) -> DataFrame:
    """Return each ``entity`` in each ``row`` with its document frequency, ``entity_docs``.

    Entities that occur in exactly the same rows are disclosed by the same terms, so they are merged.
    A long list of addresses is therefore joined to its terms once rather than once per address.
    """
    row_entities = pii_docs.select(
        "row", explode(array_distinct("mentions.entity")).alias("entity")
    )
    row_set_hash = xxhash64(F.sum(col("row").cast("decimal(38, 0)"))).alias("holders")
    entity_counts = row_entities.groupBy("entity").agg(
        count("*").alias("entity_docs"), row_set_hash
    )
    with_counts = skew_join(row_entities, entity_counts, ["entity"])
    return with_counts.select(
        "row", col("holders").alias("entity"), "entity_docs"
    ).distinct()


def _replacements_by_row(disclosing_terms: DataFrame) -> DataFrame:
    """Build a ``replacements`` map, keyed by term, for each ``row`` that has disclosing terms."""
    safe_for_all = count("generalization") == count("*")
    term_replacements = disclosing_terms.groupBy("row", "term").agg(
        when(safe_for_all, F.min("generalization"))
        .otherwise(REMOVED_PLACEHOLDER)
        .alias("replacement")
    )
    entries = collect_list(struct("term", "replacement"))
    return term_replacements.groupBy("row").agg(
        map_from_entries(entries).alias("replacements")
    )


def _explode_terms() -> Column:
    return explode(
        array_distinct(regexp_extract_all(lower("text"), lit(_TERM_PATTERN), 0))
    ).alias("term")


def _make_span(kind: Column, match: Column, replacement: Column) -> Column:
    offsets = (match[name].alias(name) for name in ("start", "end"))
    return struct(kind.alias("kind"), *offsets, replacement.alias("replacement"))


def _mention_spans() -> Column:
    return transform(
        "mentions",
        lambda span: _make_span(
            span["kind"], span, format_string("[%S]", span["kind"])
        ),
    )


def _term_spans() -> Column:
    def to_span(term: Column) -> Column:
        return _make_span(
            lit(TERM_KIND), term, try_element_at("replacements", lower(term["value"]))
        )

    spans = F.filter(
        transform(matches(col("text"), _TERM_PATTERN), to_span),
        lambda span: span["replacement"].isNotNull(),
    )
    return when(col("replacements").isNotNull(), spans).otherwise(array())
