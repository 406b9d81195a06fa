"""Test sanitization of PII and quasi-identifiers. All addresses and numbers are synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from spokewise.llm.sanitization import (
    SanitizationConfig,
    make_taxonomy_generalizer,
    sanitize,
)
from tests.llm.builders import normalize_rows, edge_case_rows, random_text, table

EMAIL_ADDRESS = "kim@example.org"


def digits(value):
    return [int(char) for char in value if char in "0123456789"]


def is_luhn_valid(card_digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(card_digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(part) <= 255 for part in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(digits(value)) <= 19 and is_luhn_valid(digits(value)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def plain_mentions(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def sanitized_texts(spark, rows, **rules):
    return {
        row.doc_id: row.sanitized
        for row in sanitize(table(spark, rows), SanitizationConfig(**rules)).collect()
    }


@pytest.fixture(scope="module")
def corpus():
    """Return a corpus where two rare words co-occur with an email address in three documents.

    Every document contains "town" and a word starting with "har".
    """
    pii_rows = [
        (i, f"{random_text(i, 3)} the Harpist of town Zyxgard: {EMAIL_ADDRESS}")
        for i in range(3)
    ]
    return pii_rows + [
        (i, f"the harbour of town {random_text(i, 5)} musician") for i in range(10, 60)
    ]


def test_pii_spans_match_reference(spark):
    parts = [
        "a",
        "b_",
        "@",
        "x.y",
        ".",
        "-",
        " ",
        "+1",
        "(",
        ")",
        "25",
        "5",
        "6",
        "0",
        "1.2.",
        "é𝒳",
    ]
    parts += ["4111 1111 1111 1111"]
    rng = random.Random(0)
    rows = [
        (i, "".join(rng.choices(parts, k=70))) for i in range(400)
    ] + edge_case_rows(f"write to {EMAIL_ADDRESS}")
    rows += [
        (500, "a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1.1 0000255.1.1.1"),
        (501, "9" * 400 + ".1.1.1"),
    ]
    result = sanitize(table(spark, rows)).collect()
    actual = [
        (row.doc_id, [tuple(span[:3]) for span in row.spans if span.kind != "term"])
        for row in result
    ]
    assert normalize_rows(actual) == normalize_rows(
        (doc_id, plain_mentions(text or "")) for doc_id, text in rows
    )
    assert {span[0] for _, spans in actual for span in spans} == set(REFERENCE_RULES)


def test_quasi_identifiers_are_generalized_when_safe_otherwise_redacted(spark, corpus):
    result = sanitized_texts(spark, corpus)
    assert result[1] == "[REMOVED] " * 3 + "the ha* of town [REMOVED]: [EMAIL]"
    assert all(result[doc_id] == text for doc_id, text in corpus[3:])


def test_max_disclosure_is_a_fraction_of_entity_information_content(spark, corpus):
    # Half of the documents containing the word now contain the address: log(28 / 3) / log(56 / 3) = 0.763.
    rows = corpus + [(i, f"zyxgard {random_text(i, 3)}") for i in range(70, 73)]
    assert "Zyxgard" in sanitized_texts(spark, rows, max_disclosure=0.77)[0]
    strict_result = sanitized_texts(spark, rows, max_disclosure=0.76)
    assert "Zyxgard" not in strict_result[0] and strict_result[70].startswith("zyxgard")


def test_cooccurrence_includes_duplicate_documents_and_distant_words(spark, corpus):
    duplicate_rows = [(i, corpus[0][1]) for i in range(5)]
    distant_rows = [
        (i, f"Quillon {'of ' * 50}{random_text(i, 3)} 10.0.0.1") for i in range(5, 9)
    ]
    result = sanitized_texts(spark, duplicate_rows + distant_rows + corpus[3:])
    assert result[0].endswith("ha* of town [REMOVED]: [EMAIL]")
    assert result[5].startswith("[REMOVED] of of") and result[5].endswith("[IP]")


def test_document_frequency_excludes_names_inside_email_addresses(spark, corpus):
    rows = [
        (i, f"{'Kim' if i < 2 else 'the'} {'of ' * i}{EMAIL_ADDRESS}") for i in range(8)
    ]
    assert sanitized_texts(spark, rows + corpus[3:])[1] == "[REMOVED] of [EMAIL]"


def test_terms_match_brute_force_including_singleton_entities(spark):
    rng = random.Random(0)
    words = [random_text(i, 25, 900).split() for i in range(120)] + [["quillon"]]
    addresses = [
        {f"10.0.0.{rng.randrange(60)}" for _ in range(i % 3)} for i in range(120)
    ] + [{EMAIL_ADDRESS, "10.1.1.1"}]
    docs = list(enumerate(zip(words, addresses)))
    docs += docs[:3]
    doc_freq = Counter(
        token for _, (terms, entities) in docs for token in {*terms, *entities}
    )
    pair_freq = Counter(
        (term, entity)
        for _, (terms, entities) in docs
        for term in set(terms)
        for entity in entities
    )

    def discloses(term, entity):
        information = math.log(len(docs) / doc_freq[entity])
        return (
            information + math.log(pair_freq[term, entity] / doc_freq[term])
        ) / information >= 0.9

    rows = [(i, " ".join([*terms, *entities])) for i, (terms, entities) in docs]
    actual = {
        row.doc_id: [
            rows[row.doc_id][1][span.start : span.end]
            for span in row.spans
            if span.kind == "term"
        ]
        for row in sanitize(table(spark, rows)).collect()
    }
    assert actual == {
        i: [t for t in terms if any(discloses(t, e) for e in entities)]
        for i, (terms, entities) in docs
    }
    assert actual[120] == ["quillon"]


def test_protected_terms_with_taxonomy_generalizer(spark, corpus):
    rows = [
        (doc_id, text.replace(EMAIL_ADDRESS, "KIM (a.k.a. Kimber)"))
        for doc_id, text in corpus
    ]
    result = sanitized_texts(
        spark,
        rows,
        protected_terms=["kim"],
        generalize=make_taxonomy_generalizer({"harpist": "musician"}),
    )
    assert result[2].endswith(
        "the musician of town [REMOVED]: [PROTECTED] (a.k.a. [REMOVED])"
    )


def test_long_character_runs_and_many_pii_matches(spark):
    long_runs = f"@ {'a' * 200_000} {'1 ' * 100_000}x@y{'.z' * 50_000}"
    many_emails = " ".join(f"user{i}@example.org" for i in range(5_000))
    result = sanitized_texts(
        spark, [(1, long_runs), (2, many_emails), (3, "+1 4222222222222")]
    )
    redacted_runs = f"@ [REMOVED] {'1 ' * 100_000}[EMAIL]"
    assert result == {1: redacted_runs, 2: " ".join(["[EMAIL]"] * 5_000), 3: "[PHONE]"}


def test_empty_table(spark):
    assert sanitize(table(spark, [])).count() == 0
