"""Tests for license phrase and notice detection."""

import pytest

from spokewise.llm.license_notices import NOTICES, Notice
from spokewise.llm.license_scan import scan_licenses
from tests.llm.builders import normalize_rows, edge_case_rows, random_text, table


def notices_by_text(spark, texts, **options):
    result_df = scan_licenses(
        table(spark, enumerate(texts), partitions=1), **options
    ).orderBy("doc_id")
    return [row.notices for row in result_df.collect()]


def test_detects_every_notice_with_correct_offset_and_label(spark):
    matches_per_doc = notices_by_text(
        spark,
        [
            f"{random_text(1, 7)}\n{notice.text.upper()}. {random_text(2, 9)}"
            for notice in NOTICES
        ],
    )
    for notice, matches in zip(NOTICES, matches_per_doc):
        assert {match.label for match in matches} == {notice.label}
        assert (7, 1.0) in [(match.start, match.score) for match in matches]


def test_detects_all_licenses_in_one_document(spark):
    [matches] = notices_by_text(
        spark, [f" {random_text(1, 5)} ".join(notice.text for notice in NOTICES)]
    )
    assert {match.label for match in matches} == {notice.label for notice in NOTICES}


def test_reworded_notices_match_but_key_phrases_are_mandatory(spark):
    reworded, shortened, other_version, scattered = notices_by_text(
        spark,
        [
            "Licensed to you under the terms of Apache License (Version 2.0)",
            "See the Apache License, Version 2.0",
            "Licensed under the Apache License, Version 1.1",
            f"Apache License {random_text(1, 30)} licensed under the version 2.0",
        ],
    )
    assert reworded == [("apache-2.0", 0, 12, 1.0)]
    assert [match.label for match in shortened] == ["apache-2.0"] and 0.6 <= shortened[
        0
    ].score < 1
    assert other_version == scattered == []


def test_matches_do_not_cross_document_boundaries(spark):
    rows = enumerate(
        ["all rights", "reserved cc", "", "by released under the MIT", "license"]
    )
    result = scan_licenses(
        table(spark, rows, partitions=1).sortWithinPartitions("doc_id")
    ).collect()
    assert [row.phrases + row.notices for row in result] == [[]] * 5


def test_custom_notices_and_phrases(spark):
    custom_notices = [
        Notice("house", "For use inside the company only", ("inside the company",))
    ]
    assert notices_by_text(
        spark, [custom_notices[0].text], notices=custom_notices, phrases={}
    ) == [[("house", 0, 6, 1.0)]]
    with pytest.raises(ValueError, match="key phrases"):
        notices_by_text(
            spark,
            ["text"],
            notices=[Notice("house", "inside the company", ("outside",))],
        )


def test_handles_edge_case_rows_and_very_long_text(spark):
    rows = [
        *edge_case_rows("CC-BY, cc_by"),
        (1, random_text(1, 400_000, 100) + " General\nPublic License"),
        (2, "ccé by İcc by"),
    ]
    result = scan_licenses(table(spark, rows)).collect()
    expected = [
        (900, 0, []),
        (901, 0, []),
        (902, 0, []),
        (None, 0, []),
        (904, 30, []),
        (-905, 6, [2, 4]),
        (2, 4, []),
    ]
    expected += [(doc_id, 4, [0, 2]) for doc_id in (None, 903, 903, 904)] + [
        (1, 400_003, [400_000])
    ]
    actual = [
        (row.doc_id, row.n_words, [phrase.start for phrase in row.phrases])
        for row in result
    ]
    assert normalize_rows(actual) == normalize_rows(expected)


def test_empty_table(spark):
    assert scan_licenses(table(spark, [])).count() == 0
