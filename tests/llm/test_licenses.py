"""Test license notice detection on synthetic text."""

import textwrap

import pytest

from tallylake.llm.license_notices import NOTICES, LicenseNotice
from tallylake.llm.licenses import LicenseScanner
from tallylake.llm.queries import license_notices
from tests.llm.corpus import (
    collect_by_id,
    documents,
    collect_ordered_values,
    generate_text,
)

# Pairs of (text, expected licenses).
LICENSE_CASES = [
    ("Released under the MIT Licence", ["MIT"]),
    ("licensed under the gnu general public license v3", ["GPL-3.0"]),
    (
        "Licensed under CC BY-NC 4.0. All rights reserved.",
        ["CC-BY-NC-4.0", NOTICES[-1].license],
    ),
    ("Licensed under the MIT License. " * 300, ["MIT"] * 300),
    ("Licensed under the Apache License, Version 1.1.", []),
    ("This is not licensed under the MIT License.", []),
    ("Licensed under the Acme License.", []),
    ("They lost their driving license under the bridge.", []),
    (None, []),
    ("", []),
]


def scan(spark, texts, ids=None):
    return collect_ordered_values(
        LicenseScanner().scan(documents(spark, texts, ids)), "licenses"
    )


def names(scan_results):
    return [[notice["license"] for notice in notices] for notices in scan_results]


def test_detects_every_notice_in_embedded_comments(spark):
    comments = [
        textwrap.indent(textwrap.fill(n.wording.upper(), 50), " * ") for n in NOTICES
    ]
    texts = [
        f"{generate_text(n, 300)}\n{comment}\n{generate_text(-n, 300)}"
        for n, comment in enumerate(comments)
    ]
    assert names(scan(spark, texts)) == [[notice.license] for notice in NOTICES]


def test_wording_disambiguates_texts_with_similar_compression_distance(spark):
    texts, expected = zip(*LICENSE_CASES)
    assert names(scan(spark, texts)) == list(expected)


def test_reports_match_offsets_and_added_words(spark):
    text = "Ação. Licensed under the famous Apache License, Version 2.0. More."
    ((notice,),) = scan(spark, [text])
    assert (text[notice["start"] : notice["end"]], notice["added"]) == (
        text[6:-7],
        ["famous"],
    )


def test_query_flags_exactly_the_documents_with_notices(spark, corpus, corpus_texts):
    flagged_ids = {
        n
        for n, row in collect_by_id(license_notices(spark, corpus)).items()
        if row["licenses"]
    }
    expected_ids = {
        n
        for n, text in corpus_texts.items()
        if "icense" in text or "rights res" in text
    }
    assert flagged_ids == expected_ids != set()


def test_handles_edge_case_input_and_rejects_notice_without_keyword(spark):
    assert names(scan(spark, [LICENSE_CASES[0][0]] * 3, [None, 1, 1])) == [["MIT"]] * 3
    assert scan(spark, []) == []
    with pytest.raises(ValueError):
        LicenseScanner([LicenseNotice("X", "Do as you please.")])
