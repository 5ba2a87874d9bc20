"""Tests for license detection on injected notices, and for banded alignment against a reference implementation."""

from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm.license_templates import TEMPLATES, LicenseTemplate
from starmill.llm.licenses import EDIT, MATCH, align, scan_licenses
from starmill.llm.queries import license_report
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    replace_random_words,
    make_df,
    generate_text,
    read_table_rows,
)

LICENSE_NOTICES = {
    "Released under the MIT License": "MIT",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3": "GPL-3.0",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "All rights reserved": "All-Rights-Reserved",
}


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 3), max_size=9),
    st.lists(st.integers(0, 3), max_size=12),
    st.integers(-9, 9),
    st.data(),
)
def test_alignment_is_optimal_within_band(template, text, low, data):
    high = data.draw(st.integers(low, 12))
    scores = {}
    for i, template_word in enumerate(template):
        for j, word in enumerate(text):
            if low <= j - i <= high:
                diagonal = scores.get((i - 1, j - 1), 0) + (
                    MATCH if template_word == word else EDIT
                )
                scores[i, j] = max(
                    0,
                    diagonal,
                    scores.get((i - 1, j), 0) + EDIT,
                    scores.get((i, j - 1), 0) + EDIT,
                )
    assert align(template, text, low, high).score == max(scores.values(), default=0)


def test_each_template_matches_fully_and_only_its_own_license(spark):
    rows = [
        (
            n,
            f"é😀 {generate_text(n, n)}.\n{template.text.upper()}\n{generate_text(-n, 20)}",
        )
        for n, template in enumerate(TEMPLATES)
    ]
    result = collect_by_doc_id(scan_licenses(make_df(spark, rows)))
    for (doc_id, text), template in zip(rows, TEMPLATES, strict=True):
        (match,) = result[doc_id].license_matches
        assert (match.license, match.coverage) == (template.license, 1)
        assert text[match.start : match.stop] == template.text.upper().strip("\n./")


def test_coverage_reflects_edits_and_truncation(spark):
    license_text = generate_text(1, 100, 10**6)
    words = license_text.split()
    texts = [
        replace_random_words(license_text, 1, 5),
        " ".join([*words[:40], generate_text(2, 8), *words[40:70], *words[76:]]),
        " ".join(words[:75]),
        " ".join(words[:60]),
        " ".join(reversed(words)),
    ]
    result = collect_by_doc_id(
        scan_licenses(
            make_df(spark, enumerate(texts)), [LicenseTemplate("Made-Up", license_text)]
        )
    )
    matched_word_counts = [
        [match.matched_words for match in result[n].license_matches] for n in range(5)
    ]
    assert matched_word_counts == [
        [sum(word in words for word in texts[0].split())],
        [94],
        [75],
        [],
        [],
    ]


def test_handles_multiple_notices_near_misses_and_edge_case_texts(spark):
    multi_notice_text = (
        "All rights reserved. Ü released under the MIT license; all rights reserved."
    )
    near_misses = [
        "Released under the Zebra License.",
        "All rights",
        "licensed under the GNU General Public License v9",
    ]
    texts = [
        multi_notice_text,
        f"{generate_text(1, 500_000)} Licensed under CC BY-NC 4.0",
        *near_misses,
        *EDGE_CASE_TEXTS,
    ]
    result = collect_by_doc_id(scan_licenses(make_df(spark, enumerate(texts))))
    spans = [
        multi_notice_text[match.start : match.stop]
        for match in result[0].license_matches
    ]
    assert spans == [
        "All rights reserved",
        "released under the MIT license",
        "all rights reserved",
    ]
    expected = [["All-Rights-Reserved", "MIT"], ["CC-BY-NC-4.0"]] + [[]] * (
        len(texts) - 2
    )
    assert [result[n].licenses for n in range(len(texts))] == expected


def test_report_detects_notices_in_sample_data(spark, large_data):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(large_data, "documents")
    }
    report = license_report(spark, large_data).collect()
    expected = {
        (doc_id, name)
        for doc_id, text in texts.items()
        for notice, name in LICENSE_NOTICES.items()
        if notice in text
    }
    detected = {(row.doc_id, row.license) for row in report if row.license}
    assert {row.doc_id for row in report} == texts.keys()
    assert expected and expected <= detected and len(detected) <= 1.05 * len(expected)
