"""Tests for benchmark decontamination against a brute-force n-gram lookup."""

import math
import random
import re

import pytest

from starmill.llm.decontamination import Benchmark
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_df,
    generate_text,
)
from tests.support.compare import assert_rows_equal


def normalised_tokens(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def windows(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


@pytest.mark.parametrize(
    "options",
    [
        {},
        {"match_words": 4, "match_coverage": 0.5},
        {"match_words": 6, "automaton_bytes": 150},
    ],
)
def test_scan_matches_brute_force(spark, options):
    rng = random.Random(3)
    items = [(n % 11, generate_text(n, rng.randrange(3, 25), 3)) for n in range(14)]
    items += [
        (None, "Two, words!"),
        (20, None),
        (21, "..."),
        (22, "école"),
        (100, items[0][1]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(50 + n, rng.randrange(80), 4) for n in range(60)),
    ]
    texts += [f"Q: {text.upper().replace(' ', ' - ')}?" for _, text in items[:14]]
    result = collect_by_doc_id(
        Benchmark(make_df(spark, items, BENCHMARK_SCHEMA), **options).scan(
            make_df(spark, enumerate(texts))
        )
    )
    for doc_id, text in enumerate(texts):
        words, hit_positions, matched_ids = normalised_tokens(text), set(), set()
        for item_id, item_text in items:
            item_words = normalised_tokens(item_text)
            size = min(
                options.get("match_words", 10),
                math.ceil(options.get("match_coverage", 1) * len(item_words)),
            )
            for start, window in enumerate(windows(words, size) if item_words else []):
                if window in windows(item_words, size):
                    hit_positions.update(range(start, start + size))
                    matched_ids.add(item_id)
        row = result[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            sorted(map(str, matched_ids - {None})),
        )
        assert {
            position for span in row.hit_spans for position in range(*span)
        } == hit_positions
        assert normalised_tokens(row.clean_text) == [
            word for position, word in enumerate(words) if position not in hit_positions
        ]


def test_scan_finds_match_at_end_of_very_long_text(spark):
    item_text = generate_text(1, 30)
    long_text = generate_text(2, 600_000)
    docs = make_df(
        spark, [(1, f"{long_text} {item_text}"), (2, " ".join(item_text.split()[:9]))]
    )
    scanned = Benchmark(make_df(spark, [(5, item_text)], BENCHMARK_SCHEMA)).scan(docs)
    assert_rows_equal(
        scanned.select("doc_id", "n_hit", "longest_match", "item_ids"),
        [(1, 30, 30, ["5"]), (2, 0, 0, [])],
    )


def test_removes_matches_and_drops_documents_that_cannot_be_cleaned(spark):
    items = make_df(
        spark, [(1, "red green blue"), (2, "north south")], BENCHMARK_SCHEMA
    )
    texts = [
        "Keep. Red, green, blue. Keep.",
        "(red green blue)",
        "north red green blue south",
        "clean",
        "",
        None,
    ]
    docs = make_df(spark, [*enumerate(texts), (3, "clean")])
    cleaned = Benchmark(items).remove_from(docs)
    assert cleaned.columns == docs.columns
    expected = [(0, "Keep. . Keep."), (3, "clean"), (3, "clean"), (4, ""), (5, None)]
    assert_rows_equal(cleaned.select("doc_id", "text"), expected)


def test_empty_benchmark_matches_nothing(spark):
    scanned = Benchmark(make_df(spark, [], BENCHMARK_SCHEMA)).scan(
        make_df(spark, [(1, "some words")])
    )
    assert_rows_equal(
        scanned.select("n_words", "n_hit", "clean_text"), [(2, 0, "some words")]
    )
