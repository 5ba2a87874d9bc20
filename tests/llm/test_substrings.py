"""Tests for repeated-span removal, checked against a brute-force sliding-window implementation."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from starmill.llm.frames import composite_key
from starmill.llm.queries import repeated_span_report
from starmill.llm.substrings import find_compacted_paths, remove_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    replace_random_words,
    make_df,
    generate_text,
    split_words,
)
from tests.support.compare import assert_rows_equal


def assert_matches_brute_force(spark, texts, window):
    result = collect_by_doc_id(
        remove_repeated_spans(make_df(spark, enumerate(texts)), window)
    )
    seen = set()
    for doc_id, text in enumerate(texts):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = " ".join(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        row = result[doc_id]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert {pos for span in row.removed_spans for pos in range(*span)} == removed
        assert split_words(row.clean_text) == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        assert removed or row.clean_text == text


@pytest.mark.parametrize(
    ("window", "vocabulary"), [(2, 30), (3, 8), (6, 3), (11, 2), (20, 2)]
)
def test_dense_graphs_with_many_branching_nodes(spark, window, vocabulary):
    rng = random.Random(window)
    assert_matches_brute_force(
        spark,
        [generate_text(n, rng.randrange(150), vocabulary) for n in range(60)],
        window,
    )


def test_handles_duplicates_shared_passages_cycles_and_edge_case_texts(spark):
    passage = generate_text(1, 55)
    original = generate_text(2, 300)
    long_text = generate_text(3, 500_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(10 + n, n)} {passage}\n{generate_text(100 + n, 30)}"
            for n in range(40)
        ),
        *(replace_random_words(original, seed, seed % 4) for seed in range(40)),
        *(" ".join([f"same{n}"] * n) for n in (19, 20, 21, 22, 70)),
        *(
            f"{generate_text(200 + period, period)} " * (22 // period + 2)
            for period in range(2, 25)
        ),
        " ".join(passage.split()[:19]),
        passage.upper(),
        passage.replace(" ", " \t\n"),
        long_text,
        f"{long_text[1_000_000:1_300_000]} {passage}",
    ]
    assert_matches_brute_force(spark, texts, 20)


def test_nonbranching_edges_compact_into_paths(spark):
    texts_df = make_df(spark, [(1, "a b c d e f g"), (2, "x y c d e f z")])
    texts_df = texts_df.select("doc_id", "text", composite_key("doc_id").alias("key"))
    full_span_expr = (
        "array(named_struct('version', xxhash64(text), 'start', 0L, 'edges', 5L))"
    )
    paths_df = find_compacted_paths(
        texts_df, texts_df.selectExpr("key", full_span_expr), 3
    ).toDF("key", "paths")
    actual_df = paths_df.selectExpr("key.part0", "inline(paths)").drop("version")
    assert_rows_equal(
        actual_df, [(1, 0, 2), (1, 2, 2), (1, 4, 1), (2, 0, 2), (2, 4, 1)]
    )


def test_texts_are_scanned_for_seeds_and_shuffled_once(
    spark, small_data, configure, capsys
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    repeated_span_report(spark, small_data).explain()
    assert capsys.readouterr().out.count("FileScan") == 2


def test_handles_null_and_duplicate_ids(spark):
    a = generate_text(1, 30)
    b = generate_text(2, 50)
    c = generate_text(3, 25)
    docs_df = make_df(
        spark,
        [
            (1, a),
            (None, a),
            (2, b),
            (2, b),
            (2, c),
            (3, b),
            (3, "short"),
            (3, generate_text(4, 80)),
        ],
    )
    result_df = remove_repeated_spans(docs_df).select("doc_id", "n_words", "n_removed")
    expected = [
        (1, 30, 30),
        (None, 30, 0),
        (2, 50, 0),
        (2, 50, 0),
        (2, 25, 0),
        (3, 50, 50),
        (3, 1, 0),
        (3, 80, 0),
    ]
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("crowded_id", [None, 7])
def test_texts_with_skewed_id_are_spread_across_partitions(
    spark, configure, many_partitions, crowded_id
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    passage = generate_text(0, 25)
    rows = [
        (crowded_id, f"{generate_text(n, 30)} before{n} {passage}")
        for n in range(1, 400)
    ] + [(8, passage)]
    result = (
        remove_repeated_spans(make_df(spark, rows))
        .withColumn("task", spark_partition_id())
        .collect()
    )
    removal_counts = Counter((row.doc_id, row.n_removed) for row in result)
    assert removal_counts == {(crowded_id, 0): 1, (crowded_id, 25): 398, (8, 25): 1}
    assert max(Counter(row.task for row in result).values()) < 100
