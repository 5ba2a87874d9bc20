"""Tests for SimHash clustering and connected components, checked against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from starmill.llm.components import connected_components
from starmill.llm.queries import near_duplicate_report
from starmill.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_classes,
)
from starmill.scratch import stash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_data_dir,
    replace_random_words,
    make_df,
    generate_text,
    read_table_rows,
)
from tests.support.compare import assert_rows_equal


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    bit_columns = zip(
        *(f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles),
        strict=True,
    )
    return int(
        "0"
        + "".join(
            str(int(2 * column.count("1") > len(column))) for column in bit_columns
        ),
        2,
    )


def reference_connected_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return components


def reference_simhash_report(data_dir):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_table_rows(data_dir, "documents")
    }
    components = reference_connected_components(
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    return [
        (doc_id, f"{bits:016x}", min(components.get(doc_id, [doc_id])))
        for doc_id, bits in fingerprints.items()
    ]


def test_report_matches_reference_on_sample_data(spark, medium_data):
    assert_rows_equal(
        near_duplicate_report(spark, medium_data), reference_simhash_report(medium_data)
    )


def test_report_handles_edge_case_texts_and_large_cluster(spark, tmp_path):
    original = generate_text(1, 900)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        generate_text(2, 60_000),
        *[original] * 90,
        *(replace_random_words(original, seed) for seed in range(200)),
    ]
    data_dir = create_data_dir(
        tmp_path, [(50 - i, text) for i, text in enumerate(texts)]
    )
    expected = reference_simhash_report(data_dir)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected}) + 20
    assert_rows_equal(near_duplicate_report(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("max_distance", "max_bucket"),
    [(1, 3), (2, 1), (2, 4), (2, 1000), (3, 20), (5, 1000)],
)
def test_finds_all_near_duplicate_pairs_for_any_bucket_limit(
    spark, max_distance, max_bucket
):
    rng = random.Random(max_distance)
    bits = [0, 1, 7, 20, 21, 31, 32, 33, 42, 43, 62, 63]
    centers = [0, rng.getrandbits(64), 2**64 - 1]
    unsigned = {
        center ^ sum(1 << bit for bit in rng.sample(bits, n % 5))
        for center in centers
        for n in range(60)
    }
    signed = sorted(value - (value >> 63 << 64) for value in unsigned)
    expected = [
        (a, b)
        for a, b in combinations(signed, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    assert_rows_equal(
        find_near_duplicate_pairs(fingerprints_df, max_distance, max_bucket).distinct(),
        expected,
    )


@pytest.mark.parametrize("links_per_block", [150, 10_000])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_block):
    rng = random.Random(5)
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-1, -n) for n in range(2, 200)]
        + [(5, 5), (1, 0)]
    )
    edges += [
        (rng.randrange(1000, 1200), rng.randrange(1200, 1400)) for _ in range(200)
    ]
    rng.shuffle(edges)
    nodes_by_label = {}
    for node, label in connected_components(
        spark.createDataFrame(edges, "a long, b long"), links_per_block
    ).collect():
        nodes_by_label.setdefault(label, []).append(node)
    expected = {
        tuple(sorted(nodes)) for nodes in reference_connected_components(edges).values()
    }
    assert sorted(tuple(sorted(nodes)) for nodes in nodes_by_label.values()) == sorted(
        expected
    )


def test_handles_null_and_duplicate_ids(spark):
    a, b, c = (generate_text(seed, 40) for seed in range(3))
    docs_df = make_df(
        spark, [(None, a), (7, a), (7, a), (7, b), (3, b.upper()), (None, c)]
    )
    clusters_df = near_duplicate_classes(docs_df).select("doc_id", "component_id")
    assert_rows_equal(
        clusters_df, [(None, 7), (7, 7), (7, 7), (7, 3), (3, 3), (None, None)]
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df).select("doc_id", "text"),
        [(7, a), (3, b.upper()), (None, c)],
    )


def test_deduplicated_texts_are_not_shuffled_after_join(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    drop_near_duplicates(make_df(spark, [(1, "some text")])).explain()
    assert "Exchange" not in capsys.readouterr().out.partition("SortMergeJoin")[0]


def test_fingerprint_variants_are_not_broadcast_for_small_input_file(
    spark, explain_search, capsys
):
    pairs_df = find_near_duplicate_pairs(
        stash(spark.createDataFrame([(0,), (3,), (-1,)], "fingerprint long"))
    )
    pairs_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert_rows_equal(pairs_df.distinct(), [(0, 3)])


def test_labels_are_not_broadcast_between_iterations(spark, explain_search, capsys):
    labels = connected_components(
        spark.createDataFrame([(1, 2), (2, 3), (3, 4)], "a long, b long"), 2
    ).collect()
    assert "Broadcast" not in capsys.readouterr().out
    assert len(labels) == 4 and len({row.label for row in labels}) == 1
