"""Tests for hierarchical token budget allocation and mixture sampling."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from starmill.llm.frames import composite_key
from starmill.llm.mixing import Level, allocate_leaf_budgets, sample_mixture
from starmill.llm.queries import source_mixture
from starmill.llm.recipe import DOMAIN_WEIGHTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    read_table_rows,
    split_words,
)
from tests.support.compare import assert_rows_equal, collect_sorted_rows

LEVELS = [Level("lang", {"en": 3, "xx": 0}), Level("source", {"a": 2})]


def compute_leaf_budgets(spark, capacities, budget):
    leaves = make_df(
        spark, [(None, None, *path, capacity) for path, capacity in capacities.items()]
    )
    leaves = leaves.select(
        composite_key("lang", "source").alias("leaf"), col("n_chars").alias("capacity")
    )
    return {
        tuple(leaf): share
        for leaf, share in allocate_leaf_budgets(leaves, LEVELS, budget).collect()
    }


def reference_budgets(capacities, budget, path=()):
    """Allocate the budget by weight, repeatedly capping children at capacity and redistributing the excess."""
    if len(path) == len(LEVELS):
        return {path: budget}
    level = LEVELS[len(path)]
    child_capacities = Counter()
    for leaf, capacity in capacities.items():
        if leaf[: len(path)] == path:
            child_capacities[leaf[len(path)]] += capacity
    weights = {
        child: level.weights.get(child, level.default) for child in child_capacities
    }
    allocated = {}
    while weights:
        shares = {
            child: budget * weight / sum(weights.values())
            for child, weight in weights.items()
        }
        for child in [
            child for child in weights if child_capacities[child] < shares[child]
        ] or list(weights):
            allocated[child] = min(child_capacities[child], shares[child])
            budget -= allocated[child]
            del weights[child]
    subtree_budgets = [
        reference_budgets(capacities, share, (*path, child))
        for child, share in allocated.items()
    ]
    return {
        leaf: share for subtree in subtree_budgets for leaf, share in subtree.items()
    }


def test_unused_budget_is_reallocated_to_siblings_before_other_branches(spark):
    capacities = {
        ("en", "a"): 100,
        ("en", "b"): 900,
        ("de", "a"): 5000,
        ("xx", "a"): 5000,
    }
    assert compute_leaf_budgets(spark, capacities, 1200) == {
        ("en", "a"): 100,
        ("en", "b"): 800,
        ("de", "a"): 300,
    }
    assert compute_leaf_budgets(spark, capacities, 2000) == {
        ("en", "a"): 100,
        ("en", "b"): 900,
        ("de", "a"): 1000,
    }


@pytest.mark.parametrize(
    ("budget", "scale"), [(7, 1), (5003, 1), (10**9, 1), (3 * 10**13 + 1, 10**10)]
)
def test_budgets_match_reference_allocation(spark, budget, scale):
    rng = random.Random(budget)
    paths = [
        (lang, source)
        for lang in ("en", "de", "fr", None)
        for source in ("a", "b", "c", None)
    ]
    capacities = {path: rng.choice([3, 50, 400, 2000]) * scale for path in paths}
    actual = compute_leaf_budgets(spark, capacities, budget)
    assert sum(actual.values()) == min(budget, sum(capacities.values()))
    assert all(actual[leaf] <= capacities[leaf] for leaf in paths)
    assert actual == pytest.approx(reference_budgets(capacities, budget), abs=2)


def test_each_leaf_samples_prefix_of_deterministically_shuffled_epochs(spark):
    rows = [
        (n, generate_text(n, 1 + n % 9), "de" if n % 10 else "en", "ab"[n % 3 > 0])
        for n in range(300)
    ]
    docs = make_df(spark, rows)
    sampled = sample_mixture(docs, LEVELS, budget=500, max_epochs=3)
    rows_by_leaf = defaultdict(list)
    for row in sorted(sampled.collect(), key=lambda row: row.token_offset):
        rows_by_leaf[row.lang, row.source].append(row)
    assert sum(leaf_rows[0].leaf_budget for leaf_rows in rows_by_leaf.values()) == 500
    for leaf, leaf_rows in rows_by_leaf.items():
        doc_ids = sorted(row[0] for row in rows if row[2:] == leaf)
        offset = 0
        for position, row in enumerate(leaf_rows):
            assert (row.epoch, row.token_offset) == (position // len(doc_ids), offset)
            assert row.n_tokens == len(split_words(row.text))
            offset += row.n_taken
        assert offset == leaf_rows[0].leaf_budget and len(
            {(row.doc_id, row.epoch) for row in leaf_rows}
        ) == len(leaf_rows)
    first_epoch, second_epoch = (
        [row.doc_id for row in rows_by_leaf["en", "b"] if row.epoch == epoch]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)
    assert_rows_equal(
        sample_mixture(
            docs.repartition(5), LEVELS, budget=500, max_epochs=3, block_bits=2
        ),
        collect_sorted_rows(sampled),
    )
    assert collect_sorted_rows(
        sample_mixture(docs, LEVELS, budget=500, max_epochs=3, seed=1)
    ) != collect_sorted_rows(sampled)


def test_handles_edge_case_rows_and_precomputed_token_counts(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:4]),
        (None, "no id"),
        (7, "a b c", "en", "a", 50),
        (7, "a b c", "en", "a", 50),
    ]
    docs = make_df(spark, [*rows, (8, generate_text(1, 200_000), "de")])
    assert_rows_equal(
        sample_mixture(docs, LEVELS).select("doc_id", "n_tokens"),
        [(3, 1), (None, 2), (7, 6), (7, 6), (8, 200_000)],
    )
    sampled = sample_mixture(docs, LEVELS, budget=30, tokens=col("n_chars"))
    assert_rows_equal(
        sampled.select("doc_id", "n_tokens", "n_taken"), [(7, 100, 30)] * 2
    )


def test_mixture_matches_domain_weights_on_sample_data(spark, large_data):
    total_tokens = sum(
        len(split_words(row["text"]))
        for row in read_table_rows(large_data, "documents")
    )
    tokens_by_domain = dict(
        source_mixture(spark, large_data, max_epochs=4)
        .groupBy("domain")
        .sum("n_taken")
        .collect()
    )
    assert sum(tokens_by_domain.values()) == total_tokens
    assert tokens_by_domain == pytest.approx(
        {domain: weight * total_tokens for domain, weight in DOMAIN_WEIGHTS.items()},
        abs=1,
    )
