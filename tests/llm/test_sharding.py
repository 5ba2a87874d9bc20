"""Tests for minimax sharding, checked against an exhaustive search of shard boundaries."""

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col, spark_partition_id

from starmill.llm.queries import read_table, shard_manifest
from starmill.llm.sharding import assign_shards, compute_shard_boundaries, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text, read_table_rows
from tests.support.compare import assert_rows_equal


def min_shard_capacity(sizes, num_shards):
    @cache
    def min_capacity(start, shards_left):
        if shards_left == 1:
            return sum(sizes[start:])
        return min(
            max(sum(sizes[start:stop]), min_capacity(stop, shards_left - 1))
            for stop in range(start, len(sizes) + 1)
        )

    return min_capacity(0, num_shards)


def slots_by_shard(rows):
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return slots


@pytest.mark.parametrize("seed", range(12))
def test_boundaries_are_optimal_and_leave_no_shard_empty(spark, seed):
    rng = random.Random(seed)
    sizes = [
        rng.choice([1, 2, 3, 9, 40, 40, 41, 300 * (seed % 3) + 1])
        for _ in range(1 + 4 * seed)
    ]
    num_shards = rng.randint(1, 9)
    offsets = [0, *accumulate(sizes)]
    groups_df = spark.sql(
        "VALUES " + ", ".join(f"({a}L, {b}L)" for a, b in pairwise(offsets))
    ).toDF("start", "stop")
    boundaries = compute_shard_boundaries(
        groups_df, num_shards, page_size=rng.choice([1, 16, 64, 1000])
    )
    shard_sizes = [b - a for a, b in pairwise([0, *boundaries, offsets[-1]])]
    assert (
        set(boundaries) <= set(offsets)
        and len(shard_sizes) == num_shards
        and min(shard_sizes) >= 0
    )
    assert max(shard_sizes) == min_shard_capacity(sizes, num_shards)
    assert sum(size > 0 for size in shard_sizes) == min(num_shards, len(sizes))


def test_skewed_group_is_not_split_and_other_shards_are_balanced(
    spark, many_partitions
):
    hot_text = generate_text(0, 20)
    rows = [(n, hot_text if n % 3 == 0 else generate_text(n, 20)) for n in range(900)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        rows[1],
        rows[1],
        (None, hot_text),
        (None, None),
    ]
    sharded_rows = assign_shards(make_df(spark, rows), 8).collect()
    assert sorted((repr(row.doc_id), repr(row.text)) for row in sharded_rows) == sorted(
        tuple(map(repr, row)) for row in rows
    )
    assert len({(row.text, row.shard) for row in sharded_rows}) == len(
        {row.text for row in sharded_rows}
    )
    *other_counts, max_count = sorted(map(len, slots_by_shard(sharded_rows).values()))
    assert (
        max_count == 301
        and len(other_counts) == 7
        and other_counts[-1] < 2 * other_counts[0]
    )


@pytest.mark.parametrize("repeated", [(5, "the same row"), (None, None)])
def test_heavily_duplicated_row_is_numbered_across_partitions(
    spark, many_partitions, repeated
):
    docs_df = make_df(
        spark, [repeated] * 400 + [(n, generate_text(n, 20)) for n in range(200)]
    )
    sharded_rows = (
        assign_shards(docs_df, 4, block_rows=50)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert max(Counter(row.task for row in sharded_rows).values()) < 150
    assert len(slots_by_shard(sharded_rows)) == 4
    assert_rows_equal(assign_shards(docs_df, 4), [row[:-1] for row in sharded_rows])


def test_texts_are_shuffled_once(spark, small_data, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assign_shards(read_table(spark, small_data, "documents"), 4).explain()
    post_join_plan, _ = capsys.readouterr().out.split("SortMergeJoin")
    assert "Exchange" not in post_join_plan


def test_custom_group_and_size_columns_preserve_group_order(spark):
    docs_df = make_df(
        spark,
        [
            (n, None, None, "ddcbba"[n], size)
            for n, size in enumerate([1, 4, 5, 2, None, 2])
        ],
    )
    sharded_df = assign_shards(docs_df, 3, group=col("source"), size=col("n_chars"))
    expected = [(5, 0, 0), (3, 0, 1), (4, 0, 2), (2, 1, 0), (0, 2, 0), (1, 2, 1)]
    assert_rows_equal(sharded_df.select("doc_id", "shard", "slot"), expected)


def test_write_shards_round_trip(spark, tmp_path):
    sharded_df = assign_shards(
        make_df(spark, [(n, generate_text(n, 10)) for n in range(50)]), 4
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert sorted(path.name for path in tmp_path.glob("shards/shard=*")) == [
        f"shard={n}" for n in range(4)
    ]
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns),
        sharded_df.collect(),
    )


def test_manifest_is_complete_and_balanced_on_sample_data(spark, large_data):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(large_data, "documents")
    }
    manifest = shard_manifest(spark, large_data).collect()
    assert sorted(row.doc_id for row in manifest) == sorted(texts)
    assert sorted(slots_by_shard(manifest)) == list(range(24))
    shard_sizes = defaultdict(int)
    group_sizes = defaultdict(int)
    for row in manifest:
        assert row.size == len(texts[row.doc_id].encode()) + 8
        shard_sizes[row.shard] += row.size
        group_sizes[texts[row.doc_id], row.shard] += row.size
    assert len(group_sizes) == len(set(texts.values()))
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= max(
        group_sizes.values()
    )
