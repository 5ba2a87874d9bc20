"""Test the order-dependent operators against results computed by sorting in Python."""

import random
from decimal import Decimal
from itertools import accumulate, groupby, pairwise

import pytest

from starmill.operators.numbering import (
    consecutive_pairs,
    explode_range,
    number_lines,
    with_running_totals,
    with_surrogate_key,
)
from starmill.operators.quantiles import exact_bin_upper_bounds
from tests.support.compare import assert_rows_equal
from tests.support.counters import counting

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def lines(spark):
    """Return skewed order lines as a DataFrame and as sorted rows grouped by order.

    Order 0 contains about half of the lines. IDs have gaps and may be negative.
    """
    rng = random.Random(1)
    rows = [
        (rng.choice([0, rng.randrange(40)]), i, rng.choice("abc"))
        for i in range(-300, 900, 3)
    ]
    rng.shuffle(rows)
    orders = {
        order: list(group)
        for order, group in groupby(sorted(rows), key=lambda row: row[0])
    }
    return spark.createDataFrame(rows, "order long, id long, value string"), orders


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_follow_sort_order_regardless_of_partitioning(spark, partitions):
    names = ["", "B", "a", "é", "ｚ", "𠀋", *(f"n{i:03d}" for i in range(200))]
    df = spark.createDataFrame(
        [(name,) for name in [None, *names]], "name string"
    ).repartition(partitions)
    keyed_df = with_surrogate_key(df, "key", ["name"], start=5)
    assert [tuple(row) for row in keyed_df.collect()] == list(
        enumerate([*sorted(names), None], start=5)
    )
    assert_rows_equal(keyed_df.where("name = 'n100'"), [(108, "n100")])
    assert_rows_equal(
        keyed_df.union(keyed_df).coalesce(1).distinct(), keyed_df.collect()
    )


def test_surrogate_keys_handle_empty_input(spark):
    assert with_surrogate_key(spark.range(0), "key", ["id"]).collect() == []


def test_running_totals_are_exact_across_partitions(spark):
    unscaled_values = [
        random.Random(i).randrange(-(10**32), 10**32) for i in range(300)
    ]
    df = spark.createDataFrame(
        [(i, Decimal(f"{n}E-4")) for i, n in enumerate(unscaled_values)],
        "id int, x decimal(38,4)",
    )
    totals_df = with_running_totals(df, ["id"], {"total": "x"}).select("id", "total")
    assert_rows_equal(
        totals_df,
        [(i, Decimal(f"{n}E-4")) for i, n in enumerate(accumulate(unscaled_values))],
    )


@pytest.mark.parametrize("block_rows", [1, 16, 65536])
def test_line_numbers_are_consecutive_across_blocks(spark, lines, block_rows):
    lines_df, orders = lines
    headers_df = spark.range(30).selectExpr("id AS order", "-id AS note")
    numbered_df = number_lines(lines_df, headers_df, "order", "id", "line", block_rows)
    expected = [
        (*row, n, -order)
        for order in orders
        if order < 30
        for n, row in enumerate(orders[order], start=1)
    ]
    assert_rows_equal(
        numbered_df.select("order", "id", "value", "line", "note"), expected
    )


@pytest.mark.parametrize("block_rows", [2, 4, 5])
def test_null_and_duplicate_keys_are_numbered_consistently_in_small_and_large_orders(
    spark, block_rows
):
    data = [
        (1, None, 1),
        (1, 0, 2),
        (1, 9, 4),
        (1, 9, 4),
        (1, 70, 8),
        (2, -3, 5),
        (2, 80, 6),
        (3, 4, 1),
        (None, 5, 1),
    ]
    data = spark.createDataFrame(data, "order long, id long, x long")
    headers_df = spark.createDataFrame([(1,), (2,), (2,), (4,), (None,)], "order long")
    numbered_df = number_lines(
        data, headers_df, "order", "id", "line", block_rows, summed=["x"]
    )
    first_order_rows = [
        (1, 0, 2, 2, 3, 19),
        (1, 9, 4, 3, 7, 19),
        (1, 9, 4, 4, 11, 19),
        (1, 70, 8, 5, 19, 19),
    ]
    assert_rows_equal(
        numbered_df,
        first_order_rows + 2 * [(2, -3, 5, 1, 5, 11), (2, 80, 6, 2, 11, 11)],
    )
    assert number_lines(
        data.limit(0), headers_df, "order", "id", "line", block_rows
    ).isEmpty()


def test_small_orders_are_shuffled_once_and_counted_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    lines_df = spark.range(0, 20_000, numPartitions=4).selectExpr(
        "id DIV 4 AS order", "id"
    )
    with counting(spark) as metrics:
        numbered_rows = number_lines(
            lines_df, spark.range(5000).toDF("order"), "order", "id", "line"
        ).collect()
    assert len(numbered_rows) == 20_000
    assert 20_000 <= metrics["rows_shuffled"] <= 20_000 + 2 * 5000


@pytest.mark.parametrize("block_rows", [1, 16, 65536])
def test_consecutive_pairs_span_block_boundaries(lines, block_rows):
    lines_df, orders = lines
    expected = [
        (order, row[2], next_row[2])
        for order in orders
        for row, next_row in pairwise(orders[order])
    ]
    assert_rows_equal(
        consecutive_pairs(lines_df, "order", "id", "value", "next", block_rows),
        expected,
    )


def test_explode_range_distributes_long_range_across_partitions(spark):
    ranges_df = spark.createDataFrame(
        [("long", 1, 1000), ("one", 4, 4), ("none", 3, 2)], "key string, a int, b int"
    )
    exploded_df = explode_range(ranges_df, ["key"], "a", "b", "n", block_rows=30)
    assert_rows_equal(exploded_df, [("one", 4), *(("long", n) for n in range(1, 1001))])
    assert (
        exploded_df.where("key = 'long'")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 4
    )


@pytest.mark.parametrize("size", [0, 1, 2, 3, 100, 302])
def test_exact_bin_upper_bounds_are_order_statistics(spark, size):
    values = sorted(random.Random(i).choice([7, i]) for i in range(size))
    df = spark.createDataFrame([(value,) for value in [None, *values]], "x int")
    expected = [
        values[-(-size * bin_no // 3) - 1] if values else None for bin_no in (1, 2)
    ]
    assert exact_bin_upper_bounds(df, "x", 3) == expected


def test_surrogate_keys_are_stable_after_shuffle_output_loss(spark):
    keyed_df = with_surrogate_key(
        spark.range(500).repartition(5).selectExpr("id", "id % 2 AS tied"),
        "key",
        ["tied"],
    )
    rows_before = keyed_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert keyed_df.collect() == rows_before
