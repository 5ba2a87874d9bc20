"""Test itemsets and association rules against brute-force counts, and trained models against holdout data."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from starmill.mining import baskets as encoding
from starmill.mining import itemsets
from starmill.mining.forecasting import forecast_monthly
from starmill.mining.propensity import NotConverged
from starmill.mining.rules import association_rules
from starmill.plans import insights, medals
from starmill.plans.insights.predictions import score_prospects
from starmill.plans.medals.sql import EXACT_ATHLETE_NAMES
from starmill.plans.sales.sql import MAILING_TARGETS, MODEL_TIME_SERIES
from starmill.sources.tables import Sources
from tests.support import mining
from tests.support.compare import assert_rows_equal, database
from tests.support.tables import copy_sources

GROCERY_BASKETS = ["abc", "bc", "ab", "a", "bc", "abcd", "bd", "cd", "bcd"]


def create_baskets_df(spark, baskets):
    return spark.createDataFrame(
        [(sorted(basket),) for basket in baskets], "items array<string>"
    )


def test_association_rules_include_multi_item_consequents(spark):
    frequent_df = itemsets.frequent_itemsets(
        create_baskets_df(spark, GROCERY_BASKETS), 0.2
    )
    assert frequent_df.count() == 11
    counts = [
        association_rules(frequent_df, *thresholds).count()
        for thresholds in [(0, 0), (0.5, 0), (0.7, 0), (0, 1)]
    ]
    assert counts == [22, 13, 6, 10]
    multi_consequent_df = association_rules(frequent_df, 0.5).where(
        "size(consequents) = 2"
    )
    assert_rows_equal(
        multi_consequent_df, [([item], ["b", "c"], 2 / 9, 0.5, 0.9) for item in "ad"]
    )


@pytest.mark.parametrize(("holding", "found"), [(7, 1), (6, 0)])
def test_support_threshold_is_exact(spark, holding, found):
    baskets_df = create_baskets_df(spark, ["a"] * holding + [""] * (100 - holding))
    assert itemsets.frequent_itemsets(baskets_df, 0.07).count() == found


def test_itemsets_and_rules_match_brute_force_on_random_baskets(spark):
    rng = random.Random(5)
    baskets = [{item for item in "abcdefg" if rng.random() < 0.45} for _ in range(200)]
    baskets_df = create_baskets_df(spark, baskets)
    expected = mining.frequent_itemsets(baskets, "0.08")
    frequent_df = itemsets.frequent_itemsets(baskets_df, 0.08)
    assert_rows_equal(
        frequent_df, [(list(items), count, 200) for items, count in expected.items()]
    )
    rules = [
        (list(lhs), list(rhs), *map(float, metrics))
        for lhs, rhs, *metrics in mining.rules(baskets, "0.08")
    ]
    assert_rows_equal(association_rules(frequent_df), rules)

    multi_item_sets = [items for items in mining.subsets("abcdefg") if len(items) > 1]
    candidates = [
        items
        for items in multi_item_sets
        if all(subset in expected for subset in combinations(items, len(items) - 1))
    ]
    assert_rows_equal(
        itemsets.candidate_itemsets(frequent_df),
        [(list(items),) for items in candidates],
    )
    supports = [
        (list(items), sum(basket.issuperset(items) for basket in baskets), 200)
        for items in multi_item_sets
    ]
    assert_rows_equal(
        itemsets.itemset_support(baskets_df, create_baskets_df(spark, multi_item_sets)),
        supports,
    )


def test_itemset_support_handles_unsorted_duplicate_and_unknown_items(spark):
    itemsets_df = spark.createDataFrame(
        [(["c", "b", "c"],), (["b", "c"],), (["a", "unknown"],)], "items array<string>"
    )
    support_df = itemsets.itemset_support(
        create_baskets_df(spark, GROCERY_BASKETS), itemsets_df
    )
    assert_rows_equal(support_df, [(["b", "c"], 5, 9), (["a", "unknown"], 0, 9)])


def test_unqualified_items_are_deduplicated_across_columns(spark):
    df = spark.sql("SELECT 'YES' AS car, 'YES' AS loan, 2 AS children, NULL AS area")
    qualified, unqualified = df.select(
        encoding.basket_from_columns(df.columns),
        encoding.basket_from_columns(df.columns, False),
    ).first()
    assert (qualified, unqualified) == (
        ["car=YES", "children=2", "loan=YES"],
        ["2", "YES"],
    )


def test_one_hot_encoding_handles_empty_unknown_and_null_baskets(spark):
    vocabulary = encoding.fit_vocabulary(create_baskets_df(spark, GROCERY_BASKETS))
    baskets_df = (
        create_baskets_df(spark, ["", "b", "b", "ad", "cz"])
        .select("items")
        .union(spark.sql("SELECT NULL"))
    )
    encoded_df = encoding.with_one_hot(baskets_df, vocabulary)
    assert_rows_equal(
        encoded_df.select("one_hot"),
        [("0000",), ("0100",), ("0100",), ("1001",), ("0010",), ("0000",)],
    )


def test_approximate_athlete_counts_are_close_to_exact_counts(spark, large_data):
    exact_counts = {
        row[:4]: row[4]
        for row in database(large_data).sql(EXACT_ATHLETE_NAMES).fetchall()
    }
    estimates = {
        row[:4]: row[4]
        for row in medals.approx_cube_athletes(spark, large_data).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[group_key] - count) <= max(1, 0.05 * count)
        for group_key, count in exact_counts.items()
    )


@pytest.mark.parametrize("data", ["odd_data", "large_data"])
def test_approximate_deciles_are_within_rank_error(spark, request, data):
    data_dir = request.getfixturevalue(data)
    query = (
        "SELECT categoryname, list_sort(list(orderqty * unitprice)) FROM order_details"
    )
    amounts = dict(
        database(data_dir)
        .sql(f"{query} LEFT JOIN products USING (productid) GROUP BY 1")
        .fetchall()
    )
    bounds = insights.approx_bin_limits(spark, data_dir).collect()
    assert Counter(row[:2] for row in bounds) == Counter(
        (group, n) for group in amounts for n in range(1, 10)
    )
    for group, decile, bound, size in bounds:
        count_below = bisect_left(amounts[group], bound)
        count_at_or_below = bisect_right(amounts[group], bound)
        assert size == len(amounts[group]) and count_below < count_at_or_below
        assert (
            count_below <= (decile / 10 + 0.001) * size
            and count_at_or_below >= (decile / 10 - 0.001) * size
        )


@pytest.mark.filterwarnings("error::starmill.mining.propensity.NotConverged")
def test_buyer_model_meets_holdout_auc_threshold_and_is_saved(
    spark, large_data, warehouse
):
    scored_df = insights.bike_buyer_model(spark, large_data, warehouse.folder.root)
    labels_query = (
        f"SELECT customerid, bikebuyer, customerid % 5 = 0 FROM ({MAILING_TARGETS})"
    )
    assert_rows_equal(
        scored_df.drop("score"), database(large_data).sql(labels_query).fetchall()
    )
    holdout_rows = scored_df.where("is_holdout").collect()
    non_buyer_scores, buyer_scores = (
        sorted(row.score for row in holdout_rows if row.bikebuyer == label)
        for label in (0, 1)
    )
    u_statistic = (
        sum(
            bisect_left(non_buyer_scores, score) + bisect_right(non_buyer_scores, score)
            for score in buyer_scores
        )
        / 2
    )
    assert u_statistic / len(buyer_scores) / len(non_buyer_scores) > 0.7

    prospects_df = score_prospects(Sources(spark, large_data)["persons"], warehouse)
    saved_model_scores = dict(
        prospects_df.select("businessentityid", "score").collect()
    )
    assert all(0 <= score <= 1 for score in saved_model_scores.values())
    assert all(
        saved_model_scores[row.customerid] == pytest.approx(row.score)
        for row in holdout_rows
    )


def test_holdout_purchases_do_not_leak_into_training(spark, odd_data, tmp_path):
    def drop_holdout_orders(table, rows):
        return [
            row for row in rows if table != "order_headers" or row["customerid"] % 5
        ]

    reduced_data = copy_sources(odd_data, tmp_path, drop_holdout_orders)
    full_df, reduced_df = (
        insights.bike_buyer_model(spark, data_dir)
        for data_dir in (odd_data, reduced_data)
    )
    scores = [
        dict(df.where("NOT is_holdout").select("customerid", "score").collect())
        for df in (full_df, reduced_df)
    ]
    assert scores[0] == pytest.approx(scores[1], abs=1e-6)


def test_buyer_model_without_training_rows_saves_constant_prior(
    spark, small_data, warehouse
):
    scored_df = insights.bike_buyer_model(
        spark, small_data, warehouse.folder.root, hold_out_every=1
    )
    for df in (
        scored_df,
        score_prospects(Sources(spark, small_data)["persons"], warehouse),
    ):
        assert_rows_equal(df.select("score").distinct(), [(0.5,)])


def test_buyer_model_warns_when_not_converged(spark, medium_data):
    with pytest.warns(NotConverged):
        insights.bike_buyer_model(
            spark, medium_data, hashed_features=256, max_iterations=1
        )


def test_forecast_outperforms_monthly_mean_baseline_on_holdout(spark, large_data):
    training_totals = Counter()
    actuals = defaultdict(int)
    for series, month, _, _, quantity, _ in (
        database(large_data).sql(MODEL_TIME_SERIES).fetchall()
    ):
        actuals[series, month] = quantity
        if month < 201407:
            training_totals[series] += quantity
    forecasts_df = insights.model_sales_forecast(spark, large_data)
    expected = [
        (series, month, actuals[series, month])
        for series in training_totals
        for month in range(201407, 201413)
    ]
    assert_rows_equal(forecasts_df.drop("forecast"), expected)
    total_abs_error = sum(
        abs(row.forecast - row.actual) for row in forecasts_df.collect()
    )
    assert total_abs_error <= 0.6 * sum(
        abs(training_totals[series] / 42 - quantity) for series, _, quantity in expected
    )


def test_forecast_extrapolates_linear_trend_and_ignores_future_data(spark):
    history = [("a", month, 10 + 2 * month) for month in range(24)] + [
        ("a", 24, 9999),
        ("new", 25, 5),
    ]
    history_df = spark.createDataFrame(
        history, "series string, month int, quantity long"
    )
    assert_rows_equal(
        forecast_monthly(history_df, "series", 24, 2),
        [("a", 24, 58.0), ("a", 25, 60.0)],
    )


@pytest.mark.parametrize(
    "history", [[], [("a", 23, 4)], [("a", 0, 900), ("b", 23, -5)]]
)
def test_forecast_is_finite_and_non_negative_for_edge_case_histories(spark, history):
    history_df = spark.createDataFrame(
        history, "series string, month int, quantity long"
    )
    forecasts = [
        row.forecast for row in forecast_monthly(history_df, "series", 24, 6).collect()
    ]
    assert len(forecasts) == 6 * len(history) and all(
        0 <= value < 1e6 for value in forecasts
    )
