"""Tests for the join, ranking, constraint and profiling operators."""

import pytest
from pyspark.sql.functions import col, expr

from starmill.operators import constraints, joins, profiling, ranking
from starmill.plans import quality
from starmill.schema import Field, ForeignKey, Table
from tests.support.compare import assert_rows_equal
from tests.support.tables import read_source


@pytest.fixture
def scores(spark):
    rows = [
        ("a", 1, 5),
        ("a", 2, 5),
        ("a", 3, 4),
        ("a", 4, 1),
        (None, 5, None),
        (None, 6, 2),
    ]
    return spark.createDataFrame(rows, "team string, id int, score int")


def test_keep_first_and_keep_last_deduplicate_by_key(scores):
    assert_rows_equal(
        ranking.keep_first(scores, ["team"], ["id"]), [("a", 1, 5), (None, 5, None)]
    )
    assert_rows_equal(
        ranking.keep_last(scores, ["team"], ["score", "id"]),
        [("a", 2, 5), (None, 6, 2)],
    )


def test_rankings_keep_ties(scores):
    assert_rows_equal(
        ranking.top_n_with_ties(scores, "score", 1, ["team"]).select("id"),
        [(1,), (2,), (6,)],
    )
    assert (
        ranking.filter_latest_periods(scores, "score", 2, ["team"])
        .where("team = 'a'")
        .count()
        == 3
    )
    assert_rows_equal(
        ranking.flag_max_rows(scores, "score", "leads").where("leads").select("id"),
        [(1,), (2,)],
    )


def test_null_safe_anti_join_matches_null_keys(scores):
    assert_rows_equal(
        joins.null_safe_anti_join(scores, scores.where("id != 4"), ["team", "score"]),
        [("a", 4, 1)],
    )


def test_lookup_on_partial_key_returns_last_match(spark, scores):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "club string")
    lookup_df = joins.prepare_lookup_table(scores, ["team"], ["id"])
    assert_rows_equal(
        joins.lookup_surrogate_key(df, lookup_df, {"club": "team"}, "id"),
        [("a", 4), ("b", None), (None, 6)],
    )


def test_prepare_lookup_table_casts_types_and_fills_defaults(scores):
    lookup_df = joins.prepare_lookup_table(
        scores.where("id < 6"),
        ["team"],
        ["id"],
        types={"id": "string"},
        defaults={"score": 0},
    )
    assert_rows_equal(lookup_df, [("a", "4", 1), (None, "5", 0)])


def test_coalesce_sources_prefers_earlier_sources(spark):
    sources = [
        [("x", None), ("y", "Z"), ("y", "Y")],
        [("x", "B"), ("y", "A")],
        [("x", "A"), ("z", "C")],
    ]
    result_df = joins.coalesce_sources(
        [spark.createDataFrame(rows, "k string, v string") for rows in sources],
        "k",
        "v",
    )
    assert_rows_equal(result_df, [("x", "B"), ("y", "Y"), ("z", "C")])


def test_full_outer_lookup_matches_full_outer_join(spark, scores):
    teams_df = spark.createDataFrame([("a",), ("b",)], "name string")
    expected = scores.join(teams_df, expr("team = name"), "full").collect()
    assert_rows_equal(
        joins.full_outer_lookup(scores, teams_df, "team", "name"), expected
    )


def test_update_from_applies_nulls_and_preserves_unmatched_rows(spark, scores):
    updates_df = spark.createDataFrame(
        [(1, None), (2, 9), (99, 9)], "id int, score int"
    )
    updated_df = joins.update_from(scores.where("id < 4"), updates_df, ["id"], "hit")
    assert_rows_equal(
        updated_df, [("a", 1, None, True), ("a", 2, 9, True), ("a", 3, 4, False)]
    )


def test_update_where_evaluates_assignments_on_original_values(scores):
    swapped_df = joins.update_where(
        scores, col("score") == 1, {"id": col("score"), "score": col("id")}
    )
    assert_rows_equal(swapped_df.exceptAll(scores), [("a", 1, 4)])


def test_reconcile_counts_missing_and_extra_rows_including_duplicates(spark):
    expected_df = spark.createDataFrame([(1,), (1,), (1,), (None,), (2,)], "x int")
    actual_df = spark.createDataFrame([(1,), (None,), (2,), (3,)], "x int")
    assert_rows_equal(
        profiling.reconcile(expected_df, actual_df),
        [("missing", 1, 2), ("extra", 3, 1)],
    )


def test_declared_constraints_are_all_checked(scores):
    table = Table(
        "scores",
        [Field("team", required=True), Field("id", "int"), Field("score", "int")],
        primary_key=["id"],
        unique=[["team", "score"]],
        foreign_keys=[ForeignKey("scores", {"id": "score"})],
        checks={"low": "score < 5"},
    )
    violations_df = constraints.count_constraint_violations(table, {"scores": scores})
    expected = {
        "not_null(team)": 2,
        "unique(team, score)": 2,
        "foreign_key(id)": 2,
        "low": 2,
    }
    assert_rows_equal(violations_df, expected.items())
    with pytest.raises(constraints.ConstraintViolation, match="Broken"):
        constraints.assert_no_violations(violations_df, "Broken")


def test_types_are_inferred_from_all_values(spark):
    columns = {
        "bigint": ["1", "-2"],
        "double": ["1", "2.5"],
        "boolean": ["true", "0"],
        "string": ["1", "x"],
    }
    columns |= {
        "date": ["2020-01-31"],
        "timestamp_ntz": ["2020-01-31", "2020-01-31 10:00:00"],
    }
    cells = [
        (name, value)
        for name, values in {**columns, "blank": []}.items()
        for value in [*values, None]
    ]
    inferred_df = profiling.infer_types(
        spark.createDataFrame(cells, "column_name string, value string")
    )
    expected = [(name, name, len(values) + 1, 1) for name, values in columns.items()]
    assert_rows_equal(inferred_df, [*expected, ("blank", "string", 1, 1)])


@pytest.mark.parametrize("data", ["odd_data", "empty_data"])
def test_table_profile_matches_arrow_row_and_null_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = []
    for name in ("persons", "medal_results", "order_headers", "order_details"):
        table = read_source(data_dir, name)
        for position, column in enumerate(table.column_names, start=1):
            expected.append(
                (name, column, position, len(table), table[column].null_count)
            )
    assert_rows_equal(
        quality.table_profile(spark, data_dir).drop("data_type"), expected
    )


@pytest.mark.parametrize(
    "check",
    [
        quality.check_domains,
        quality.check_unique_keys,
        quality.check_foreign_keys,
        quality.check_rules,
    ],
)
def test_strict_check_fails_only_on_violations(spark, medium_data, empty_data, check):
    check(spark, empty_data, strict=True)
    with pytest.raises(constraints.ConstraintViolation):
        check(spark, medium_data, strict=True)
