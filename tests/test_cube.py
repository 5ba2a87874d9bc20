"""Tests for the OLAP cube model, using a small retail dataset."""

import random
from itertools import product

import pytest
from pyspark.sql.functions import lit

from starmill.cube import Cube, Star
from starmill.cube import measures as m
from tests.support.compare import assert_rows_equal, collect_sorted_rows


@pytest.fixture
def cube(spark):
    sales = [
        (1, 1, 1, 1, 2),
        (2, 1, 2, 1, 1),
        (3, 2, 1, 2, 4),
        (4, 3, 3, 2, 4),
        (5, 9, 9, None, None),
    ]
    stores = [
        (1, "North", "Ash"),
        (2, "North", "Oak"),
        (3, "South", "Ash"),
        (4, "South", "Elm"),
    ]
    products = [(1, "soap", 3, 5), (2, "soap", 1, 2), (3, "oil", 10, 11)]
    star = (
        Star(
            "sale",
            spark.createDataFrame(
                sales, "id int, store int, product int, buyer int, units int"
            ),
            ["id"],
        )
        .link(
            "stores",
            spark.createDataFrame(stores, "store int, state string, city string"),
            on="store",
        )
        .link(
            "states",
            spark.createDataFrame([("North", "cold")], "state string, climate string"),
            "state",
            "stores",
        )
        .link(
            "buyers",
            spark.createDataFrame([(1, "Ash"), (2, "Fir")], "key int, city string"),
            {"buyer": "key"},
        )
        .link(
            "goods",
            spark.createDataFrame(
                products, "product int, name string, cost int, price int"
            ),
            "product",
        )
    )
    cube = Cube(star)
    cube.hierarchies |= {
        "Store": ["state", "stores.city"],
        "Buyer": ["buyers.city"],
        "Product": ["name"],
    }
    cube.measures["units"] = m.total("units")
    return cube


def test_query_includes_ancestor_levels_and_keeps_unmatched_facts(cube):
    result_df = cube.query(["units"], ["Store.city"])
    assert result_df.columns == ["state", "city", "units"]
    assert_rows_equal(
        result_df,
        [
            ("North", "Ash", 3),
            ("North", "Oak", 4),
            ("South", "Ash", 4),
            (None, None, None),
        ],
    )


def test_depth_distinguishes_subtotal_from_null_member(cube):
    expected = [(0, None, 11), (1, None, None), (1, "North", 7), (1, "South", 4)]
    assert_rows_equal(cube.query(["units"], ["state"], subtotals=True), expected)


def test_shared_level_name_is_ambiguous_until_qualified(cube):
    with pytest.raises(LookupError, match="ambiguous"):
        cube.query(["units"], ["city"])
    qualified_df = cube.query(["units"], ["Store.city", "Buyer.city", "state"])
    assert qualified_df.columns == ["state", "store_city", "buyer_city", "units"]
    del cube.hierarchies["Store"]
    assert cube.query(["units"], ["city"]).count() == 3
    with pytest.raises(LookupError, match="unknown"):
        cube.query(["units"], ["state"])


@pytest.mark.parametrize(
    ("where", "facts"),
    [
        ({"state": "North"}, 3),
        ({"state": None}, 1),
        ({"state": ["South", None]}, 2),
        ({"climate": "cold", "Buyer.city": "Fir"}, 1),
        ({"price": lambda price: price > 2}, 3),
    ],
)
def test_filters(cube, where, facts):
    cube.measures["facts"] = m.count()
    assert_rows_equal(cube.query(["facts"], where=where), [(facts,)])


def test_all_measure_types_in_one_query(cube):
    units = m.total("units")
    unit_margin = m.single_value("price") - m.single_value("cost")
    cube.measures = {
        "mean": m.mean("units"),
        "name": m.single_value("name"),
        "price": m.single_value("price"),
        "products": m.count_distinct("product"),
        "about": m.approximate_distinct("name"),
        "margin": m.sum_over(units * unit_margin, "product"),
        "weighted": m.total("units", times="price") - m.total("units", times="cost"),
        "best": m.top_member(m.sum_over(units * unit_margin, "product"), "Store.city"),
        "tallies": m.distinct_over(units, "Store.city"),
        "share": m.max_over(units, "Store.city") / units * 100,
    }
    assert_rows_equal(
        cube.query(
            list(cube.measures), ["state"], where={"id": [1, 2, 3, 4]}, subtotals=True
        ),
        [
            (0, None, 2.75, None, None, 3, 2, 17, 17, "Oak", 2, 400 / 11),
            (1, "North", 7 / 3, "soap", None, 2, 1, 13, 13, "Oak", 2, 400 / 7),
            (1, "South", 4.0, "oil", 11, 1, 1, 4, 4, "Ash", 1, 100.0),
        ],
    )


def test_distinct_subtotals_match_for_low_and_high_cardinality_strategies(
    cube, many_partitions
):
    cube.measures = {
        "few": m.count_distinct("buyer"),
        "many": m.count_distinct("buyer", many_members=True),
    }
    cube.measures["doubled"] = 2 * cube.measures["many"]
    expected = [
        (0, None, 2, 2, 4),
        (1, None, 0, 0, 0),
        (1, "North", 2, 2, 4),
        (1, "South", 1, 1, 2),
    ]
    assert_rows_equal(
        cube.query(list(cube.measures), ["state"], subtotals=True), expected
    )
    assert_rows_equal(
        cube.query(["few"], ["state"], subtotals=True), [row[:3] for row in expected]
    )


def test_distinct_subtotals_across_three_hierarchies_with_null_members(
    spark, many_partitions
):
    rng = random.Random(3)
    facts = [
        (n, *rng.choices([None, 1, 2], k=5), rng.choice([None, 0, n % 40]))
        for n in range(300)
    ]
    facts_df = spark.createDataFrame(
        facts, "id int, a int, b int, c int, d int, e int, who int"
    )
    cube = Cube(Star("fact", facts_df, ["id"]))
    cube.hierarchies = {"A": ["a"], "B": ["b", "c"], "D": ["d", "e"]}
    distinct_people = m.count_distinct("who", many_members=True)
    cube.measures = {
        "facts": m.count(),
        "people": distinct_people,
        "by_e": m.sum_over(distinct_people, "fact.e"),
    }
    cells = {}
    for (_, a, b, c, d, e, person_id), (i, j, k) in product(
        facts, product(range(2), range(3), range(3))
    ):
        levels = zip((a, b, c, d, e), (i > 0, j > 0, j > 1, k > 0, k > 1), strict=True)
        cells.setdefault(
            (
                i,
                j,
                k,
                *(
                    level if in_grouping_set else None
                    for level, in_grouping_set in levels
                ),
            ),
            [],
        ).append((person_id, e))
    expected = []
    for cell, rows in cells.items():
        non_null_pairs = {
            (person_id, e) for person_id, e in rows if person_id is not None
        }
        expected.append(
            (
                *cell,
                len(rows),
                len({person_id for person_id, _ in non_null_pairs}),
                len(non_null_pairs),
            )
        )
    assert_rows_equal(
        cube.query(list(cube.measures), ["a", "c", "e"], subtotals=True), expected
    )


@pytest.mark.parametrize("paths", [["a", "bc", "de"], ["ab", "ca"]])
@pytest.mark.parametrize("size", [0, 200])
def test_low_and_high_cardinality_distinct_counts_with_nulls_and_duplicates(
    spark, paths, size
):
    rng = random.Random(5)
    facts = [
        (*rng.choices([None, 1, 2], k=6), rng.choice([None, 0, n % 40]))
        for n in range(size)
    ]
    facts = [
        dict(zip([*"abcde", "kind", "who"], fact, strict=True))
        for fact in facts + facts[::3]
    ]
    cube = Cube(
        Star(
            "fact",
            spark.createDataFrame(
                facts, "a int, b int, c int, d int, e int, kind int, who int"
            ),
        )
    )
    cube.hierarchies = {path.upper(): list(path) for path in paths}
    distinct_specs = {
        ("kind",): False,
        ("who",): True,
        ("a", "kind"): True,
        ("b",): False,
    }
    cube.measures = {
        "_".join(columns): m.count_distinct(*columns, many_members=high_cardinality)
        for columns, high_cardinality in distinct_specs.items()
    }
    cube.measures |= {
        "facts": m.count(),
        "last": m.maximum("who"),
        "about": m.approximate_distinct("b"),
    }
    cells = {}
    for fact, depths in product(
        facts, product(*(range(len(path) + 1) for path in paths))
    ):
        path_depths = zip(paths, depths, strict=True)
        levels = (
            fact[level] if j < depth else None
            for path, depth in path_depths
            for j, level in enumerate(path)
        )
        cells.setdefault((*depths, *levels), []).append(fact)
    expected = []
    for cell, rows in cells.items():
        distinct_sets = [
            {tuple(row[column] for column in columns) for row in rows}
            for columns in distinct_specs
        ]
        counts = [
            sum(None not in value for value in values) for values in distinct_sets
        ]
        max_person_id = max(
            (row["who"] for row in rows if row["who"] is not None), default=None
        )
        expected.append((*cell, *counts, len(rows), max_person_id, counts[-1]))
    levels = [f"{path.upper()}.{path[-1]}" for path in paths]
    assert_rows_equal(cube.query(list(cube.measures), levels, subtotals=True), expected)


def test_top_member_breaks_ties_by_smallest_member(cube):
    cube.measures["best"] = m.top_member(m.total("units"), "Store.city")
    assert_rows_equal(cube.query(["best"]), [("Ash",)])


def test_dimension_column_cannot_be_summed(cube):
    cube.measures["prices"] = m.total("price")
    with pytest.raises(ValueError, match="Only fact columns"):
        cube.query(["prices"])


def test_scenario_overrides_rows_by_key_without_changing_base(cube):
    cube.measures["cost"] = m.total("units", times="cost")
    cube.scenarios["Cheap oil"] = {
        "goods": cube.star.tables["goods"]
        .where("product = 3")
        .withColumn("cost", lit(1))
    }
    assert_rows_equal(
        cube.query(["cost"], scenarios=list(cube.scenarios)),
        [("Base", 59), ("Cheap oil", 23)],
    )
    assert_rows_equal(cube.query(["cost"]), [(59,)])


def test_only_required_tables_are_joined(cube, capsys):
    cube.query(["units"], ["name"]).explain()
    assert capsys.readouterr().out.count("Join") == 1


def test_derives_and_describes_measures_and_hierarchies(cube):
    derived_cube = Cube(cube.star).derive_measures().derive_hierarchies()
    assert {"units_sum", "units_mean", "store_sum", "contributors_count"} < set(
        derived_cube.measures
    )
    assert "id_sum" not in derived_cube.measures
    assert (
        derived_cube.query(["contributors_count"], ["stores_city.city", "id"]).count()
        == 5
    )
    metadata_rows = collect_sorted_rows(derived_cube.describe())
    assert ("link", "states", "stores(state)") in metadata_rows
    assert ("hierarchy", "goods_name", "goods.name") in metadata_rows
