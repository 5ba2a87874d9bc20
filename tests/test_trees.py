"""Test hierarchy ID decoding and tree traversals against Python reference implementations."""

import random

import pytest
from pyspark.sql.functions import col

from starmill.functions.hierarchy_ids import hierarchy_path, path_depth
from starmill.operators.trees import (
    build_closure_table,
    find_roots,
    find_cycle_nodes,
    roll_up_prefix_tree,
)
from starmill.plans import people
from starmill.sources.tables import Sources
from tests.support.compare import assert_rows_equal


def encode(path: str) -> str:
    """Encode a path as a hex hierarchy ID. In a layout, x is a value bit; a 1 bit after the layout ends the level."""
    layouts = {
        80: "1110xxx0xxx0x1xxx",
        16: "110xx0x1xxx",
        8: "101xxx",
        4: "100xx",
        0: "01xx",
    }
    bits = ""
    for level in path.strip("/").split("/") if path != "/" else []:
        labels = level.split(".")
        for position, label in enumerate(map(int, labels), start=1):
            offset = next(offset for offset in layouts if label >= offset)
            value_bits = iter(format(label - offset, f"0{layouts[offset].count('x')}b"))
            bits += "".join(
                next(value_bits) if bit == "x" else bit for bit in layouts[offset]
            )
            bits += "1" if position == len(labels) else "0"
    bits += "0" * (-len(bits) % 8)
    return "".join(f"{int(bits[i : i + 4], 2):X}" for i in range(0, len(bits), 4))


def decode_hierarchy_ids(spark, hex_ids):
    path = hierarchy_path(col("id"))
    return spark.createDataFrame([(hex_id,) for hex_id in hex_ids], "id string").select(
        "id", path, path_depth(path)
    )


def test_hierarchy_paths_round_trip(spark):
    paths = [
        *(f"/{label}/" for label in range(1104)),
        "/1.2/7.80.3/",
        "/3/1103/16/" + "9/" * 500,
    ]
    assert_rows_equal(
        decode_hierarchy_ids(spark, map(encode, paths)),
        [(encode(path), path, path.count("/") - 1) for path in paths],
    )


def test_decodes_known_and_malformed_ids(spark):
    expected = [
        (None, "/", 0),
        ("", "/", 0),
        ("00", "/", 0),
        ("6B40", "/2/2/", 2),
        ("7c20", "/3/4/", 2),
        ("5FFF", "/1/", 1),
        ("50", "/", 0),
        ("5AC", None, None),
        ("58\n", None, None),
        ("zz", None, None),
    ]
    assert_rows_equal(
        decode_hierarchy_ids(spark, [row[0] for row in expected]), expected
    )


def test_converted_employee_paths_encode_to_original_ids(spark, large_data, warehouse):
    employees_df = Sources(spark, large_data)["employees"]
    paths = people.org_path_convert(spark, large_data, warehouse.folder.root).collect()
    expected_ids = {
        key: (org or "").upper()
        for key, org in employees_df.select("businessentityid", "org").collect()
    }
    assert {key: encode(path) for key, path, _ in paths} == expected_ids
    assert all(level == path.count("/") - 1 for _, path, level in paths)
    assert_rows_equal(
        warehouse.read("employees").drop("organizationnode"),
        employees_df.drop("org").collect(),
    )


def walk_to_root(nodes, start):
    node, visited, weight = start, set(), 1.0
    while node in nodes and node not in visited:
        parent, factor = nodes[node]
        if parent is None:
            return start, "rooted", node, len(visited), weight
        visited.add(node)
        node = parent
        weight = weight * (1 if factor is None else factor)
    return start, "cycle" if node in nodes else "orphan", None, None, None


def test_find_roots_handles_deep_chains_cycles_and_orphans(spark):
    rng = random.Random(2)
    parents = {0: None, **{i: i - 1 for i in range(1, 700)}}
    parents |= {1000: -1, **{i: i - 1 for i in range(1001, 1090)}}
    parents |= {
        2000: 2016,
        **{i: i - 1 for i in range(2001, 2050)},
        3000: 3000,
        3001: None,
    }
    parents |= {
        i: rng.choice([5, rng.choice(list(parents))]) for i in range(4000, 4500)
    }
    nodes = {
        node: (parent, rng.choice([None, 1, 1, -1, 2]))
        for node, parent in parents.items()
    }
    df = spark.createDataFrame(
        [(node, *edge) for node, edge in nodes.items()], "id long, parent long, n int"
    )
    assert_rows_equal(
        find_roots(df, "id", "parent", "n"),
        [walk_to_root(nodes, node) for node in nodes],
    )


@pytest.mark.parametrize("roots", [[], [""]])
def test_prefix_tree_rolls_up_across_missing_levels(spark, many_partitions, roots):
    rng = random.Random(3)
    codes = {
        *roots,
        *("".join(rng.choices("01", k=rng.randrange(1, 10))) for _ in range(250)),
    }
    values = {code: rng.randrange(-9, 99) for code in sorted(codes)}
    df = spark.createDataFrame(
        [(c, f"#{c}", v) for c, v in values.items()], "code string, name string, v int"
    )
    expected = []
    for code in codes:
        ancestors = [
            other for other in codes if other != code and code.startswith(other)
        ]
        descendant_total = sum(
            values[other] for other in codes if other != code and other.startswith(code)
        )
        expected.append(
            (code, f"#{max(ancestors)}" if ancestors else None, descendant_total)
        )
    assert_rows_equal(roll_up_prefix_tree(df, "code", "name", {"below": "v"}), expected)


def test_find_cycle_nodes_excludes_chains_leading_into_cycles(spark):
    cycle_edges = [(n, (n + 1) % 5) for n in range(5)]
    edges = [
        *cycle_edges,
        (7, 7),
        *((n, n - 1) for n in range(8, 40)),
        *((n, n + 1) for n in range(50, 70)),
    ]
    assert_rows_equal(
        find_cycle_nodes(spark.createDataFrame(edges, "node int, ancestor int")),
        [(n,) for n in [*range(5), 7]],
    )


def test_closure_table_multiplies_factors_along_every_path(spark):
    edges_df = spark.range(1, 12).selectExpr(
        "id AS node", "id - 1 AS ancestor", "-1 AS factor"
    )
    closure_df = build_closure_table(
        spark.sql("SELECT explode(array(11L, 2L)) AS node"), edges_df
    )
    assert_rows_equal(
        closure_df,
        [
            (node, ancestor, (-1) ** (node - ancestor))
            for node in (11, 2)
            for ancestor in range(node + 1)
        ],
    )
