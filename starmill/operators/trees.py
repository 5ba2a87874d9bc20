"""Tree traversals that scale to deep or skewed hierarchies."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    when,
)

from starmill.operators.joins import union_all
from starmill.operators.numbering import with_running_totals
from starmill.scratch import stash

# Number of joins against the same lookup table in each pass. Three joins quadruple the path length.
_HOPS_PER_PASS = 3


def find_roots(
    nodes_df: DataFrame, key_col: str, parent_col: str, weight_col: str
) -> DataFrame:
    """Resolve the root of each node by following ``parent_col``.

    Returns ``key_col`` and ``outcome``: 'rooted', 'orphan' if the path references an unknown node, or
    'cycle' if it never terminates. Rooted nodes also get ``root_id``, ``depth``, and ``weight_col``
    as the product of the edge weights along the path, with nulls treated as 1.

    Uses pointer jumping: each unresolved path is extended by the path that starts at its end node. The
    number of passes is logarithmic in the depth, and each pass writes only the previously unresolved paths.
    """
    is_root = isnull(parent_col)
    paths_df = nodes_df.select(
        col(key_col).alias("start"),
        coalesce(parent_col, key_col).alias("end"),
        when(is_root, 0).otherwise(1).cast("bigint").alias("depth"),
        coalesce(when(~is_root, col(weight_col)).cast("double"), lit(1.0)).alias(
            "weight"
        ),
        when(is_root, "rooted").alias("outcome"),
    )
    resolved_dfs = []
    while True:
        resolved_dfs.append(paths_df.where("outcome IS NOT NULL"))
        paths_df = paths_df.where("outcome IS NULL")
        next_paths_df = union_all([*resolved_dfs, paths_df]).toDF(
            *(f"next_{column}" for column in paths_df.columns)
        )
        for _ in range(_HOPS_PER_PASS):
            paths_df = _extend(paths_df, next_paths_df)
        paths_df = stash(paths_df)
        resolved_count, total_count = paths_df.agg(count("outcome"), count("*")).first()
        # Depths are contiguous, so if a pass resolves no paths, all remaining paths lead into cycles.
        if resolved_count in (0, total_count):
            break
    is_rooted = col("outcome") == "rooted"
    return union_all([*resolved_dfs, paths_df]).select(
        col("start").alias(key_col),
        coalesce("outcome", lit("cycle")).alias("outcome"),
        when(is_rooted, col("end")).alias("root_id"),
        when(is_rooted, col("depth")).alias("depth"),
        when(is_rooted, col("weight")).alias(weight_col),
    )


def _extend(paths_df: DataFrame, next_paths_df: DataFrame) -> DataFrame:
    """Extend each unresolved path with the path that starts at its end node."""
    # Resolved paths end at a few roots, so join them on their unique start node to avoid skew.
    join_key = when(isnull("outcome"), col("end")).otherwise(col("start"))
    return paths_df.join(
        next_paths_df, join_key == col("next_start"), "left"
    ).selectExpr(
        "start",
        "if(outcome IS NULL, next_end, end) AS end",
        "if(outcome IS NULL, depth + next_depth, depth) AS depth",
        "if(outcome IS NULL, weight * next_weight, weight) AS weight",
        "coalesce(outcome, if(next_start IS NULL, 'orphan', next_outcome)) AS outcome",
    )


def roll_up_prefix_tree(
    nodes_df: DataFrame, code_col: str, label_col: str, totals: Mapping[str, str]
) -> DataFrame:
    """Roll up values in a prefix tree, where a node's code is a prefix of its descendants' codes.

    ``nodes_df`` must be unique on ``code_col``, which must be ASCII; levels may be missing. Returns
    ``code_col``, the ``label_col`` of the nearest ancestor as ``parent``, and a sum over all
    descendants for each entry of ``totals`` (output column to non-null input column).

    When sorted by code, a subtree is a contiguous range between a start and an end marker. Its sum is
    the difference between the running totals at the two markers, which avoids joining each node to
    all its ancestors.
    """
    start_markers_df = nodes_df.withColumns({"_place": col(code_col), "_step": lit(1)})
    end_markers_df = nodes_df.withColumns(
        {"_place": concat(code_col, lit("\x80")), "_step": lit(-1)}
        | {value_col: lit(0) for value_col in totals.values()}
    )
    markers_df = with_running_totals(
        start_markers_df.unionByName(end_markers_df),
        ["_place"],
        {"_depth": "_step", **totals},
    )
    is_start = col("_step") == 1
    subtrees_df = markers_df.groupBy(code_col, label_col).agg(
        F.max("_depth").alias("_depth"),
        *(
            F.sum(when(is_start, -col(name)).otherwise(col(name))).alias(name)
            for name in totals
        ),
    )
    return _with_parents(subtrees_df, code_col, label_col).select(
        code_col, "parent", *totals
    )


def _with_parents(nodes_df: DataFrame, code_col: str, label_col: str) -> DataFrame:
    """Add ``parent`` by emitting each node at its own depth and again one level up, where it sorts after its parent."""
    exploded_df = nodes_df.withColumn("_child", explode(lit([0, 1]))).withColumns(
        {"_depth": col("_depth") - col("_child"), "_head": 1 - col("_child")}
    )
    grouped_df = with_running_totals(
        exploded_df, ["_depth", code_col], {"_family": "_head"}
    )
    parents_df = grouped_df.where("_head = 1").select(
        "_family", col(label_col).alias("parent")
    )
    return grouped_df.where("_child = 1").join(parents_df, "_family", "left")


def find_cycle_nodes(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` on a cycle in ``edges_df`` (``node``, ``ancestor``), given at most one edge per node.

    Doubles the jump distance until the number of distinct ancestors stops shrinking, at which point
    all remaining ancestors are on cycles.
    """
    jumps_df = edges_df.select("node", "ancestor", lit(1).alias("factor"))
    ancestor_count = None
    while True:
        jumps_df = stash(_extend_paths(jumps_df, jumps_df))
        previous_count = ancestor_count
        ancestor_count = jumps_df.agg(count_distinct("ancestor")).first()[0]
        if ancestor_count in (0, previous_count):
            return jumps_df.select(col("ancestor").alias("node")).distinct()


def build_closure_table(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Pair each ``node`` with every ``ancestor``, including itself, and the product of ``factor`` along the path.

    ``edges_df`` must have these three columns, at most one row per node, and no cycles. Each pass
    doubles the depth covered.
    """
    paths_df = nodes_df.select(
        "node", col("node").alias("ancestor"), lit(1).alias("factor")
    )
    jumps_df = stash(edges_df)
    while not jumps_df.isEmpty():
        paths_df = paths_df.unionByName(stash(_extend_paths(paths_df, jumps_df)))
        jumps_df = stash(_extend_paths(jumps_df, jumps_df))
    return paths_df


def _extend_paths(paths_df: DataFrame, jumps_df: DataFrame) -> DataFrame:
    next_jumps_df = jumps_df.selectExpr(
        "node AS ancestor", "ancestor AS beyond", "factor AS further"
    )
    return paths_df.join(next_jumps_df, "ancestor").selectExpr(
        "node", "beyond AS ancestor", "factor * further AS factor"
    )
