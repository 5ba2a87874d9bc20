"""Weighted corpus sampling that allocates a token budget over a hierarchy such as domain, language, source."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    desc,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from starmill.llm.frames import (
    join_on_key,
    document_key,
    composite_key,
    sort_merge_join,
)
from starmill.scratch import stash


@dataclass(frozen=True)
class Level:
    """One level of the hierarchy: a column and the weights of its values, relative to their siblings.

    Unlisted values, including null, get the ``default`` weight. A weight of 0 excludes the branch.
    """

    column: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def weight_of(self, value: Column) -> Column:
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError(f"A weight of {self.column} is negative")
        map_args = [
            lit(arg)
            for name, weight in self.weights.items()
            for arg in (name, float(weight))
        ]
        configured_weight = try_element_at(
            create_map(*map_args).cast("map<string,double>"), value.cast("string")
        )
        return coalesce(configured_weight, lit(float(self.default)))


def word_count() -> Column:
    """Count whitespace-separated words in ``text``, as a fallback when tokenizer counts are unavailable."""
    return regexp_count("text", lit(r"[^\x20\x09-\x0D]+"))


def sample_mixture(
    docs: DataFrame,
    levels: Sequence[Level],
    budget: int | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    tokens: Column | None = None,
    seed: int = 0,
    block_bits: int = 10,
) -> DataFrame:
    """Sample ``budget`` tokens (by default ``budget_share`` of the corpus) in the proportions set by ``levels``.

    ``allocate_leaf_budgets`` splits the budget. Each leaf repeats its documents for ``max_epochs`` epochs, with
    a different seeded shuffle per epoch, and selects those that start within its budget. A row is returned each
    time it is sampled, with ``epoch``, ``n_tokens``, ``token_offset`` within its leaf, ``leaf_budget`` and
    ``n_taken``. Texts are never truncated; ``n_taken`` is below ``n_tokens`` only if the budget ends mid-document.

    ``tokens`` defaults to ``word_count``. Rows without tokens are never sampled. Null is treated as a regular
    branch. Duplicate rows are sampled together, as one document with their combined token counts.

    Running totals use 2 ** ``block_bits`` blocks per leaf and epoch, so no single task sorts an entire source.
    """
    leaf_key = composite_key(*(level.column for level in levels))
    tokens = (word_count() if tokens is None else tokens).cast("long")
    token_counts = docs.groupBy(document_key(leaf_key).alias("key")).agg(
        F.sum(tokens).alias("n_tokens")
    )
    doc_tokens = stash(token_counts.where(col("n_tokens") > 0)).withColumn(
        "leaf", col("key.part2")
    )
    leaf_tokens = stash(
        doc_tokens.groupBy("leaf").agg(F.sum("n_tokens").alias("n_tokens"))
    )
    if budget is None:
        budget = round(
            budget_share * (leaf_tokens.agg(F.sum("n_tokens")).first()[0] or 0)
        )
    capacities = leaf_tokens.select(
        "leaf", (col("n_tokens") * max_epochs).alias("capacity")
    )
    budgets = stash(allocate_leaf_budgets(capacities, levels, budget))

    block_cols = ["leaf", "epoch", "block"]
    candidates = (
        doc_tokens.withColumn(
            "epoch", explode(lit(list(range(max_epochs))).cast("array<int>"))
        )
        .withColumn("lot", xxhash64(lit(seed), "epoch", "key"))
        .withColumn("block", shiftright("lot", 64 - block_bits))
    )
    blocks = candidates.groupBy(*block_cols).agg(F.sum("n_tokens").alias("n_tokens"))
    blocks = blocks.select(
        *block_cols,
        _cumulative_token_offset(["leaf"], ["epoch", "block"]).alias("block_offset"),
    )
    selected_blocks = blocks.join(budgets, "leaf").where(
        col("block_offset") < col("leaf_budget")
    )
    offset = col("block_offset") + _cumulative_token_offset(block_cols, ["lot", "key"])
    with_offsets = sort_merge_join(candidates, selected_blocks, block_cols).withColumn(
        "token_offset", offset
    )
    sampled = with_offsets.withColumn(
        "n_taken", least("n_tokens", col("leaf_budget") - col("token_offset"))
    )
    output_cols = ["key", "epoch", "n_tokens", "token_offset", "leaf_budget", "n_taken"]
    return join_on_key(
        docs,
        document_key(leaf_key),
        sampled.where(col("n_taken") > 0).select(output_cols),
        "inner",
    )


def allocate_leaf_budgets(
    leaves: DataFrame, levels: Sequence[Level], budget: int
) -> DataFrame:
    """Return ``leaf`` and ``leaf_budget``, given each ``leaf`` (its path's ``composite_key``) and token ``capacity``.

    Each node splits its budget among its children by weight. Budget above a child's capacity is redistributed
    to its siblings, also by weight, and goes to the parent's siblings only once all of them are at capacity.
    The budgets are integers that sum to ``budget``, or to the total capacity if that is smaller.
    """
    level_values = [col("leaf")[f"part{depth}"] for depth in range(len(levels))]
    weights = [
        level.weight_of(value)
        for level, value in zip(levels, level_values, strict=True)
    ]
    paths = [
        composite_key(lit(0), *level_values[:depth]) for depth in range(len(levels) + 1)
    ]
    for weight in weights:
        leaves = leaves.where(weight > 0)
    budgets = None
    for depth, weight in enumerate(weights):
        nodes = leaves.groupBy(
            paths[depth].alias("parent"),
            paths[depth + 1].alias("node"),
            weight.alias("weight"),
        )
        children = nodes.agg(F.sum("capacity").alias("capacity"))
        if budgets is None:
            budgets = _allocate_child_budgets(
                children.withColumn("budget", lit(budget).cast("long"))
            )
        else:
            budgets = _allocate_child_budgets(
                children.join(budgets.toDF("parent", "budget"), "parent")
            )
    leaf_nodes = leaves.select("leaf", paths[-1].alias("node"))
    return leaf_nodes.join(budgets, "node").select(
        "leaf", col("budget").alias("leaf_budget")
    )


def _allocate_child_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's budget by weighted water-filling, rounding with the largest remainder method."""
    parent_window = Window.partitionBy("parent")
    asc_window = parent_window.orderBy(col("capacity") / col("weight"), "node")
    desc_window = parent_window.orderBy(
        (col("capacity") / col("weight")).desc(), desc("node")
    )
    preceding_capacity = F.sum("capacity").over(asc_window) - col("capacity")
    tokens_per_weight = (col("budget") - preceding_capacity) / F.sum("weight").over(
        desc_window
    )
    share = least("capacity", F.max("level").over(parent_window) * col("weight"))
    shares = (
        children.withColumn("level", tokens_per_weight)
        .withColumn("share", share)
        .withColumn("whole", floor("share"))
    )

    has_capacity = col("whole") < col("capacity")
    remainder_rank = row_number().over(
        parent_window.orderBy(~has_capacity, col("whole") - col("share"), "node")
    )
    gets_extra_token = has_capacity & (
        remainder_rank <= col("budget") - F.sum("whole").over(parent_window)
    )
    return shares.select(
        "node", (col("whole") + gets_extra_token.cast("long")).alias("budget")
    )


def _cumulative_token_offset(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    preceding_rows = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return zeroifnull(F.sum("n_tokens").over(preceding_rows))
