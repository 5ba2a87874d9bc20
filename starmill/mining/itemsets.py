"""Frequent itemset mining, candidate generation and support counting.

An itemset is a sorted array in ``items``. ``baskets`` is the number of baskets containing it, out of ``total``.
"""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    count,
    count_distinct,
    explode,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from starmill.mining.thresholds import (
    ratio_at_least,
    min_count_for_fraction,
    widen_count,
)
from starmill.scratch import materialize, stash


def frequent_items(
    basket_items: DataFrame,
    basket_col: str,
    min_support: float,
    total: int | None = None,
) -> DataFrame:
    """Return ``item``, ``baskets`` and ``total`` for frequent items, given distinct (``basket_col``, ``item``) rows."""
    counts = basket_items.groupBy("item").agg(count("*").alias("baskets"))
    total_baskets = (
        basket_items.select(count_distinct(basket_col)).scalar()
        if total is None
        else lit(total).cast("long")
    )
    counts = counts.withColumn("total", total_baskets)
    return counts.where(
        ratio_at_least(widen_count("baskets"), widen_count("total"), min_support)
    )


def frequent_itemsets(
    baskets: DataFrame, min_support: float, total: int | None = None
) -> DataFrame:
    """Return ``items``, ``baskets`` and ``total`` for frequent itemsets of every size, using parallel FP-growth.

    ``baskets`` is scanned several times, so materialize it first if it is expensive to compute. Pass
    ``total`` to skip counting the baskets.
    """
    total = baskets.count() if total is None else total
    # MLlib takes the ceiling of a floating-point product; subtracting 0.5 makes it round to the exact count.
    adjusted_support = (min_count_for_fraction(total, min_support) - 0.5) / max(
        total, 1
    )
    itemsets = (
        FPGrowth(itemsCol="items", minSupport=adjusted_support)
        .fit(baskets.select("items"))
        .freqItemsets
    )
    return stash(
        itemsets.selectExpr(
            "sort_array(items) AS items", "freq AS baskets", f"{total}L AS total"
        )
    )


def candidate_itemsets(frequent_df: DataFrame) -> DataFrame:
    """Generate the candidate k-itemsets (k >= 2) whose (k-1)-subsets are all in ``frequent_df``.

    Uses the Apriori join and prune steps: two frequent itemsets that differ only in their last item are merged
    (Agrawal and Srikant, VLDB 1994). The candidate count is bounded by the support threshold, not the basket count.
    """
    prefixes = frequent_df.selectExpr(
        "slice(items, 1, size(items) - 1) AS stem", "element_at(items, -1) AS last"
    )
    candidates = (
        prefixes.join(prefixes.toDF("stem", "added"), "stem")
        .where("last < added")
        .selectExpr("concat(stem, array(last, added)) AS proposal")
    )
    subsets = candidates.selectExpr(
        "proposal",
        "explode(transform(proposal, item -> array_remove(proposal, item))) AS items",
    )
    frequent_subset_counts = (
        subsets.join(frequent_df, "items", "left_semi").groupBy("proposal").count()
    )
    return frequent_subset_counts.where("count = size(proposal)").selectExpr(
        "proposal AS items"
    )


def join_contained_itemsets(
    baskets: DataFrame, itemsets: DataFrame, itemset_col: str
) -> DataFrame:
    """Join each basket to the ``itemsets`` rows whose non-empty array ``itemset_col`` is a subset of its items.

    Each itemset's rarest item is used as the join key, which limits the fan-out from popular items.
    """
    basket_items = baskets.withColumn("_item", explode("items"))
    itemset_items = itemsets.select(itemset_col, explode(itemset_col).alias("_item"))
    item_counts = itemset_items.join(
        basket_items.groupBy("_item").count(), "_item", "left"
    )
    rarest_items = item_counts.groupBy(itemset_col).agg(
        min_by("_item", struct("count", "_item")).alias("_item")
    )
    candidates = basket_items.join(
        stash(itemsets.join(rarest_items, itemset_col)), "_item"
    ).drop("_item")
    return candidates.where(size(array_except(itemset_col, "items")) == 0)


def itemset_support(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Return ``items``, ``baskets`` (possibly 0) and ``total`` for the given non-empty itemsets."""
    distinct_itemsets = itemsets.select(
        sort_array(array_distinct("items")).alias("itemset")
    ).distinct()
    weighted_baskets = materialize(
        baskets.groupBy("items").agg(count("*").alias("_copies"))
    )
    counts = (
        join_contained_itemsets(weighted_baskets, distinct_itemsets, "itemset")
        .groupBy("itemset")
        .agg(F.sum("_copies").alias("baskets"))
    )
    return distinct_itemsets.join(counts, "itemset", "left").select(
        col("itemset").alias("items"),
        zeroifnull("baskets").alias("baskets"),
        weighted_baskets.select(zeroifnull(F.sum("_copies"))).scalar().alias("total"),
    )
