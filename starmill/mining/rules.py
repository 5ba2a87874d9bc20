"""Association rule generation and rule-based recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_except, array_join, col, min_by, struct

from starmill.mining.itemsets import join_contained_itemsets
from starmill.mining.thresholds import ratio_at_least, widen_count


def association_rules(
    frequent_df: DataFrame, min_confidence: float = 0, min_lift: float = 0
) -> DataFrame:
    """Return ``antecedents``, ``consequents``, ``support``, ``confidence`` and ``lift`` for rules meeting both thresholds.

    Every split of a frequent itemset into two non-empty subsets is a candidate rule; MLlib's built-in
    rules omit those with multiple consequents. Confidence is the itemset's support divided by the
    antecedents' support, and lift is confidence divided by the consequents' support.
    """
    candidate_rules = (
        frequent_df.where("size(items) > 1")
        .selectExpr(
            "*", "explode(sequence(1L, shiftleft(1L, size(items)) - 2)) AS mask"
        )
        .selectExpr(
            "*",
            "filter(items, (item, index) -> bit_get(mask, index) = 1) AS antecedents",
        )
        .withColumn("consequents", array_except("items", "antecedents"))
    )
    for side in ("antecedents", "consequents"):
        candidate_rules = candidate_rules.join(
            frequent_df.select("items", "baskets").toDF(side, f"with_{side}"), side
        )
    meets_thresholds = ratio_at_least(
        widen_count("baskets"), widen_count("with_antecedents"), min_confidence
    ) & ratio_at_least(
        widen_count("baskets") * widen_count("total"),
        widen_count("with_antecedents") * widen_count("with_consequents"),
        min_lift,
    )
    return candidate_rules.where(meets_thresholds).selectExpr(
        "antecedents",
        "consequents",
        "baskets / total AS support",
        "baskets / with_antecedents AS confidence",
        "(baskets / with_antecedents) / (with_consequents / total) AS lift",
    )


def format_rules(rules: DataFrame, separator: str) -> DataFrame:
    """Convert the ``antecedents`` and ``consequents`` arrays to delimited strings."""
    return rules.withColumns(
        {side: array_join(side, separator) for side in ("antecedents", "consequents")}
    )


def recommend(baskets: DataFrame, basket_col: str, rules: DataFrame) -> DataFrame:
    """Return the highest-confidence ``item`` not already in each basket, with its rule's ``confidence``.

    Only single-consequent rules are used, and a rule matches baskets that contain all its antecedents.
    Ties are broken by the smallest item. Baskets with no matching rule are omitted.
    """
    single_item_rules = rules.where("size(consequents) = 1")
    single_item_rules = single_item_rules.selectExpr(
        "antecedents", "consequents[0] AS item", "confidence"
    )
    matches = join_contained_itemsets(baskets, single_item_rules, "antecedents").where(
        "NOT array_contains(items, item)"
    )
    best_match = min_by(
        struct("item", "confidence"), struct(-col("confidence"), "item")
    )
    return (
        matches.groupBy(basket_col)
        .agg(best_match.alias("_best"))
        .select(basket_col, "_best.*")
    )
