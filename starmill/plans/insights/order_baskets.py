"""Market basket analysis of internet orders.

An order's basket is the set of product models on its lines, falling back to the product itself if it
has no model. Lines with unknown products are ignored, and orders with only such lines are excluded.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, size, try_divide

from starmill.functions.dates import start_of_day
from starmill.mining import itemsets
from starmill.mining.baskets import collect_baskets
from starmill.mining.rules import format_rules, association_rules, recommend
from starmill.mining.thresholds import ratio_at_least, widen_count
from starmill.operators.numbering import consecutive_pairs
from starmill.plans.insights.attributes import ITEM_SEPARATOR
from starmill.plans.sales.orders import CURRENT_PERIOD_START, MODEL
from starmill.scratch import materialize, stash
from starmill.sources.tables import Sources

ORDER_KEY = "salesorderid"
MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.5


def frequent_models(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Find the individual product models that meet ``min_support``."""
    frequent_items_df = itemsets.frequent_items(
        _read_order_items(spark, data_dir), ORDER_KEY, min_support
    )
    return frequent_items_df.selectExpr(
        "item AS model", "baskets", "baskets / total AS support"
    )


def candidate_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """List the candidate itemsets, whose proper subsets are all frequent, and flag those that are also frequent."""
    baskets_df, frequent_itemsets_df = _mine_frequent_itemsets(
        _read_order_items(spark, data_dir), min_support
    )
    infrequent_candidates_df = stash(
        itemsets.candidate_itemsets(frequent_itemsets_df).join(
            frequent_itemsets_df, "items", "left_anti"
        )
    )
    counts_df = itemsets.itemset_support(
        baskets_df, infrequent_candidates_df
    ).unionByName(frequent_itemsets_df.where("size(items) > 1"))
    return counts_df.select(
        array_join("items", ITEM_SEPARATOR).alias("itemset"),
        size("items").alias("item_count"),
        "baskets",
        ratio_at_least(widen_count("baskets"), widen_count("total"), min_support).alias(
            "is_frequent"
        ),
    )


def itemset_support(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    later_from: datetime.date = CURRENT_PERIOD_START,
) -> DataFrame:
    """Mine frequent itemsets from orders before ``later_from`` and compute their support in later orders."""
    order_items_df = _read_order_items(spark, data_dir)
    is_later = col("orderdate") >= start_of_day(later_from)
    _, earlier_itemsets_df = _mine_frequent_itemsets(
        order_items_df.where(~is_later), min_support
    )
    frequent_items_df = earlier_itemsets_df.where("size(items) = 1").selectExpr(
        "items[0] AS item"
    )
    counts_df = itemsets.itemset_support(
        collect_baskets(order_items_df.where(is_later), [ORDER_KEY], frequent_items_df),
        earlier_itemsets_df,
    )
    return counts_df.select(
        array_join("items", ITEM_SEPARATOR).alias("itemset"),
        "baskets",
        try_divide("baskets", "total").alias("support"),
    )


def order_basket_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine association rules between product models with a confidence of at least ``min_confidence``."""
    _, frequent_itemsets_df = _mine_frequent_itemsets(
        _read_order_items(spark, data_dir), min_support
    )
    return format_rules(
        association_rules(frequent_itemsets_df, min_confidence), ITEM_SEPARATOR
    )


def basket_recommendations(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """For each order that matches a mined rule, recommend the highest-confidence model not already in its basket."""
    baskets_df, frequent_itemsets_df = _mine_frequent_itemsets(
        _read_order_items(spark, data_dir), min_support
    )
    rules_df = materialize(association_rules(frequent_itemsets_df, min_confidence))
    return recommend(baskets_df, ORDER_KEY, rules_df).withColumnRenamed(
        "item", "recommended_model"
    )


def order_sequence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and probabilities between product models on consecutive lines of an order."""
    order_lines_df = _read_internet_order_lines(
        Sources(spark, data_dir)
    ).withColumnRenamed("item", "model")
    transitions_df = consecutive_pairs(
        order_lines_df, ORDER_KEY, "salesorderdetailid", "model", "next_model"
    )
    pair_counts_df = transitions_df.groupBy("model", "next_model").agg(
        count("*").alias("transitions")
    )
    totals_df = pair_counts_df.groupBy("model").agg(F.sum("transitions").alias("total"))
    return pair_counts_df.join(stash(totals_df), "model").selectExpr(
        *pair_counts_df.columns, "transitions / total AS probability"
    )


def _read_internet_order_lines(sources: Sources) -> DataFrame:
    """Read internet order lines, joining headers first to drop store orders, including the very large ones, early."""
    orders_df = (
        sources["order_headers"].where("onlineorderflag").select(ORDER_KEY, "orderdate")
    )
    models_df = sources["products"].selectExpr("productid", f"{MODEL} AS item")
    return (
        sources["order_details"].join(orders_df, ORDER_KEY).join(models_df, "productid")
    )


def _read_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per internet order and product model."""
    return materialize(
        _read_internet_order_lines(Sources(spark, data_dir))
        .select(ORDER_KEY, "orderdate", "item")
        .distinct()
    )


def _mine_frequent_itemsets(
    order_items_df: DataFrame, min_support: float
) -> tuple[DataFrame, DataFrame]:
    """Return the baskets and their frequent itemsets, pruning infrequent items since no frequent itemset contains them."""
    basket_count = order_items_df.select(ORDER_KEY).distinct().count()
    baskets_df = materialize(
        collect_baskets(
            order_items_df,
            [ORDER_KEY],
            itemsets.frequent_items(
                order_items_df, ORDER_KEY, min_support, basket_count
            ),
        )
    )
    return baskets_df, itemsets.frequent_itemsets(baskets_df, min_support, basket_count)
