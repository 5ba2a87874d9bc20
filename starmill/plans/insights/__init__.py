"""Data mining jobs: customer attribute associations, market basket analysis, binning and predictions."""

from starmill.plans.insights.attributes import (
    bank_column_profile,
    bank_keyed_load,
    bank_rule_mining,
    basket_vocabulary,
    frequent_itemsets,
    one_hot_baskets,
    rules_by_lift,
)
from starmill.plans.insights.binning import approx_bin_limits, income_quantile_bins
from starmill.plans.insights.order_baskets import (
    basket_recommendations,
    candidate_itemsets,
    frequent_models,
    itemset_support,
    order_basket_rules,
    order_sequence_pairs,
)
from starmill.plans.insights.predictions import bike_buyer_model, model_sales_forecast

__all__ = [
    "approx_bin_limits",
    "bank_column_profile",
    "bank_keyed_load",
    "bank_rule_mining",
    "basket_recommendations",
    "basket_vocabulary",
    "bike_buyer_model",
    "candidate_itemsets",
    "frequent_itemsets",
    "frequent_models",
    "income_quantile_bins",
    "itemset_support",
    "model_sales_forecast",
    "one_hot_baskets",
    "order_basket_rules",
    "order_sequence_pairs",
    "rules_by_lift",
]
