"""Data quality jobs: constraint checks, profiling, reconciliation and the validated order load."""

from starmill.plans.quality.checks import (
    check_domains,
    check_foreign_keys,
    check_rules,
    check_unique_keys,
    table_profile,
)
from starmill.plans.quality.orders import reconcile_order_totals, validated_order_load

__all__ = [
    "check_domains",
    "check_foreign_keys",
    "check_rules",
    "check_unique_keys",
    "reconcile_order_totals",
    "table_profile",
    "validated_order_load",
]
