"""Bulk-load and analytics jobs for the snowflake-schema sales warehouse."""

from starmill.plans.snowflake.analyses import (
    finance_account_rollup,
    inventory_month_end,
    warehouse_sales_cube,
)
from starmill.plans.snowflake.installation import sales_warehouse_install

__all__ = [
    "finance_account_rollup",
    "inventory_month_end",
    "sales_warehouse_install",
    "warehouse_sales_cube",
]
