"""Dimensions, fact tables, cube and views of the sales warehouse."""

from starmill.plans.sales.channels import sales_fact_load
from starmill.plans.sales.cubes import (
    cube_adhoc_query,
    cube_auto_measures,
    cube_margin_scenarios,
    cube_single_value,
    cube_slice_units,
    cube_store_rollup,
)
from starmill.plans.sales.deliveries import warehouse_file_load
from starmill.plans.sales.dimensions import (
    department_group_load,
    dim_date,
    sales_territory_load,
)
from starmill.plans.sales.facts import (
    order_enrichment_load,
    order_line_totals,
    sales_reason_load,
)
from starmill.plans.sales.mining_views import (
    basket_lines,
    basket_orders,
    mining_prep,
    model_time_series,
    target_mail,
)
from starmill.plans.sales.reports import (
    fiscal_sales,
    fiscal_sales_pivot,
    sales_breakdown,
    territory_staffing,
)

__all__ = [
    "basket_lines",
    "basket_orders",
    "cube_adhoc_query",
    "cube_auto_measures",
    "cube_margin_scenarios",
    "cube_single_value",
    "cube_slice_units",
    "cube_store_rollup",
    "department_group_load",
    "dim_date",
    "fiscal_sales",
    "fiscal_sales_pivot",
    "mining_prep",
    "model_time_series",
    "order_enrichment_load",
    "order_line_totals",
    "sales_breakdown",
    "sales_fact_load",
    "sales_reason_load",
    "sales_territory_load",
    "target_mail",
    "territory_staffing",
    "warehouse_file_load",
]
