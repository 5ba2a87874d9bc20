"""Retail jobs: loading the star schema from source files without keys, and margin reporting."""

from starmill.plans.retail.margins import retail_margin_report, retail_sales_summary
from starmill.plans.retail.star import retail_star_load

__all__ = ["retail_margin_report", "retail_sales_summary", "retail_star_load"]
