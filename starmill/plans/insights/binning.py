"""Bin numeric attributes so they can be mined as categorical values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from starmill.functions.cleaning import bin_by_upper_bounds
from starmill.operators.quantiles import (
    approximate_bin_upper_bounds,
    exact_bin_upper_bounds,
)
from starmill.plans.sales.mining_views import INCOME_GROUP
from starmill.plans.sales.orders import LINE_AMOUNT
from starmill.schema import MONEY
from starmill.sources.tables import Sources

INCOME_BINS = ("low", "medium", "high")


def income_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each person's income by both fixed thresholds and exact tertiles."""
    persons_df = Sources(spark, data_dir)["persons"]
    lower_limit, upper_limit = (
        lit(limit).cast(MONEY)
        for limit in exact_bin_upper_bounds(
            persons_df, "yearlyincome", len(INCOME_BINS)
        )
    )
    return persons_df.select(
        "businessentityid",
        expr(INCOME_GROUP).alias("domain_band"),
        bin_by_upper_bounds(
            col("yearlyincome"), [lower_limit, upper_limit], INCOME_BINS
        ).alias("quantile_bin"),
        lower_limit.alias("lower_limit"),
        upper_limit.alias("upper_limit"),
    )


def approx_bin_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the decile boundaries of order line amounts per product category in a single pass."""
    sources = Sources(spark, data_dir)
    order_lines_df = sources["order_details"].join(
        sources["products"], "productid", "left"
    )
    amounts_df = order_lines_df.selectExpr("categoryname", f"{LINE_AMOUNT} AS amount")
    bounds_df = approximate_bin_upper_bounds(
        amounts_df, "amount", bins=10, within=["categoryname"]
    )
    return bounds_df.withColumnsRenamed({"bin_no": "decile", "row_count": "line_count"})
