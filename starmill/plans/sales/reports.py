"""Reports on stores, salespeople and territories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from starmill.functions.dates import fiscal_year
from starmill.operators.grouping import aggregate_grouping_sets
from starmill.operators.joins import full_outer_lookup
from starmill.plans.sales.orders import LINE_TOTAL
from starmill.schema import MONEY_TOTAL
from starmill.sources.tables import Sources

_PARTY_KEYS = ("storeid", "customerid", "salespersonid")
BREAKDOWNS = {
    "store": ["storeid"],
    "customer": ["customerid"],
    "salesperson": ["salespersonid"],
    "salesperson_customer": ["customerid", "salespersonid"],
    "total": [],
}


def sales_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate store sales by store, customer, salesperson and salesperson-customer pair, with a grand total."""
    sources = Sources(spark, data_dir)
    sales_sum = F.sum("sales").alias("sales")
    orders = (
        sources["order_details"]
        .groupBy("salesorderid")
        .agg(F.sum(expr(LINE_TOTAL)).alias("sales"))
    )
    orders = orders.join(
        sources["order_headers"].where("NOT onlineorderflag"), "salesorderid"
    )
    return aggregate_grouping_sets(
        orders.groupBy(*_PARTY_KEYS).agg(sales_sum), BREAKDOWNS, "breakdown", sales_sum
    )


def territory_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join salespeople to territories, keeping unmatched rows from both sides."""
    sources = Sources(spark, data_dir)
    salespeople = sources["employees"].where("salespersonflag")
    salespeople = salespeople.selectExpr(
        "businessentityid", "territoryid AS staff_territoryid", "salesquota"
    )
    territories = sources["territories"].select(
        "territoryid", "territoryname", "territorygroup"
    )
    return full_outer_lookup(
        salespeople, territories, "staff_territoryid", "territoryid"
    )


def fiscal_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum order subtotals per salesperson and fiscal year."""
    sources = Sources(spark, data_dir)
    return _get_salespeople(sources).join(
        _aggregate_yearly_subtotals(sources), "salespersonid"
    )


def fiscal_sales_pivot(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2012, 2013, 2014)
) -> DataFrame:
    """Pivot each salesperson's order subtotals on the given fiscal ``years``. Years without orders are null."""
    sources = Sources(spark, data_dir)
    pivoted = (
        _aggregate_yearly_subtotals(sources)
        .groupBy("salespersonid")
        .pivot("fiscalyear", list(years))
        .sum("subtotal")
    )
    pivoted = pivoted.toDF("salespersonid", *(f"fy{year}" for year in years))
    return _get_salespeople(sources).join(pivoted, "salespersonid")


def _aggregate_yearly_subtotals(sources: Sources) -> DataFrame:
    orders = sources["order_headers"].withColumn(
        "fiscalyear", fiscal_year(col("orderdate"))
    )
    return orders.groupBy("salespersonid", "fiscalyear").agg(
        F.sum("subtotal").cast(MONEY_TOTAL).alias("subtotal")
    )


def _get_salespeople(sources: Sources) -> DataFrame:
    """Return salespeople that have matching person and territory records."""
    salespeople = (
        sources["employees"]
        .where("salespersonflag")
        .join(sources["territories"], "territoryid")
    )
    return salespeople.join(sources["persons"], "businessentityid").selectExpr(
        "businessentityid AS salespersonid",
        "concat_ws(' ', firstname, middlename, lastname) AS fullname",
        "jobtitle",
        "territoryname AS salesterritory",
    )
