"""Denormalized views of internet sales for data mining, targeted mailing and forecasting.

A qualifying sale is an internet order line whose product has a category and whose customer is a person in
a known territory. Its region comes from the customer's territory, not the order's.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, trunc

from starmill.functions.cleaning import flag, recode
from starmill.functions.dates import age_on, fiscal_year, in_fiscal_year
from starmill.operators.numbering import number_lines
from starmill.operators.pruning import build_pruning_filter
from starmill.plans.sales.orders import LINE_AMOUNT, MODEL, ORDER_NUMBER, REPORTING_DATE
from starmill.sources.tables import Sources

# A null income is classified as 'Moderate'.
INCOME_GROUP = "CASE WHEN yearlyincome < 40000 THEN 'Low' WHEN yearlyincome > 60000 THEN 'High' ELSE 'Moderate' END"

# Codes of the bike models included in the time series. A model and its successor share the same code.
MODEL_CODES = {
    "Mountain-100": "M200",
    "Mountain-200": "M200",
    "Road-150": "R250",
    "Road-250": "R250",
    "Road-650": "R750",
    "Road-750": "R750",
    "Touring-1000": "T1000",
}
BIKES_CATEGORY = "Bikes"
BASKET_YEAR = 2013

MAILING_ATTRIBUTES = (
    "firstname",
    "lastname",
    "maritalstatus",
    "gender",
    "yearlyincome",
    "totalchildren",
    "education",
    "occupation",
    "houseownerflag",
    "numbercarsowned",
    "commutedistance",
)


def label_online_buyers(sources: Sources) -> DataFrame:
    """Return customers with a qualifying sale, with their attributes, ``region`` and the 0/1 label ``bikebuyer``."""
    label_agg = F.max("bikebuyer").alias("bikebuyer")
    products = _get_sellable_products(sources).withColumn(
        "bikebuyer", flag(col("categoryname") == BIKES_CATEGORY)
    )
    orders = (
        sources["order_details"]
        .join(products, "productid")
        .groupBy("salesorderid")
        .agg(label_agg)
    )
    buyers = (
        orders.join(_get_internet_orders(sources), "salesorderid")
        .groupBy("customerid")
        .agg(label_agg)
    )
    return _get_customers(sources).join(buyers, "customerid")


def aggregate_monthly_bike_sales(
    sources: Sources, tracked_by: str = "model"
) -> DataFrame:
    """Sum monthly sales by model code and region for products whose ``tracked_by`` value is in ``MODEL_CODES``."""
    bikes = _get_sellable_products(sources).where(
        col(tracked_by).isin(list(MODEL_CODES))
    )
    bikes = bikes.select(
        "productid", recode(col(tracked_by), MODEL_CODES).alias("code")
    )
    sales = (
        sources["order_details"]
        .join(bikes, "productid")
        .join(_get_internet_orders(sources), "salesorderid")
    )
    year = F.year("orderdate")
    month = F.month("orderdate")
    grouped_sales = sales.join(_get_customers(sources), "customerid").groupBy(
        concat_ws(" ", "code", "region").alias("modelregion"),
        (year * 100 + month).alias("timeindex"),
        year.alias("calendaryear"),
        month.alias("calendarmonth"),
    )
    return grouped_sales.agg(
        F.sum("orderqty").alias("quantity"), F.sum(expr(LINE_AMOUNT)).alias("amount")
    )


def mining_prep(
    spark: SparkSession, data_dir: str, as_of: datetime.date = REPORTING_DATE
) -> DataFrame:
    """Denormalize internet sales lines with their product, customer and calendar attributes."""
    sources = Sources(spark, data_dir)
    month = col("ordermonth")
    derived_columns = {
        "age": age_on(col("birthdate"), as_of),
        "ordermonth": trunc("orderdate", "month"),
    }
    orders = _join_orders_to_customers(sources).withColumns(derived_columns)
    sales = _build_numbered_sales(sources, sources["order_details"], orders)
    # Carry only the month through the joins, since all three period columns can be derived from it.
    period_columns = {
        "calendaryear": F.year(month),
        "fiscalyear": fiscal_year(month),
        "calendarmonth": F.month(month),
    }
    return sales.withColumns(period_columns).selectExpr(
        f"{ORDER_NUMBER} AS ordernumber",
        "linenumber",
        "categoryname",
        "model",
        "customerid",
        "region",
        "age",
        "incomegroup",
        "calendaryear",
        "fiscalyear",
        "calendarmonth",
        "CAST(orderqty AS int) AS quantity",
        f"{LINE_AMOUNT} AS amount",
    )


def model_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum quantity and amount per bike model code, region and month."""
    return aggregate_monthly_bike_sales(Sources(spark, data_dir))


def target_mail(
    spark: SparkSession, data_dir: str, as_of: datetime.date = REPORTING_DATE
) -> DataFrame:
    """List the customers who have bought online, with their attributes and whether they bought a bike."""
    age = age_on(col("birthdate"), as_of).alias("age")
    return label_online_buyers(Sources(spark, data_dir)).select(
        "customerid", *MAILING_ATTRIBUTES, "region", age, "bikebuyer"
    )


def basket_orders(
    spark: SparkSession, data_dir: str, year: int = BASKET_YEAR
) -> DataFrame:
    """List a fiscal year's internet orders with a qualifying sale, as transactions for association rule mining."""
    sources = Sources(spark, data_dir)
    qualifying_order_ids = (
        sources["order_details"]
        .join(_get_sellable_products(sources), "productid")
        .select("salesorderid")
        .distinct()
    )
    orders = (
        _join_orders_to_customers(sources)
        .where(_is_ordered_in_fiscal_year(year))
        .join(qualifying_order_ids, "salesorderid")
    )
    return orders.selectExpr(
        f"{ORDER_NUMBER} AS ordernumber", "customerid", "region", "incomegroup"
    )


def basket_lines(
    spark: SparkSession, data_dir: str, year: int = BASKET_YEAR
) -> DataFrame:
    """List a fiscal year's qualifying sales with their line numbers, as items for association rule mining."""
    sources = Sources(spark, data_dir)
    pruning_filter = build_pruning_filter(
        _get_internet_orders(sources).where(_is_ordered_in_fiscal_year(year)),
        "salesorderid",
    )
    orders = _join_orders_to_customers(sources).where(_is_ordered_in_fiscal_year(year))
    sales = _build_numbered_sales(
        sources, sources["order_details"].where(pruning_filter), orders
    )
    return sales.selectExpr(f"{ORDER_NUMBER} AS ordernumber", "linenumber", "model")


def _is_ordered_in_fiscal_year(year: int) -> Column:
    return in_fiscal_year(col("orderdate"), year)


def _get_sellable_products(sources: Sources) -> DataFrame:
    sellable_products = sources["products"].where("categoryname IS NOT NULL")
    return sellable_products.selectExpr(
        "productid", "categoryname", "modelname", f"{MODEL} AS model"
    )


def _get_customers(sources: Sources) -> DataFrame:
    regions = sources["territories"].selectExpr(
        "territoryid", "territorygroup AS region"
    )
    persons = sources["persons"].withColumnRenamed("businessentityid", "customerid")
    return persons.join(regions, "territoryid").withColumn(
        "incomegroup", expr(INCOME_GROUP)
    )


def _get_internet_orders(sources: Sources) -> DataFrame:
    return (
        sources["order_headers"]
        .where("onlineorderflag")
        .select("salesorderid", "customerid", "orderdate")
    )


def _join_orders_to_customers(sources: Sources) -> DataFrame:
    return _get_internet_orders(sources).join(_get_customers(sources), "customerid")


def _build_numbered_sales(
    sources: Sources, details: DataFrame, orders: DataFrame
) -> DataFrame:
    """Number the order lines, then join sellable products. Lines dropped by the join leave gaps in the numbering."""
    lines = number_lines(
        details, orders, "salesorderid", "salesorderdetailid", "linenumber"
    )
    return lines.join(_get_sellable_products(sources), "productid")
