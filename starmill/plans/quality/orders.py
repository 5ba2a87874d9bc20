"""Order-level data quality: pre-load validation and header-to-line reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, isnull, zeroifnull

from starmill.functions.cleaning import case_when
from starmill.operators.profiling import reconcile
from starmill.plans.quality.rules import CHECKS
from starmill.plans.sales.orders import LINE_TOTAL
from starmill.schema import MONEY_TOTAL
from starmill.sources.tables import Sources
from starmill.sources.warehouse import Warehouse

ACCEPTED = "accepted"


def classify_orders(sources: Sources) -> DataFrame:
    """Return each order's outcome (the first matching rejection reason, or 'accepted') and line count."""
    products_df = sources["products"].selectExpr("productid", "true AS known_product")
    customers_df = sources["persons"].selectExpr(
        "businessentityid AS customerid", "true AS known_customer"
    )
    lines_by_order = (
        sources["order_details"]
        .join(products_df, "productid", "left")
        .groupBy("salesorderid")
    )
    lines_by_order = lines_by_order.agg(
        count("*").alias("line_count"),
        bool_or(_violates_any_check("order_details")).alias("bad_line"),
        bool_or(isnull("known_product")).alias("unknown_product"),
    )
    headers_df = sources["order_headers"].withColumn(
        "bad_header", _violates_any_check("order_headers")
    )
    rejection_conditions = {
        "no_header": isnull("customerid"),
        "bad_header": col("bad_header"),
        "unknown_customer": isnull("known_customer"),
        "bad_line": col("bad_line"),
        "unknown_product": col("unknown_product"),
    }
    orders_df = headers_df.join(customers_df, "customerid", "left").join(
        lines_by_order, "salesorderid", "full"
    )
    return orders_df.select(
        "salesorderid",
        case_when(rejection_conditions, ACCEPTED).alias("outcome"),
        zeroifnull("line_count").alias("line_count"),
    )


def validated_order_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load or quarantine each order together with all its lines, and return the validation outcomes.

    Headers and lines are published atomically, so readers never see a partially loaded order.
    """
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.load():
        outcomes_df = warehouse.replace("order_outcomes", classify_orders(sources))
        rejected_df = outcomes_df.where(col("outcome") != ACCEPTED).drop("line_count")
        output_tables = {}
        for table in ("order_headers", "order_details"):
            source_df = sources[table]
            output_tables[table] = source_df.join(
                rejected_df, "salesorderid", "left_anti"
            ).select(*source_df.columns)
            output_tables[f"rejected_{table}"] = source_df.join(
                rejected_df, "salesorderid"
            ).select(*source_df.columns, "outcome")
        warehouse.replace_all(output_tables)
    return outcomes_df


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile header subtotals against subtotals recomputed from order lines, in both directions."""
    sources = Sources(spark, data_dir)
    header_totals_df = sources["order_headers"].select(
        "salesorderid", col("subtotal").cast(MONEY_TOTAL)
    )
    recomputed_subtotal = F.sum(expr(LINE_TOTAL)).cast(MONEY_TOTAL).alias("subtotal")
    return reconcile(
        header_totals_df,
        sources["order_details"].groupBy("salesorderid").agg(recomputed_subtotal),
    ).drop("copies")


def _violates_any_check(table: str) -> Column:
    return expr(
        " OR ".join(f"NOT ({condition})" for condition in CHECKS[table].values())
    )
