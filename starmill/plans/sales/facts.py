"""Order line fact tables and their incremental loads."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, zeroifnull

from starmill.functions.cleaning import flag
from starmill.functions.dates import seconds_between, start_of_day
from starmill.operators.loading import load_incrementally
from starmill.operators.numbering import explode_range
from starmill.plans.sales.orders import (
    CURRENT_PERIOD_START,
    LINE_TOTAL,
    ORDER_NUMBER,
    TOTAL_DUE,
)
from starmill.schema import MONEY_TOTAL
from starmill.scratch import stash
from starmill.sources.tables import Sources
from starmill.sources.warehouse import Warehouse

LINE_NUMBER = "salesorderlinenumber"
LINE_KEY = ("salesordernumber", LINE_NUMBER)
REASON_KEY = (*LINE_KEY, "salesreasonkey")
REASON_FACT = "fact_sales_reason"
ENRICHED_FACT = "fact_order_enrichment"

# Orders whose total due exceeds this threshold are flagged as high value.
HIGH_VALUE_THRESHOLD = 8000


def explode_order_reasons(headers: DataFrame, details: DataFrame) -> DataFrame:
    """Return one row per order and distinct sales reason, with the order's line count in ``lines``."""
    reasons = headers.selectExpr(
        "salesorderid", "explode(array_distinct(salesreasons)) AS salesreasonkey"
    )
    line_counts = details.groupBy("salesorderid").agg(count("*").alias("lines"))
    return line_counts.join(reasons.where("salesreasonkey IS NOT NULL"), "salesorderid")


def enrich_orders(
    headers: DataFrame, details: DataFrame, keep_headerless: bool = True
) -> DataFrame:
    """Compute each order's line count (``lines``), average discount, processing time and high-value flag."""
    line_count = count("*")
    line_metrics = details.groupBy("salesorderid").agg(
        line_count.alias("lines"),
        (F.sum("unitpricediscount").cast("double") / line_count).alias(
            "average_discount"
        ),
    )
    header_metrics = headers.select(
        "salesorderid",
        seconds_between(col("orderdate"), col("shipdate")).alias("processing_seconds"),
        flag(col("totaldue") > HIGH_VALUE_THRESHOLD).alias("is_high_value_order"),
    )
    return line_metrics.join(
        header_metrics, "salesorderid", "left" if keep_headerless else "inner"
    )


def append_new_lines(
    orders: DataFrame,
    warehouse: Warehouse,
    table: str,
    key: Sequence[str],
    among: Column | None = None,
) -> None:
    """Expand each order into ``lines`` rows and append those whose ``key`` is not yet in the table.

    The line number is the only line-level attribute in these facts, and an order's stored line numbers are
    contiguous from 1. New lines can therefore be found from a per-order high-water mark, without sorting lines.
    ``among`` is a predicate that prunes the scan of the table and must match every stored line of these orders.
    When it is given, the table is clustered by order number.
    """
    group_key = [column for column in key if column != LINE_NUMBER]
    value_columns = [
        column for column in orders.columns if column not in ("salesorderid", "lines")
    ]
    orders, first_new_line = orders.withColumn(
        "salesordernumber", expr(ORDER_NUMBER)
    ), lit(1)
    if warehouse.exists(table):
        stored_lines = (
            warehouse.read(table)
            if among is None
            else warehouse.read(table).where(among)
        )
        orders = orders.join(
            stored_lines.groupBy(*group_key).agg(F.max(LINE_NUMBER).alias("stored")),
            group_key,
            "left",
        )
        first_new_line = zeroifnull("stored") + 1
    new_lines = explode_range(
        orders.withColumn("first", first_new_line),
        group_key,
        "first",
        "lines",
        LINE_NUMBER,
    )
    new_lines = new_lines.select(
        "salesordernumber", col(LINE_NUMBER).cast("int"), *value_columns
    )
    warehouse.append(table, new_lines, None if among is None else "salesordernumber")


def order_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each line's total and the difference between its order's computed and stored total due."""
    sources = Sources(spark, data_dir)
    differences = sources["order_headers"].selectExpr(
        "salesorderid", f"{TOTAL_DUE} - zeroifnull(totaldue) AS difference"
    )
    # Join only orders with a nonzero difference, which are usually few enough to broadcast.
    lines = sources["order_details"].join(
        stash(differences.where("difference != 0")), "salesorderid", "left"
    )
    return lines.selectExpr(
        "salesorderdetailid",
        "salesorderid",
        f"{LINE_TOTAL} AS linetotal",
        f"CAST(zeroifnull(difference) AS {MONEY_TOTAL}) AS due_difference",
    )


def sales_reason_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    history_before: datetime.date = CURRENT_PERIOD_START,
) -> DataFrame:
    """Backfill and incrementally load the bridge table between order lines and sales reasons, then return it."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    headers = sources["order_headers"]
    details = sources["order_details"]
    historical_headers = headers.where(col("orderdate") < start_of_day(history_before))

    def load_batch(orders: DataFrame, load_no: int) -> None:
        reasons = explode_order_reasons(orders, details).withColumn(
            "load_no", lit(load_no)
        )
        append_new_lines(reasons, warehouse, REASON_FACT, REASON_KEY)

    return load_incrementally(
        warehouse, REASON_FACT, load_batch, historical_headers, headers
    )


def order_enrichment_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    history_before: datetime.date = CURRENT_PERIOD_START,
) -> DataFrame:
    """Backfill the enriched order lines, incrementally load the remaining lines, and return the stored table."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    headers = sources["order_headers"]
    details = sources["order_details"]
    historical_headers = headers.where(col("orderdate") < start_of_day(history_before))
    backfill_orders = enrich_orders(historical_headers, details, keep_headerless=False)

    def load_batch(orders: DataFrame, load_no: int) -> None:
        append_new_lines(
            orders.withColumn("load_no", lit(load_no)),
            warehouse,
            ENRICHED_FACT,
            LINE_KEY,
        )

    return load_incrementally(
        warehouse,
        ENRICHED_FACT,
        load_batch,
        backfill_orders,
        enrich_orders(headers, details),
    )
