"""Streaming loads of sales facts from order headers and delivered files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.joins import union_all
from starmill.operators.loading import MergeOnReadTable, append_new_rows
from starmill.operators.pruning import build_pruning_filter
from starmill.operators.ranking import keep_last
from starmill.plans.sales import deliveries
from starmill.plans.sales.facts import (
    LINE_KEY,
    REASON_KEY,
    append_new_lines,
    explode_order_reasons,
)
from starmill.plans.sales.orders import ORDER_NUMBER
from starmill.schema import MONEY_TOTAL
from starmill.scratch import stash
from starmill.sources.delimited import FILE_ORDER, filter_accepted, filter_rejected
from starmill.sources.tables import Sources, get_feed_files
from starmill.sources.warehouse import Warehouse
from starmill.streaming.batches import load_available_now

REASONS_TABLE = "live_sales_reasons"
LINES_TABLE = "live_sales_lines"
REJECTS_TABLE = "live_rejected_sales_records"
DAILY_TOTALS_TABLE = "live_daily_sales"


def load_reasons(headers: DataFrame, details: DataFrame, warehouse: Warehouse) -> None:
    """Append the (order, line, reason) rows for a batch of headers, skipping those already stored."""
    reasons = explode_order_reasons(
        headers, details.where(build_pruning_filter(headers, "salesorderid"))
    )
    order_numbers = headers.selectExpr(f"{ORDER_NUMBER} AS salesordernumber")
    append_new_lines(
        reasons,
        warehouse,
        REASONS_TABLE,
        REASON_KEY,
        among=build_pruning_filter(order_numbers, "salesordernumber"),
    )


def load_sales_files(files: DataFrame, warehouse: Warehouse) -> None:
    """Upsert a batch of delivered files, keeping each line's latest delivery, and update the daily totals.

    The totals are updated incrementally by adding the current versions of the batch's lines and subtracting
    their previous versions, so the cost scales with batch size and replaying a batch has no net effect.
    """
    records = deliveries.parse_delivered_lines(files)
    append_new_rows(
        warehouse,
        REJECTS_TABLE,
        filter_rejected(records),
        FILE_ORDER,
        cluster_by="file_path",
    )
    table = MergeOnReadTable(
        warehouse,
        LINES_TABLE,
        LINE_KEY,
        version=["delivered_at", *FILE_ORDER],
        cluster_by="salesordernumber",
    )
    if warehouse.exists(LINES_TABLE):
        previous = stash(table.read(matching=filter_accepted(records)))
        current = keep_last(
            previous.unionByName(table.upsert(filter_accepted(records))),
            table.key,
            table.version,
        )
        changes = [
            warehouse.read(DAILY_TOTALS_TABLE),
            _to_signed_deltas(previous, sign=-1),
            _to_signed_deltas(current, sign=1),
        ]
    else:
        changes = [_to_signed_deltas(table.upsert(filter_accepted(records)), sign=1)]
    sums = (
        F.sum(column).alias(column) for column in ("line_count", "quantity", "amount")
    )
    warehouse.replace(
        DAILY_TOTALS_TABLE,
        union_all(changes).groupBy("orderdatekey").agg(*sums).where("line_count > 0"),
    )


def _to_signed_deltas(lines: DataFrame, sign: int) -> DataFrame:
    return lines.selectExpr(
        "orderdatekey",
        f"{sign}L AS line_count",
        f"{sign}L * orderquantity AS quantity",
        f"CAST({sign} * extendedamount AS {MONEY_TOTAL}) AS amount",
    )


def stream_sales_reason_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append the sales reasons of incoming order headers to the bridge fact table and return it."""
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    headers = sources.stream("order_headers", files_per_batch).select(
        "salesorderid", "salesreasons"
    )
    details = sources["order_details"]
    return load_available_now(
        headers,
        lambda batch, _: load_reasons(batch, details, warehouse),
        warehouse,
        REASONS_TABLE,
    )


def stream_file_intake(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update daily sales totals from incoming files, applying later deliveries as corrections to earlier lines."""
    warehouse = Warehouse(spark, warehouse_dir)
    files = get_feed_files(
        Sources(spark, data_dir).stream("export_files", files_per_batch),
        deliveries.FEED,
    )
    return load_available_now(
        files,
        lambda batch, _: load_sales_files(batch, warehouse),
        warehouse,
        DAILY_TOTALS_TABLE,
    )
