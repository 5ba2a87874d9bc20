"""Daily closing currency rates from a stream with late, duplicate and restated quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from starmill.functions.dates import date_key
from starmill.operators.loading import MergeOnReadTable, append_new_rows
from starmill.plans.currency.rates import PAIR, QUOTE_COLUMNS, QUOTE_VERSION, RATES
from starmill.sources.tables import Sources
from starmill.sources.warehouse import Warehouse
from starmill.streaming.batches import load_available_now

SEEN_QUOTES_TABLE = "seen_quotes"
CLOSING_RATES_TABLE = "closing_rates"
DAILY_RATE_KEY = (*PAIR, "datekey")


def get_closing_rates_table(warehouse: Warehouse) -> MergeOnReadTable:
    """Return the closing rates table, versioned by quote count because only a new quote changes a row."""
    return MergeOnReadTable(
        warehouse,
        CLOSING_RATES_TABLE,
        DAILY_RATE_KEY,
        version=["quotes"],
        cluster_by="datekey",
    )


def load_quotes(batch: DataFrame, warehouse: Warehouse) -> None:
    """Record the batch's previously unseen quotes and merge only those into the daily closing rates."""
    new_quotes = append_new_rows(
        warehouse,
        SEEN_QUOTES_TABLE,
        batch.distinct(),
        ["currencyrateid"],
        cluster_by="currencyrateid",
    )
    candidates = new_quotes.withColumns(
        {"datekey": date_key(col("currencyratedate")), "quotes": lit(1)}
    )
    table = get_closing_rates_table(warehouse)
    if warehouse.exists(CLOSING_RATES_TABLE):
        candidates = candidates.unionByName(table.read(matching=candidates))
    closing_quote = F.max(struct("currencyratedate", *QUOTE_VERSION, *RATES)).alias(
        "closing"
    )
    merged = candidates.groupBy(*DAILY_RATE_KEY).agg(
        closing_quote, F.sum("quotes").alias("quotes")
    )
    table.upsert(merged.select(*DAILY_RATE_KEY, "closing.*", "quotes"))


def stream_rate_upsert(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert each day's closing rate and quote count from incoming quotes, and return the resulting table."""
    warehouse = Warehouse(spark, warehouse_dir)
    quotes = (
        Sources(spark, data_dir)
        .stream("currency_rates", files_per_batch)
        .select(*QUOTE_COLUMNS)
    )
    load_available_now(
        quotes,
        lambda batch, _: load_quotes(batch, warehouse),
        warehouse,
        CLOSING_RATES_TABLE,
    )
    return (
        get_closing_rates_table(warehouse)
        .read()
        .select(*DAILY_RATE_KEY, "currencyrateid", *RATES, "quotes")
    )
