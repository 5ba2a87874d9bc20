"""Helpers for running a batch loader on a stream with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmill.sources.warehouse import Warehouse

# Called with a micro-batch and its 1-based batch number.
BatchLoader = Callable[[DataFrame, int], None]


def start_streaming_load(
    stream: DataFrame,
    loader: BatchLoader,
    warehouse: Warehouse,
    table: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``loader`` as one warehouse load, checkpointed per ``table``.

    Spark replays the last micro-batch after a restart, so ``loader`` must be idempotent.
    The query stops once all available data is processed, unless ``every`` sets a trigger interval such as '1 minute'.
    """

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        with warehouse.load():
            loader(batch, batch_id + 1)

    writer = stream.writeStream.foreachBatch(load_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", warehouse.folder.path(f"_streams/{table}")
    ).start()


def load_available_now(
    stream: DataFrame, loader: BatchLoader, warehouse: Warehouse, table: str
) -> DataFrame:
    """Load all available data and return ``table``, which is empty if the stream has never had any data."""
    start_streaming_load(stream, loader, warehouse, table).awaitTermination()
    if not warehouse.exists(table):
        with warehouse.load():
            loader(warehouse.spark.createDataFrame([], stream.schema), 1)
    return warehouse.read(table)
