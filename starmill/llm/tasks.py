"""Helpers for running vectorized kernels over texts in Spark tasks, in size-limited batches."""

import pickle
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# A batch ends once it reaches this many bytes of text or this many rows. Texts are never split across batches.
MAX_BATCH_BYTES = 2 << 20
MAX_BATCH_ROWS = 1024

# Takes a batch's columns as keyword arguments (``text`` as UTF-8 bytes) and returns output columns by name.
Kernel = Callable[..., Mapping[str, Any]]


def per_text(
    kernel: Kernel, schema: str, text: Column | str = "text", **extra_columns: Column
) -> Column:
    """Apply ``kernel`` to ``text`` and ``extra_columns``, returning one struct of ``schema`` per row."""
    result_type = to_arrow_type(StructType.fromDDL(schema))

    def apply_kernel(rows: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array([], result_type),
                *_apply_kernel_in_batches(kernel, rows, result_type),
            ]
        )

    text = col(text) if isinstance(text, str) else text
    inputs = {"text": text.cast("string").cast("binary"), **extra_columns}
    return arrow_udf(apply_kernel, schema)(
        struct(*(column.alias(name) for name, column in inputs.items()))
    )


def flat_map_texts(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply ``kernel`` to all columns of ``df``, returning any number of rows with the given ``schema``."""
    result_type = to_arrow_type(StructType.fromDDL(schema))

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(
                pa.RecordBatch.from_struct_array,
                _apply_kernel_in_batches(kernel, batch.to_struct_array(), result_type),
            )

    return df.withColumn("text", col("text").cast("string").cast("binary")).mapInArrow(
        apply_kernel, schema
    )


def flatten_with_row_indices(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return the parent row index of each element of ``lists``, and the flattened elements."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()


class BroadcastModel:
    """Broadcasts a model of bounded size using cloudpickle, so its class need not be importable on executors."""

    def __init__(self, spark: SparkSession, model: Any):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(model))
        self._model = None

    def get(self) -> Any:
        if self._model is None:
            self._model = pickle.loads(self._pickled.value)
        return self._model


def _apply_kernel_in_batches(
    kernel: Kernel, rows: pa.StructArray, result_type: pa.StructType
) -> Iterator[pa.StructArray]:
    cumulative_bytes = np.cumsum(
        pc.fill_null(pc.binary_length(rows.field("text")), 0).to_numpy()
    )
    start = 0
    while start < len(rows):
        byte_limit = MAX_BATCH_BYTES + (cumulative_bytes[start - 1] if start else 0)
        stop = min(
            int(np.searchsorted(cumulative_bytes, byte_limit)) + 1,
            start + MAX_BATCH_ROWS,
        )
        batch = rows[start:stop]
        columns = kernel(
            **{field.name: batch.field(field.name) for field in batch.type}
        )
        arrays = [
            _to_arrow_array(columns[field.name], field.type) for field in result_type
        ]
        yield pa.StructArray.from_arrays(arrays, fields=list(result_type))
        start = stop


def _to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )
