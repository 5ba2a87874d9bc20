"""Table profiling, type inference and reconciliation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from starmill.functions.cleaning import case_when
from starmill.functions.parsing import safe_cast_sql
from starmill.schema import quoted, sql_text

# Narrowest first: a column gets the first type that all its values can be cast to.
_INFERRED_TYPES = ("bigint", "double", "boolean", "date", "timestamp_ntz")


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, type, row count and null count, in a single scan."""
    stack_args = ", ".join(
        f"{sql_text(name)}, {position}, {sql_text(data_type)}, count(*), count(*) - count({quoted(name)})"
        for position, (name, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (column_name, column_no, data_type, row_count, null_count)"
    )


def infer_types(cells: DataFrame, types: Sequence[str] = _INFERRED_TYPES) -> DataFrame:
    """Infer each column's narrowest type, with row and null counts, from untyped (``column_name``, ``value``) cells."""
    # Failed casts are slow, so only attempt the bigint cast on strings that look like integers.
    cast_inputs = {"bigint": r"if(value RLIKE r'\A[+-]?\d+\z', value, NULL)"}
    type_checks = {
        data_type: expr(
            f"count(value) > 0 AND count({safe_cast_sql(cast_inputs.get(data_type, 'value'), data_type)}) = count(value)"
        )
        for data_type in types
    }
    value_counts = cells.groupBy("column_name", "value").count()
    return value_counts.groupBy("column_name").agg(
        case_when(type_checks, "string").alias("data_type"),
        F.sum("count").alias("row_count"),
        expr("sum(if(value IS NULL, count, 0)) AS null_count"),
    )


def reconcile(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return the rows that differ between two DataFrames, with the absolute count difference in ``copies``.

    ``side`` is 'missing' where ``actual`` has too few copies of a row and 'extra' where it has too
    many. The comparison is null-safe, and a single aggregation covers both directions.
    """
    signed_df = expected.withColumn("_sign", lit(-1)).unionByName(
        actual.withColumn("_sign", lit(1))
    )
    diff_df = (
        signed_df.groupBy(*expected.columns)
        .agg(F.sum("_sign").alias("_surplus"))
        .where("_surplus != 0")
    )
    side = when(col("_surplus") < 0, "missing").otherwise("extra")
    return diff_df.select(
        side.alias("side"), *expected.columns, F.abs("_surplus").alias("copies")
    )
