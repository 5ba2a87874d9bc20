"""The product assembly hierarchy (bill of materials)."""

from pyspark.sql import DataFrame, SparkSession

from starmill.operators.trees import find_roots
from starmill.sources.tables import Sources


def assembly_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each product's root assembly, depth and cumulative quantity, flagging orphans and cycles."""
    roots_df = find_roots(
        Sources(spark, data_dir)["products"],
        "productid",
        "assemblyid",
        "perassemblyqty",
    )
    return roots_df.selectExpr(
        "productid",
        "outcome",
        "root_id",
        "CAST(depth AS int) AS depth",
        "perassemblyqty AS quantity",
    )
