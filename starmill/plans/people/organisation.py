"""Jobs on the organisation hierarchy, which is stored as a hex-encoded hierarchy ID per employee."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from starmill.functions.hierarchy_ids import hierarchy_bits, hierarchy_path, path_depth
from starmill.operators.trees import roll_up_prefix_tree
from starmill.schema import MONEY_TOTAL
from starmill.scratch import materialize
from starmill.sources.tables import Sources
from starmill.sources.warehouse import Warehouse


def build_reporting_hierarchy(
    employees_df: DataFrame, rollup_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Compute ``manager_id`` and the ``subordinates`` count for each employee with a valid hierarchy ID.

    The count includes direct and indirect reports. Nodes with no employee are skipped. Employees
    who share a node are peers, and the one with the lowest ID represents it as manager.
    ``rollup_columns`` maps each output name to a non-null column to sum over the employee and all
    subordinates.
    """
    rollup_columns = rollup_columns or {}
    employee_nodes_df = employees_df.select(
        "businessentityid",
        hierarchy_bits(col("org")).alias("post"),
        *rollup_columns.values(),
    )
    employee_nodes_df = materialize(employee_nodes_df).where("post IS NOT NULL")
    nodes_df = employee_nodes_df.groupBy("post").agg(
        F.min("businessentityid").alias("holder"),
        count("*").alias("headcount"),
        *(F.sum(column).alias(column) for column in rollup_columns.values()),
    )
    descendant_totals_df = roll_up_prefix_tree(
        nodes_df, "post", "holder", {"subordinates": "headcount", **rollup_columns}
    )
    return employee_nodes_df.join(descendant_totals_df, "post").selectExpr(
        "businessentityid",
        "parent AS manager_id",
        "subordinates",
        *(
            f"{output_name} + {column} AS {output_name}"
            for output_name, column in rollup_columns.items()
        ),
    )


def org_path_convert(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write employees with hex hierarchy IDs decoded to readable paths, and return each path and its depth."""
    employees_df = Sources(spark, data_dir)["employees"].withColumn(
        "org", hierarchy_path(col("org"))
    )
    employees_df = employees_df.withColumnRenamed("org", "organizationnode")
    stored_df = Warehouse(spark, warehouse_dir).replace("employees", employees_df)
    level = path_depth(col("organizationnode")).alias("organizationlevel")
    return stored_df.select("businessentityid", "organizationnode", level)


def org_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's manager, subordinate count and team sales, including their own sales."""
    sources = Sources(spark, data_dir)
    sales_df = sources["order_headers"].groupBy("salespersonid").agg(F.sum("subtotal"))
    employees_df = sources["employees"].join(
        sales_df.toDF("businessentityid", "sales"), "businessentityid", "left"
    )
    hierarchy_df = build_reporting_hierarchy(
        employees_df.withColumn("sales", zeroifnull("sales")), {"team_sales": "sales"}
    )
    return hierarchy_df.withColumn("team_sales", col("team_sales").cast(MONEY_TOTAL))
