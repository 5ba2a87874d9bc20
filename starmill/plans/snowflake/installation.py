"""Install the snowflake-schema sales warehouse from bulk files."""

import datetime
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    lower,
    when,
    zeroifnull,
)

from starmill.operators.joins import union_all
from starmill.plans.sales.mining_views import BASKET_YEAR
from starmill.plans.sales.orders import REPORTING_DATE
from starmill.plans.snowflake.layout import parse_layout
from starmill.plans.snowflake.views import build_mining_views
from starmill.schema import MONEY, MONEY_TOTAL, Table, quoted, sql_text
from starmill.session import run_in_parallel
from starmill.sources.bulk import FAULTS, validate_files, resolve_table_dependencies
from starmill.sources.catalog import create_schema, create_or_alter_view, register_table
from starmill.sources.delimited import Dialect
from starmill.sources.tables import Sources
from starmill.sources.warehouse import Warehouse

SCHEMA = "sales_warehouse"
REJECTS_TABLE = "rejected_snowflake_records"
BULK_DIALECT = Dialect(separator="|")

# The sales fact tables are partitioned by the calendar year of the order.
SALES_FACTS = {"internet": "factinternetsales", "reseller": "factresellersales"}
ORDER_YEAR = "orderyear"


def load_tables(
    files_df: DataFrame, table_defs: Sequence[Table], warehouse: Warehouse
) -> None:
    """Overwrite the given tables and the rejects table in one load. Every record is either loaded or rejected."""
    valid_dfs, rejects_df = validate_files(files_df, table_defs, BULK_DIALECT)
    order_year = expr("int(orderdatekey div 10000)")
    fact_dfs = {
        name: valid_dfs[name].withColumn(ORDER_YEAR, order_year)
        for name in SALES_FACTS.values()
        if name in valid_dfs
    }
    warehouse.replace_all(
        {**valid_dfs, **fact_dfs, REJECTS_TABLE: rejects_df},
        dict.fromkeys(fact_dfs, [ORDER_YEAR]),
    )


def install(
    files_df: DataFrame,
    warehouse: Warehouse,
    schema: str = SCHEMA,
    fiscal_year: int = BASKET_YEAR,
    as_of: datetime.date = REPORTING_DATE,
) -> DataFrame:
    """Load all tables declared by the layout file in ``files_df``, and register them and the views in ``schema``.

    Returns one row of statistics per table and view, queried through the catalog: its ``row_count`` and, for
    tables, the rejected record count per fault type, ``null_cells`` and the sum of all money columns.
    """
    spark = warehouse.spark
    table_defs = parse_layout(files_df)
    load_tables(files_df, table_defs, warehouse)
    create_schema(warehouse, schema, "The snowflake sales warehouse.")
    tables = {table.name: table for table in table_defs}

    def register_and_profile(name: str) -> DataFrame:
        table = replace(
            tables[name],
            partition_by=[ORDER_YEAR] if name in SALES_FACTS.values() else [],
        )
        return _compute_table_stats(
            spark.table(register_table(warehouse, schema, table)), table
        )

    stats_dfs = list(run_in_parallel(spark, register_and_profile, tables).values())
    views = build_mining_views(schema, fiscal_year, as_of)
    for view, query in views.items():
        create_or_alter_view(spark, f"{quoted(schema)}.{view}", query)
        stats_dfs.append(
            spark.table(f"{quoted(schema)}.{view}").selectExpr(
                f"'{view}' AS name", "true AS stored"
            )
        )
    stats_dfs.append(warehouse.read(REJECTS_TABLE).selectExpr("feed AS name", "fault"))
    stats_dfs.append(
        spark.range(1).select(explode(lit([*tables, *views])).alias("name"))
    )

    table_metrics = {fault: count_if(col("fault") == fault) for fault in FAULTS} | {
        "null_cells": zeroifnull(F.sum("null_cells")),
        "money_total": zeroifnull(F.sum("money")).cast(MONEY_TOTAL),
    }
    summary_df = (
        union_all(stats_dfs)
        .groupBy("name")
        .agg(
            count("stored").alias("row_count"),
            *(
                when(col("name").isin(list(tables)), metric).alias(name)
                for name, metric in table_metrics.items()
            ),
        )
    )
    return summary_df.select(
        lower("name").alias("object_name"), "row_count", *table_metrics
    )


def get_or_load_snowflake(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    required_tables: Sequence[str],
) -> Warehouse:
    """Return the warehouse in ``warehouse_dir``, or load ``required_tables`` into a new one if it is ``None``."""
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse_dir is None:
        files_df = Sources(spark, data_dir)["snowflake_files"]
        load_tables(
            files_df,
            resolve_table_dependencies(parse_layout(files_df), required_tables),
            warehouse,
        )
    return warehouse


def sales_warehouse_install(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    schema: str = SCHEMA,
    fiscal_year: int = BASKET_YEAR,
    as_of: datetime.date = REPORTING_DATE,
) -> DataFrame:
    """Bulk-load all tables with key constraints enforced, create the five mining views, and return their statistics."""
    files_df = Sources(spark, data_dir)["snowflake_files"]
    return install(
        files_df, Warehouse(spark, warehouse_dir), schema, fiscal_year, as_of
    )


def _compute_table_stats(df: DataFrame, table: Table) -> DataFrame:
    null_count_sql = " + ".join(
        f"int({quoted(column)} IS NULL)" for column in table.columns
    )
    money_sum_sql = " + ".join(
        f"zeroifnull({quoted(field.name)})"
        for field in table.fields
        if field.type == MONEY
    )
    return df.selectExpr(
        f"{sql_text(table.name)} AS name",
        "true AS stored",
        f"{null_count_sql} AS null_cells",
        f"CAST({money_sum_sql or 0} AS {MONEY_TOTAL}) AS money",
    )
