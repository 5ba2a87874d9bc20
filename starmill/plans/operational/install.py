"""Register the operational tables in catalog schemas and create short alias views over them."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starmill.operators.joins import union_all
from starmill.sources.catalog import (
    create_alias_view,
    create_schema,
    load_declared_tables,
    register_table,
)
from starmill.sources.tables import SOURCE_TABLES, Sources
from starmill.sources.warehouse import Warehouse


class SubjectArea(NamedTuple):
    """A catalog schema, the abbreviated schema that holds its alias views, and each table's view name."""

    schema: str
    short_schema: str
    comment: str
    aliases: dict[str, str]


SUBJECT_AREAS = (
    SubjectArea(
        "person", "pe", "Customers, contacts and staff as people.", {"persons": "p"}
    ),
    SubjectArea("humanresources", "hr", "Employment records.", {"employees": "e"}),
    SubjectArea("production", "pr", "What the company makes.", {"products": "p"}),
    SubjectArea(
        "sales",
        "sa",
        "Orders, and where they come from.",
        {
            "partners": "s",
            "territories": "st",
            "order_headers": "soh",
            "order_details": "sod",
        },
    ),
)


def operational_schema_install(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the seven operational tables, enforcing primary keys, and register them with alias views.

    Returns each view's column count, row count and id range, computed by querying the view.
    """
    sources = Sources(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    tables = [
        SOURCE_TABLES[name]
        for subject_area in SUBJECT_AREAS
        for name in subject_area.aliases
    ]
    load_declared_tables(
        warehouse, tables, {table.name: sources[table.name] for table in tables}
    )
    summaries = []
    for subject_area in SUBJECT_AREAS:
        create_schema(warehouse, subject_area.schema, subject_area.comment)
        create_schema(
            warehouse,
            subject_area.short_schema,
            f"Short names for the tables of {subject_area.schema}.",
        )
        for name, alias in subject_area.aliases.items():
            table, view_name = (
                SOURCE_TABLES[name],
                f"{subject_area.short_schema}.{alias}",
            )
            create_alias_view(
                spark,
                view_name,
                register_table(warehouse, subject_area.schema, table),
                table.primary_key[0],
            )
            summaries.append(_summarize_view(spark.table(view_name), view_name, name))
    return union_all(summaries)


def _summarize_view(df: DataFrame, view_name: str, table_name: str) -> DataFrame:
    return df.selectExpr(
        f"'{view_name}' AS view_name",
        f"'{table_name}' AS table_name",
        f"{len(df.columns)} AS column_count",
        "count(*) AS row_count",
        "min(id) AS min_id",
        "max(id) AS max_id",
    )
