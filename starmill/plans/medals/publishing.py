"""CSV export of the medal star schema for reporting tools, and the end-to-end pipeline from raw files to report."""

from pyspark.sql import DataFrame, SparkSession

from starmill.plans.medals.cubes import build_cube_from_tables
from starmill.plans.medals.staging import stage_medal_results
from starmill.plans.medals.star import DIMENSIONS, FACT_TABLE, build_star, load_star
from starmill.plans.medals.wins import MedalStaging
from starmill.session import run_in_parallel
from starmill.sources.csv_exports import export_csv, read_export
from starmill.sources.tables import Sources
from starmill.sources.warehouse import Warehouse

REGIONAL_REPORT = "regional_report"


def medal_star_export(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the star schema to six CSV directories, then read them back as one denormalized row per win."""
    warehouse = Warehouse(spark, warehouse_dir)

    def export_table(table: str, df: DataFrame) -> DataFrame:
        export_csv(warehouse, table, df)
        return df

    with warehouse.load():
        star_tables = build_star(MedalStaging.read(spark, data_dir), export_table)
    denormalized_df = read_export(
        warehouse, FACT_TABLE.name, star_tables[FACT_TABLE.name].schema
    )
    for table, dimension in DIMENSIONS.items():
        denormalized_df = denormalized_df.join(
            read_export(warehouse, table, star_tables[table].schema), dimension.key
        )
    return denormalized_df.selectExpr(
        "medal_id",
        "medal_type",
        "country_name",
        "full_name AS athlete_full_name",
        "gender",
        "discipline_title",
        "event_title",
        "game_year",
        "game_season",
        "game_location",
    )


def medal_warehouse_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the raw medal files, build the star schema and regional report, and export both as CSV.

    Everything is published as one atomic load, so a failed run changes nothing and is safe to
    retry. Returns the report: medal totals and the top discipline and country per region and season.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.load():
        staged_medals = stage_medal_results(
            Sources(spark, data_dir).feed("medals"), warehouse
        )
        star_tables = load_star(
            MedalStaging.read(spark, data_dir, staged_medals), warehouse
        )
        measures = ["total_medals", "games", "top_discipline", "top_country"]
        report = build_cube_from_tables(star_tables).query(
            measures, ["region", "game_season"]
        )
        exports = {
            **star_tables,
            REGIONAL_REPORT: warehouse.replace(REGIONAL_REPORT, report),
        }
        run_in_parallel(
            spark, lambda table: export_csv(warehouse, table, exports[table]), exports
        )
    return exports[REGIONAL_REPORT]
