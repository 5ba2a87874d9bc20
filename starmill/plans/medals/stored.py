"""Read wins for reports and cubes from a persisted star schema, falling back to the staging tables."""

from pyspark.sql import DataFrame, SparkSession

from starmill.plans.medals import increments, star
from starmill.plans.medals.wins import MedalStaging
from starmill.sources.warehouse import Warehouse


def read_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per win, joined with its dimension attributes.

    ``data_dir`` is a warehouse or a directory of staging tables. In a warehouse, the fully rebuilt star
    schema takes precedence over the incremental one.
    """
    warehouse = Warehouse(spark, data_dir)
    if warehouse.exists(star.FACT_TABLE.name):
        wins = warehouse.read(star.FACT_TABLE.name)
        for table, dimension in star.DIMENSIONS.items():
            wins = wins.join(
                dimension.named_as_in_wins(warehouse.read(table)), dimension.key
            )
        return wins
    if warehouse.exists(increments.FACT_WINS_TABLE):
        wins = warehouse.read(increments.FACT_WINS_TABLE).drop("game_year")
        for table, incremental_dim in increments.DIMENSIONS.items():
            wins = wins.join(warehouse.read(table), incremental_dim.key)
        return wins
    return MedalStaging.read(spark, data_dir).wins()
