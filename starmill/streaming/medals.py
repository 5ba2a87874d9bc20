"""Incremental load of the medal star schema from a stream of results."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starmill.operators.pruning import build_pruning_filter
from starmill.plans.medals.increments import (
    DIM_ATHLETE_TABLE,
    FACT_WINS_TABLE,
    append_wins,
)
from starmill.plans.medals.wins import MedalStaging
from starmill.sources.tables import Sources
from starmill.sources.warehouse import Warehouse
from starmill.streaming.batches import load_available_now


def stream_medal_star(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append new results to the medal star schema and return each athlete's career summary."""
    warehouse = Warehouse(spark, warehouse_dir)
    staging = MedalStaging.read(spark, data_dir)
    results = Sources(spark, data_dir).stream("medal_results", files_per_batch)
    results = results.drop("participant_type", "participant_title", "athlete_url")

    def load_batch(batch: DataFrame, batch_no: int) -> None:
        wins = replace(staging, medal_results=batch).wins()
        append_wins(
            wins, warehouse, batch_no, among=build_pruning_filter(batch, "medal_id")
        )

    careers = load_available_now(
        results, load_batch, warehouse, FACT_WINS_TABLE
    ).groupBy("athlete_id")
    careers = careers.agg(
        count("*").alias("total_medals"),
        F.min("game_year").alias("first_year"),
        F.max("game_year").alias("last_year"),
    )
    return warehouse.read(DIM_ATHLETE_TABLE).join(careers, "athlete_id")
