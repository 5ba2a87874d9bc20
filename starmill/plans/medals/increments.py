"""Incremental loads of the medal star schema, with surrogate keys that stay stable across loads."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, count_if, desc, lit, rank

from starmill.operators.joins import lookup_surrogate_key
from starmill.operators.loading import (
    load_incrementally,
    extend_dimension,
    filter_new_rows,
)
from starmill.plans.medals.wins import ATHLETE_KEY, EVENT_KEY, TEAM_EVENT, MedalStaging
from starmill.scratch import stash
from starmill.session import run_in_parallel
from starmill.sources.warehouse import Warehouse


class IncrementalDimension(NamedTuple):
    """A dimension's surrogate key, and the win columns that form its natural key and attributes."""

    key: str
    natural_key: Sequence[str]
    attributes: Sequence[str] = ()


DIM_ATHLETE_TABLE = "growing_dim_athlete"
DIM_COUNTRY_TABLE = "growing_dim_country"
DIM_HOST_TABLE = "growing_dim_host"
DIMENSIONS = {
    DIM_ATHLETE_TABLE: IncrementalDimension("athlete_id", ATHLETE_KEY),
    "growing_dim_event": IncrementalDimension("event_id", EVENT_KEY),
    DIM_COUNTRY_TABLE: IncrementalDimension("country_id", ["country_name"], ["region"]),
    "growing_dim_time": IncrementalDimension("time_id", ["game_year", "game_season"]),
    DIM_HOST_TABLE: IncrementalDimension("host_id", ["game_slug"], ["game_location"]),
}
FACT_WINS_TABLE = "growing_fact_medal_wins"
REJECTS_TABLE = "growing_rejected_medals"
MEDAL_TABLE = "medal_table"


def append_wins(
    wins: DataFrame, warehouse: Warehouse, load_no: int, among: Column | None = None
) -> None:
    """Append new members to the five dimensions, then new wins to the fact table, in a single load.

    ``among`` filters the existing fact rows that are checked for duplicates. It must be true for every
    existing row that also appears in ``wins``.
    """
    dim_columns = [
        column
        for dim in DIMENSIONS.values()
        for column in (*dim.natural_key, *dim.attributes)
    ]
    wins = stash(
        filter_new_rows(
            warehouse,
            FACT_WINS_TABLE,
            wins.select("medal_id", "medal_type", *dim_columns),
            ["medal_id"],
            among,
        )
    )

    def load_dimension(table: str) -> DataFrame:
        key, natural_key, attributes = DIMENSIONS[table]
        return extend_dimension(
            warehouse, table, wins.select(*natural_key, *attributes), key, natural_key
        )

    with warehouse.load():
        facts = wins.withColumn("load_no", lit(load_no))
        for table, dim_df in run_in_parallel(
            warehouse.spark, load_dimension, DIMENSIONS
        ).items():
            facts = lookup_surrogate_key(
                facts, dim_df, DIMENSIONS[table].natural_key, DIMENSIONS[table].key
            )
        foreign_keys = (dimension.key for dimension in DIMENSIONS.values())
        warehouse.append(
            FACT_WINS_TABLE,
            facts.select(
                "medal_id", *foreign_keys, "game_year", "medal_type", "load_no"
            ),
            "medal_id",
        )


def medal_table(warehouse: Warehouse) -> DataFrame:
    """Return medal counts and rank per country and Games, reading only the incremental star schema."""
    placeholder_athletes = warehouse.read(DIM_ATHLETE_TABLE).where(
        col("athlete_full_name") == TEAM_EVENT
    )
    wins = warehouse.read(FACT_WINS_TABLE).join(
        stash(placeholder_athletes), "athlete_id", "left"
    )
    medal_counts = wins.groupBy("host_id", "country_id", "game_year").agg(
        count("*").alias("total_medals"),
        *(
            count_if(col("medal_type") == medal_type.upper()).alias(medal_type)
            for medal_type in ("gold", "silver", "bronze")
        ),
        count("athlete_full_name").alias("placeholder_medals"),
    )
    enriched_df = medal_counts.join(warehouse.read(DIM_HOST_TABLE), "host_id").join(
        warehouse.read(DIM_COUNTRY_TABLE), "country_id"
    )
    medal_rank = rank().over(
        Window.partitionBy("host_id").orderBy(desc("total_medals"))
    )
    return enriched_df.select(
        "game_slug",
        "country_name",
        "game_year",
        "region",
        *medal_counts.columns[3:],
        medal_rank.alias("place"),
    )


def medal_star_increment(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    history_before: int = 2000,
) -> DataFrame:
    """Backfill wins before ``history_before``, load the rest incrementally, and return the stored keys."""
    warehouse = Warehouse(spark, warehouse_dir)
    wins = MedalStaging.read(spark, data_dir).wins()
    historical_wins = wins.where(col("game_year") < history_before)

    def load_batch(batch_df: DataFrame, load_no: int) -> None:
        append_wins(batch_df, warehouse, load_no)

    facts = load_incrementally(
        warehouse, FACT_WINS_TABLE, load_batch, historical_wins, wins
    )
    return facts.select("medal_id", "athlete_id", "event_id", "load_no")


def medal_table_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    history_before: int = 2000,
    placeholder_athlete: bool = True,
) -> DataFrame:
    """Load the medal star schema incrementally, fully refreshing the medal table after each load.

    With ``placeholder_athlete``, medals with a null athlete name are assigned to the athlete 'Team Event'.
    Otherwise they are quarantined, like all other medals that do not qualify as wins.
    """
    warehouse, staging = Warehouse(spark, warehouse_dir), MedalStaging.read(
        spark, data_dir
    )
    if placeholder_athlete:
        staging = staging.with_placeholder_athlete(for_junk_names=False)

    def load_batch(batch_df: DataFrame, load_no: int) -> None:
        with warehouse.load():
            append_wins(batch_df, warehouse, load_no)
            warehouse.replace_all(
                {MEDAL_TABLE: medal_table(warehouse), REJECTS_TABLE: staging.rejects()}
            )

    wins = staging.wins()
    load_incrementally(
        warehouse,
        FACT_WINS_TABLE,
        load_batch,
        wins.where(col("game_year") < history_before),
        wins,
    )
    return warehouse.read(MEDAL_TABLE)
