"""Build the medal star schema: five dimensions with surrogate keys and a fact table of wins."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starmill.operators.constraints import enforce_constraints
from starmill.operators.joins import lookup_surrogate_key
from starmill.operators.numbering import with_surrogate_key
from starmill.plans.medals.wins import EVENT_KEY, REJECT_FLAGS, MedalStaging
from starmill.schema import Field, ForeignKey, Table
from starmill.scratch import stash
from starmill.session import run_in_parallel
from starmill.sources.warehouse import Warehouse

# Writes a DataFrame under a table name and returns the written data, like Warehouse.replace.
TableWriter = Callable[[str, DataFrame], DataFrame]


@dataclass(frozen=True)
class Dimension:
    """A dimension's member source, surrogate key order and natural key (win column to dimension column)."""

    table: str
    key: str
    members: Callable[[MedalStaging], DataFrame]
    order_by: Sequence[str]
    natural_key: Mapping[str, str]

    def build(self, staging: MedalStaging, write_table: TableWriter) -> DataFrame:
        """Assign surrogate keys to the members, then write and return the dimension table."""
        return write_table(
            self.table,
            with_surrogate_key(self.members(staging), self.key, self.order_by),
        )

    def named_as_in_wins(self, dim_df: DataFrame) -> DataFrame:
        """Rename the dimension's natural key columns to the corresponding win columns."""
        return dim_df.withColumnsRenamed(
            {
                dim_column: win_column
                for win_column, dim_column in self.natural_key.items()
            }
        )


COUNTRY_DIM = Dimension(
    "dim_country",
    "country_id",
    MedalStaging.coded_countries,
    order_by=("region", "country_name"),
    natural_key={"country_name": "country_name"},
)
ATHLETE_DIM = Dimension(
    "dim_athlete",
    "athlete_id",
    MedalStaging.athletes,
    order_by=("gender", "full_name"),
    natural_key={"gender": "gender", "athlete_full_name": "full_name"},
)
EVENT_DIM = Dimension(
    "dim_event",
    "event_id",
    MedalStaging.events,
    order_by=EVENT_KEY,
    natural_key={column: column for column in EVENT_KEY},
)
TIME_DIM = Dimension(
    "dim_time",
    "time_id",
    lambda staging: staging.games_hosts.select("game_year", "game_season").distinct(),
    order_by=("game_year", "game_season"),
    natural_key={"game_year": "game_year", "game_season": "game_season"},
)
HOST_DIM = Dimension(
    "dim_host",
    "host_id",
    lambda staging: staging.games().select("game_slug", "game_location"),
    order_by=("game_slug",),
    natural_key={"game_slug": "game_slug"},
)
DIMENSIONS = {
    dimension.table: dimension
    for dimension in (COUNTRY_DIM, ATHLETE_DIM, EVENT_DIM, TIME_DIM, HOST_DIM)
}

FACT_TABLE = Table(
    "fact_medal_wins",
    [
        Field("medal_win_id", "bigint"),
        Field("medal_id", "bigint"),
        *(
            Field(dimension.key, "bigint", required=True)
            for dimension in DIMENSIONS.values()
        ),
        Field("medal_type", required=True),
    ],
    foreign_keys=[
        ForeignKey(table, {dimension.key: dimension.key})
        for table, dimension in DIMENSIONS.items()
    ],
)
REJECTS_TABLE = "rejected_medals"


def build_star(staging: MedalStaging, write_table: TableWriter) -> dict[str, DataFrame]:
    """Write the five dimensions and then the fact table, and return all six keyed by table name."""
    wins = staging.wins()
    dim_tables = run_in_parallel(
        wins.sparkSession,
        lambda table: DIMENSIONS[table].build(staging, write_table),
        DIMENSIONS,
    )
    for table, dimension in DIMENSIONS.items():
        wins = lookup_surrogate_key(
            wins, dim_tables[table], dimension.natural_key, dimension.key
        )
    # Materialize first: the sort samples its input, which would otherwise recompute the key lookups.
    facts = with_surrogate_key(
        stash(wins.select(*FACT_TABLE.columns[1:])), "medal_win_id", ["medal_id"]
    )
    return {**dim_tables, FACT_TABLE.name: write_table(FACT_TABLE.name, facts)}


def load_star(staging: MedalStaging, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build the star schema and quarantine rejected medals. Nothing is published if a constraint fails."""
    dim_specs = [
        Table(table, [], primary_key=[dimension.key])
        for table, dimension in DIMENSIONS.items()
    ]
    tasks = {
        FACT_TABLE.name: lambda: build_star(staging, warehouse.replace),
        REJECTS_TABLE: lambda: warehouse.replace(REJECTS_TABLE, staging.rejects()),
    }
    with warehouse.load():
        star_tables = run_in_parallel(
            warehouse.spark, lambda task_name: tasks[task_name](), tasks
        )[FACT_TABLE.name]
        enforce_constraints([FACT_TABLE, *dim_specs], star_tables)
    return star_tables


def dim_country(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the country dimension, taking each code from the first of three sources that has one."""
    return COUNTRY_DIM.build(
        MedalStaging.read(spark, data_dir), Warehouse(spark, warehouse_dir).replace
    )


def dim_athlete(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the athlete dimension: one row per gender and valid name."""
    return ATHLETE_DIM.build(
        MedalStaging.read(spark, data_dir), Warehouse(spark, warehouse_dir).replace
    )


def dim_event(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the event dimension: one row per discipline and event title."""
    return EVENT_DIM.build(
        MedalStaging.read(spark, data_dir), Warehouse(spark, warehouse_dir).replace
    )


def medal_rejects(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine the staged medals that cannot be loaded into the fact table, flagging each failed check."""
    rejected_df = Warehouse(spark, warehouse_dir).replace(
        REJECTS_TABLE, MedalStaging.read(spark, data_dir).rejects()
    )
    return rejected_df.select("medal_id", *REJECT_FLAGS, "slug_year")


def medal_star_build(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    placeholder_athlete: bool = False,
) -> DataFrame:
    """Fully rebuild and validate the medal star schema from staging, and return its fact table.

    With ``placeholder_athlete``, medals with a null athlete name are assigned to the athlete 'Team Event'.
    """
    staging = MedalStaging.read(spark, data_dir)
    if placeholder_athlete:
        staging = staging.with_placeholder_athlete(for_junk_names=False)
    return load_star(staging, Warehouse(spark, warehouse_dir))[FACT_TABLE.name]
