"""The medal OLAP cube and the jobs that query it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmill.cube import Cube, Star
from starmill.cube import measures as m
from starmill.functions.cleaning import case_when
from starmill.plans.medals.star import DIMENSIONS, FACT_TABLE
from starmill.plans.medals.stored import read_wins
from starmill.plans.medals.wins import ATHLETE_KEY, EVENT_KEY

HIERARCHIES = {
    "Athlete": ATHLETE_KEY,
    "Country": ("region", "country_name"),
    "Event": EVENT_KEY,
    "Time": ("game_season", "game_year"),
    "Host": ("game_slug", "game_location"),
}

_MEDAL_COUNT = m.count()
_ATHLETE_NAME_COUNT = m.count_distinct("athlete_full_name", many_members=True)

MEASURES = {
    "total_medals": _MEDAL_COUNT,
    "athlete_names": _ATHLETE_NAME_COUNT,
    "event_count": m.count_distinct(*EVENT_KEY, many_members=True),
    "medal_types": m.count_distinct("medal_type"),
    "games": m.count_distinct("game_slug"),
    "top_country": m.top_member(_MEDAL_COUNT, "country_name"),
    "top_medals": m.max_over(_MEDAL_COUNT, "country_name"),
    "top_discipline": m.top_member(_MEDAL_COUNT, "discipline_title"),
    "names_by_discipline": m.sum_over(_ATHLETE_NAME_COUNT, "discipline_title"),
    "distinct_tallies": m.distinct_over(_MEDAL_COUNT, "country_name"),
}


def build_medal_cube(star: Star) -> Cube:
    """Build a cube with the medal hierarchies and measures. ``star`` must provide the columns they reference."""
    cube = Cube(star)
    cube.hierarchies |= HIERARCHIES
    cube.measures |= MEASURES
    return cube


def load_wins_cube(spark: SparkSession, data_dir: str) -> Cube:
    """Build the medal cube over the wins in ``data_dir``, which holds staging tables or a medal star schema."""
    return build_medal_cube(Star("win", read_wins(spark, data_dir), key=["medal_id"]))


def build_cube_from_tables(tables: Mapping[str, DataFrame]) -> Cube:
    """Build the medal cube from the six tables of the star schema."""
    star = Star(FACT_TABLE.name, tables[FACT_TABLE.name], key=["medal_win_id"])
    for table_name, dimension in DIMENSIONS.items():
        star.link(
            table_name, dimension.named_as_in_wins(tables[table_name]), on=dimension.key
        )
    return build_medal_cube(star)


def cube_top_discipline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the discipline with the most medals in each region, with the region's total."""
    return load_wins_cube(spark, data_dir).query(
        ["top_discipline", "total_medals"], ["region"]
    )


def cube_top_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country with the most medals in each discipline, with its medal count and the discipline's total."""
    return load_wins_cube(spark, data_dir).query(
        ["top_country", "top_medals", "total_medals"], ["discipline_title"]
    )


def cube_level_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the levels of the medal cube with their member counts."""
    return load_wins_cube(spark, data_dir).count_members()


def cube_medal_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count medals, athletes, events and medal types by country, time and discipline, with subtotals at every level."""
    return load_wins_cube(spark, data_dir).query(
        ["total_medals", "athlete_names", "event_count", "medal_types"],
        ["country_name", "game_year", "discipline_title"],
        subtotals=True,
    )


def cube_scoped_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the per-discipline athlete counts and count the distinct country medal totals, by region and season."""
    return load_wins_cube(spark, data_dir).query(
        ["total_medals", "athlete_names", "names_by_discipline", "distinct_tallies"],
        ["region", "game_season"],
    )


def approx_cube_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct athlete names by country and discipline, merging the per-cell sketches for subtotals."""
    cube = load_wins_cube(spark, data_dir)
    cube.hierarchies["Country"] = ["country_name"]
    cube.measures["athlete_names"] = m.approximate_distinct("athlete_full_name")
    levels = ["country_name", "discipline_title"]
    measures = ["total_medals", "athlete_names"]
    by_country = col("country_depth") == 1
    by_discipline = col("event_depth") == 1
    grain_conditions = {
        "both": by_country & by_discipline,
        "country": by_country,
        "discipline": by_discipline,
    }
    cells_df = cube.query(measures, levels, subtotals=True)
    return cells_df.select(
        case_when(grain_conditions, "total").alias("grain"), *levels, *measures
    )
