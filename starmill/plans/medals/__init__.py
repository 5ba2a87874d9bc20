"""Olympic medal warehouse jobs: staging, star schema, OLAP cube and reports."""

from starmill.plans.medals.cubes import (
    approx_cube_athletes,
    cube_level_catalog,
    cube_medal_subtotals,
    cube_scoped_measures,
    cube_top_country,
    cube_top_discipline,
)
from starmill.plans.medals.increments import medal_star_increment, medal_table_refresh
from starmill.plans.medals.publishing import medal_star_export, medal_warehouse_run
from starmill.plans.medals.reports import (
    event_gender_diversity,
    gender_split_latest,
    hosting_impact,
    most_versatile_athlete,
    region_leaders,
    region_trend,
    regional_hosting_impact,
    top_country_in_discipline,
    top_discipline_in_region,
)
from starmill.plans.medals.staging import (
    indicator_file_load,
    medal_file_load,
    population_file_load,
)
from starmill.plans.medals.star import (
    dim_athlete,
    dim_country,
    dim_event,
    medal_rejects,
    medal_star_build,
)

__all__ = [
    "approx_cube_athletes",
    "cube_level_catalog",
    "cube_medal_subtotals",
    "cube_scoped_measures",
    "cube_top_country",
    "cube_top_discipline",
    "dim_athlete",
    "dim_country",
    "dim_event",
    "event_gender_diversity",
    "gender_split_latest",
    "hosting_impact",
    "indicator_file_load",
    "medal_file_load",
    "medal_rejects",
    "medal_star_build",
    "medal_star_export",
    "medal_star_increment",
    "medal_table_refresh",
    "medal_warehouse_run",
    "most_versatile_athlete",
    "population_file_load",
    "region_leaders",
    "region_trend",
    "regional_hosting_impact",
    "top_country_in_discipline",
    "top_discipline_in_region",
]
