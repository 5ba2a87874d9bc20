"""Standard reports on medal wins. ``data_dir`` holds either staging tables or a warehouse with a medal star schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, rank

from starmill.operators.ranking import (
    filter_latest_periods,
    flag_max_rows,
    top_n_with_ties,
)
from starmill.plans.medals.stored import read_wins
from starmill.plans.medals.wins import ATHLETE_KEY, EVENT_KEY, TEAM_EVENT

# Exact match: a host location spelled differently from its country is missed. Standardize names before staging.
_IS_HOST_COUNTRY = "country_name = game_location"


def _count_wins_by(
    wins: DataFrame, *group_columns: str, name: str = "total_medals"
) -> DataFrame:
    return wins.groupBy(*group_columns).agg(count("*").alias(name))


def top_country_in_discipline(
    spark: SparkSession, data_dir: str, discipline: str = "Wrestling"
) -> DataFrame:
    """Count medals per country in one discipline and flag the top country, including ties."""
    wins = read_wins(spark, data_dir).where(col("discipline_title") == discipline)
    return flag_max_rows(
        _count_wins_by(wins, "country_name"), "total_medals", "is_leader"
    )


def top_discipline_in_region(
    spark: SparkSession, data_dir: str, region: str = "Asia"
) -> DataFrame:
    """Count medals per discipline in one region and flag the top discipline, including ties."""
    wins = read_wins(spark, data_dir).where(col("region") == region)
    return flag_max_rows(
        _count_wins_by(wins, "discipline_title"), "total_medals", "is_leader"
    )


def gender_split_latest(
    spark: SparkSession,
    data_dir: str,
    disciplines: Sequence[str] = ("Swimming", "Boxing"),
    years: int = 3,
) -> DataFrame:
    """Count medals by discipline, year and gender for each discipline's most recent years with medals."""
    wins = read_wins(spark, data_dir).where(
        col("discipline_title").isin(list(disciplines))
    )
    medal_counts = _count_wins_by(wins, "discipline_title", "game_year", "gender")
    return filter_latest_periods(
        medal_counts, "game_year", years, within=["discipline_title"]
    )


def region_trend(
    spark: SparkSession,
    data_dir: str,
    region: str = "North America",
    discipline: str = "Diving",
) -> DataFrame:
    """Count a region's medals in one discipline by year and country, with yearly subtotals (null country)."""
    wins = read_wins(spark, data_dir)
    wins = wins.where(
        (col("region") == region) & (col("discipline_title") == discipline)
    )
    grouped = wins.groupingSets(
        [["game_year"], ["game_year", "country_name"]], "game_year", "country_name"
    )
    return grouped.agg(count("*").alias("total_medals"))


def hosting_impact(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Return the top country-Games pairs by medals won minus the country's total at all other Games.

    ``ranking`` is 'all' for the ranking of every pair, and 'hosts' for the ranking of host countries only.
    """
    medal_counts = _count_wins_by(
        read_wins(spark, data_dir),
        "game_slug",
        "country_name",
        "game_year",
        "game_location",
    )
    differences = medal_counts.selectExpr(
        "*",
        "total_medals AS tally",
        "sum(total_medals) OVER (PARTITION BY country_name) AS overall_tally",
    ).selectExpr(
        f"explode(if({_IS_HOST_COUNTRY}, array('all', 'hosts'), array('all'))) AS ranking",
        "game_slug",
        "country_name",
        "game_year",
        "tally",
        "overall_tally",
        "tally - (overall_tally - tally) AS difference",
    )
    return top_n_with_ties(differences, "difference", top, within=["ranking"])


def regional_hosting_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare, per region, the medals that countries won as hosts with all their other medals."""
    host_count = count_if(expr(_IS_HOST_COUNTRY))
    non_host_count = count_if(~expr(_IS_HOST_COUNTRY))
    return (
        read_wins(spark, data_dir)
        .groupBy("region")
        .agg(
            host_count.alias("host_year_medals"),
            non_host_count.alias("other_years_medals"),
            F.abs(host_count - non_host_count).alias("difference"),
        )
    )


def most_versatile_athlete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the athlete with medals in the most distinct events, excluding team events."""
    wins = read_wins(spark, data_dir).where(col("gender") != TEAM_EVENT)
    event_counts = _count_wins_by(
        wins.select(*ATHLETE_KEY, *EVENT_KEY).distinct(),
        *ATHLETE_KEY,
        name="event_count",
    )
    return event_counts.orderBy(desc("event_count"), *ATHLETE_KEY).limit(1)


def event_gender_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct genders and athletes among each event's winners, and flag the events with the most genders."""
    winners = read_wins(spark, data_dir).select(*EVENT_KEY, *ATHLETE_KEY).distinct()
    counts_by_gender = _count_wins_by(winners, *EVENT_KEY, "gender", name="athletes")
    event_stats = counts_by_gender.groupBy(*EVENT_KEY).agg(
        count("*").alias("genders"), F.sum("athletes").alias("athletes")
    )
    return flag_max_rows(event_stats, "genders", "is_most_diverse")


def region_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by medal count within each region, and include the regional total."""
    region_window = Window.partitionBy("region")
    return _count_wins_by(
        read_wins(spark, data_dir), "region", "country_name", name="country_medals"
    ).withColumns(
        {
            "region_medals": F.sum("country_medals").over(region_window),
            "region_rank": rank().over(region_window.orderBy(desc("country_medals"))),
        }
    )
