"""Split staged medals into wins and rejects, and derive the dimension members.

A win is a staged row with a known Games, a country in the reference list, a valid athlete name, a
discipline, an event and a medal type. Duplicates are retained, and strings are compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from starmill.functions.cleaning import nullify_matching, recode
from starmill.operators.joins import coalesce_sources
from starmill.sources.tables import Sources

# Athlete gender is derived from event gender; unmapped values default to TEAM_EVENT.
GENDERS = {"Men": "Male", "Women": "Female", "Mixed": "Mixed"}
TEAM_EVENT = "Team Event"

ATHLETE_KEY = ("gender", "athlete_full_name")
EVENT_KEY = ("discipline_title", "event_title")

# Results without a real athlete name contain invalid values such as '- -'.
_INVALID_NAME_PREFIX = "- "
_HAS_ATHLETE = f"athlete_full_name IS NOT NULL AND NOT startswith(athlete_full_name, '{_INVALID_NAME_PREFIX}')"
_HAS_EVENT = "discipline_title IS NOT NULL AND event_title IS NOT NULL"
_HAS_MEDAL_TYPE = "medal_type IS NOT NULL"

REJECT_FLAGS = {
    "no_country": "listed_name IS NULL",
    "no_athlete": f"NOT ({_HAS_ATHLETE})",
    "no_event": f"NOT ({_HAS_EVENT})",
    "no_games": "game_slug IS NULL",
    "no_medal_type": f"NOT ({_HAS_MEDAL_TYPE})",
}


@dataclass(frozen=True)
class MedalStaging:
    """The three staging tables that the star schema is built from."""

    medal_results: DataFrame
    games_hosts: DataFrame
    country_sources: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, medal_results: DataFrame | None = None
    ) -> MedalStaging:
        """Read the staging tables from ``data_dir``, optionally overriding ``medal_results``."""
        sources = Sources(spark, data_dir)
        medals = sources["medal_results"] if medal_results is None else medal_results
        return cls(medals, sources["games_hosts"], sources["country_sources"])

    def with_placeholder_athlete(self, for_junk_names: bool = True) -> MedalStaging:
        """Return a copy with null athlete names, and invalid ones if ``for_junk_names``, set to 'Team Event'."""
        name_col = col("athlete_full_name")
        name_col = coalesce(
            (
                nullify_matching(name_col, f"^{_INVALID_NAME_PREFIX}")
                if for_junk_names
                else name_col
            ),
            lit(TEAM_EVENT),
        )
        return replace(
            self,
            medal_results=self.medal_results.withColumn("athlete_full_name", name_col),
        )

    def games(self) -> DataFrame:
        """Return one row per Games."""
        return self.games_hosts.select(
            "game_slug", "game_location", "game_season", "game_year"
        ).distinct()

    def countries(self) -> DataFrame:
        """Return one row per country in the reference list, taking the minimum region if it has several."""
        country_list = self._source("list").where("country_name IS NOT NULL")
        return country_list.groupBy("country_name").agg(F.min("region").alias("region"))

    def coded_countries(self) -> DataFrame:
        """Return the countries with a code coalesced from medal, life expectancy and economic data, in that order."""
        sources = [self.medal_results, self._source("life"), self._source("economic")]
        codes = coalesce_sources(sources, "country_name", "country_3_letter_code")
        countries_with_codes = self.countries().join(codes, "country_name", "left")
        return countries_with_codes.selectExpr(
            "country_name", "country_3_letter_code AS country_code", "region"
        )

    def athletes(self) -> DataFrame:
        """Return the distinct valid athletes across all staged rows, including rejected rows."""
        valid_df = self._with_gender().where(_HAS_ATHLETE)
        return valid_df.selectExpr(
            "athlete_full_name AS full_name", "gender"
        ).distinct()

    def events(self) -> DataFrame:
        """Return the distinct valid events across all staged rows, including rejected rows."""
        return self.medal_results.where(_HAS_EVENT).select(*EVENT_KEY).distinct()

    def wins(self) -> DataFrame:
        """Return the wins, enriched with ``gender``, the country's ``region`` and the Games attributes."""
        valid_df = self._with_gender().where(
            f"{_HAS_ATHLETE} AND {_HAS_EVENT} AND {_HAS_MEDAL_TYPE}"
        )
        medals_with_games = valid_df.withColumnRenamed("slug_game", "game_slug").join(
            self.games(), "game_slug"
        )
        return medals_with_games.join(self.countries(), "country_name")

    def rejects(self) -> DataFrame:
        """Return the staged rows that are not wins, with a flag per failed check and the year parsed from the slug."""
        countries = self.countries().selectExpr("country_name AS listed_name")
        games = self.games_hosts.select("game_slug").distinct()
        return (
            self.medal_results.join(
                countries, expr("country_name = listed_name"), "left"
            )
            .join(games, expr("slug_game = game_slug"), "left")
            .selectExpr(
                *self.medal_results.columns,
                *(f"{condition} AS {flag}" for flag, condition in REJECT_FLAGS.items()),
                r"CAST(nullif(regexp_extract(slug_game, r'(\d{4})\z'), '') AS int) AS slug_year",
            )
            .where(" OR ".join(REJECT_FLAGS))
        )

    def _source(self, name: str) -> DataFrame:
        return self.country_sources.where(col("source_name") == name)

    def _with_gender(self) -> DataFrame:
        return self.medal_results.withColumn(
            "gender", recode(col("event_gender"), GENDERS, TEAM_EVENT)
        )
