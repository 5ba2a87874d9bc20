"""DuckDB reference queries that compute the medal jobs' expected results from the source tables."""

_GENDER = """CASE event_gender WHEN 'Men' THEN 'Male' WHEN 'Women' THEN 'Female' WHEN 'Mixed' THEN 'Mixed'
             ELSE 'Team Event' END"""

WINS_CTE = f"""
staged AS (SELECT *, {_GENDER} AS gender FROM medal_results),
games AS (SELECT DISTINCT game_slug, game_location, game_season, game_year FROM games_hosts),
countries AS (
    SELECT country_name, min(region) AS region FROM country_sources
    WHERE source_name = 'list' AND country_name IS NOT NULL GROUP BY 1),
wins AS (
    SELECT * FROM staged JOIN games ON slug_game = game_slug JOIN countries USING (country_name)
    WHERE discipline_title IS NOT NULL AND event_title IS NOT NULL AND medal_type IS NOT NULL
      AND athlete_full_name NOT LIKE '- %')"""

COUNTRY_DIMENSION = f"""
WITH {WINS_CTE}
SELECT row_number() OVER (ORDER BY region NULLS LAST, country_name) AS country_id, country_name,
       coalesce(
           (SELECT min(country_3_letter_code) FROM medal_results m WHERE m.country_name = c.country_name),
           (SELECT min(country_3_letter_code) FROM country_sources s
            WHERE s.country_name = c.country_name AND source_name = 'life'),
           (SELECT min(country_3_letter_code) FROM country_sources s
            WHERE s.country_name = c.country_name AND source_name = 'economic')) AS country_code,
       region
FROM countries c"""

ATHLETE_DIMENSION = f"""
SELECT row_number() OVER (ORDER BY gender, full_name) AS athlete_id, full_name, gender
FROM (SELECT DISTINCT athlete_full_name AS full_name, {_GENDER} AS gender FROM medal_results
      WHERE athlete_full_name NOT LIKE '- %')"""

EVENT_DIMENSION = """
SELECT row_number() OVER (ORDER BY discipline_title, event_title) AS event_id, discipline_title, event_title
FROM (SELECT DISTINCT discipline_title, event_title FROM medal_results
      WHERE discipline_title IS NOT NULL AND event_title IS NOT NULL)"""

REJECTED_MEDALS = f"""
WITH {WINS_CTE},
flagged AS (
    SELECT medal_id,
           NOT EXISTS (SELECT 1 FROM countries c WHERE c.country_name = m.country_name) AS no_country,
           coalesce(athlete_full_name LIKE '- %', true) AS no_athlete,
           discipline_title IS NULL OR event_title IS NULL AS no_event,
           NOT EXISTS (SELECT 1 FROM games WHERE game_slug = slug_game) AS no_games,
           medal_type IS NULL AS no_medal_type,
           CASE WHEN regexp_full_match(right(slug_game, 4), '[0-9]{{4}}')
                THEN right(slug_game, 4)::INTEGER END AS slug_year
    FROM medal_results m)
SELECT * FROM flagged WHERE no_country OR no_athlete OR no_event OR no_games OR no_medal_type"""

MEDAL_FACT = f"""
WITH {WINS_CTE},
times AS (
    SELECT row_number() OVER (ORDER BY game_year, game_season NULLS LAST) AS time_id, *
    FROM (SELECT DISTINCT game_year, game_season FROM games)),
hosts AS (SELECT row_number() OVER (ORDER BY game_slug) AS host_id, game_slug FROM games)
SELECT row_number() OVER (ORDER BY medal_id) AS medal_win_id, medal_id,
       country_id, athlete_id, event_id, time_id, host_id, medal_type
FROM wins w
JOIN ({COUNTRY_DIMENSION}) c ON c.country_name = w.country_name
JOIN ({ATHLETE_DIMENSION}) a ON a.gender = w.gender AND a.full_name = w.athlete_full_name
JOIN ({EVENT_DIMENSION}) e ON e.discipline_title = w.discipline_title AND e.event_title = w.event_title
JOIN times t ON t.game_year = w.game_year AND t.game_season IS NOT DISTINCT FROM w.game_season
JOIN hosts h ON h.game_slug = w.game_slug"""

MEDAL_FACT_AFTER_TWO_LOADS = f"""
WITH {WINS_CTE},
loaded AS (SELECT *, CASE WHEN game_year < 2000 THEN 1 ELSE 2 END AS load_no FROM wins),
firsts AS (
    SELECT *, min(load_no) OVER (PARTITION BY gender, athlete_full_name) AS athlete_load,
              min(load_no) OVER (PARTITION BY discipline_title, event_title) AS event_load
    FROM loaded)
SELECT medal_id,
       dense_rank() OVER (ORDER BY athlete_load, gender, athlete_full_name) AS athlete_id,
       dense_rank() OVER (ORDER BY event_load, discipline_title, event_title) AS event_id, load_no
FROM firsts"""

WIDE_WINS = f"""
WITH {WINS_CTE}
SELECT medal_id, medal_type, country_name, athlete_full_name, gender, discipline_title, event_title,
       game_year, game_season, game_location
FROM wins"""

TOP_DISCIPLINE_PER_REGION = f"""
WITH {WINS_CTE}
SELECT region, first(discipline_title ORDER BY n DESC, discipline_title) AS top_discipline,
       sum(n)::BIGINT AS total_medals
FROM (SELECT region, discipline_title, count(*) AS n FROM wins GROUP BY ALL) GROUP BY region"""

TOP_COUNTRY_PER_DISCIPLINE = f"""
WITH {WINS_CTE}
SELECT discipline_title, first(country_name ORDER BY n DESC, country_name) AS top_country,
       max(n) AS top_medals, sum(n)::BIGINT AS total_medals
FROM (SELECT discipline_title, country_name, count(*) AS n FROM wins GROUP BY ALL) GROUP BY discipline_title"""

LEVEL_MEMBERS = f"WITH {WINS_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{hierarchy}' AS hierarchy, {depth} AS level_no, '{levels[depth - 1]}' AS level_name,
           count(*) AS members
    FROM (SELECT DISTINCT {", ".join(levels[:depth])} FROM wins)"""
    for hierarchy, *levels in (
        ("Athlete", "gender", "athlete_full_name"),
        ("Country", "region", "country_name"),
        ("Event", "discipline_title", "event_title"),
        ("Time", "game_season", "game_year"),
        ("Host", "game_slug", "game_location"),
    )
    for depth in (1, 2)
)

MEDAL_SUBTOTALS = f"""
WITH {WINS_CTE}
SELECT (2 - grouping(region) - grouping(country_name))::INTEGER AS country_depth,
       (2 - grouping(game_season) - grouping(game_year))::INTEGER AS time_depth,
       (1 - grouping(discipline_title))::INTEGER AS event_depth,
       region, country_name, game_season, game_year, discipline_title,
       count(*) AS total_medals, count(DISTINCT athlete_full_name) AS athlete_names,
       count(DISTINCT event) AS event_count, count(DISTINCT medal_type) AS medal_types
FROM (SELECT *, [discipline_title, event_title] AS event FROM wins)
GROUP BY ROLLUP (region, country_name), ROLLUP (game_season, game_year), ROLLUP (discipline_title)
HAVING count(*) > 0"""

SCOPED_MEASURES = f"""
WITH {WINS_CTE}
SELECT region, game_season, count(*) AS total_medals, count(DISTINCT athlete_full_name) AS athlete_names,
       count(DISTINCT [discipline_title, athlete_full_name]) AS names_by_discipline,
       count(DISTINCT tally) AS distinct_tallies
FROM (SELECT *, count(*) OVER (PARTITION BY game_season, country_name) AS tally FROM wins)
GROUP BY region, game_season"""

EXACT_ATHLETE_NAMES = f"""
WITH {WINS_CTE}
SELECT ['both', 'country', 'discipline', 'total'][grouping(country_name, discipline_title) + 1] AS grain,
       country_name, discipline_title, count(*) AS total_medals,
       count(DISTINCT athlete_full_name) AS athlete_names
FROM wins GROUP BY CUBE (country_name, discipline_title) HAVING count(*) > 0"""

COUNTRIES_IN_DISCIPLINE = f"""
WITH {WINS_CTE}
SELECT country_name, count(*) AS total_medals, count(*) = max(count(*)) OVER () AS is_leader
FROM wins WHERE discipline_title = 'Wrestling' GROUP BY country_name"""

DISCIPLINES_IN_REGION = f"""
WITH {WINS_CTE}
SELECT discipline_title, count(*) AS total_medals, count(*) = max(count(*)) OVER () AS is_leader
FROM wins WHERE region = 'Asia' GROUP BY discipline_title"""

LATEST_GENDER_SPLIT = f"""
WITH {WINS_CTE}
SELECT discipline_title, game_year, gender, count(*) AS total_medals
FROM wins WHERE discipline_title IN ('Swimming', 'Boxing') GROUP BY 1, 2, 3
QUALIFY dense_rank() OVER (PARTITION BY discipline_title ORDER BY game_year DESC) <= 3"""

REGION_TREND = f"""
WITH {WINS_CTE}
SELECT game_year, country_name, count(*) AS total_medals
FROM wins WHERE region = 'North America' AND discipline_title = 'Diving'
GROUP BY GROUPING SETS ((game_year), (game_year, country_name))"""

HOSTING_IMPACT = f"""
WITH {WINS_CTE},
pairs AS (
    SELECT game_slug, country_name, game_year, game_location, count(*) AS tally,
           (sum(count(*)) OVER (PARTITION BY country_name))::BIGINT AS overall_tally
    FROM wins GROUP BY 1, 2, 3, 4),
rankings AS (
    SELECT 'all' AS ranking, * FROM pairs
    UNION ALL SELECT 'hosts', * FROM pairs WHERE game_location = country_name)
SELECT ranking, game_slug, country_name, game_year, tally, overall_tally,
       2 * tally - overall_tally AS difference
FROM rankings QUALIFY rank() OVER (PARTITION BY ranking ORDER BY difference DESC) <= 5"""

REGIONAL_HOSTING_IMPACT = f"""
WITH {WINS_CTE}
SELECT region, count(*) FILTER (country_name = game_location) AS host_year_medals,
       count(*) FILTER (country_name <> game_location) AS other_years_medals,
       abs(host_year_medals - other_years_medals) AS difference
FROM wins GROUP BY region"""

MOST_VERSATILE_ATHLETE = f"""
WITH {WINS_CTE}
SELECT gender, athlete_full_name, count(DISTINCT [discipline_title, event_title]) AS event_count
FROM wins WHERE gender <> 'Team Event' GROUP BY 1, 2 ORDER BY 3 DESC, 1, 2 LIMIT 1"""

EVENT_GENDER_DIVERSITY = f"""
WITH {WINS_CTE}
SELECT discipline_title, event_title, count(DISTINCT gender) AS genders,
       count(DISTINCT [gender, athlete_full_name]) AS athletes,
       genders = max(genders) OVER () AS is_most_diverse
FROM wins GROUP BY 1, 2"""

REGION_LEADERS = f"""
WITH {WINS_CTE}
SELECT region, country_name, count(*) AS country_medals,
       (sum(count(*)) OVER (PARTITION BY region))::BIGINT AS region_medals,
       (rank() OVER (PARTITION BY region ORDER BY count(*) DESC))::INTEGER AS region_rank
FROM wins GROUP BY 1, 2"""

MEDAL_TABLE = """
WITH listed AS (SELECT country_name, min(region) AS region FROM country_sources WHERE source_name = 'list' GROUP BY 1),
named AS (SELECT *, coalesce(athlete_full_name, 'Team Event') AS athlete FROM medal_results)
SELECT game_slug, country_name, game_year, region, count(*) AS total_medals,
       count(*) FILTER (medal_type = 'GOLD') AS gold, count(*) FILTER (medal_type = 'SILVER') AS silver,
       count(*) FILTER (medal_type = 'BRONZE') AS bronze,
       count(*) FILTER (athlete = 'Team Event') AS placeholder_medals,
       rank() OVER (PARTITION BY game_slug ORDER BY count(*) DESC)::INTEGER AS place
FROM named JOIN listed USING (country_name)
JOIN (SELECT DISTINCT game_slug, game_year FROM games_hosts) ON game_slug = slug_game
WHERE NOT starts_with(athlete, '- ') AND discipline_title IS NOT NULL AND event_title IS NOT NULL
      AND medal_type IS NOT NULL
GROUP BY game_slug, country_name, game_year, region"""
