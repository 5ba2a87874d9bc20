"""DuckDB reference queries over the source tables, giving each streaming job's result once all data is loaded."""

from starmill.plans.medals.sql import WINS_CTE
from starmill.plans.sales.sql import SALES_REASONS_AFTER_TWO_LOADS

SALES_REASONS = f"SELECT * EXCLUDE (load_no) FROM ({SALES_REASONS_AFTER_TWO_LOADS})"

CLOSING_RATES = """
SELECT fromcurrencycode, tocurrencycode, strftime(currencyratedate, '%Y%m%d')::INTEGER AS datekey,
       currencyrateid, averagerate, endofdayrate, count(*) OVER same_day AS quotes
FROM (SELECT DISTINCT * FROM currency_rates)
WINDOW same_day AS (PARTITION BY fromcurrencycode, tocurrencycode, currencyratedate::DATE)
QUALIFY row_number() OVER (same_day ORDER BY currencyratedate DESC, modifieddate DESC, currencyrateid DESC) = 1"""

# Surrogate keys depend on arrival order; this query assumes all results arrive in a single batch.
ATHLETE_CAREERS = f"""
WITH {WINS_CTE}
SELECT row_number() OVER (ORDER BY gender, athlete_full_name) AS athlete_id, gender, athlete_full_name,
       count(*) AS total_medals, min(game_year) AS first_year, max(game_year) AS last_year
FROM wins GROUP BY gender, athlete_full_name"""
