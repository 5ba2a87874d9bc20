"""DuckDB reference queries that compute the currency jobs' results from the source tables."""

RATES_WITH_CURRENCY = """
WITH currencies AS (
    SELECT row_number() OVER (ORDER BY min(tocurrencyname), tocurrencycode) AS currencykey,
           tocurrencycode AS currencyalternatekey, min(tocurrencyname) AS currencyname
    FROM currency_rates WHERE tocurrencyname IS NOT NULL GROUP BY tocurrencycode)
SELECT DISTINCT currencyrateid, currencykey, currencyalternatekey, currencyname,
       strftime(currencyratedate, '%Y%m%d')::INTEGER AS datekey, averagerate, endofdayrate, currencyratedate
FROM currency_rates JOIN currencies ON tocurrencycode = currencyalternatekey"""

CURRENT_QUOTES = """
SELECT fromcurrencycode, tocurrencycode, currencyratedate, currencyrateid, averagerate, endofdayrate,
       modifieddate
FROM currency_rates
QUALIFY row_number() OVER (PARTITION BY fromcurrencycode, tocurrencycode, currencyratedate
                           ORDER BY modifieddate DESC, currencyrateid DESC) = 1"""
