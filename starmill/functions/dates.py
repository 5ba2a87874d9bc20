"""Date keys, fiscal periods, ages and durations."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, lit, quarter, try_make_timestamp_ntz, when

# Fiscal year N runs from July of N - 1 to June of N.
FISCAL_YEAR_OFFSET_MONTHS = 6


def date_key(moment: Column) -> Column:
    """Convert a date or timestamp to a YYYYMMDD integer key."""
    return F.year(moment) * 10000 + F.month(moment) * 100 + F.day(moment)


def date_of_key(key: Column) -> Column:
    """Convert an eight-digit YYYYMMDD integer key to a date, or null if it is not a valid date."""
    year = (key / 10000).cast("int")
    month = (key / 100).cast("int") % 100
    day = key % 100
    zero = lit(0)
    midnight = try_make_timestamp_ntz(year, month, day, zero, zero, zero)
    return when(key.between(10000101, 99991231), midnight.cast("date"))


def start_of_day(day: datetime.date) -> Column:
    """Return midnight at the start of ``day`` as a ``timestamp_ntz`` literal."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def fiscal_year(moment: Column) -> Column:
    """Return the fiscal year of a date or timestamp."""
    return F.year(add_months(moment, FISCAL_YEAR_OFFSET_MONTHS))


def fiscal_quarter(moment: Column) -> Column:
    """Return the fiscal quarter (1 to 4) of a date or timestamp."""
    return quarter(add_months(moment, FISCAL_YEAR_OFFSET_MONTHS))


def in_fiscal_year(moment: Column, year: int) -> Column:
    """Check whether ``moment`` is in fiscal ``year``, using a range filter that allows Parquet predicate pushdown."""
    start_date, next_start_date = (
        datetime.date(start_year, 13 - FISCAL_YEAR_OFFSET_MONTHS, 1)
        for start_year in (year - 1, year)
    )
    return (moment >= start_of_day(start_date)) & (
        moment < start_of_day(next_start_date)
    )


def age_on(birthdate: Column, as_of_date: datetime.date) -> Column:
    """Return the age in completed years on ``as_of_date``."""
    is_before_birthday = (
        F.month(birthdate) * 100 + F.day(birthdate)
        > as_of_date.month * 100 + as_of_date.day
    )
    return as_of_date.year - F.year(birthdate) - is_before_birthday.cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds between two ``timestamp_ntz`` values, truncated toward zero."""
    return (end - start).cast("decimal(20,6)").cast("bigint")
