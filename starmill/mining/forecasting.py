"""Monthly forecasts for many time series at once, fitted using aggregations."""

from collections.abc import Mapping
from statistics import fmean, pvariance

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit

MONTHS_PER_YEAR = 12

# Shrinkage strength: a series with this many units weights its own growth rate and the pooled rate equally.
POOLING_UNITS = 500


def forecast_monthly(
    history: DataFrame, series_col: str, first_month: int, horizon: int
) -> DataFrame:
    """Return ``series_col``, ``month`` and ``forecast`` for ``horizon`` months starting at ``first_month``.

    ``history`` has one row of ``series_col``, ``month`` (year * 12 + month - 1) and ``quantity`` per series
    and month with sales; only months before ``first_month`` are used. A forecast is the product of the series'
    monthly mean, a linear growth factor and a seasonal index. Sparse series are noisy, so all series share
    the same seasonal indices, and each growth rate is shrunk towards the pooled rate.
    """
    month = col("month")
    history = history.where(month < first_month)
    monthly_totals = dict(
        history.groupBy(month).agg(F.sum("quantity").cast("double")).collect()
    )
    months = range(min(monthly_totals, default=first_month - 1), first_month)
    mean_month = fmean(months)
    month_variance = pvariance(months) or 1
    pooled_growth, seasonal_indices = _fit_trend_and_seasonality(monthly_totals, months)

    # Months without sales contribute zero to these sums, so there is no need to fill in missing months.
    total_units = greatest(F.sum("quantity"), lit(0))
    scaled_slope = F.sum(col("quantity") * (month - mean_month)) / month_variance
    coefficients = history.groupBy(series_col).agg(
        (total_units / len(months)).alias("level"),
        (
            (scaled_slope + pooled_growth * POOLING_UNITS)
            / (total_units + POOLING_UNITS)
        ).alias("growth"),
    )
    forecast_grid = coefficients.withColumn(
        "month", explode(lit(list(range(first_month, first_month + horizon))))
    )
    trend = col("level") * (1 + col("growth") * (month - mean_month))
    forecast = greatest(
        trend * lit(seasonal_indices)[month % MONTHS_PER_YEAR], lit(0.0)
    )
    return forecast_grid.select(series_col, "month", forecast.alias("forecast"))


def _fit_trend_and_seasonality(
    monthly_totals: Mapping[int, float], months: range
) -> tuple[float, list[float]]:
    """Return the least-squares slope relative to the mean, and each calendar month's ratio of actual to trend."""
    mean_month = fmean(months)
    total_units = sum(monthly_totals.values())
    scaled_slope = sum(
        total * (month - mean_month) for month, total in monthly_totals.items()
    ) / (pvariance(months) or 1)
    growth = scaled_slope / total_units if total_units > 0 else 0.0
    seasonal_indices = []
    for calendar_month in range(MONTHS_PER_YEAR):
        matching_months = [
            month for month in months if month % MONTHS_PER_YEAR == calendar_month
        ]
        expected = sum(
            total_units / len(months) * (1 + growth * (month - mean_month))
            for month in matching_months
        )
        actual = sum(monthly_totals.get(month, 0.0) for month in matching_months)
        seasonal_indices.append(max(actual, 0.0) / expected if expected > 0 else 1.0)
    return growth, seasonal_indices
