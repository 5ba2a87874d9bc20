"""Predictive models trained on the mining views and evaluated on holdout data."""

import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmill.mining.forecasting import MONTHS_PER_YEAR, forecast_monthly
from starmill.mining.propensity import fit_propensity, with_score
from starmill.plans.sales.mining_views import (
    aggregate_monthly_bike_sales,
    label_online_buyers,
)
from starmill.scratch import materialize
from starmill.sources.tables import Sources
from starmill.sources.warehouse import Warehouse

BUYER_MODEL_PATH = "models/bike_buyer"

# Features are centered near 0 for a typical customer, because missing values are imputed as 0.
BUYER_NUMERIC_FEATURES = {
    "generation": "(year(birthdate) - 1970) / 10",
    "income": "ln(if(yearlyincome < 1000, 1000, yearlyincome) / 50000)",
    "children": "totalchildren - 1",
    "cars": "numbercarsowned - 1",
}
BUYER_CATEGORICAL_FEATURES = (
    "gender",
    "maritalstatus",
    "education",
    "occupation",
    "houseownerflag",
    "commutedistance",
    "territoryid",
)


def bike_buyer_model(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    hold_out_every: int = 5,
    hashed_features: int = 1 << 12,
    max_iterations: int = 100,
) -> DataFrame:
    """Train and save a bike purchase propensity model on customer attributes, then score all online customers.

    Customers flagged ``is_holdout`` are excluded from training, so their scores measure out-of-sample
    performance. ``hashed_features`` and ``max_iterations`` are passed to ``fit_propensity``.
    """
    buyers_df = label_online_buyers(Sources(spark, data_dir)).select(
        "customerid",
        "bikebuyer",
        (col("customerid") % hold_out_every == 0).alias("is_holdout"),
        "birthdate",
        "yearlyincome",
        "totalchildren",
        "numbercarsowned",
        *BUYER_CATEGORICAL_FEATURES,
    )
    buyers_df = materialize(buyers_df)
    train_df = buyers_df.where("NOT is_holdout")
    model = fit_propensity(
        train_df,
        "bikebuyer",
        BUYER_NUMERIC_FEATURES,
        BUYER_CATEGORICAL_FEATURES,
        hashed_features,
        max_iterations,
    )
    warehouse = Warehouse(spark, warehouse_dir)
    with warehouse.load():
        model.save(warehouse.new_folder(BUYER_MODEL_PATH))
    return with_score(model, buyers_df).select(
        "customerid", "bikebuyer", "is_holdout", "score"
    )


def score_prospects(persons_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add a ``score`` for each person, existing buyer or not, using the model saved by ``bike_buyer_model``."""
    (model_dir,) = warehouse.folders(BUYER_MODEL_PATH)
    return with_score(PipelineModel.load(model_dir), persons_df)


def model_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    start: datetime.date = datetime.date(2014, 7, 1),
    months: int = 6,
) -> DataFrame:
    """Forecast monthly unit sales per model code and region from ``start``, alongside the actuals."""
    history_df = aggregate_monthly_bike_sales(
        Sources(spark, data_dir), tracked_by="modelname"
    ).selectExpr(
        "modelregion",
        f"calendaryear * {MONTHS_PER_YEAR} + calendarmonth - 1 AS month",
        "quantity",
    )
    history_df = materialize(history_df)
    forecasts_df = forecast_monthly(
        history_df,
        "modelregion",
        start.year * MONTHS_PER_YEAR + start.month - 1,
        months,
    )
    return forecasts_df.join(history_df, ["modelregion", "month"], "left").selectExpr(
        "modelregion",
        f"CAST(month DIV {MONTHS_PER_YEAR} * 100 + month % {MONTHS_PER_YEAR} + 1 AS int) AS timeindex",
        "zeroifnull(quantity) AS actual",
        "forecast",
    )
