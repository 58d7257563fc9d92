"""Trip demand forecasting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    when,
)

from viatica.functions.measures import null_to_zero
from viatica.jobs import job
from viatica.plans.dataset import TravelData
from viatica.plans.models.results import publish_predictions
from viatica.runtime import materialize
from viatica.sinks.warehouse import Warehouse

DEMAND_FORECAST = "demand_forecast"

_HALF_LIFE_DAYS = 56
# Shrinkage prior: at this many trips, an agency's own weekday factor has the same weight as the global factor.
_PRIOR_TRIPS = 500


def _estimate_weekday_rates(history: DataFrame, train_days: int) -> DataFrame:
    """Estimate expected trips per ``agency`` and ``weekday`` from the ``trips`` counts on days 0 to train_days - 1."""
    decay = 0.5 ** (1 / _HALF_LIFE_DAYS)
    weighted_days = [
        sum(decay ** (train_days - day) for day in range(weekday, train_days, 7))
        for weekday in range(7)
    ]
    weighted_trips = col("trips") * F.pow(lit(decay), train_days - col("day"))
    by_weekday = array(
        *(
            null_to_zero(F.sum(when(col("day") % 7 == weekday, weighted_trips)))
            for weekday in range(7)
        )
    )

    observed = col("observed")
    expected = col("level") * get(lit(weighted_days), "weekday")
    weekday_window = Window.partitionBy("weekday")
    global_factor = F.sum(observed).over(weekday_window) / F.sum(expected).over(
        weekday_window
    )
    weekday_factor = (observed + _PRIOR_TRIPS * global_factor) / (
        expected + _PRIOR_TRIPS
    )
    return (
        history.groupBy("agency")
        .agg(
            (F.sum(weighted_trips) / sum(weighted_days)).alias("level"),
            by_weekday.alias("by_weekday"),
        )
        .select(
            "agency", "level", posexplode("by_weekday").alias("weekday", "observed")
        )
        .select(
            "agency", "weekday", (col("level") * weekday_factor).alias("forecast_trips")
        )
    )


@job
def trip_demand_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    train_from: str = "2025-01-01",
    forecast_from: str = "2025-06-01",
    horizon: int = 30,
) -> DataFrame:
    """Forecast daily trip starts per agency and return them alongside the actual counts.

    The forecast is the agency's level times a weekday factor, both exponentially weighted towards recent days.
    ``demand_forecast_metrics`` holds the sum of squared errors for the model and a per-agency daily mean baseline.
    """
    start_date = date.fromisoformat(train_from)
    train_days = (date.fromisoformat(forecast_from) - start_date).days
    if train_days < 7:
        raise ValueError("the training period must hold every weekday")
    daily_counts = (
        TravelData(spark, source)
        .trips()
        .groupBy("agency", datediff("data_inicio", lit(start_date)).alias("day"))
        .agg(count("*").alias("trips"))
        .filter(col("day").between(0, train_days + horizon - 1))
    )
    daily_counts = materialize(daily_counts, "daily")
    history = daily_counts.filter(col("day") < train_days)
    forecast = (
        _estimate_weekday_rates(history, train_days)
        .withColumn(
            "day", explode(sequence(lit(train_days), lit(train_days + horizon - 1)))
        )
        .filter("day % 7 = weekday")
        .join(daily_counts, ["agency", "day"], "left")
        .select(
            "agency",
            date_add(lit(start_date), "day").alias("travel_day"),
            null_to_zero("trips").alias("actual_trips"),
            "forecast_trips",
        )
    )

    def evaluate(predictions_df: DataFrame) -> DataFrame:
        agency_means = history.groupBy("agency").agg(
            (F.sum("trips") / train_days).alias("daily_mean")
        )
        return predictions_df.join(agency_means, "agency").selectExpr(
            "sum(pow(forecast_trips - actual_trips, 2)) AS model_error",
            "sum(pow(daily_mean - actual_trips, 2)) AS baseline_error",
        )

    return publish_predictions(
        Warehouse(spark, target), DEMAND_FORECAST, forecast, evaluate
    )
