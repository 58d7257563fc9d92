"""Gold reports on ticket fares. Only positive fares are included, and fees are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, when

from viatica.functions.measures import money_sum, ratio
from viatica.jobs import job
from viatica.operators.quantiles import exact_quantiles
from viatica.plans.dataset import TravelData
from viatica.travel import ROUTE_COLUMNS, TICKETS, has_route, is_urgent

# Maps each booking lead time bucket to its inclusive upper bound in days.
_LEAD_TIME_BUCKETS = {
    "after_start": -1,
    "0-2": 2,
    "3-6": 6,
    "7-14": 14,
    "15-29": 29,
    "30+": float("inf"),
}


def routed_fares(data: TravelData) -> DataFrame:
    """Return the trip id, route, issue date and fare of each ticket with a route and a positive fare."""
    tickets = data.details(TICKETS).filter(has_route() & (col("valor_passagem") > 0))
    return tickets.select("id_viagem", *ROUTE_COLUMNS, "data_emissao", "valor_passagem")


@job
def gold_route_fares(spark: SparkSession, source: str) -> DataFrame:
    """Compute the exact minimum, median, 90th percentile and maximum fare per route."""
    tickets = routed_fares(TravelData(spark, source))
    return exact_quantiles(
        tickets, ROUTE_COLUMNS, "valor_passagem", median=0.5, p90=0.9
    ).selectExpr(
        *ROUTE_COLUMNS,
        "size AS tickets",
        "minimum AS min_fare",
        "median.interpolated AS median_fare",
        "p90.interpolated AS p90_fare",
        "maximum AS max_fare",
    )


@job
def gold_booking_lead_time(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate fares by transport mode, urgency and lead time (days from ticket issue to trip start).

    ``fare_index`` is the ratio of a group's mean fare to the overall mean for its transport mode.
    """
    lead_days = datediff("data_inicio", "data_emissao")
    bucket = coalesce(
        *(
            when(lead_days <= max_days, name)
            for name, max_days in _LEAD_TIME_BUCKETS.items()
        ),
        lit("unknown"),
    )
    mode_window = Window.partitionBy("meio_transporte")
    mode_mean_fare = ratio(
        F.sum("total_fare").over(mode_window), F.sum("tickets").over(mode_window)
    )
    return (
        TravelData(spark, source)
        .details(TICKETS, "data_inicio", "viagem_urgente")
        .filter("valor_passagem > 0")
        .groupBy(
            "meio_transporte", is_urgent().alias("urgent"), bucket.alias("lead_band")
        )
        .agg(
            count("*").alias("tickets"), money_sum("valor_passagem").alias("total_fare")
        )
        .withColumn("mean_fare", ratio("total_fare", "tickets"))
        .withColumn("fare_index", col("mean_fare") / mode_mean_fare)
    )
