"""Audit ticket fares against other fares on the same route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, unix_date

from viatica.functions.measures import null_to_zero, ratio
from viatica.jobs import job
from viatica.operators.joins import salted_join
from viatica.operators.quantiles import exact_quantiles
from viatica.plans.dataset import TravelData
from viatica.plans.gold.fares import routed_fares
from viatica.runtime import materialize
from viatica.travel import ROUTE_COLUMNS


@job
def fare_outliers(
    spark: SparkSession, source: str, times_median: int = 3, min_tickets: int = 5
) -> DataFrame:
    """Flag fares above ``times_median`` times the exact route median, on routes with at least ``min_tickets``."""
    tickets = materialize(routed_fares(TravelData(spark, source)), "tickets")
    route_medians = (
        exact_quantiles(tickets, ROUTE_COLUMNS, "valor_passagem", median=0.5)
        .filter(col("size") >= min_tickets)
        .selectExpr(
            *ROUTE_COLUMNS,
            "size AS route_tickets",
            "median.interpolated AS median_fare",
        )
    )
    # The median has at most three decimal places. Compare as decimal so a fare equal to the threshold is never flagged.
    threshold = col("median_fare").cast("decimal(11,3)") * times_median
    return (
        salted_join(tickets, route_medians, ROUTE_COLUMNS, nulls_match=True)
        .filter(col("valor_passagem") > threshold)
        .withColumn("ratio", ratio("valor_passagem", "median_fare"))
    )


@job
def fare_trailing_benchmark(
    spark: SparkSession, source: str, days: int = 30
) -> DataFrame:
    """Compare each ticket with the fares on its route in the ``days`` days before its issue date.

    Fares are pre-aggregated by route and day, so high-volume routes do not skew the sliding window.
    """
    tickets = materialize(
        routed_fares(TravelData(spark, source)).filter(isnotnull("data_emissao")),
        "tickets",
    )
    trailing_window = (
        Window.partitionBy(*ROUTE_COLUMNS)
        .orderBy(unix_date("data_emissao"))
        .rangeBetween(-days, -1)
    )
    route_day_keys = [*ROUTE_COLUMNS, "data_emissao"]
    benchmarks = (
        tickets.groupBy(*route_day_keys)
        .agg(
            count("*").alias("sold"),
            F.min("valor_passagem").alias("lowest"),
            F.sum("valor_passagem").alias("total"),
        )
        .select(
            *route_day_keys,
            null_to_zero(F.sum("sold").over(trailing_window)).alias("earlier_tickets"),
            F.min("lowest").over(trailing_window).alias("earlier_min"),
            ratio(
                F.sum("total").over(trailing_window),
                F.sum("sold").over(trailing_window),
            ).alias("earlier_mean"),
        )
    )
    benchmarked_tickets = salted_join(
        tickets, benchmarks, route_day_keys, nulls_match=True
    )
    return benchmarked_tickets.withColumn(
        "ratio", ratio("valor_passagem", "earlier_mean")
    )
