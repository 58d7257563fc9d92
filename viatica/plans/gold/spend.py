"""Gold reports on agency and traveller spend. Trips are included regardless of status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    months_between,
    sequence,
    when,
)

from viatica.functions.measures import (
    MONEY_TYPE,
    to_money,
    money_sum,
    month_start,
    null_to_zero,
    ratio,
)
from viatica.jobs import job
from viatica.operators.intervals import daily_totals
from viatica.operators.relational import top_per_group, union_all
from viatica.operators.windows import group_sum, with_window_columns, running_sum
from viatica.plans.dataset import TravelData
from viatica.sinks.warehouse import Warehouse
from viatica.travel import is_urgent

AGENCY_SPEND = "gold_agency_spend"


def trip_aggregations() -> list[Column]:
    """Return the aggregate expressions for ``trips``, ``total_spend`` and ``total_days``."""
    return [
        count("*").alias("trips"),
        money_sum("valor_total").alias("total_spend"),
        null_to_zero(F.sum("duracao_dias")).alias("total_days"),
    ]


@job
def gold_agency_spend(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish a ranking of agencies by spend, with their trips, days, urgent trips and share of total spend."""
    trips = TravelData(spark, source).trips()
    agency_totals = trips.groupBy("agency").agg(
        *trip_aggregations(), count_if(is_urgent()).alias("urgent_trips")
    )
    # Unpartitioned windows are safe here: there is one row per agency, regardless of trip volume.
    ranking = agency_totals.select(
        "agency",
        "trips",
        "total_spend",
        ratio("total_spend", "trips").alias("mean_spend"),
        "total_days",
        "urgent_trips",
        ratio("total_spend", F.sum("total_spend").over(Window.partitionBy())).alias(
            "spend_share"
        ),
        F.rank().over(Window.orderBy(desc("total_spend"))).alias("spend_rank"),
    )
    return Warehouse(spark, target).publish(AGENCY_SPEND, ranking)


@job
def gold_monthly_spend(spark: SparkSession, source: str) -> DataFrame:
    """Compute each agency's spend by departure month, with a running total and month-over-month change.

    Months without trips between an agency's first and last month are filled with zeros.
    """
    month_window = Window.partitionBy("agency").orderBy("start_month")
    months_to_next = months_between(
        lead("start_month").over(month_window), "start_month"
    ).cast("int")
    has_trips = col("offset") == 0
    return (
        TravelData(spark, source)
        .trips()
        .filter(isnotnull("data_inicio"))
        .groupBy("agency", month_start("data_inicio").alias("start_month"))
        .agg(count("*").alias("trips"), F.sum("valor_total").alias("spend"))
        .withColumn("months", coalesce(months_to_next, lit(1)))
        .withColumn("offset", explode(sequence(lit(0), col("months") - 1)))
        .select(
            "agency",
            add_months("start_month", "offset").alias("start_month"),
            null_to_zero(when(has_trips, col("trips"))).alias("trips"),
            to_money(when(has_trips, col("spend"))).alias("spend"),
        )
        .withColumns(
            {
                "running_spend": F.sum("spend").over(month_window).cast(MONEY_TYPE),
                "spend_change": (col("spend") - lag("spend").over(month_window)).cast(
                    MONEY_TYPE
                ),
            }
        )
    )


def _aggregate_by_traveller(spark: SparkSession, source: str) -> DataFrame:
    trips_with_traveller = (
        TravelData(spark, source).trips().filter(isnotnull("traveller"))
    )
    return trips_with_traveller.groupBy("agency", "traveller").agg(*trip_aggregations())


@job
def gold_top_travellers(spark: SparkSession, source: str, size: int = 10) -> DataFrame:
    """List each agency's top travellers by spend, excluding those with missing or redacted names."""
    top = top_per_group(
        _aggregate_by_traveller(spark, source),
        ["agency"],
        [desc("total_spend"), "traveller"],
        size,
    )
    return top.select(
        "agency", "position", "traveller", "trips", "total_spend", "total_days"
    )


@job
def gold_spend_concentration(spark: SparkSession, source: str) -> DataFrame:
    """Measure each agency's spend concentration across travellers with positive spend.

    Returns the top decile's share, the fewest travellers accounting for half of spend, and the Gini coefficient.
    Gini uses ranks to avoid a self-join: the r-th largest of n totals is above n - r others and below r - 1.
    """
    spend = col("spend")
    rank = col("rank")
    traveller_count = col("travellers")
    ranked = with_window_columns(
        _aggregate_by_traveller(spark, source)
        .selectExpr("agency", "total_spend AS spend")
        .filter(spend > 0),
        ["agency"],
        [spend.desc()],
        rank=running_sum(lit(1)),
        so_far=running_sum(spend),
        travellers=group_sum(lit(1)),
        overall=group_sum(spend),
    )
    return ranked.groupBy("agency").agg(
        count("*").alias("travellers"),
        money_sum(spend).alias("total_spend"),
        ratio(
            F.sum(when((rank - 1) * 10 < traveller_count, spend)), F.sum(spend)
        ).alias("top_tenth_share"),
        F.min(when(col("so_far") * 2 >= col("overall"), rank)).alias(
            "travellers_for_half"
        ),
        ratio(
            F.sum((traveller_count + 1 - 2 * rank) * spend),
            F.sum(traveller_count * spend),
        ).alias("gini"),
    )


@job
def gold_extreme_trips(spark: SparkSession, source: str, size: int = 100) -> DataFrame:
    """List the top trips by cost and by duration, with their cost per day."""
    output_columns = ["id_viagem", "agency", "destinos", "duracao_dias", "valor_total"]
    trips = TravelData(spark, source).trips().select(*output_columns)
    days = col("duracao_dias")
    order_by = [desc("measure"), "id_viagem"]
    top_trips = union_all(
        trips.withColumns({"ranking": lit(ranking), "measure": col(measure)})
        .orderBy(*order_by)
        .limit(size)
        for ranking, measure in {
            "cost": "valor_total",
            "duration": "duracao_dias",
        }.items()
    )
    return top_per_group(
        top_trips.filter(isnotnull("measure")), ["ranking"], order_by, size
    ).select(
        "ranking",
        "position",
        *output_columns,
        when(days > 0, ratio("valor_total", days)).alias("cost_per_day"),
    )


@job
def gold_trips_under_way(spark: SparkSession, source: str) -> DataFrame:
    """Count active trips per agency and day, and allocate each trip's cost evenly across its days."""
    trips = TravelData(spark, source).trips().filter("duracao_dias >= 1")
    daily_cost = (col("valor_total").cast("decimal(30,20)") / col("duracao_dias")).cast(
        "decimal(30,20)"
    )
    return daily_totals(
        trips, ["agency"], "data_inicio", "data_fim", daily_cost
    ).selectExpr(
        "agency",
        "day AS travel_day",
        "open AS trips",
        "starting AS departures",
        "ending AS arrivals",
        "double(total) AS accrued_spend",
    )
