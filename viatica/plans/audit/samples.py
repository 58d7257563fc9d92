"""Deterministic trip samples that are independent of input order and partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, xxhash64

from viatica.functions.measures import to_money, ratio
from viatica.jobs import job
from viatica.operators.windows import group_sum, with_window_columns, running_sum
from viatica.plans.dataset import TravelData

_OUTPUT_COLUMNS = ["id_viagem", "agency", "valor_total"]


@job
def monetary_unit_sample(
    spark: SparkSession, source: str, first_point: int = 25_000, interval: int = 50_000
) -> DataFrame:
    """Sample trips with probability proportional to cost.

    Costs are accumulated in trip id order. A trip gets one hit per sampling point in its range of the running total.
    """
    if not 0 < first_point <= interval:
        raise ValueError("the first point must lie within the first interval")

    def build_point_count_sql(total_sql: str) -> str:
        return f"(({total_sql} + {interval - first_point}) DIV {interval})"

    trips = (
        TravelData(spark, source)
        .trips()
        .filter("valor_total > 0")
        .select(*_OUTPUT_COLUMNS)
    )
    hits = expr(
        f"{build_point_count_sql('so_far')} - {build_point_count_sql('so_far - valor_total')}"
    )
    return (
        with_window_columns(trips, [], ["id_viagem"], so_far=running_sum("valor_total"))
        .select(
            *_OUTPUT_COLUMNS,
            to_money("so_far").alias("running_total"),
            hits.alias("hits"),
        )
        .filter("hits > 0")
    )


@job
def stratified_trip_sample(
    spark: SparkSession, source: str, one_in: int = 50, seed: int = 0
) -> DataFrame:
    """Sample one in ``one_in`` trips per agency, rounded up, with weights that sum to the agency's trip count.

    Trips are ordered by a seeded hash of their id, and the first rows of each agency are selected.
    """
    trips = TravelData(spark, source).trips().select(*_OUTPUT_COLUMNS)
    hash_order = [xxhash64(lit(seed), "id_viagem"), "id_viagem"]
    ranked = with_window_columns(
        trips,
        ["agency"],
        hash_order,
        rank=running_sum(lit(1)),
        stratum_trips=group_sum(lit(1)),
    )
    sample_size = expr(f"(stratum_trips + {one_in - 1}) DIV {one_in}")
    weight = ratio("stratum_trips", sample_size).alias("weight")
    return ranked.filter(col("rank") <= sample_size).select(
        *_OUTPUT_COLUMNS, "stratum_trips", weight
    )
