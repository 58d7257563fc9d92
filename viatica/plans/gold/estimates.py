"""Approximate aggregations using mergeable sketches, which shuffle fixed-size state per group instead of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    struct,
    to_json,
)

from viatica.functions.measures import month_start
from viatica.jobs import job
from viatica.plans.dataset import TravelData
from viatica.travel import LEG_ENDPOINT_COLUMNS, LEGS, PAYMENTS

# 2^15 HyperLogLog registers give a standard error of about 0.6 percent.
_REGISTER_BITS = 15
_PERCENTILES = [25, 50, 75, 90, 99]
# The relative rank error is 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# A frequent-items sketch that tracks k items miscounts by at most 3.5 / k of all rows: here under 0.00035.
_TRACKED_CONNECTIONS = 10_000
_HEAVY_HITTER_THRESHOLD = 0.0015
_MERGE_GROUPS = 256


@job
def approx_distinct_travellers(spark: SparkSession, source: str) -> DataFrame:
    """Estimate distinct travellers per agency and month, with subtotals and a grand total.

    A null agency or month marks a total over that dimension. Totals merge the group sketches to avoid double counting.
    """
    return (
        TravelData(spark, source)
        .trips()
        .dropna(subset=["traveller", "data_inicio"])
        .groupBy("agency", month_start("data_inicio").alias("start_month"))
        .agg(
            count("*").alias("trips"),
            hll_sketch_agg("traveller", _REGISTER_BITS).alias("sketch"),
        )
        .cube("agency", "start_month")
        .agg(
            F.sum("trips").alias("trips"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("travellers"),
        )
    )


@job
def approx_payment_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate five payment amount percentiles per agency and payment kind. Each estimate is an observed amount."""
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    return (
        TravelData(spark, source)
        .details(PAYMENTS, "agency")
        .filter(isnotnull("valor"))
        .groupBy("agency", "tipo_pagamento")
        .agg(
            count("*").alias("payments"),
            percentile_approx("valor", probabilities, _QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        .select("*", posexplode(lit(_PERCENTILES)).alias("index", "percentile"))
        .select(
            "agency",
            "tipo_pagamento",
            "percentile",
            "payments",
            get("estimates", "index").alias("estimate"),
        )
    )


@job
def approx_heavy_connections(spark: SparkSession, source: str) -> DataFrame:
    """Find the most frequent origin-destination pairs, with approximate counts.

    Pairs with at least 0.2 percent of all legs are always included, and those with under 0.1 percent never are.
    """
    legs = (
        TravelData(spark, source)
        .details(LEGS)
        .dropna(subset=["origem_cidade", "destino_cidade"])
        .select(*LEG_ENDPOINT_COLUMNS)
    )
    # Merge in two stages so the final task receives a bounded number of sketches, regardless of the partition count.
    merge_group = spark_partition_id() % _MERGE_GROUPS
    return (
        legs.select(
            merge_group.alias("group"), to_json(struct("*")).alias("connection")
        )
        .groupBy("group")
        .agg(
            count("*").alias("legs"),
            expr(
                f"approx_top_k_accumulate(connection, {_TRACKED_CONNECTIONS}) AS sketch"
            ),
        )
        .groupBy(lit("all"))
        .agg(
            F.sum("legs").alias("total_legs"),
            expr(f"approx_top_k_combine(sketch, {_TRACKED_CONNECTIONS}) AS sketch"),
        )
        .selectExpr(
            "total_legs",
            f"inline(approx_top_k_estimate(sketch, {_TRACKED_CONNECTIONS}))",
        )
        .filter(col("count") >= _HEAVY_HITTER_THRESHOLD * col("total_legs"))
        .withColumn("ends", from_json("item", legs.schema))
        .selectExpr("ends.*", "count AS legs", "total_legs")
    )
