"""Gold reports on trip destinations and purposes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    avg,
    col,
    count,
    desc,
    explode,
    get,
    isnotnull,
    lit,
    ln,
    monotonically_increasing_id,
    product,
)

from viatica.functions.measures import to_money, money_sum, ratio
from viatica.jobs import job
from viatica.operators.itemsets import frequent_itemsets
from viatica.operators.relational import top_per_group, union_all
from viatica.operators.subtotals import compute_subtotals
from viatica.plans.dataset import TravelData
from viatica.plans.gold.skew import find_hot_trip_keys
from viatica.runtime import materialize
from viatica.travel import LEGS, destinations, purpose_terms


@job
def gold_destination_costs(spark: SparkSession, source: str) -> DataFrame:
    """Compute trip count, mean cost, mean days and spend per destination, allocating each trip's spend equally."""
    return (
        TravelData(spark, source)
        .trips()
        .select("valor_total", "duracao_dias", destinations().alias("named"))
        .withColumn("share", ratio("valor_total", F.size("named")))
        .withColumn("destination", explode("named"))
        .groupBy("destination")
        .agg(
            count("*").alias("trips"),
            ratio(F.sum("valor_total"), count("*")).alias("mean_trip_cost"),
            avg("duracao_dias").alias("mean_days"),
            F.sum("share").alias("allocated_spend"),
        )
    )


@job
def frequent_destination_sets(
    spark: SparkSession, source: str, min_trips: int = 3, one_in: int = 5000
) -> DataFrame:
    """Find pairs and triples of destinations that frequently occur in the same trip.

    A set needs a support of at least ``min_trips`` trips and at least one in ``one_in`` trips. ``lift`` is the
    ratio of its observed support to the support expected if its destinations were independent.
    """
    baskets = (
        TravelData(spark, source)
        .trips()
        .groupBy(destinations().alias("items"))
        .agg(count("*").alias("weight"))
        .filter(F.size("items") > 0)
    )
    baskets = materialize(
        baskets.withColumn("basket", monotonically_increasing_id()), "baskets"
    )
    trip_count = baskets.agg(F.sum("weight")).first()[0] or 0
    singletons, *larger_itemsets = frequent_itemsets(
        baskets, max(min_trips, -(-trip_count // one_in)), max_size=3
    )

    shares = singletons.select(
        get("items", 0).alias("member"),
        ratio("support", lit(trip_count)).alias("share"),
    )
    return (
        union_all(larger_itemsets)
        .withColumn("member", explode("items"))
        .join(shares, "member")
        .groupBy("items", "support")
        .agg(product("share").alias("expected_share"))
        .select(
            array_join("items", ", ").alias("destinations"),
            F.size("items").alias("set_size"),
            col("support").alias("trips"),
            ratio("support", col("expected_share") * trip_count).alias("lift"),
        )
    )


@job
def gold_leg_flows(spark: SparkSession, source: str) -> DataFrame:
    """Count legs by origin state, destination state and transport mode, with all cube subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for origin, 2 for destination and 1 for mode.
    """
    dimensions = ["origem_uf", "destino_uf", "meio_transporte"]
    data = TravelData(spark, source)
    legs = data.details(LEGS).select(*data.trip_key, *dimensions, "numero_diarias")
    # Every subset of three columns is a prefix of one of their rotations, so these rollups cover the full cube.
    rotations = [
        dimensions[start:] + dimensions[:start] for start in range(len(dimensions))
    ]
    aggregations = {"legs": count("*"), "per_diems": money_sum("numero_diarias")}
    totals = compute_subtotals(
        legs, rotations, data.trip_key, find_hot_trip_keys(data, LEGS), aggregations
    )
    totals = totals.withColumns(
        {"trips": col("keys"), "per_diems": to_money("per_diems")}
    )
    share = ratio("legs", F.sum("legs").over(Window.partitionBy("rolled_up")))
    return totals.select(
        "rolled_up", *dimensions, "legs", "trips", "per_diems", share.alias("leg_share")
    )


@job
def gold_purpose_terms(spark: SparkSession, source: str, size: int = 10) -> DataFrame:
    """Return each agency's top trip purpose terms by TF-IDF, treating each trip as a document."""
    # Append an empty sentinel term to every trip so the same aggregation also yields the trip count.
    term_counts = (
        TravelData(spark, source)
        .trips()
        .filter(isnotnull("motivo"))
        .select("agency", explode(array_append(purpose_terms(), "")).alias("term"))
        .groupBy("agency", "term")
        .agg(count("*").alias("trips"))
    )
    term_counts = materialize(term_counts, "terms")
    total_trips = term_counts.filter("term = ''").agg(F.sum("trips")).scalar()
    scored_terms = (
        term_counts.filter("term != ''")
        .withColumn("all_trips", F.sum("trips").over(Window.partitionBy("term")))
        .withColumn("score", col("trips") * ln(ratio(total_trips, "all_trips")))
    )
    top_terms = top_per_group(scored_terms, ["agency"], [desc("score"), "term"], size)
    return top_terms.select("agency", "position", "term", "trips", "all_trips", "score")
