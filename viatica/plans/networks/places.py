"""Graph analytics on places connected by legs and tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc

from viatica.functions.measures import MONEY_TYPE
from viatica.jobs import job
from viatica.operators.graphs import page_rank, shortest_paths
from viatica.operators.quantiles import exact_quantiles
from viatica.plans.dataset import TravelData
from viatica.runtime import materialize
from viatica.travel import LEGS, TICKETS, place


@job
def place_rank(
    spark: SparkSession, source: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank places as hubs using PageRank, weighting edges by leg count and excluding self-loops."""
    origin = place("origem_uf", "origem_cidade")
    destination = place("destino_uf", "destino_cidade")
    edges = (
        TravelData(spark, source)
        .details(LEGS)
        .select(origin.alias("source"), destination.alias("target"))
        .filter("source != target")
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    ranks = page_rank(materialize(edges, "connections"), iterations, damping)
    return ranks.selectExpr(
        "node.*", "weight_in AS legs_in", "weight_out AS legs_out", "score"
    )


@job
def cheapest_connections(spark: SparkSession, source: str) -> DataFrame:
    """Find the cheapest path from the busiest origin to each reachable place, alongside the direct fare.

    An edge's cost is its median fare across all transport modes, using the lower median for even counts.
    """
    origin = place("uf_origem_ida", "cidade_origem_ida").alias("source")
    destination = place("uf_destino_ida", "cidade_destino_ida").alias("target")
    tickets = (
        TravelData(spark, source)
        .details(TICKETS)
        .select(origin, destination, "valor_passagem")
    )
    median_fares = exact_quantiles(
        tickets.filter("valor_passagem > 0 AND source != target"),
        ["source", "target"],
        "valor_passagem",
        median=0.5,
    )
    edges = materialize(
        median_fares.selectExpr("source", "target", "size", "median.below AS cost"),
        "connections",
    )

    departures = edges.groupBy(col("source").alias("node")).agg(
        F.sum("size").alias("tickets")
    )
    hub = departures.orderBy(desc("tickets"), "node.city", "node.uf").limit(1)
    paths = shortest_paths(edges, hub, MONEY_TYPE)
    # Only the hub is 0 hops away, so this broadcasts one row.
    direct_edges = edges.join(
        broadcast(paths.filter("hops = 0").selectExpr("node AS source")), "source"
    )
    return paths.join(
        direct_edges.selectExpr("target AS node", "cost AS direct_price"),
        "node",
        "left",
    ).selectExpr("node.*", "cost AS best_price", "hops", "direct_price")
