"""Traveller entity resolution and co-traveller group detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    min_by,
    struct,
    to_json,
    upper,
    when,
)

from viatica.functions.measures import money_sum
from viatica.functions.values import blank_to_null
from viatica.jobs import job
from viatica.operators.graphs import connected_components
from viatica.operators.joins import salted_join
from viatica.operators.relational import row_digest
from viatica.operators.similarity import find_similar_pairs
from viatica.plans.dataset import TravelData
from viatica.runtime import materialize
from viatica.travel import TRIPS, traveller


def _with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add each node's connected ``component`` and materialise the result. An isolated node is its own component."""
    joined_df = nodes.join(
        connected_components(edges).toDF(node_col, "component"), node_col, "left"
    )
    return materialize(
        joined_df.withColumn("component", coalesce("component", node_col)), "members"
    )


@job
def traveller_identities(spark: SparkSession, source: str) -> DataFrame:
    """Resolve name variants into traveller identities, using the most frequent spelling as the canonical name.

    Two names match if they share a masked tax ID and their upper-cased forms have an edit distance of at most 2.
    Each connected component of the match graph is one identity.
    """
    tax_id = blank_to_null("cpf_viajante").alias("cpf_viajante")
    name = traveller(blank_to_null("nome_viajante")).alias("nome_viajante")
    aliases = (
        TravelData(spark, source)
        .raw(TRIPS)
        .select(tax_id, name)
        .dropna()
        .groupBy("cpf_viajante", "nome_viajante")
        .agg(count("*").alias("alias_rows"))
    )
    aliases = materialize(aliases, "aliases")

    def node_id(name_col: Column | str) -> Column:
        return to_json(array("cpf_viajante", name_col))

    shared_tax_ids = (
        aliases.groupBy("cpf_viajante")
        .count()
        .filter("count > 1")
        .select("cpf_viajante")
    )
    normalised_names = aliases.select(
        "cpf_viajante", upper("nome_viajante").alias("name")
    )
    candidates = salted_join(
        normalised_names, shared_tax_ids, ["cpf_viajante"], "left_semi"
    )
    edges = find_similar_pairs(candidates, ["cpf_viajante"], "name").select(
        node_id("source"), node_id("target")
    )
    members = aliases.withColumn("alias", node_id(upper("nome_viajante")))
    members = _with_component(members, "alias", edges.toDF("source", "target"))
    identities = members.groupBy("component").agg(
        count("*").alias("aliases"),
        min_by("nome_viajante", struct(-col("alias_rows"), "nome_viajante")).alias(
            "canonical_name"
        ),
    )
    return salted_join(members, identities, ["component"]).drop("alias", "component")


@job
def co_traveller_groups(spark: SparkSession, source: str) -> DataFrame:
    """Find groups of directly or transitively connected co-travellers, with each group's size and spend.

    Trips with the same dates, destinations and purpose form one journey. Each traveller is linked only to the
    journey's first traveller by name, which gives the same connected components as linking every pair.
    """
    journey_key_cols = ["data_inicio", "data_fim", "destinos", "motivo"]
    is_complete = expr(" AND ".join(f"{name} IS NOT NULL" for name in journey_key_cols))
    journey_key = when(is_complete, row_digest(*journey_key_cols)).alias("journey")
    trips_with_traveller = (
        TravelData(spark, source).trips().filter(isnotnull("traveller"))
    )
    trips = materialize(
        trips_with_traveller.select("traveller", "valor_total", journey_key), "trips"
    )

    journey_travellers = trips.filter(isnotnull("journey")).selectExpr(
        "journey", "traveller AS source"
    )
    representatives = (
        journey_travellers.groupBy("journey")
        .agg(F.min("source").alias("target"), F.max("source").alias("last"))
        .filter("target != last")
    )
    travellers = trips.groupBy("traveller").agg(F.sum("valor_total").alias("spend"))
    members = _with_component(
        travellers,
        "traveller",
        salted_join(journey_travellers, representatives, ["journey"]),
    )
    groups = members.groupBy("component").agg(
        F.min("traveller").alias("group_name"),
        count("*").alias("group_size"),
        money_sum("spend").alias("group_spend"),
    )
    return salted_join(members, groups, ["component"]).drop("spend", "component")
