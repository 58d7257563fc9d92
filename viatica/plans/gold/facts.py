"""Trip-level facts aggregated from the detail tables, and the end-to-end pipeline from archives to Gold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from viatica.functions.measures import money_sum, ratio
from viatica.jobs import job
from viatica.plans.dataset import TravelData
from viatica.plans.gold.spend import trip_aggregations
from viatica.plans.raw.layer import Reload, last_reload, reload_raw
from viatica.plans.silver.layer import build_silver
from viatica.sinks.warehouse import Warehouse
from viatica.travel import (
    DETAIL_TABLES,
    LEGS,
    PAYMENTS,
    TICKETS,
    net_payment,
    place,
    ticket_cost,
)

TRIP_FACTS = "gold_trip_facts"
AGENCY_SUMMARY = "gold_agency_summary"


def build_trip_facts(data: TravelData) -> DataFrame:
    """Build one row per trip with its payment, ticket and leg totals.

    Each detail table is aggregated to one row per trip before joining. This prevents join fan-out from inflating
    amounts and avoids skew from trips with millions of payments.
    """
    measures_by_table = {
        PAYMENTS: [money_sum(net_payment()).alias("net_paid")],
        TICKETS: [money_sum(ticket_cost()).alias("ticket_cost")],
        LEGS: [
            money_sum("numero_diarias").alias("per_diems"),
            count_distinct(place("destino_uf", "destino_cidade")).alias("places"),
        ],
    }
    trips = facts = data.trips().select(
        *data.trip_key, "agency", "data_inicio", "duracao_dias", "valor_total"
    )
    for spec, measures in measures_by_table.items():
        trip_totals = (
            data.keyed_rows(spec)
            .groupBy(*data.trip_key)
            .agg(count("*").alias(spec.entity), *measures)
        )
        facts = facts.join(trip_totals, data.trip_key, "left")
    return facts.fillna(0, facts.columns[len(trips.columns) :])


@job
def gold_trip_facts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the trip fact table, with the counts and totals of each trip's payments, tickets and legs."""
    return Warehouse(spark, target).publish(
        TRIP_FACTS, build_trip_facts(TravelData(spark, source))
    )


@job
def gold_per_diem_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute per-diem rates by agency and job title, for trips with a positive per-diem count and amount."""
    data = TravelData(spark, source)
    allowances = (
        data.keyed_rows(LEGS)
        .groupBy(*data.trip_key)
        .agg(F.sum("numero_diarias").alias("allowances"))
    )
    return (
        data.trips()
        .join(allowances, data.trip_key)
        .filter("allowances > 0 AND valor_diarias > 0")
        .groupBy("agency", "cargo")
        .agg(
            count("*").alias("trips"),
            money_sum("allowances").alias("per_diems"),
            money_sum("valor_diarias").alias("per_diem_spend"),
            ratio(F.sum("valor_diarias"), F.sum("allowances")).alias("mean_rate"),
            F.max(ratio("valor_diarias", "allowances")).alias("max_rate"),
        )
    )


@job
def archives_to_gold(
    spark: SparkSession, source: str, target: str | None = None, resume: bool = False
) -> DataFrame:
    """Run the full pipeline, from ZIP archives through Raw and Silver to the Gold agency summary.

    Each layer reads the previous layer's published output and records its completion when it commits. With
    ``resume``, an interrupted run continues after its last completed layer.
    """
    warehouse = Warehouse(spark, target)
    archives = TravelData(spark, source).archives()
    if not resume:
        # Reset progress so that, if this run stops before Raw commits, a resume won't reuse the previous run's Gold.
        warehouse.commit(finished_layer="", reload=last_reload(warehouse))
    if not warehouse.properties.get("finished_layer") or Reload.unfinished(
        warehouse, archives
    ):
        reload_raw(warehouse, archives, resume=resume)
    if warehouse.properties["finished_layer"] == "raw":
        build_silver(TravelData.published_in(warehouse), warehouse)
    if warehouse.properties["finished_layer"] == "silver":
        detail_counts = [
            F.sum(spec.entity).alias(spec.entity) for spec in DETAIL_TABLES
        ]
        facts = build_trip_facts(TravelData.published_in(warehouse))
        warehouse.replace(
            AGENCY_SUMMARY,
            facts.groupBy("agency").agg(*trip_aggregations(), *detail_counts),
        )
        warehouse.commit(finished_layer="gold")
    return warehouse.read(AGENCY_SUMMARY)
