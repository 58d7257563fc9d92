"""Jobs that recover rows and names excluded from Silver by data quality issues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    ltrim,
    min_by,
    struct,
    when,
)

from viatica.functions.values import blank_to_null
from viatica.jobs import job
from viatica.operators.conform import FOREIGN_KEY, to_typed
from viatica.operators.joins import HotKeys, salted_join
from viatica.operators.numbering import assign_dense_ids
from viatica.operators.relational import last_per_group, union_all
from viatica.operators.rules import passes_row_rules
from viatica.plans.dataset import TravelData
from viatica.plans.lineage import APPLIED_REVISIONS, has_current_silver, next_silver_id
from viatica.plans.silver.layer import build_silver, violations
from viatica.plans.silver.revisions import (
    REVISION_ORDER,
    apply_revisions,
    get_usable_revisions,
)
from viatica.runtime import map_concurrently, materialize
from viatica.sinks.warehouse import Warehouse
from viatica.spec import TableSpec
from viatica.travel import DETAIL_TABLES, PAYMENTS, TABLES, TRIPS

AGENCY_DIMENSION = "agency_dimension"

# Organisation references in each Raw table, as (level, code column, name column).
_AGENCY_SOURCE_COLUMNS = {
    TRIPS: [
        ("agency", "cod_orgao_superior", "nome_orgao_superior"),
        ("body", "cod_orgao_solicitante", "nome_orgao_solicitante"),
    ],
    PAYMENTS: [
        ("agency", "cod_orgao_superior", "nome_orgao_superior"),
        ("body", "cod_orgao_pagador", "nome_orgao_pagador"),
        ("unit", "cod_ug_pagadora", "nome_ug_pagadora"),
    ],
}


@job
def quarantine_replay(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Move otherwise valid orphan detail rows from quarantine to Silver once a revision adds their parent trip.

    The trips, the released rows with new ids and the updated quarantine are published in one commit, so the
    replay is idempotent. Returns one row per table and quarantined trip id.
    """
    data = TravelData(spark, source)
    warehouse = Warehouse(spark, target)
    if not has_current_silver(warehouse, *TABLES) or any(
        spec.quarantine_table not in warehouse for spec in TABLES
    ):
        build_silver(data, warehouse)
    orphans = {
        spec: warehouse.read(spec.quarantine_table).filter(col("stage") == FOREIGN_KEY)
        for spec in DETAIL_TABLES
    }
    orphan_counts = (
        violations(orphans)
        .groupBy("table_name", "id_viagem")
        .agg(count("*").alias("held_rows"))
    )

    latest_revisions = last_per_group(
        get_usable_revisions(data.revisions()), ["id_viagem"], REVISION_ORDER
    )
    apply_revisions(
        warehouse, latest_revisions.join(orphan_counts, "id_viagem", "left_semi")
    )
    upserted_trips = (
        warehouse.read(APPLIED_REVISIONS)
        .filter("NOT withdrawn")
        .select("id_viagem", "revision_id")
    )

    def release_orphans(spec: TableSpec) -> None:
        keyed_orphans = orphans[spec].withColumn("trip", blank_to_null("id_viagem"))
        released = salted_join(
            keyed_orphans,
            upserted_trips.selectExpr("id_viagem AS trip"),
            ["trip"],
            "left_semi",
        )
        first_id = next_silver_id(warehouse, spec)
        warehouse.append(
            spec.silver_table,
            assign_dense_ids(to_typed(released, spec), spec.identity, first_id),
        )
        warehouse.merge(
            spec.quarantine_table,
            released.select("id_viagem", "stage").distinct(),
            orphans[spec].limit(0),
        )

    map_concurrently(spark, release_orphans, DETAIL_TABLES)
    warehouse.commit()
    return orphan_counts.join(upserted_trips, "id_viagem", "left").select(
        "table_name",
        "id_viagem",
        "held_rows",
        isnotnull("revision_id").alias("released"),
        "revision_id",
    )


def _build_unique_trip_lookup(
    trips: DataFrame, keys: Sequence[str], id_alias: str
) -> DataFrame:
    """Return the values of ``keys`` that identify exactly one trip, with the trip id aliased as ``id_alias``."""
    key_counts = (
        trips.dropna(subset=keys)
        .groupBy(*keys)
        .agg(count("*").alias("trips"), F.min("id_viagem").alias(id_alias))
    )
    return key_counts.filter("trips = 1").drop("trips")


@job
def orphan_payment_relink(spark: SparkSession, source: str) -> DataFrame:
    """Suggest a matching trip for each valid payment whose trip id is missing from the Raw trips table.

    Matches on trip id ignoring leading zeros, then falls back to agency code and proposal number. A match
    must be unique: a payment with no candidate, or several, stays ``unmatched``.
    """
    data = TravelData(spark, source)
    proposal_keys = ["cod_orgao_superior", "num_proposta"]
    trip_id = blank_to_null("id_viagem")
    unpadded_id = ltrim("id_viagem", lit("0")).alias("digits")

    raw_payments = data.raw(PAYMENTS)
    agency_code = blank_to_null("cod_orgao_superior").alias("cod_orgao_superior")
    payments = to_typed(
        raw_payments.filter(passes_row_rules(PAYMENTS)), PAYMENTS, [agency_code]
    )
    payments = payments.select("id_viagem", *proposal_keys, "valor")
    known_ids = data.raw(TRIPS).select(trip_id.alias("id_viagem")).distinct()
    orphans = salted_join(
        payments,
        known_ids,
        ["id_viagem"],
        "left_anti",
        HotKeys(raw_payments, [trip_id]),
    )
    trips = data.silver_trips().select("id_viagem", *proposal_keys)
    orphans, trips = map_concurrently(
        spark,
        lambda df: materialize(df.select("*", unpadded_id), "relink"),
        [orphans, trips],
    )

    matched = salted_join(
        orphans,
        _build_unique_trip_lookup(trips, ["digits"], "by_digits"),
        ["digits"],
        "left",
    )
    proposal_lookup = _build_unique_trip_lookup(trips, proposal_keys, "by_proposal")
    matched = salted_join(
        matched, proposal_lookup, proposal_keys, "left", HotKeys(orphans, proposal_keys)
    )
    match_method = when(isnotnull("by_digits"), "leading_zeros").when(
        isnotnull("by_proposal"), "proposal"
    )
    return matched.select(
        *payments.columns,
        match_method.otherwise("unmatched").alias("method"),
        coalesce("by_digits", "by_proposal").alias("matched_id"),
    )


@job
def agency_dimension(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish a dimension table of agencies, bodies and paying units, using the most frequent name for each code."""
    data = TravelData(spark, source)

    def extract_organisations(spec: TableSpec) -> DataFrame:
        org_structs = [
            struct(
                lit(level).alias("level"),
                blank_to_null(code).alias("code"),
                blank_to_null(name).alias("name"),
            )
            for level, code, name in _AGENCY_SOURCE_COLUMNS[spec]
        ]
        return data.raw(spec).select(inline(array(*org_structs))).dropna()

    dimension = (
        union_all(map(extract_organisations, _AGENCY_SOURCE_COLUMNS))
        .groupBy("level", "code", "name")
        .count()
        .groupBy("level", "code")
        .agg(
            min_by("name", struct(-col("count"), "name")).alias("name"),
            count("*").alias("spellings"),
            F.sum("count").alias("mentions"),
        )
    )
    return Warehouse(spark, target).publish(AGENCY_DIMENSION, dimension)
