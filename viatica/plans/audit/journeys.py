"""Date and location consistency checks for trips and itineraries."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from viatica.functions.measures import days_spanned, to_money, null_to_zero
from viatica.jobs import job
from viatica.operators.intervals import merge_intervals, overlapping_pairs
from viatica.operators.windows import with_window_columns, previous_row
from viatica.plans.dataset import TravelData
from viatica.runtime import materialize
from viatica.travel import COMPLETED, LEGS


def _get_taken_trips(data: TravelData) -> DataFrame:
    """Return completed trips that have a named traveller and last at least one day."""
    was_taken = (col("situacao") == COMPLETED) & (col("duracao_dias") >= 1)
    return data.trips().filter(isnotnull("traveller") & was_taken)


@job
def travel_spells(spark: SparkSession, source: str) -> DataFrame:
    """Merge each traveller's overlapping and adjacent trips into continuous travel periods."""
    trips = _get_taken_trips(TravelData(spark, source)).select(
        "traveller",
        col("data_inicio").alias("first_day"),
        col("data_fim").alias("last_day"),
        lit(1).cast("bigint").alias("trips"),
        to_money("valor_total").alias("total_spend"),
    )
    merged = merge_intervals(
        trips,
        ["traveller"],
        "first_day",
        "last_day",
        timedelta(days=1),
        ["trips", "total_spend"],
    )
    days = days_spanned("first_day", "last_day").alias("days")
    return merged.select(
        "traveller", "first_day", "last_day", days, "trips", "total_spend"
    )


@job
def overlapping_trips(spark: SparkSession, source: str) -> DataFrame:
    """Find pairs of trips with the same traveller and overlapping dates, and flag whether both claim per-diems."""
    claims_per_diem = (null_to_zero("valor_diarias") > 0).alias("claims")
    data = TravelData(spark, source)
    trip_key = struct(*data.trip_key).alias("trip")
    trips = _get_taken_trips(data).select(
        "traveller", trip_key, "data_inicio", "data_fim", claims_per_diem
    )
    pairs = overlapping_pairs(
        materialize(trips, "trips"), ["traveller"], "data_inicio", "data_fim", "trip"
    )
    return pairs.select(
        least("earlier.trip.id_viagem", "later.trip.id_viagem").alias("first_id"),
        greatest("earlier.trip.id_viagem", "later.trip.id_viagem").alias("second_id"),
        "traveller",
        col("later.data_inicio").alias("overlap_start"),
        days_spanned(
            "later.data_inicio", least("earlier.data_fim", "later.data_fim")
        ).alias("shared_days"),
        (col("earlier.claims") & col("later.claims")).alias("both_claim"),
    )


@job
def itinerary_breaks(spark: SparkSession, source: str) -> DataFrame:
    """Find legs whose sequence number, origin or date conflicts with the previous leg, or that end before they start.

    Legs without a sequence number are excluded. Null cities and dates are not reported as violations.
    """
    data = TravelData(spark, source)
    arrival_columns = [
        "sequencia_trecho",
        "destino_data",
        "destino_uf",
        "destino_cidade",
    ]
    legs = (
        data.keyed_rows(LEGS)
        .filter(isnotnull("sequencia_trecho"))
        .select(
            *data.trip_key,
            "origem_data",
            "origem_uf",
            "origem_cidade",
            *arrival_columns,
        )
    )
    has_both_cities = "origem_cidade IS NOT NULL AND before.destino_cidade IS NOT NULL"
    is_same_place = (
        "origem_cidade = before.destino_cidade AND origem_uf <=> before.destino_uf"
    )
    checks = {
        "sequence_gap": "sequencia_trecho != coalesce(before.sequencia_trecho, 0) + 1L",
        "place_jump": f"{has_both_cities} AND NOT ({is_same_place})",
        "time_reversal": "origem_data < before.destino_data",
        "ends_before_start": "destino_data < origem_data",
    }
    failed_checks = array(
        *(when(expr(condition), name) for name, condition in checks.items())
    )
    violations = (
        with_window_columns(
            legs,
            data.trip_key,
            ["sequencia_trecho"],
            before=previous_row(*arrival_columns),
        )
        .select(
            *data.trip_key,
            "sequencia_trecho",
            explode(failed_checks).alias("problem"),
            col("before.sequencia_trecho").alias("previous_sequence"),
        )
        .filter(isnotnull("problem"))
    )
    # Join to trips last, since there are far fewer violations than legs.
    return data.with_trip(violations, LEGS)
