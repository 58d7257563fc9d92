"""Payment audits: cost reconciliation, duplicate payments and unrefunded cancellations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from viatica.functions.measures import to_money, money_sum, null_to_zero
from viatica.functions.values import AMOUNT
from viatica.jobs import job
from viatica.operators.joins import salted_join
from viatica.plans.dataset import TravelData
from viatica.runtime import materialize
from viatica.travel import (
    CANCELLED,
    PAYMENTS,
    PER_DIEM,
    REFUND,
    TICKETS,
    net_payment,
    payment_amount_for_kind,
    ticket_cost,
)

# Maps each reconciled item to the trip column that holds its declared amount.
_DECLARED_AMOUNT_COLUMNS = {
    "per_diem": "valor_diarias",
    "refund": "valor_devolucao",
    "tickets": "valor_passagens",
}


@job
def trip_cost_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Find trips whose declared per-diems, refund or ticket costs differ from their payment and ticket totals."""
    data = TravelData(spark, source)
    kind = col("tipo_pagamento")
    payment_totals = (
        data.keyed_rows(PAYMENTS)
        .groupBy(*data.trip_key)
        .agg(
            *(
                struct(
                    F.sum(payment_amount_for_kind(name)).alias("total"),
                    count_if(kind == name).alias("rows"),
                ).alias(item)
                for item, name in {"per_diem": PER_DIEM, "refund": REFUND}.items()
            )
        )
    )
    ticket_totals = (
        data.keyed_rows(TICKETS)
        .groupBy(*data.trip_key)
        .agg(
            struct(F.sum(ticket_cost()).alias("total"), count("*").alias("rows")).alias(
                "tickets"
            )
        )
    )
    comparisons = [
        struct(
            lit(item).alias("item"),
            null_to_zero(declared_column).cast(AMOUNT.sql_type).alias("declared"),
            to_money(f"{item}.total").alias("detailed"),
            to_money(
                null_to_zero(declared_column) - null_to_zero(f"{item}.total")
            ).alias("difference"),
            null_to_zero(f"{item}.rows").alias("detail_rows"),
        )
        for item, declared_column in _DECLARED_AMOUNT_COLUMNS.items()
    ]
    return (
        data.trips()
        .join(payment_totals, data.trip_key, "left")
        .join(ticket_totals, data.trip_key, "left")
        .select(*data.trip_key, inline(array(*comparisons)))
        .filter("difference != 0")
    )


@job
def duplicate_payments(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate payments by trip, kind and amount. ``excess`` is the overpayment if only one was due."""
    data = TravelData(spark, source)
    duplicates = (
        data.keyed_rows(PAYMENTS)
        .filter("valor > 0")
        .groupBy(*data.trip_key, "tipo_pagamento", "valor")
        .agg(
            count("*").alias("copies"),
            count_distinct("nome_ug_pagadora").alias("paying_units"),
        )
        .filter("copies > 1")
    )
    return data.with_trip(duplicates, PAYMENTS).withColumn(
        "excess", to_money(col("valor") * (col("copies") - 1))
    )


@job
def cancelled_trip_losses(spark: SparkSession, source: str) -> DataFrame:
    """List cancelled trips that were not fully refunded, with their agency's total outstanding balance."""
    data = TravelData(spark, source)
    balances = (
        data.keyed_rows(PAYMENTS)
        .groupBy(*data.trip_key)
        .agg(
            money_sum(payment_amount_for_kind(REFUND)).alias("refunded"),
            money_sum(net_payment()).alias("outstanding"),
        )
        .filter("outstanding > 0")
    )
    gross_paid = to_money(col("outstanding") + col("refunded")).alias("paid")
    losses = (
        data.trips()
        .filter(col("situacao") == CANCELLED)
        .join(balances, data.trip_key)
        .select(
            *data.trip_key,
            "agency",
            "data_inicio",
            gross_paid,
            "refunded",
            "outstanding",
        )
    )
    losses = materialize(losses, "losses")
    agency_totals = losses.groupBy("agency").agg(
        money_sum("outstanding").alias("agency_outstanding")
    )
    return salted_join(losses, agency_totals, ["agency"])
