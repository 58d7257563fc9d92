"""Gold reports on payments by payer and payment kind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, when

from viatica.functions.measures import to_money, money_sum, ratio
from viatica.jobs import job
from viatica.operators.subtotals import compute_subtotals
from viatica.plans.dataset import TravelData
from viatica.plans.gold.skew import find_hot_trip_keys
from viatica.travel import (
    FARE,
    PAYMENTS,
    PER_DIEM,
    REFUND,
    net_payment,
    payment_amount_for_kind,
)


@job
def gold_payment_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Roll up payments by kind, paying body and paying unit.

    ``depth`` is the number of grouping columns, which distinguishes a subtotal from a group with a null key.
    """
    levels = ["tipo_pagamento", "nome_orgao_pagador", "nome_ug_pagadora"]
    data = TravelData(spark, source)
    payments = data.details(PAYMENTS).select(*data.trip_key, *levels, "valor")
    aggregations = {
        "payments": count("*"),
        "amounts": count("valor"),
        "total_value": money_sum("valor"),
    }
    return compute_subtotals(
        payments,
        [levels],
        data.trip_key,
        find_hot_trip_keys(data, PAYMENTS),
        aggregations,
    ).select(
        (len(levels) - bit_count("rolled_up")).alias("depth"),
        *levels,
        "payments",
        col("keys").alias("trips"),
        to_money("total_value").alias("total_value"),
        ratio("total_value", "amounts").alias("mean_value"),
    )


@job
def gold_funding_flows(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate payments by agency and paying body, with totals per payment kind and net of refunds."""
    other_amount = when(
        ~col("tipo_pagamento").isin(PER_DIEM, FARE, REFUND), col("valor")
    )
    return (
        TravelData(spark, source)
        .details(PAYMENTS, "agency")
        .groupBy("agency", "nome_orgao_pagador")
        .agg(
            count("*").alias("payments"),
            money_sum(payment_amount_for_kind(PER_DIEM)).alias("per_diems"),
            money_sum(payment_amount_for_kind(FARE)).alias("fares"),
            money_sum(payment_amount_for_kind(REFUND)).alias("refunds"),
            money_sum(other_amount).alias("other"),
            money_sum(net_payment()).alias("net_paid"),
        )
        .withColumn(
            "agency_share",
            ratio("net_paid", F.sum("net_paid").over(Window.partitionBy("agency"))),
        )
    )
