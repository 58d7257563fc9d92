"""Data quality reports, one per rule. Each checks all Raw rows, including those that violate other rules."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, length, lit, trim, when

from viatica.functions.measures import money_sum
from viatica.functions.values import blank_to_null
from viatica.jobs import job
from viatica.operators.conform import filter_valid_rows
from viatica.operators.relational import union_all
from viatica.operators.rules import (
    count_key_occurrences,
    passes_row_rules,
    row_rules,
    row_violations,
    typed_value,
)
from viatica.plans.dataset import TravelData
from viatica.spec import Field
from viatica.travel import DETAIL_TABLES, LEGS, PAYMENTS, TABLES, TRIPS


def _trip_id() -> Column:
    return blank_to_null("id_viagem").alias("id_viagem")


def _find_violations(
    spark: SparkSession,
    source: str,
    rule_kind: str,
    get_report_columns: Callable[[Field], Sequence[Column]],
) -> DataFrame:
    data = TravelData(spark, source)
    trip_id = _trip_id()
    return union_all(
        row_violations(
            data.raw(spec),
            spec,
            rule_kind,
            lambda field: [trip_id, *get_report_columns(field)],
        )
        for spec in TABLES
        if any(rule.kind == rule_kind for rule in row_rules(spec))
    )


@job
def not_null(spark: SparkSession, source: str) -> DataFrame:
    """Report each required value that is null or blank. The trips table's id is checked by ``primary_key``."""
    return _find_violations(
        spark,
        source,
        "not_null",
        lambda _: [blank_to_null("num_proposta").alias("num_proposta")],
    )


@job
def check_constraint(spark: SparkSession, source: str) -> DataFrame:
    """Report each amount that violates a non-negative constraint after rounding to cents."""
    return _find_violations(
        spark, source, "check", lambda field: [typed_value(field).alias("amount")]
    )


@job
def varchar_length(spark: SparkSession, source: str) -> DataFrame:
    """Report each string whose trimmed length in code points exceeds its Silver column's limit."""

    def get_length_columns(field: Field) -> list[Column]:
        actual_length = length(trim(field.name))
        return [
            lit(field.type.max_length).alias("max_length"),
            actual_length.alias("actual_length"),
        ]

    return _find_violations(spark, source, "length", get_length_columns)


@job
def type_domain(spark: SparkSession, source: str) -> DataFrame:
    """Report each string that cannot be parsed as its Silver column's type (amount, date or integer)."""

    def get_mismatch_columns(field: Field) -> list[Column]:
        return [
            lit(field.type.name).alias("expected_type"),
            trim(field.name).alias("bad_text"),
        ]

    return _find_violations(spark, source, "type", get_mismatch_columns)


@job
def primary_key(spark: SparkSession, source: str) -> DataFrame:
    """Report trip ids that are ``missing``, or shared by identical (``copies``) or differing (``conflict``) rows."""
    is_missing = isnull("id_viagem")
    violation_type = (
        when(is_missing, "missing")
        .when(col("variants") == 1, "copies")
        .otherwise("conflict")
    )
    key_counts = count_key_occurrences(TravelData(spark, source).raw(TRIPS), TRIPS)
    return key_counts.filter(is_missing | (col("row_count") > 1)).withColumn(
        "problem", violation_type
    )


@job
def unique_key(spark: SparkSession, source: str) -> DataFrame:
    """Report duplicate (trip id, position) keys among legs. Legs missing either value are ignored."""
    return (
        count_key_occurrences(TravelData(spark, source).raw(LEGS), LEGS)
        .filter("row_count > 1")
        .dropna()
    )


@job
def foreign_key(spark: SparkSession, source: str) -> DataFrame:
    """Report trip ids that are referenced by payments, tickets or legs but missing from the Raw trips table."""
    data = TravelData(spark, source)
    foreign_keys = union_all(
        data.raw(spec).select(lit(spec.raw_table).alias("table_name"), _trip_id())
        for spec in DETAIL_TABLES
    )
    return (
        foreign_keys.dropna()
        .groupBy("table_name", "id_viagem")
        .agg(count("*").alias("orphan_rows"))
        .join(data.raw(TRIPS).select(_trip_id()).distinct(), "id_viagem", "left_anti")
        .select("table_name", "id_viagem", "orphan_rows")
    )


@job
def rejection_cascade(spark: SparkSession, source: str) -> DataFrame:
    """Count the otherwise valid detail rows excluded from Silver for each rejected trip id.

    The ids with the largest impact should be fixed first.
    """
    data = TravelData(spark, source)
    rejected_trips = (
        data.raw(TRIPS)
        .groupBy(_trip_id())
        .agg(
            count("*").alias("trip_rows"),
            count_if(passes_row_rules(TRIPS)).alias("passing"),
        )
        .filter("id_viagem IS NOT NULL AND passing != 1")
    )
    valid_details = union_all(
        filter_valid_rows(data.raw(spec), spec).selectExpr(
            "id_viagem",
            f"'{spec.entity}' AS entity",
            "valor" if spec is PAYMENTS else "NULL AS valor",
        )
        for spec in DETAIL_TABLES
    )
    count_exprs = {
        f"{spec.entity}_lost": count_if(col("entity") == spec.entity)
        for spec in DETAIL_TABLES
    }
    detail_totals = valid_details.groupBy("id_viagem").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        money_sum("valor").alias("value_lost"),
    )
    cause = (
        when(col("passing") > 1, "primary_key").otherwise("row_rules").alias("cause")
    )
    return (
        rejected_trips.join(detail_totals, "id_viagem", "left")
        .select("id_viagem", "trip_rows", cause, *count_exprs, "value_lost")
        .fillna(0)
    )
