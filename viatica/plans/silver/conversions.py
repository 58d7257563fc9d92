"""Reports on the conversion of Raw strings to typed Silver values.

Senders do not document their value formats or how totals are calculated. These jobs show the effect of each
conversion on real data, so that its assumptions can be verified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, inline, lit, trim, when

from viatica.functions.measures import money_sum, ratio
from viatica.functions.values import AMOUNT, DATE, INTEGER, ValueType
from viatica.jobs import job
from viatica.operators.profiling import value_counts
from viatica.operators.relational import union_all
from viatica.plans.dataset import TravelData
from viatica.travel import TABLES


@job
def cleaning_effects(spark: SparkSession, source: str) -> DataFrame:
    """Count the values in each Raw column that cleaning converts to null, trims or leaves unchanged."""

    def build_counts_expr(column: str) -> str:
        return f"""struct(
            '{column}' AS column_name,
            count_if({column} IS NULL) AS already_null,
            count_if(trim({column}) = '') AS made_null,
            count_if(trim({column}) NOT IN ('', {column})) AS trimmed,
            count_if(trim({column}) = {column} AND {column} != '') AS unchanged
        )"""

    return union_all(
        df.selectExpr(
            f"array({', '.join(map(build_counts_expr, df.columns))}) AS effects"
        ).select(lit(table_name).alias("table_name"), inline("effects"))
        for table_name, df in TravelData(spark, source).raw_tables().items()
    )


def _profile_conversions(
    spark: SparkSession, source: str, value_type: ValueType
) -> DataFrame:
    """Return each distinct non-blank string in columns of ``value_type``, with its frequency and parsed value."""
    data = TravelData(spark, source)
    columns = {
        spec: [field.name for field in spec.fields if field.type == value_type]
        for spec in TABLES
    }
    tables = {
        spec.raw_table: data.raw(spec).select(*names)
        for spec, names in columns.items()
        if names
    }
    return (
        value_counts(tables)
        .filter(trim("value") != "")
        .select(
            "table_name",
            "column_name",
            col("value").alias("raw_text"),
            "frequency",
            value_type.parse("value").alias("typed_value"),
        )
    )


@job
def amount_readings(spark: SparkSession, source: str) -> DataFrame:
    """List each distinct amount string with its parsed value, or null if it is invalid."""
    return _profile_conversions(spark, source, AMOUNT)


@job
def date_readings(spark: SparkSession, source: str) -> DataFrame:
    """List each distinct date string with its parsed value, or null if it is invalid."""
    return _profile_conversions(spark, source, DATE)


@job
def integer_readings(spark: SparkSession, source: str) -> DataFrame:
    """List each distinct integer string with its parsed value, or null if it is invalid."""
    return _profile_conversions(spark, source, INTEGER)


@job
def trip_cost_composition(spark: SparkSession, source: str) -> DataFrame:
    """Break down each agency's total spend into its four components, and count trips with a negative total."""
    return (
        TravelData(spark, source)
        .trips()
        .groupBy("agency")
        .agg(
            money_sum("valor_diarias").alias("per_diems"),
            money_sum("valor_passagens").alias("fares"),
            money_sum("valor_outros_gastos").alias("other_costs"),
            money_sum("valor_devolucao").alias("refunds"),
            money_sum("valor_total").alias("total_spend"),
            count_if(col("valor_total") < 0).alias("negative_trips"),
        )
    )


@job
def trip_length_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate trip count and spend by duration, including null and negative durations."""
    days = col("duracao_dias")
    return (
        TravelData(spark, source)
        .trips()
        .groupBy(days)
        .agg(count("*").alias("trips"), money_sum("valor_total").alias("total_spend"))
        .withColumn(
            "spend_per_day", when(days > 0, ratio("total_spend", col("trips") * days))
        )
    )
