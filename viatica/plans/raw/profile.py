"""Column profiling for the Raw tables, before any validation rules are applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, length, min_by, struct, trim, when

from viatica.functions.measures import null_to_zero
from viatica.jobs import job
from viatica.operators.profiling import value_counts
from viatica.plans.dataset import TravelData


@job
def raw_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each Raw column: null and blank counts, and the distinct count, max length and mode of other values.

    Values are compared exactly as delivered. Ties for the mode go to the first value in code point order.
    """
    value = col("value")
    frequency = col("frequency")
    is_non_blank = trim(value) != ""
    return (
        value_counts(TravelData(spark, source).raw_tables())
        .groupBy("table_name", "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(value.isNull(), frequency)).alias("null_count"),
            null_to_zero(F.sum(when(~is_non_blank, frequency))).alias("blank_count"),
            count_if(is_non_blank).alias("distinct_count"),
            F.max(when(is_non_blank, length(value))).alias("max_length"),
            min_by(value, when(is_non_blank, struct(-frequency, value))).alias(
                "top_value"
            ),
            null_to_zero(F.max(when(is_non_blank, frequency))).alias("top_count"),
        )
    )
