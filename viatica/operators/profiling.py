"""Exact profiling statistics for tables of string columns, computed in one scan per table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from viatica.operators.relational import union_all
from viatica.runtime import create_local_df


def value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``frequency`` of every ``value`` by ``table_name`` and ``column_name``.

    Each column also gets a null placeholder with frequency 0, so the columns of an empty table still appear.
    """
    unpivoted = union_all(
        df.unpivot([], df.columns, "column_name", "value").withColumn(
            "table_name", lit(name)
        )
        for name, df in tables.items()
    )
    counts = unpivoted.groupBy("table_name", "column_name", "value").agg(
        count("*").alias("frequency")
    )
    placeholders = [
        (name, column, None, 0) for name, df in tables.items() for column in df.columns
    ]
    return counts.union(
        create_local_df(counts.sparkSession, placeholders, counts.schema.toNullable())
    )


def table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and its null, empty string and code point counts across all columns."""

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        def sum_across_columns(template: str) -> str:
            return f"coalesce(sum(0L + {' + '.join(template.format(f'`{c}`') for c in df.columns)}), 0)"

        return df.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            sum_across_columns("int({} IS NULL)") + " AS null_count",
            sum_across_columns("int({} <=> '')") + " AS empty_count",
            sum_across_columns("coalesce(length({}), 0)") + " AS char_count",
        )

    return union_all(profile_table(name, df) for name, df in tables.items())


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of every table (0 if empty) without reading any columns."""
    spark = next(iter(tables.values())).sparkSession
    placeholders = create_local_df(
        spark, [(name, 0) for name in tables], "table_name string, row_count bigint"
    )
    unit_counts = [
        df.selectExpr(f"'{name}' AS table_name", "1L AS row_count")
        for name, df in tables.items()
    ]
    return (
        union_all([placeholders, *unit_counts])
        .groupBy("table_name")
        .agg(F.sum("row_count").alias("row_count"))
    )
