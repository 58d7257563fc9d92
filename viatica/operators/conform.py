"""Validate Raw string data against a table spec and convert it to typed rows.

Validation runs in three stages, each applied only to rows that passed the previous stage:

1. Row rules: required values, lengths, types and checks.
2. Primary or unique key: all rows with a duplicate key are rejected, since there is no way to tell which is correct.
3. Foreign key: checked against accepted parent rows, so rejecting a parent cascades to its children.

``filter_valid_rows`` and ``join_parents`` drop invalid rows, which is the cheaper way to read conformed data.
``validate_rows`` keeps every row and adds failure reasons, for loads that quarantine rejected rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnotnull,
    isnull,
    lit,
    when,
)

from viatica.operators.joins import HotKeys, salted_join
from viatica.operators.rules import (
    broken_row_rules,
    passes_row_rules,
    typed_columns,
    typed_value,
)
from viatica.runtime import get_broadcast_threshold, materialize, estimate_source_bytes
from viatica.spec import TableSpec

ROW_RULES, KEY, FOREIGN_KEY = 1, 2, 3


@cache
def _conversions(spec: TableSpec) -> list[Column]:
    return [
        field.type.convert(field.name).alias(field.name) for field in spec.typed_fields
    ]


def to_typed(
    raw_df: DataFrame, spec: TableSpec, passthrough_columns: Sequence[Column | str] = ()
) -> DataFrame:
    """Select ``passthrough_columns`` followed by the typed Silver columns. Rows must already pass the row rules."""
    typed_df = raw_df.select(*passthrough_columns, *_conversions(spec))
    return typed_df.select(
        "*", *(column.compute().alias(column.name) for column in spec.derived)
    )


def _any_null(columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a | b, map(isnull, columns))


def filter_valid_rows(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the typed rows that satisfy the row rules and the primary or unique key constraint."""
    typed_df = to_typed(raw_df.filter(passes_row_rules(spec)), spec)
    return filter_unique_keys(typed_df, spec) if spec.key else typed_df


def filter_unique_keys(typed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return rows that satisfy the key constraint. Uses aggregation so hot keys are combined before the shuffle."""
    value_aggs = [
        first(name).alias(name) for name in typed_df.columns if name not in spec.key
    ]
    unique_df = (
        typed_df.filter(~_any_null(spec.key))
        .groupBy(*spec.key)
        .agg(count("*").alias("_holders"), *value_aggs)
        .filter(col("_holders") == 1)
        .select(*typed_df.columns)
    )
    return (
        unique_df
        if spec.primary_key
        else unique_df.unionByName(typed_df.filter(_any_null(spec.key)))
    )


def join_parents(
    child_df: DataFrame,
    spec: TableSpec,
    parent_df: DataFrame,
    source_df: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Inner join ``child_df`` to ``parent_df`` on the foreign key and ``scope`` columns, keeping all parent columns.

    Keys must be unique in ``parent_df``. Hot keys are detected in ``source_df``, the table underlying ``child_df``,
    where only the key columns need to be scanned.
    """
    join_keys = [*spec.foreign_key, *scope]
    hot_keys = HotKeys(source_df, [*typed_columns(spec, spec.foreign_key), *scope])
    if estimate_source_bytes(parent_df) > get_broadcast_threshold(
        child_df.sparkSession
    ):
        # Spark greatly underestimates the size of a narrow projection of a compressed table and would broadcast it.
        parent_df = parent_df.hint("merge")
    # Avoid a semi join: Spark pushes it into each union branch, so a small branch joins all parents in a single task.
    return salted_join(child_df, parent_df, join_keys, "inner", hot_keys)


def find_duplicate_keys(
    raw_df: DataFrame, spec: TableSpec, scope: Sequence[str] = ()
) -> DataFrame | None:
    """Return the duplicate keys among rows that pass the row rules, or None if the table has no key.

    The result is usually small. Materializing it gives Spark an accurate size, so joins can broadcast it and avoid
    shuffling the rows.
    """
    if not spec.key:
        return None
    keys_df = (
        raw_df.filter(passes_row_rules(spec))
        .select(*scope, *typed_columns(spec, spec.key))
        .filter(~_any_null(spec.key))
    )
    return materialize(
        keys_df.groupBy(*keys_df.columns).count().filter("count > 1").drop("count"),
        "keys",
    )


def validate_rows(
    raw_df: DataFrame,
    spec: TableSpec,
    duplicate_keys_df: DataFrame | None,
    parent_df: DataFrame | None,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Annotate every Raw row with its first failed ``stage`` and the ``reasons``. Both are null for valid rows.

    ``duplicate_keys_df`` comes from ``find_duplicate_keys``, and ``parent_df`` holds the typed keys of the accepted
    parents. If ``scope`` columns are given, key and parent lookups only match rows with equal values in them.
    """
    key_values = {
        f"_{name}": typed_value(spec.field(name))
        for name in (*spec.key, *spec.foreign_key)
    }
    keyed_df = raw_df.withColumns(key_values)
    df = keyed_df.withColumn("_broken", broken_row_rules(spec))
    failures = [(col("_broken") != "", ROW_RULES, col("_broken"))]

    if spec.key:
        key_columns = [f"_{name}" for name in spec.key]
        flagged_keys_df = duplicate_keys_df.select("*", lit(True)).toDF(
            *scope, *key_columns, "_shared"
        )
        df = salted_join(
            df,
            flagged_keys_df,
            [*scope, *key_columns],
            "left",
            HotKeys(keyed_df, [*scope, *key_columns]),
        )
        if spec.primary_key:
            failures.append(
                (isnotnull("_shared") | _any_null(key_columns), KEY, lit("primary_key"))
            )
        else:
            failures.append((isnotnull("_shared"), KEY, lit("unique_key")))

    if spec.parent:
        key_columns = [f"_{name}" for name in spec.foreign_key]
        parent_keys_df = parent_df.select(*scope, *spec.foreign_key, lit(True)).toDF(
            *scope, *key_columns, "_has_parent"
        )
        df = salted_join(
            df,
            parent_keys_df,
            [*scope, *key_columns],
            "left",
            HotKeys(keyed_df, [*scope, *key_columns]),
        )
        failures.append((isnull("_has_parent"), FOREIGN_KEY, lit("foreign_key")))

    return df.select(
        *raw_df.columns,
        coalesce(*(when(failed, stage) for failed, stage, _ in failures)).alias(
            "stage"
        ),
        coalesce(*(when(failed, reasons) for failed, _, reasons in failures)).alias(
            "reasons"
        ),
    )
