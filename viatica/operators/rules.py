"""Row-level validation rules and per-constraint violation reports.

Spark's Parquet tables enforce no constraints, so each one is checked by an expression or an aggregation over Raw
strings. Rules follow SQL semantics: a null passes every rule except NOT NULL and the primary key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_distinct,
    inline,
    isnotnull,
    length,
    lit,
    struct,
    trim,
    when,
)

from viatica.operators.relational import row_digest
from viatica.spec import Field, TableSpec


@dataclass(frozen=True, eq=False)
class RowRule:
    """A validation rule for one field. ``broken`` is true for Raw rows that violate it, and false or null otherwise."""

    kind: str
    field: Field
    broken: Column

    @property
    def label(self) -> str:
        return f"{self.kind}:{self.field.name}"


@cache
def typed_value(field: Field) -> Column:
    """Parse the field's Raw string into its type, returning null if it is blank or invalid."""
    return field.type.parse(field.name)


def typed_columns(spec: TableSpec, names: Sequence[str]) -> list[Column]:
    return [typed_value(spec.field(name)).alias(name) for name in names]


@cache
def row_rules(spec: TableSpec) -> tuple[RowRule, ...]:
    """Return the table's ``not_null``, ``length``, ``type`` and ``check`` rules, sorted by label."""
    rules = []
    for field in spec.typed_fields:
        raw_value = col(field.name)
        max_length = field.type.max_length
        if field.required:
            rules.append(
                RowRule("not_null", field, raw_value.isNull() | (trim(raw_value) == ""))
            )
        if field.type.accepts:
            rules.append(RowRule("type", field, ~field.type.accepts(raw_value)))
        if max_length:
            rules.append(RowRule("length", field, length(trim(raw_value)) > max_length))
        if field.non_negative:
            # Check for a minus sign first to skip parsing for nearly all rows.
            rules.append(
                RowRule(
                    "check", field, raw_value.contains("-") & (typed_value(field) < 0)
                )
            )
    return tuple(sorted(rules, key=lambda rule: rule.label))


def _violates_any_rule(rules: Sequence[RowRule]) -> Column:
    return reduce(lambda a, b: a | b, (rule.broken.eqNullSafe(True) for rule in rules))


@cache
def passes_row_rules(spec: TableSpec) -> Column:
    return ~_violates_any_rule(row_rules(spec))


@cache
def broken_row_rules(spec: TableSpec) -> Column:
    """Return the comma-separated labels of the rules a Raw row violates, or an empty string if there are none."""
    return concat_ws(",", *(when(rule.broken, rule.label) for rule in row_rules(spec)))


def row_violations(
    raw_df: DataFrame,
    spec: TableSpec,
    kind: str,
    get_detail_cols: Callable[[Field], Sequence[Column]],
) -> DataFrame:
    """Return one row per Raw row and violated rule of this ``kind``, with the table name, column name and details."""
    rules = [rule for rule in row_rules(spec) if rule.kind == kind]
    violations = [
        when(
            rule.broken,
            struct(
                lit(rule.field.name).alias("column_name"), *get_detail_cols(rule.field)
            ),
        )
        for rule in rules
    ]
    return (
        raw_df.filter(_violates_any_rule(rules))
        .select(lit(spec.raw_table).alias("table_name"), inline(array(*violations)))
        .filter(isnotnull("column_name"))
    )


def count_key_occurrences(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the ``row_count`` and number of distinct Raw rows (``variants``) for each value of the table's key."""
    return (
        raw_df.select(
            *typed_columns(spec, spec.key), row_digest(*spec.columns).alias("digest")
        )
        .groupBy(*spec.key)
        .agg(count("*").alias("row_count"), count_distinct("digest").alias("variants"))
    )
