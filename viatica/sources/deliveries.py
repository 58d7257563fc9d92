"""Validate delivered files and extract their records from text blocks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    posexplode,
    regexp_count,
    split,
    struct,
    try_element_at,
    when,
)

from viatica.functions import delimited
from viatica.functions.measures import null_to_zero
from viatica.operators.relational import last_per_group
from viatica.sources.verdicts import (
    BAD_ENCODING,
    BAD_HEADER,
    EMPTY_FILE,
    MALFORMED,
    MISSING_FILE,
    OK,
    UNSAFE_PATH,
    checks_in_order,
)
from viatica.spec import TableSpec

Specs = tuple[TableSpec, ...]

DELIVERY_ORDER = ["received_at", "delivery_id"]


def file_names(specs: Sequence[TableSpec]) -> list[str]:
    return [spec.file_name for spec in specs]


def value_by_file_name(
    specs: Sequence[TableSpec], get_value: Callable[[TableSpec], object]
) -> Column:
    """Return the value or expression for the spec matching the row's ``file_name``, or null if none matches."""
    file_name = col("file_name")
    return coalesce(
        *(when(file_name == spec.file_name, lit(get_value(spec))) for spec in specs)
    )


@cache
def block_fault(specs: Specs) -> Column:
    """Return a block's first validation error, or null if the block is valid."""
    text = col("text")
    header_mismatch = delimited.header(text) != value_by_file_name(
        specs, lambda spec: spec.headers
    )
    is_well_formed = value_by_file_name(
        specs, lambda spec: delimited.is_well_formed(text, len(spec.fields))
    )
    return (
        when(text.isNull(), col("fault"))
        .when(text == "", EMPTY_FILE)
        .when((col("first_record") == 0) & header_mismatch, BAD_HEADER)
        .when(~is_well_formed, MALFORMED)
    )


def validate_deliveries(
    blocks: DataFrame, keys: Sequence[str], specs: Specs, **details: Column
) -> DataFrame:
    """Return one validation result per delivery, identified by ``keys``.

    Each row has the ``verdict``, the failing ``file_name``, and one column per table entity with the number of data
    records to load (0 for an invalid delivery). Only these small aggregates are shuffled. Any ``details``
    expressions are evaluated on invalid blocks and reported for the first block that fails the earliest check.
    """
    checks = checks_in_order(file_names(specs))
    labels = split(
        lit("\n".join(f"{error_code}/{name or ''}" for error_code, name in checks)),
        "\n",
    )
    label = concat(block_fault(specs), lit("/"), coalesce("file_name", lit("")))
    record_count = regexp_count("text", lit(delimited.RECORD_PATTERN)) - (
        col("first_record") == 0
    ).cast("int")
    checked = blocks.withColumns(
        {"check": array_position(labels, label), "records": record_count}
    )
    checked = checked.withColumns(
        {name: when(isnotnull("check"), value) for name, value in details.items()}
    )
    error_order = when(isnotnull("check"), struct("check", "first_record"))

    def count_records(spec: TableSpec) -> Column:
        return F.sum(
            when(col("file_name") == spec.file_name, null_to_zero("records"))
        ).alias(spec.entity)

    error_details = (min_by(name, error_order).alias(name) for name in details)
    deliveries = checked.groupBy(*keys).agg(
        F.min("check").alias("check"), *map(count_records, specs), *error_details
    )
    missing = [
        when(isnull(spec.entity), checks.index((MISSING_FILE, spec.file_name)) + 1)
        for spec in specs
    ]
    failure = split(try_element_at(labels, least("check", *missing).cast("int")), "/")
    return deliveries.withColumn("failure", failure).selectExpr(
        *keys,
        f"coalesce(failure[0], '{OK}') AS verdict",
        "nullif(failure[1], '') AS file_name",
        *(f"if(failure IS NULL, {spec.entity}, 0) AS {spec.entity}" for spec in specs),
        *details,
    )


def explain_rejections(
    blocks: DataFrame, keys: Sequence[str], specs: Specs
) -> DataFrame:
    """Return one row per invalid delivery, with its ``verdict`` and any applicable error details.

    The details are the failing ``member_name`` and ``table_name``, the ``expected`` and ``found`` header, the
    ``byte_offset`` of the first undecodable byte, and the ``record_number`` of the first malformed record.
    """
    text, verdict = col("text"), col("verdict")
    malformed_index = value_by_file_name(
        specs, lambda spec: delimited.first_malformed_index(text, len(spec.fields))
    )
    details = {
        "place": col("place"),
        "found": delimited.header(text),
        "at": col("first_record") + malformed_index,
    }
    return (
        validate_deliveries(blocks, keys, specs, **details)
        .filter(~is_valid_delivery())
        .select(
            *keys,
            verdict,
            when(verdict == UNSAFE_PATH, col("place"))
            .otherwise(col("file_name"))
            .alias("member_name"),
            value_by_file_name(specs, lambda spec: spec.raw_table).alias("table_name"),
            when(
                verdict == BAD_HEADER,
                value_by_file_name(specs, lambda spec: spec.headers),
            ).alias("expected"),
            when(verdict == BAD_HEADER, col("found")).alias("found"),
            when(verdict == BAD_ENCODING, col("place").cast("bigint")).alias(
                "byte_offset"
            ),
            when(verdict == MALFORMED, col("at")).alias("record_number"),
        )
    )


def is_valid_delivery() -> Column:
    return col("verdict") == OK


def get_latest_valid_deliveries(verdicts: DataFrame) -> DataFrame:
    """Return the validation result of each sender's latest valid delivery."""
    return last_per_group(
        verdicts.filter(is_valid_delivery()), ["sender"], DELIVERY_ORDER
    )


def extract_data_records(blocks: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return one row per data record: ``keep_cols``, a 1-based ``record_number``, and the unparsed ``record``."""
    return (
        blocks.select(
            *keep_cols,
            "first_record",
            posexplode(delimited.records("text")).alias("offset", "record"),
        )
        .select(*keep_cols, expr("first_record + offset AS record_number"), "record")
        .filter("record_number > 0")
    )


def parse_table_rows(
    blocks: DataFrame, spec: TableSpec, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse the blocks of valid files, returning ``keep_cols`` and the table's columns as non-null strings."""
    return (
        extract_data_records(
            blocks.filter(col("file_name") == spec.file_name), keep_cols
        )
        .select(*keep_cols, delimited.fields(col("record")).alias("fields"))
        .selectExpr(
            *keep_cols,
            *(
                f"coalesce(get(fields, {i}), '') AS {name}"
                for i, name in enumerate(spec.columns)
            ),
        )
    )
