"""Row keys, fingerprints and component IDs for operators that compare documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from viatica.operators.graphs import connected_components
from viatica.operators.joins import salted_join
from viatica.operators.numbering import assign_dense_ids


def document_order(id_col: str, content_col: str) -> list[Column]:
    """Return sort expressions that order by ID, nulls last, with a content hash as the tiebreaker."""
    return [asc_nulls_last(id_col), xxhash64(content_col)]


def with_keys(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Pack each row into a ``row`` struct and add a unique ``key`` that increases in ``document_order``.

    Unique integer IDs are used directly as keys, without reading or shuffling content. Otherwise the rows are
    sorted, numbered and materialized once. The struct prevents name collisions between input and internal columns.
    """
    packed = df.select(struct("*").alias("row"))
    id_field = f"row.{id_col}"
    if isinstance(packed.select(id_field).schema[0].dataType, IntegralType):
        row_count, distinct_count = packed.agg(
            count("*"), count_distinct(id_field)
        ).first()
        if row_count == distinct_count:
            return packed.select(col(id_field).cast("bigint").alias("key"), "row")
    return assign_dense_ids(
        packed, "key", order=document_order(id_field, f"row.{content_col}")
    )


def replace_text(keyed: DataFrame, text: Column) -> DataFrame:
    """Unpack keyed rows with ``text`` replaced. Recompute ``n_chars``, if present, where the text changed."""
    row_schema = keyed.schema["row"].dataType
    row = col("row").withField("text", col("new_text"))
    if "n_chars" in row_schema.names:
        text_changed = col("new_text") != col("row.text")
        length = F.length("new_text").cast(row_schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(text_changed, length).otherwise(col("row.n_chars"))
        )
    return (
        keyed.select("row", text.alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )


def fingerprint(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the columns, wide enough to make collisions negligible in any corpus."""
    return struct(
        xxhash64(*columns).alias("high"), xxhash64(lit(1), *columns).alias("low")
    )


def mark_component_representatives(
    keyed: DataFrame, edges: DataFrame, id_col: str
) -> DataFrame:
    """Return each row's ``key``, ID and ``component_id``, with ``kept`` marking the lowest key in each component.

    ``edges`` holds ``source`` and ``target`` keys. A row with no edges forms a singleton component.
    """
    ids = keyed.select("key", f"row.{id_col}")
    members = connected_components(edges).toDF("key", "component")
    roots = members.groupBy("component").agg(F.min("key").alias("key")).join(ids, "key")
    roots = roots.select(
        "component", col("key").alias("first_key"), col(id_col).alias("first_id")
    )
    return ids.join(salted_join(members, roots, ["component"]), "key", "left").select(
        "key",
        id_col,
        coalesce("first_id", id_col).alias("component_id"),
        (coalesce("first_key", "key") == col("key")).alias("kept"),
    )
