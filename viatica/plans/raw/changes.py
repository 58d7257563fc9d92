"""Change detection between consecutive snapshots from the same sender."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from viatica.functions import delimited
from viatica.functions.measures import null_to_zero
from viatica.jobs import job
from viatica.operators.windows import next_row, with_window_columns, previous_row
from viatica.plans.dataset import TravelData
from viatica.plans.raw.layer import archive_verdicts, stage_archives
from viatica.runtime import materialize
from viatica.sinks.warehouse import Warehouse
from viatica.sources.blocks import join_blocks_to_owners
from viatica.sources.deliveries import (
    DELIVERY_ORDER,
    extract_data_records,
    is_valid_delivery,
    value_by_file_name,
)
from viatica.spec import TableSpec
from viatica.travel import TABLES

CHANGE_SET = "delivery_changes"


def _get_valid_deliveries(archives: DataFrame) -> DataFrame:
    """Return valid deliveries with their record counts and the sender's previous and next valid delivery IDs."""
    valid_df = materialize(
        archive_verdicts(archives).filter(is_valid_delivery()), "verdicts"
    )
    windowed_df = with_window_columns(
        valid_df,
        ["sender"],
        DELIVERY_ORDER,
        before=previous_row("delivery_id"),
        after=next_row("delivery_id"),
    )
    adjacent_id_exprs = [
        "before.delivery_id AS previous_delivery_id",
        "after.delivery_id AS next_delivery_id",
    ]
    return materialize(
        windowed_df.selectExpr(*valid_df.columns, *adjacent_id_exprs), "deliveries"
    )


def _find_changed_records(blocks: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the records whose occurrence count changed in each delivery, with the delta in ``copies``.

    Each record counts +1 for its own delivery and -1 for the next, so a single aggregation replaces a self-join.
    The grouping key includes the record, which distributes even a very large delivery across all tasks.
    """
    id_cols = ["delivery_id", "next_delivery_id"]
    delivery_metadata = deliveries.select(
        *id_cols, greatest(*(spec.entity for spec in TABLES)).alias("last_record")
    )
    records = extract_data_records(
        join_blocks_to_owners(blocks, delivery_metadata, "delivery_id"),
        [*id_cols, "file_name"],
    )
    padded_fields = delimited.pad_fields(
        col("fields"), value_by_file_name(TABLES, lambda spec: len(spec.fields))
    )
    return (
        records.withColumn("fields", delimited.fields(col("record")))
        .select(
            *id_cols,
            value_by_file_name(TABLES, lambda spec: spec.raw_table).alias("table_name"),
            padded_fields.alias("fields"),
        )
        .select(
            posexplode(array(*id_cols)).alias("is_earlier", "delivery_id"),
            "table_name",
            "fields",
        )
        .filter(isnotnull("delivery_id"))
        .groupBy("delivery_id", "table_name", "fields")
        .agg(F.sum(1 - 2 * col("is_earlier")).alias("copies"))
        .filter("copies != 0")
    )


@job
def delivery_diff(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Count added, removed and unchanged records per valid delivery and table, and flag resends with no changes.

    Records are compared by their decoded values, and duplicates are counted. The changed records are written to
    ``delivery_changes``, where ``copies`` is positive for additions and negative for removals.
    """
    archives = TravelData(spark, source).archives()
    deliveries = _get_valid_deliveries(archives)
    blocks = stage_archives(archives, deliveries)
    changes = Warehouse(spark, target).publish(
        CHANGE_SET, _find_changed_records(blocks, deliveries)
    )

    delta = col("copies")
    change_signs = {"added": 1, "removed": -1}
    change_counts = changes.groupBy("delivery_id").agg(
        *(
            F.sum(
                when(
                    (col("table_name") == spec.raw_table) & (delta * sign > 0),
                    F.abs(delta),
                )
            ).alias(f"{spec.entity}_{change_type}")
            for spec in TABLES
            for change_type, sign in change_signs.items()
        )
    )

    def build_table_diff(spec: TableSpec) -> Column:
        added, removed = (
            null_to_zero(f"{spec.entity}_{change_type}") for change_type in change_signs
        )
        return struct(
            lit(spec.raw_table).alias("table_name"),
            "sender",
            "previous_delivery_id",
            added.alias("added"),
            removed.alias("removed"),
            (col(spec.entity) - added).alias("kept"),
        )

    return deliveries.join(
        change_counts.withColumn("changed", lit(True)), "delivery_id", "left"
    ).select(
        "delivery_id",
        inline(array(*map(build_table_diff, TABLES))),
        (isnotnull("previous_delivery_id") & isnull("changed")).alias("resend"),
    )
