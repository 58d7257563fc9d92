"""Streaming sources for the travel tables, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from viatica.functions.values import combine_date_and_time
from viatica.operators.conform import to_typed
from viatica.operators.rules import passes_row_rules
from viatica.plans.dataset import ARCHIVES, REVISIONS, TravelData
from viatica.plans.silver.revisions import get_usable_revisions
from viatica.sinks.warehouse import Warehouse
from viatica.sources.archives import ARCHIVE_PATTERN, as_archives
from viatica.sources.files import normalize_file_listing
from viatica.spec import TableSpec
from viatica.streaming.runner import open_feed, create_stream_reader
from viatica.travel import TICKETS, TRIPS

ARCHIVE_HEADER = "delivery_id bigint, sender string, received_at timestamp_ntz"
REVISION_HEADER = "revision_id bigint, revised_at timestamp_ntz, received_at timestamp_ntz, withdrawn boolean"


def _string_schema(spec: TableSpec) -> str:
    return ", ".join(f"{name} string" for name in spec.columns)


def archive_feed(data: TravelData, warehouse: Warehouse) -> DataFrame:
    """Stream the received archives table, falling back to the ZIP files under the source location."""
    if data.has(ARCHIVES):
        return open_feed(
            warehouse, data.path(ARCHIVES), f"{ARCHIVE_HEADER}, payload binary"
        )
    options = {
        "format": "binaryFile",
        "recursiveFileLookup": True,
        "pathGlobFilter": ARCHIVE_PATTERN,
    }
    return as_archives(
        normalize_file_listing(
            create_stream_reader(data.spark.read.load(data.uri, **options)).load(
                data.uri, **options
            )
        )
    )


def raw_feed(data: TravelData, warehouse: Warehouse, spec: TableSpec) -> DataFrame:
    return open_feed(warehouse, data.path(spec.raw_table), _string_schema(spec))


def revision_feed(data: TravelData, warehouse: Warehouse) -> DataFrame:
    """Stream the usable revisions, including duplicates."""
    return get_usable_revisions(
        open_feed(
            warehouse,
            data.path(REVISIONS),
            f"{REVISION_HEADER}, {_string_schema(TRIPS)}",
        )
    )


def issued_ticket_feed(data: TravelData, warehouse: Warehouse) -> DataFrame:
    """Stream typed tickets that pass the row rules and have a non-null ``issued_at``.

    The foreign key to trips is not checked.
    """
    tickets = raw_feed(data, warehouse, TICKETS).filter(passes_row_rules(TICKETS))
    return (
        to_typed(tickets, TICKETS, ["hora_emissao"])
        .withColumn(
            "issued_at", combine_date_and_time(col("data_emissao"), "hora_emissao")
        )
        .filter(isnotnull("issued_at"))
    )
