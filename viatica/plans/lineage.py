"""Lineage metadata for warehouse layers: the Raw version behind each Silver table, and surrogate key high-water marks.

Updates are made to the warehouse properties, so the caller's commit publishes them along with its tables.
"""

from __future__ import annotations

from viatica.operators.numbering import next_id
from viatica.sinks.warehouse import Warehouse
from viatica.spec import TableSpec
from viatica.travel import TABLES, TRIPS

APPLIED_REVISIONS = "applied_revisions"


def mark_raw_changed(warehouse: Warehouse) -> None:
    """Increment the Raw version, which makes every stored Silver table stale."""
    warehouse.properties |= {
        "raw_version": _raw_version(warehouse) + 1,
        "finished_layer": "raw",
    }


def mark_silver_current(
    warehouse: Warehouse, spec: TableSpec, first_free_id: int = 1
) -> None:
    """Mark a Silver table as up to date with Raw. IDs below ``first_free_id`` must not be reused."""
    warehouse.properties[f"raw_behind:{spec.silver_table}"] = _raw_version(warehouse)
    warehouse.properties[f"first_free_id:{spec.silver_table}"] = first_free_id
    if spec is TRIPS:
        warehouse.drop(APPLIED_REVISIONS)


def mark_silver_conformed(warehouse: Warehouse) -> None:
    """Mark all four Silver tables as validated together. Referential integrity holds until one of them changes."""
    warehouse.properties |= {
        "conformed_silver": _silver_version(warehouse),
        "finished_layer": "silver",
    }


def has_current_silver(warehouse: Warehouse, *specs: TableSpec) -> bool:
    """Return whether the given Silver tables exist and were built from the current Raw version."""
    return all(
        warehouse.last_write(spec.silver_table)
        and warehouse.properties.get(f"raw_behind:{spec.silver_table}", 0)
        == _raw_version(warehouse)
        for spec in specs
    )


def has_conformed_silver(warehouse: Warehouse) -> bool:
    is_unchanged = warehouse.properties.get("conformed_silver") == _silver_version(
        warehouse
    )
    return is_unchanged and has_current_silver(warehouse, *TABLES)


def next_silver_id(warehouse: Warehouse, spec: TableSpec) -> int:
    """Return the table's next surrogate key, without reusing the keys of deleted rows."""
    next_id_from_table = next_id(warehouse.read(spec.silver_table), spec.identity)
    return max(
        next_id_from_table,
        warehouse.properties.get(f"first_free_id:{spec.silver_table}", 1),
    )


def _raw_version(warehouse: Warehouse) -> int:
    return warehouse.properties.get("raw_version", 0)


def _silver_version(warehouse: Warehouse) -> str:
    return " ".join(str(warehouse.last_write(spec.silver_table)) for spec in TABLES)
