"""Detect skewed trip keys that have too many detail rows for a single task."""

from __future__ import annotations

from viatica.operators.joins import HotKeys
from viatica.operators.rules import typed_columns
from viatica.plans.dataset import TravelData
from viatica.spec import TableSpec


def find_hot_trip_keys(data: TravelData, spec: TableSpec) -> HotKeys:
    """Find hot ``data.trip_key`` values. Prefer Raw to skip validation, unless the key needs the sender it lacks."""
    if data.has(spec.raw_table) and "sender" not in data.trip_key:
        return HotKeys(data.raw(spec), typed_columns(spec, data.trip_key))
    return HotKeys(data.keyed_rows(spec), data.trip_key)
