"""Builders for small test inputs. All names, numbers and files are synthetic."""

from __future__ import annotations

import io
import os
import warnings
import zipfile
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from viatica.spec import TableSpec
from viatica.travel import TABLES, TRIPS

_TIMESTAMP_TYPE = pa.timestamp("us")
SCHEMAS = {
    spec.raw_table: pa.schema(dict.fromkeys(spec.columns, pa.string()))
    for spec in TABLES
} | {
    "zip_deliveries": pa.schema(
        {
            "delivery_id": pa.int64(),
            "sender": pa.string(),
            "received_at": _TIMESTAMP_TYPE,
            "payload": pa.binary(),
        }
    ),
    "landed_files": pa.schema(
        {
            "file_id": pa.int64(),
            "folder_id": pa.int64(),
            "file_name": pa.string(),
            "payload": pa.binary(),
        }
    ),
    "trip_revisions": pa.schema(
        {
            "revision_id": pa.int64(),
            "revised_at": _TIMESTAMP_TYPE,
            "received_at": _TIMESTAMP_TYPE,
            "withdrawn": pa.bool_(),
        }
        | dict.fromkeys(TRIPS.columns, pa.string())
    ),
}


def append_parquet_file(base_dir: Path, table: str, rows: list[dict]) -> None:
    """Append one Parquet file to a table's directory. Missing columns are written as null."""
    table_dir = base_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_index = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(rows, SCHEMAS[table]),
        table_dir / f"part-{part_index}.parquet",
    )


def write_tables(base_dir: Path, **tables: list[dict]) -> str:
    """Write every table in ``SCHEMAS``, leaving unspecified tables empty."""
    for name in SCHEMAS:
        append_parquet_file(base_dir, name, tables.get(name, []))
    return str(base_dir)


def trip(id_viagem: str | None, **values: str | None) -> dict:
    defaults = {
        "nome_orgao_superior": "Agency",
        "situacao": "Realizada",
        "valor_diarias": "100,00",
    }
    return (
        {"id_viagem": id_viagem, "data_inicio": "10/03/2025", "data_fim": "12/03/2025"}
        | defaults
        | values
    )


def payment(
    id_viagem: str | None, valor: str | None = "10,00", **values: str | None
) -> dict:
    return {
        "id_viagem": id_viagem,
        "tipo_pagamento": "DIÁRIAS",
        "valor": valor,
    } | values


def revision(
    revision_id: int,
    row: dict,
    revised_at: str,
    received_at: str = "",
    withdrawn: bool = False,
) -> dict:
    revised = datetime.fromisoformat(revised_at)
    received = datetime.fromisoformat(received_at or revised_at)
    return row | {
        "revision_id": revision_id,
        "revised_at": revised,
        "received_at": received,
        "withdrawn": withdrawn,
    }


def make_csv_bytes(
    spec: TableSpec,
    rows: Iterable[dict] = (),
    line_ending: str = "\r\n",
    quote_all: bool = False,
) -> bytes:
    def format_field(value: str) -> str:
        needs_quotes = quote_all or any(special in value for special in ';"\r\n')
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    records = [
        spec.headers,
        *([row.get(name) or "" for name in spec.columns] for row in rows),
    ]
    return "".join(
        ";".join(map(format_field, record)) + line_ending for record in records
    ).encode("cp1252", "replace")


def make_delivery_files(**rows_by_entity: list[dict]) -> dict[str, bytes]:
    """Build the four CSV files of a valid delivery from rows keyed by entity name."""
    return {
        spec.file_name: make_csv_bytes(spec, rows_by_entity.get(spec.entity, []))
        for spec in TABLES
    }


def zipped(
    members: Mapping[str, bytes] | list[tuple[str, bytes]],
    compression: int = zipfile.ZIP_DEFLATED,
) -> bytes:
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in (
            members.items() if isinstance(members, Mapping) else members
        ):
            archive.writestr(name, content)
    return buffer.getvalue()


def make_archive_row(
    delivery_id: int,
    payload: bytes,
    sender: str = "post",
    received_at: str = "2025-03-01",
) -> dict:
    timestamp = datetime.fromisoformat(received_at)
    return {
        "delivery_id": delivery_id,
        "sender": sender,
        "received_at": timestamp,
        "payload": payload,
    }


def snapshot(*trip_ids: str) -> dict[str, bytes]:
    """Build delivery files for the given trip IDs, with one payment per trip."""
    return make_delivery_files(
        trips=list(map(trip, trip_ids)), payments=list(map(payment, trip_ids))
    )


def write_file(path: Path, content: bytes, modified: int = 1_000_000) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (modified, modified))
    return str(path)
