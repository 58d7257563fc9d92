"""Naive reference implementation of delivery validation, processing one character and one archive at a time."""

from __future__ import annotations

import io
import zipfile
import zlib
from dataclasses import dataclass, field, replace
from datetime import datetime

from tests.support.comparing import read_rows
from viatica.spec import TableSpec
from viatica.travel import TABLES

SPEC_BY_FILE_NAME = {spec.file_name: spec for spec in TABLES}


def split_records(text: str) -> tuple[list[list[str]], bool]:
    """Return the parsed CSV records and whether the text ends inside a quoted field."""
    records = []
    values = [""]
    line = ""
    state = "start"
    for character in text:
        if state == "quoted":
            if character == '"':
                state = "closed"
            else:
                values[-1] += character
        elif character in "\r\n":
            records += [values] if line.strip(" \t") else []
            values, line, state = [""], "", "start"
            continue
        elif character == ";":
            values.append("")
            state = "start"
        elif character == '"' and state != "plain":
            values[-1] += '"' if state == "closed" else ""
            state = "quoted"
        else:
            values[-1] += character
            state = "plain"
        line += character
    return records + ([values] if line.strip(" \t") else []), state == "quoted"


def decoded(content: bytes) -> str | None:
    try:
        return content.decode("cp1252")
    except UnicodeDecodeError:
        return None


def parse_file(spec: TableSpec, content: bytes) -> tuple[str | None, list[list[str]]]:
    """Return ``(error_code, [])`` for an invalid file, else ``(None, records)`` padded to the schema width."""
    if decoded(content) is None:
        return "bad_encoding", []
    records, has_unclosed_quote = split_records(decoded(content))
    if records[:1] != [spec.headers]:
        return "bad_header", []
    if has_unclosed_quote or max(map(len, records)) > len(spec.fields):
        return "malformed", []
    return None, [
        record + [""] * (len(spec.fields) - len(record)) for record in records[1:]
    ]


@dataclass
class Delivery:
    verdict: str
    file_name: str | None = None
    tables: dict[TableSpec, list[list[str]]] = field(
        default_factory=lambda: dict.fromkeys(TABLES, [])
    )
    delivery_id: int | None = None
    sender: str | None = None
    received_at: datetime | None = None

    @property
    def counts(self) -> list[int]:
        return [len(self.tables[spec]) for spec in TABLES]


def validate_files(files: dict[str, bytes]) -> Delivery:
    for name in sorted(SPEC_BY_FILE_NAME):
        if not files.get(name):
            return Delivery("empty_file" if name in files else "missing_file", name)
    tables = {}
    for spec in TABLES:
        error_code, tables[spec] = parse_file(spec, files[spec.file_name])
        if error_code:
            return Delivery(error_code, spec.file_name)
    return Delivery("ok", None, tables)


def is_safe(name: str) -> bool:
    depth = 0
    for segment in name.split("/"):
        depth += {"..": -1, ".": 0, "": 0}.get(segment, 1)
        if depth < 0:
            return False
    return not name.startswith("/")


def member_names(payload: bytes) -> list[str] | None:
    try:
        return zipfile.ZipFile(io.BytesIO(payload)).namelist()
    except zipfile.BadZipFile:
        return None


def unzip(payload: bytes) -> dict[str, bytes] | str:
    """Return the archive's contents by member name, or an error code if it is invalid."""
    names = member_names(payload)
    if names is None:
        return "not_zip"
    if not all(map(is_safe, names)):
        return "unsafe_path"
    archive = zipfile.ZipFile(io.BytesIO(payload))
    try:
        return {member.filename: archive.read(member) for member in archive.infolist()}
    except (zipfile.BadZipFile, zlib.error):
        return "corrupt"


def deliveries(source: str) -> list[Delivery]:
    """Validate every archive and return the results in delivery order."""
    results = []
    for row in sorted(
        read_rows(source, "zip_deliveries"),
        key=lambda row: (row["received_at"], row["delivery_id"]),
    ):
        members = unzip(row.pop("payload"))
        delivery = (
            Delivery(members) if isinstance(members, str) else validate_files(members)
        )
        results.append(replace(delivery, **row))
    return results


def latest_valid_deliveries(sorted_deliveries: list[Delivery]) -> list[Delivery]:
    return list(
        {
            delivery.sender: delivery
            for delivery in sorted_deliveries
            if delivery.verdict == "ok"
        }.values()
    )


def read_folder_deliveries(source: str) -> dict[int, Delivery]:
    files_by_folder: dict[int, dict[str, bytes]] = {}
    for row in read_rows(source, "landed_files"):
        files_by_folder.setdefault(row["folder_id"], {})[row["file_name"]] = row[
            "payload"
        ]
    return {
        folder_id: validate_files(files) for folder_id, files in files_by_folder.items()
    }


def raw_rows(loaded_deliveries: list[Delivery], spec: TableSpec) -> list[list[str]]:
    return [
        record for delivery in loaded_deliveries for record in delivery.tables[spec]
    ]
