"""List, validate, extract and read ZIP archives. Invalid archives are reported in the output instead of raising.

Each archive is represented by a row with ``delivery_id``, ``sender``, ``received_at``, and a ``payload`` or a ``path``.
"""

from __future__ import annotations

import hashlib
import lzma
import os
import posixpath
import struct
import zlib
from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator
from typing import BinaryIO
from zipfile import BadZipFile, ZipFile, ZipInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, element_at, split, xxhash64

from viatica.sources.blocks import BLOCK_BYTES, BLOCK_SCHEMA, split_into_blocks
from viatica.sources.files import (
    create_file,
    create_folder,
    file_exists,
    list_files,
    map_files,
)
from viatica.sources.members import open_member
from viatica.sources.verdicts import CORRUPT, NOT_ZIP, UNSAFE_PATH

ARCHIVE_COLUMNS = ["delivery_id", "sender", "received_at"]
ARCHIVE_PATTERN = "*.[zZ][iI][pP]"

# Exceptions raised by zipfile and its decompressors for corrupt, encrypted or unsupported content.
_CORRUPTION_ERRORS = (
    BadZipFile,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
    lzma.LZMAError,
    struct.error,
    zlib.error,
)
# Maximum path length supported by all storage backends. Some reject longer paths.
_MAX_PORTABLE_PATH_BYTES = 255


class _ArchiveRejectedError(Exception):
    """Raised with an archive's rejection reason and, if known, the member that caused it."""

    def __init__(self, reason: str, member: str | None = None):
        super().__init__(reason)
        self.member = member


def list_archives(spark: SparkSession, location: str) -> DataFrame:
    """Recursively list the ZIP files at ``location``."""
    return as_archives(list_files(spark, location, ARCHIVE_PATTERN))


def as_archives(files_df: DataFrame) -> DataFrame:
    """Convert a file listing to archive rows, using the parent folder name as the sender."""
    return files_df.select(
        xxhash64("path", "modified_at").alias("delivery_id"),
        element_at(split("path", "/"), -2).alias("sender"),
        col("modified_at").alias("received_at"),
        "path",
    )


def is_safe_path(name: str) -> bool:
    """Return whether the member path stays inside the extraction folder (no path traversal)."""
    return posixpath.normpath(name).partition("/")[0] not in ("", "..")


def _open_zip(stream: BinaryIO) -> ZipFile:
    try:
        return ZipFile(stream)
    except _CORRUPTION_ERRORS as error:
        raise _ArchiveRejectedError(NOT_ZIP) from error


def _read_members(
    archive: ZipFile, file_names: Collection[str] = (), shapes_only: bool = False
) -> Iterator[tuple]:
    """Validate all paths, then verify every member's checksum, yielding blocks for those in ``file_names``."""
    last_member_by_name = {
        member.orig_filename: member for member in archive.infolist()
    }
    for name in last_member_by_name:
        if not is_safe_path(name):
            raise _ArchiveRejectedError(UNSAFE_PATH, name)
    try:
        for member in archive.infolist():
            name = member.orig_filename
            with open_member(archive, member) as content:
                if name in file_names and last_member_by_name[name] is member:
                    yield from (
                        (name, *block)
                        for block in split_into_blocks(content, shapes_only=shapes_only)
                    )
                while content.read(BLOCK_BYTES):
                    pass
    except _CORRUPTION_ERRORS as error:
        raise _ArchiveRejectedError(CORRUPT) from error


def list_archive_entries(archives_df: DataFrame) -> DataFrame:
    """Return one row per ZIP entry with its path safety status, without extracting anything."""

    def list_entries(stream: BinaryIO, _: dict) -> Iterable[tuple]:
        try:
            names = [member.orig_filename for member in _open_zip(stream).infolist()]
        except _ArchiveRejectedError:
            return [(0, None, NOT_ZIP, False)]
        statuses = ["safe" if is_safe_path(name) else "unsafe" for name in names]
        all_safe = "unsafe" not in statuses
        return (
            (position, *entry, all_safe)
            for position, entry in enumerate(zip(names, statuses), 1)
        )

    schema = "position int, member_name string, status string, archive_safe boolean"
    return map_files(archives_df, ["delivery_id"], list_entries, schema)


def read_archive_blocks(
    archives_df: DataFrame, file_names: Collection[str], shapes_only: bool = False
) -> DataFrame:
    """Read the members in ``file_names`` as blocks, followed by one status row per archive.

    The status row has a null ``file_name`` and holds the archive's ``fault``, if any. Corruption may be detected
    after some blocks have been emitted, so callers must only load blocks from valid archives.
    See ``split_into_blocks`` for ``shapes_only``.
    """

    def read_blocks(stream: BinaryIO, _: dict) -> Iterator[tuple]:
        try:
            yield from _read_members(_open_zip(stream), file_names, shapes_only)
            yield None, None, None, None, None
        except _ArchiveRejectedError as error:
            yield None, None, None, str(error), error.member

    return map_files(
        archives_df, ARCHIVE_COLUMNS, read_blocks, f"file_name string, {BLOCK_SCHEMA}"
    )


def unpack_archives(archives_df: DataFrame, folder: str) -> DataFrame:
    """Extract each valid archive to ``folder/<archive digest>/<delivery_id>`` when the result is evaluated.

    Returns one row per file. A rejected archive writes no files and produces a single row with its ``fault``. If a
    member's path conflicts with another or is rejected by the storage backend, a hash of its name is used instead.
    Paths are content-addressed, so existing files are not rewritten.
    """

    def extract_archive(stream: BinaryIO, delivery: dict) -> Iterator[tuple]:
        try:
            archive = _open_zip(stream)
            list(_read_members(archive))
        except _ArchiveRejectedError as error:
            yield None, None, None, None, str(error)
            return
        stream.seek(0)
        output_dir = f"{folder}/{hashlib.file_digest(stream, 'sha256').hexdigest()[:32]}/{delivery['delivery_id']}"
        for relative_path, member in _resolve_member_paths(archive).items():
            try:
                yield from _extract_member(
                    archive, member, f"{output_dir}/{relative_path}"
                )
            except OSError:
                if (
                    len(f"{output_dir}/{relative_path}".encode())
                    <= _MAX_PORTABLE_PATH_BYTES
                ):
                    raise
                yield from _extract_member(
                    archive,
                    member,
                    f"{output_dir}/{_hash_member_name(member.orig_filename)}",
                )

    schema = (
        "file_name string, path string, size_bytes bigint, sha256 string, fault string"
    )
    return map_files(archives_df, ["delivery_id"], extract_archive, schema)


def _resolve_member_paths(archive: ZipFile) -> dict[str, ZipInfo]:
    """Return the members keyed by output path, relative to the archive's extraction folder."""
    members = {member.orig_filename: member for member in archive.infolist()}
    paths = {name: posixpath.normpath(name) for name in members}
    folders = {"."} | {path for name, path in paths.items() if name.endswith("/")}
    sorted_paths = sorted(paths.values())

    def has_children(path: str) -> bool:
        child_index = bisect_left(sorted_paths, f"{path}/")
        return child_index < len(sorted_paths) and sorted_paths[child_index].startswith(
            f"{path}/"
        )

    members_by_path: dict[str, ZipInfo] = {}
    for name in sorted(members, key=lambda name: paths[name] != name):
        path = paths[name]
        has_conflict = not name.endswith("/") and (
            path in members_by_path or path in folders or has_children(path)
        )
        members_by_path[
            _hash_member_name(name) if has_conflict or "\0" in path else path
        ] = members[name]
    return members_by_path


def _hash_member_name(name: str) -> str:
    return f"member-{hashlib.sha256(name.encode()).hexdigest()}"


def _extract_member(archive: ZipFile, member: ZipInfo, path: str) -> Iterator[tuple]:
    """Extract a member unless it already exists, and yield its metadata row. Folders yield no row."""
    if member.orig_filename.endswith("/"):
        return create_folder(path)
    size, digest = 0, hashlib.sha256()
    with (
        open_member(archive, member) as content,
        open(os.devnull, "wb") if file_exists(path) else create_file(path) as output,
    ):
        while chunk := content.read(BLOCK_BYTES):
            output.write(chunk)
            digest.update(chunk)
            size += len(chunk)
    yield member.orig_filename, path, size, digest.hexdigest(), None
