"""Delivery validation status codes and the order in which the checks apply."""

from __future__ import annotations

from collections.abc import Sequence

OK = "ok"
NOT_ZIP = "not_zip"
UNSAFE_PATH = "unsafe_path"
CORRUPT = "corrupt"
MISSING_FILE = "missing_file"
EMPTY_FILE = "empty_file"
BAD_ENCODING = "bad_encoding"
BAD_HEADER = "bad_header"
MALFORMED = "malformed"


def checks_in_order(file_names: Sequence[str]) -> list[tuple[str, str | None]]:
    """Return (error code, file name) pairs in priority order. A delivery's first failed check is its verdict."""
    return [
        *((error_code, None) for error_code in (NOT_ZIP, UNSAFE_PATH, CORRUPT)),
        *(
            (error_code, name)
            for name in sorted(file_names)
            for error_code in (MISSING_FILE, EMPTY_FILE)
        ),
        *(
            (error_code, name)
            for name in file_names
            for error_code in (BAD_ENCODING, BAD_HEADER, MALFORMED)
        ),
    ]
