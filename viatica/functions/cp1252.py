"""Column expressions for decoding cp1252 binary data.

Spark supports cp1252 only behind a legacy setting, and then silently replaces undefined bytes. ISO-8859-1
differs from cp1252 only from 0x80 to 0x9F, so these expressions decode as ISO-8859-1 and remap that range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_count, regexp_instr, translate, when

ENCODING = "cp1252"

# The five bytes that are undefined in cp1252.
UNDEFINED_BYTES = b"\x81\x8d\x8f\x90\x9d"

_REMAPPED_BYTES = bytes(
    byte for byte in range(0x80, 0xA0) if byte not in UNDEFINED_BYTES
)
_UNDEFINED = f"[{UNDEFINED_BYTES.decode('latin-1')}]"


def _decode_latin1(data: Column | str) -> Column:
    return F.decode(data, "ISO-8859-1")


def undefined_byte_count(data: Column | str) -> Column:
    return regexp_count(_decode_latin1(data), lit(_UNDEFINED)).cast("bigint")


def first_undefined_offset(data: Column | str) -> Column:
    """Return the 0-based offset of the first undefined byte, or null if there is none."""
    position = regexp_instr(_decode_latin1(data), lit(_UNDEFINED))
    return when(undefined_byte_count(data) > 0, position.cast("bigint") - 1)


def decode(data: Column | str) -> Column:
    """Decode cp1252 bytes to a string, returning null if any byte is undefined."""
    text = _decode_latin1(data)
    remapped = translate(
        text, _REMAPPED_BYTES.decode("latin-1"), _REMAPPED_BYTES.decode(ENCODING)
    )
    return when(undefined_byte_count(data) == 0, remapped)
