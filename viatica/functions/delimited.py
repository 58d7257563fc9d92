"""Column expressions for lossless parsing and serialization of semicolon-delimited text.

Records end with CRLF, LF or CR, and lines containing only spaces and tabs are skipped. A leading quote starts a
quoted field, in which ``""`` is an escaped quote and everything else is literal. Quotes elsewhere are literal.

Spark's CSV source is unsuitable here: it converts empty fields to nulls, rewrites quoted line breaks,
accepts unclosed quotes, and cannot split files with multiline fields.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

# Repetition is possessive throughout, so matching takes linear time and constant stack space on any input.
FIELD_PATTERN = r'(?>(?:"[^"]*"?)*+[^;\r\n]*)'
_CLOSED_FIELD_PATTERN = r'(?>(?:"[^"]*")*+(?!")[^;\r\n]*)'
# From the start of a non-blank line, match unquoted text, a quoted section that starts a field, or a literal quote.
RECORD_PATTERN = (
    r'(?<![^\r\n])(?=[ \t]*+[^\r\n])(?:[^"\r\n]+|(?<![^;\r\n])(?:"[^"]*"?)++|")++'
)

# Placeholder for separators while unquoting. No cp1252 byte decodes to it, so it cannot collide with the data.
_SEPARATOR_SENTINEL = "\x81"


def records(text: Column | str) -> Column:
    """Split text into an array of raw records."""
    return regexp_extract_all(text, lit(RECORD_PATTERN), 0)


def fields(record: Column) -> Column:
    """Split a record into unquoted field values. The record must have been decoded from cp1252."""
    marked = regexp_replace(
        record, rf"\G({FIELD_PATTERN});", f"$1{_SEPARATOR_SENTINEL}"
    )
    # Treat "a""b" as adjacent quoted segments: strip both quotes from the first and the closing quote from the rest.
    unquoted = regexp_replace(
        marked, rf'(?<![^{_SEPARATOR_SENTINEL}])"([^"]*)"?|\G("[^"]*)"?', "$1$2"
    )
    return when(record.contains('"'), split(unquoted, _SEPARATOR_SENTINEL)).otherwise(
        split(record, ";")
    )


def header(text: Column | str) -> Column:
    """Return the fields of the first record, or an empty array if there are no records."""
    first_record = regexp_extract(text, RECORD_PATTERN, 0)
    return when(first_record != "", fields(first_record)).otherwise(
        array().cast("array<string>")
    )


def pad_fields(values: Column, num_fields: Column) -> Column:
    """Right-pad ``values`` with empty strings to ``num_fields`` elements."""
    return concat(values, array_repeat(lit(""), num_fields - size(values)))


def is_well_formed(text: Column, max_fields: int) -> Column:
    """Check that every quoted field is closed and no record has more than ``max_fields`` fields."""
    record_pattern = (
        rf"{_CLOSED_FIELD_PATTERN}(?:;{_CLOSED_FIELD_PATTERN}){{0,{max_fields - 1}}}+"
    )
    return text.rlike(rf"\A(?:{record_pattern}(?:[\r\n]++|\z))*+\z")


def first_malformed_index(text: Column, max_fields: int) -> Column:
    """Return the 0-based index of the first malformed record, assuming ``text`` contains one."""
    return (
        array_position(
            transform(records(text), lambda record: is_well_formed(record, max_fields)),
            False,
        )
        - 1
    )


def has_unclosed_quote(record: Column) -> Column:
    return record.contains('"') & ~record.rlike(
        rf"\A{_CLOSED_FIELD_PATTERN}(?:;{_CLOSED_FIELD_PATTERN})*+\z"
    )


def to_record(values: Iterable[Column]) -> Column:
    """Serialize values as a CRLF-terminated record, writing nulls as empty fields."""

    def format_field(value: Column) -> Column:
        quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
        return when(value.rlike(r'[;"\r\n]'), quoted).otherwise(
            coalesce(value, lit(""))
        )

    return concat(concat_ws(";", *map(format_field, values)), lit("\r\n"))
