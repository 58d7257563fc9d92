"""Strict parsers that convert raw text to typed values. Leading and trailing spaces are ignored."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    ltrim,
    nullif,
    replace,
    rlike,
    substring,
    trim,
    when,
)

_MULTIPLE_OF_FOUR = "(?:0[48]|[2468][048]|[13579][26])"
_ANY_YEAR = "(?!0000)[0-9]{4}"
# Valid day, month and year combinations in the Gregorian calendar.
_VALID_DATE_PATTERNS = (
    {"dd": "0[1-9]|1[0-9]|2[0-8]", "MM": "0[1-9]|1[0-2]", "yyyy": _ANY_YEAR},
    {"dd": "29|30", "MM": "0[13-9]|1[0-2]", "yyyy": _ANY_YEAR},
    {"dd": "31", "MM": "0[13578]|1[02]", "yyyy": _ANY_YEAR},
    {
        "dd": "29",
        "MM": "02",
        "yyyy": f"[0-9][0-9]{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00",
    },
)


@dataclass(frozen=True)
class ValueType:
    """A column's data type and the rules for parsing it from text.

    ``accepts`` checks that text is valid or blank, and ``convert`` converts text that has passed that check.
    They are separate because a query validates every column but converts only those it uses, which
    also keeps the generated code small enough for the JVM to compile.
    """

    name: str
    sql_type: str
    convert: Callable[[Column | str], Column]
    accepts: Callable[[Column | str], Column] | None = None
    max_length: int | None = None

    def parse(self, text: Column | str) -> Column:
        """Parse text, returning null instead of raising an error if it is blank or invalid."""
        return (
            when(self.accepts(text), self.convert(text))
            if self.accepts
            else self.convert(text)
        )


def blank_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces (U+0020 only), returning null if the result is empty."""
    return nullif(trim(text), lit(""))


def _is_blank_or_matches(text: Column | str, pattern: str) -> Column:
    return rlike(text, lit(rf"\A *+(?:{pattern}|) *+\z"))


def text_type(max_length: int) -> ValueType:
    return ValueType("text", "string", blank_to_null, max_length=max_length)


def decimal_type(
    precision: int = 10, scale: int = 2, decimal_sep: str = ",", group_sep: str = "."
) -> ValueType:
    """Build a type for amounts such as ``1234,56`` or ``1.234,56``, which must not overflow after HALF_UP rounding.

    Group separators are only valid between thousands, so ``12.5`` is rejected rather than parsed as 125.
    """
    sql_type = f"decimal({precision},{scale})"
    integer_digits = precision - scale
    group_re = re.escape(group_sep)
    decimal_re = re.escape(decimal_sep)
    number_re = (
        rf"(?:[0-9]++|[0-9]{{1,3}}(?:{group_re}[0-9]{{3}})++)(?:{decimal_re}[0-9]++)?"
    )
    overflow_re = rf"(?:[0-9]{group_re}?+){{{integer_digits + 1}}}"
    rounding_overflow_re = (
        rf"(?:9{group_re}?+){{{integer_digits}}}{decimal_re}9{{{scale}}}[5-9]"
    )
    pattern = (
        rf"[+-]?+(?![0{group_re}]*+(?:{overflow_re}|{rounding_overflow_re})){number_re}"
    )

    def convert(text: Column | str) -> Column:
        return replace(
            replace(text, lit(group_sep)), lit(decimal_sep), lit(".")
        ).try_cast(sql_type)

    return ValueType(
        "amount", sql_type, convert, lambda text: _is_blank_or_matches(text, pattern)
    )


def date_type(date_format: str = "dd/MM/yyyy") -> ValueType:
    """Build a type for valid, zero-padded calendar dates with ``dd``, ``MM`` and ``yyyy`` in any order.

    Dates are rearranged to ISO format and cast, so the session's time zone and parser policy have no effect.
    """
    template = re.sub("dd|MM|yyyy", r"(?:{\g<0>})", re.escape(date_format))
    pattern = "|".join(
        template.format(**part_patterns) for part_patterns in _VALID_DATE_PATTERNS
    )

    def convert(text: Column | str) -> Column:
        parts = (
            substring(ltrim(text), date_format.index(part) + 1, len(part))
            for part in ("yyyy", "MM", "dd")
        )
        return concat_ws("-", *parts).try_cast("date")

    return ValueType(
        "date", "date", convert, lambda text: _is_blank_or_matches(text, pattern)
    )


def integer_type() -> ValueType:
    """Build a type for 32-bit integers written as digits with an optional sign."""

    def convert(text: Column | str) -> Column:
        return trim(text).try_cast("int")

    def accepts(text: Column | str) -> Column:
        return _is_blank_or_matches(text, "[+-]?[0-9]++") & (
            convert(text).isNotNull() | (trim(text) == "")
        )

    return ValueType("integer", "int", convert, accepts)


AMOUNT = decimal_type()
DATE = date_type()
INTEGER = integer_type()
parse_decimal = AMOUNT.parse
parse_date = DATE.parse
parse_integer = INTEGER.parse


def combine_date_and_time(date: Column, text: Column | str) -> Column:
    """Combine ``date`` and a strict ``HH:mm`` time into a ``timestamp_ntz``. Return null if the time is invalid."""
    trimmed = trim(text)
    timestamp = concat(date.cast("string"), lit(" "), trimmed).try_cast("timestamp_ntz")
    return when(trimmed.rlike(r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]\z"), timestamp)
