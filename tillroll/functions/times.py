"""Column expressions for purchase times. Timestamps are timezone-naive UTC, independent of the session time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, 'T' or a space, HH:mm:ss, an optional fraction, and an optional 'Z' or offset up to 18 hours.
ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
    r"(?:Z|[+-](?:(?:0\d|1[0-7]):[0-5]\d|18:00))?\z"
)
UNKNOWN_MONTH = "unknown"

_FORMAT_FIELDS = ("yyyy", "MM", "dd", "HH", "mm", "ss")


def parse_time(
    column: str, strict: bool = False, formats: Sequence[str] = ()
) -> Column:
    """Parse ISO-style strings to UTC, applying any offset. Strings matching one of ``formats`` are assumed to be UTC.

    A format must contain ``yyyy``, ``MM`` and ``dd``, may contain ``HH``, ``mm`` and ``ss``, and is otherwise literal.
    Malformed strings and invalid timestamps return null, or fail the job if ``strict`` is set.
    """
    text = F.coalesce(*(_to_iso_string(F.col(column), fmt) for fmt in formats), column)
    sign = F.substring(text, -6, 1)
    offset_minutes = F.substring(text, -5, 2).try_cast("int") * 60 + F.substring(
        text, -2, 2
    ).try_cast("int")
    utc_shift = (
        F.when(sign == "+", -offset_minutes)
        .when(sign == "-", offset_minutes)
        .otherwise(0)
    )
    parsed = F.when(
        text.rlike(ISO_TIMESTAMP_PATTERN),
        F.timestamp_add("MINUTE", utc_shift, text.try_cast("timestamp_ntz")),
    )
    if not strict:
        return parsed
    parse_error = F.raise_error(
        F.concat(F.lit(f"unreadable time in {column}: "), column)
    )
    return F.coalesce(parsed, F.when(text.isNotNull(), parse_error))


def is_unparseable_time(column: str) -> Column:
    """Return true for non-null strings that :func:`parse_time` cannot parse."""
    return F.col(column).isNotNull() & parse_time(column).isNull()


def month_start(column: str) -> Column:
    """Return the first day of a timestamp's month as a date."""
    return F.trunc(F.col(column).cast("date"), "month")


def month_label_sql(column: str) -> str:
    """Return SQL that formats a date or timestamp column as ``yyyy-MM``, or ``unknown`` if it is null."""
    return f"coalesce(substring_index(cast(`{column}` AS string), '-', 2), '{UNKNOWN_MONTH}')"


def _to_iso_string(text: Column, fmt: str) -> Column:
    """Convert strings that exactly match ``fmt`` to ISO format; return null for all others."""
    if any(fmt.count(field) != 1 for field in _FORMAT_FIELDS[:3]):
        raise ValueError(f"the time format {fmt!r} needs yyyy, MM and dd, each once")
    pattern = re.sub(
        "|".join(_FORMAT_FIELDS), lambda match: r"\d" * len(match[0]), re.escape(fmt)
    )
    parts = (
        F.substring(text, fmt.find(name) + 1, len(name)) if name in fmt else F.lit("00")
        for name in _FORMAT_FIELDS
    )
    return F.when(
        text.rlike(rf"\A{pattern}\z"), F.format_string("%s-%s-%s %s:%s:%s", *parts)
    )
