"""Zoned date-time text to UTC instants, with the calendar checked.

Spark's own parsers accept text the ingest rules refuse (no zone, a space for
``T``, bare dates) and refuse some they accept (minutes without seconds,
offsets beyond ±18:00). So the text's shape is compared with the few allowed,
the fields are assembled with ``try_make_timestamp`` in UTC (NULL for a day
that does not exist, such as February 30th) and the offset is subtracted in
minutes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ZONES = ("Z", "+99:99", "-99:99")
_MINUTES, _SECONDS = "9999-99-99T99:99", "9999-99-99T99:99:99"


def _shape(text: Column) -> Column:
    """``text`` with every digit as 9: what kind of date-time it is, whatever its numbers."""
    return F.regexp_replace(text, "[0-9]", "9")


def _without_fraction(shape: Column, most_digits: str) -> Column:
    """Drop a fraction that directly follows the seconds."""
    return F.regexp_replace(shape, rf"(T99:99:99)\.9{{1,{most_digits}}}(?!9)", "$1")


def _assemble(text: Column, fraction_digits: int) -> tuple[Column, Column]:
    """(instant, fields_in_range) from text already known to have an allowed shape.

    After the check of its shape the fields sit at fixed positions:
    ``YYYY-MM-DDTHH:MM`` then optional ``:SS``, an optional fraction, and a
    zone that is ``Z``/``z`` or the last six characters ``±HH:MM``.
    """

    def num(col: Column) -> Column:
        return F.coalesce(col.try_cast("int"), F.lit(0))

    year = num(F.substring(text, 1, 4))
    month = num(F.substring(text, 6, 2))
    day = num(F.substring(text, 9, 2))
    hour = num(F.substring(text, 12, 2))
    minute = num(F.substring(text, 15, 2))
    second = F.when(F.substring(text, 17, 1) == ":", num(F.substring(text, 18, 2))).otherwise(0)
    digits = F.regexp_extract(text, r"\.([0-9]+)", 1)
    fraction = F.rpad(F.substring(digits, 1, fraction_digits), fraction_digits, "0")
    seconds = F.concat(second.cast("string"), F.lit("."), fraction).cast("decimal(16,6)")
    zulu = F.upper(F.substring(text, -1, 1)) == "Z"
    off_hours = F.when(zulu, 0).otherwise(num(F.substring(text, -5, 2)))
    off_minutes = F.when(zulu, 0).otherwise(num(F.substring(text, -2, 2)))
    sign = F.when(~zulu & (F.substring(text, -6, 1) == "-"), F.lit(-1)).otherwise(F.lit(1))
    local = F.try_make_timestamp(year, month, day, hour, minute, seconds, F.lit("UTC"))
    # The other fields are checked by making ``local``; it takes second 60 for the next minute.
    in_range = (second <= 59) & (off_hours <= 23) & (off_minutes <= 59)
    instant = F.timestamp_add("MINUTE", -(sign * (off_hours * 60 + off_minutes)), local)
    return instant, in_range & local.isNotNull()


def parse_event_time(trimmed: Column) -> tuple[Column, Column, Column]:
    """Rules for an event's ``occurred_at`` text (already trimmed).

    Returns ``(has_zone, valid, instant)``: ``has_zone`` false means the text
    is ambiguous; ``valid`` false means it is not a real zoned date-time. The
    instant is truncated to milliseconds.
    """
    shape = _shape(trimmed)
    has_zone = shape.endswith("Z") | F.right(shape, F.lit(6)).isin(*_ZONES[1:])
    matches = _without_fraction(shape, "").isin(*(t + z for t in (_MINUTES, _SECONDS) for z in _ZONES))
    instant, ok = _assemble(trimmed, 3)
    # Of the texts that match, Spark's own parser refuses some real ones and takes no other; it looks at the text once.
    valid = matches & (trimmed.try_cast("timestamp").isNotNull() | ok)
    return has_zone, valid, F.when(valid, instant)


def parse_request_bound(text: Column) -> tuple[Column, Column]:
    """Rules for a request's window bound, taken as sent (no trimming).

    Returns ``(valid, instant)``. Fractions beyond microseconds are truncated.
    """
    shape = _without_fraction(F.translate(_shape(text), "tz", "TZ"), "9")
    matches = shape.isin(*(_SECONDS + z for z in _ZONES))
    instant, ok = _assemble(text, 6)
    valid = F.coalesce(matches & ok, F.lit(False))
    return valid, F.when(valid, instant)


def iso_millis(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.sssZ`` text of a UTC instant."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
