"""Timestamp parsing and rendering as built-in column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted payload timestamps: a calendar date (year 0001 or later), an
# optional time of day after 'T' or a space, and an optional 'Z' or +hh:mm /
# -hh:mm offset after the time.
ISO_TIMESTAMP = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[T ](?:[01][0-9]|2[0-3]):[0-5][0-9]"
    r"(?::[0-5][0-9](?:\.([0-9]+))?)?"
    r"(Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])?)?\z"
)
UTC_NAMES = ("UTC", "Z", "+00:00", "GMT", "Etc/UTC")
_OFFSET = re.compile(r"[+-](?:[01][0-9]|2[0-3]):[0-5][0-9]")
MICROS_PER_SECOND = 1_000_000


def _offset_minutes(offset: Column) -> Column:
    """Minutes east of UTC of a +hh:mm / -hh:mm text."""
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    return sign * (F.substring(offset, 2, 2).try_cast("int") * 60 + F.substring(offset, 5, 2).try_cast("int"))


def parse_iso_timestamp(text: Column, naive_tz: str = "UTC") -> Column:
    """The instant a timestamp text names, or null when the text is not accepted.

    Dates must exist (no 30 February).  A date alone means midnight.  Fractions
    beyond microseconds are cut off.  An offset is subtracted (12:00+02:00 is
    10:00 UTC); a text without one is wall-clock time in ``naive_tz``.

    The strict pattern decides what is accepted.  The wall-clock part is then
    completed to ``yyyy-MM-ddTHH:mm:ss[.f]`` and read by Spark's cast as UTC,
    and the offset is subtracted arithmetically, so the result depends neither
    on the session time zone nor on the range of zone offsets Spark knows.

    Each intermediate appears once in the expression tree: nested ``when``
    chains over derived texts would copy them into every branch, and that
    repetition, not the pattern match, dominates the cost per row.  A caller
    that puts ``wall_clock`` in a column of its own and calls ``instant`` on it
    in a later projection also keeps Spark's generated code small.
    """
    return instant(text, wall_clock(text), naive_tz)


def _has_offset(text: Column) -> Column:
    """Whether an accepted text ends with +hh:mm or -hh:mm.

    Only an offset puts a sign five characters and a colon two characters
    before the end.
    """
    n = F.length(text)
    return (n > 16) & F.substring(text, n - 5, 1).isin("+", "-") & (F.substring(text, n - 2, 1) == ":")


def wall_clock(text: Column) -> Column:
    """The date and time of day written in an accepted text, read as UTC."""
    designator = F.when(text.endswith("Z"), F.lit(1)).when(_has_offset(text), F.lit(6)).otherwise(F.lit(0))
    wall_len = F.length(text) - designator
    # A date alone gets T00:00:00 and a time without seconds gets :00
    # (lengths 10 and 16); longer wall texts take an empty tail.
    tail = F.substring(F.lit("T00:00:00"), wall_len - 9, F.lit(19) - wall_len)
    return F.concat(F.substring(text, F.lit(1), wall_len), tail, F.lit("Z")).try_cast("timestamp")


def instant(text: Column, wall: Column, naive_tz: str = "UTC") -> Column:
    """``parse_iso_timestamp`` of a text whose ``wall_clock`` is known."""
    if naive_tz in UTC_NAMES:
        local = wall
    elif _OFFSET.fullmatch(naive_tz):
        local = _shift(wall, _offset_minutes(F.lit(naive_tz)))
    else:
        local = F.to_utc_timestamp(wall, naive_tz)
    written = _offset_minutes(F.substring(text, F.length(text) - 5, 6))
    moved = F.when(_has_offset(text), _shift(wall, written)).when(text.endswith("Z"), wall).otherwise(local)
    return F.when(text.rlike(ISO_TIMESTAMP), moved)


def _shift(wall: Column, offset_minutes: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(wall) - offset_minutes.cast("long") * (60 * MICROS_PER_SECOND))


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00 UTC with the microseconds as fraction."""
    return F.unix_micros(ts) / F.lit(float(MICROS_PER_SECOND))


def utc_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS.ffffff`` with exactly six fraction digits.

    Rendered in the session time zone, which the jobs pin to UTC.
    """
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS")


def utc_text_short(ts: Column) -> Column:
    """As ``utc_text``, but the fraction and its dot are left out when zero."""
    whole_second = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_SECOND)) == 0
    return F.when(whole_second, F.date_format(ts, "yyyy-MM-dd HH:mm:ss")).otherwise(
        utc_text(ts)
    )


def iso_text(ts: Column) -> Column:
    """Naive ISO-8601 text with microseconds, as publishers write it."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
