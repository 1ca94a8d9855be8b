"""Text renderings of windows, groups and readings, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from windowstats.functions.timestamps import iso_text, utc_text, utc_text_short

# Name printed for a reading that was never assigned to a time window.
GLOBAL_WINDOW = "GlobalWindow"
# Separator line printed before each window's count.
RULE = "-" * 80


def window_label(start: Column, end: Column) -> Column:
    """``'<start> - <end>'`` with six fraction digits, or GlobalWindow if unset."""
    label = F.concat(utc_text(start), F.lit(" - "), utc_text(end))
    return F.coalesce(label, F.lit(GLOBAL_WINDOW))


def count_line(label: Column, elements: Column) -> Column:
    """``'Window [<label>] has <n> elements'``."""
    return F.format_string("Window [%s] has %d elements", label, elements)


#: From this size on, doubles are too coarse for thousandths to be cut off one by one.
_COARSE = 1e12


def _thousandths(size: Column) -> Column:
    """The nearest number of thousandths, by the exact value of the double.

    Its shortest decimal text can lie on a half that the double itself is just
    below.  Split into a high and a low part, the double times 1000 is exact.
    """
    product, spread = size * 1000.0, size * 134217729.0
    high = spread - (spread - size)
    rest = (high * 1000.0 - product) + (size - high) * 1000.0
    below = F.floor(product)
    return below + F.when((product - below - 0.5) + rest >= 0, 1).otherwise(0)


def signed_mean(mean: Column) -> Column:
    """Mean with explicit sign and three decimals; +nan, +inf and -inf spelled out."""
    count = _thousandths(F.abs(mean))
    sign = F.when(mean.cast("string").startswith("-"), F.lit("-")).otherwise(F.lit("+"))
    whole = F.floor(count / 1000).cast("string")
    exact = F.concat(sign, whole, F.lit("."), F.lpad((count % 1000).cast("string"), 3, "0"))
    return (
        F.when(F.isnan(mean), F.lit("+nan"))
        .when(mean == float("inf"), F.lit("+inf"))
        .when(mean == float("-inf"), F.lit("-inf"))
        .when(F.abs(mean) < _COARSE, exact)
        .otherwise(F.format_string("%+.3f", mean))
    )


def group_line(first_ts: Column, last_ts: Column, id_: Column, records: Column, mean: Column) -> Column:
    """``'>Group [<first> - <last>] id: <id> records: <nn> mean: <+m.mmm>'``."""
    return F.concat(
        F.lit(">Group ["),
        utc_text_short(first_ts),
        F.lit(" - "),
        utc_text_short(last_ts),
        F.lit("] id: "),
        id_.cast("string"),
        F.lit(" records: "),
        F.format_string("%02d", records),
        F.lit(" mean: "),
        signed_mean(mean),
    )


def element_line(label: Column, element_time: Column, key: Column) -> Column:
    """``'[<label>] <time> -- <key>'``: a reading tagged with its window."""
    return F.concat(
        F.lit("["), label, F.lit("] "), utc_text_short(element_time), F.lit(" -- "), key.cast("string")
    )


def reading_payload(id_: Column, event_time: Column, value: Column) -> Column:
    """UTF-8 JSON bytes ``{"id": .., "timestamp": .., "value": ..}`` as publishers send.

    The timestamp is naive UTC ISO-8601 with microseconds.  Non-finite values
    are written as the strings "NaN", "Infinity" and "-Infinity", which the
    message parser reads back as the same numbers.
    """
    doc = F.struct(id_.alias("id"), iso_text(event_time).alias("timestamp"), value.alias("value"))
    return F.encode(F.to_json(doc), "UTF-8")
