"""Plain-Python statement of the message validation rules.

Used as a brute-force check of the Spark expressions: it decodes with
Python's strict UTF-8 codec and parses with the standard ``json`` module,
then applies the field rules one message at a time.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timedelta, timezone

INT64_MIN, INT64_MAX = -(2**63), 2**63 - 1

ISO = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]+))?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?)?"
)
INTEGER_TEXT = re.compile(r"[+-]?[0-9]+")
DECIMAL_TEXT = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
SPECIAL_TEXT = re.compile(r"[+-]?(?:nan|inf|infinity)", re.IGNORECASE)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def parse_time(text: str, naive_offset_minutes: int = 0) -> datetime | None:
    m = ISO.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        wall = datetime(
            int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(s or 0),
            int((frac or "")[:6].ljust(6, "0")),
        )
    except ValueError:
        return None
    if off is None:
        shift = naive_offset_minutes
    elif off == "Z":
        shift = 0
    else:
        oh, om = int(off[1:3]), int(off[4:6])
        if oh > 23 or om > 59:
            return None
        shift = (oh * 60 + om) * (-1 if off[0] == "-" else 1)
    return (wall - timedelta(minutes=shift)).replace(tzinfo=timezone.utc)


def coerce_id(v):
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v if INT64_MIN <= v <= INT64_MAX else None
    if isinstance(v, float):
        if math.isnan(v) or math.isinf(v):
            return None
        n = int(v)
        return n if INT64_MIN <= n <= INT64_MAX else None
    if isinstance(v, str) and INTEGER_TEXT.fullmatch(v):
        n = int(v)
        return n if INT64_MIN <= n <= INT64_MAX else None
    return None


def coerce_value(v):
    if isinstance(v, bool):
        return float(v)
    if isinstance(v, (int, float)):
        try:
            return float(v)
        except OverflowError:
            return None
    if isinstance(v, str) and (DECIMAL_TEXT.fullmatch(v) or SPECIAL_TEXT.fullmatch(v)):
        return float(v)
    return None


def classify(payload: bytes, naive_offset_minutes: int = 0) -> dict:
    """Outcome of the validation rules for one payload."""
    out = {"exception_type": None, "id": None, "value": None, "event_time": None,
           "json_ok": False, "top_kind": None, "utf8_ok": True}
    try:
        text = payload.decode("utf-8")
    except UnicodeDecodeError:
        out.update(utf8_ok=False, exception_type="UnicodeDecodeError")
        return out
    try:
        doc = json.loads(text)
    except (json.JSONDecodeError, RecursionError):
        out["exception_type"] = "JSONDecodeError"
        return out
    out["json_ok"] = True
    out["top_kind"] = (
        "object" if isinstance(doc, dict) else "array" if isinstance(doc, list)
        else "string" if isinstance(doc, str) else "boolean" if isinstance(doc, bool)
        else "null" if doc is None else "number"
    )
    if not isinstance(doc, dict):
        out["exception_type"] = "TypeError"
        return out
    out.update(has_id="id" in doc, has_timestamp="timestamp" in doc, has_value="value" in doc)
    out["id"] = coerce_id(doc.get("id"))
    out["value"] = coerce_value(doc.get("value"))
    if "timestamp" in doc:
        ts = doc["timestamp"]
        out["ts_is_text"] = isinstance(ts, str)
        out["event_time"] = parse_time(ts, naive_offset_minutes) if isinstance(ts, str) else None
    if "id" not in doc or "timestamp" not in doc:
        out["exception_type"] = "KeyError"
    elif not isinstance(doc["timestamp"], str):
        out["exception_type"] = "TypeError"
    elif out["event_time"] is None:
        out["exception_type"] = "ValueError"
    elif "value" not in doc:
        out["exception_type"] = "KeyError"
    elif out["id"] is None or out["value"] is None:
        out["exception_type"] = "ValidationError"
    return out
