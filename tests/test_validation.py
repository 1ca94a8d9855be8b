"""Validation of message payloads: classes, precedence, coercions and timestamps."""

from __future__ import annotations

import math
import random
import re
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.rules import EPOCH, classify, parse_time
from windowstats.functions.timestamps import parse_iso_timestamp
from windowstats.operators import ingest

BASE = '{"id":1,"timestamp":"2024-01-01T00:00:01","value":1}'


def _messages(spark, payloads):
    rows = [(i, str(i), datetime(2026, 2, 2, tzinfo=timezone.utc), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "seq long, message_id string, publish_time timestamp, payload binary")


def _classify(spark, payloads, naive_tz="UTC"):
    df = ingest.classify_payloads(_messages(spark, payloads), naive_tz=naive_tz)
    return {r.seq: r for r in df.collect()}


def _b(text: str) -> bytes:
    return text.encode("utf-8")


VALID = [
    (BASE, 1, 1.0),
    ('{"id":1,"timestamp":"2024-01-01T00:00:01","value":1,"extra":[1,{"a":null}]}', 1, 1.0),
    ('{"id":"7","timestamp":"2024-01-01T00:00:01","value":"2.5"}', 7, 2.5),
    ('{"id":-1.9,"timestamp":"2024-01-01T00:00:01","value":1}', -1, 1.0),
    ('{"id":true,"timestamp":"2024-01-01T00:00:01","value":false}', 1, 0.0),
    ('{"id":1,"id":2,"timestamp":"2024-01-01T00:00:01","value":1}', 2, 1.0),
    ('{"id":1,"timestamp":"2024-01-01T00:00:01","value":"nan"}', 1, math.nan),
    ('{"id":1,"timestamp":"2024-01-01T00:00:01","value":NaN}', 1, math.nan),
    ('{"id":1,"timestamp":"2024-01-01T00:00:01","value":-Infinity}', 1, -math.inf),
    ('{"id":1,"timestamp":"2024-01-01T00:00:01","value":"INF"}', 1, math.inf),
    ('{"id":"+5","timestamp":"2024-01-01T00:00:01","value":"1e3"}', 5, 1000.0),
    ('{"id":3000000051,"timestamp":"2024-01-01","value":7.25,"note":"NaN \\" Infinity"}', 3000000051, 7.25),
    ('  {"value": 1, "timestamp": "2024-01-01 00:00:01Z", "id": 7.0}\r\n', 7, 1.0),
]


@pytest.mark.parametrize("payload,exp_id,exp_value", VALID)
def test_valid_payloads(spark, payload, exp_id, exp_value):
    row = _classify(spark, [_b(payload)])[0]
    assert row.exception_type is None
    assert row.id == exp_id
    if math.isnan(exp_value):
        assert math.isnan(row.value)
    else:
        assert row.value == exp_value


INVALID = [
    (b"\xff", "UnicodeDecodeError"),
    (b"\xed\xa0\x80", "UnicodeDecodeError"),
    (b"", "JSONDecodeError"),
    (_b("\ufeff" + BASE), "JSONDecodeError"),
    (_b(BASE.replace('"', "'")), "JSONDecodeError"),
    (_b(BASE + " x"), "JSONDecodeError"),
    (_b(BASE + "]"), "JSONDecodeError"),
    (_b(BASE + "}"), "JSONDecodeError"),
    (_b(BASE[:-1]), "JSONDecodeError"),
    (_b('{"id":1,"timestamp"\\: "1970-01-01T01:00:0.000000", "value": 1}'), "JSONDecodeError"),
    (_b('{"id":1,"timestamp":"2024-01-01T00:00:01","value":nan}'), "JSONDecodeError"),
    (_b("[" + BASE + "]"), "TypeError"),
    (b"5", "TypeError"),
    (b"null", "TypeError"),
    (b'"ping"', "TypeError"),
    (b"NaN", "TypeError"),
    (b"{}", "KeyError"),
    (_b('{"id":1,"value":1}'), "KeyError"),
    (_b('{"id":1,"timestamp":"2024-01-01T00:00:01"}'), "KeyError"),
    (_b('{"ID":1,"timestamp":"2024-01-01T00:00:01","value":1}'), "KeyError"),
    (_b('{"id":1,"timestamp":5,"value":1}'), "TypeError"),
    (_b('{"id":1,"timestamp":null,"value":1}'), "TypeError"),
    (_b('{"id":1,"timestamp":NaN,"value":1}'), "TypeError"),
    (_b('{"id":1,"timestamp":"2024","value":1}'), "ValueError"),
    (_b('{"id":1,"timestamp":"12:00:00","value":1}'), "ValueError"),
    (_b('{"id":1,"timestamp":"2024-02-30T00:00:00","value":1}'), "ValueError"),
    (_b('{"id":1,"timestamp":"1970-01-01T01:00:0.000000","value":1}'), "ValueError"),
    (_b('{"id":1,"timestamp":"02/03/2026 10:00:00","value":1}'), "ValueError"),
    (_b('{"id":1,"timestamp":"20240101T000001","value":1}'), "ValueError"),
    (_b('{"id":null,"timestamp":"2024-01-01T00:00:01","value":1}'), "ValidationError"),
    (_b('{"id":"1.5","timestamp":"2024-01-01T00:00:01","value":1}'), "ValidationError"),
    (_b('{"id":99999999999999999999,"timestamp":"2024-01-01T00:00:01","value":1}'), "ValidationError"),
    (_b('{"id":NaN,"timestamp":"2024-01-01T00:00:01","value":1}'), "ValidationError"),
    (_b('{"id":1,"timestamp":"2024-01-01T00:00:01","value":null}'), "ValidationError"),
    (_b('{"id":1,"timestamp":"2024-01-01T00:00:01","value":"x"}'), "ValidationError"),
    (_b('{"id":1,"timestamp":"2024-01-01T00:00:01","value":[1]}'), "ValidationError"),
    # Precedence: the first failing check decides.
    (_b('{"id":1,"timestamp":"x"}'), "ValueError"),
    (_b('{"id":"x","timestamp":"2024-01-01T00:00:01"}'), "KeyError"),
]


@pytest.mark.parametrize("payload,expected", INVALID)
def test_invalid_payloads(spark, payload, expected):
    row = _classify(spark, [payload])[0]
    assert row.exception_type == expected
    assert classify(payload)["exception_type"] == expected


def test_key_error_messages(spark):
    rows = _classify(spark, [b"{}", _b('{"id":1,"value":1}'), _b('{"id":1,"timestamp":"2024-01-01"}')])
    assert [rows[i].exception_message for i in range(3)] == ["'id'", "'timestamp'", "'value'"]


def test_documented_cases_with_local_zone(spark):
    """Two readings an hour past the epoch written without an offset, read at UTC+1."""
    payloads = [
        _b('{"id": 1, "timestamp": "1970-01-01T01:00:00.000000", "value": 1}'),
        _b('{"id": 1, "timestamp": "1970-01-01T01:00:00.001000", "value": 1}'),
        _b('{"id": 1, "timestamp": "1970-01-01T01:00:00.002000"}'),
        _b('{"id": 1, "timestamp"\\: "1970-01-01T01:00:0.000000", "value": 1}'),
    ]
    df = ingest.classify_payloads(_messages(spark, payloads), naive_tz="+01:00")
    rows = {r.seq: r for r in df.select("seq", "id", "value", F.unix_micros("event_time").alias("us"), "exception_type", "exception_message").collect()}
    assert (rows[0].id, rows[0].value, rows[0].us) == (1, 1.0, 0)
    assert (rows[1].id, rows[1].value, rows[1].us) == (1, 1.0, 1000)
    assert (rows[2].exception_type, rows[2].exception_message) == ("KeyError", "'value'")
    assert rows[3].exception_type == "JSONDecodeError"


def test_offsets_and_dates(spark):
    payloads = [
        _b('{"id":1,"timestamp":"2024-01-01T00:00:01+02:00","value":1}'),
        _b('{"id":1,"timestamp":"2024-01-01","value":1}'),
        _b('{"id":1,"timestamp":"2024-01-01T00:00:01.1234567Z","value":1}'),
    ]
    rows = _classify(spark, payloads)
    assert rows[0].event_time == datetime(2023, 12, 31, 22, 0, 1)
    assert rows[1].event_time == datetime(2024, 1, 1)
    assert rows[2].event_time == datetime(2024, 1, 1, 0, 0, 1, 123456)


def test_kinds_and_required_fields(spark):
    payloads = [b'[1]', b'"s"', b'-1.5e3', b'true', b'null', b'{"id":null}', b'NaN', b'Infinity']
    rows = _classify(spark, payloads)
    assert [rows[i].top_kind for i in range(8)] == [
        "array", "string", "number", "boolean", "null", "object", "number", "number"]
    assert rows[5].has_id is True and rows[5].has_timestamp is False


@pytest.mark.parametrize("table", ["sf0.01/messages", "odd/messages"])
def test_matches_python_rules_on_tables(spark, data_dir, table):
    """Brute force: every message of a table, checked against the plain-Python rules."""
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    got = ingest.classify_payloads(df, ["seq", "payload", "json_ok", "top_kind", "id", "value", "event_time", "exception_type"])
    mismatches = 0
    for row in got.toLocalIterator():
        exp = classify(bytes(row.payload))
        same = exp["exception_type"] == row.exception_type and exp["json_ok"] == row.json_ok
        same = same and exp["top_kind"] == row.top_kind
        if same and exp["exception_type"] is None:
            ev, gv = exp["value"], row.value
            same = exp["id"] == row.id and (ev == gv or (math.isnan(ev) and math.isnan(gv)))
            same = same and exp["event_time"].replace(tzinfo=None) == row.event_time
        mismatches += not same
    assert mismatches == 0


def test_routes_cover_every_message_once(spark, sf01):
    from windowstats.plans import tables

    messages = tables.messages(spark, sf01)
    routes = ingest.route_messages(messages)
    counts = {r.route: r["count"] for r in routes.groupBy("route").count().collect()}
    assert counts["valid"] + counts["dead"] == messages.count()
    assert routes.select("seq").distinct().count() == messages.count()
    assert ingest.parse_messages(messages).count() == counts["valid"]
    assert ingest.dead_letters(messages).count() == counts["dead"]


TIMESTAMP_FORMS = [
    "2024-01-01",
    "2024-01-01T12:30",
    "2024-01-01 12:30",
    "2024-01-01T12:30Z",
    "2024-01-01T12:30:45",
    "2024-01-01T12:30:45Z",
    "2024-01-01T12:30:45.5",
    "2024-01-01T12:30:45.123",
    "2024-01-01T12:30:45.123456",
    "2024-01-01T12:30:45.1234567",
    "2024-01-01T12:30:45.123456789",
    "2024-01-01T12:30:45.123456789+05:30",
    "2024-01-01T12:30+05:30",
    "2024-01-01T12:30:45-00:00",
    "2024-01-01T12:30:45+23:59",
    "2024-01-01T12:30:45-23:59",
    "2024-01-01T12:30:45+24:00",
    "2024-01-01T12:30:45+05:60",
    "2024-01-01T12:30:45+0530",
    "2024-01-01T12:30:45z",
    "2024-01-01T24:00:00",
    "2024-01-01T23:59:60",
    "2024-02-29T00:00:00",
    "2023-02-29T00:00:00",
    "1969-12-31T23:59:59.999999",
    "1900-03-01T00:00:00+01:00",
    "0001-01-01T12:00:00",
    "0000-01-01T00:00:00",
    "9999-12-31T23:59:59.999999",
    "2024-01-01T",
    "2024-01-01T12",
    "2024-01-01T12:30:45.",
    " 2024-01-01",
    "2024-01-01 ",
    "",
]


@pytest.mark.parametrize("naive_offset", [0, 60])
def test_timestamp_forms_match_the_rules(spark, naive_offset):
    naive_tz = "+00:00" if naive_offset == 0 else "+01:00"
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TIMESTAMP_FORMS)], "i int, t string")
    got = {
        r.i: r.us
        for r in df.select("i", F.unix_micros(parse_iso_timestamp(F.col("t"), naive_tz)).alias("us")).collect()
    }
    for i, text in enumerate(TIMESTAMP_FORMS):
        instant = parse_time(text, naive_offset)
        expected = None if instant is None else (instant - EPOCH) // timedelta(microseconds=1)
        assert got[i] == expected, text


def _random_timestamp_text(rng):
    """A timestamp-like text whose parts range beyond their valid values."""
    year = rng.choice(["0000", "999", "10000"]) if rng.random() < 0.05 else f"{rng.randint(1000, 9998):04d}"
    text = f"{year}-{rng.randint(0, 13):02d}-{rng.choice([rng.randint(1, 28), rng.randint(0, 32)]):02d}"
    if rng.random() < 0.85:
        text += rng.choice("T T ") + f"{rng.choice([rng.randint(0, 23), rng.randint(0, 25)]):02d}:{rng.randint(0, 61):02d}"
        if rng.random() < 0.7:
            text += f":{rng.randint(0, 61):02d}"
            if rng.random() < 0.5:
                text += "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(0, 10)))
    offset = rng.random()
    if offset < 0.3:
        text += rng.choice(["Z", "z"])
    elif offset < 0.6:
        hours, minutes = rng.choice([rng.randint(0, 23), rng.randint(0, 25)]), rng.randint(0, 61)
        text += rng.choice("+-") + rng.choice([f"{hours:02d}:{minutes:02d}", f"{hours:02d}{minutes:02d}", f"{hours:02d}"])
    if rng.random() < 0.03:
        text = rng.choice([" " + text, text + " ", text + "x"])
    return text


@pytest.mark.parametrize("naive_offset", [0, 60])
def test_random_timestamp_texts_match_the_rules(spark, naive_offset):
    rng = random.Random(20240101 + naive_offset)
    texts = [_random_timestamp_text(rng) for _ in range(3000)]
    naive_tz = "+00:00" if naive_offset == 0 else "+01:00"
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = {
        r.i: r.us
        for r in df.select("i", F.unix_micros(parse_iso_timestamp(F.col("t"), naive_tz)).alias("us")).collect()
    }
    accepted = 0
    for i, text in enumerate(texts):
        instant = parse_time(text, naive_offset)
        expected = None if instant is None else (instant - EPOCH) // timedelta(microseconds=1)
        accepted += expected is not None
        assert got[i] == expected, text
    assert 300 < accepted < 2700


def test_payloads_cannot_write_the_parser_s_own_marks(spark):
    """Payloads made up for the test: escaped NULs that imitate an end mark or a bare NaN."""
    good = r'{"id":1,"timestamp":"2026-02-02T00:00:00","value":1}'
    texts = [good, good + r',"\u0000\u0000"] junk', good.replace('"value":1', r'"value":{"\u0000":"NaN"}'), good.replace("}", r',"note":"\u0000"}')]
    rows = [(i, bytearray(t.encode())) for i, t in enumerate(texts)]
    found = ingest.classify_payloads(spark.createDataFrame(rows, "seq long, payload binary"), ["seq", "exception_type"]).collect()
    assert {r["seq"]: r["exception_type"] for r in found} == {0: None, 1: "JSONDecodeError", 2: "ValidationError", 3: None}


@pytest.mark.parametrize("job", [ingest.classify_payloads, ingest.parse_messages, ingest.dead_letters, ingest.coerced_fields])
def test_generated_methods_are_compiled(spark, capsys, job):
    """The JVM compiles methods of up to 8,000 bytes; longer ones are interpreted, which takes twice as long."""
    job(_messages(spark, [_b(BASE)])).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8_000
