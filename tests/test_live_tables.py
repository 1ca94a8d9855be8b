"""Tables kept by streams and merged from batches, against results of all rows at once."""

from __future__ import annotations

import json
import math
import os
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from windowstats.operators import aggregate, ingest
from windowstats.schemas import MESSAGE
from windowstats.sources import connector
from windowstats.sources.merged_table import MergedTable
from windowstats.sources.messages import read_message_stream, read_messages
from windowstats.streaming import jobs, live_tables

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _messages(batches: int = 4, size: int = 60) -> list[list[tuple]]:
    """Made-up messages in arrival order: late ones, equal publish times, huge and odd values, broken payloads."""
    rng, seq, out = random.Random(2), 0, []
    for _ in range(batches):
        rows = []
        for _ in range(size):
            at = EPOCH + timedelta(seconds=rng.randrange(60))
            value = rng.choice([1.7e308, 1.6e308, 0.1, 1e-9, 12345.678, -7.0, "nan" if rng.random() < 0.1 else 2.5])
            body = json.dumps({"id": rng.randrange(4), "timestamp": at.strftime("%Y-%m-%dT%H:%M:%S"), "value": value})
            rows.append((seq, str(seq), at, (body if rng.random() < 0.95 else "{").encode(), {"origin": "a"}, "", 1))
            seq += 1
        out.append(rows)
    return out


def _land(spark, rows, folder, name):
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(rows, MESSAGE).coalesce(1).write.parquet(f"{folder}-{name}")
    for part in os.listdir(f"{folder}-{name}"):
        if part.endswith(".parquet"):
            os.rename(f"{folder}-{name}/{part}", f"{folder}/{name}-{part}")


def _stream(spark, batches, folder, start):
    """Land the batches one by one; stop and restart the stream between them."""
    for i, rows in enumerate(batches):
        _land(spark, rows, folder, f"b{i}")
        query = start(read_message_stream(spark, folder))
        query.processAllAvailable()
        query.stop()


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


@pytest.mark.parametrize("cut", [1, 3])
def test_live_summaries_equal_one_summary_of_everything(spark, scratch, cut):
    batches = _messages()
    table, check = f"{scratch}/table", f"{scratch}/checkpoint"
    joined = [sum(batches[i : i + cut], []) for i in range(0, len(batches), cut)]
    _stream(spark, joined, f"{scratch}/in", lambda s: live_tables.start_summary_table(s, table, check, compact_every=2))
    readings = ingest.parse_messages(spark.createDataFrame(sum(batches, []), MESSAGE))
    expected = _rows(aggregate.group_summary(readings))
    assert _rows(live_tables.read_summaries(spark, table)) == expected
    live_tables.summary_table(spark, table).compact()
    assert _rows(aggregate.with_mean(live_tables.summary_table(spark, table).snapshot())) == expected


def test_closed_windows_have_the_exact_mean(spark, scratch):
    rows = [(i, str(i), EPOCH + timedelta(seconds=t), json.dumps({"id": 1, "timestamp": "1970-01-01", "value": v}).encode(), {}, "", 1)
            for i, (t, v) in enumerate([(1, 1.7e308), (2, 1.7e308), (3, 0.1), (4, 0.2), (40, 1.0)])]
    _land(spark, rows, f"{scratch}/in", "all")
    queries = jobs.start_window_stats(read_message_stream(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/checkpoint")
    queries.process_all_available()
    queries.stop()
    [closed] = jobs.read_batches(spark, f"{scratch}/out/group_summary").collect()
    readings = ingest.parse_messages(spark.createDataFrame(rows[:4], MESSAGE))
    assert math.isfinite(closed["mean"]) and closed["mean"] == aggregate.group_summary(readings).first()["mean"]


def test_sensor_states_keep_the_newest_reading(spark, scratch):
    batches = _messages()
    table, check = f"{scratch}/table", f"{scratch}/checkpoint"
    _stream(spark, batches[::-1], f"{scratch}/in", lambda s: live_tables.start_sensor_states(s, table, check, compact_every=3))
    newest, count = {}, {}
    for r in ingest.parse_messages(spark.createDataFrame(sum(batches, []), MESSAGE)).collect():
        count[r["id"]] = count.get(r["id"], 0) + 1
        if r["id"] not in newest or (r["publish_time"], r["seq"]) > newest[r["id"]][:2]:
            newest[r["id"]] = (r["publish_time"], r["seq"], r["event_time"], r["value"])
    found = {r["id"]: tuple(r)[1:] for r in live_tables.read_sensor_states(spark, table).collect()}
    assert {k: repr(v) for k, v in found.items()} == {k: repr((*v, count[k])) for k, v in newest.items()}


def test_replayed_and_superseded_batches_change_nothing(spark, scratch):
    def added(df):
        return df.groupBy("k").agg(F.sum("n").alias("n"))

    table = MergedTable(spark, f"{scratch}/t", "k string, n long", added)
    batch = lambda *rows: spark.createDataFrame(list(rows), "k string, n long")
    assert table.read().count() == 0 and table.superseded() == []
    table.compact()
    table.add(batch(("a", 1), ("b", 2)), 0)
    table.add(batch(("a", 1), ("b", 2)), 0)
    table.add(batch(("a", 10)), 1)
    assert _rows(table.read()) == ["('a', 11)", "('b', 2)"]
    table.compact()
    assert table.superseded() == [(0, 1)]
    table.add(batch(("a", 10)), 1)
    table.add(batch(("c", 5)), 3)
    assert _rows(table.snapshot()) == ["('a', 11)", "('b', 2)"]
    assert _rows(table.read()) == ["('a', 11)", "('b', 2)", "('c', 5)"]
    table.compact()
    table.compact()
    assert table.superseded() == [(0, 1), (3, 3)]
    table.add(batch(("a", 100)), 2)
    assert _rows(table.read()) == ["('a', 111)", "('b', 2)", "('c', 5)"]


def test_connector_records_land_once_in_message_columns(spark, scratch):
    schema = "offset long, body binary, at timestamp, headers array<struct<key: string, value: binary>>"
    rows = [
        (0, b"\xff", EPOCH, None), (1, b"", EPOCH, []), (2, b"{}", EPOCH - timedelta(days=9999), [("a", b"1"), ("b", None), ("a", b"\xc3\xa4")]),
    ]
    mapping = {"seq": "offset", "payload": "body", "publish_time": F.col("at"), "attributes": connector.headers_map("headers")}
    for i, row in enumerate(rows):
        spark.createDataFrame([row], schema).write.mode("append").parquet(f"{scratch}/in")
        query = connector.start_landing(spark.readStream.schema(schema).parquet(f"{scratch}/in"), mapping, f"{scratch}/out", f"{scratch}/check")
        query.processAllAvailable()
        query.stop()
    found = {r["seq"]: (bytes(r["payload"]), r["publish_time"], r["attributes"], r["ordering_key"]) for r in read_messages(spark, f"{scratch}/out").collect()}
    assert spark.read.parquet(f"{scratch}/out").count() == 3
    assert {k: (v[0], v[2], v[3]) for k, v in found.items()} == {
        0: (b"\xff", None, None), 1: (b"", {}, None), 2: (b"{}", {"a": "ä", "b": None}, None)
    }
    with pytest.raises(ValueError):
        connector.as_messages(spark.createDataFrame([rows[0]], schema), {"body": "body"})
